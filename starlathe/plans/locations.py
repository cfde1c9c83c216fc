"""Artist location enrichment: fill, classify, normalise and geocode the
free-text artist locations of the song records.

Geocoding uses a supplied gazetteer instead of a web service.  Points are
placed with a nearest-place join over a 3-D grid on the unit sphere (cells
the size of the distance limit, 27 neighbour cells), so no artist is
compared with every place.  Names are placed by an equi-join on a
normalised place name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.geo import grid_cell, grid_cell_size, haversine_km
from starlathe.functions.text import collapse_ws, is_blank, last_matching_rule, override_by_keyword, title_case
from starlathe.operators.rows import keep_first, top_k
from starlathe.plans.music import dim_artists
from starlathe.session import job_dir
from starlathe.sources.sinks import write_parquet
from starlathe.sources.tables import Tables

PLACE_COLUMNS = ["place_id", "latitude", "longitude", "county", "city", "state", "country"]


#: Repairs of location texts that are no places, as (keyword, replacement); the last that matches wins.
LOCATION_RULES = (
    ("href", ""),
    ("http", ""),
    ("DA BEAN", ""),
    ("Superdupont", "France"),
    ("born", ""),
    ("slightly", "Copenhagen, Denmark"),
    ("Rossville, Tennessee", "Rossville, Tennessee"),
)


def override_artist_locations(songs: DataFrame, rules: Sequence[tuple[str, str]] = LOCATION_RULES) -> DataFrame:
    """Each song's artist location repaired by the last rule whose keyword it contains, and that rule's number."""
    return songs.dropDuplicates(["song_id"]).select(
        "song_id", "artist_location", override_by_keyword("artist_location", rules).alias("location"),
        last_matching_rule("artist_location", rules).alias("rule"))


def fill_artist_locations(songs: DataFrame) -> DataFrame:
    """Per song: its artist location, or when blank the artist's first
    non-blank location (smallest song_id)."""
    s = songs.dropDuplicates(["song_id"]).select("song_id", "artist_id", "artist_location")
    donors = keep_first(s.filter(~is_blank("artist_location"))
                        .select("artist_id", "song_id", F.col("artist_location").alias("_fill")),
                        ["artist_id"], ["song_id"]).select("artist_id", "_fill")
    return s.join(donors, "artist_id", "left").select(
        "song_id", "artist_id",
        F.when(is_blank("artist_location"), F.col("_fill"))
        .otherwise(F.col("artist_location")).alias("location"))


def location_class(artists: DataFrame) -> DataFrame:
    """Route each artist: 'coordinates', 'name' or 'blank'."""
    cls = (F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), "coordinates")
           .when(~is_blank("location"), "name").otherwise("blank"))
    return artists.select("artist_id", cls.alias("class"))


def artist_points(artists: DataFrame) -> DataFrame:
    """Artists with a known latitude, for mapping."""
    return artists.filter(F.col("latitude").isNotNull()) \
        .select("artist_id", "name", "latitude", "longitude")


def geocode_points(points: DataFrame, gazetteer: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Nearest gazetteer place within ``max_km`` for each (artist_id, latitude, longitude).

    Both sides are keyed by a 3-D grid cell whose side is the chord of
    ``max_km``; each point probes its 27 neighbouring cells, so every place
    within the limit is a candidate and far places never are.
    """
    cell = grid_cell_size(max_km)
    g = gazetteer.select(*[F.col(c).alias(f"g_{c}") for c in PLACE_COLUMNS])
    gx, gy, gz = grid_cell(F.col("g_latitude"), F.col("g_longitude"), cell)
    g = g.select("*", gx.alias("cx"), gy.alias("cy"), gz.alias("cz"))
    px, py, pz = grid_cell(F.col("latitude"), F.col("longitude"), cell)
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    p = points.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("artist_id", "latitude", "longitude",
                px.alias("_x"), py.alias("_y"), pz.alias("_z"))
    probes = (p.withColumn("_dx", F.explode(offsets)).withColumn("_dy", F.explode(offsets))
              .withColumn("_dz", F.explode(offsets))
              .select("artist_id", "latitude", "longitude",
                      (F.col("_x") + F.col("_dx")).alias("cx"),
                      (F.col("_y") + F.col("_dy")).alias("cy"),
                      (F.col("_z") + F.col("_dz")).alias("cz")))
    cand = probes.join(g, ["cx", "cy", "cz"]).withColumn(
        "distance_km", haversine_km(F.col("latitude"), F.col("longitude"),
                                    F.col("g_latitude"), F.col("g_longitude")))
    cand = cand.filter(F.col("distance_km") <= max_km)
    best = cand.groupBy("artist_id").agg(F.min(F.struct(
        "distance_km", "g_place_id", "g_city", "g_county", "g_state", "g_country",
        "g_latitude", "g_longitude")).alias("b"))
    return best.select("artist_id", F.col("b.g_place_id").alias("place_id"),
                       F.col("b.distance_km").alias("distance_km"),
                       F.col("b.g_city").alias("city"), F.col("b.g_county").alias("county"),
                       F.col("b.g_state").alias("state"), F.col("b.g_country").alias("country"),
                       F.col("b.g_latitude").alias("latitude"),
                       F.col("b.g_longitude").alias("longitude"))


def name_key(c: Column) -> Column:
    """Match key of a place text: trimmed, white space collapsed, lower-cased."""
    return F.lower(collapse_ws(c))


def geocode_names(named: DataFrame, gazetteer: DataFrame, location_col: str = "location") -> DataFrame:
    """Place each (artist_id, location) whose text names a gazetteer place;
    the smallest place_id wins among equal names."""
    places = keep_first(gazetteer.select(name_key(F.col("place_name")).alias("_k"), *PLACE_COLUMNS),
                        ["_k"], ["place_id"])
    a = named.filter(~is_blank(location_col)).select(
        "artist_id", name_key(F.col(location_col)).alias("_k"))
    return a.join(places, "_k").select("artist_id", *PLACE_COLUMNS)


# ---------------------------------------------------------------- normalisation

def normalize_location(c: Column) -> Column:
    """Normalised location text (NULL for blanks and links).

    Steps, in order: a link becomes blank; ``Main [Part]`` becomes
    ``Part, Main``; separators ``/``, `` - `` and ``;`` become commas; of
    three parts the middle one is dropped; characters other than letters,
    comma, space and full stop are removed; white space is collapsed, parts
    are trimmed and title-cased (two-letter upper-case codes stay as they
    are).  Cut-off and misspelt parts are mended separately, since that needs
    the other locations and the gazetteer.
    """
    x = F.when(F.trim(c).rlike(r"(?i)^(https?://|www\.)"), F.lit(None)).otherwise(c)
    x = F.regexp_replace(x, r"^\s*(.*?)\s*\[([^\]]*)\]\s*$", "$2, $1")
    x = F.regexp_replace(x, r"\s*(/|;|\s-\s)\s*", ", ")
    x = F.regexp_replace(x, r"^([^,]*),[^,]*,([^,]*)$", "$1,$2")
    x = F.regexp_replace(x, r"(\.\.\.|…)\s*$", "")
    x = F.regexp_replace(x, r"[^a-zA-Z, .]", "")
    parts = F.transform(F.split(x, ","), lambda p: F.when(
        collapse_ws(p).rlike(r"^[A-Z]{2}$"), collapse_ws(p)).otherwise(title_case(collapse_ws(p))))
    parts = F.filter(parts, lambda p: p != "")
    out = F.array_join(parts, ", ")
    return F.when(out == "", F.lit(None)).otherwise(out)


def complete_cut_parts(df: DataFrame, col: str = "normalized") -> DataFrame:
    """Complete a last part that was cut off (``_raw_cut``) from the full last parts
    of other rows, where only one of them starts with the cut text.  Where several do
    ("Te" may be Tennessee or Texas), or none, the text stays as it is.

    Every full part is listed under each of its beginnings, so a cut text of
    any length finds its completion by an equal key.
    """
    last = F.element_at(F.split(F.col(col), r",\s*"), -1)
    marked = df.withColumn("_cut", F.when(F.col("_raw_cut"), last))
    full = df.filter(~F.col("_raw_cut")).select(last.alias("_full")).filter(F.length("_full") > 1).distinct()
    begun = full.select("_full", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("_full") - 1), lambda n: F.substring(F.col("_full"), F.lit(1), n))).alias("_cut"))
    done = begun.groupBy("_cut").agg(F.min("_full").alias("_done"), F.max("_full").alias("_last")) \
        .filter(F.col("_done") == F.col("_last")).drop("_last")
    head = F.regexp_replace(F.col(col), r"[^,]*$", "")
    sep = F.when(F.col(col).contains(","), F.lit(" ")).otherwise(F.lit(""))
    fixed = F.when(F.col("_done").isNotNull(), F.concat(head, sep, F.col("_done")))
    return marked.join(done, "_cut", "left").withColumn(col, F.coalesce(fixed, F.col(col))).drop("_cut", "_done")


#: Shortest part that is checked for a spelling mistake; shorter ones are codes.
MIN_CHECKED_LETTERS = 3
#: From this length on a changed letter counts as a mistake too.  Among shorter names it
#: often tells two places apart (Bali, Mali), so only a missing or extra letter does.
MIN_CHANGED_LETTERS = 5


def place_words(gazetteer: DataFrame) -> DataFrame:
    """The names of cities, states and countries, as ``name``."""
    return gazetteer.select(F.explode(F.array("city", "state", "country")).alias("name")) \
        .filter(~is_blank("name")).distinct()


def spelling_fixes(parts: DataFrame, names: DataFrame) -> DataFrame:
    """For each ``part`` that no place has as its name: the place name that differs from it
    by one letter missing, added or changed.  Parts with none or several such names stay.

    Two such words agree once a letter is left out of one or both, so they meet
    by equal keys instead of comparing every part with every name.
    """
    def with_gaps(word: str) -> Column:
        shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
            F.substring(F.col(word), F.lit(1), i - 1), F.substring(F.col(word), i + 1, F.length(word))))
        return F.explode(F.array_distinct(F.transform(F.concat(F.array(word), shorter), lambda w: F.lower(w)))).alias("_key")

    long = F.length("part") >= MIN_CHECKED_LETTERS
    unknown = parts.filter(long).distinct().join(names.select(F.lower("name").alias("_name")), F.lower("part") == F.col("_name"), "left_anti")
    whole = names.filter(F.length("name") >= MIN_CHECKED_LETTERS)
    near = (unknown.select("part", with_gaps("part")).join(whole.select("name", with_gaps("name")), "_key")
            .filter((F.levenshtein(F.lower("part"), F.lower("name")) == 1)
                    & ((F.length("part") >= MIN_CHANGED_LETTERS) | (F.length("part") != F.length("name")))))
    return near.groupBy("part").agg(F.min("name").alias("fixed"), F.max("name").alias("_other")) \
        .filter(F.col("fixed") == F.col("_other")).select("part", "fixed")


def correct_parts(df: DataFrame, gazetteer: DataFrame, key: str = "artist_id", col: str = "normalized") -> DataFrame:
    """Mend misspelt parts of ``col`` after the gazetteer's names."""
    parts = df.select(key, F.posexplode(F.split(col, ", ")).alias("_at", "part"))
    mended = parts.join(spelling_fixes(parts.select("part"), place_words(gazetteer)), "part", "left") \
        .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_at", F.coalesce("fixed", "part").alias("part")))).alias("_parts"))
    return df.drop(col).join(mended, key, "left") \
        .withColumn(col, F.array_join(F.col("_parts.part"), ", ")).drop("_parts")


def normalize_artist_locations(artists: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each artist's location and its normalised form, with cut-off parts completed and
    misspelt ones mended."""
    # A last part ending in an ellipsis, or a two-letter part in mixed case
    # (state codes are upper case), is a name that was cut off.
    cut_mark = F.coalesce(F.col("location").rlike(r"(\.\.\.|…)\s*$")
                          | F.col("location").rlike(r",\s*[A-Z][a-z]\s*$"), F.lit(False))
    df = artists.select("artist_id", "location", cut_mark.alias("_raw_cut"),
                        normalize_location(F.col("location")).alias("normalized"))
    return correct_parts(complete_cut_parts(df), gazetteer).select("artist_id", "location", "normalized")


def geocode_texts(located: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Place each (artist_id, location, normalized) by the first text that names a place:
    the normalised location, the location as it was, or a part of it that is the name of
    a city which occurs only once."""
    places = gazetteer.select(name_key(F.col("place_name")).alias("_k"), F.lit(0).alias("_kind"), *PLACE_COLUMNS)
    cities = gazetteer.select(name_key(F.col("city")).alias("_k"), F.lit(1).alias("_kind"), *PLACE_COLUMNS)
    once = cities.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 1).select("_k")
    known = keep_first(places.unionByName(cities.join(once, "_k", "left_semi")), ["_k", "_kind"], ["place_id"])
    texts = F.concat(F.array(F.struct(F.lit(0).alias("kind"), F.col("normalized").alias("text")),
                             F.struct(F.lit(0).alias("kind"), F.col("location").alias("text"))),
                     F.transform(F.coalesce(F.split("normalized", ", "), F.array().cast("array<string>")),
                                 lambda part: F.struct(F.lit(1).alias("kind"), part.alias("text"))))
    tries = located.select("artist_id", F.posexplode(texts).alias("_try", "_t")) \
        .select("artist_id", "_try", F.col("_t.kind").alias("_kind"), name_key(F.col("_t.text")).alias("_k"))
    return keep_first(tries.join(known, ["_k", "_kind"]).select("artist_id", "_try", *PLACE_COLUMNS), ["artist_id"], ["_try"]) \
        .select("artist_id", *PLACE_COLUMNS)


def enrich_artist_locations(songs: DataFrame, gazetteer: DataFrame, out_dir: str,
                            max_km: float = 25.0, rules: Sequence[tuple[str, str]] = LOCATION_RULES) -> DataFrame:
    """Whole enrichment: repair locations by keyword rules, fill blank ones from the artist's
    other songs, normalise and mend them, place artists with coordinates by nearest place, then the
    rest by name; one row per artist with the place found and how.

    Artists and their normalised locations are stored under ``out_dir``, so the song
    records are read for the artists only.
    """
    spark = songs.sparkSession
    songs = songs.withColumn("artist_location", override_by_keyword("artist_location", rules))
    artists = dim_artists(songs)
    filled = fill_artist_locations(songs).filter(F.col("location").isNotNull())
    firsts = keep_first(filled, ["artist_id"], ["song_id"]) \
        .select("artist_id", F.col("location").alias("_filled"))
    write_parquet(artists.join(firsts, "artist_id", "left").withColumn(
        "location", F.when(is_blank("location"), F.col("_filled")).otherwise(F.col("location"))).drop("_filled"),
        f"{out_dir}/artists")
    a = spark.read.parquet(f"{out_dir}/artists")
    write_parquet(normalize_artist_locations(a, gazetteer), f"{out_dir}/locations")
    norm = spark.read.parquet(f"{out_dir}/locations")
    by_point = geocode_points(a, gazetteer, max_km).select("artist_id", *PLACE_COLUMNS, F.lit("coordinates").alias("method"))
    write_parquet(by_point, f"{out_dir}/by_point")
    by_point = spark.read.parquet(f"{out_dir}/by_point")
    by_name = geocode_texts(norm.join(by_point, "artist_id", "left_anti"), gazetteer).withColumn("method", F.lit("name"))
    out = a.select("artist_id", "name", "location").join(norm.select("artist_id", "normalized"), "artist_id", "left") \
        .join(by_point.unionByName(by_name), "artist_id", "left")
    return out.select("artist_id", "name", "location", "normalized", "method", "place_id",
                      "city", "county", "state", "country", "latitude", "longitude")


def artists_by_country(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Top k countries by number of placed artists."""
    counts = enriched.filter(F.col("country").isNotNull()).groupBy("country") \
        .agg(F.count(F.lit(1)).alias("artists"))
    return top_k(counts, [F.col("artists").desc(), F.col("country").asc()], k) \
        .select("rank", "country", "artists").orderBy("rank")


# ---------------------------------------------------------------- jobs over a folder

def override_artist_locations_job(spark: SparkSession, tables_dir: str,
                                  rules: Sequence[tuple[str, str]] = LOCATION_RULES) -> DataFrame:
    """Repair artist locations with ordered keyword rules, of which the last matching one wins."""
    return override_artist_locations(Tables(spark, tables_dir).song_records, rules)


def fill_artist_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song: its artist location, or when blank the artist's first non-blank location
    (smallest song_id)."""
    return fill_artist_locations(Tables(spark, tables_dir).song_records)


def artist_location_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each artist: 'coordinates', 'name' or 'blank'."""
    return location_class(dim_artists(Tables(spark, tables_dir).song_records))


def artist_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists with a known latitude, for mapping."""
    return artist_points(dim_artists(Tables(spark, tables_dir).song_records))


def geocode_artist_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest gazetteer place within ``max_km`` for each (artist_id, latitude, longitude)."""
    t = Tables(spark, tables_dir)
    pts = geocode_points(dim_artists(t.song_records), t.gazetteer)
    return pts.select("artist_id", "place_id", "distance_km", "city", "county", "state", "country")


def geocode_artist_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place each (artist_id, location) whose text names a gazetteer place; the smallest
    place_id wins among equal names."""
    t = Tables(spark, tables_dir)
    return geocode_names(dim_artists(t.song_records), t.gazetteer) \
        .select("artist_id", "place_id", "latitude", "longitude", "county", "city", "state",
                "country")


def normalize_artist_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's location and its normalised form."""
    t = Tables(spark, tables_dir)
    return normalize_artist_locations(dim_artists(t.song_records), t.gazetteer)


def artist_location_enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole enrichment: fill blank locations from the artist's other songs, normalise, place
    artists with coordinates by nearest place, then the rest by place name; one row per
    artist with the place found and how."""
    t = Tables(spark, tables_dir)
    return enrich_artist_locations(t.song_records, t.gazetteer, job_dir(spark, "artist_locations"))


def artists_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top k countries by number of placed artists."""
    t = Tables(spark, tables_dir)
    return artists_by_country(enrich_artist_locations(
        t.song_records, t.gazetteer, job_dir(spark, "artist_locations")))
