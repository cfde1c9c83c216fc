"""Music-play star schema: songs, artists, users, time and the play facts,
plus the listening reports built on them.

Inputs are the raw song records (one row per song file, some files twice)
and the app event log (one row per event; ``page = 'NextSong'`` is a play;
an event may be delivered twice).  Each function takes DataFrames and
returns a DataFrame; the ``*_job`` functions read a folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.functions.text import is_blank, is_digits, paren_label
from starlathe.functions.time import (epoch_ms_to_date, epoch_ms_to_second,
                                      epoch_ms_to_timestamp, time_parts, weekday_monday_one)
from starlathe.operators.rows import consecutive_ids, keep_first, keep_latest, top_k
from starlathe.sources.tables import Tables

PLAY_PAGE = "NextSong"
EVENT_KEY = ["sessionId", "itemInSession"]


# ---------------------------------------------------------------- inputs

def play_rows(log: DataFrame) -> DataFrame:
    """All play events (``page = 'NextSong'``), repeats kept."""
    return log.filter(F.col("page") == PLAY_PAGE)


def plays(log: DataFrame) -> DataFrame:
    """Play events, one per (sessionId, itemInSession).

    Rows sharing that key are copies of one event, so any one is kept; the
    dedup is a hash aggregate with a map-side step.
    """
    return play_rows(log).dropDuplicates(EVENT_KEY)


def known_user(col: str = "userId") -> Column:
    return F.col(col) != ""


# ---------------------------------------------------------------- dimensions

def dim_songs(songs: DataFrame) -> DataFrame:
    """One row per song_id with title, artist id, year and duration, unchanged."""
    return (songs.filter(F.col("song_id").isNotNull())
            .dropDuplicates(["song_id"])
            .select("song_id", "title", "artist_id", "year", "duration"))


def dim_artists(songs: DataFrame) -> DataFrame:
    """One row per artist_id; attributes from the artist's smallest song_id."""
    first = keep_first(
        songs.filter(F.col("artist_id").isNotNull())
        .select("artist_id", "song_id", "artist_name", "artist_location",
                "artist_latitude", "artist_longitude"),
        ["artist_id"], ["song_id"])
    return first.select("artist_id", F.col("artist_name").alias("name"),
                        F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"),
                        F.col("artist_longitude").alias("longitude"))


def _latest_user_rows(rows: DataFrame) -> DataFrame:
    latest = keep_latest(
        rows.select("userId", "ts", "sessionId", "itemInSession",
                    "firstName", "lastName", "gender", "level"),
        ["userId"], ["ts", "sessionId", "itemInSession"])
    return latest


def user_candidates(log: DataFrame) -> DataFrame:
    """Play rows of users with an all-digit id, the input of the users dimension."""
    return play_rows(log).filter(is_digits("userId"))


def users_from_latest(latest: DataFrame) -> DataFrame:
    return latest.select(F.col("userId").try_cast("bigint").alias("user_id"),
                         F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def dim_users(log: DataFrame) -> DataFrame:
    """One row per user; names, gender and tier from the user's latest play."""
    return users_from_latest(_latest_user_rows(user_candidates(log)))


def dim_time(log: DataFrame) -> DataFrame:
    """Each distinct play instant (UTC, milliseconds) with its calendar parts."""
    instants = play_rows(log).select("ts").distinct()
    start = epoch_ms_to_timestamp("ts")
    return instants.select(start.alias("start_time"), *time_parts(start))


def users_distinct(log: DataFrame) -> DataFrame:
    """Users as distinct (id, names, gender, tier) rows: a tier change gives two rows."""
    return (play_rows(log).filter(known_user())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


# ---------------------------------------------------------------- play facts

def unique_row_id() -> Column:
    """A bigint unique per row of one write (partition index in the high bits,
    position in the partition in the low bits); no shuffle or sort needed
    where the id values themselves carry no meaning."""
    return F.monotonically_increasing_id()


def song_lookup(songs: DataFrame) -> DataFrame:
    """(title, artist_name, duration) -> smallest matching song_id and its artist_id."""
    return (keep_first(songs.select("title", "artist_name", "duration", "song_id", "artist_id"),
                       ["title", "artist_name", "duration"], ["song_id"]))


def looked_up_plays(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays (one per event) with song and artist ids by exact title, artist
    name and duration; NULL ids when nothing matches."""
    p = plays(log)
    lk = song_lookup(songs)
    cond = ((p["song"] == lk["title"]) & (p["artist"] == lk["artist_name"])
            & (p["length"] == lk["duration"]))
    return p.join(lk, cond, "left").select(
        epoch_ms_to_timestamp(p["ts"]).alias("start_time"),
        F.when(p["userId"] == "", F.lit(None)).otherwise(p["userId"]).alias("user_id"),
        p["level"], lk["song_id"], lk["artist_id"],
        p["sessionId"].alias("session_id"), p["itemInSession"].alias("item_in_session"),
        p["location"], p["userAgent"].alias("user_agent"), lk["title"].alias("_title"))


def songplays_lookup(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Play fact with consecutive ids in (start_time, session, item) order."""
    facts = looked_up_plays(log, songs).drop("_title")
    numbered = consecutive_ids(
        facts, ["start_time", "session_id", "item_in_session"],
        bucket=F.date_trunc("minute", F.col("start_time")), id_col="songplay_id")
    return numbered.select("songplay_id", "start_time", "user_id", "level", "song_id",
                           "artist_id", "session_id", "item_in_session", "location",
                           "user_agent")


def songplays_matched(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct plays of known users matching a song on title and artist name."""
    p = play_rows(log).filter(known_user()).select(
        "song", "artist", "ts", "userId", "level", "sessionId", "location", "userAgent")
    s = songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    joined = p.join(s, (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]), "inner")
    facts = joined.select(
        epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent")).distinct()
    key = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
           "location", "user_agent"]
    return facts.select(unique_row_id().alias("songplay_id"), *key)


def songplays_lake(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays joined to artist ids by name and, independently, to song ids by title."""
    p = plays(log)
    # The artists of a name stay together until the last join, so no pair is shuffled.
    by_name = (songs.select("artist_name", "artist_id").distinct().groupBy("artist_name")
               .agg(F.collect_list(F.struct("artist_id")).alias("artists")))
    by_title = songs.select("title", "song_id").distinct()
    joined = (p.join(by_name, p["artist"] == by_name["artist_name"], "inner")
              .join(by_title, p["song"] == by_title["title"], "inner")
              .select("ts", "userId", "level", "song_id", "sessionId", "itemInSession", "location", "userAgent", F.inline("artists")))
    start = epoch_ms_to_timestamp("ts")
    facts = joined.select(
        start.alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id",
        "artist_id", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "location",
        F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"), F.month(start).alias("month"))
    return facts.select(unique_row_id().alias("songplay_id"), "start_time", "user_id", "level",
                        "song_id", "artist_id", "session_id", "item_in_session", "location",
                        "user_agent", "year", "month")


def songplays_hashed(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays left-joined to songs on title, artist and duration; start cut to
    seconds; id = md5(session id text + 'yyyy-MM-dd HH:mm:ss')."""
    p = plays(log)
    s = songs.dropDuplicates(["song_id"]).select("song_id", "title", "artist_name",
                                                  "duration", "artist_id")
    cond = ((p["song"] == s["title"]) & (p["artist"] == s["artist_name"])
            & (p["length"] == s["duration"]))
    start = epoch_ms_to_second(p["ts"])
    j = p.join(s, cond, "left")
    return j.select(
        F.md5(F.concat(p["sessionId"].cast("string"),
                       F.date_format(start, "yyyy-MM-dd HH:mm:ss"))).alias("songplay_id"),
        start.alias("start_time"), p["userId"].alias("user_id"), p["level"],
        s["song_id"], s["artist_id"], p["sessionId"].alias("session_id"),
        p["itemInSession"].alias("item_in_session"), p["location"],
        p["userAgent"].alias("user_agent"))


# ---------------------------------------------------------------- reports

def _artist_names(songs: DataFrame, artist_ids: DataFrame) -> DataFrame:
    """dim_artists names, computed only for the given (few) artist ids."""
    wanted = songs.join(F.broadcast(artist_ids.select("artist_id")), "artist_id", "left_semi")
    return dim_artists(wanted).select("artist_id", "name")


def top_songs(log: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Most played catalogue songs, labelled ``title(artist name)``.

    A song id fixes its title and artist id (repeated song rows are copies),
    so both ride along in the count; artist names are looked up for the k
    winners only.
    """
    counts = (looked_up_plays(log, songs).filter(F.col("song_id").isNotNull())
              .groupBy("song_id", F.col("_title").alias("title"), "artist_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    best = top_k(counts, [F.col("plays").desc(), F.col("song_id").asc()], k)
    out = best.join(_artist_names(songs, best), "artist_id", "left")
    return out.select("rank", "song_id", paren_label("title", "name").alias("label"),
                      "plays").orderBy("rank")


def top_artists(log: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """Most played catalogue artists."""
    counts = (looked_up_plays(log, songs).filter(F.col("artist_id").isNotNull())
              .groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays")))
    best = top_k(counts, [F.col("plays").desc(), F.col("artist_id").asc()], k)
    return best.join(_artist_names(songs, best), "artist_id", "left") \
        .select("rank", "artist_id", "name", "plays").orderBy("rank")


def top_listeners(log: DataFrame, k: int = 5, by_session: bool = False) -> DataFrame:
    """Users (or user sessions) with the most plays."""
    p = plays(log).filter(known_user())
    session = F.col("sessionId") if by_session else F.lit(None).cast("bigint")
    counts = (p.groupBy(F.col("userId").alias("user_id"), session.alias("session_id"))
              .agg(F.count(F.lit(1)).alias("plays")))
    best = top_k(counts, [F.col("plays").desc(), F.col("user_id").asc(),
                          F.col("session_id").asc()], k)
    return best.select("rank", "user_id", "session_id", "plays").orderBy("rank")


def busiest_days(log: DataFrame, k: int = 5) -> DataFrame:
    """Calendar days (UTC) with the most plays."""
    counts = plays(log).groupBy(epoch_ms_to_date("ts").alias("day")) \
        .agg(F.count(F.lit(1)).alias("plays"))
    return top_k(counts, [F.col("plays").desc(), F.col("day").asc()], k) \
        .select("rank", "day", "plays").orderBy("rank")


def activity_by_hour(log: DataFrame) -> DataFrame:
    """Distinct play instants per UTC hour of day."""
    instants = play_rows(log).select("ts").distinct()
    return instants.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("instants"))


def plays_by_level(log: DataFrame) -> DataFrame:
    """Plays (not users) per subscription tier."""
    return plays(log).groupBy("level").agg(F.count(F.lit(1)).alias("plays"))


def level_changers(log: DataFrame) -> DataFrame:
    """Users whose plays carry two or more tiers."""
    return (play_rows(log).filter(known_user())
            .groupBy(F.col("userId").alias("user_id"))
            .agg(F.count_distinct("level").alias("levels"))
            .filter(F.col("levels") >= 2))


def level_boundary_plays(log: DataFrame) -> DataFrame:
    """For users with both tiers: the last free play and the first paid play."""
    p = plays(log).filter(known_user() & F.col("level").isin("free", "paid")).select(
        "userId", "level", "ts", "sessionId", "itemInSession", "song", "artist")
    order = F.struct("ts", "sessionId", "itemInSession", "song", "artist")
    per_user = p.groupBy("userId").agg(
        F.max(F.when(F.col("level") == "free", order)).alias("last_free"),
        F.min(F.when(F.col("level") == "paid", order)).alias("first_paid"))
    both = per_user.filter(F.col("last_free").isNotNull() & F.col("first_paid").isNotNull())
    rows = both.select("userId", F.explode(F.array(
        F.struct(F.lit("free").alias("level"), F.col("last_free").alias("p")),
        F.struct(F.lit("paid").alias("level"), F.col("first_paid").alias("p")))).alias("r"))
    return rows.select(F.col("userId").alias("user_id"), F.col("r.level").alias("level"),
                       epoch_ms_to_timestamp(F.col("r.p.ts")).alias("start_time"),
                       F.col("r.p.sessionId").alias("session_id"),
                       F.col("r.p.itemInSession").alias("item_in_session"),
                       F.col("r.p.song").alias("song"), F.col("r.p.artist").alias("artist"))


def users_by_level_gender(log: DataFrame) -> DataFrame:
    """User-tier records per ``level(gender)`` label."""
    recs = play_rows(log).filter(known_user()).select("userId", "level", "gender").distinct()
    return recs.groupBy(paren_label("level", "gender").alias("label")) \
        .agg(F.count(F.lit(1)).alias("users"))


def top_artist_locations(songs: DataFrame, k: int = 3) -> DataFrame:
    """Artist locations with the most songs, blank locations ignored."""
    s = dim_songs(songs).select("song_id", "artist_id")
    a = dim_artists(songs).select("artist_id", "location").filter(~is_blank("location"))
    counts = s.join(a, "artist_id").groupBy("location").agg(F.count(F.lit(1)).alias("songs"))
    return top_k(counts, [F.col("songs").desc(), F.col("location").asc()], k) \
        .select("rank", "location", "songs").orderBy("rank")


def user_listen(log: DataFrame, plays_only: bool = False) -> DataFrame:
    """Paid and free event counts for users with events on both tiers."""
    ev = log.filter(known_user())
    if plays_only:
        ev = ev.filter(F.col("page") == PLAY_PAGE)
    ev = ev.dropDuplicates(EVENT_KEY)
    return (ev.groupBy(F.col("userId").alias("user_id"))
            .agg(F.count_if(F.col("level") == "paid").alias("paid_events"),
                 F.count_if(F.col("level") == "free").alias("free_events"))
            .filter((F.col("paid_events") > 0) & (F.col("free_events") > 0)))


def titles_per_artist(songs: DataFrame) -> DataFrame:
    """Each artist's distinct titles, sorted and joined with ', '."""
    pairs = songs.filter(F.col("artist_id").isNotNull()).select("artist_id", "title").distinct()
    return pairs.groupBy("artist_id").agg(
        F.array_sort(F.collect_list("title")).alias("_t")) \
        .select("artist_id",
                F.when(F.size("_t") > 0, F.array_join("_t", ", ")).alias("titles"),
                F.size("_t").cast("long").alias("n_titles"))


def plays_by_weekday_level(log: DataFrame) -> DataFrame:
    """Plays per weekday (Monday = 1) with one count column per tier; a weekday
    with plays only at other tiers shows zeros."""
    wd = weekday_monday_one(epoch_ms_to_timestamp("ts")).alias("weekday")
    return plays(log).groupBy(wd).agg(
        F.count_if(F.col("level") == "free").cast("long").alias("free"),
        F.count_if(F.col("level") == "paid").cast("long").alias("paid"))


def daily_listeners_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct listeners per UTC day, estimated with HyperLogLog++."""
    return (play_rows(log).filter(known_user())
            .groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("userId", rsd).cast("long").alias("listeners")))


def session_length_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of plays per session, by the tier of the first play."""
    sessions = plays(log).groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("level", "itemInSession").alias("level"))
    q = F.percentile_approx("n", [0.25, 0.5, 0.75], accuracy)
    return sessions.groupBy("level").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")) \
        .select("level", "sessions", *[F.col("_q")[i].cast("long").alias(n)
                                       for i, n in enumerate(["p25", "p50", "p75"])])


def event_phase(log: DataFrame, marker: str = "Submit Downgrade",
                bucket_seconds: int = 3600) -> DataFrame:
    """Per event of a known user: how many of that user's marker events fall at
    or after it.

    A user's events are split into time buckets.  Markers in later buckets
    are summed over the small table of per-(user, bucket) marker counts; only
    the within-bucket part needs a window over events, so one very active
    user is spread over many tasks instead of one.
    """
    ev = log.filter(known_user()).dropDuplicates(EVENT_KEY).select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "page",
        F.floor(F.col("ts") / F.lit(bucket_seconds * 1000)).alias("_b"),
        (F.col("page") == F.lit(marker)).cast("int").alias("_m"))
    buckets = ev.groupBy("user_id", "_b").agg(F.sum("_m").alias("_c"))
    after = buckets.select(
        "user_id", "_b",
        F.coalesce(F.sum("_c").over(Window.partitionBy("user_id").orderBy(F.col("_b").desc())
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_after"))
    within = ev.withColumn("_in", F.sum("_m").over(
        Window.partitionBy("user_id", "_b").orderBy(F.col("ts").desc())
        .rangeBetween(Window.unboundedPreceding, 0)))
    return (within.join(after, ["user_id", "_b"])
            .select("user_id", "session_id", "item_in_session", "ts", "page",
                    (F.col("_in") + F.col("_after")).cast("long").alias("phase")))


def duplicate_log_events(log: DataFrame) -> DataFrame:
    """Events delivered more than once, with their copy count and first file."""
    return (log.groupBy(F.col("sessionId").alias("session_id"),
                        F.col("itemInSession").alias("item_in_session"))
            .agg(F.count(F.lit(1)).alias("copies"), F.min("source_file").alias("source_file"))
            .filter(F.col("copies") >= 2))


def catalog_play_coverage(log: DataFrame, songs: DataFrame) -> DataFrame:
    """(title, artist) pairs only in the catalogue, only in plays, or in both."""
    cat = songs.select("title", F.col("artist_name").alias("artist")).distinct() \
        .withColumn("_c", F.lit(True))
    pl = (plays(log).filter(F.col("song").isNotNull() & F.col("artist").isNotNull())
          .groupBy(F.col("song").alias("title"), "artist").agg(F.count(F.lit(1)).alias("plays")))
    j = cat.join(pl, ["title", "artist"], "full")
    side = (F.when(F.col("_c") & F.col("plays").isNotNull(), "both")
            .when(F.col("_c"), "catalog_only").otherwise("plays_only"))
    return j.select("title", "artist", side.alias("side"),
                    F.coalesce("plays", F.lit(0)).cast("long").alias("plays"))


# ---------------------------------------------------------------- jobs over a folder

def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def dim_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per song_id with title, artist id, year and duration, unchanged."""
    return dim_songs(_t(spark, tables_dir).song_records)


def dim_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per artist_id; attributes from the artist's smallest song_id."""
    return dim_artists(_t(spark, tables_dir).song_records)


def dim_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user; names, gender and tier from the user's latest play."""
    return dim_users(_t(spark, tables_dir).listen_log)


def dim_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct play instant (UTC, milliseconds) with its calendar parts."""
    return dim_time(_t(spark, tables_dir).listen_log)


def songplays_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play fact with consecutive ids in (start_time, session, item) order."""
    t = _t(spark, tables_dir)
    return songplays_lookup(t.listen_log, t.song_records)


def songplays_matched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plays of known users matching a song on title and artist name."""
    t = _t(spark, tables_dir)
    return songplays_matched(t.listen_log, t.song_records)


def songplays_hashed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays left-joined to songs on title, artist and duration; start cut to seconds; id =
    md5(session id text + 'yyyy-MM-dd HH:mm:ss')."""
    t = _t(spark, tables_dir)
    return songplays_hashed(t.listen_log, t.song_records)


def top_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most played catalogue songs, labelled ``title(artist name)``."""
    t = _t(spark, tables_dir)
    return top_songs(t.listen_log, t.song_records)


def top_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most played catalogue artists."""
    t = _t(spark, tables_dir)
    return top_artists(t.listen_log, t.song_records)


def top_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users (or user sessions) with the most plays."""
    return top_listeners(_t(spark, tables_dir).listen_log)


def busiest_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days (UTC) with the most plays."""
    return busiest_days(_t(spark, tables_dir).listen_log)


def activity_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct play instants per UTC hour of day."""
    return activity_by_hour(_t(spark, tables_dir).listen_log)


def plays_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays (not users) per subscription tier."""
    return plays_by_level(_t(spark, tables_dir).listen_log)


def level_changers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose plays carry two or more tiers."""
    return level_changers(_t(spark, tables_dir).listen_log)


def level_boundary_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For users with both tiers: the last free play and the first paid play."""
    return level_boundary_plays(_t(spark, tables_dir).listen_log)


def users_by_level_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-tier records per ``level(gender)`` label."""
    return users_by_level_gender(_t(spark, tables_dir).listen_log)


def top_artist_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist locations with the most songs, blank locations ignored."""
    return top_artist_locations(_t(spark, tables_dir).song_records)


def user_listen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid and free event counts for users with events on both tiers."""
    return user_listen(_t(spark, tables_dir).listen_log)


def titles_per_artist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's distinct titles, sorted and joined with ', '."""
    return titles_per_artist(_t(spark, tables_dir).song_records)


def plays_by_weekday_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per weekday (Monday = 1) with one count column per tier; a weekday with plays only
    at other tiers shows zeros."""
    return plays_by_weekday_level(_t(spark, tables_dir).listen_log)


def daily_listeners_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners per UTC day, estimated with HyperLogLog++."""
    return daily_listeners_approx(_t(spark, tables_dir).listen_log)


def session_length_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of plays per session, by the tier of the first play."""
    return session_length_quantiles_approx(_t(spark, tables_dir).listen_log)


def event_phase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event of a known user: how many of that user's marker events fall at or after it."""
    return event_phase(_t(spark, tables_dir).listen_log)


def duplicate_log_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered more than once, with their copy count and first file."""
    return duplicate_log_events(_t(spark, tables_dir).listen_log)


def catalog_play_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, artist) pairs only in the catalogue, only in plays, or in both."""
    t = _t(spark, tables_dir)
    return catalog_play_coverage(t.listen_log, t.song_records)
