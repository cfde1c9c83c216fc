"""Operators and column functions against brute-force Python on small invented rows."""

from __future__ import annotations

import math
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from starlathe.functions.geo import EARTH_RADIUS_KM
from starlathe.functions.similarity import ratio
from starlathe.functions.text import keyword_label, strip_tags, title_case
from starlathe.operators.rows import band_label, consecutive_ids, keep_first, keep_latest, top_k
from starlathe.plans.locations import geocode_points


def test_consecutive_ids_match_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(7)
    out = consecutive_ids(df, ["a", "b", "c"], bucket=F.floor(F.col("a") / 10), id_col="id")
    got = sorted((r["id"], r["a"], r["b"], r["c"]) for r in out.collect())
    want = [(i + 1, *r) for i, r in enumerate(sorted(rows))]
    assert got == want


def test_keep_first_and_latest(spark):
    rows = [("k1", 3, "x"), ("k1", 1, "y"), ("k2", 5, None), ("k2", 5, "z"), ("k3", None, "n")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    first = {r["k"]: (r["o"], r["v"]) for r in keep_first(df, ["k"], ["o"]).collect()}
    latest = {r["k"]: (r["o"], r["v"]) for r in keep_latest(df, ["k"], ["o"]).collect()}
    assert first["k1"] == (1, "y") and latest["k1"] == (3, "x")
    assert latest["k2"][0] == 5 and first["k3"] == (None, "n")


def test_top_k_ranks_with_tie_break(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "g string, n int")
    out = top_k(df, [F.col("n").desc(), F.col("g").asc()], 3).orderBy("rank").collect()
    assert [(r["rank"], r["g"]) for r in out] == [(1, "c"), (2, "a"), (3, "b")]


def test_band_labels(spark):
    df = spark.createDataFrame([(x,) for x in [-1, 0, 17, 18, 54, 55, 69, 70, 99, None]], "a int")
    got = [r["b"] for r in df.select(band_label(F.col("a"), [0, 18, 30, 40, 55, 70]).alias("b")).collect()]
    assert got == [None, "0-18", "0-18", "18-30", "40-55", "55-70", "55-70", "70+", "70+", None]


@lru_cache(maxsize=None)
def _lcs(a: str, b: str) -> int:
    if not a or not b:
        return 0
    if a[0] == b[0]:
        return 1 + _lcs(a[1:], b[1:])
    return max(_lcs(a[1:], b), _lcs(a, b[1:]))


def test_similarity_score_is_rounded_lcs_ratio():
    rng = random.Random(3)
    for _ in range(300):
        a = "".join(rng.choice("abc d-") for _ in range(rng.randint(0, 8)))
        b = "".join(rng.choice("abc d.") for _ in range(rng.randint(0, 8)))
        pa = "".join(ch if ch.isalnum() or ch == "_" else " " for ch in a.lower()).strip()
        pb = "".join(ch if ch.isalnum() or ch == "_" else " " for ch in b.lower()).strip()
        want = 0 if not pa or not pb else round(200 * _lcs(pa, pb) / (len(pa) + len(pb)))
        assert ratio(a, b) == want
    assert ratio("Springfield", "Springfeld") == 95
    assert ratio(None, "x") == 0


def test_title_case_restarts_after_any_non_letter(spark):
    df = spark.createDataFrame([("o'NEIL-smith",), ("3rd street",), ("ÉCOLE",), (None,), ("",)], "s string")
    got = [r["t"] for r in df.select(title_case("s").alias("t")).collect()]
    assert got == ["O'Neil-Smith", "3Rd Street", "École", None, ""]


def test_strip_tags_and_keyword_label(spark):
    df = spark.createDataFrame([("<p>Hi <b>there</b> &amp; a<b</p>", "It's the DOG. and")],
                               "html string, text string")
    r = df.select(strip_tags("html").alias("t"),
                  keyword_label("text", {"its": "pron", "dog": "animal"}).alias("k")).first()
    assert r["t"] == "Hi there &amp; a<b"
    assert r["k"] == "pron"


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


def test_geocode_points_equals_brute_force_nearest(spark):
    rng = random.Random(11)
    places = []
    for i in range(400):
        lat = rng.choice([rng.uniform(-89.9, 89.9), rng.uniform(88, 89.99), rng.uniform(-1, 1)])
        lon = rng.choice([rng.uniform(-180, 180), rng.uniform(179.5, 180), rng.uniform(-180, -179.5)])
        places.append((i, f"P{i}", lat, lon, "c", "city", "st", "co"))
    pts = [(f"A{i}", p[2] + rng.uniform(-0.2, 0.2), ((p[3] + rng.uniform(-0.3, 0.3) + 180) % 360) - 180)
           for i, p in enumerate(rng.sample(places, 120))]
    pts.append(("far", 0.0, 0.0))
    gz = spark.createDataFrame(places, "place_id long, place_name string, latitude double, longitude double,"
                                       " county string, city string, state string, country string")
    pdf = spark.createDataFrame(pts, "artist_id string, latitude double, longitude double")
    got = {r["artist_id"]: (r["place_id"], r["distance_km"]) for r in geocode_points(pdf, gz, 25.0).collect()}
    for aid, lat, lon in pts:
        best = min(((_haversine(lat, lon, p[2], p[3]), p[0]) for p in places))
        if best[0] <= 25.0:
            assert got[aid][0] == best[1]
            assert math.isclose(got[aid][1], best[0], rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert aid not in got


def test_exact_quantiles_match_sorted_positions(spark):
    from starlathe.operators.quantiles import exact_quantiles
    rng = random.Random(5)
    rows = [("a", float(rng.randint(0, 40))) for _ in range(3000)] + \
           [("b", rng.random() * 1e9) for _ in range(2000)] + [("c", 7.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    # a small accuracy makes the brackets wide enough to exercise the exact pass
    got = {r.g: (r.n, [r[f"q{i}"] for i in range(len(probs))])
           for r in exact_quantiles(df, "g", "v", probs).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        want = []
        for p in probs:
            pos = 1 + p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            want.append(vals[lo - 1] + (pos - lo) * (vals[hi - 1] - vals[lo - 1]))
        assert got[g][0] == n
        assert all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9) for x, y in zip(got[g][1], want))


def test_exact_quantiles_of_frequent_odd_and_missing_values(spark):
    from starlathe.operators.quantiles import exact_quantiles
    inf, nan = float("inf"), float("nan")
    groups = {"frequent": [5.0] * 6000 + [i / 7 for i in range(4001)], "at the edge": [0.0] * 2500 + [1.0 + i for i in range(7501)],
              "signed": [-0.0, 0.0, 0.0, -1.0], "endless": [-inf, 1.0, 2.0, inf, nan], "pair": [3.0, 4.0], "none": [None]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double").repartition(5)
    got = {r.g: tuple(r)[1:] for r in exact_quantiles(df, "g", "v", [0.75, 0.25, 0.5]).collect()}
    at = lambda g: tuple(sorted(groups[g])[i] for i in (7500, 2500, 5000))
    assert got == {"frequent": (10001, *at("frequent")), "at the edge": (10001, *at("at the edge")),
                   "signed": (4, 0.0, -0.25, 0.0), "endless": (5, inf, 1.0, 2.0), "pair": (2, 3.75, 3.25, 3.5)}


def test_exact_quantiles_compare_a_value_with_few_cut_points(spark):
    from starlathe.operators.quantiles import exact_quantiles
    df = spark.createDataFrame([("a", 1.0)], "g string, v double")
    plan = exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75])._jdf.queryExecution().executedPlan().toString()
    assert "lambda" not in plan  # a function called for each value and cut point is not compiled
    assert "_cuts#" in plan and "[5]" in plan and "[6]" not in plan


def test_location_normalisation_rules(spark):
    from starlathe.plans.locations import normalize_artist_locations
    rows = [("a1", "http://band.example/x"), ("a2", "Springfield [Downtown]"), ("a3", "Lyon / France"),
            ("a4", "Paris - Ile - France"), ("a5", "  SALEM, OR  "), ("a6", "Bos#ton!!, MA"),
            ("a7", "Austin, Te…"), ("a8", "Dallas, Texas"), ("a9", None), ("b1", "  ")]
    rows += [("b2", "Springfeld, IL"), ("b3", "Berlin, G..."), ("b4", "Hambug, Germany"), ("b5", "Sallem, Oregon")]
    df = spark.createDataFrame(rows, "artist_id string, location string")
    # "Hambug" could be either of two places, so it stays.
    places = spark.createDataFrame([("Springfield", "IL", "US"), ("Hamburg", "HH", "Germany"), ("Humbug", "AZ", "US"), ("Salem", "Oregon", None)],
                                   "city string, state string, country string")
    got = {r.artist_id: r.normalized for r in normalize_artist_locations(df, places).collect()}
    assert got == {"a1": None, "a2": "Downtown, Springfield", "a3": "Lyon, France",
                   "a4": "Paris, France", "a5": "Salem, OR", "a6": "Boston, MA",
                   "a7": "Austin, Texas", "a8": "Dallas, Texas", "a9": None, "b1": None,
                   "b2": "Springfield, IL", "b3": "Berlin, Germany", "b4": "Hambug, Germany",
                   "b5": "Salem, Oregon"}


def test_sort_with_null_placement(spark):
    from starlathe.operators.rows import rows_in_order, sort_rows
    df = spark.createDataFrame([(1, "b"), (None, "a"), (2, None), (2, "a")], "x int, y string")
    got = [(r.x, r.y) for r in sort_rows(df, [("x", False, False), ("y", True, True)]).collect()]
    assert got == [(2, None), (2, "a"), (1, "b"), (None, "a")]
    assert [(r.x, r.y) for r in rows_in_order(df, [("x", True, True)], 1).collect()] == [(None, "a")]


def test_enrichment_places_artists_in_several_ways(spark):
    import uuid

    from starlathe.plans.locations import artists_by_country, enrich_artist_locations
    songs = [("s1", "A", "by point", None, 45.01, 5.0), ("s2", "B", "by name", "salem / OR", None, None),
             ("s3", "C", "as written", "St. Mary's, GA", None, None), ("s4", "D", "by city", "Old Town, Lyon", None, None),
             ("s5", "E", "filled", " ", None, None), ("s6", "E", "filled", "Salem, OR", None, None), ("s7", "F", "nowhere", "Atlantis", None, None)]
    songs = spark.createDataFrame(songs, "song_id string, artist_id string, artist_name string, artist_location string,"
                                  " artist_latitude double, artist_longitude double")
    places = [(1, "Lyon, FR", 45.0, 5.0, None, "Lyon", "FR", "France"), (2, "Salem, OR", 44.9, -123.0, None, "Salem", "OR", "US"),
              (3, "St. Mary's, GA", 30.7, -81.5, None, "St. Mary's", "GA", "US"), (4, "Salem, MA", 42.5, -70.9, None, "Salem", "MA", "US")]
    places = spark.createDataFrame(places, "place_id long, place_name string, latitude double, longitude double,"
                                   " county string, city string, state string, country string")
    out = enrich_artist_locations(songs, places, f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}").collect()
    assert {r.artist_id: (r.method, r.place_id) for r in out} == {
        "A": ("coordinates", 1), "B": ("name", 2), "C": ("name", 3), "D": ("name", 1), "E": ("name", 2), "F": (None, None)}
    top = artists_by_country(spark.createDataFrame(out, "artist_id string, name string, location string, normalized string, method string, place_id long,"
                                                   " city string, county string, state string, country string, latitude double, longitude double"), k=2)
    assert [tuple(r) for r in top.collect()] == [(1, "US", 3), (2, "France", 2)]


def test_subsequence_length_equals_the_plain_table():
    from starlathe.functions.similarity import lcs_length
    rng = random.Random(4)
    for _ in range(500):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(12))) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert lcs_length(a, b) == table[-1][-1]
