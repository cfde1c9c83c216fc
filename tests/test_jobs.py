"""Whole jobs: round trips, reruns, equivalences and brute-force checks."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starlathe.functions.similarity import ratio
from starlathe.plans import arrivals as a
from starlathe.plans import arrivals_loads as al
from starlathe.plans import bikes, demographics, music, music_loads, rental
from starlathe.sources.tables import Tables


def _tmp(spark) -> str:
    return tempfile.mkdtemp(prefix="job-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_demographics_population_matches_python(spark):
    # Invented cities: 'Sprngfield' is one letter short of a zip city, 'Xyz' matches nothing,
    # 'lowell' differs only in case; the two Springfield rows must merge.
    demo_rows = [
        ("Springfield", "MA", 35.0, 10, 12, 22, 1, 2, 2.5, "MA", "White", 5),
        ("Sprngfield", "MA", 37.0, 5, 5, 10, 1, 1, 3.5, "MA", "Asian", 3),
        ("Xyz", "MA", 30.0, 1, 1, 2, None, 0, 2.0, "MA", "White", 1),
        ("lowell", "MA", 31.0, 4, 4, 8, 0, 0, 2.0, "MA", "White", 2),
        ("Bad", "MA", 31.0, 4, 4, 9, 0, 0, 2.0, "MA", "White", 2),
    ]
    zip_rows = [(1, 0.0, 0.0, "Springfield", "MA", "M", 1, 1.0, 1, "c"),
                (2, 0.0, 0.0, "Lowell", "MA", "M", 1, 1.0, 1, "c"),
                (3, 0.0, 0.0, "Springfield", "IL", "I", 1, 1.0, 1, "c")]
    demo = spark.createDataFrame(demo_rows, demographics_schema())
    zips = spark.createDataFrame(zip_rows, zip_schema())
    got = {(r["city"], r["state_code"]): r for r in
           demographics.demographics_population(demo, zips).collect()}
    assert set(got) == {("Springfield", "MA"), ("Xyz", "MA"), ("Lowell", "MA")}
    assert got[("Springfield", "MA")]["total_population"] == 32
    assert math.isclose(got[("Springfield", "MA")]["median_age"], 36.0)
    assert ratio("lowell", "Lowell") == 100


def demographics_schema() -> str:
    return ("city string, state string, median_age double, male_population int, female_population int,"
            " total_population int, number_of_veterans int, foreign_born int,"
            " average_household_size double, state_code string, race string, count int")


def zip_schema() -> str:
    return ("zip int, lat double, lng double, city string, state_id string, state_name string,"
            " population int, density double, county_fips int, county_name string")


def test_daily_listeners_within_five_percent(spark, sf_mid):
    log = Tables(spark, sf_mid).listen_log
    exact = {r["day"]: r["n"] for r in log.filter((F.col("page") == "NextSong") & (F.col("userId") != ""))
             .groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
             .agg(F.count_distinct("userId").alias("n")).collect()}
    approx = {r["day"]: r["listeners"] for r in music.daily_listeners_approx(log).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(0.05 * n, 1)


def test_session_quantiles_within_one_percent_rank(spark, sf_mid):
    log = Tables(spark, sf_mid).listen_log
    plays = music.plays(log)
    sizes = defaultdict(list)
    per = plays.groupBy("sessionId").agg(F.count(F.lit(1)).alias("n"),
                                         F.min_by("level", "itemInSession").alias("level")).collect()
    for r in per:
        sizes[r["level"]].append(r["n"])
    for r in music.session_length_quantiles_approx(log).collect():
        vals = sorted(sizes[r["level"]])
        assert r["sessions"] == len(vals)
        for p, q in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            target = p * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_month_incremental_equals_full_clean_and_resumes(spark, sf_small):
    t = Tables(spark, sf_small)
    dicts = a.Dictionaries(t.code_labels, t.airports, t.intl_airports)
    full = Counter(r["source_file"] for r in
                   a.clean_arrival_rows(t.arrival_records.select("*"), dicts)
                   .join(t.arrival_records.select(F.col("cicid").cast("bigint").alias("cicid"),
                                                  "source_file").distinct(), "cicid").collect())
    store = _tmp(spark)
    files = sorted(r[0] for r in t.arrival_records.select("source_file").distinct().collect())
    al.load_months(t.arrival_records, dicts, store, files=files[:3])  # a run stopped after three months
    out = {r["source_file"]: r["rows_loaded"] for r in
           al.load_months(t.arrival_records, dicts, store).collect()}
    again = {r["source_file"]: r["rows_loaded"] for r in
             al.load_months(t.arrival_records, dicts, store, files=files[:2], reload=True).collect()}
    assert out == dict(full) == again


def test_bike_backfill_reruns_store_each_trip_once(spark, sf_small):
    trips = Tables(spark, sf_small).bike_trips
    table = _tmp(spark) + "/trips"
    first = {(r["year"], r["month"]): r["trips"] for r in
             bikes.backfill_trips(trips, table, "2018-01", "2018-12").collect()}
    bikes.backfill_trips(trips, table, "2018-06", "2019-12").collect()
    final = {(r["year"], r["month"]): r["trips"] for r in
             bikes.backfill_trips(trips, table, "2018-01", "2019-12").collect()}
    source = {(r["y"], r["m"]): r["n"] for r in trips.groupBy(
        F.year("start_time").alias("y"), F.month("start_time").alias("m")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert final == source
    assert all(first[k] == source[k] for k in first)


def test_row_upsert_is_idempotent_and_equals_users_dimension(spark, sf_small):
    t = Tables(spark, sf_small)
    root = _tmp(spark)
    once = sorted(tuple(r) for r in music_loads.music_row_upsert(t.song_records, t.listen_log, root, 1).collect())
    twice = sorted(tuple(r) for r in music_loads.music_row_upsert(t.song_records, t.listen_log, root, 2).collect())
    dim = sorted(tuple(r) for r in music.dim_users(t.listen_log).collect())
    assert once == twice == dim
    from starlathe.sources.sinks import read_appended, read_latest
    stored_plays = read_latest(spark, f"{root}/songplays")
    assert stored_plays.count() == music.plays(t.listen_log).count()
    assert read_appended(spark, f"{root}/songs").count() == music.dim_songs(t.song_records).count()


def test_delete_log_rows_counts_and_rewrite(spark, sf_small):
    log = Tables(spark, sf_small).listen_log
    root = _tmp(spark) + "/log"
    users = [r["userId"] for r in log.filter(F.col("userId") != "").select("userId").distinct().limit(2).collect()]
    report = {r["source_file"]: (r["rows_kept"], r["rows_deleted"]) for r in
              music_loads.delete_user_rows(log, users, root).collect()}
    rows = log.select("source_file", "userId").collect()
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        want[r["source_file"]][1 if r["userId"] in users else 0] += 1
    assert report == {k: tuple(v) for k, v in want.items()}


def test_compaction_keeps_rows(spark, sf_small):
    songs = Tables(spark, sf_small).song_records
    out = music_loads.compact_records(songs, _tmp(spark) + "/songs", target_rows_per_file=50)
    assert Counter(map(tuple, out.collect())) == Counter(map(tuple, songs.collect()))
    files = [f for f in os.listdir(out.inputFiles()[0].rsplit("/", 1)[0].replace("file:", ""))
             if f.endswith(".parquet")]
    assert len(files) == math.ceil(songs.count() / 50)


def test_sample_is_repeatable_and_distinct(spark, sf_small):
    raw = Tables(spark, sf_small).arrival_records
    s1 = [tuple(r) for r in a.sample_records(raw, 50, seed=5).collect()]
    s2 = [tuple(r) for r in a.sample_records(raw, 50, seed=5).collect()]
    s3 = [tuple(r) for r in a.sample_records(raw, 50, seed=6).collect()]
    assert sorted(s1) == sorted(s2) and len({r[0] for r in s1}) == 50 and sorted(s1) != sorted(s3)


def test_lake_counts_equal_query_counts(spark, sf_small):
    t = Tables(spark, sf_small)
    counts = {r["table_name"]: r["row_count"] for r in
              music_loads.music_lake(t.song_records, t.listen_log, _tmp(spark)).collect()}
    assert counts == {"songs": music.dim_songs(t.song_records).count(),
                      "artists": music.dim_artists(t.song_records).count(),
                      "users": music.dim_users(t.listen_log).count(),
                      "time": music.dim_time(t.listen_log).count(),
                      "songplays": music.songplays_lookup(t.listen_log, t.song_records).count()}


def test_star_and_normalised_revenue_agree(spark, sf_small):
    t = Tables(spark, sf_small)
    fact = rental.rental_star(t, _tmp(spark))
    star = {(r["title"], r["city"], r["month"]): r["revenue"] for r in
            rental.revenue_title_city_month_star(fact, t).collect()}
    norm = {(r["title"], r["city"], r["month"]): r["revenue"] for r in
            rental.revenue_title_city_month(t).collect()}
    assert star.keys() == norm.keys()
    assert all(math.isclose(star[k], norm[k], rel_tol=1e-9) for k in star)
    assert fact.select("sales_key").distinct().count() == fact.count()


def test_cube_equals_grouping_unions(spark, sf_small):
    t = Tables(spark, sf_small)
    cube = rental.revenue_cube(t)
    total = cube.filter(F.col("grouping_id") == 7).first()["revenue"]
    by_month = cube.filter(F.col("grouping_id") == 6).agg(F.sum("revenue")).first()[0]
    assert math.isclose(total, by_month, rel_tol=1e-9)


def test_customer_balance_matches_python(spark, sf_small):
    import datetime as dt
    t = Tables(spark, sf_small)
    as_of = dt.date(1998, 1, 1)
    got = {r["c_custkey"]: r["balance"] for r in rental.customer_balance(t, as_of).collect()}
    orders = {r["o_orderkey"]: r for r in t.orders.collect()}
    want = {r["c_custkey"]: 0.0 for r in t.customer.collect()}
    for o in orders.values():
        if o["o_orderdate"] is not None and o["o_orderdate"].date() <= as_of and o["o_custkey"] in want:
            if o["o_orderstatus"] == "F":
                want[o["o_custkey"]] -= o["o_totalprice"]
    for li in t.lineitem.collect():
        o = orders.get(li["l_orderkey"])
        if o is None or o["o_orderdate"] is None or o["o_orderdate"].date() > as_of or o["o_custkey"] not in want:
            continue
        back = min(li["l_shipdate"].date() if li["l_shipdate"] else as_of, as_of)
        late = max((back - o["o_orderdate"].date()).days - 30, 0)
        want[o["o_custkey"]] += li["l_extendedprice"] * (1 - li["l_discount"]) + late
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-6) for k in got)


def test_film_list_cast_is_sorted_store_names(spark, sf_small):
    t = Tables(spark, sf_small)
    names = {r["s_suppkey"]: r["s_name"] for r in t.supplier.collect()}
    cast = defaultdict(set)
    for r in t.lineitem.select("l_partkey", "l_suppkey").collect():
        if r["l_suppkey"] in names:
            cast[r["l_partkey"]].add(names[r["l_suppkey"]])
    for r in rental.film_list(t).collect():
        want = ", ".join(sorted(cast[r["fid"]])) if cast.get(r["fid"]) else None
        assert r["actors"] == want


def _title(s: str) -> str:
    out, prev_letter = [], False
    for ch in s.lower():
        out.append(ch.upper() if ch.isalpha() and not prev_letter else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def test_demographics_population_equals_brute_force(spark, sf_mid):
    t = Tables(spark, sf_mid)
    demo = [tuple(r) for r in t.city_demographics.select(*demographics.POPULATION_COLUMNS).distinct().collect()]
    zips = [(r.city, r.state_id) for r in t.zip_codes.select("city", "state_id").collect()]
    zip_cities = {c for c, _ in zips}
    by_state = defaultdict(set)
    for c, s in zips:
        by_state[s].add(c)
    rows = [r for r in demo if r[3] is not None and r[4] is not None and r[3] + r[4] == r[5]]
    fixed = {}
    for r in rows:
        city, state = r[0], r[1]
        if city in zip_cities:
            continue
        scored = [(ratio(city, c), c) for c in by_state.get(state, ())]
        scored = [x for x in scored if x[0] >= 80]
        best = min(scored, key=lambda x: (-x[0], x[1]))[1] if scored else city
        fixed[(city, state)] = _title(best)
    groups = defaultdict(list)
    for r in rows:
        groups[(fixed.get((r[0], r[1]), r[0]), r[1])].append(r)
    got = {(r.city, r.state_code): r for r in demographics.demographics_population(
        t.city_demographics, t.zip_codes).collect()}
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        g = got[key]
        assert g.total_population == sum(m[5] for m in members)
        assert math.isclose(g.median_age, sum(m[2] for m in members) / len(members))


PLAYS_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file) AS _rn
                FROM listen_log WHERE page = 'NextSong') WHERE _rn = 1)"""


def _without(rows, idx):
    return [tuple(v for i, v in enumerate(r) if i != idx) for r in rows]


def test_matched_and_lake_facts_equal_sql_apart_from_ids(spark, sf_mid):
    from tests.compare import duckdb_rows, same_rows
    t = Tables(spark, sf_mid)
    matched = music.songplays_matched(t.listen_log, t.song_records).collect()
    assert len({r.songplay_id for r in matched}) == len(matched)
    want = duckdb_rows(sf_mid, """
        SELECT DISTINCT epoch_ms(l.ts), l.userId, l.level, s.song_id, s.artist_id, l.sessionId, l.location, l.userAgent
        FROM listen_log l JOIN song_records s ON l.song = s.title AND l.artist = s.artist_name
        WHERE l.page = 'NextSong' AND l.userId <> ''""")
    ok, why = same_rows(_without(matched, 0), want)
    assert ok, why
    lake = music.songplays_lake(t.listen_log, t.song_records).collect()
    assert len({r.songplay_id for r in lake}) == len(lake)
    want = duckdb_rows(sf_mid, f"""
        SELECT epoch_ms(p.ts), p.userId, p.level, s.song_id, a.artist_id, p.sessionId, p.itemInSession,
               p.location, p.userAgent, year(epoch_ms(p.ts)), month(epoch_ms(p.ts))
        FROM {PLAYS_SQL} p
        JOIN (SELECT DISTINCT artist_name, artist_id FROM song_records) a ON p.artist = a.artist_name
        JOIN (SELECT DISTINCT title, song_id FROM song_records) s ON p.song = s.title""")
    ok, why = same_rows(_without(lake, 0), want)
    assert ok, why


def test_star_fact_equals_sql_apart_from_keys(spark, sf_small):
    from tests.compare import duckdb_rows, same_rows
    t = Tables(spark, sf_small)
    fact = rental.rental_star_fact(t).collect()
    want = duckdb_rows(sf_small, """
        SELECT CAST(strftime(o.o_orderdate, '%Y%m%d') AS INTEGER), o.o_custkey, l.l_partkey, l.l_suppkey, l.l_extendedprice
        FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey""")
    ok, why = same_rows(_without(fact, 0), want)
    assert ok, why


def test_serving_lookups_return_existing_events(spark, sf_small):
    events = music_loads.consolidate_events(Tables(spark, sf_small).listen_log)
    e = events.orderBy("session_id", "item_in_session").first()
    item = music_loads.session_item(events, e.session_id, e.item_in_session).collect()
    assert [(r.artist, r.song) for r in item] == [(e.artist, e.song)]
    playlist = music_loads.session_playlist(events, e.user_id, e.session_id).collect()
    items = [r.item_in_session for r in playlist]
    assert items == sorted(items) and e.item_in_session in items
    listeners = music_loads.song_listeners(events, e.song).collect()
    assert (e.user_id, e.start_time) in {(r.user_id, r.start_time) for r in listeners}
    assert music_loads.session_item(events, -1, -1).count() == 0


def test_stay_quantiles_within_one_percent_rank(spark, sf_mid):
    t = Tables(spark, sf_mid)
    dicts = a.Dictionaries(t.code_labels, t.airports, t.intl_airports)
    clean = a.clean_arrival_rows(t.arrival_records, dicts)
    stays = defaultdict(list)
    for r in clean.filter(F.col("DaysinUS").isNotNull()).select("visit_purpose", "DaysinUS").collect():
        stays[r.visit_purpose].append(r.DaysinUS)
    for r in a.stay_quantiles_approx(clean).collect():
        vals = sorted(stays[r.visit_purpose])
        n = len(vals)
        assert r.stays == n
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in vals
            lo, hi = sum(v < q for v in vals), sum(v <= q for v in vals)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_warehouse_and_hourly_counts(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = {r.table_name: r.row_count for r in
          music_loads.music_warehouse(t.song_records, t.listen_log, _tmp(spark)).collect()}
    assert wh["staging_events"] == t.listen_log.count()
    assert wh["staging_songs"] == t.song_records.count()
    assert wh["songplays"] == music.songplays_matched(t.listen_log, t.song_records).count()
    assert wh["users"] == music.users_distinct(t.listen_log).count()
    hourly = {r.table_name: r.row_count for r in
              music_loads.music_hourly(t.song_records, t.listen_log, _tmp(spark)).collect()}
    assert hourly["songplays"] == music.songplays_hashed(t.listen_log, t.song_records).count()
    assert hourly["time"] == music.songplays_hashed(t.listen_log, t.song_records) \
        .select("start_time").distinct().count()


def test_exact_quantiles_on_arrivals(spark, sf_mid):
    from starlathe.operators.quantiles import exact_quantiles
    from tests.compare import duckdb_rows
    raw = Tables(spark, sf_mid).arrival_records
    long = raw.selectExpr("stack(2, 'admnum', admnum, 'i94bir', i94bir) as (c, v)")
    got = {r.c: (r.q0, r.q1, r.q2) for r in exact_quantiles(long, "c", "v", [0.25, 0.5, 0.75]).collect()}
    for col in ("admnum", "i94bir"):
        want = duckdb_rows(sf_mid, f"SELECT quantile_cont({col}, 0.25), quantile_cont({col}, 0.5), "
                                   f"quantile_cont({col}, 0.75) FROM arrival_records")[0]
        assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(got[col], want))


def test_schema_drift_and_profile_equal_python(spark, odd_tables):
    raw = Tables(spark, odd_tables).arrival_records
    rows = raw.collect()
    cols = [c for c in raw.columns if c != "source_file"]
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        for c in cols:
            w = want[(r["source_file"], c)]
            w[0] += 1
            w[1] += r[c] is not None
    got = {(r.source_file, r.column_name): [r.rows, r.filled] for r in a.schema_drift(raw).collect()}
    assert got == dict(want)
    prof = {r.column_name: r for r in a.profile_columns(raw).collect()}
    for f in raw.schema.fields:
        vals = [r[f.name] for r in rows if r[f.name] is not None]
        p = prof[f.name]
        assert p.non_null == len(vals)
        if f.dataType.simpleString() == "string":
            assert (p.min_length, p.max_length) == ((min(map(len, vals)), max(map(len, vals))) if vals else (None, None))
            assert p.data_type == "string"
        else:
            assert p.min_length is None and p.data_type == "double"


def test_orphan_codes_equal_python(spark, odd_tables):
    t = Tables(spark, odd_tables)
    codes = defaultdict(set)
    for r in t.code_labels.collect():
        if r.code is not None:
            codes[r.dictionary].add(r.code.strip())
    want = Counter()
    for r in t.arrival_records.collect():
        for col, dic in a.ORPHAN_CHECKS:
            v = r[col]
            if v is None:
                continue
            text = str(int(v)) if isinstance(v, float) else v
            if text not in codes[dic]:
                want[(col, text)] += 1
    got = {(r.column_name, r.code): r.rows for r in a.foreign_key_orphans(t.arrival_records, t.code_labels).collect()}
    assert got == dict(want)


def test_loads_rerun_replace_instead_of_append(spark, sf_small):
    t = Tables(spark, sf_small)
    out = _tmp(spark)
    first = {r.table_name: r.row_count for r in music_loads.music_lake(t.song_records, t.listen_log, out).collect()}
    second = {r.table_name: r.row_count for r in music_loads.music_lake(t.song_records, t.listen_log, out).collect()}
    assert first == second
    assert spark.read.parquet(f"{out}/songplays").count() == first["songplays"]
    hourly_out = _tmp(spark)
    h1 = {r.table_name: r.row_count for r in music_loads.music_hourly(t.song_records, t.listen_log, hourly_out).collect()}
    music_loads.music_hourly(t.song_records, t.listen_log, hourly_out).collect()
    assert spark.read.parquet(f"{hourly_out}/songplays").count() == h1["songplays"]


def test_serving_tables_are_unique_and_sorted_in_files(spark, sf_small):
    log = Tables(spark, sf_small).listen_log
    out = _tmp(spark)
    counts = {r.table_name: r.row_count for r in music_loads.session_serving(log, out).collect()}
    events = music_loads.consolidate_events(log)
    for name, (pk, ck, _) in music_loads.SERVING_TABLES.items():
        key = pk + ck
        table = spark.read.parquet(f"{out}/{name}")
        assert table.count() == counts[name] == events.select(*key).distinct().count()
        assert table.select(*key).distinct().count() == counts[name]
        per_file = table.withColumn("_f", F.input_file_name()).collect()
        by_file = defaultdict(list)
        for r in per_file:
            by_file[r["_f"]].append(tuple((r[k] is not None, r[k]) for k in key))
        assert all(rows == sorted(rows) for rows in by_file.values())


def test_loads_fail_on_empty_input(spark, sf_small):
    import pytest
    from starlathe.operators.quality import EmptyTableError
    t = Tables(spark, sf_small)
    with pytest.raises(EmptyTableError):
        bikes.backfill_trips(t.bike_trips, _tmp(spark) + "/trips", "2017-01", "2017-02")
    dicts = a.Dictionaries(t.code_labels, t.airports, t.intl_airports)
    with pytest.raises(EmptyTableError):
        al.load_months(t.arrival_records.filter(F.lit(False)).unionByName(
            t.arrival_records.limit(1).withColumn("matflag", F.lit(None).cast("string"))),
            dicts, _tmp(spark))
    empty_log = t.listen_log.filter(F.col("page") == "no such page")
    with pytest.raises(EmptyTableError):
        music_loads.music_lake(t.song_records, empty_log, _tmp(spark))


def test_song_constraint_gate(spark):
    import pytest
    from starlathe.operators.quality import ConstraintViolation
    schema = ("song_id string, num_songs int, artist_id string, artist_latitude double,"
              " artist_longitude double, artist_location string, artist_name string, title string,"
              " duration double, year int")
    good = spark.createDataFrame([("S1", 1, "A1", None, None, "", "N", "T", 10.0, 0),
                                  ("S1", 1, "A1", None, None, "", "N", "T", 10.0, 0)], schema)
    music_loads.check_song_constraints(good)
    bad = good.unionByName(spark.createDataFrame([("S1", 1, "A1", None, None, "", "N", "T2", -1.0, 1850)], schema))
    report = {r.rule: r.violations for r in music_loads.song_constraint_report(bad).collect()}
    assert report == {"song_id_not_null": 0, "artist_id_not_null": 0, "duration_positive": 1,
                      "year_range": 1, "song_id_unique": 1}
    with pytest.raises(ConstraintViolation):
        music_loads.check_song_constraints(bad)


def test_rewards_window_and_thresholds(spark, sf_mid):
    import datetime as dt

    import pytest
    t = Tables(spark, sf_mid)
    with pytest.raises(ValueError):
        rental.rewards_report(t, dt.date(2000, 6, 15), min_count=0)
    as_of = dt.date(1999, 1, 31)
    got = {r.c_custkey: (r.orders, r.amount) for r in
           rental.rewards_report(t, as_of, min_count=1, min_amount=1.0).collect()}
    names = {r.c_custkey for r in t.customer.collect()}
    per = defaultdict(lambda: [0, 0.0])
    for o in t.orders.collect():
        d = o.o_orderdate
        if d is not None and d.year == 1998 and d.month == 10 and o.o_custkey in names:
            per[o.o_custkey][0] += 1
            per[o.o_custkey][1] += o.o_totalprice or 0.0
    want = {k: v for k, v in per.items() if v[0] > 1 and v[1] > 1.0}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) for k in got)
