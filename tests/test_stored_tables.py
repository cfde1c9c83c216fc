"""Loads that store tables, run again or in another order."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from starlathe.plans import music, music_loads, rental, star_layouts
from starlathe.plans.music_loads import ConstraintViolation
from starlathe.sources.sinks import read_latest
from starlathe.sources.tables import Tables
from starlathe.streaming.plays import ingest_plays

import pytest


def folder(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_second_erasure_reads_the_stored_log(spark, sf_small):
    log, root = Tables(spark, sf_small).listen_log, folder(spark)
    music_loads.delete_user_rows(log, ["10"], root).collect()
    report = music_loads.delete_user_rows(read_latest(spark, root, log.schema), ["26"], root).collect()
    want = log.filter(~F.col("userId").isin("10", "26"))
    assert rows(read_latest(spark, root)) == rows(want)
    assert sum(r.rows_kept for r in report) == want.count()
    assert sum(r.rows_deleted for r in report) == log.filter("userId = '26'").count()


def test_a_rerun_with_fewer_years_leaves_no_old_ones(spark, sf_small):
    t, out = Tables(spark, sf_small), folder(spark)
    music_loads.music_lake(t.song_records, t.listen_log, out)
    few = t.song_records.filter("year > 2000")
    counts = {r.table_name: r.row_count for r in music_loads.music_lake(few, t.listen_log, out).collect()}
    assert spark.read.parquet(f"{out}/songs").count() == counts["songs"] == few.dropDuplicates(["song_id"]).count()


def test_stream_goes_on_after_a_file_without_plays(spark, sf_small):
    t, work = Tables(spark, sf_small), folder(spark)
    t.listen_log.filter("page = 'Home'").coalesce(1).write.parquet(f"{work}/landing/a")
    assert ingest_plays(spark, f"{work}/landing", t.song_records, f"{work}/fact", f"{work}/ck").count() == 0
    t.listen_log.coalesce(1).write.parquet(f"{work}/landing/b")
    fact = ingest_plays(spark, f"{work}/landing", t.song_records, f"{work}/fact", f"{work}/ck")
    assert fact.count() == music.plays(t.listen_log).count()


def test_plays_find_songs_stored_by_an_earlier_or_later_run(spark, sf_small):
    t = Tables(spark, sf_small)
    want = rows(music.songplays_lookup(t.listen_log, t.song_records))
    none, silent = t.song_records.limit(0), t.listen_log.limit(0)
    for runs in ([(t.song_records, silent), (none, t.listen_log)], [(none, t.listen_log), (t.song_records, silent)]):
        root = folder(spark)
        for version, (songs, log) in enumerate(runs, 1):
            music_loads.music_row_upsert(songs, log, root, version)
        assert rows(read_latest(spark, f"{root}/songplays")) == want


def test_a_bad_song_record_stops_the_load(spark, sf_small):
    t, root = Tables(spark, sf_small), folder(spark)
    bad = t.song_records.withColumn("duration", F.when(F.col("year") > 2000, -1.0).otherwise(F.col("duration")))
    with pytest.raises(ConstraintViolation, match="duration_positive"):
        music_loads.music_row_upsert(bad, t.listen_log, root)
    assert read_latest(spark, f"{root}/users") is None


@pytest.mark.parametrize("tables", ["sf_small", "odd_tables"])
def test_star_gives_the_revenue_of_the_normalised_tables(spark, tables, request):
    t = Tables(spark, request.getfixturevalue(tables))
    star = rental.revenue_title_city_month_star(rental.rental_star(t, folder(spark)), t)
    cents = lambda df: {r[:3]: None if r.revenue is None else round(r.revenue, 2) for r in df.collect()}
    want = cents(rental.revenue_title_city_month(t))
    got = cents(star)
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] or abs(got[k] - want[k]) < 0.02 for k in want)


def test_layouts_agree_and_the_placed_join_needs_no_shuffle(spark, sf_small, capsys):
    t = Tables(spark, sf_small)
    got = {(r["query"], r["layout"]): r for r in star_layouts.compare_layouts(t, folder(spark)).collect()}
    assert len(got) == 8 and all(r.seconds >= 0 for r in got.values())
    for query in star_layouts.QUERIES:
        a, b = got[query, "dist"], got[query, "nodist"]
        assert a.result_rows == b.result_rows and a.revenue == pytest.approx(b.revenue)
    star = star_layouts.store_together(t, folder(spark), buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star.lineitem.join(star.part, F.col("l_partkey") == F.col("p_partkey")).explain()
        assert "Exchange" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_play_fact_is_paired_after_the_last_shuffle_and_written_unsorted(spark, sf_small):
    t = Tables(spark, sf_small)
    plan = music.songplays_lake(t.listen_log, t.song_records)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate inline(artists") < plan.index("Join")
    key, out = "spark.sql.maxConcurrentOutputFileWriters", folder(spark)
    before = spark.conf.get(key)
    lake = music_loads.songplays_lake_written(t.listen_log, t.song_records, out)
    assert spark.conf.get(key) == before
    assert lake.count() == music.songplays_lake(t.listen_log, t.song_records).count()


@pytest.mark.parametrize("report", [rental.ssb_brand_revenue, rental.ssb_city_revenue])
def test_order_lines_are_cut_to_the_suppliers_before_any_shuffle(spark, sf_small, report):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report(Tables(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [l_suppkey" in plan
