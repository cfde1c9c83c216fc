"""File-stream loads: the result equals the batch job whatever the batch split,
and a restart with the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starlathe.plans import music
from starlathe.sources.tables import Tables
from starlathe.streaming.plays import ingest_plays, upsert_users


def _land(spark, log, folder):
    log.withColumn("day_file", F.col("source_file")).repartition("day_file") \
        .write.mode("overwrite").partitionBy("day_file").parquet(folder)


def test_ingest_and_user_upsert_equal_batch_jobs(spark, sf_small):
    t = Tables(spark, sf_small)
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    _land(spark, t.listen_log, f"{work}/landing")
    cols = ["session_id", "item_in_session", "start_time", "user_id", "level", "song_id",
            "artist_id", "location", "user_agent"]
    fact = ingest_plays(spark, f"{work}/landing", t.song_records, f"{work}/fact", f"{work}/ck1", 4)
    want = music.songplays_lookup(t.listen_log, t.song_records).select(*cols)
    assert sorted(map(tuple, fact.select(*cols).collect())) == sorted(map(tuple, want.collect()))
    users = upsert_users(spark, f"{work}/landing", f"{work}/users", f"{work}/ck2", 1)
    again = upsert_users(spark, f"{work}/landing", f"{work}/users", f"{work}/ck2", 1)
    dim = sorted(map(tuple, music.dim_users(t.listen_log).collect()))
    assert sorted(map(tuple, users.collect())) == dim == sorted(map(tuple, again.collect()))


def test_late_older_rows_do_not_replace_newer(spark):
    # Made-up play events: user 7 plays paid at t=200, then a late file brings an older free play.
    cols = ("artist string, auth string, firstName string, gender string, itemInSession bigint,"
            " lastName string, length double, level string, location string, method string,"
            " page string, registration double, sessionId bigint, song string, status bigint,"
            " ts bigint, userAgent string, userId string, source_file string")
    new = [("a", "Logged In", "Ann", "F", 1, "Lee", 1.0, "paid", "x", "PUT", "NextSong", 0.0, 5, "s",
            200, 200, "ua", "7", "day1")]
    old = [("a", "Logged In", "Ann", "F", 0, "Lee", 1.0, "free", "x", "PUT", "NextSong", 0.0, 4, "s",
            200, 100, "ua", "7", "day2")]
    work = tempfile.mkdtemp(prefix="late-", dir=spark.conf.get("spark.checkpoint.dir"))
    spark.createDataFrame(new, cols).write.parquet(f"{work}/landing/a")
    upsert_users(spark, f"{work}/landing", f"{work}/users", f"{work}/ck", 1)
    spark.createDataFrame(old, cols).write.parquet(f"{work}/landing/b")
    out = upsert_users(spark, f"{work}/landing", f"{work}/users", f"{work}/ck", 1).collect()
    assert [(r.user_id, r.level) for r in out] == [(7, "paid")]
