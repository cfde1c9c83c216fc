"""Catalog tables while they change, and stamps of changed users, on small invented rows."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from starlathe.plans import catalog_loads as c
from starlathe.sources.catalog import register_files, replace_table, take_up_partitions
from starlathe.sources.tables import LISTEN_LOG


@pytest.fixture
def work(spark):
    return tempfile.mkdtemp(prefix="catalog-", dir=spark.conf.get("spark.checkpoint.dir"))


@pytest.fixture
def database(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    yield name
    c.forget_tables(spark, name)


def test_partitions_written_later_are_taken_up(spark, work, database):
    rows = spark.createDataFrame([(1, 1999, "it's"), (2, 2000, "a b"), (3, None, "x")], "id int, year int, name string")
    path = f"{work}/o'clock"
    rows.filter("year = 1999").write.partitionBy("year", "name").parquet(path)
    table = f"{database}.songs"
    assert register_files(spark, table, path, rows.schema, ["year", "name"]).count() == 1
    rows.filter("year is distinct from 1999").write.mode("append").partitionBy("year", "name").parquet(path)
    take_up_partitions(spark, table)
    assert sorted(map(tuple, spark.table(table).select("id", "year", "name").collect())) == [(1, 1999, "it's"), (2, 2000, "a b"), (3, None, "x")]
    spark.sql(f"DROP TABLE {table}")
    assert spark.read.parquet(path).count() == 3


def test_readers_see_the_old_or_the_new_table(spark, work, database):
    name, shown = f"{database}.users", []
    replace_table(spark, name, spark.range(3), f"{work}/users")

    broken = spark.range(5).filter(F.assert_true(F.col("id") < 3, F.lit("made up for the test")).isNull())
    with pytest.raises(Exception, match="made up for the test"):
        replace_table(spark, name, broken, f"{work}/users")
    shown.append(spark.table(name).count())
    before = spark.table(name)
    replace_table(spark, name, spark.table(name).union(spark.range(10, 12)), f"{work}/users")  # made from itself
    assert shown == [3] and before.count() == 3 and spark.table(name).count() == 5


def events(spark, rows):
    """Play events from (file, session, item, ts, user, first name, level)."""
    full = [{"source_file": f, "sessionId": s, "itemInSession": i, "ts": ts, "userId": u, "firstName": n, "level": lv, "page": "NextSong"}
            for f, s, i, ts, u, n, lv in rows]
    return spark.createDataFrame([tuple(r.get(x.name) for x in LISTEN_LOG) for r in full], LISTEN_LOG)


DAY = 86_400_000


def test_repeated_and_late_files_change_nothing(spark, work, database):
    first = events(spark, [("a", 1, 0, DAY, "7", "Ann", "free"), ("a", 1, 0, DAY, "7", "Ann", "free"), ("a", 1, 1, DAY * 3, "8", "Bo", "paid")])
    second = events(spark, [("b", 1, 0, DAY, "7", "Ann", "free"), ("b", 2, 0, DAY * 2, "7", "Ann", "paid"), ("b", 2, 1, DAY * 2, "x", "?", "paid")])
    assert c.refresh_daily(first, database, work) == (2, 2, 2, 1)
    assert c.refresh_daily(second, database, work) == (2, 4, 2, 2)
    assert c.refresh_daily(second, database, work) == (0, 4, 2, 2)
    assert c.refresh_daily(events(spark, []), database, work) == (0, 4, 2, 2)
    assert {tuple(r) for r in spark.table(f"{database}.users").select("user_id", "level").collect()} == {(7, "paid"), (8, "paid")}


def test_only_real_changes_are_stamped(spark, work):
    log = events(spark, [
        ("a", 1, 0, 100, "7", "Ann", "free"), ("a", 1, 1, 100, "8", None, "free"), ("a", 1, 2, 900, "9", "Cy", "free"),
        ("b", 2, 0, 200, "7", "Ann", "paid"), ("b", 2, 1, 300, "7", "Ann", "free"), ("b", 2, 2, 200, "8", None, "free"), ("b", 2, 3, 800, "9", "Cy", "paid"),
        ("c", 3, 0, 400, "8", "Di", "free"), ("c", 3, 1, 400, "10", "Ed", "free"), ("d", 3, 1, 400, "10", "Ed", "free")])
    got = {r.user_id: (r.first_name, r.level, r.first_loaded_in, r.last_changed_in) for r in c.user_change_stamps(log, work).collect()}
    assert got == {7: ("Ann", "free", "a", "a"), 8: ("Di", "free", "a", "c"), 9: ("Cy", "free", "a", "a"), 10: ("Ed", "free", "c", "c")}
    assert os.path.isdir(f"{work}/users")
