"""Loads whose tables are read by name while they change: the registered music lake, the
daily plays and users, and users with the file that last changed them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.time import epoch_ms_to_timestamp
from starlathe.operators.rows import keep_latest
from starlathe.plans import music as m
from starlathe.plans.music_loads import lake_tables
from starlathe.session import job_dir
from starlathe.sources.catalog import add_partitions, register_files, replace_table, stored_rows, take_up_partitions
from starlathe.sources.sinks import publish_version, read_latest, write_parquet, write_parquet_counted
from starlathe.sources.tables import LISTEN_LOG, Tables
from starlathe.streaming.plays import land_daily_files

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
#: What decides which of a user's plays is the latest.
PLAY_ORDER = ["_ts", "_session", "_item"]


# ---------------------------------------------------------------- registered lake

def register_lake(songs: DataFrame, log: DataFrame, out_dir: str, database: str) -> DataFrame:
    """Store the music lake, register its files as tables of ``database`` and count the rows
    of every partition through them.

    The latest partition of each table arrives after its registration, as the partitions of
    a running lake do, and is taken up then.
    """
    spark = songs.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name, (df, parts) in lake_tables(songs, log, out_dir).items():
        path, table, keys = f"{out_dir}/{name}", f"{database}.{name}", [F.col(p) for p in parts or ()]
        if keys:
            latest = F.lit(True)
            for column, value in zip(keys, df.agg(F.max(F.struct(*keys))).first()[0] or [None] * len(keys)):
                latest = latest & column.eqNullSafe(F.lit(value))
            write_parquet(df.filter(~latest), path, parts)
            register_files(spark, table, path, df.schema, parts)
            write_parquet(df.filter(latest), path, parts, mode="append")
            take_up_partitions(spark, table)
        else:
            write_parquet(df, path)
            register_files(spark, table, path, df.schema)
        labels = [F.concat(F.lit(f"{p}="), F.col(p).cast("string")) for p in parts or ()]
        counts.append(spark.table(table).groupBy(F.concat_ws("/", *labels).alias("partition_name")).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "partition_name", "row_count"))
    write_parquet(reduce(DataFrame.unionByName, counts), f"{out_dir}/partitions")
    return spark.read.parquet(f"{out_dir}/partitions")


def forget_tables(spark: SparkSession, database: str) -> None:
    """Drop a database with the tables and views registered in it; their files stay."""
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


# ---------------------------------------------------------------- daily plays and users

def latest_plays(log: DataFrame) -> DataFrame:
    """Each user's latest play in ``log``, as a row of the users table with its order."""
    rows = m.user_candidates(log).select(
        F.col("userId").try_cast("bigint").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", F.col("ts").alias("_ts"), F.col("sessionId").alias("_session"), F.col("itemInSession").alias("_item"))
    return keep_latest(rows, ["user_id"], PLAY_ORDER)


def create_plays_table(spark: SparkSession, table: str, root: str) -> None:
    """An empty table of play events, partitioned by day and load."""
    schema = T.StructType([*LISTEN_LOG, T.StructField("play_day", T.DateType()), T.StructField("load", T.StringType())])
    register_files(spark, table, f"{root}/plays", schema, ["play_day", "load"])


def append_new_plays(log: DataFrame, table: str, root: str) -> int:
    """Append the play events of ``log`` that ``table`` does not hold yet; returns their number.

    An event that comes again has its old time, so only the stored days that the file
    touches are read.  The rows become visible together, once all are written.
    """
    spark, load = log.sparkSession, uuid.uuid4().hex[:12]
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    days = [r[0] for r in m.play_rows(log).select(day).distinct().collect()]
    if not days:
        return 0
    key = ["play_day", *m.EVENT_KEY]
    new = m.plays(log).withColumn("play_day", day).join(spark.table(table).filter(F.col("play_day").isin(days)).select(*key), key, "left_anti")
    path = f"{root}/plays/{load}"
    added = write_parquet_counted(new, path, ["play_day"])
    if added:
        filled = [r[0] for r in spark.read.parquet(path).select("play_day").distinct().collect()]
        add_partitions(spark, table, {f"{path}/play_day={d}": {"play_day": d, "load": load} for d in filled})
    return added


def refresh_daily(log: DataFrame, database: str, root: str) -> tuple[int, int, int, int]:
    """Load one log file: append its plays and replace the users.

    Returns the plays added, all plays, users, and users on the paid tier.
    """
    spark, plays, users = log.sparkSession, f"{database}.plays", f"{database}.users"
    if not spark.catalog.tableExists(plays):
        create_plays_table(spark, plays, root)
    added = append_new_plays(log, plays, root)
    stored, new = stored_rows(spark, f"{root}/users"), latest_plays(log)
    if stored is not None:
        new = keep_latest(stored.unionByName(new), ["user_id"], PLAY_ORDER)
    shown = replace_table(spark, users, new, f"{root}/users", USER_COLUMNS)
    return added, spark.table(plays).count(), *shown.agg(F.count(F.lit(1)), F.count_if(F.col("level") == "paid")).first()


def log_files(log: DataFrame, path: str) -> list[tuple[str, DataFrame]]:
    """The files of a play log in order of their names, each as the rows it brought."""
    land_daily_files(log, path)
    landed = log.sparkSession.read.schema(T.StructType([*log.schema, T.StructField("day_file", T.StringType())])).parquet(path)
    names = sorted((r[0] for r in landed.select("day_file").distinct().collect()), key=str.encode)
    return [(name, landed.filter(F.col("day_file") == name).drop("day_file")) for name in names]


# ---------------------------------------------------------------- change stamps

def upsert_stamped(stored: DataFrame | None, new: DataFrame, stamp: str) -> DataFrame:
    """Merge users by their latest play; a row gets ``stamp`` only if its values really differ."""
    fresh = new.withColumns({"first_loaded_in": F.lit(stamp), "last_changed_in": F.lit(stamp)})
    if stored is None:
        return fresh
    old, came = F.struct(*[F.col(f"s.{c}") for c in stored.columns]), F.struct(*[F.col(f"n.{c}") for c in stored.columns])
    values = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in USER_COLUMNS])
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in PLAY_ORDER])
    changed = F.when(values("s").eqNullSafe(values("n")), F.col("s.last_changed_in")).otherwise(stamp)
    kept = came.withField("first_loaded_in", F.col("s.first_loaded_in")).withField("last_changed_in", changed)
    merged = (F.when(F.col("n.user_id").isNull(), old).when(F.col("s.user_id").isNull(), came)
              .when(order("n") > order("s"), kept).otherwise(old))
    return stored.alias("s").join(fresh.alias("n"), F.col("s.user_id") == F.col("n.user_id"), "full").select(merged.alias("r")).select("r.*")


def user_change_stamps(log: DataFrame, root: str) -> DataFrame:
    """Merge one log file after another into stored users; returns them with the file that
    brought each user and the one that last changed them."""
    spark = log.sparkSession
    for version, (name, rows) in enumerate(log_files(log, f"{root}/landing"), 1):
        publish_version(upsert_stamped(read_latest(spark, f"{root}/users", before=version), latest_plays(rows), name), f"{root}/users", version)
    return read_latest(spark, f"{root}/users").select(*USER_COLUMNS, "first_loaded_in", "last_changed_in")


# ---------------------------------------------------------------- jobs over a folder

def lake_catalog_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stored music lake as tables and list what each partition holds."""
    t, database = Tables(spark, tables_dir), f"music_lake_{uuid.uuid4().hex[:12]}"
    try:
        return register_lake(t.song_records, t.listen_log, job_dir(spark, "registered_lake"), database)
    finally:
        forget_tables(spark, database)


def daily_table_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each log file into the daily tables and report their sizes after every run."""
    root, database = job_dir(spark, "daily_tables"), f"daily_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    try:
        runs = [(name, *refresh_daily(rows, database, root))
                for name, rows in log_files(Tables(spark, tables_dir).listen_log, f"{root}/landing")]
    finally:
        forget_tables(spark, database)
    return spark.createDataFrame(runs, "source_file string, plays_added long, total_plays long, users long, paid_users long")


def user_change_stamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert users from each daily log file and stamp only the rows that really changed."""
    return user_change_stamps(Tables(spark, tables_dir).listen_log, job_dir(spark, "stamped_users"))
