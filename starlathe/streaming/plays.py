"""Incremental loads of the play log as a file stream.

New daily log files are read with Structured Streaming (declared schema,
checkpointed progress) and merged into stored tables with ``foreachBatch``.
Each micro-batch writes under its own batch id, so a batch replayed after a
failure overwrites exactly what it wrote before, and every merge reads only
what earlier batches committed: the result does not depend on how the
stream is split, stopped or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.time import epoch_ms_to_timestamp
from starlathe.operators.rows import keep_latest
from starlathe.plans import music as m
from starlathe.session import job_dir
from starlathe.sources.sinks import path_exists, publish_version, read_latest
from starlathe.sources.tables import LISTEN_LOG, Tables

FACT_COLUMNS = ["session_id", "item_in_session", "start_time", "user_id", "level", "song_id",
                "artist_id", "location", "user_agent"]
FACT_SCHEMA = T.StructType(
    [T.StructField("session_id", T.LongType()), T.StructField("item_in_session", T.LongType()),
     T.StructField("start_time", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in FACT_COLUMNS[3:]]
    + [T.StructField("play_day", T.DateType()), T.StructField("batch_id", T.LongType())])


def read_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The play log as a stream of new Parquet files under ``landing_dir``."""
    return (spark.readStream.schema(LISTEN_LOG).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing_dir))


def _stored_fact(spark: SparkSession, fact_path: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, fact_path):
        return None
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).filter(F.col("batch_id") < batch_id)


def ingest_plays(spark: SparkSession, landing_dir: str, songs: DataFrame, fact_path: str,
                 checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Append each new play, with looked-up song and artist ids, to the play fact.

    A batch's plays are deduplicated, then anti-joined on (day, session,
    item) with the plays stored by earlier batches, so an event that
    arrives twice or in a later file is stored once.  The fact is
    partitioned by play day and batch id; the days that the batch touches are
    listed first, and the anti-join reads only those.  Runs until the landing folder is drained
    (``availableNow``); rerunning resumes from the checkpoint.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        new = (m.looked_up_plays(batch, songs).drop("_title")
               .withColumn("play_day", F.to_date("start_time")))
        stored = _stored_fact(batch.sparkSession, fact_path, batch_id)
        if stored is not None:
            day = F.to_date(epoch_ms_to_timestamp("ts"))
            days = [r[0] for r in m.play_rows(batch).select(day).distinct().collect()]
            new = new.join(stored.filter(F.col("play_day").isin(days)).select("play_day", "session_id", "item_in_session"),
                           ["play_day", "session_id", "item_in_session"], "left_anti")
        (new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("play_day", "batch_id")
         .parquet(fact_path))

    q = (read_log_stream(spark, landing_dir, files_per_batch).writeStream
         .foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(FACT_SCHEMA).parquet(fact_path).select(*FACT_COLUMNS)


def upsert_users(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                 files_per_batch: int = 1) -> DataFrame:
    """Keep the users dimension current as log files stream in.

    Each batch keeps its latest play per user, merges it with the stored
    users (the version committed before this batch) and writes the merge as
    the batch's version; the stored row carries its play order, so a late
    row with an older play never replaces a newer one.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        new = m.user_candidates(batch).select(
            F.col("userId").try_cast("bigint").alias("user_id"),
            F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
            "gender", "level", F.col("ts").alias("_ts"), F.col("sessionId").alias("_session"),
            F.col("itemInSession").alias("_item"))
        stored = read_latest(batch.sparkSession, table_root, before=batch_id)
        both = new if stored is None else stored.unionByName(new)
        merged = keep_latest(both, ["user_id"], ["_ts", "_session", "_item"])
        publish_version(merged, table_root, batch_id)

    q = (read_log_stream(spark, landing_dir, files_per_batch).writeStream
         .foreachBatch(merge).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    users = read_latest(spark, table_root)
    return users.select("user_id", "first_name", "last_name", "gender", "level")


def land_daily_files(log: DataFrame, landing_dir: str) -> None:
    """Lay a stored play log out as one folder of Parquet files per daily source
    file, the input that the streaming loads watch.  A busy day gets several files."""
    writers = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The folder column is a copy, so the files keep their own source_file.
    (log.withColumn("day_file", log["source_file"])
     .repartitionByRange(writers, "day_file", "sessionId", "itemInSession")
     .write.partitionBy("day_file").parquet(landing_dir))


def listen_stream_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each new play of the streamed log, with looked-up song and artist ids, to the
    play fact; resumes from its checkpoint."""
    work, t = job_dir(spark, "listen_stream"), Tables(spark, tables_dir)
    land_daily_files(t.listen_log, f"{work}/landing")
    return ingest_plays(spark, f"{work}/landing", t.song_records, f"{work}/fact",
                        f"{work}/checkpoint", files_per_batch=24)


def user_level_stream_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the users dimension current as log files stream in; older late rows never replace
    newer ones."""
    work = job_dir(spark, "user_stream")
    land_daily_files(Tables(spark, tables_dir).listen_log, f"{work}/landing")
    return upsert_users(spark, f"{work}/landing", f"{work}/users", f"{work}/checkpoint",
                        files_per_batch=24)
