"""How the music service does: tiers over time, daily figures, cohorts, and the
load of its log from raw JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.functions.time import epoch_ms_to_timestamp
from starlathe.plans.music import EVENT_KEY, PLAY_PAGE, known_user, user_candidates
from starlathe.session import job_dir
from starlathe.sources.sinks import write_parquet
from starlathe.sources.tables import Tables


def user_level_history(log: DataFrame) -> DataFrame:
    """One dated version for each unbroken stretch of a user's plays on one tier.

    Plays are put in order within a user and day only.  What the day before ended on tells
    whether a day's first play begins a new stretch, so the one window over a whole user
    holds a row for each day, and the next one a row for each change.
    """
    plays = user_candidates(log).dropDuplicates(EVENT_KEY).select(
        "userId", F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), "level", "ts", *EVENT_KEY)
    order = Window.partitionBy("userId", "day").orderBy("ts", *EVENT_KEY)
    numbered = plays.withColumns({"place": F.row_number().over(order), "before": F.lag("level").over(order)})
    starts = numbered.filter((F.col("place") == 1) | ~F.col("before").eqNullSafe(F.col("level")))

    by_day = Window.partitionBy("userId").orderBy("day")
    last = F.max(F.struct("ts", *EVENT_KEY, "level"))["level"]
    days = plays.groupBy("userId", "day").agg(F.count(F.lit(1)).alias("n"), last.alias("last")).select(
        "userId", "day", F.lag("last").over(by_day).alias("day_before"), F.lag("day").over(by_day).isNull().alias("first_day"),
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.sum("n").over(Window.partitionBy("userId")).alias("total"))
    changes = starts.join(days, ["userId", "day"]).filter(
        (F.col("place") > 1) | F.col("first_day") | ~F.col("day_before").eqNullSafe(F.col("level"))).withColumn("at", F.col("earlier") + F.col("place"))
    by_change = Window.partitionBy("userId").orderBy("at")
    return changes.select(
        F.col("userId").try_cast("bigint").alias("user_id"), F.row_number().over(by_change).alias("version"), "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"), epoch_ms_to_timestamp(F.lead("ts").over(by_change)).alias("valid_to"),
        (F.coalesce(F.lead("at").over(by_change), F.col("total") + 1) - F.col("at")).alias("plays"))


def daily_service_metrics(log: DataFrame) -> DataFrame:
    """Users, active users, users per tier, listening time and adverts of each UTC day."""
    events = log.filter(known_user()).dropDuplicates(EVENT_KEY)
    play = F.col("page") == PLAY_PAGE
    # First a row for each user and day, so that users are counted without sets of them.
    users = events.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), "userId").agg(
        F.count_if(play).alias("_plays"), F.count_if(F.col("level") == "paid").alias("_paid"),
        F.count_if(F.col("level") == "free").alias("_free"), F.sum(F.when(play, F.col("length"))).alias("_seconds"),
        F.count_if(F.col("page") == "Roll Advert").alias("_adverts"))
    days = users.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(F.col("_plays") > 0).alias("active_users"),
        F.count_if(F.col("_paid") > 0).alias("paid_users"), F.count_if(F.col("_free") > 0).alias("free_users"),
        F.coalesce(F.sum("_seconds"), F.lit(0.0)).alias("listening_seconds"), F.sum("_adverts").alias("adverts"))
    per_user = F.when(F.col("active_users") > 0, F.col("listening_seconds") / F.col("active_users"))
    return days.select("day", "total_users", "active_users", "paid_users", "free_users", "listening_seconds",
                       per_user.alias("seconds_per_user"), "adverts")


def registration_cohorts(log: DataFrame) -> DataFrame:
    """How many users of each registration month upgraded or cancelled."""
    users = log.filter(known_user()).groupBy("userId").agg(
        F.min(F.col("registration").cast("bigint")).alias("_since"), F.count_if(F.col("page") == "Submit Upgrade").alias("_upgrades"),
        F.count_if(F.col("auth") == "Cancelled").alias("_cancels")).filter(F.col("_since").isNotNull())
    month = F.trunc(F.to_date(epoch_ms_to_timestamp("_since")), "month")
    cohorts = users.groupBy(month.alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("_upgrades") > 0).alias("upgraded_users"),
        F.count_if(F.col("_cancels") > 0).alias("cancelled_users"))
    return cohorts.select("*", (100 * F.col("upgraded_users") / F.col("users")).alias("pct_upgraded"),
                          (100 * F.col("cancelled_users") / F.col("users")).alias("pct_cancelled"))


# ---------------------------------------------------------------- raw log files

EVENT = ("artist string, itemInSession bigint, length double, level string, page string, sessionId bigint, "
         "song string, ts bigint, userId string")


def load_json_log(files: str, out_dir: str, spark: SparkSession) -> DataFrame:
    """Load JSON-lines files under ``files`` (one folder for each source file) as events.

    Lines that are no whole event go to a quarantine table with their file, and a
    third table counts both kinds per file.  Returns each good event once.
    """
    lines = spark.read.option("lineSep", "\n").text(files).select("source_file", "value")
    event = F.when(F.try_parse_json("value").isNotNull(), F.from_json("value", EVENT))
    read = lines.withColumn("e", event)
    good = F.col("e.sessionId").isNotNull() & F.col("e.itemInSession").isNotNull() & F.col("e.ts").isNotNull()
    write_parquet(read.withColumn("good", F.coalesce(good, F.lit(False))), f"{out_dir}/lines")
    read = spark.read.parquet(f"{out_dir}/lines")
    write_parquet(read.filter("not good").select("source_file", F.col("value").alias("line")), f"{out_dir}/rejected")
    write_parquet(read.groupBy("source_file").agg(F.count_if("good").alias("good_lines"), F.count_if(~F.col("good")).alias("rejected_lines")),
                  f"{out_dir}/line_counts")
    events = read.filter("good").select(
        F.col("e.sessionId").alias("session_id"), F.col("e.itemInSession").alias("item_in_session"),
        epoch_ms_to_timestamp(F.col("e.ts")).alias("start_time"), F.nullif(F.col("e.userId"), F.lit("")).alias("user_id"),
        "e.level", "e.page", "e.artist", "e.song", "e.length").distinct()
    write_parquet(events, f"{out_dir}/events")
    return spark.read.parquet(f"{out_dir}/events")


def land_log_lines(lines: DataFrame, path: str) -> None:
    """Lay stored log lines out as text files, one folder for each source file."""
    writers = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartitionByRange(writers, "source_file", "line_id").select("source_file", "line")
     .write.partitionBy("source_file").text(path))


# ---------------------------------------------------------------- jobs over a folder

def user_level_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier history of each user: one dated version per unbroken stretch on a tier."""
    return user_level_history(Tables(spark, tables_dir).listen_log)


def daily_service_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, active users, users per tier, listening time and adverts of each day."""
    return daily_service_metrics(Tables(spark, tables_dir).listen_log)


def registration_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each registration month upgraded or cancelled."""
    return registration_cohorts(Tables(spark, tables_dir).listen_log)


def play_log_json_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the log from JSON-lines files, keep broken lines aside, store each event once."""
    path = job_dir(spark, "json_log")
    land_log_lines(Tables(spark, tables_dir).log_lines, f"{path}/landed")
    return load_json_log(f"{path}/landed", path, spark)
