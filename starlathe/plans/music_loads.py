"""Whole music loads: the Parquet lake, the staged warehouse, the scheduled
hourly load, the row-wise upsert load, the serving tables and the log
maintenance jobs (quarantine, user erasure, compaction, constraint checks).

Every load writes each table once, then counts what it wrote from the
written files, so no table is computed twice; empty tables fail the run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.text import is_blank, is_digits
from starlathe.functions.time import epoch_ms_to_timestamp, time_parts
from starlathe.operators.quality import (ConstraintViolation, count_if_each, counts_frame,
                                         log_counts, require_rows)
from starlathe.operators.rows import keep_first, keep_latest
from starlathe.plans import music as m
from starlathe.session import job_dir
from starlathe.sources.files import scan_json, sink_json
from starlathe.sources.sinks import (latest_version, publish_version, read_appended, read_latest,
                                     write_csv, write_parquet, write_parquet_counted,
                                     write_parquet_unsorted)
from starlathe.sources.tables import Tables

log = logging.getLogger("starlathe.music")


# ---------------------------------------------------------------- lake

def lake_tables(songs: DataFrame, log_df: DataFrame, out_dir: str) -> dict[str, tuple[DataFrame, list[str] | None]]:
    """The tables of the lake with their partition columns; the play fact is staged under ``out_dir``."""
    spark = songs.sparkSession
    plays = m.songplays_lookup(log_df, songs)
    # Staged before it is partitioned: the range partitioner samples its input first,
    # and the sample should read these rows instead of building the fact twice.
    write_parquet(plays.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time")),
                  f"{out_dir}/staging_songplays")
    plays = spark.read.parquet(f"{out_dir}/staging_songplays")
    # Partitioned tables are range-partitioned on their folder columns plus a
    # key first, so each task writes a contiguous run of folders (few files
    # per folder) while a large folder is still split over several tasks.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "songs": (m.dim_songs(songs).repartitionByRange(n, "year", "song_id"), ["year"]),
        "artists": (m.dim_artists(songs), None),
        "users": (m.dim_users(log_df), None),
        "time": (m.dim_time(log_df).repartitionByRange(n, "year", "month", "start_time"),
                 ["year", "month"]),
        "songplays": (plays.repartitionByRange(n, "year", "month", "songplay_id"),
                      ["year", "month"]),
    }


def music_lake(songs: DataFrame, log_df: DataFrame, out_dir: str) -> DataFrame:
    """Build songs, artists, users, time and songplays as a Parquet lake.

    songs are partitioned by year, time and songplays by year and month;
    each run overwrites the previous output.  Returns (table_name, row_count).
    """
    spark = songs.sparkSession
    counts = {name: write_parquet_counted(df, f"{out_dir}/{name}", parts)
              for name, (df, parts) in lake_tables(songs, log_df, out_dir).items()}
    log_counts(counts)
    require_rows(counts)
    return counts_frame(spark, counts)


def music_lake_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build songs, artists, users, time and songplays as a Parquet lake."""
    t = Tables(spark, tables_dir)
    return music_lake(t.song_records, t.listen_log, job_dir(spark, "music_lake"))


def raw_files_lake_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay songs and play log out as JSON files and build the music lake from those."""
    t, path = Tables(spark, tables_dir), job_dir(spark, "raw_music_lake")
    sources = {"song_data": t.song_records, "log_data": t.listen_log}
    for name, df in sources.items():
        sink_json(df, f"{path}/{name}")
    songs, log_df = (scan_json(spark, f"{path}/{name}", df.schema) for name, df in sources.items())
    return music_lake(songs, log_df, f"{path}/lake")


# ---------------------------------------------------------------- staged warehouse

def music_warehouse(songs: DataFrame, log_df: DataFrame, out_dir: str) -> DataFrame:
    """Stage raw records unchanged, then insert the star tables from staging."""
    spark = songs.sparkSession
    staging = {"staging_events": f"{out_dir}/staging_events",
               "staging_songs": f"{out_dir}/staging_songs"}
    counts = {"staging_events": write_parquet_counted(log_df, staging["staging_events"]),
              "staging_songs": write_parquet_counted(songs, staging["staging_songs"])}
    ev = spark.read.schema(log_df.schema).parquet(staging["staging_events"])
    sg = spark.read.schema(songs.schema).parquet(staging["staging_songs"])
    songplays = m.songplays_matched(ev, sg)
    star = {
        "songplays": songplays,
        "users": m.users_distinct(ev),
        "songs": m.dim_songs(sg),
        "artists": m.dim_artists(sg),
    }
    for name, df in star.items():
        counts[name] = write_parquet_counted(df, f"{out_dir}/{name}")
    played = spark.read.parquet(f"{out_dir}/songplays").select("start_time").distinct()
    counts["time"] = write_parquet_counted(
        played.select("start_time", *time_parts(F.col("start_time"))), f"{out_dir}/time")
    log_counts(counts)
    return counts_frame(spark, counts)


def music_warehouse_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage raw records unchanged, then insert the star tables from staging."""
    t = Tables(spark, tables_dir)
    return music_warehouse(t.song_records, t.listen_log, job_dir(spark, "music_warehouse"))


# ---------------------------------------------------------------- scheduled load

def music_hourly(songs: DataFrame, log_df: DataFrame, out_dir: str) -> DataFrame:
    """Stage events and songs, replace the hashed-key fact and four dimensions,
    then fail the run if any table is empty."""
    spark = songs.sparkSession
    write_parquet(log_df, f"{out_dir}/staging_events")
    write_parquet(songs, f"{out_dir}/staging_songs")
    ev = spark.read.schema(log_df.schema).parquet(f"{out_dir}/staging_events")
    sg = spark.read.schema(songs.schema).parquet(f"{out_dir}/staging_songs")
    counts = {"songplays": write_parquet_counted(m.songplays_hashed(ev, sg), f"{out_dir}/songplays")}
    fact = spark.read.parquet(f"{out_dir}/songplays")
    dims = {
        "users": m.users_distinct(ev),
        "songs": sg.select("song_id", "title", "artist_id", "year", "duration").distinct(),
        "artists": sg.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                             "artist_longitude").distinct(),
        "time": fact.select("start_time").distinct().select(
            "start_time", *time_parts(F.col("start_time"))),
    }
    for name, df in dims.items():
        counts[name] = write_parquet_counted(df, f"{out_dir}/{name}")
    log_counts(counts)
    require_rows(counts)
    return counts_frame(spark, counts)


def music_hourly_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage events and songs, replace the hashed-key fact and four dimensions, then fail the
    run if any table is empty."""
    t = Tables(spark, tables_dir)
    return music_hourly(t.song_records, t.listen_log, job_dir(spark, "music_hourly"))


# ---------------------------------------------------------------- row-wise upsert load

USER_ORDER = ["_ts", "_session", "_item"]


def new_keys_only(stored: DataFrame | None, new: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet (the first per key by ``order``)."""
    fresh = keep_first(new, list(keys), list(order))
    if stored is None:
        return fresh
    return fresh.join(stored.select(*keys), list(keys), "left_anti")


def insert_ignore(stored: DataFrame | None, new: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Stored rows plus the new rows whose key is not stored yet."""
    fresh = new_keys_only(stored, new, keys, order)
    return fresh if stored is None else stored.unionByName(fresh)


def upsert_latest(stored: DataFrame | None, new: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Stored and new rows merged; per key the row with the greatest ``order`` wins,
    so the result does not depend on load order or repeats."""
    both = new if stored is None else stored.unionByName(new)
    return keep_latest(both, list(keys), list(order))


def music_row_upsert(songs: DataFrame, log_df: DataFrame, root: str, version: int = 1) -> DataFrame:
    """Merge song records and log events into stored songs, artists, users,
    time and songplays tables; returns the users table.

    Song records that break a rule of the song table stop the load before
    anything is stored.  Songs and artists keep existing keys; users take the
    latest play (greatest ts, session, item); time rows and plays are added once
    per key.  Song records and plays are stored as they came, and the play fact is
    built from all of them, so a play finds its song whichever arrived first.
    Insert-only tables get one folder per run with only the new keys; the users
    and songplays tables are rewritten as a new version.  A rerun of the same
    version replaces only that version's folders and reads only earlier versions.
    """
    spark = songs.sparkSession
    check_song_constraints(songs)

    def stored(name: str) -> DataFrame | None:
        return read_latest(spark, f"{root}/{name}", before=version)

    s = songs.filter(F.col("song_id").isNotNull())
    new_songs = s.select("song_id", "title", "artist_id", "year", "duration")
    new_artists = s.filter(F.col("artist_id").isNotNull()).select(
        "artist_id", "song_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"))
    plays_in = m.user_candidates(log_df)
    new_users = plays_in.select(
        F.col("userId").try_cast("bigint").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
        F.col("ts").alias("_ts"), F.col("sessionId").alias("_session"),
        F.col("itemInSession").alias("_item"))
    new_time = m.dim_time(log_df)

    # Insert-only tables keep one folder per run holding only that run's new
    # keys, so a run never rewrites what earlier runs stored.
    appended = {
        "songs": (new_songs, ["song_id"], ["song_id"]),
        "artists": (new_artists, ["artist_id"], ["song_id"]),
        "time": (new_time, ["start_time"], ["start_time"]),
        "song_records": (s, ["song_id"], ["title"]),
        "play_events": (m.play_rows(log_df), m.EVENT_KEY, ["ts"]),
    }
    for name, (df, keys, order) in appended.items():
        before = read_appended(spark, f"{root}/{name}", before=version)
        publish_version(new_keys_only(before, df, keys, order), f"{root}/{name}", version)
    # A rerun of an early version must not build the fact from later ones.
    events, records = (read_appended(spark, f"{root}/{name}", before=version + 1)
                       for name in ("play_events", "song_records"))
    publish_version(m.songplays_lookup(events, records), f"{root}/songplays", version)
    publish_version(upsert_latest(stored("users"), new_users, ["user_id"], USER_ORDER),
                    f"{root}/users", version)
    users = read_latest(spark, f"{root}/users")
    return users.select("user_id", "first_name", "last_name", "gender", "level")


def music_row_upsert_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge song records and log events into stored songs, artists, users, time and songplays
    tables; returns the users table."""
    t = Tables(spark, tables_dir)
    return music_row_upsert(t.song_records, t.listen_log, job_dir(spark, "music_upsert"))


# ---------------------------------------------------------------- serving tables

def consolidate_events(log_df: DataFrame) -> DataFrame:
    """One clean event list: rows with an artist, the serving columns, decoded
    time, exact repeats once."""
    ev = log_df.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))
    return ev.select(
        "artist", F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").alias("item_in_session"), F.col("lastName").alias("last_name"),
        "length", "level", "location", F.col("sessionId").alias("session_id"), "song",
        F.col("userId").alias("user_id"), epoch_ms_to_timestamp("ts").alias("start_time")).distinct()


SERVING_TABLES = {
    # name: (partition key, clustering keys, value columns)
    "session_items": (["session_id"], ["item_in_session"], ["artist", "song", "length"]),
    "user_sessions": (["user_id", "session_id"], ["item_in_session"],
                      ["artist", "song", "first_name", "last_name"]),
    "song_listeners": (["song"], ["user_id", "start_time"], ["first_name", "last_name"]),
}


def serving_table(events: DataFrame, partition_key: list[str], clustering: list[str],
                  values: list[str]) -> DataFrame:
    """One row per (partition key, clustering key), range-partitioned on the
    full key and sorted inside each file, so each partition key's rows sit
    together in key order; the range bounds include the clustering key, so a
    very hot partition key is split over several files instead of one task."""
    key = partition_key + clustering
    return (keep_first(events.select(*key, *values), key, values)
            .repartitionByRange(*key).sortWithinPartitions(*key))


def session_serving(log_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the consolidated events file and the three query tables; report
    the distinct keys per table."""
    spark = log_df.sparkSession
    write_parquet(consolidate_events(log_df), f"{out_dir}/consolidated")
    events = spark.read.parquet(f"{out_dir}/consolidated")
    write_csv(events, f"{out_dir}/event_datafile", compression="none")
    counts = {name: write_parquet_counted(serving_table(events, pk, ck, vals), f"{out_dir}/{name}")
              for name, (pk, ck, vals) in SERVING_TABLES.items()}
    log_counts(counts)
    return counts_frame(spark, counts)


def session_serving_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the consolidated events file and the three query tables; report the distinct keys
    per table."""
    return session_serving(Tables(spark, tables_dir).listen_log, job_dir(spark, "serving"))


def session_item(events: DataFrame, session_id: int, item_in_session: int) -> DataFrame:
    """Artist, song and length at one position of one session."""
    e = events.filter((F.col("session_id") == session_id)
                      & (F.col("item_in_session") == item_in_session))
    return e.select("session_id", "item_in_session", "artist", "song", "length") \
        .dropDuplicates(["session_id", "item_in_session"])


def session_playlist(events: DataFrame, user_id: str, session_id: int) -> DataFrame:
    """A user's session as a playlist in item order."""
    e = events.filter((F.col("user_id") == F.lit(str(user_id)))
                      & (F.col("session_id") == session_id))
    return e.select("item_in_session", "artist", "song", "first_name", "last_name") \
        .dropDuplicates(["item_in_session"]).orderBy("item_in_session")


def song_listeners(events: DataFrame, song: str) -> DataFrame:
    """Everyone who played a song title, one row per user and play time."""
    e = events.filter(F.col("song") == song)
    return e.select("user_id", "start_time", "first_name", "last_name") \
        .dropDuplicates(["user_id", "start_time"])


# Example lookups of the serving queries.
EXAMPLE_SESSION_ITEM = (338, 4)
EXAMPLE_USER_SESSION = ("10", 182)
EXAMPLE_SONG = "All Hands Against His Own"


def consolidate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean event list: rows with an artist, the serving columns, decoded time, exact
    repeats once."""
    return consolidate_events(Tables(spark, tables_dir).listen_log)


def session_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist, song and length at one position of one session."""
    return session_item(consolidate_events(Tables(spark, tables_dir).listen_log),
                        *EXAMPLE_SESSION_ITEM)


def session_playlist_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's session as a playlist in item order."""
    return session_playlist(consolidate_events(Tables(spark, tables_dir).listen_log),
                            *EXAMPLE_USER_SESSION)


def song_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who played a song title, one row per user and play time."""
    return song_listeners(consolidate_events(Tables(spark, tables_dir).listen_log), EXAMPLE_SONG)


# ---------------------------------------------------------------- log maintenance

def quarantine_reason(user: str = "userId") -> Column:
    return (F.when(~is_digits(user), "no_user")
            .when(is_blank("song"), "no_song")
            .when(is_blank("artist"), "no_artist")
            .when(F.col("length").isNull() | ~(F.col("length") > 0), "bad_length"))


def quarantine_plays(log_df: DataFrame, out_dir: str) -> DataFrame:
    """Split plays into valid rows (written onward) and rejected rows with one
    reason each (written to a quarantine table); returns the rejected rows."""
    spark = log_df.sparkSession
    # Both outputs come from one validated pass.
    write_parquet(m.plays(log_df).withColumn("reason", quarantine_reason()), f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    valid = write_parquet_counted(checked.filter(F.col("reason").isNull()).drop("reason"),
                                  f"{out_dir}/valid_plays")
    rejected = write_parquet_counted(
        checked.filter(F.col("reason").isNotNull()).select(
            F.col("sessionId").alias("session_id"),
            F.col("itemInSession").alias("item_in_session"), "reason"),
        f"{out_dir}/quarantine")
    log.info("plays: %d valid, %d rejected", valid, rejected)
    return spark.read.parquet(f"{out_dir}/quarantine")


def log_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split plays into valid rows (written onward) and rejected rows with one reason each
    (written to a quarantine table); returns the rejected rows."""
    return quarantine_plays(Tables(spark, tables_dir).listen_log, job_dir(spark, "quarantine"))


def delete_user_rows(log_df: DataFrame, user_ids: Sequence[str], table_root: str) -> DataFrame:
    """Rewrite the log without the given users' rows as the next version of a table
    (readers keep the old version until the new one commits); report rows kept and
    deleted per source file.  ``log_df`` may be the table's latest version itself."""
    hit = F.coalesce(F.col("userId").isin(list(user_ids)), F.lit(False))
    version = (latest_version(log_df.sparkSession, table_root) or 0) + 1
    publish_version(log_df.filter(~hit), table_root, version)
    return log_df.groupBy("source_file").agg(F.count_if(~hit).alias("rows_kept"),
                                             F.count_if(hit).alias("rows_deleted"))


# Users erased by the example erasure run.
EXAMPLE_ERASED_USERS = ("10", "26")


def delete_log_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the log without the given users' rows as a new table version (readers keep the
    old version until the new one commits); report rows kept and deleted per source file."""
    return delete_user_rows(Tables(spark, tables_dir).listen_log, EXAMPLE_ERASED_USERS,
                            job_dir(spark, "log_erasure"))


def compact_records(df: DataFrame, out_path: str, target_rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite ``df`` as a few files of about ``target_rows_per_file`` rows; rows unchanged."""
    from starlathe.sources.sinks import compact
    compact(df, out_path, target_rows_per_file)
    return df.sparkSession.read.schema(df.schema).parquet(out_path)


def compact_song_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the song records as a few larger files; rows unchanged."""
    return compact_records(Tables(spark, tables_dir).song_records, job_dir(spark, "compact"))


def song_constraint_report(songs: DataFrame) -> DataFrame:
    """Violations of the song table's rules, one row per rule."""
    row_rules = count_if_each(songs, {
        "song_id_not_null": F.col("song_id").isNull(),
        "artist_id_not_null": F.col("artist_id").isNull(),
        "duration_positive": F.col("duration").isNull() | ~(F.col("duration") > 0),
        "year_range": F.coalesce((F.col("year") != 0) & ~F.col("year").between(1900, 2030),
                                 F.lit(False)),
    })
    variants = songs.filter(F.col("song_id").isNotNull()).distinct() \
        .groupBy("song_id").count().filter(F.col("count") >= 2)
    unique_rule = variants.agg(F.count(F.lit(1)).cast("long").alias("violations")) \
        .select(F.lit("song_id_unique").alias("rule"), "violations")
    return row_rules.unionByName(unique_rule)


def check_song_constraints(songs: DataFrame) -> None:
    """Fail the load when any song rule is violated."""
    bad = [r for r in song_constraint_report(songs).collect() if r["violations"] > 0]
    if bad:
        raise ConstraintViolation(", ".join(f"{r['rule']}: {r['violations']}" for r in bad))


def song_constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the song table's rules, one row per rule."""
    return song_constraint_report(Tables(spark, tables_dir).song_records)


def songplays_lake_written(log_df: DataFrame, songs: DataFrame, out_path: str) -> DataFrame:
    """The lake play fact written partitioned by year and month, read back."""
    write_parquet_unsorted(m.songplays_lake(log_df, songs), out_path, ["year", "month"])
    return songs.sparkSession.read.parquet(out_path).select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "item_in_session", "location", "user_agent", F.col("year").cast("int"),
        F.col("month").cast("int"))


def songplays_lake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake play fact written partitioned by year and month, read back."""
    t = Tables(spark, tables_dir)
    return songplays_lake_written(t.listen_log, t.song_records, job_dir(spark, "songplays_lake"))
