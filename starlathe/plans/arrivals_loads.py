"""Arrivals loads: the whole cleaning job, the month-by-month incremental
load and the warehouse load with its conformed dimensions."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.functions.text import strip_ws
from starlathe.operators.quality import EmptyTableError, counts_frame, log_counts, require_rows
from starlathe.plans import arrivals as a
from starlathe.plans import demographics as d
from starlathe.session import job_dir
from starlathe.sources.sinks import path_exists, write_csv, write_parquet, write_parquet_counted
from starlathe.sources.tables import Tables

log = logging.getLogger("starlathe.arrivals")


def clean_arrivals_load(raw: DataFrame, dicts: a.Dictionaries, out_dir: str) -> DataFrame:
    """Clean the arrival records and write them twice: Parquet partitioned by
    month and landing state for the lake, gzip CSV parts for the warehouse.

    The cleaned rows are staged once and both outputs read them.  The lake's rows are
    range-partitioned on (month, state, record id) into as many writers as the session's
    shuffle partitions: each task holds a contiguous run of folders, so small folders get
    one file, while the state of the busiest port is split over several tasks.  Folders are
    named after copies of the columns, since a folder name cannot hold an empty text.
    Fails when nothing survives cleaning.  Returns the stored clean rows."""
    spark = raw.sparkSession
    staged, lake = f"{out_dir}/staging", f"{out_dir}/clean_arrivals"
    if write_parquet_counted(a.clean_arrival_rows(raw, dicts), staged) == 0:
        raise EmptyTableError("clean arrivals are empty")
    clean = spark.read.parquet(staged)
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_parquet(clean.repartitionByRange(writers, "month", "landing_state", "cicid")
                  .withColumns({"arrival_month": F.col("month"), "state": F.col("landing_state")}),
                  lake, ["arrival_month", "state"])
    write_csv(clean, f"{out_dir}/clean_arrivals_csv", compression="gzip")
    return spark.read.schema(clean.schema).parquet(lake).select(*a.CLEAN_COLUMNS)


def clean_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the arrival records and write them twice: Parquet partitioned by month and landing
    state for the lake, gzip CSV parts for the warehouse."""
    t = Tables(spark, tables_dir)
    dicts = a.Dictionaries(t.code_labels, t.airports, t.intl_airports)
    return clean_arrivals_load(t.arrival_records, dicts, job_dir(spark, "clean_arrivals"))


# ---------------------------------------------------------------- month by month

LOADED_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()),
                              T.StructField("rows_loaded", T.LongType())])


def loaded_months(spark: SparkSession, store: str) -> set[str]:
    """Monthly files recorded as loaded (the record is an append-only table)."""
    if not path_exists(spark, f"{store}/_loaded"):
        return set()
    done = spark.read.schema(LOADED_SCHEMA).parquet(f"{store}/_loaded")
    return {r["source_file"] for r in done.select("source_file").distinct().collect()}


def load_months(raw: DataFrame, dicts: a.Dictionaries, store: str,
                files: list[str] | None = None, reload: bool = False) -> DataFrame:
    """Clean and store arrivals one monthly file at a time.

    The records of the pending files are laid out by file first, so that each month reads
    its own part only.  Each file is cleaned alone and written into its own ``source_file``
    partition with dynamic overwrite, so loading a month again replaces only
    that month.  After each month commits it is recorded as loaded; a
    stopped run resumes with the first month not recorded.  A month that
    cleans to nothing fails the run.  Returns rows stored per file.
    """
    spark = raw.sparkSession
    if files is None:
        files = sorted(r["source_file"] for r in
                       raw.select("source_file").distinct().collect())
    done = set() if reload else loaded_months(spark, store)
    pending, landed = [f for f in files if f not in done], f"{store}/_landed-{uuid.uuid4().hex[:12]}"
    if pending:
        writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_parquet(raw.filter(F.col("source_file").isin(pending)).withColumn("month_file", F.col("source_file"))
                      .repartitionByRange(writers, "month_file", "cicid"), landed, ["month_file"])
    for f in pending:
        own = spark.read.parquet(landed).filter(F.col("month_file") == f).drop("month_file")
        month = a.clean_arrival_rows(own, dicts) \
            .withColumn("source_file", F.lit(f))
        n = write_parquet_counted(month, f"{store}/arrivals", ["source_file"],
                                  options={"partitionOverwriteMode": "dynamic"})
        if n == 0:
            raise EmptyTableError(f"monthly file {f} has no clean arrivals")
        spark.createDataFrame([(f, n)], LOADED_SCHEMA).write.mode("append") \
            .parquet(f"{store}/_loaded")
        log.info("loaded %s: %d rows", f, n)
    stored = spark.read.parquet(f"{store}/arrivals")
    return stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))


def arrivals_month_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and store arrivals one monthly file at a time."""
    t = Tables(spark, tables_dir)
    dicts = a.Dictionaries(t.code_labels, t.airports, t.intl_airports)
    return load_months(t.arrival_records, dicts, job_dir(spark, "arrivals_months"))


# ---------------------------------------------------------------- warehouse

def conformed_dimensions(t: Tables, dicts: a.Dictionaries) -> dict[str, DataFrame]:
    """The fourteen dimensions of the arrivals warehouse.

    Unfiltered: visa types, visa posts, international airports, states,
    both country lists and world places.  With parent-key rules: zips and
    ports need a known state; both demographics tables need a zip state;
    airports need a zip state and an international code; temperatures need
    a zip city; airlines need a code.
    """
    cl = t.code_labels

    def dictionary(name: str, label: str) -> DataFrame:
        return cl.filter(F.col("dictionary") == name).select(
            strip_ws("code").alias("code"), strip_ws("label").alias(label)).distinct()

    states = dictionary("state", "state")
    zips = t.zip_codes.join(states.select(F.col("code").alias("state_id")), "state_id", "left_semi")
    zip_states = zips.select(F.col("state_id").alias("_s")).distinct()
    zip_cities = zips.select(F.col("city").alias("_c")).distinct()
    intl = t.intl_airports.filter(F.col("iata").isNotNull()).distinct()
    pop = d.demographics_population(t.city_demographics, t.zip_codes)
    race = d.demographics_race(t.city_demographics)
    temps = d.clean_temperatures(t.temperature_readings)
    return {
        "dim_visatype": dictionary("visatype", "description"),
        "dim_visapost": dictionary("visapost", "location"),
        "dim_intl_airports": t.intl_airports.distinct(),
        "dim_states": states,
        "dim_countries": dicts.countries,
        "dim_country_codes": dictionary("country", "label"),
        "dim_world_places": t.gazetteer.distinct(),
        "dim_zips": zips.distinct(),
        "dim_ports": dicts.ports.join(states.select(F.col("code").alias("state")), "state",
                                      "left_semi"),
        "dim_demographics": pop.join(zip_states, pop["state_code"] == zip_states["_s"],
                                     "left_semi"),
        "dim_race": race.join(zip_states, race["state_code"] == zip_states["_s"], "left_semi"),
        "dim_airports": dicts.airports.join(zip_states, F.col("state") == zip_states["_s"],
                                            "left_semi")
        .join(intl, F.col("iata_code") == intl["iata"], "left_semi"),
        "dim_temperatures": temps.join(zip_cities, temps["city"] == zip_cities["_c"], "left_semi"),
        "dim_airlines": dictionary("airline", "airline").filter(
            F.col("code").isNotNull() & (F.col("code") != "")),
    }


def arrivals_warehouse(t: Tables, out_dir: str) -> DataFrame:
    """Stage cleaned arrivals and lookups, build the conformed dimensions and
    the arrivals fact, and report the rows of every table."""
    spark = t.spark
    dicts = a.Dictionaries(t.code_labels, t.airports, t.intl_airports)
    staged = f"{out_dir}/staging_arrivals"
    counts = {"staging_arrivals": write_parquet_counted(
        a.clean_arrival_rows(t.arrival_records, dicts), staged)}
    clean = spark.read.parquet(staged)
    for name, df in conformed_dimensions(t, dicts).items():
        counts[name] = write_parquet_counted(df, f"{out_dir}/{name}")
    counts["fact_arrivals"] = write_parquet_counted(a.fact_arrivals(clean, dicts),
                                                    f"{out_dir}/fact_arrivals")
    log_counts(counts)
    require_rows({"fact_arrivals": counts["fact_arrivals"]})
    return counts_frame(spark, counts)


def arrivals_warehouse_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage cleaned arrivals and lookups, build the conformed dimensions and the arrivals
    fact, and report the rows of every table."""
    return arrivals_warehouse(Tables(spark, tables_dir), job_dir(spark, "arrivals_warehouse"))
