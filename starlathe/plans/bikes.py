"""Bike-share trips: station and fleet aggregates, rider extremes and the
monthly backfill into a year/month partitioned table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.operators.quality import EmptyTableError
from starlathe.sources.tables import Tables

log = logging.getLogger("starlathe.bikes")


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station name that trips use, for stations with both."""
    dep_by_id = trips.groupBy(F.col("from_station_id").alias("station_id")) \
        .agg(F.count(F.lit(1)).alias("num_departures"))
    arr_by_id = trips.groupBy(F.col("to_station_id").alias("station_id")) \
        .agg(F.count(F.lit(1)).alias("num_arrivals"))
    names = trips.select(F.col("from_station_id").alias("station_id"),
                         F.col("from_station_name").alias("station_name")).distinct()
    return (names.join(dep_by_id, "station_id").join(arr_by_id, "station_id")
            .filter(F.col("num_arrivals") > 0)
            .select("station_id", "station_name", "num_departures", "num_arrivals"))


def fleet_counts(trips: DataFrame) -> DataFrame:
    """Rides per bike."""
    return trips.groupBy("bikeid").agg(F.count(F.lit(1)).alias("rides"))


def stations_per_city(stations: DataFrame) -> DataFrame:
    """Stations in each city."""
    return stations.groupBy("city").agg(F.count(F.lit(1)).alias("stations"))


def rider_extremes(trips: DataFrame) -> DataFrame:
    """Trips by riders born 1945 or earlier ('old') and after 2000 ('young')."""
    b = F.col("birthyear")
    grp = F.when((b >= 1) & (b <= 1945), "old").when(b > 2000, "young")
    return (trips.filter(b.isNotNull()).withColumn("group_name", grp)
            .filter(F.col("group_name").isNotNull())
            .groupBy("group_name").agg(F.count(F.lit(1)).alias("trips"),
                                       F.min("birthyear").alias("min_birthyear"),
                                       F.max("birthyear").alias("max_birthyear")))


def trip_facts(trips: DataFrame) -> DataFrame:
    """Longest, shortest and mean trip duration per bike."""
    return trips.groupBy("bikeid").agg(
        F.max("tripduration").alias("max_tripduration"),
        F.min("tripduration").alias("min_tripduration"),
        F.avg(F.col("tripduration").cast("double")).alias("average_tripduration"))


def month_range(start_month: str, end_month: str) -> list[tuple[int, int]]:
    """All (year, month) from 'yyyy-MM' to 'yyyy-MM', inclusive."""
    y0, m0 = (int(x) for x in start_month.split("-"))
    y1, m1 = (int(x) for x in end_month.split("-"))
    if (y0, m0) > (y1, m1):
        raise ValueError("start_month is after end_month")
    out, y, m = [], y0, m0
    while (y, m) <= (y1, m1):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_trips(trips: DataFrame, table_path: str, start_month: str = "2018-01",
                   end_month: str = "2019-12", fail_on_empty_month: bool = True) -> DataFrame:
    """Load the trips of a month range into a year/month partitioned table.

    One job writes every month of the range with dynamic partition
    overwrite, so rerunning a range (or an overlapping one) replaces exactly
    its months and never stores a trip twice.  Writers take ranges of month
    and trip id, so a busy month is shared by as many of them as its trips
    fill.  Returns trips per stored month of the range, read back from the
    table.
    """
    months = month_range(start_month, end_month)
    first = date(*months[0], 1)
    y, m = months[-1]
    after = date(y + (m == 12), 1 if m == 12 else m + 1, 1)
    in_range = trips.filter((F.col("start_time") >= F.lit(first).cast("timestamp_ntz"))
                            & (F.col("start_time") < F.lit(after).cast("timestamp_ntz")))
    staged = in_range.withColumn("year", F.year("start_time")) \
        .withColumn("month", F.month("start_time"))
    if fail_on_empty_month:
        present = {(r["year"], r["month"]) for r in
                   staged.groupBy("year", "month").count().select("year", "month").collect()}
        missing = [f"{yy}-{mm:02d}" for yy, mm in months if (yy, mm) not in present]
        if missing:
            raise EmptyTableError(f"months without trips: {', '.join(missing)}")
    writers = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (staged.repartitionByRange(writers, "year", "month", "trip_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month")
     .parquet(table_path))
    stored = trips.sparkSession.read.parquet(table_path)
    month_keys = [y_ * 100 + m_ for y_, m_ in months]
    return (stored.filter((F.col("year") * 100 + F.col("month")).isin(month_keys))
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips")))


# ---------------------------------------------------------------- jobs over a folder

def station_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per station name that trips use, for stations with both."""
    return station_traffic(Tables(spark, tables_dir).bike_trips)


def fleet_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per bike."""
    return fleet_counts(Tables(spark, tables_dir).bike_trips)


def stations_per_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations in each city."""
    return stations_per_city(Tables(spark, tables_dir).bike_stations)


def rider_extremes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by riders born 1945 or earlier ('old') and after 2000 ('young')."""
    return rider_extremes(Tables(spark, tables_dir).bike_trips)


def trip_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest, shortest and mean trip duration per bike."""
    return trip_facts(Tables(spark, tables_dir).bike_trips)


def bike_trip_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the trips of a month range into a year/month partitioned table."""
    from starlathe.session import job_dir
    return backfill_trips(Tables(spark, tables_dir).bike_trips, job_dir(spark, "bike_trips"))
