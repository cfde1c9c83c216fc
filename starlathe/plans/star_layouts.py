"""The sales star in two layouts, to see what placing joined tables together saves."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.plans import rental
from starlathe.session import job_dir
from starlathe.sources.sinks import write_parquet
from starlathe.sources.tables import Tables

QUERIES = {"oneDim": rental.ssb_discount_revenue, "twoDim": rental.ssb_brand_revenue,
           "drill": rental.ssb_city_revenue, "oneDimSameDist": rental.ssb_colocated}
TABLES = ["lineitem", "orders", "part", "supplier", "customer", "nation", "region"]
#: Tables stored in buckets of one key, so that their join needs no shuffle.
TOGETHER = {"lineitem": "l_partkey", "part": "p_partkey"}


class StoredStar:
    """Stored tables under their names, to run queries on."""

    def __init__(self, tables: dict[str, DataFrame], registered: tuple[str, ...] = ()):
        self.__dict__.update(tables)
        self.registered = registered


def store_plain(t: Tables, out_dir: str) -> StoredStar:
    """The tables as they come."""
    for name in TABLES:
        write_parquet(getattr(t, name), f"{out_dir}/{name}")
    return StoredStar({name: t.spark.read.parquet(f"{out_dir}/{name}") for name in TABLES})


def store_together(t: Tables, out_dir: str, buckets: int | None = None) -> StoredStar:
    """The tables with order lines and parts both in buckets of the part key."""
    buckets = buckets or int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    stored, registered = {}, []
    for name in TABLES:
        df = getattr(t, name)
        if name in TOGETHER:
            table = f"{name}_{uuid.uuid4().hex[:12]}"
            # Dealt out by the same hash as the buckets, so each task writes one file.
            (df.repartition(buckets, TOGETHER[name]).write.bucketBy(buckets, TOGETHER[name]).sortBy(TOGETHER[name])
             .option("path", f"{out_dir}/{name}").saveAsTable(table))
            stored[name] = t.spark.table(table)
            registered.append(table)
        else:
            write_parquet(df, f"{out_dir}/{name}")
            stored[name] = t.spark.read.parquet(f"{out_dir}/{name}")
    return StoredStar(stored, tuple(registered))


def compare_layouts(t: Tables, out_dir: str) -> DataFrame:
    """Rows, total revenue and seconds of each report query on each layout.

    The bucketed tables are known to the catalogue only while the queries run.
    """
    layouts = {"nodist": store_plain(t, f"{out_dir}/plain"), "dist": store_together(t, f"{out_dir}/together")}
    rows = []
    for layout, star in layouts.items():
        for name, query in QUERIES.items():
            began = time.perf_counter()
            n, revenue = query(star).agg(F.count(F.lit(1)), F.sum("revenue").cast("double")).first()
            rows.append((name, layout, n, revenue, time.perf_counter() - began))
    for table in layouts["dist"].registered:
        t.spark.sql(f"DROP TABLE {table}")
    return t.spark.createDataFrame(rows, "query string, layout string, result_rows long, revenue double, seconds double")


def star_layout_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the sales star in an ordinary and a co-located layout and run four reports on each."""
    return compare_layouts(Tables(spark, tables_dir), job_dir(spark, "star_layouts"))
