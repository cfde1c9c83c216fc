"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.session import job_dir


def _nearest(links: DataFrame) -> DataFrame:
    """Tie every neighbour of a node, and the node itself, to the smallest among them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (a, b).

    Each step ties the larger neighbours of every node to its smallest one, then
    the smaller ones, which halves the depth of the trees that remain.  Nodes with
    very many links are met by joins and minima only, never as a list.  Every step
    is written to the shared work folder.
    """
    spark = links.sparkSession
    path = job_dir(spark, "components")
    links.select("a", "b").where("a != b").distinct().write.parquet(f"{path}/0")
    step, before = 0, None
    while True:
        links = spark.read.parquet(f"{path}/{step}")
        # Larger neighbours: look at links from both ends, keep what points down.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        step += 1
        _nearest(large).write.parquet(f"{path}/{step}")
        state = spark.read.parquet(f"{path}/{step}").agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
    found = spark.read.parquet(f"{path}/{step}").groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    roots = found.select(F.col("component").alias("id")).distinct().withColumn("component", F.col("id"))
    return found.unionByName(roots)
