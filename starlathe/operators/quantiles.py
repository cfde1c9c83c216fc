"""Exact quantiles without gathering a group into one task.

Approximate cut points close to each wanted quantile split the values of a group into
ranges.  Counting every range exactly tells which ones hold the wanted ranks, and only the
distinct values of those are put in order.  The same steps answer groups of every size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A cut point misses its rank by one in this many values of the group at most.
ACCURACY = 2000
#: How far below and above a quantile its two cut points lie, as a share of the group.
MARGIN = 2 / ACCURACY


def exact_quantiles(df: DataFrame, key: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Per ``key``: n and the exact quantiles of ``value`` (non-NULL values only) at
    ``probs``, linear between the closest ranks, as columns ``q0, q1, ...``.

    ``key`` should have few values, such as the names of columns: their cut
    points are sent to every task.
    """
    d = df.filter(F.col(value).isNotNull()).select(F.col(key).alias("_k"),
                                                   F.col(value).cast("double").alias("_v"))
    around = sorted(min(max(p + side, 0.0), 1.0) for p in probs for side in (-MARGIN, MARGIN))
    cuts = d.groupBy("_k").agg(F.percentile_approx("_v", around, ACCURACY).alias("_cuts"))
    # Values equal to a cut point are a range of their own, so a frequent value widens no other.
    place = F
    for i in range(len(around)):
        cut = F.col("_cuts")[i]
        place = place.when(F.col("_v") < cut, 2 * i).when(F.col("_v") == cut, 2 * i + 1)
    ranged = d.join(F.broadcast(cuts), "_k").select("_k", "_v", place.otherwise(2 * len(around)).alias("_range"))
    counts = ranged.groupBy("_k", "_range").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy("_k").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sized = counts.select(
        "_k", "_range", "_c", F.coalesce(F.sum("_c").over(running), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy("_k")).alias("_n"))

    # Each quantile lies between two ranks; each rank lies in one range.
    wanted = sized.select("*", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), (1.0 + float(p) * (F.col("_n") - 1)).alias("at"))
        for i, p in enumerate(probs)])).alias("_q"))
    wanted = wanted.select("_k", "_range", "_before", "_n", "_q.i", "_q.at", "_c", F.explode(
        F.array_distinct(F.array(F.floor("_q.at"), F.ceil("_q.at")))).alias("_rank"))
    wanted = wanted.filter((F.col("_rank") > F.col("_before"))
                           & (F.col("_rank") <= F.col("_before") + F.col("_c"))).drop("_c")

    held = ranged.join(F.broadcast(wanted.select("_k", "_range").distinct()), ["_k", "_range"])
    order = Window.partitionBy("_k", "_range").orderBy("_v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = held.groupBy("_k", "_range", "_v").agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn("_upto", F.sum("_c").over(order))
    place = F.col("_rank") - F.col("_before")
    found = values.join(F.broadcast(wanted), ["_k", "_range"]).filter(
        (place <= F.col("_upto")) & (place > F.col("_upto") - F.col("_c")))
    share = 1 - F.abs(F.col("at") - F.col("_rank"))
    return found.groupBy(F.col("_k").alias(key), F.col("_n").alias("n")).agg(*[
        F.sum(F.when(F.col("i") == i, F.col("_v") * share)).alias(f"q{i}")
        for i in range(len(probs))])
