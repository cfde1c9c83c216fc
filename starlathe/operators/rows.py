"""Row-selection operators: first or latest row per key, top-k with ranks,
consecutive surrogate keys and value bands.

First/latest per key is a grouped ``min``/``max`` over a struct whose leading
fields are the ordering: a grouped aggregate with a map-side partial step, so
a hot key is folded on every executor before the shuffle instead of being
sorted in one task as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _extreme_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName],
                     take_max: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    order_cols = _cols(order)
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in others])
    agg = F.max(packed) if take_max else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_best"))
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
              .select(*df.columns))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (NULLs sort first)."""
    return _extreme_per_key(df, keys, order, take_max=False)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple."""
    return _extreme_per_key(df, keys, order, take_max=True)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows under a total ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    k rows per partition travel; the ranking window then runs over k rows.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def consecutive_ids(df: DataFrame, order: Sequence[ColumnOrName], bucket: Column,
                    id_col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` with no gaps in a total ``order``.

    ``bucket`` must be a monotone coarsening of the order (for example the
    minute of a timestamp that leads the order).  Rows are numbered inside
    their bucket by a window partitioned on the bucket, and each bucket is
    offset by the sizes of all earlier buckets, computed on the small table
    of bucket counts.  No step needs a single task over all rows.
    """
    order_cols = _cols(order)
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy("_bucket").count()
    offsets = sizes.select(
        "_bucket",
        (F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = with_bucket.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    return (numbered.join(offsets, "_bucket")
            .withColumn(id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_n")
                                 + F.lit(start - 1)).cast("long"))
            .drop("_bucket", "_offset", "_n"))


def band_label(value: Column, edges: Sequence[int | float]) -> Column:
    """'lo-hi' for lo <= value < hi over consecutive edges; 'last+' at or above
    the last edge; NULL below the first edge or for NULL values."""
    if not edges:
        raise ValueError("edges must not be empty")
    edges = list(edges)

    def fmt(x: int | float) -> str:
        return str(int(x)) if float(x).is_integer() else str(x)

    expr = F.when(value >= F.lit(edges[-1]), F.lit(f"{fmt(edges[-1])}+"))
    for lo, hi in zip(edges[:-1], edges[1:]):
        expr = expr.when((value >= F.lit(lo)) & (value < F.lit(hi)), F.lit(f"{fmt(lo)}-{fmt(hi)}"))
    return expr.otherwise(F.lit(None).cast("string"))


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool, bool]]) -> DataFrame:
    """Sort on several keys, each (column, ascending, nulls_first)."""
    cols = []
    for name, ascending, nulls_first in keys:
        c = F.col(name)
        if ascending:
            cols.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
        else:
            cols.append(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
    return df.orderBy(*cols)


def rows_in_order(df: DataFrame, keys: Sequence[tuple[str, bool, bool]], n: int) -> DataFrame:
    """The first ``n`` rows of a sort (a per-partition top-n merged once)."""
    return sort_rows(df, keys).limit(n)
