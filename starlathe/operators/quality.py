"""Data-quality operators: row counts, non-empty gates, rule violations,
key audits and orphan codes."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("starlathe.quality")

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False),
                             T.StructField("row_count", T.LongType(), False)])


class EmptyTableError(RuntimeError):
    """A table that a load must fill came out empty."""


class ConstraintViolation(RuntimeError):
    """A load broke one of its table's rules."""


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row count per named table (one Spark job per table, counted on executors)."""
    counts = {name: df.count() for name, df in tables.items()}
    for name, n in counts.items():
        log.info("table %s: %d rows", name, n)
    return counts


def log_counts(counts: Mapping[str, int]) -> None:
    for name, n in counts.items():
        log.info("table %s: %d rows", name, n)


def require_rows(counts: Mapping[str, int]) -> None:
    """Fail when any table is empty, naming all empty tables at once."""
    empty = sorted(n for n, c in counts.items() if c == 0)
    if empty:
        raise EmptyTableError(f"empty tables: {', '.join(empty)}")


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """The (table_name, row_count) report of a load."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNT_SCHEMA)


def count_if_each(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One (rule, violations) row per rule, all counted in a single pass."""
    agg = df.agg(*[F.count_if(expr).alias(name) for name, expr in rules.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)") \
        .withColumn("violations", F.col("violations").cast("long"))


def check_foreign_keys(df: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orphans per foreign key: (column, orphan_rows, orphan_keys) for each
    ``column -> (referenced table, referenced column)``; NULL keys are not orphans."""
    parts = []
    for col, (ref, ref_col) in references.items():
        keys = ref.select(F.col(ref_col).alias(col))
        orphans = df.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                                 F.count_distinct(col).alias("orphan_keys"))
                     .select(F.lit(col).alias("column_name"), "orphan_rows", "orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
