"""File readers and writers beyond Parquet: JSON lines and arrays, records with
rejects, bucketed tables, and SQL over named frames.

All readers take a declared schema where the format allows one, so a file
set never changes type from one run to the next.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              glob: str | None = None, recursive: bool = True) -> DataFrame:
    """JSON-lines files under a folder tree (optionally only names matching ``glob``)."""
    r = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        r = r.option("pathGlobFilter", glob)
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def scan_json_array(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Files that each hold one JSON array of records (or one record)."""
    r = spark.read.option("multiLine", "true")
    if schema is not None:
        r = r.schema(schema)
    return r.json(path)


def scan_with_rejects(spark: SparkSession, path: str, schema: T.StructType,
                      fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Read keeping malformed records aside.

    Returns (good rows, rejected rows); rejected rows keep the parsed fields
    (mostly NULL) beside the raw record text in ``_corrupt_record``.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    parse = {"json": F.from_json, "csv": F.from_csv}[fmt]
    fields = with_corrupt.simpleString().removeprefix("struct<").removesuffix(">") if fmt == "csv" else with_corrupt
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    df = lines.select(parse("value", fields, {"columnNameOfCorruptRecord": CORRUPT}).alias("r")).select("r.*")
    good = df.filter(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return good, df.filter(F.col(CORRUPT).isNotNull())


def sink_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Records as JSON lines."""
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.json(path)


def sink_bucketed(df: DataFrame, table: str, buckets: int, key: str,
                  sort_key: str | None = None, path: str | None = None) -> None:
    """Save a table bucketed (and sorted) on a join key, so later joins and
    aggregations on that key with a table bucketed the same way need no shuffle."""
    w = df.write.mode("overwrite").bucketBy(buckets, key)
    if sort_key:
        w = w.sortBy(sort_key)
    if path:
        w = w.option("path", path)
    w.saveAsTable(table)


def sql_over_views(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame],
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Run parameterised SQL over named frames (registered as temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
