"""Catalog tables over stored files: registering them, taking up new partitions, and
replacing a table for all its readers at once.

Tables here are external: dropping one forgets its name and leaves its files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starlathe.sources.sinks import latest_version, path_exists, publish_version, version_path


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_files(spark: SparkSession, table: str, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> DataFrame:
    """Register the Parquet files under ``path`` as ``table``, with the partitions they have now."""
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    partitions = f"PARTITIONED BY ({', '.join(map(_quoted, partition_by))})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {partitions} LOCATION {_text(path)}")
    if partition_by and path_exists(spark, path):
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def take_up_partitions(spark: SparkSession, table: str) -> None:
    """Make partitions visible that were written since the table was registered."""
    spark.catalog.recoverPartitions(table)


def add_partitions(spark: SparkSession, table: str, folders: Mapping[str, Mapping[str, object]]) -> None:
    """Add stored folders (path: partition values) to ``table``, all in one step."""
    if folders:
        parts = [f"PARTITION ({', '.join(f'{_quoted(c)} = {_text(v)}' for c, v in values.items())}) LOCATION {_text(path)}"
                 for path, values in folders.items()]
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(parts)}")


def replace_table(spark: SparkSession, name: str, rows: DataFrame, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Store ``rows`` as the next version under ``root`` and switch ``name`` to it.

    ``name`` is a view that shows ``columns`` of one version.  The switch is a single change
    in the catalog after the write has committed: readers see the whole old table or the
    whole new one, and a failed write leaves the old one in place.
    """
    path = publish_version(rows, root, (latest_version(spark, root) or 0) + 1)
    shown = ", ".join(map(_quoted, columns or rows.columns))
    verb = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{verb} VIEW {name} AS SELECT {shown} FROM parquet.{_quoted(path)}")
    return spark.table(name)


def stored_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The version that a replaced table shows, with all its columns."""
    version = latest_version(spark, root)
    return None if version is None else spark.read.parquet(version_path(root, version))
