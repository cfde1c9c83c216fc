"""Writers: partitioned Parquet, compressed CSV, versioned table swaps and
file compaction.

A table that a job rewrites from itself is written to a new numbered version
folder; readers take the highest version whose write committed, so they
never see a half-written table and the job never overwrites what it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", options: dict[str, str] | None = None) -> None:
    """Overwrite (or append) a Parquet table, optionally partitioned.

    Overwriting replaces the whole table, also where the session replaces only the
    partitions written; loads that want that pass ``partitionOverwriteMode`` themselves.
    """
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_parquet_unsorted(df: DataFrame, path: str, partition_by: list[str], open_files: int = 8) -> None:
    """Write like :func:`write_parquet`, for tables much larger than what they are made from.

    Spark sorts the rows of a task by partition first, on disk if they are many.  Here a task
    keeps a file open for each of its partitions instead, and sorts only what is left when it
    meets more than ``open_files`` of them.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, open_files)
    try:
        write_parquet(df, path, partition_by)
    finally:
        conf.set(key, before)


def write_parquet_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                          mode: str = "overwrite", options: dict[str, str] | None = None) -> int:
    """Write like :func:`write_parquet` and return the number of rows written,
    counted by the write itself (an observed metric), not by a second job."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by, mode,
                  options)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str, compression: str = "gzip", quote_all: bool = False,
              partition_by: list[str] | None = None) -> None:
    """CSV with a header, compressed per part file (several parts keep the load parallel)."""
    w = df.write.mode("overwrite").option("header", True).option("compression", compression)
    if quote_all:
        w = w.option("quoteAll", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (checked on the file system, not by reading it)."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Version numbers under ``table_root`` whose write committed (``_SUCCESS`` present)."""
    fs, root = _hadoop_fs(spark, table_root)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(table_root: str, version: int) -> str:
    return f"{table_root}/v={version:012d}"


def latest_version(spark: SparkSession, table_root: str, before: int | None = None) -> int | None:
    """Highest committed version, optionally only those below ``before``."""
    vs = [v for v in committed_versions(spark, table_root) if before is None or v < before]
    return vs[-1] if vs else None


def publish_version(df: DataFrame, table_root: str, version: int,
                    partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of a table.

    Readers take the highest committed version, so a failed or partial
    write is never read, and rewriting the same version (a replayed batch)
    replaces only that version folder.
    """
    path = version_path(table_root, version)
    write_parquet(df, path, partition_by)
    return path


def read_latest(spark: SparkSession, table_root: str, schema=None,
                before: int | None = None) -> DataFrame | None:
    v = latest_version(spark, table_root, before)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(table_root, v))


def read_appended(spark: SparkSession, table_root: str, schema=None,
                  before: int | None = None) -> DataFrame | None:
    """An append-only table kept as one folder per committed version: the
    union of every committed version (optionally only those below ``before``)."""
    vs = [v for v in committed_versions(spark, table_root) if before is None or v < before]
    if not vs:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[version_path(table_root, v) for v in vs])


def compact(df: DataFrame, path: str, target_rows_per_file: int = 1_000_000,
            row_count: int | None = None) -> int:
    """Rewrite many small files as files of about ``target_rows_per_file`` rows.

    The number of files follows from the row count; rows are spread by
    round-robin repartitioning, so no task holds more than one file's rows.
    Returns the number of files written.
    """
    n = df.count() if row_count is None else row_count
    files = max(1, -(-n // target_rows_per_file))
    df.repartition(files).write.mode("overwrite").parquet(path)
    return files
