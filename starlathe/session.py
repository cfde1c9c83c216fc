"""Session construction and the shared work folder.

Jobs that cut lineage or stage intermediate tables write them under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage set by the operator of the cluster; the library only reads it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starlathe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps epoch decoding and date parts stable; AQE
    re-plans joins at runtime (broadcast when a side proves small, split
    skewed partitions); dynamic partition overwrite lets incremental loads
    replace only the partitions they write.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the per-session SQL options the jobs depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder of its own
    (on one machine the local disk is the shared storage); on a cluster the
    setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that stage tables need a shared folder")
        path = tempfile.mkdtemp(prefix="starlathe-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
