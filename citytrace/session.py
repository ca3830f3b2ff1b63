"""Session settings the jobs rely on, and the shared checkpoint folder.

On a cluster the session is built by the launcher; `configure` only sets the
SQL options the jobs need (adaptive execution with skew handling, charsets
beyond the default set). `local_session` is for tests and local runs.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # GBK-encoded landed files are decoded with `decode(value, 'GBK')`.
    "spark.sql.legacy.javaCharsets": "true",
    # Damaged bytes become the replacement character instead of ending the job.
    "spark.sql.legacy.codingErrorAction": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the runtime SQL options every job expects."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None, warehouse_dir: str | None = None
) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("citytrace")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if warehouse_dir:
        b = b.config("spark.sql.warehouse.dir", warehouse_dir)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    A local session without one gets a temporary folder; on a cluster that fails.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="citytrace-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
    return d
