"""Intermediate tables in the shared checkpoint folder.

Writing a table cuts the lineage: a lost executor costs its own tasks, not the
whole job. The folder is the one the session names; a session without one (a
local run) gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def staging_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder; Spark deletes it when the application ends."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        root = tempfile.mkdtemp(prefix="citytrace-")
        sc.setCheckpointDir(root)
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` once and reads it back."""
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
