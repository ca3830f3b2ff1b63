"""Writers for the standard, serving and quarantine tables.

* `append_partitioned` - partitioned Parquet, optionally bucketed by entity and
  sorted by time within files (bucketing needs a catalog table).
* `replace_partitions` - dynamic partition overwrite: replaces exactly the partitions
  that receive rows.
* `replace_period` - rerunnable load of a named period: as above, and what the table
  held of the period but the new rows lack ends up empty.
* `compact` - distinct rows rebalanced into few files per partition.
* `drop_expired_partitions` - retention on catalog tables by dropping whole
  partitions older than a cutoff.
* `write_database` / `publish_messages` - relational and message sinks.

Partitions are replaced by Spark's own overwrite, one after the other. Tables that must
change in one step, keyed merges among them, are in `citytrace.sinks.versions`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _rebalanced(df: DataFrame, parts: Sequence[str], sort_by: Sequence[str] = ()) -> DataFrame:
    # Rebalance lets adaptive execution split a large partition value (a busy
    # day) into several advisory-size tasks instead of one task per value.
    out = df.hint("rebalance", *parts) if parts else df
    return out.sortWithinPartitions(*parts, *sort_by) if (parts or sort_by) else out


def append_partitioned(
    df: DataFrame,
    path: str,
    parts: Sequence[str],
    sort_by: Sequence[str] = (),
    bucket_by: str | None = None,
    buckets: int = 32,
    table: str | None = None,
) -> None:
    """Appends Parquet partitioned by `parts`; with `bucket_by` (and a table name)
    rows are bucketed by entity and sorted by `sort_by` within each bucket file.

    Jobs that group or join such a table by entity read it without a shuffle.
    """
    if bucket_by:
        if not table:
            raise ValueError("bucketed output needs a catalog table name")
        (
            # Dealt out by bucket, each bucket is one file a partition.
            df.repartition(buckets, bucket_by)
            .write.mode("append")
            .format("parquet")
            .partitionBy(*parts)
            .bucketBy(buckets, bucket_by)
            .sortBy(*(sort_by or [bucket_by]))
            .option("path", path)
            .saveAsTable(table)
        )
        return
    _rebalanced(df, parts, sort_by).write.mode("append").partitionBy(*parts).parquet(path)


def replace_partitions(df: DataFrame, path: str, parts: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Overwrites exactly the partitions present in `df` (dynamic partition overwrite)."""
    (
        _rebalanced(df, parts, sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def replace_period(df: DataFrame, path: str, parts: Sequence[str], period: Column, sort_by: Sequence[str] = ()) -> None:
    """Makes the table hold exactly the rows of `df` in `period`, a condition on the partition columns.

    Partitions of the period without new rows end up empty; all others stay as they are.
    """
    rows = df.where(period)
    gone = []
    if _exists(df.sparkSession, path):
        folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
        held = df.sparkSession.read.schema(df.schema).parquet(path).where(period).select(*parts, folder).distinct()
        gone = held.join(rows.select(*parts).distinct(), list(parts), "left_anti").collect()
    replace_partitions(rows, path, parts, sort_by)
    nothing = df.sparkSession.createDataFrame([], df.drop(*parts).schema)
    for partition in gone:
        nothing.write.mode("overwrite").parquet(partition["folder"])


def write_quarantine(rejected: DataFrame, path: str, run_day: int) -> None:
    """Rejected lines with their reason, replaced per run day so reruns do not duplicate them."""
    replace_period(rejected.withColumn("run_day", F.lit(run_day)), path, ["run_day", "reason"], F.col("run_day") == run_day)


def _file(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, files = _file(spark, path)
    return files.exists(p)


def compact(df: DataFrame, path: str, parts: Sequence[str], fmt: str = "parquet", value: str | None = None) -> None:
    """Writes distinct rows as few files per partition (Parquet, or text of one column)."""
    out = _rebalanced(df.distinct(), parts)
    if fmt == "text" and value:
        out = out.select(*parts, value)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).format(fmt).save(path)


def drop_expired_partitions(spark: SparkSession, table: str, date_part: str, cutoff: int) -> list[str]:
    """Drops catalog-table partitions whose `date_part` value is before `cutoff` (all of them,
    not only the one exactly at the retention edge). Returns the dropped partition specs."""
    specs = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    dropped = []
    for spec in specs:
        kv = dict(p.split("=", 1) for p in spec.split("/"))
        if int(kv[date_part]) < cutoff:
            cond = ", ".join(f"{k}='{v}'" for k, v in kv.items())
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({cond})")
            dropped.append(spec)
    return dropped


def write_database(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Appends rows to a relational table over JDBC (each task writes its partition in batches)."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def publish_messages(df: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Sends (key, value) rows to a Kafka topic when servers are given, else writes them
    as JSON-lines files under `target` (a folder)."""
    if kafka_servers:
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value").write.format("kafka").option(
            "kafka.bootstrap.servers", kafka_servers
        ).option("topic", target).save()
    else:
        df.select("key", "value").write.mode("append").json(target)
