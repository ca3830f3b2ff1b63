"""Structured Streaming runners for the message jobs.

The transforms are the batch ones from `citytrace.plans` applied to a
streaming DataFrame. These sink shapes cover the jobs:

* `append_stream` - stateless transforms appended to partitioned files; the
  file sink with a checkpoint is exactly-once across restarts.
* `keyed_merge_stream` - "first seen wins per key": each micro-batch is merged
  into the touched partitions of the keyed table, keeping the least message
  order (ts, partition, offset, element). Replaying a batch after a crash gives
  the same table, and late messages still win when they are earlier, so the
  final table equals the batch result.
* `upsert_stream` - the latest row per key of an aggregated stream.
* `message_file_stream` - unchanged messages as text files in plain folders.
* `zone_alert_stream` - event-time session windows with a watermark; a visit is
  emitted once, after it closes, and written per micro-batch id so a replayed
  batch overwrites its own output instead of repeating alerts.

Sources: `file_messages` (Parquet files landing in a folder) and
`kafka_messages` (topics, with a per-trigger cap), both yielding
(topic, partition, offset, ts, value).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citytrace.operators.dedup import keep_first_seen
from citytrace.operators.zones import enrich_alerts, match_zones, visit_alerts
from citytrace.sinks.message_files import RECORDS_PER_FILE, write_messages
from citytrace.sinks.versions import VersionedTable

MESSAGE_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, value string"


def file_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landing as Parquet files in `folder`, as a stream."""
    r = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def kafka_messages(
    spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest", max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Messages of Kafka topics as a stream (needs the Kafka connector on the classpath)."""
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return r.load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value")
    )


def start(writer, available_now: bool) -> StreamingQuery:
    """Starts a query that ends with the data there is, or one that goes on."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    parts: Sequence[str] = (),
    fmt: str = "parquet",
    max_records_per_file: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends a stateless stream to partitioned files (exactly-once with the checkpoint)."""
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if parts:
        w = w.partitionBy(*parts)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    return start(w, available_now)


def keyed_merge_stream(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    path: str,
    checkpoint: str,
    parts: Sequence[str],
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps, per key, the row with the least `order` seen so far, in a versioned table.

    The table keeps the order columns next to the row so later batches can be
    compared with it. Each batch only reads and rewrites the partitions it
    touches, in one step. A batch replayed after a crash finds the table before it
    or after it, and gives the same rows.
    """
    keep = list(columns) + [c for c in order if c not in columns]
    table = VersionedTable(df.sparkSession, path, parts)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        best = keep_first_seen(batch, keys, order, keep)
        table.merge(best, lambda current, new: keep_first_seen(current.unionByName(new), keys, order, keep), done=(checkpoint, epoch_id))

    w = df.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(w, available_now)


def upsert_stream(
    df: DataFrame, keys: Sequence[str], path: str, checkpoint: str, parts: Sequence[str] = (), available_now: bool = True
) -> StreamingQuery:
    """Keeps the latest row of each key of an aggregated stream in a versioned table.

    Each batch brings the rows that changed, so late messages correct what was written before.
    """
    table = VersionedTable(df.sparkSession, path, parts)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.upsert(batch, keys, done=(checkpoint, epoch_id))

    w = df.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return start(w, available_now)


def batch_name(checkpoint: str, epoch_id: int) -> str:
    """A name that belongs to one batch of one stream."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{epoch_id}"


def message_file_stream(
    df: DataFrame, path: str, checkpoint: str, order: Sequence[str] = (), records_per_file: int = RECORDS_PER_FILE, available_now: bool = True
) -> StreamingQuery:
    """Writes the `value` of each row unchanged to text files under its `folder`, once, also after a restart."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_messages(batch, path, batch_name(checkpoint, epoch_id), order, records_per_file)

    return start(df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def zone_alert_stream(
    pings: DataFrame,
    zones: DataFrame,
    registry: DataFrame,
    path: str,
    checkpoint: str,
    gap_s: int = 60,
    min_dwell_s: int = 30,
    watermark: str = "10 minutes",
    available_now: bool = True,
) -> StreamingQuery:
    """Alerts for visits over `min_dwell_s`, emitted once each visit's session has closed.

    Pings are epoch-second `loc_time`; a session window with a gap of
    `gap_s + 1` seconds keeps pings exactly `gap_s` apart in one visit.
    """
    matched = match_zones(pings, zones).withColumn("event_ts", F.timestamp_seconds("loc_time"))
    pt = F.struct(F.col("loc_time"), F.col("lng"), F.col("lat"))
    sess = (
        matched.withWatermark("event_ts", watermark)
        .groupBy("vehicle_id", "zone_id", F.session_window("event_ts", f"{gap_s + 1} seconds"))
        .agg(
            F.min("loc_time").alias("first_time"),
            F.max("loc_time").alias("last_time"),
            F.count(F.lit(1)).cast("bigint").alias("pings"),
            F.max("speed").alias("max_speed"),
            F.collect_list(pt).alias("_pts"),
        )
        .select(
            "vehicle_id", "zone_id", "first_time", "last_time",
            (F.col("last_time") - F.col("first_time")).alias("dwell_s"), "pings", "max_speed",
            F.array_sort("_pts").alias("track"),
        )
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        alerts = enrich_alerts(visit_alerts(batch, min_dwell_s), registry, zones)
        alerts.write.mode("overwrite").parquet(os.path.join(path, f"batch={epoch_id}"))

    w = sess.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(w, available_now)


def run_to_end(q: StreamingQuery) -> None:
    """Waits for an available-now query to finish and surfaces its error, if any."""
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))

