"""Streaming jobs: each wires a message stream through a batch transform into a sink."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citytrace.config import AS_OF, local_epoch
from citytrace.functions.times import epoch_to_local
from citytrace.operators.dedup import keep_least
from citytrace.operators.positions import standardise
from citytrace.operators.zones import enrich_alerts, match_zones, visit_alerts, visits
from citytrace.plans.messages import (
    BUS_SINK_COLUMNS,
    NAV_TRACK_COLUMNS,
    RIDEHAIL_COLUMNS,
    ORDER,
    archive_folder,
    bus_ping_rows,
    classify_bus_csv,
    fresh_records,
    loss_windows,
    navigation_track_points,
    partner_pings,
    quality_windows,
    ridehail_batch_points,
    route_fleet_relay,
    stepped_silence_alerts,
)
from citytrace.plans.positions import FLEET
from citytrace.plans.video import route_video_messages
from citytrace.sinks.message_files import write_messages
from citytrace.sinks.versions import VersionedTable
from citytrace.sources.tables import GPS_ROOT
from citytrace.streaming.runners import append_stream, batch_name, keyed_merge_stream, message_file_stream, start, upsert_stream

PARTS = ["city", "year", "month", "day"]
# Keyed merge tables add the local hour, so a micro-batch rewrites only the hours it touches.
MERGE_PARTS = PARTS + ["hour"]


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", F.hour(epoch_to_local(F.col("loc_time"))))


def bus_ping_sink(msgs: DataFrame, paths: Sequence[str], checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Typed bus CSV messages appended to each configured path, partitioned by fdate."""
    rows = bus_ping_rows(msgs.filter(F.col("topic") == "bus_gps_csv")).select(*BUS_SINK_COLUMNS)
    return [
        append_stream(rows, p, os.path.join(checkpoint_root, f"bus_sink_{i}"), ["fdate"], available_now=available_now)
        for i, p in enumerate(paths)
    ]


def navigation_tracks(msgs: DataFrame, path: str, checkpoint: str, as_of: str = AS_OF, available_now: bool = True) -> StreamingQuery:
    """Thinned navigation track points; the earliest message's point wins per key."""
    pts = _with_hour(navigation_track_points(msgs.filter(F.col("topic") == "gps_nav_track"), local_epoch(as_of)))
    return keyed_merge_stream(
        pts, ["vehicle_id", "loc_time"], ORDER + ["_pos"], NAV_TRACK_COLUMNS + ["hour"], path, checkpoint, MERGE_PARTS, available_now
    )


def ridehail_batches(msgs: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ride-hail batch elements; the earliest message's element wins per key."""
    pts = _with_hour(ridehail_batch_points(msgs.filter(F.col("topic") == "gps_ridehail_batch")))
    return keyed_merge_stream(
        pts, ["vehicle_id", "loc_time"], ORDER + ["_pos"], RIDEHAIL_COLUMNS + ["hour"], path, checkpoint, MERGE_PARTS, available_now
    )


def position_dedup(msgs: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Usable bus pings, first seen per (device, second)."""
    df = classify_bus_csv(msgs.filter(F.col("topic") == "bus_gps_csv")).filter(F.col("kind") == "usable")
    f = F.col("_f")
    df = df.select(
        *ORDER,
        F.get(f, 3).alias("device_id"),
        F.col("event_time").alias("loc_time"),
        F.get(f, 4).try_cast("double").alias("lng"),
        F.get(f, 5).try_cast("double").alias("lat"),
        F.get(f, 6).try_cast("double").alias("speed"),
        F.floor(F.col("event_time") / 3600).alias("epoch_hour"),
    )
    cols = ["device_id", "loc_time", "lng", "lat", "speed", "partition", "offset", "epoch_hour"]
    return keyed_merge_stream(df, ["device_id", "loc_time"], ORDER, cols, path, checkpoint, ["epoch_hour"], available_now)


def stale_filter(msgs: DataFrame, path: str, checkpoint: str, max_age_s: int = 900, available_now: bool = True) -> StreamingQuery:
    """Fresh bus records only; a plain filter, so no watermark drops anything."""
    df = fresh_records(classify_bus_csv(msgs.filter(F.col("topic") == "bus_gps_csv")), max_age_s)
    return append_stream(df.select("partition", "offset", "event_time", F.col("age_s").cast("bigint")), path, checkpoint, available_now=available_now)


def fleet_routing(msgs: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Relayed fleet lines written unchanged under their per-class destination folder."""
    df = route_fleet_relay(msgs.filter(F.col("topic") == "fleet_relay"))
    df = df.select(F.col("destination").alias("folder"), "partition", "offset", "value")
    return message_file_stream(df, path, checkpoint, ["partition", "offset"], available_now=available_now)


def video_routing(msgs: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raw video messages written unchanged under the destination of their type."""
    df = route_video_messages(msgs.filter(F.col("topic").isin("video_ai_nested", "video_ai_flat")), "value")
    df = df.withColumnRenamed("destination", "folder")
    return message_file_stream(df, path, checkpoint, ["topic", "partition", "offset"], available_now=available_now)


def partner_export(
    msgs: DataFrame, devices: DataFrame, routes: DataFrame, path: str, checkpoint: str, topic: str = "partner_bus", available_now: bool = True
) -> StreamingQuery:
    """Fresh bus pings published as JSON messages of the partner's topic, which is a folder of `path`."""
    pings = partner_pings(msgs.filter(F.col("topic") == "bus_gps_csv"), devices, routes)
    df = pings.select(F.lit(topic).alias("folder"), "partition", "topic_offset", F.to_json(F.struct(*pings.columns)).alias("value"))
    return message_file_stream(df, path, checkpoint, ["partition", "topic_offset"], available_now=available_now)


def raw_archive(
    msgs: DataFrame, path: str, checkpoint: str, grain: str = "hour", max_records_per_file: int = 200_000, available_now: bool = True
) -> StreamingQuery:
    """Raw messages landed as text by arrival folder, rolling files at a record count."""
    df = msgs.select(archive_folder(grain).alias("folder"), *ORDER, "value")
    return message_file_stream(df, path, checkpoint, ORDER, max_records_per_file, available_now)


def feed_quality(msgs: DataFrame, path: str, checkpoint: str, watermark: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Quality counts of the bus feed per arrival window, corrected while messages come at most `watermark` late."""
    rows = quality_windows(msgs.filter(F.col("topic") == "bus_gps_csv").withWatermark("ts", watermark))
    return upsert_stream(rows.withColumn("day", F.to_date("window_start")), ["window_start"], path, checkpoint, ["day"], available_now)


def feed_loss(msgs: DataFrame, path: str, checkpoint: str, watermark: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Loss rate of the bus feed per arrival window, corrected as in `feed_quality`."""
    rows = loss_windows(msgs.filter(F.col("topic") == "bus_gps_csv").withWatermark("ts", watermark))
    return upsert_stream(rows.withColumn("day", F.to_date("window_start")), ["window_start"], path, checkpoint, ["day"], available_now)


def clock_ticks(spark: SparkSession) -> DataFrame:
    """The time of day as a stream (`ts`), a row a second."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("ts"))


def silence_alerts_stream(
    msgs: DataFrame, ticks: DataFrame, root: str, checkpoint: str, steps_min: tuple[int, ...] = (5, 15, 30, 60), available_now: bool = True
) -> StreamingQuery:
    """Alerts for topics that have been silent for each of `steps_min` minutes.

    `<root>/alerts` is a versioned table with one row per silence and step; its `resumed_at` is
    filled when data returns. `<root>/notices` gets each alert once, as a JSON message, when
    it is raised. `ticks` (`ts`) tell the time, so alerts are raised while no message arrives.

    Of the messages, only each topic's first and last arrival in every slot of the shortest
    step are kept, in `<root>/arrivals`. So messages that come late, or after a restart,
    give the alerts of the whole feed.
    """
    spark = msgs.sparkSession
    seen = VersionedTable(spark, f"{root}/arrivals")
    alerts = VersionedTable(spark, f"{root}/alerts")
    slot = F.floor(F.unix_seconds("ts") / (min(steps_min) * 60))

    def extremes(arrivals: DataFrame) -> DataFrame:
        found = arrivals.groupBy("topic", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        return found.select("topic", "slot", "first", "last")

    def raise_alerts(batch: DataFrame, epoch_id: int) -> None:
        # Ticks have no topic: their latest one is the time.
        new = extremes(batch.select("topic", slot.alias("slot"), F.col("ts").alias("first"), F.col("ts").alias("last")))
        new = new.withColumn("slot", F.when(F.col("topic").isNotNull(), F.col("slot")))
        seen.merge(extremes(new), lambda current, more: extremes(current.unionByName(more)), done=(checkpoint, epoch_id))
        arrivals = seen.read()
        now = arrivals.agg(F.max(F.unix_seconds("last"))).first()[0]
        if now is None:
            return
        ends = arrivals.where("topic is not null").select("topic", F.explode(F.array("first", "last")).alias("ts"))
        raised = stepped_silence_alerts(ends, steps_min, now)
        known = alerts.read() if alerts.exists() else raised.where("false")
        fresh = raised.join(known, ["topic", "silent_from", "step_min"], "left_anti").withColumn("value", F.to_json(F.struct(*raised.columns)))
        write_messages(fresh.withColumn("folder", F.lit("silence")), f"{root}/notices", batch_name(checkpoint, epoch_id), ["alert_at"])
        alerts.replace(raised, F.lit(True), done=(checkpoint, epoch_id))

    both = msgs.select("topic", "ts").unionByName(ticks.select(F.lit(None).cast("string").alias("topic"), "ts"))
    writer = both.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def fleet_zone_alerts(
    lines: DataFrame,
    zones: DataFrame,
    registry: DataFrame,
    root: str,
    checkpoint: str,
    delay_s: int = 600,
    gap_s: int = 60,
    min_dwell_s: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Zone alerts from landed fleet lines (`path, line`), repeated lines and all.

    `<root>/alerts` gets the alert of each visit once, when `gap_s` and `delay_s` have
    passed since the visit's last ping, by the time of the newest ping. Pings that come
    more than `delay_s` late are kept in `<root>/late` instead. `<root>/open` holds the pings
    of the last `delay_s` seconds and of visits that go on: of one vehicle and second the least
    row counts, as in the standard table, also when its copies land in different batches.
    All three are versioned tables that a replayed batch does not change.
    """
    spark = lines.sparkSession
    alerts, late, held = (VersionedTable(spark, f"{root}/{name}") for name in ("alerts", "late", "open"))
    keys, columns = list(FLEET.keys), list(FLEET.columns)

    def follow(batch: DataFrame, epoch_id: int) -> None:
        done = (checkpoint, epoch_id)
        new = standardise(batch, FLEET).persist()
        known = held.read() if held.exists() else new.where("false")
        newest = known.agg(F.max("loc_time")).first()[0]
        in_time = F.lit(True) if newest is None else F.col("loc_time") >= newest - delay_s
        missed = new.where(~in_time)
        if not missed.isEmpty():
            late.append(missed, done=done)

        pings = keep_least(known.unionByName(new.where(in_time)), keys, columns).persist()
        newest = pings.agg(F.max("loc_time")).first()[0]
        if newest is not None:
            settled = newest - delay_s
            places = pings.select("vehicle_id", "loc_time", "lng", "lat", "speed")
            found = visits(match_zones(places, zones.select("zone_id", "vertices")), gap_s).persist()
            over = F.col("last_time") < settled - gap_s
            raised = visit_alerts(found.where(over), min_dwell_s)
            if not raised.isEmpty():
                alerts.append(enrich_alerts(raised, registry, zones), done=done)
            of_open = found.where(~over).select("vehicle_id", F.explode("track.loc_time").alias("loc_time"))
            kept = pings.where(F.col("loc_time") < settled).join(of_open, ["vehicle_id", "loc_time"], "left_semi")
            held.replace(kept.select(*columns).unionByName(pings.where(F.col("loc_time") >= settled)), F.lit(True), done=done)
            found.unpersist()
        pings.unpersist()
        new.unpersist()

    fleet = lines.where(F.col("path").startswith(f"{GPS_ROOT}{FLEET.feed}/"))
    return start(fleet.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint), available_now)
