"""Streams over landed messages equal the batch jobs, across a restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from citytrace.plans.messages import (
    bus_partner_export,
    bus_ping_stream_sink,
    feed_loss_rate,
    feed_quality_counts,
    feed_silence_escalation,
    navigation_track_stream,
)
from citytrace.plans.positions import fleet_gps_std
from citytrace.plans.video import video_message_routing
from citytrace.plans.zones import restricted_zone_alerts
from citytrace.sinks.message_files import read_messages
from citytrace.sources.tables import load
from citytrace.streaming import jobs
from citytrace.streaming.runners import file_messages, run_to_end, zone_alert_stream


def _split_source(spark, mid_dir, folder, topics):
    msgs = load(spark, mid_dir, "feed_messages").filter(F.col("topic").isin(*topics))
    # Odd offsets arrive later, so the second batch holds messages older than the first's.
    first = msgs.filter(F.col("offset") % 2 == 0)
    second = msgs.filter(F.col("offset") % 2 == 1)
    return first, second


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_zone_alert_stream_equals_batch(spark, mid_dir, scratch_dir):
    pings = fleet_gps_std(spark, mid_dir).select("vehicle_id", "loc_time", "lng", "lat", "speed")
    src = os.path.join(scratch_dir, "pings")
    # Pings arrive in event-time order (within the watermark), in two halves.
    cut = 1_712_000_000
    pings.filter(F.col("loc_time") < cut).write.parquet(src)
    zones = load(spark, mid_dir, "zones")
    registry = load(spark, mid_dir, "vehicle_registry")
    out = os.path.join(scratch_dir, "alerts")
    ck = os.path.join(scratch_dir, "ck_alerts")

    def run():
        stream = spark.readStream.schema(pings.schema).option("maxFilesPerTrigger", 1).parquet(src)
        run_to_end(zone_alert_stream(stream, zones, registry, out, ck, watermark="1 hour"))

    run()
    later = pings.filter(F.col("loc_time") >= cut)
    # A made-up ping a week later in the first zone's corner advances the watermark past every visit.
    corner = zones.select("zone_id", F.get("vertices", 0).alias("v")).orderBy("zone_id").first()
    sentinel = spark.createDataFrame(
        [("sentinel", 1_713_000_000, corner.v.lng, corner.v.lat, 1.0)],
        "vehicle_id string, loc_time bigint, lng double, lat double, speed double",
    ).select("vehicle_id", "loc_time", F.col("lng").cast("decimal(10,6)"), F.col("lat").cast("decimal(10,6)"), F.col("speed").cast("decimal(4,1)"))
    later.unionByName(sentinel).write.mode("append").parquet(src)
    run()
    run()
    cols = ["vehicle_id", "zone_id", "alert_time", "last_time", "dwell_s", "track_text", "company_name", "zone_name"]
    got = _rows(spark.read.parquet(out), cols)
    assert got == _rows(restricted_zone_alerts(spark, mid_dir), cols)
    assert len(got) > 0


def test_routed_messages_are_written_unchanged(spark, mid_dir, scratch_dir):
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    devices, routes = load(spark, mid_dir, "bus_devices"), load(spark, mid_dir, "route_codes")
    for half in _split_source(spark, mid_dir, src, ["video_ai_nested", "video_ai_flat", "bus_gps_csv"]):
        half.write.mode("append").parquet(src)
        msgs = file_messages(spark, src)
        run_to_end(jobs.video_routing(msgs, out, f"{scratch_dir}/ck_video"))
        run_to_end(jobs.partner_export(msgs, devices, routes, out, f"{scratch_dir}/ck_partner"))
    found = read_messages(spark, out).select("folder", F.col("value").cast("string").alias("value"))
    values = load(spark, mid_dir, "feed_messages").select("topic", "partition", "offset", F.coalesce("value", F.lit("")).alias("value"))
    routed = video_message_routing(spark, mid_dir).join(values, ["topic", "partition", "offset"])
    assert _rows(found.where("folder != 'partner_bus'"), ["folder", "value"]) == _rows(routed, ["destination", "value"])
    export = bus_partner_export(spark, mid_dir)
    sent = found.where("folder = 'partner_bus'").select(F.from_json("value", export.schema).alias("row")).select("row.*")
    assert sent.count() == export.count() > 0 and sent.exceptAll(export).isEmpty()
