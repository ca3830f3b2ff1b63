"""The latest known position of every vehicle, kept up to date from the live feeds."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citytrace.config import AS_OF, local_epoch
from citytrace.plans.messages import (
    BUS_DECODED_COLUMNS,
    NAV_TRACK_COLUMNS,
    ORDER,
    RIDEHAIL_COLUMNS,
    TAXI_JSON_COLUMNS,
    bus_decoded_pings,
    navigation_track_points,
    ridehail_batch_points,
    taxi_json_positions,
)
from citytrace.session import checkpoint_dir
from citytrace.sinks.versions import VersionedTable
from citytrace.sources.tables import load
from citytrace.streaming.runners import file_messages, keyed_merge_stream, run_to_end

FEEDS = {
    "gps_taxi_json": ("vehicle_id", TAXI_JSON_COLUMNS, []),
    "gps_ridehail_batch": ("vehicle_id", RIDEHAIL_COLUMNS, [*ORDER, "_pos"]),
    "gps_nav_track": ("vehicle_id", NAV_TRACK_COLUMNS, [*ORDER, "_pos"]),
    "bus_gps_decoded": ("device_id", BUS_DECODED_COLUMNS, []),
}
"""For each topic the column that names the vehicle, the columns of its pings, and the order
in which pings of the same second count; ties and feeds without an order go by the least columns."""


def live_pings(msgs: DataFrame, topic: str, devices: DataFrame, routes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Pings of one topic's messages that have a place and are not dated after `as_of`."""
    own, until = msgs.where(F.col("topic") == topic), local_epoch(as_of)
    if topic == "gps_taxi_json":
        pings = taxi_json_positions(own, until).where(F.coalesce("reason", F.lit("other_day")) == "other_day")
    elif topic == "gps_ridehail_batch":
        pings = ridehail_batch_points(own)
    elif topic == "gps_nav_track":
        pings = navigation_track_points(own, until)
    else:
        pings = bus_decoded_pings(own, devices, routes, as_of)
    return pings.where(F.col("lng").isNotNull() & F.col("lat").isNotNull() & (F.col("loc_time") <= until))


def follow_positions(
    msgs: DataFrame, devices: DataFrame, routes: DataFrame, path: str, checkpoint: str, as_of: str = AS_OF, available_now: bool = True
) -> list[StreamingQuery]:
    """Keeps a versioned table for each feed, `<path>/<topic>`, with each vehicle's latest ping.

    A ping replaces an earlier one however late or in whatever order messages arrive. Each
    batch first keeps its own latest pings, so what meets the table has one row a vehicle.
    """

    def follow(topic: str) -> StreamingQuery:
        vehicle, columns, order = FEEDS[topic]
        newest_first = live_pings(msgs, topic, devices, routes, as_of).withColumn("_newness", -F.col("loc_time"))
        order = ["_newness", *(order or [c for c in columns if c not in (vehicle, "loc_time")])]
        return keyed_merge_stream(newest_first, [vehicle], order, columns, f"{path}/{topic}", f"{checkpoint}/{topic}", [], available_now)

    return [follow(topic) for topic in FEEDS]


def latest_positions(spark: SparkSession, path: str) -> DataFrame:
    """The tables of `follow_positions` as one: `feed, vehicle_id, loc_time, lng, lat, speed, angle`."""
    schema = "feed string, vehicle_id string, loc_time long, lng decimal(10,6), lat decimal(10,6), speed decimal(6,2), angle int"
    found = [spark.createDataFrame([], schema)]
    for topic, (vehicle, _, _) in FEEDS.items():
        table = VersionedTable(spark, f"{path}/{topic}")
        if table.exists():
            measures = ["loc_time", "lng", "lat", F.col("speed").cast("decimal(6,2)"), "angle"]
            found.append(table.read().select(F.lit(topic).alias("feed"), F.col(vehicle).alias("vehicle_id"), *measures))
    return reduce(DataFrame.unionAll, found)


def live_vehicle_positions(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Follows the landed messages to their end and returns each vehicle's latest position."""
    run = f"{checkpoint_dir(spark)}/live-{uuid.uuid4().hex}"
    # A pattern may name one file as well as a folder; the plain path of a stream must be a folder.
    msgs = file_messages(spark, f"{data_dir.rstrip('/')}/feed_messages.parquet*")
    devices, routes = load(spark, data_dir, "bus_devices"), load(spark, data_dir, "route_codes")
    for query in follow_positions(msgs, devices, routes, f"{run}/tables", f"{run}/progress", as_of):
        run_to_end(query)
    return latest_positions(spark, f"{run}/tables")
