"""Latest vehicle positions from the live feeds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citytrace.config import AS_OF_EPOCH
from citytrace.plans import messages
from citytrace.sources.tables import load
from citytrace.streaming import live
from citytrace.streaming.runners import file_messages, run_to_end


def _expected(spark, folder):
    """The last row of each vehicle in the feeds' batch results."""
    taxis = messages.taxi_json_positions(load(spark, folder, "feed_messages").where("topic = 'gps_taxi_json'"), AS_OF_EPOCH)
    taxis = taxis.where("reason is null or reason = 'other_day'")
    tables = {
        "gps_taxi_json": messages.keep_least(taxis, ["vehicle_id", "loc_time"], messages.TAXI_JSON_COLUMNS),
        "gps_ridehail_batch": messages.ridehail_batch_stream(spark, folder),
        "gps_nav_track": messages.navigation_track_stream(spark, folder),
        "bus_gps_decoded": messages.bus_decoded_std(spark, folder).withColumn("vehicle_id", F.col("device_id")),
    }
    rows = set()
    for feed, table in tables.items():
        last = F.row_number().over(Window.partitionBy("vehicle_id").orderBy(F.desc("loc_time")))
        placed = table.where(f"lng is not null and lat is not null and loc_time <= {AS_OF_EPOCH}").withColumn("place", last)
        latest = placed.where("place = 1").select("vehicle_id", "loc_time", "lng", "lat", F.col("speed").cast("decimal(6,2)"), "angle")
        rows |= {(feed, *r) for r in latest.collect()}
    return rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_positions_equal_the_last_rows_of_the_batch_results(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    found = live.live_vehicle_positions(spark, folder).collect()
    assert len(found) == len({r[:2] for r in found}) > 0
    assert {tuple(r) for r in found} == _expected(spark, folder)


def test_the_order_of_messages_and_a_restart_change_nothing(spark, small_dir, scratch_dir):
    msgs = load(spark, small_dir, "feed_messages")
    devices, routes = load(spark, small_dir, "bus_devices"), load(spark, small_dir, "route_codes")
    landing = os.path.join(scratch_dir, "landing")
    for part in (2, 0, 1):  # newer messages may land first
        day = F.ntile(3).over(Window.partitionBy("topic").orderBy("ts")) - 1
        msgs.withColumn("part", day).where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        for query in live.follow_positions(file_messages(spark, landing), devices, routes, f"{scratch_dir}/tables", f"{scratch_dir}/progress"):
            run_to_end(query)
    assert {tuple(r) for r in live.latest_positions(spark, f"{scratch_dir}/tables").collect()} == _expected(spark, small_dir)
