"""Travel analyses on small made-up rows, and the loads' promises."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from citytrace.config import AS_OF_EPOCH
from citytrace.operators.positions import parse_positions
from citytrace.plans import messages, nightly
from citytrace.plans.positions import TAXI
from citytrace.sinks import writers

MIDNIGHT = 1711900800  # 2024-04-01 00:00 in Shanghai


def test_silence_steps(spark):
    start = dt.datetime(2024, 4, 7, 12)
    rows = [("t", start + dt.timedelta(minutes=m)) for m in (0, 0, 4, 20, 11 * 60 + 50)]
    got = messages.stepped_silence_alerts(spark.createDataFrame(rows, "topic string, ts timestamp"), (5, 15, 30, 60), AS_OF_EPOCH).collect()
    found = sorted(((r.silent_from - start).seconds // 60, r.step_min, r.resumed_at is None) for r in got)
    assert found == [(4, 5, False), (4, 15, False), (20, 5, False), (20, 15, False), (20, 30, False), (20, 60, False)]


def test_plates_stay_as_landed(spark):
    line = "20240401,907,C, B123 ,114.1,22.5,30,90,1,1,"
    got = parse_positions(spark.createDataFrame([("/origin/vehicle/gps/taxi/440300/hub_north/2024/04/01/x.log", line)], "path string, line string"), TAXI).first()
    assert (got.vehicle_id, got.reason, got.loc_time) == (" B123 ", None, MIDNIGHT + 547)


def test_a_blank_last_field_counts(spark):
    value = "20240401,907,C,D1,114.1,22.5,30,90,1,1,R1,S1,"
    row = spark.createDataFrame([(dt.datetime(2024, 4, 1), value)], "ts timestamp, value string")
    assert messages.classify_bus_csv(row).first().kind == "usable"


def test_a_reloaded_day_without_rows_ends_up_empty(spark, scratch_dir):
    out = os.path.join(scratch_dir, "t")
    old = spark.createDataFrame([(d, f"old{d}") for d in (1, 2, 3, 4)], "day int, v string")
    writers.replace_period(old, out, ["day"], F.col("day") < 9)
    for _ in range(2):
        new = spark.createDataFrame([(1, "new1"), (3, "new3"), (4, "new4")], "day int, v string")
        writers.replace_period(new, out, ["day"], F.col("day") <= 3)
        assert sorted(r.v for r in spark.read.parquet(out).collect()) == ["new1", "new3", "old4"]


def test_nightly_rejects_are_kept_with_their_reason(spark, small_dir, scratch_dir):
    for _ in range(2):
        nightly.run_load(spark, small_dir, "fare_tap_std", scratch_dir)
    load = nightly.LOADS["fare_tap_std"]
    parsed = load.parse(load.lines(spark, small_dir), AS_OF_EPOCH)
    rejects = spark.read.parquet(f"{scratch_dir}/rejects")
    assert rejects.count() == parsed.filter("reason IS NOT NULL").count() > 0
    assert rejects.filter("line IS NULL OR reason IS NULL").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/fare_tap_std").count() == load.rows(parsed).count()


def test_nightly_ledger_counts_each_kind_of_line(spark, scratch_dir):
    # Made-up lines: one event twice, one without a time, one with damaged bytes.
    good = "INSERT INTO t VALUES ('b1', '2024-4-1 8:05:01', '22.5', '114.1', 's1', '开锁');".encode("gbk")
    damaged = b"INSERT INTO t VALUES ('b2', '\xff\xff', '22.5', '114.1', 's1', 'x');"
    path = "/origin/bike/lock/440300/bike_b/2024/04/01/a.sql"
    lines = [(path, bytearray(v)) for v in (good, good, good, damaged, b"-- header")]
    spark.createDataFrame(lines, "path string, value binary").write.parquet(f"{scratch_dir}/in/feed_lines.parquet")
    assert nightly.run_load(spark, f"{scratch_dir}/in", "bike_lock_std", f"{scratch_dir}/out") == ("bike_lock_std", 5, 2, 2, 1)
    kept = spark.read.parquet(f"{scratch_dir}/out/rejects").collect()
    assert sorted(bytes(r.content) for r in kept) == sorted([damaged, b"-- header"])
    assert spark.read.parquet(f"{scratch_dir}/out/bike_lock_std").select("city", "day").first() == (440300, 1)
