"""Traffic measures and alighting places compared with plain searches over small made-up rows."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest
from citytrace.plans import traffic

MIDNIGHT = 1711900800  # 2024-04-01 00:00 in Shanghai


def test_standing_bikes_equal_a_look_at_every_hour(spark):
    rng = random.Random(5)
    first, last = MIDNIGHT, MIDNIGHT + 50 * 3600
    seen = {(f"b{rng.randrange(12)}", rng.choice([first - 9000, rng.randrange(first - 9000, last + 1), first + 3600 * rng.randrange(51)])) for _ in range(150)}
    events = [(b, t, 114 + rng.randrange(3) / 200 + 0.001, 22.5 + rng.randrange(2) / 200, rng.choice([1, 2, 2])) for b, t in sorted(seen)]
    want = defaultdict(list)
    for at in range(first, last + 1, 3600):
        latest = {e[0]: e for e in sorted(events, key=lambda e: e[1]) if e[1] <= at}
        for _, t, lng, lat, status in latest.values():
            if status == 2:
                want[at, math.floor(round(lng * 200, 6)), math.floor(round(lat * 200, 6))].append((at - t) / 3600)
    df = spark.createDataFrame(events, "bike_id string, loc_time long, lng double, lat double, lock_status int")
    df = df.selectExpr("bike_id", "loc_time", "cast(lng as decimal(10,6)) lng", "cast(lat as decimal(10,6)) lat", "lock_status")
    got = {tuple(r[:3]): (r.bikes, r.idle_hours) for r in traffic.standing_bikes(df, first, last).collect()}
    assert got.keys() == want.keys()
    for cell, idle in want.items():
        assert got[cell] == (len(idle), pytest.approx(statistics.mean(idle)))


def test_travel_times_join_successive_reads_across_days(spark):
    reads = [
        ("a", -100, "d1"), ("a", 200, "d2"), ("a", 200, "d3"), ("a", 200, "d2"), ("a", 300, "d2"), ("a", 3900, "d1"), ("a", 7501, "d2"),
        ("b", -50, "d1"), ("b", 51, "d2"), ("c", 10, "d1"),
    ]
    df = spark.createDataFrame([(v, MIDNIGHT + t, d) for v, t, d in reads], "vehicle_fid string, recognition_time long, detector_id string")
    got = {tuple(r) for r in traffic.travel_times(df).collect()}
    assert got == {("d1", "d2", 23, 2, 200.5), ("d2", "d1", 0, 1, 3600.0)}
