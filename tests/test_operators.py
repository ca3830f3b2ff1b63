"""Operators checked against brute-force versions on small rows built here."""

# Plates, cards, devices, coordinates and messages in these tests are made up for them.

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from citytrace.operators.ordered import with_previous
from citytrace.operators.zones import contains, match_zones, visit_alerts, visits, zone_cells
from citytrace.plans.dims import  with_route_names
from citytrace.plans.messages import silence_alerts
from citytrace.plans.sync import reconcile_cursor, replay_syncs, sync_round

UTC = dt.timezone.utc

BOX = [(114.0, 22.0), (114.01, 22.0), (114.01, 22.01), (114.0, 22.01)]
ZONES_SCHEMA = "zone_id bigint, vertices array<struct<lng:double,lat:double>>"


def test_point_on_edge_inside_and_greatest_zone_wins(spark):
    zones = spark.createDataFrame(
        [(1, BOX), (2, list(reversed(BOX))), (3, [(114.02, 22.0), (114.03, 22.0), (114.03, 22.01)])], ZONES_SCHEMA
    )
    pings = spark.createDataFrame(
        [
            ("a", 1, 114.005, 22.005, 1.0),  # inside zones 1 and 2
            ("a", 2, 114.01, 22.005, 1.0),  # on an edge
            ("a", 3, 114.0, 22.0, 1.0),  # on a vertex
            ("a", 4, 114.011, 22.005, 1.0),  # outside
            ("a", 5, 114.025, 22.004, 1.0),  # inside the triangle
            ("a", 6, 114.025, 22.006, 1.0),  # outside the triangle, inside its box
        ],
        "vehicle_id string, loc_time bigint, lng double, lat double, speed double",
    ).select("vehicle_id", "loc_time", F.col("lng").cast("decimal(10,6)"), F.col("lat").cast("decimal(10,6)"), F.col("speed").cast("decimal(4,1)"))
    got = {r.loc_time: r.zone_id for r in match_zones(pings, zones).collect()}
    assert got == {1: 2, 2: 2, 3: 2, 5: 3}


def _visit_rows(spark, times):
    rows = [("v", t, 114.005, 22.005, float(i)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "vehicle_id string, loc_time bigint, lng double, lat double, speed double")
    return df.select(
        "vehicle_id", "loc_time", F.col("lng").cast("decimal(10,6)").alias("lng"), F.col("lat").cast("decimal(10,6)").alias("lat"),
        F.col("speed").cast("decimal(4,1)").alias("speed"), F.lit(7).cast("bigint").alias("zone_id"),
    )


def test_visit_gap_and_dwell_thresholds(spark):
    t0 = 1_712_000_000
    # gap of exactly 60 s stays in one visit; 61 s starts another
    v = visits(_visit_rows(spark, [t0, t0 + 30, t0 + 90, t0 + 151, t0 + 182])).orderBy("first_time").collect()
    assert [(r.first_time - t0, r.last_time - t0, r.pings) for r in v] == [(0, 90, 3), (151, 182, 2)]
    a = visit_alerts(visits(_visit_rows(spark, [t0, t0 + 30, t0 + 100, t0 + 131]))).collect()
    assert [(r.alert_time - t0, r.dwell_s) for r in a] == [(100, 31)]


def test_visits_across_midnight(spark):
    midnight = 1_711_900_800  # 2024-04-01 00:00 +08:00
    v = visits(_visit_rows(spark, [midnight - 40, midnight - 10, midnight + 20, midnight + 200])).orderBy("first_time").collect()
    assert [(r.first_time - midnight, r.pings) for r in v] == [(-40, 3), (200, 1)]
    assert [p.loc_time for p in v[0].track] == [midnight - 40, midnight - 10, midnight + 20]


def test_with_previous_matches_lag(spark):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), rng.randrange(0, 20_000), rng.choice(["x", "y", None])) for _ in range(300)]
    rows = list({(g, t): (g, t, v) for g, t, v in rows}.values())
    df = spark.createDataFrame(rows, "g string, t bigint, v string")
    got = {(r.g, r.t): (r.prev.v if r.prev is not None else "<none>") for r in with_previous(df, ["g"], ["t"], "v", F.floor(F.col("t") / 1000)).collect()}
    expect = {}
    for g in "ab":
        seq = sorted((t, v) for gg, t, v in rows if gg == g)
        for i, (t, v) in enumerate(seq):
            expect[(g, t)] = seq[i - 1][1] if i else "<none>"
    assert got == expect


def _sync_brute(rows, period=300):
    ups = [r[7] for r in rows]
    first = -(-min(ups) // period) * period
    last = -(-max(ups) // period) * period
    cursor, out = None, set()
    for rnd in range(first, last + 1, period):
        held = [r for r in rows if r[7] <= rnd]
        new = [r for r in held if cursor is None or (r[2], r[3]) > cursor]
        if new:
            cursor = max((r[2], r[3]) for r in new)
        for r in new:
            out.add((r[1], r[2], r[3], -99.0 if r[4] is None else r[4], r[5], r[6], "road_speeds", rnd))
    return out


def test_replayed_syncs_equal_round_by_round(spark):
    rng = random.Random(3)
    base = 1_711_900_800
    rows = []
    for i in range(400):
        slot = rng.randrange(1, 60)
        late = rng.random() < 0.1
        upd = base + slot * 300 + (rng.randrange(3600, 7200) if late else rng.randrange(0, 300))
        rows.append((i, rng.randrange(5), 20240401, slot, rng.choice([None, 30.0, 40.0]), 10.0, 5, upd))
    df = spark.createDataFrame(rows, "id bigint, road_id bigint, fdate int, period int, speed double, travel_time double, sample_count int, u bigint")
    df = df.withColumn("update_time", F.timestamp_seconds("u")).drop("u")
    got_ct = {
        (r.road_id, r.fdate, r.period, r.speed, r.travel_time, r.sample_count, r.source, r.ct)
        for r in replay_syncs(df).select("*", F.unix_seconds("create_time").alias("ct")).collect()
    }
    assert got_ct == _sync_brute(rows)


def test_sync_round_cursor_is_strict(spark):
    df = spark.createDataFrame(
        [(1, 1, 20240105, 288, 1.0, 1.0, 1), (2, 1, 20240106, 1, 1.0, 1.0, 1)],
        "id bigint, road_id bigint, fdate int, period int, speed double, travel_time double, sample_count int",
    )
    out = sync_round(df, (20240105, 288), "2024-01-06 00:05:00").collect()
    assert [(r.fdate, r.period) for r in out] == [(20240106, 1)]


def test_reconcile_cursor(spark):
    t = spark.createDataFrame([(20240330, 100), (20240331, 5), (20240329, 288)], "fdate int, period int")
    r = reconcile_cursor(t, "road_speeds", (20240330, 288)).collect()[0]
    assert (r.mark_fdate, r.mark_period, r.drift, r.fixed_fdate, r.fixed_period) == (20240331, 5, True, 20240331, 5)
    empty = t.filter(F.lit(False))
    r = reconcile_cursor(empty, "road_speeds", None).collect()[0]
    assert r.drift is False and r.mark_fdate is None


def test_zones_of_any_size_match_as_each_ping_tested_alone(spark):
    rng = random.Random(4)
    near = [[(114 + rng.randrange(200) / 1000, 22 + rng.randrange(200) / 1000) for _ in range(rng.choice([3, 4, 7]))] for _ in range(12)]
    far = [BOX[:3] + [(150.0, 60.0)], [(113.0, 21.0), (116.0, 21.0), (116.0, 24.0), (113.0, 24.0)]]
    zones = spark.createDataFrame(list(enumerate(near + far)), ZONES_SCHEMA)
    pings = spark.createDataFrame(
        [("v", i, 114 + rng.randrange(-300, 400) / 1000, 22 + rng.randrange(-300, 400) / 1000, 1.0) for i in range(600)] + [("v", 999, 132.0025, 41.0025, 1.0)],
        "vehicle_id string, loc_time long, lng double, lat double, speed double",
    )
    alone = pings.join(zones, contains(F.col("vertices"), F.col("lng"), F.col("lat"))).groupBy("loc_time").agg(F.max("zone_id").alias("zone_id"))
    for some in (zones, zones.where("zone_id < 12"), zones.where("zone_id = 12")):
        expected = alone if some is zones else pings.join(some, contains(F.col("vertices"), F.col("lng"), F.col("lat"))).groupBy("loc_time").agg(F.max("zone_id"))
        got = match_zones(pings, some).select("loc_time", "zone_id")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect())) != []
    cells = zone_cells(zones).groupBy("zone_id").agg(F.count("*").alias("n"), F.count_if(F.col("vertices").isNull()).alias("inner")).collect()
    assert max(r.n for r in cells) <= 18**2 and sum(r.inner for r in cells) > 100
    assert match_zones(pings, zones.where("false")).count() == 0


def test_silence_alerts_match_brute_force(spark):
    rng = random.Random(5)
    base = 1_711_900_800
    ts = sorted({base + rng.choice([rng.randrange(0, 600), rng.randrange(0, 20_000)]) for _ in range(60)})
    ts += [ts[-1]]  # equal arrival times form no gap
    as_of = base + 30_000
    df = spark.createDataFrame([("t", t) for t in ts], "topic string, e bigint").withColumn("ts", F.timestamp_seconds("e"))
    got = sorted(
        (r.sf, r.at, r.rs)
        for r in silence_alerts(df, 1800, as_of).select(
            F.unix_seconds("silent_from").alias("sf"), F.unix_seconds("alert_at").alias("at"), F.unix_seconds("resumed_at").alias("rs")
        ).collect()
    )
    expect = []
    for a, b in zip(ts, ts[1:] + [None]):
        end = as_of if b is None else b
        if end - a >= 1800:
            expect.append((a, a + 1800, b))
    assert got == sorted(expect)


def test_route_names(spark):
    codes = ["00015", "00016", "00017", "00018", "00019", "0012A", "0012B", "0012C", "0012D", "00010"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r.code: (r.name_a, r.name_b) for r in with_route_names(df).collect()}
    assert got["00015"] == ("高峰专线1号", "1")
    assert got["00016"] == ("高快巴士1号", "高快巴士1号")
    assert got["00017"] == ("假日专线1号", "假日1号线")
    assert got["00018"] == ("1区间线", "区间线1")
    assert got["00019"] == ("1其它", "其他1")
    assert got["0012A"] == ("福田保税区12线", "福田保税区12线")
    assert got["0012D"] == ("12", "0012D")
    assert got["00010"] == ("1", "1")
