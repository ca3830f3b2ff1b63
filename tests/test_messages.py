"""Message and feed-line parsing on rows built here."""

# Plates, cards, devices, coordinates and messages in these tests are made up for them.

from __future__ import annotations

import json

from pyspark.sql import functions as F

from citytrace.config import local_epoch
from citytrace.plans.events import rows_as_messages
from citytrace.plans.feeds import parse_bike_locks, parse_detector_records, parse_fare_taps
from citytrace.plans.messages import classify_bus_csv, fresh_records, navigation_track_points, route_fleet_relay
from citytrace.plans.video import flat_table, route_video_messages
from citytrace.sources.charset import decode_lines

MSG = "topic string, partition int, offset bigint, ts timestamp, value string"


def _msgs(spark, topic, values, ts_epochs=None):
    rows = [(topic, 0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
    ts = ts_epochs or [1_712_000_000] * len(values)
    tdf = spark.createDataFrame(list(enumerate(ts)), "offset bigint, e bigint")
    return df.join(tdf, "offset").withColumn("ts", F.timestamp_seconds("e")).drop("e")


def test_track_thinning_keeps_grid_points(spark):
    t0 = 1_711_900_800
    pts = [{"timestamp": t0 + d, "longitude": 114.0, "latitude": 22.5, "speed": 10.126, "angle": 1} for d in (0, 3, 5, 10, 30)]
    msg = json.dumps({"uid": "u1", "dataType": 1, "gpsDatas": pts})
    out = navigation_track_points(_msgs(spark, "gps_nav_track", [msg, '{"uid":"u2"', '{"uid":"u3","dataType":1}']), local_epoch("2030-01-01 00:00:00"))
    got = sorted(r.loc_time - t0 for r in out.collect())
    assert got == [0, 5, 10]
    assert {str(r.speed) for r in out.collect()} == {"10.13"}


def test_stale_threshold(spark):
    ev = local_epoch("2024-04-01 08:00:00")
    line = "20240401,80000,BC01,20000001,114.0,22.5,30.0,90,1,1,00010,,20240401080000"
    msgs = _msgs(spark, "bus_gps_csv", [line, line, line, "", "null", "bad"], [ev + 899, ev + 900, ev - 60, ev, ev, ev])
    df = classify_bus_csv(msgs)
    kinds = sorted(r.kind for r in df.collect())
    assert kinds == ["empty", "empty", "faulty", "usable", "usable", "usable"]
    kept = sorted(r.age_s for r in fresh_records(df.filter(F.col("kind") == "usable")).collect())
    assert kept == [-60, 899]


def test_detector_size_classes(spark):
    def line(counts):
        f = ["2024-04-01 08:00:00", "D1", "X", "L1", "0"] + [str(c) for c in counts] + ["0"] * 6
        f += ["5", "5", "5", "40.0", "40", "40", "10", "10", "10", "30", "30", "30", "4.5", "4.5", "4.5"] + ["0"] * 6
        return ",".join(f[:37])

    rows = [("/origin/road/detector/x", line([0, 0, 0, 0, 0])), ("/origin/road/detector/x", line([0, 2, 0, 0, 0])), ("/origin/road/detector/x", line([1, 0, 3, 0, 0]))]
    out = parse_detector_records(spark.createDataFrame(rows, "path string, line string")).collect()
    by = sorted((r.vehicle_size, r.speed) for r in out)
    assert by == [(-1, 40.0), (1, 0.0), (2, 40.0), (3, 0.0)]
    assert all(r.hh == 8 and r.mm == 0 for r in out)


def test_fare_labels_and_plate_head(spark):
    rows = [
        ("p", "6000000001,20240401080000,巴士,200,,D1,BUS,M1路,VXR001,,"),
        ("p", "6000000002,20240401080000,二维码巴士,200,,D1,BUS,M1路,粤BVXR002,,"),
        ("p", "6000000003,20240401080000,地铁入站,0,,D1,METRO,S1,G1,,"),
        ("p", "6000000004,20240401080000,其他,0,,D1,METRO,S1,G1,,"),
        ("p", "6000000005,20240401080000,巴士,2.5,,D1,BUS,M1路,VXR001,,"),
    ]
    out = {r.card_id: r for r in parse_fare_taps(spark.createDataFrame(rows, "path string, line string"), local_epoch("2024-04-08 00:00:00")).collect()}
    assert out["6000000001"].vehicle_id == "粤BVXR001" and out["6000000001"].trans_type == 3
    assert out["6000000002"].vehicle_id == "粤BVXR002"
    assert out["6000000003"].vehicle_id == "G1" and out["6000000003"].trans_type == 1
    assert out["6000000004"].trans_type == -99
    assert out["6000000005"].reason == "bad_number"


def test_bike_lock_dump_lines(spark):
    rows = [
        ("p", "INSERT INTO `t` (`a`) VALUES ('b1', '2024-3-5 8:05:01', '22.5000005', '114.1', 7, '开锁');"),
        ("p", "INSERT INTO `t` (`a`) VALUES ('b2', '2024-03-05 18:05:01', '22.5', '114.1', 8, '关锁');"),
        ("p", "INSERT INTO `t` (`a`) VALUES ('b3', '2024-03-05 18:05:01', '22.5');"),
        ("p", "CREATE TABLE t (a int);"),
    ]
    out = {r.bike_id: r for r in parse_bike_locks(spark.createDataFrame(rows, "path string, line string"), local_epoch("2024-04-08 00:00:00")).collect()}
    assert out["b1"].reason is None and out["b1"].lock_status == 1 and str(out["b1"].lat) == "22.500001"
    assert out["b1"].loc_time == local_epoch("2024-03-05 08:05:01")
    assert out["b2"].lock_status == 2 and out["b3"].reason == "short"


def test_gbk_round_trip(spark):
    texts = ["电子警察001号,东", "plain ascii", "深圳"]
    rows = [("p", bytearray(t.encode("gbk"))) for t in texts] + [("q", bytearray("深圳".encode("utf-8")))]
    out = decode_lines(spark.createDataFrame(rows, "path string, value binary")).collect()
    for r in out:
        assert bytes(r.value) == r.text.encode(r.charset.lower())
    assert sorted(r.text for r in out) == sorted(texts + ["深圳"])


def test_fleet_relay_routes_by_last_field(spark):
    vals = ["a,b,16", "a,b,999", "", "null", "a,b,128 "]
    got = {r.offset: r.destination for r in route_fleet_relay(_msgs(spark, "fleet_relay", vals)).collect()}
    assert got == {0: "charterbus", 4: "others"}


def test_video_routing_and_flat_defaults(spark):
    flat = [
        '{"type":2,"event_fid":"f1","start_time":1712000000,"end_time":null,"in_num":"","speed":null,"speed_unit":""}',
        '{"type":"flowRider","event_fid":"f2","end_time":1712000100}',
        '{"type":99}',
        '{"type":3',
    ]
    msgs = _msgs(spark, "video_ai_flat", flat)
    rows = flat_table(msgs, 2).orderBy("event_fid").collect()
    assert [r.event_fid for r in rows] == ["f1", "f2"]
    assert rows[0].in_num == -99 and rows[0].speed == 0.0 and rows[0].speed_unit == "-99" and rows[0].end_time == -99
    nested = _msgs(spark, "video_ai_nested", ['{"event_type":3}', '{"event_type":7}', "oops"])
    got = sorted(r.destination for r in route_video_messages(msgs.unionByName(nested)).collect())
    assert got == sorted(["type_2", "type_2", "others", "others", "traffic_pedestrians", "fallback", "fallback"])


def test_messages_parse_back(spark):
    rows = spark.createDataFrame(
        [("hub0", "A1", 1_711_900_800, 0.5, 10), ("hub1", "A2", None, None, None)],
        "feed string, area_id string, e bigint, saturation double, people int",
    ).withColumn("snap_time", F.timestamp_seconds("e")).drop("e")
    for fmt in ("object", "array", "text"):
        out = rows_as_messages(rows, fmt).orderBy("key").collect()
        first = out[0].value
        if fmt == "text":
            assert first.split(",") == ["hub0", "A1", "2024-04-01 00:00:00", "0.5", "10"]
        else:
            obj = json.loads(first)
            obj = obj[0] if fmt == "array" else obj
            assert obj == {"feed": "hub0", "area_id": "A1", "snap_time": "2024-04-01 00:00:00", "saturation": 0.5, "people": 10}
            second = json.loads(out[1].value)
            second = second[0] if fmt == "array" else second
            assert second["snap_time"] is None and second["people"] is None


def test_incident_status_and_patrol_tables(spark, mid_dir):
    import os
    from collections import Counter

    import pyarrow.parquet as pq

    from citytrace.plans.events import road_incident_patrols, road_incident_statuses

    msgs = pq.read_table(os.path.join(mid_dir, "feed_messages.parquet"), columns=["topic", "value"]).to_pylist()
    parsed = []
    for m in msgs:
        if m["topic"] != "road_event":
            continue
        try:
            obj = json.loads(m["value"])
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            parsed.append(obj)

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    want_status = Counter(text(o.get("eventId")) for o in parsed if o.get("kind") == "status")
    want_patrol = Counter((text(o.get("eventId")), text(o.get("officer"))) for o in parsed if o.get("kind") == "patrol")
    assert Counter(r.event_id for r in road_incident_statuses(spark, mid_dir).collect()) == want_status
    assert Counter((r.event_id, r.officer) for r in road_incident_patrols(spark, mid_dir).collect()) == want_patrol
    assert sum(want_status.values()) > 0 and sum(want_patrol.values()) > 0
