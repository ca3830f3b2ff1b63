"""Position-line standardisation: thresholds, reasons, dedup and clock rules."""

# Plates, cards, devices, coordinates and messages in these tests are made up for them.

from __future__ import annotations

from decimal import Decimal

from citytrace.config import local_epoch
from citytrace.operators.positions import parse_positions, standardise
from citytrace.plans.positions import FLEET_DAILY, RIDEHAIL_DAILY, TAXI, TAXI_LEGACY

TAXI_PATH = "/origin/vehicle/gps/taxi/440300/hub_north/2024/01/05/gps_taxi_20240105_00.log"
LATE = local_epoch("2030-01-01 00:00:00")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line string")


def test_time_without_leading_zeros(spark):
    df = standardise(_lines(spark, [(TAXI_PATH, "20240105,907,C1,粤BT0001,114.050000,22.550000,31.5,90,1,1")]), TAXI, LATE)
    r = df.collect()[0]
    assert r.loc_time == 1704384547
    assert (r.year, r.month, r.day) == (2024, 1, 5)
    assert r.company_code == "C1"


def test_reject_reasons(spark):
    rows = [
        (TAXI_PATH, "20240105,907,C1,粤BT0001,114.05,22.55,31.5"),  # short
        (TAXI_PATH, "date,time,company,plate,lng,lat,speed,heading,status,valid"),  # header
        (TAXI_PATH, "20240230,120000,C1,粤BT0001,114.05,22.55,31.5,90,1,1"),  # 30 February
        (TAXI_PATH, "20240105,120000,C1,粤BT0001,114.05,22.55,31.5,90,1,1"),  # after as_of
        (TAXI_PATH, "20240104,120000,C1,,114.05,22.55,31.5,90,1,1"),  # blank plate
        (TAXI_PATH, "20240104,120000,C1,粤BT0001,114.05,22.55,900,90,1,1"),
        (TAXI_PATH, "20240104,120001,C1,粤BT0001,114.05,22.55,899.9,90,1,1"),
    ]
    as_of = local_epoch("2024-01-05 00:00:00")
    got = {r.line: r.reason for r in parse_positions(_lines(spark, rows), TAXI, as_of).collect()}
    assert got[rows[0][1]] == "short"
    assert got[rows[1][1]] in ("bad_number", "bad_time")
    assert got[rows[2][1]] == "bad_time"
    assert got[rows[3][1]] == "future"
    assert got[rows[4][1]] == "blank_field"
    assert got[rows[5][1]] == "bad_speed"
    assert got[rows[6][1]] is None


def test_trailing_separator_does_not_make_a_field(spark):
    # Nine real fields plus a trailing comma: still short of the ten needed.
    rows = [(TAXI_PATH, "20240104,120000,C1,粤BT0001,114.05,22.55,31.5,90,1,")]
    got = parse_positions(_lines(spark, rows), TAXI, LATE).collect()[0]
    assert got.reason == "short"


def test_least_row_wins_per_key(spark):
    rows = [
        (TAXI_PATH, "20240104,120000,C1,粤BT0001,114.05,22.55,31.5,200,1,1"),
        (TAXI_PATH, "20240104,120000,C1,粤BT0001,114.05,22.55,31.5,90,1,1"),
        (TAXI_PATH, "20240104,120000,C1,粤BT0001,114.05,22.55,31.5,90,1,1"),
    ]
    out = standardise(_lines(spark, rows), TAXI, LATE).collect()
    assert len(out) == 1 and out[0].angle == 90


def test_half_up_rounding(spark):
    rows = [(TAXI_PATH, "20240104,120000,C1,粤BT0001,114.12345650,22.5500005,31.45,90,1,1")]
    r = standardise(_lines(spark, rows), TAXI, LATE).collect()[0]
    assert r.lng == Decimal("114.123457") and r.lat == Decimal("22.550001") and r.speed == Decimal("31.5")


def test_legacy_box_and_truncated_speed(spark):
    p = "/origin/vehicle/gps/taxi_legacy/440300/hub_legacy/2024/01/04/x.log"
    rows = [
        (p, "20240104,120000,,B12345678,73.66,22.55,31.99,90,1,1"),
        (p, "20240104,120001,,B12345678,73.65,22.55,31.9,90,1,1"),
        (p, "20300104,120002,,B12345678,114.0,22.55,899.99,90,1,1"),
    ]
    out = {r.loc_time: r for r in standardise(_lines(spark, rows), TAXI_LEGACY, local_epoch("2024-04-08 00:00:00")).collect()}
    assert len(out) == 2
    first = out[local_epoch("2024-01-04 12:00:00")]
    assert first.speed == Decimal("31.0") and first.vehicle_id == "粤345678"
    assert out[local_epoch("2030-01-04 12:00:02")].speed == Decimal("899.0")


def test_daily_reload_keeps_only_landing_day(spark):
    p = "/origin/vehicle/gps/fleet/440300/danger/2024/01/04/x.log"
    rows = [
        (p, "20240104,120000,FC1,粤BWP001,114.0,22.5,10.0,90,1,1,0,,100,10,0,0"),
        (p, "20240103,120000,FC1,粤BWP001,114.0,22.5,10.0,90,1,1,0,,100,10,0,0"),
        (p, "20240104,120001,FC1,粤BWP001,114.0,22.5,10.0,90,1,1,0,,100,10,0,0,8"),
        (p, "20240104,120002,FC1,B1,114.0,22.5,10.0,90,1,1,0,,100,10,0,0"),
    ]
    out = {r.loc_time: r for r in standardise(_lines(spark, rows), FLEET_DAILY, LATE).collect()}
    assert len(out) == 2
    assert out[local_epoch("2024-01-04 12:00:00")].vehicle_type == 64
    assert out[local_epoch("2024-01-04 12:00:01")].vehicle_type == 8


def test_ridehail_null_text_and_plate_head(spark):
    p = "/origin/vehicle/gps/ridehail/440300/platform_hub/2024/01/04/x.log"
    rows = [(p, "20240104,120000,PF1,B00001,114.0,22.5,10.04,,1,,,,,63.7,,null,null")]
    r = standardise(_lines(spark, rows), RIDEHAIL_DAILY, LATE).collect()[0]
    assert r.vehicle_id == "粤B00001" and r.angle == -99 and r.altitude == 63
    assert r.position_type == -99 and r.order_id == "-99" and r.speed == Decimal("10.0")
