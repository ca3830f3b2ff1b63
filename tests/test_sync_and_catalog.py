"""Incremental sync steps with a persisted cursor, the parking catalog and column conforming."""

# Plates, cards, devices, coordinates and messages in these tests are made up for them.

from __future__ import annotations

import os

from citytrace.operators.conform import Conform, conform_columns
from citytrace.operators.parking import parking_catalog
from citytrace.plans.sync import correct_cursor, read_cursor, save_cursor

SRC = "id bigint, road_id bigint, fdate int, period int, speed double, travel_time double, sample_count int"


def test_the_corrected_cursor_is_saved(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cursors")
    target = spark.createDataFrame([(20240331, 5), (20240330, 288)], "fdate int, period int")
    save_cursor(spark, path, "other", (1, 2))
    assert correct_cursor(target, path, "speeds").first().drift
    assert not correct_cursor(target, path, "speeds").first().drift
    assert read_cursor(spark, path, "speeds") == (20240331, 5) and read_cursor(spark, path, "other") == (1, 2)
    assert correct_cursor(target.where("false"), path, "speeds").first().fixed_fdate is None
    assert read_cursor(spark, path, "speeds") is None


def test_parking_catalog(spark):
    areas = spark.createDataFrame([(1, "华强北", "福田")], "area_id long, area_name string, canton_name string")
    sections = spark.createDataFrame([(1, "一段", 1), (2, "二段", 9), (2, "二段", 9), (3, None, None)], "section_id long, section_name string, area_id long")
    berths = spark.createDataFrame(
        [(3, "003", "一段", "b", "5元"), (1, "009", "一段", None, None), (2, "002", "一段", "a", "6元"), (4, "004", None, "c", "1元")],
        "berth_id long, berth_code string, section_name string, strategy_name string, work_pricing string",
    )
    berths = berths.selectExpr("*", "'x' AS no_work_pricing", "array() AS tariff_items")
    got = {r.section_id: r for r in parking_catalog(areas, sections, berths).collect()}
    assert got[1].berths == ["009", "002", "003"] and got[1].tariff.work_pricing == "6元" and got[1].district_name == "福田"
    assert got[2].berths == [] and got[2].tariff is None and got[2].district_name is None
    assert got[3].berths == [] and len(got) == 3


def test_conform_columns(spark):
    df = spark.createDataFrame([(" 12 ", "", None, "开锁", "123456789"), ("x", "3", " 2.5", "其他", "42")], "a string, b string, c string, d string, e string")
    spec = {
        "a": Conform("int"),
        "b": Conform("string"),
        "c": Conform("double"),
        "d": Conform(book={"开锁": 1, "关锁": 2}),
        "e": Conform("string", pad=8),
    }
    rows = conform_columns(df, spec).collect()
    assert tuple(rows[0]) == (12, "-99", 0.0, 1, "123456789")
    assert tuple(rows[1]) == (None, "3", 2.5, -99, "00000042")
