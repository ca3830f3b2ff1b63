"""Bike positions, plate reads, the camera register and time grains, on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from citytrace.config import local_epoch
from citytrace.plans import feeds


@pytest.fixture()
def landed(spark, scratch_dir):
    """Writes lines (path, text or bytes) as the landed table and gives its folder."""

    def write(*lines):
        rows = [(path, bytearray(v if isinstance(v, bytes) else v.encode())) for path, v in lines]
        spark.createDataFrame(rows, "path string, value binary").write.parquet(f"{scratch_dir}/feed_lines.parquet")
        return scratch_dir

    return write


def plate_line(separator: str, width: int, **at: str) -> str:
    fields = ["" for _ in range(width)]
    for place, value in at.items():
        fields[int(place[1:])] = value
    return separator.join(fields)


def test_bike_positions(spark, landed):
    path = "/origin/bike/position/440300/a/2024/04/01/x.csv"
    folder = landed(
        (path, "2024-04-01T08:00:00,x,2,B7,x,x,114.063,22.5431"),
        (path, "2024-04-01T08:00:00,x,2,B7,x,x,114.063,22.5431"),
        (path, "2024-04-01 08:00,x,2,B8,x,x,114.063,22.5431"),
        (path, "short,line"),
    )
    (row,) = feeds.bike_position_std(spark, folder).collect()
    assert (row.bike_id, row.operator, row.bike_type, row.loc_time) == ("B7", 1, 2, local_epoch("2024-04-01 08:00:00"))
    # GCJ-02 lies some 570 m east and 310 m south of WGS-84 here.
    assert (row.lng, row.lat) == pytest.approx((114.0579, 22.5459), abs=2e-4)


def test_plate_reads(spark, landed):
    path = "/origin/plate/checkpoint/440300/a/2024/04/01/x.csv"
    full = {"_8": "61.5", "_16": "3", "_22": "id1", "_28": "2024-04-01 08:00:00.123", "_33": "粤B12345", "_34": "2024-04", "_56": "77", "_68": "90"}
    line = plate_line(",", 69, **full)
    blob = line.replace("id1", "{a,b,c}id1")
    folder = landed((path, blob), (path, line), (path, plate_line(",", 69, **full | {"_33": "无牌"})), (path, line.rsplit(",", 1)[0]))
    (row,) = feeds.plate_read_std(spark, folder).collect()
    assert (row.id, row.vehicle_fid, row.lane_fid, row.speed, row.degree_of_confidence) == ("id1", "粤B12345", "3", 61.5, 90)
    assert (row.recognition_time, row.upload_time) == (local_epoch("2024-04-01 08:00:00"), local_epoch("2024-04-01 00:00:00"))
    assert row.detector_id.endswith("77") and len(row.detector_id) == 8
    assert row.plate_color == "-99" and row.encry_id.startswith("粤B_O_")


def test_backspace_separated_plate_reads(spark, landed):
    path = "/origin/plate/checkpoint_bs/440300/a/2024/04/01/x.csv"
    full = {"_0": "id1", "_1": "12345678", "_9": "粤BD12345", "_34": "2", "_36": "x", "_43": "2024-04-01 08:00:00", "_69": "7", "_50": "{}"}
    foreign = plate_line("\b", 70, **full | {"_50": ""})
    folder = landed((path, plate_line("\b", 70, **full).encode("gbk")), (path, foreign))
    (row,) = feeds.plate_read_bs_std(spark, folder).collect()
    assert (row.id, row.detector_id, row.speed, row.crossing_type, row.illegal_type) == ("id1", "12345678", -99.0, "7", "-99")
    assert row.encry_id.startswith("粤B_D_")


def test_camera_register(spark, landed):
    path = "/origin/register/camera/camera_register.csv"
    lines = ["camera_id,name,lng,lat,direction,install_date", "C1,深南大道,114.1,22.5,东,2020-01-02", "C1,深南大道,114.1,22.5,东,2020-01-02", "C2,x,-,22.5,西,soon"]
    got = {r.camera_id: r for r in feeds.camera_register_load(spark, landed(*[(path, v.encode("gbk")) for v in lines])).collect()}
    assert tuple(got["C1"]) == ("C1", "深南大道", 114.1, 22.5, "东", dt.date(2020, 1, 2), 440300)
    assert (got["C2"].lng, got["C2"].install_date, len(got)) == (None, None, 2)
