"""Readers over landed files in folders."""

from __future__ import annotations

import os

from citytrace.sources.files import folder_volumes, load_csv, read_landing, read_lines, read_table


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_read_lines_picks_charset_per_line(spark, scratch_dir):
    # Made-up register lines, one file in GBK and one in UTF-8.
    _write(os.path.join(scratch_dir, "a", "gbk.csv"), "CAM1,电子警察1号\nCAM2,东\n".encode("gbk"))
    _write(os.path.join(scratch_dir, "a", "utf.csv"), "CAM3,南山\n".encode("utf-8"))
    rows = read_lines(spark, os.path.join(scratch_dir, "a")).collect()
    got = sorted((os.path.basename(r.path), r.line, r.charset) for r in rows)
    assert got == [
        ("gbk.csv", "CAM1,电子警察1号", "GBK"),
        ("gbk.csv", "CAM2,东", "GBK"),
        ("utf.csv", "CAM3,南山", "UTF-8"),
    ]
    forced = read_lines(spark, os.path.join(scratch_dir, "a", "gbk.csv"), charset="GBK").collect()
    assert sorted(r.line for r in forced) == ["CAM1,电子警察1号", "CAM2,东"]


def test_read_landing_period_and_subfolders(spark, scratch_dir):
    root = os.path.join(scratch_dir, "origin", "vehicle", "gps", "taxi", "440300", "hub_north")
    _write(os.path.join(root, "2024", "04", "01", "gps_taxi_20240401_08.log"), b"l1\nl2\n")
    _write(os.path.join(root, "2024", "04", "01", "late", "gps_taxi_20240401_09.log"), b"l3\n")
    _write(os.path.join(root, "2024", "04", "02", "gps_taxi_20240402_08.log"), b"l4\n")
    _write(os.path.join(root, "2024", "03", "31", "gps_taxi_20240331_23.log"), b"l5\n")
    month = read_landing(spark, [root], "2024-04").collect()
    assert sorted(r.line for r in month) == ["l1", "l2", "l3", "l4"]
    assert {(r.category, r.provider) for r in month} == {("taxi", "hub_north")}
    day = read_landing(spark, [root], "2024-04-01").collect()
    assert sorted(r.line for r in day) == ["l1", "l2", "l3"]
    assert {str(r.landing_date) for r in day} == {"2024-04-01"}
    hour = read_landing(spark, [root], "2024-04-01 08").collect()
    assert sorted(r.line for r in hour) == ["l1", "l2"]


def test_load_csv_with_literal_partition(spark, scratch_dir):
    p = os.path.join(scratch_dir, "cams.csv")
    _write(p, "camera_id,name,lng\nCAM1,东门,114.1\n".encode("utf-8"))
    r = load_csv(spark, p, "camera_id string, name string, lng double", {"city": 440300}).collect()[0]
    assert (r.camera_id, r.name, r.lng, r.city) == ("CAM1", "东门", 114.1, 440300)


def test_read_landing_skips_missing_folders(spark, scratch_dir):
    root = os.path.join(scratch_dir, "origin", "card", "fare", "440300", "card_center")
    _write(os.path.join(root, "2024", "04", "01", "fare_20240401.txt"), b"x\n")
    assert read_landing(spark, [root, os.path.join(scratch_dir, "nothing")], "2024-04-01").count() == 1
    assert read_landing(spark, [root], "2024-05").count() == 0


def test_damaged_bytes_do_not_end_the_job(spark):
    # Made up for the test: a line that is neither UTF-8 nor GBK.
    from citytrace.sources.charset import decode_lines

    lines = spark.createDataFrame([(bytearray(b"ok"),), (bytearray(b"a\xff\xffb"),)], "value binary")
    for charset in (None, "UTF-8"):
        texts = [r.text for r in decode_lines(lines, charset).collect()]
        assert texts[0] == "ok" and "\ufffd" in texts[1]


def test_scans_are_not_dealt_out_anew(spark, small_dir):
    from citytrace.plans.landing import landing_scan

    assert "RoundRobin" not in landing_scan(spark, small_dir)._jdf.queryExecution().toString()


def test_folder_volumes_tell_empty_from_missing(spark, scratch_dir):
    a, b = f"{scratch_dir}/gps/taxi/440300/hub", f"{scratch_dir}/gps/bus/440300/hub"
    for folder, size in ((f"{a}/2024/04/01", 3 * 1048576), (f"{a}/2024/04/01/sub", 1048576 - 1), (f"{a}/2024/04/02", 10), (f"{b}/2024/04/09", 5 * 1048576)):
        os.makedirs(folder)
        with open(f"{folder}/x.log", "wb") as f:
            f.truncate(size)
    os.makedirs(f"{b}/2024/04/02")
    got = {(r.root, r.day.day): r.mib for r in folder_volumes(spark, [a, b, f"{scratch_dir}/none"], "2024-04-01", "2024-04-03").collect()}
    none = f"{scratch_dir}/none"
    assert got == {(a, 1): 3, (a, 2): 0, (a, 3): -1, (b, 1): -1, (b, 2): 0, (b, 3): -1, (none, 1): -1, (none, 2): -1, (none, 3): -1}


def test_a_catalog_table_is_read(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string").createOrReplaceTempView("some_dimension")
    assert read_table(spark, "some_dimension").where("id = 2").first().name == "b"
