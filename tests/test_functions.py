"""Column-expression helpers: times, text, pseudonyms, geometry, binary fields."""

# Plates, cards, devices, coordinates and messages in these tests are made up for them.

from __future__ import annotations

import hashlib
import math
import struct

from pyspark.sql import functions as F

from citytrace.functions import pseudonym
from citytrace.functions.binary import bcd_digits, float32_le, text_at, uint_le
from citytrace.functions.text import fields, pad_left_keep
from citytrace.functions.times import calendar_keys, epoch_to_local, local_text_to_epoch
from citytrace.plans.feeds import repair_time_text


def test_local_time_parsing_is_zone_explicit(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = spark.range(1).select(local_text_to_epoch(F.lit("20240105000907"), "yyyyMMddHHmmss").alias("e")).collect()[0]
        assert r.e == 1704384547
        r = spark.range(1).select(F.hour(epoch_to_local(F.lit(1704384547))).alias("h")).collect()[0]
        assert r.h == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_keys(spark):
    df = spark.createDataFrame([(1704384547,)], "loc_time bigint")
    r = calendar_keys(df).collect()[0]
    assert (r.fdate, r.ftime, r.hour, r.slot) == (20240105, "000907", 0, 2)
    assert r.day_end - r.day_start == 86400 and r.day_start == 1704384000
    assert r.in_hours is False


def test_fields_and_padding(spark):
    r = spark.range(1).select(
        fields(F.lit(" a , b,,c, , "), trim=True, drop_trailing_empty=True).alias("f"),
        fields(F.lit(" a ,b,,"), drop_trailing_empty=True).alias("g"),
        fields(F.lit(" a ,b,,")).alias("h"),
        pad_left_keep(F.lit("123456789"), 8).alias("p"),
        pad_left_keep(F.lit("12"), 8).alias("q"),
    ).collect()[0]
    assert r.f == ["a", "b", "", "c"]
    assert (r.g, r.h) == ([" a ", "b"], [" a ", "b", "", ""])
    assert r.p == "123456789" and r.q == "00000012"


def test_time_repair(spark):
    df = spark.createDataFrame([("2024-03",), ("2024-03-05 10:11:12.345",), ("2024-03-05 10:11:12",)], "_raw_t string")
    rep, ep = repair_time_text(F.col("_raw_t"))
    got = {r._raw_t: (r.rep, r.ep) for r in df.select("_raw_t", rep.alias("rep"), ep.alias("ep")).collect()}
    assert got["2024-03"][0] == "2024-03-01 00:00:00"
    assert got["2024-03-05 10:11:12.345"][0] == "2024-03-05 10:11:12"
    assert got["2024-03-05 10:11:12"][1] == 1709604672


def test_pseudonyms(spark):
    df = spark.createDataFrame([("粤B123456",), ("粤B1234567",), ("粤B",)], "p string")
    got = {r.p: r for r in df.select("p", pseudonym.md5_full(F.col("p")).alias("h"), pseudonym.structured(F.col("p")).alias("s")).collect()}
    h = hashlib.md5("粤B123456".encode()).hexdigest()
    assert got["粤B123456"].h == h
    assert got["粤B123456"].s == "粤B_D_" + h[8:24]
    assert got["粤B1234567"].s.startswith("粤B_O_")
    assert got["粤B"].s == ""


def _gcj_py(lng, lat):
    a, ee = 6378245.0, 0.00669342162296594323
    x, y = lng - 105.0, lat - 35.0
    dlat = -100.0 + 2.0 * x + 3.0 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * math.sqrt(abs(x))
    dlat += (20.0 * math.sin(6.0 * x * math.pi) + 20.0 * math.sin(2.0 * x * math.pi)) * 2.0 / 3.0
    dlat += (20.0 * math.sin(y * math.pi) + 40.0 * math.sin(y / 3.0 * math.pi)) * 2.0 / 3.0
    dlat += (160.0 * math.sin(y / 12.0 * math.pi) + 320 * math.sin(y * math.pi / 30.0)) * 2.0 / 3.0
    dlng = 300.0 + x + 2.0 * y + 0.1 * x * x + 0.1 * x * y + 0.1 * math.sqrt(abs(x))
    dlng += (20.0 * math.sin(6.0 * x * math.pi) + 20.0 * math.sin(2.0 * x * math.pi)) * 2.0 / 3.0
    dlng += (20.0 * math.sin(x * math.pi) + 40.0 * math.sin(x / 3.0 * math.pi)) * 2.0 / 3.0
    dlng += (150.0 * math.sin(x / 12.0 * math.pi) + 300.0 * math.sin(x / 30.0 * math.pi)) * 2.0 / 3.0
    rad = lat / 180.0 * math.pi
    magic = 1 - ee * math.sin(rad) ** 2
    sm = math.sqrt(magic)
    dlat = (dlat * 180.0) / ((a * (1 - ee)) / (magic * sm) * math.pi)
    dlng = (dlng * 180.0) / (a / sm * math.cos(rad) * math.pi)
    return lng + dlng, lat + dlat


def test_binary_fields(spark):
    payload = (
        b"\x00" * 2
        + struct.pack("<I", 4000000000)
        + struct.pack("<f", 114.123456)
        + bytes.fromhex("240405081530")
        + b"AB\x00 C"
    )
    df = spark.createDataFrame([(bytearray(payload),)], "b binary")
    r = df.select(
        uint_le(F.col("b"), 2, 4).alias("u"),
        float32_le(F.col("b"), 6).alias("f"),
        bcd_digits(F.col("b"), 10, 6).alias("t"),
        text_at(F.col("b"), 16, 5).alias("s"),
    ).collect()[0]
    assert r.u == 4000000000
    assert r.f == struct.unpack("<f", struct.pack("<f", 114.123456))[0]
    assert r.t == "240405081530" and r.s == "ABC"
    neg = spark.createDataFrame([(bytearray(struct.pack("<f", -2.5e-39)),)], "b binary")
    assert neg.select(float32_le(F.col("b"), 0).alias("f")).collect()[0].f == struct.unpack("<f", struct.pack("<f", -2.5e-39))[0]
