"""Binary device frames: bus position frames and geomagnetic lane records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.config import AS_OF, ZONE
from citytrace.functions.binary import bcd_digits, byte_at, float32_le, text_at, uint_le
from citytrace.functions.times import epoch_to_local, local_text_to_epoch
from citytrace.sources.charset import ensure_charsets
from citytrace.sources.tables import load

BUS_FRAME_BYTES = 110
LANE_RECORD_BYTES = 112


def decode_bus_frames(frames: DataFrame, as_of_year: int, zone: str = ZONE) -> DataFrame:
    """Bus position frames -> pings inside the city box (113 <= lng < 115, 22 <= lat < 24)
    whose local time falls in `as_of_year`."""
    b = F.col("payload")
    df = frames.filter(F.octet_length(b) >= BUS_FRAME_BYTES).select(
        "frame_id",
        text_at(b, 18, 32).alias("terminal"),
        text_at(b, 50, 8).alias("device_id"),
        text_at(b, 58, 8).alias("route"),
        F.nullif(text_at(b, 66, 8), F.lit("")).alias("sub_route"),
        byte_at(b, 75).alias("status"),
        local_text_to_epoch(F.concat(F.lit("20"), bcd_digits(b, 88, 6)), "yyyyMMddHHmmss", zone).alias("loc_time"),
        float32_le(b, 76).alias("_lng"),
        float32_le(b, 80).alias("_lat"),
        float32_le(b, 94).alias("speed"),
        float32_le(b, 98).alias("heading"),
        float32_le(b, 84).alias("elevation"),
        float32_le(b, 106).alias("mileage"),
    )
    year = F.year(epoch_to_local(F.col("loc_time"), zone))
    keep = (
        (F.col("_lng") >= 113) & (F.col("_lng") < 115) & (F.col("_lat") >= 22) & (F.col("_lat") < 24) & (year == as_of_year)
    )
    return df.filter(keep).select(
        "frame_id", "terminal", "device_id", "route", "sub_route", "status", "loc_time",
        F.round("_lng", 6).alias("lng"), F.round("_lat", 6).alias("lat"),
        "speed", "heading", "elevation", "mileage",
    )


def bus_frame_decode(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Binary bus position frames decoded into pings of the current year within the city box."""
    ensure_charsets(spark)
    frames = load(spark, data_dir, "device_frames").filter(F.col("source") == "bus_gps").select("frame_id", "payload")
    return decode_bus_frames(frames, int(as_of[:4]))


def decode_lane_records(frames: DataFrame) -> DataFrame:
    """One row per complete 112-byte lane record after the lead byte; a partial tail is ignored."""
    b = F.col("payload")
    n = F.floor((F.octet_length(b) - 1) / LANE_RECORD_BYTES).cast("int")
    df = frames.filter(n > 0).select(
        "frame_id", "payload", F.posexplode(F.sequence(F.lit(0), n - 1)).alias("rec_no", "_r")
    )
    base = F.lit(1) + F.col("rec_no") * LANE_RECORD_BYTES
    return df.select(
        "frame_id",
        F.col("rec_no").cast("int").alias("rec_no"),
        uint_le(b, base, 4).alias("serial"),
        uint_le(b, base + 4, 4).alias("rec_time"),
        uint_le(b, base + 8, 2).cast("int").alias("total"),
        *[uint_le(b, base + 10 + 2 * k, 2).cast("int").alias(f"c{k + 1}") for k in range(5)],
        float32_le(b, base + 44).alias("speed_max"),
        float32_le(b, base + 48).alias("speed_min"),
        float32_le(b, base + 52).alias("speed_sum"),
        uint_le(b, base + 64, 4).alias("occupancy_sum"),
        uint_le(b, base + 92, 2).cast("int").alias("queue_max"),
        F.regexp_replace(F.decode(F.substring(b, base + 107, F.lit(3)), "UTF-8"), "\\x00", "").alias("lane"),
        byte_at(b, base + 109).alias("status"),
    )


def detector_frame_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geomagnetic detector payloads cut into typed lane records."""
    frames = load(spark, data_dir, "device_frames").filter(F.col("source") == "geomagnetic").select("frame_id", "payload")
    return decode_lane_records(frames)
