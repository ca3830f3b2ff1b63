"""Readers for the landed tables and the parts of landing paths.

Each landed table is a Parquet dataset `<data_dir>/<name>.parquet`. Readers
return lazy DataFrames; callers select and filter so Catalyst prunes columns
and pushes predicates (path prefixes, topics, sources) into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GPS_ROOT = "/origin/vehicle/gps/"


def load(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """A landed table by name.

    `partitions` deals the rows out anew, for input in few large row groups. By
    default each input split is one task, whatever the size of data and cluster.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df


def gps_lines(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    """Landed position lines, optionally only one feed folder (pushed to the scan as a prefix)."""
    df = load(spark, data_dir, "gps_lines").select("path", "line")
    if feed is not None:
        df = df.filter(F.col("path").startswith(f"{GPS_ROOT}{feed}/"))
    return df


def feed_lines(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Landed raw-byte lines, optionally under a path prefix."""
    df = load(spark, data_dir, "feed_lines").select("path", "value")
    if prefix is not None:
        df = df.filter(F.col("path").startswith(prefix))
    return df


def messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Stream messages of the given topics (all topics when none given)."""
    df = load(spark, data_dir, "feed_messages")
    if topics:
        df = df.filter(F.col("topic").isin(*topics))
    return df


def gps_feed(path: Column) -> Column:
    """Feed folder of a position path (the folder after /origin/vehicle/gps/)."""
    return F.regexp_extract(path, r"^/origin/vehicle/gps/([^/]+)/", 1)


def landing_day(path: Column) -> Column:
    """Landing day of a path as a date (the yyyy/MM/dd folders)."""
    ymd = F.regexp_extract(path, r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$", 0)
    return F.try_to_date(F.regexp_extract(ymd, r"([0-9]{4}/[0-9]{2}/[0-9]{2})", 1), "yyyy/MM/dd")


def landing_day_int(path: Column) -> Column:
    """Landing day of a path as int yyyyMMdd (day 00 marks a whole month)."""
    pat = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$"
    ymd = F.concat(F.regexp_extract(path, pat, 1), F.regexp_extract(path, pat, 2), F.regexp_extract(path, pat, 3))
    return ymd.try_cast("int")


def provider(path: Column) -> Column:
    """Provider folder (the folder after the city code)."""
    return F.regexp_extract(path, r"/[0-9]{6}/([^/]+)/[0-9]{4}/", 1)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)
