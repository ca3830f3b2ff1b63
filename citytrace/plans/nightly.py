"""The nightly run: every landed text feed to its standard table, its rejects to quarantine.

A run rewrites whole tables from all landed lines, so running it twice changes nothing.
Its ledger counts each kind of line where it is found: landed ones in the source, rejected
and written ones in the tables on disk, repeats among the accepted lines. So a line that
is lost on the way shows up as a difference.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.config import AS_OF, CITY_CODE, local_epoch
from citytrace.functions.times import with_local_parts
from citytrace.operators.dedup import keep_least
from citytrace.operators.positions import PositionLayout, parse_positions
from citytrace.plans import feeds, messages, positions
from citytrace.session import checkpoint_dir
from citytrace.sources.tables import gps_lines
from citytrace.sources.tables import messages as feed_messages

DAY = ("year", "month", "day")


@dataclass(frozen=True)
class StandardLoad:
    """How one feed becomes a table with one row per key, partitioned by date."""

    lines: Callable[[SparkSession, str], DataFrame]
    """Landed rows with `path` and `line`, and `value` where the line came as bytes."""
    parse: Callable[[DataFrame, int], DataFrame]
    """Typed rows that keep `path` and `line` and give a `reason` to rejected ones."""
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    time: str | None = None
    """Epoch column that the date comes from, for tables without date columns."""
    parts: tuple[str, ...] = DAY

    def rows(self, parsed: DataFrame) -> DataFrame:
        """The table's rows, with its partition columns."""
        kept = keep_least(parsed.filter(F.col("reason").isNull()), self.keys, self.columns)
        dated = with_local_parts(kept, self.time) if self.time else kept
        return dated if "city" in dated.columns or "city" not in self.parts else dated.withColumn("city", F.lit(CITY_CODE))


def _positions(layout: PositionLayout) -> StandardLoad:
    return StandardLoad(
        lambda spark, data_dir: gps_lines(spark, data_dir, layout.feed),
        lambda lines, as_of: parse_positions(lines, layout, as_of),
        layout.keys,
        layout.columns,
    )


def _feed(prefix: str, parse: Callable[[DataFrame, int], DataFrame], keys: tuple[str, ...], columns: list[str], **more) -> StandardLoad:
    return StandardLoad(lambda spark, data_dir: feeds.landed(spark, data_dir, prefix, with_bytes=True), parse, keys, tuple(columns), **more)


def _taxi_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    place = F.concat_ws("/", "topic", "partition", "offset")
    return feed_messages(spark, data_dir, "gps_taxi_json").select("ts", "partition", "offset", "value", place.alias("path"))


def _parse_taxi_messages(rows: DataFrame, as_of: int) -> DataFrame:
    place = F.concat_ws("/", F.lit("gps_taxi_json"), "partition", "offset")
    return messages.taxi_json_positions(rows, as_of).withColumn("path", place).withColumnRenamed("value", "line")


LOADS = {
    "taxi_gps_std": _positions(positions.TAXI),
    "taxi_gps_legacy_std": _positions(positions.TAXI_LEGACY),
    "bus_gps_std": _positions(positions.BUS),
    "navigation_gps_std": _positions(positions.NAVIGATION),
    "ridehail_gps_std": _positions(positions.RIDEHAIL),
    "truck_gps_std": _positions(positions.TRUCK),
    "fleet_gps_std": _positions(positions.FLEET),
    "fare_tap_std": _feed(
        "/origin/card/fare/", feeds.parse_fare_taps, ("card_id", "trans_time", "vehicle_id", "trans_type"), feeds.FARE_COLUMNS
    ),
    "bike_lock_std": _feed(
        "/origin/bike/lock/",
        feeds.parse_bike_locks,
        ("bike_id", "loc_time"),
        feeds.BIKE_LOCK_COLUMNS,
        time="loc_time",
        parts=("city", *DAY),
    ),
    "bike_position_std": _feed(
        "/origin/bike/position/",
        lambda lines, as_of: feeds.parse_bike_positions(lines),
        ("bike_id", "loc_time"),
        feeds.BIKE_POSITION_COLUMNS,
        time="loc_time",
    ),
    "plate_read_std": _feed(
        "/origin/plate/checkpoint/",
        lambda lines, as_of: feeds.parse_plate_reads(lines),
        ("vehicle_fid", "recognition_time"),
        feeds.PLATE_READ_COLUMNS,
        time="recognition_time",
    ),
    "plate_read_bs_std": _feed(
        "/origin/plate/checkpoint_bs/",
        lambda lines, as_of: feeds.parse_plate_reads_bs(lines),
        ("vehicle_fid", "recognition_time"),
        feeds.PLATE_READ_COLUMNS,
        time="recognition_time",
    ),
    "weather_grid_std": _feed(
        "/origin/weather/grid/", feeds.parse_weather, ("grid_fid", "fdate", "slot"), feeds.WEATHER_COLUMNS, parts=("fdate",)
    ),
    "taxi_json_daily_reload": StandardLoad(
        _taxi_messages, _parse_taxi_messages, ("vehicle_id", "loc_time"), tuple(messages.TAXI_JSON_COLUMNS)
    ),
}


def run_load(spark: SparkSession, data_dir: str, name: str, out_root: str, as_of: str = AS_OF) -> tuple[str, int, int, int, int]:
    """Writes one load's table to `<out_root>/<name>` and its rejects to `<out_root>/rejects/load=<name>`.

    Rejects keep the line as text and, in `content`, as the bytes that landed. Returns the
    load's ledger row: `load, landed, rejected, repeats, written`. Lines are parsed once,
    into a table beside the checkpoints.
    """
    load = LOADS[name]
    once = f"{checkpoint_dir(spark)}/parsed-{name}-{uuid.uuid4().hex}"
    lines = load.parse(load.lines(spark, data_dir), local_epoch(as_of))
    lines.write.parquet(once)
    parsed = spark.read.schema(lines.schema).parquet(once)

    table = load.rows(parsed)
    table.hint("rebalance", *load.parts).write.mode("overwrite").partitionBy(*load.parts).parquet(f"{out_root}/{name}")
    content = F.col("value") if "value" in parsed.columns else F.col("line").cast("binary")
    rejects = parsed.filter(F.col("reason").isNotNull()).select("path", "line", content.alias("content"), "reason")
    rejects.write.mode("overwrite").parquet(f"{out_root}/rejects/load={name}")

    of_key = parsed.filter(F.col("reason").isNull()).groupBy(*load.keys).agg((F.count(F.lit(1)) - 1).alias("beyond"))
    counts = (
        load.lines(spark, data_dir).count(),
        spark.read.schema(rejects.schema).parquet(f"{out_root}/rejects/load={name}").count(),
        of_key.agg(F.coalesce(F.sum("beyond"), F.lit(0))).first()[0],
        spark.read.schema(table.schema).parquet(f"{out_root}/{name}").count(),
    )
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(once)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return name, *counts


def nightly_standard_load(
    spark: SparkSession, data_dir: str, out_root: str | None = None, as_of: str = AS_OF, at_once: int = 4
) -> DataFrame:
    """Runs every load, `at_once` of them at a time, and returns the ledger: `load, landed, rejected, repeats, written`.

    Without `out_root`, a new folder beside the checkpoints is used.
    """
    out_root = out_root or f"{checkpoint_dir(spark)}/nightly-{uuid.uuid4().hex}"
    with ThreadPoolExecutor(at_once) as pool:
        rows = list(pool.map(lambda name: run_load(spark, data_dir, name, out_root, as_of), LOADS))
    return spark.createDataFrame(rows, "load string, landed long, rejected long, repeats long, written long")
