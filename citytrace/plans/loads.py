"""Load jobs: the write side of the position standardisation.

`standard_load` appends a feed's standard table (partitioned by city and
local date, optionally bucketed by vehicle and sorted by time) and replaces
that run's quarantine. `daily_reload` rebuilds exactly one landing day's
partitions, so a rerun for the day changes nothing. `serving_upsert` merges
new pings into a keyed serving table, touching only the partitions they fall
in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.config import AS_OF, local_epoch
from citytrace.operators.dedup import keep_least
from citytrace.operators.positions import PositionLayout, accepted, parse_positions, rejected
from citytrace.plans.messages import TAXI_JSON_COLUMNS, taxi_json_positions
from citytrace.plans.positions import BUS_DAILY, with_bus_names
from citytrace.plans.taxi_views import with_serving_keys
from citytrace.sinks.versions import VersionedTable
from citytrace.sinks.writers import append_partitioned, replace_period, write_quarantine
from citytrace.sources.tables import gps_lines

PARTS = ["city", "year", "month", "day"]


def standard_load(
    spark: SparkSession,
    data_dir: str,
    layout: PositionLayout,
    out_root: str,
    as_of: str = AS_OF,
    table: str | None = None,
) -> None:
    """Standard table of one feed plus its quarantine, under `out_root/<feed>` and `out_root/<feed>_rejects`."""
    parsed = parse_positions(gps_lines(spark, data_dir, layout.feed), layout, local_epoch(as_of))
    std = accepted(parsed, layout)
    parts = ["source_company"] + PARTS if "source_company" in layout.keys else PARTS
    parts = [p for p in parts if p in layout.columns] if "vehicle_type" not in layout.columns else ["vehicle_type"] + PARTS
    append_partitioned(
        std, f"{out_root}/{layout.feed}", parts, sort_by=["loc_time"], bucket_by=layout.keys[-2] if table else None, table=table
    )
    run_day = int(as_of[:10].replace("-", ""))
    write_quarantine(rejected(parsed), f"{out_root}/{layout.feed}_rejects", run_day)


def daily_reload(spark: SparkSession, data_dir: str, layout: PositionLayout, day: str, out_root: str, as_of: str = AS_OF) -> None:
    """Replaces one landing day's partitions of a daily-reload table (and its quarantine)."""
    d = _dt.date.fromisoformat(day)
    folder = d.strftime("/%Y/%m/%d/")
    lines = gps_lines(spark, data_dir, layout.feed).filter(F.col("path").contains(folder))
    parsed = parse_positions(lines, layout, local_epoch(as_of))
    if layout is BUS_DAILY:
        parsed = with_bus_names(spark, data_dir, parsed)
    that_day = (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    out = f"{out_root}/{layout.feed.removesuffix('_daily')}_daily"
    replace_period(accepted(parsed, layout), out, PARTS, that_day, sort_by=["loc_time"])
    write_quarantine(rejected(parsed), f"{out}_rejects", int(d.strftime("%Y%m%d")))


def taxi_messages_reload(msgs: DataFrame, day: str, out: str, as_of: str = AS_OF) -> None:
    """Replaces one landing day of the table of taxi positions from JSON messages, and its quarantine.

    Of the messages that arrived on `day` (local), those of the same event day are kept. The
    day's partitions change in one step; without positions they end up empty.
    """
    d = _dt.date.fromisoformat(day)
    start = local_epoch(f"{day} 00:00:00")
    arrived = msgs.filter(F.col("ts").between(F.timestamp_seconds(F.lit(start)), F.timestamp_micros(F.lit((start + 86400) * 1_000_000 - 1))))
    parsed = taxi_json_positions(arrived, local_epoch(as_of))
    rows = keep_least(parsed.filter(F.col("reason").isNull()), ["vehicle_id", "loc_time"], TAXI_JSON_COLUMNS)
    that_day = (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    VersionedTable(msgs.sparkSession, out, PARTS).replace(rows, that_day, sort_by=["loc_time"])
    place = F.concat_ws("/", F.lit("gps_taxi_json"), "partition", "offset")
    rejects = parsed.filter(F.col("reason").isNotNull()).select(place.alias("path"), F.col("value").alias("line"), "reason")
    write_quarantine(rejects, f"{out}_rejects", int(d.strftime("%Y%m%d")))


def serving_upsert(spark: SparkSession, pings, out_path: str) -> None:
    """Upserts standard pings into a keyed serving table by (vehicle_id, loc_time)."""
    VersionedTable(spark, out_path, PARTS).upsert(with_serving_keys(pings), ["vehicle_id", "loc_time"])
