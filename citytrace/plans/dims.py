"""Dimension and reference tables: grid-to-city dimension, route display names,
and the flight board kept up to date from snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.operators import parking
from citytrace.session import checkpoint_dir
from citytrace.sinks.versions import VersionedTable
from citytrace.sources.tables import load


def admin_area_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid -> city dimension: distinct grids left-joined to distinct cities on the exact city name."""
    grids = load(spark, data_dir, "grid_dim").select("grid_fid", "city_name", "create_time").distinct()
    cities = load(spark, data_dir, "city_dim").select("city", "city_name", "adcode", "vehicle_id_head").distinct()
    out = grids.join(cities, grids["city_name"] == cities["city_name"], "left")
    return out.select(
        grids["grid_fid"],
        grids["create_time"].alias("version"),
        grids["city_name"],
        cities["city"],
        cities["adcode"],
        cities["vehicle_id_head"],
    ).distinct()


# Display-name templates by the route code's last character: (dialect A, dialect B).
# N stands for the code without its last character and without leading zeros;
# None in dialect B means the code itself.
ROUTE_NAME_TEMPLATES = {
    "0": ("N", "N"),
    "1": ("N", "N"),
    "2": ("N", "N"),
    "3": ("N", "N"),
    "4": ("N", "N"),
    "5": ("高峰专线N号", "N"),
    "6": ("高快巴士N号", "高快巴士N号"),
    "7": ("假日专线N号", "假日N号线"),
    "8": ("N区间线", "区间线N"),
    "9": ("N其它", "其他N"),
    "A": ("福田保税区N线", "福田保税区N线"),
    "B": ("观光N号线", "观光N号线"),
    "C": ("机场巴士N号", "机场巴士N号"),
}


def with_route_names(df: DataFrame, code_col: str = "code") -> DataFrame:
    """Adds `name_a` and `name_b`, the two template dialects of a route code's display name."""
    code = F.col(code_col)
    last = F.substring(code, -1, 1)
    n = F.regexp_replace(F.expr(f"substring({code_col}, 1, length({code_col}) - 1)"), "^0+", "")
    ta = F.create_map(*[x for k, (a, _) in ROUTE_NAME_TEMPLATES.items() for x in (F.lit(k), F.lit(a))])
    tb = F.create_map(*[x for k, (_, b) in ROUTE_NAME_TEMPLATES.items() for x in (F.lit(k), F.lit(b))])
    a = F.coalesce(F.try_element_at(ta, last), F.lit("N"))
    b = F.try_element_at(tb, last)
    return df.withColumn("name_a", F.replace(a, F.lit("N"), n)).withColumn(
        "name_b", F.when(b.isNull(), code).otherwise(F.replace(b, F.lit("N"), n))
    )


def route_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route code with its display name in both template dialects."""
    codes = load(spark, data_dir, "route_codes").filter(F.col("kind") == "route").select("code").distinct()
    return with_route_names(codes).select("code", "name_a", "name_b")


def merge_flight_snapshots(snapshots: DataFrame) -> DataFrame:
    """The keyed flight table after applying every snapshot in time order.

    Applying snapshots one by one leaves each key with the values of the last
    snapshot that listed it, flagged deleted unless that is the last snapshot
    of all; the airline is the flight number's first two characters, set on
    insert. So the table is one aggregation per key, not a loop over polls.
    """
    keys = ["flightno", "ftype"]
    vals = ["deptime", "arrtime", "fstatus", "fromcity", "tocity"]
    per_poll = snapshots.groupBy("polled_at", *keys).agg(F.min(F.struct(*vals)).alias("_row"))
    latest = per_poll.groupBy(*keys).agg(F.max_by("_row", "polled_at").alias("_row"), F.max("polled_at").alias("_seen"))
    last_poll = snapshots.agg(F.max("polled_at").alias("_last")).withColumn("_one", F.lit(1))
    out = latest.withColumn("_one", F.lit(1)).join(F.broadcast(last_poll), "_one")
    return out.select(
        *keys,
        *[F.col(f"_row.{v}").alias(v) for v in vals],
        F.substring("flightno", 1, 2).alias("companyid"),
        F.when(F.col("_seen") == F.col("_last"), 0).otherwise(1).alias("isdelete"),
    )


def apply_flight_snapshots(snapshots: DataFrame, table: VersionedTable) -> None:
    """Applies the snapshots that are newer than those the flight table has seen.

    The merged table is written beside the old one and takes its place in one step. The
    time of the last applied snapshot is kept with the table, so the same snapshots again
    change nothing.
    """
    last = snapshots.agg(F.max(F.unix_micros("polled_at"))).first()[0]
    seen = table.done("snapshots")
    if last is None or (seen is not None and last <= seen):
        return
    new = snapshots if seen is None else snapshots.where(F.unix_micros("polled_at") > seen)

    def merged(current: DataFrame, board: DataFrame) -> DataFrame:
        absent = current.join(board, ["flightno", "ftype"], "left_anti").withColumn("isdelete", F.lit(1))
        return board.unionByName(absent)

    table.merge(merge_flight_snapshots(new), merged, done=("snapshots", last))


def flight_snapshot_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The flight table at `path` after applying the flight-board snapshots in order.

    Without `path`, it is a new table beside the checkpoints.
    """
    table = VersionedTable(spark, path or f"{checkpoint_dir(spark)}/flights-{uuid.uuid4().hex}")
    apply_flight_snapshots(load(spark, data_dir, "flight_snapshots"), table)
    return table.read()


def parking_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking sections with their district, berths and tariff."""
    return parking.parking_catalog(*[load(spark, data_dir, f"parking_{t}") for t in ("areas", "sections", "berths")])


# Reference SQL (DuckDB): the grid-to-city dimension.
ADMIN_AREA_SQL = r"""
WITH g AS (SELECT DISTINCT grid_fid, city_name, create_time FROM grid_dim),
c AS (SELECT DISTINCT city, city_name, adcode, vehicle_id_head FROM city_dim)
SELECT DISTINCT g.grid_fid, g.create_time AS version, g.city_name, c.city, c.adcode, c.vehicle_id_head
FROM g LEFT JOIN c ON g.city_name = c.city_name
"""

# Reference SQL: the flight table after the last snapshot (least row per key within a poll).
FLIGHT_BOARD_SQL = r"""
WITH per_poll AS (
  SELECT *, row_number() OVER (
    PARTITION BY polled_at, flightno, ftype
    ORDER BY deptime NULLS FIRST, arrtime NULLS FIRST, fstatus NULLS FIRST, fromcity NULLS FIRST, tocity NULLS FIRST) AS rn
  FROM flight_snapshots
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY flightno, ftype ORDER BY polled_at DESC) AS r2
  FROM per_poll WHERE rn = 1
)
SELECT flightno, ftype, timezone('UTC', deptime) AS deptime, timezone('UTC', arrtime) AS arrtime, fstatus, fromcity, tocity,
       substr(flightno, 1, 2) AS companyid,
       CASE WHEN polled_at = (SELECT max(polled_at) FROM flight_snapshots) THEN 0 ELSE 1 END AS isdelete
FROM latest WHERE r2 = 1
"""

# Reference SQL: route display names in both template dialects.
ROUTE_NAMES_SQL = r"""
WITH c AS (SELECT DISTINCT code FROM route_codes WHERE kind = 'route'),
n AS (SELECT code, right(code, 1) AS last, ltrim(left(code, length(code) - 1), '0') AS n FROM c)
SELECT code,
  CASE last WHEN '5' THEN '高峰专线' || n || '号' WHEN '6' THEN '高快巴士' || n || '号'
            WHEN '7' THEN '假日专线' || n || '号' WHEN '8' THEN n || '区间线' WHEN '9' THEN n || '其它'
            WHEN 'A' THEN '福田保税区' || n || '线' WHEN 'B' THEN '观光' || n || '号线'
            WHEN 'C' THEN '机场巴士' || n || '号' ELSE n END AS name_a,
  CASE last WHEN '0' THEN n WHEN '1' THEN n WHEN '2' THEN n WHEN '3' THEN n WHEN '4' THEN n WHEN '5' THEN n
            WHEN '6' THEN '高快巴士' || n || '号' WHEN '7' THEN '假日' || n || '号线' WHEN '8' THEN '区间线' || n
            WHEN '9' THEN '其他' || n WHEN 'A' THEN '福田保税区' || n || '线' WHEN 'B' THEN '观光' || n || '号线'
            WHEN 'C' THEN '机场巴士' || n || '号' ELSE code END AS name_b
FROM n
"""
