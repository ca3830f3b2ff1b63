"""Vehicle-position jobs: standard loads, daily reloads and the views built on them.

Each feed is a `PositionLayout`; every job reads only its feed's folder (the
path prefix is pushed into the Parquet scan), parses in one projection and
deduplicates with one partially-aggregated shuffle on the row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.config import AS_OF, FLEET_CLASS_BY_KEYWORD, PROVINCE_CHAR, ZONE, local_epoch
from citytrace.functions.text import blank_or_null_text, code_book, field
from citytrace.functions.times import epoch_to_local
from citytrace.operators.lookup import lookup
from citytrace.operators.positions import PositionLayout, accepted, parse_positions, rejected, standardise
from citytrace.sources.tables import gps_lines, load, provider

_PING = ("vehicle_id", "loc_time", "lng", "lat", "speed", "angle")
_PARTS = ("city", "year", "month", "day")


def _int(i):
    return lambda f, p: (field(f, i)).try_cast("int")


def _text(i):
    return lambda f, p: field(f, i)


def _const(v):
    return lambda f, p: F.lit(v)


def _class_from_path(f, p):
    return code_book(provider(p), FLEET_CLASS_BY_KEYWORD, -99)


def _altitude_or_default(f, p):
    v = field(f, 13)
    return F.when(blank_or_null_text(v), F.lit(-99)).otherwise(((v).try_cast("double")).try_cast("int"))


def _altitude_unparseable(f, p):
    v = field(f, 13)
    return ~blank_or_null_text(v) & (v).try_cast("double").isNull()


TAXI = PositionLayout(
    feed="taxi",
    min_fields=10,
    required=(3,),
    columns=_PING + ("is_validate", "operation_status", "company_code", "altitude") + _PARTS,
    rules={
        "vehicle_id": _text(3),
        "is_validate": _int(9),
        "operation_status": _int(8),
        "company_code": lambda f, p: F.when(provider(p) == "hub_north", field(f, 2)).otherwise(F.lit("-99")),
        "altitude": _const(-99),
    },
    numbers={7: "int", 8: "int", 9: "int"},
)

BUS = PositionLayout(
    feed="bus",
    min_fields=10,
    required=(2, 3, 4, 5),
    columns=_PING + ("is_validate", "company_code", "busline_name") + _PARTS,
    rules={
        "vehicle_id": _text(3),
        "is_validate": _int(9),
        "company_code": _const("-99"),
        "busline_name": _text(2),
    },
    numbers={7: "int", 9: "int"},
)

TAXI_LEGACY = PositionLayout(
    feed="taxi_legacy",
    min_fields=10,
    required=(3,),
    columns=_PING + ("operation_status",) + _PARTS,
    rules={
        "vehicle_id": lambda f, p: F.concat(F.lit(PROVINCE_CHAR), F.right(field(f, 3), F.lit(6))),
        "operation_status": _int(8),
    },
    numbers={7: "int", 8: "int"},
    reject_future=False,
    check_box=True,
    speed_mode="truncate",
)

NAVIGATION = PositionLayout(
    feed="navigation",
    min_fields=8,
    required=(0, 1, 2, 3, 4, 5, 6),
    columns=_PING + ("navigation_status", "source_company") + _PARTS,
    keys=("source_company", "vehicle_id", "loc_time"),
    rules={
        "vehicle_id": _text(2),
        "navigation_status": _int(3),
        "source_company": lambda f, p: provider(p),
    },
    numbers={3: "int", 7: "int"},
    remove_spaces=True,
)

RIDEHAIL = PositionLayout(
    feed="ridehail",
    min_fields=17,
    required=(0, 1, 2, 3, 4, 5, 6),
    columns=_PING + ("company_code", "operation_status", "altitude", "order_id", "position_type") + _PARTS,
    rules={
        "vehicle_id": _text(3),
        "company_code": _text(2),
        "operation_status": _int(8),
        "altitude": _altitude_or_default,
        "order_id": _const("-99"),
        "position_type": _const(-99),
    },
    numbers={7: "int", 8: "int"},
    bad_if=_altitude_unparseable,
)

_TRUCK_RULES = {
    "vehicle_id": _text(3),
    "company_code": _text(2),
    "vehicle_color": _int(10),
    "total_mileage": _int(12),
    "altitude": _int(13),
    "vehicle_status": _text(14),
    "alarm_status": _text(15),
}
_TRUCK_COLUMNS = ("company_code", "vehicle_color", "total_mileage", "altitude", "vehicle_status", "alarm_status")

TRUCK = PositionLayout(
    feed="truck",
    min_fields=16,
    required=(0, 1, 2),
    columns=_PING + _TRUCK_COLUMNS + _PARTS,
    rules=_TRUCK_RULES,
    numbers={7: "int", 10: "int", 12: "int", 13: "int"},
)

FLEET = PositionLayout(
    feed="fleet",
    min_fields=16,
    required=(0, 1, 2),
    columns=_PING + _TRUCK_COLUMNS + ("vehicle_type",) + _PARTS,
    rules={**_TRUCK_RULES, "vehicle_type": _class_from_path},
    numbers={7: "int", 10: "int", 12: "int", 13: "int"},
)

# Daily reloads: only lines whose local event day is their landing day.

FLEET_DAILY = PositionLayout(
    feed="fleet",
    min_fields=16,
    required=(),
    columns=_PING + ("vehicle_type", "company_code") + _PARTS,
    rules={
        "vehicle_id": _text(3),
        "vehicle_type": lambda f, p: F.coalesce((field(f, 16)).try_cast("int"), _class_from_path(f, p)),
        "company_code": _text(2),
    },
    numbers={7: "int"},
    bad_if=lambda f, p: F.coalesce(F.length(field(f, 3)), F.lit(0)) <= 2,
    same_day_as_landing=True,
)

BUS_DAILY = PositionLayout(
    feed="bus_daily",
    min_fields=13,
    required=(2, 3, 4, 5),
    columns=("device_id", "vehicle_id", "loc_time", "lng", "lat", "speed", "angle", "busline_name") + _PARTS,
    keys=("device_id", "loc_time"),
    rules={"device_id": _text(3), "route_code": _text(10)},
    numbers={7: "int"},
    check_box=True,
    same_day_as_landing=True,
)

RIDEHAIL_DAILY = PositionLayout(
    feed="ridehail",
    min_fields=17,
    required=(0, 1, 2, 3, 4, 5, 6),
    columns=_PING + ("company_code", "operation_status", "altitude", "position_type", "order_id") + _PARTS,
    rules={
        "vehicle_id": lambda f, p: F.when(field(f, 3).startswith("B"), F.concat(F.lit(PROVINCE_CHAR), field(f, 3))).otherwise(
            field(f, 3)
        ),
        "company_code": _text(2),
        "operation_status": _int(8),
        "altitude": _altitude_or_default,
        "position_type": lambda f, p: F.when(blank_or_null_text(field(f, 15)), F.lit(-99)).otherwise(
            (field(f, 15)).try_cast("int")
        ),
        "order_id": lambda f, p: F.when(blank_or_null_text(field(f, 16)), F.lit("-99")).otherwise(field(f, 16)),
    },
    null_text_is_blank=True,
    angle_default=-99,
    same_day_as_landing=True,
)


def _run(spark: SparkSession, data_dir: str, layout: PositionLayout, as_of: str, zone: str = ZONE) -> DataFrame:
    return standardise(gps_lines(spark, data_dir, layout.feed), layout, local_epoch(as_of, zone), zone)


def quarantine(spark: SparkSession, data_dir: str, layout: PositionLayout, as_of: str = AS_OF) -> DataFrame:
    """Rejected lines of a feed with the reason, for the quarantine table."""
    return rejected(parse_positions(gps_lines(spark, data_dir, layout.feed), layout, local_epoch(as_of)))


def taxi_gps_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Taxi pings: typed, validated, one row per (vehicle_id, loc_time)."""
    return _run(spark, data_dir, TAXI, as_of)


def bus_gps_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Bus pings with route name, one row per (vehicle_id, loc_time)."""
    return _run(spark, data_dir, BUS, as_of)


def taxi_gps_legacy_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Legacy taxi feed: whole-number speeds, fix box, plates rebuilt from their last six characters."""
    return _run(spark, data_dir, TAXI_LEGACY, as_of)


def navigation_gps_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Navigation-app device pings, keyed and partitioned by provider too."""
    return _run(spark, data_dir, NAVIGATION, as_of)


def ridehail_gps_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Ride-hail pings with platform and altitude."""
    return _run(spark, data_dir, RIDEHAIL, as_of)


def truck_gps_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Freight-truck pings with colour, mileage and status fields."""
    return _run(spark, data_dir, TRUCK, as_of)


def fleet_gps_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Regulated-fleet pings; the class comes from the provider folder keyword."""
    return _run(spark, data_dir, FLEET, as_of)


def fleet_gps_daily_reload(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fleet lines of each landing day whose event day is that day; class from field 16 or the path."""
    return _run(spark, data_dir, FLEET_DAILY, as_of)


def ridehail_gps_daily_reload(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Ride-hail lines of each landing day with cleaned plates, altitude, position type and order id."""
    return _run(spark, data_dir, RIDEHAIL_DAILY, as_of)


def with_bus_names(spark: SparkSession, data_dir: str, parsed: DataFrame) -> DataFrame:
    """Adds the plate of `device_id` and the route name of `route_code`, -99 where unknown."""
    devices = load(spark, data_dir, "bus_devices")
    routes = load(spark, data_dir, "route_codes").filter(F.col("kind") == "route")
    out = lookup(parsed, devices, "device_id", "device_id", "plate", "vehicle_id", "-99")
    return lookup(out, routes, "route_code", "code", "name", "busline_name", "-99")


def bus_gps_daily_reload(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """13-field bus lines of each landing day; device -> plate and route code -> route name."""
    parsed = parse_positions(gps_lines(spark, data_dir, BUS_DAILY.feed), BUS_DAILY, local_epoch(as_of))
    return accepted(with_bus_names(spark, data_dir, parsed), BUS_DAILY)


def daily_taxi_summary(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per local day: deduplicated taxi pings, distinct vehicles and the hired share."""
    pings = taxi_gps_std(spark, data_dir, as_of)
    per_vehicle = pings.groupBy(F.to_date(epoch_to_local(F.col("loc_time"))).alias("day"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("operation_status") == 1, 1).otherwise(0)).alias("hired")
    )
    return per_vehicle.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("pings"),
        F.count(F.lit(1)).cast("bigint").alias("vehicles"),
        (F.sum("hired") / F.sum("n")).cast("double").alias("hired_share"),
    )


def _position_sql(
    feed: str,
    min_fields: int,
    required: list[int],
    ints: list[int],
    select: list[str],
    keys: list[str],
    line: str = "line",
    future: bool = True,
    box: bool = False,
    speed: str = "CAST(speed_raw AS DECIMAL(4,1))",
    speed_ok: str = "speed_raw < 900",
    extra_where: str = "true",
    angle: str = "CAST(f[8] AS INTEGER)",
    same_day: bool = False,
) -> str:
    """Reference SQL (DuckDB) of a standard position table: `required` and `ints` are 1-based
    field numbers; `select` lists the output expressions after the key and ping columns."""
    blank = " AND ".join(f"trim(coalesce(f[{i}], '')) <> ''" for i in required) or "true"
    nums = " AND ".join(f"regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL" for i in ints) or "true"
    names = [e.rsplit(" AS ", 1)[1] for e in select]
    order = ", ".join([c for c in ["lng", "lat", "speed", "angle"] if c not in keys] + [n for n in names if n not in keys])
    out_cols = ", ".join(keys + [c for c in ["loc_time", "lng", "lat", "speed", "angle"] if c not in keys] + [n for n in names if n not in keys])
    return rf"""
WITH split AS (
  SELECT path,
         string_split(regexp_replace({line}, ',+$', ''), ',') AS f
  FROM gps_lines
  WHERE starts_with(path, '/origin/vehicle/gps/{feed}/')
), typed AS (
  SELECT f,
         regexp_extract(path, '/[0-9]{{6}}/([^/]+)/[0-9]{{4}}/', 1) AS provider,
         CASE WHEN regexp_full_match(f[1], '[0-9]{{8}}') AND regexp_full_match(f[2], '[0-9]{{1,6}}')
              THEN CAST(epoch(try_strptime(f[1] || lpad(f[2], 6, '0') || '+0800', '%Y%m%d%H%M%S%z')) AS BIGINT)
         END AS loc_time,
         TRY_CAST(f[5] AS DECIMAL(10,6)) AS lng,
         TRY_CAST(f[6] AS DECIMAL(10,6)) AS lat,
         TRY_CAST(f[7] AS DECIMAL(38,18)) AS speed_raw,
         CAST(strptime(regexp_extract(path, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS landing_day
  FROM split
), ok AS (
  SELECT loc_time, lng, lat, {speed} AS speed, {angle} AS angle,
         {", ".join(select)},
         DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER) AS d
  FROM typed
  WHERE len(f) >= {min_fields} AND {blank} AND {nums}
    AND lng IS NOT NULL AND lat IS NOT NULL AND speed_raw IS NOT NULL
    AND loc_time IS NOT NULL AND {"loc_time <= 1712505600" if future else "true"} AND {speed_ok}
    AND {"lng BETWEEN 73.66 AND 135.05 AND lat BETWEEN 3.86 AND 53.55" if box else "true"} AND {extra_where}
    AND {"DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER) = landing_day" if same_day else "true"}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order}) AS rn FROM ok
)
SELECT {out_cols}, 440300 AS city, year(d) AS year, month(d) AS month, day(d) AS day
FROM ranked WHERE rn = 1
"""


# Reference SQL (DuckDB, tables as views under their names): standardised taxi pings
# computed straight from the landed lines with SQL string functions.
TAXI_PINGS_SQL = _position_sql(
    "taxi", 10, [4], [8, 9, 10],
    ["f[4] AS vehicle_id", "CAST(f[10] AS INTEGER) AS is_validate", "CAST(f[9] AS INTEGER) AS operation_status",
     "CASE WHEN provider = 'hub_north' THEN f[3] ELSE '-99' END AS company_code", "-99 AS altitude"],
    ["vehicle_id", "loc_time"],
)

_TAXI_SELECT = [
    "f[4] AS vehicle_id", "CAST(f[10] AS INTEGER) AS is_validate", "CAST(f[9] AS INTEGER) AS operation_status",
    "CASE WHEN provider = 'hub_north' THEN f[3] ELSE '-99' END AS company_code", "-99 AS altitude",
]

# Reference SQL: taxi pings standardised separately from lines landed before and from 2024-04-01.
TAXI_CURRENT_SQL = _position_sql("taxi", 10, [4], [8, 9, 10], _TAXI_SELECT, ["vehicle_id", "loc_time"], extra_where="landing_day < DATE '2024-04-01'")
TAXI_BATCH_SQL = _position_sql("taxi", 10, [4], [8, 9, 10], _TAXI_SELECT, ["vehicle_id", "loc_time"], extra_where="landing_day >= DATE '2024-04-01'")

# Reference SQL: standardised bus pings.
BUS_PINGS_SQL = _position_sql(
    "bus", 10, [3, 4, 5, 6], [8, 10],
    ["f[4] AS vehicle_id", "CAST(f[10] AS INTEGER) AS is_validate", "'-99' AS company_code", "f[3] AS busline_name"],
    ["vehicle_id", "loc_time"],
)

# Reference SQL: standardised regulated-fleet pings, class from the provider folder keyword.
FLEET_PINGS_SQL = _position_sql(
    "fleet", 16, [1, 2, 3], [8, 11, 13, 14],
    ["f[4] AS vehicle_id", "f[3] AS company_code", "CAST(f[11] AS INTEGER) AS vehicle_color",
     "CAST(f[13] AS INTEGER) AS total_mileage", "CAST(f[14] AS INTEGER) AS altitude", "f[15] AS vehicle_status",
     "f[16] AS alarm_status",
     "CASE provider WHEN 'charterbus' THEN 16 WHEN 'coachbus' THEN 1 WHEN 'danger' THEN 64 WHEN 'driving' THEN 8 "
     "WHEN 'dumper' THEN 256 WHEN 'freight' THEN 4 WHEN 'others' THEN 128 ELSE -99 END AS vehicle_type"],
    ["vehicle_id", "loc_time"],
)

_TRUCK_SELECT = [
    "f[4] AS vehicle_id", "f[3] AS company_code", "CAST(f[11] AS INTEGER) AS vehicle_color",
    "CAST(f[13] AS INTEGER) AS total_mileage", "CAST(f[14] AS INTEGER) AS altitude", "f[15] AS vehicle_status",
    "f[16] AS alarm_status",
]

# Reference SQL: standardised freight-truck pings.
TRUCK_PINGS_SQL = _position_sql("truck", 16, [1, 2, 3], [8, 11, 13, 14], _TRUCK_SELECT, ["vehicle_id", "loc_time"])

# Reference SQL: standardised navigation-app pings (spaces removed first; provider in the key).
NAVIGATION_PINGS_SQL = "SELECT vehicle_id, loc_time, lng, lat, speed, angle, navigation_status, source_company, city, year, month, day FROM (" + _position_sql(
    "navigation", 8, [1, 2, 3, 4, 5, 6, 7], [4, 8],
    ["f[3] AS vehicle_id", "CAST(f[4] AS INTEGER) AS navigation_status", "provider AS source_company"],
    ["source_company", "vehicle_id", "loc_time"],
    line="replace(line, ' ', '')",
) + ")"

# Reference SQL: standardised ride-hail pings (altitude numeric when present).
RIDEHAIL_PINGS_SQL = _position_sql(
    "ridehail", 17, [1, 2, 3, 4, 5, 6, 7], [8, 9],
    ["f[4] AS vehicle_id", "f[3] AS company_code", "CAST(f[9] AS INTEGER) AS operation_status",
     "CASE WHEN coalesce(f[14], '') = '' OR lower(f[14]) = 'null' THEN -99 ELSE CAST(trunc(CAST(f[14] AS DOUBLE)) AS INTEGER) END AS altitude",
     "'-99' AS order_id", "-99 AS position_type"],
    ["vehicle_id", "loc_time"],
    extra_where="(coalesce(f[14], '') = '' OR lower(f[14]) = 'null' OR TRY_CAST(f[14] AS DOUBLE) IS NOT NULL)",
)

# Reference SQL: the legacy taxi feed (whole-number speeds, fix box, plates rebuilt, future kept).
TAXI_LEGACY_PINGS_SQL = _position_sql(
    "taxi_legacy", 10, [4], [8, 9],
    ["'粤' || right(f[4], 6) AS vehicle_id", "CAST(f[9] AS INTEGER) AS operation_status"],
    ["vehicle_id", "loc_time"],
    future=False,
    box=True,
    speed="CAST(trunc(speed_raw) AS DECIMAL(4,1))",
    speed_ok="trunc(speed_raw) >= 0 AND trunc(speed_raw) < 900",
)

_FLEET_CLASS_SQL = (
    "CASE provider WHEN 'charterbus' THEN 16 WHEN 'coachbus' THEN 1 WHEN 'danger' THEN 64 WHEN 'driving' THEN 8 "
    "WHEN 'dumper' THEN 256 WHEN 'freight' THEN 4 WHEN 'others' THEN 128 ELSE -99 END"
)

# Reference SQL: fleet lines of each landing day whose event day is that day.
FLEET_DAILY_SQL = _position_sql(
    "fleet", 16, [], [8],
    ["f[4] AS vehicle_id",
     f"CASE WHEN regexp_full_match(f[17], '[+-]?[0-9]+') AND TRY_CAST(f[17] AS INTEGER) IS NOT NULL THEN CAST(f[17] AS INTEGER) ELSE {_FLEET_CLASS_SQL} END AS vehicle_type",
     "f[3] AS company_code"],
    ["vehicle_id", "loc_time"],
    extra_where="length(coalesce(f[4], '')) > 2",
    same_day=True,
)


def _blank_sql(x: str) -> str:
    return f"(coalesce({x}, '') = '' OR lower({x}) = 'null')"


# Reference SQL: ride-hail lines of each landing day with cleaned plates and optional fields.
RIDEHAIL_DAILY_SQL = _position_sql(
    "ridehail", 17, [], [],
    ["CASE WHEN starts_with(f[4], 'B') THEN '粤' || f[4] ELSE f[4] END AS vehicle_id", "f[3] AS company_code",
     "CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS operation_status",
     f"CASE WHEN {_blank_sql('f[14]')} THEN -99 ELSE CAST(trunc(TRY_CAST(f[14] AS DOUBLE)) AS INTEGER) END AS altitude",
     f"CASE WHEN {_blank_sql('f[16]')} THEN -99 WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS position_type",
     f"CASE WHEN {_blank_sql('f[17]')} THEN '-99' ELSE f[17] END AS order_id"],
    ["vehicle_id", "loc_time"],
    extra_where=" AND ".join(f"NOT {_blank_sql(f'f[{i}]')}" for i in range(1, 8)),
    angle=f"CASE WHEN {_blank_sql('f[8]')} THEN -99 WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END",
    same_day=True,
)

# Reference SQL: 13-field bus lines of each landing day with plate and route name looked up.
BUS_DAILY_SQL = r"""
WITH p AS (""" + _position_sql(
    "bus_daily", 13, [3, 4, 5, 6], [8],
    ["f[4] AS device_id", "f[11] AS route_code"],
    ["device_id", "loc_time"],
    box=True,
    same_day=True,
) + r"""),
dev AS (SELECT device_id AS k, min(plate) AS plate FROM bus_devices WHERE device_id IS NOT NULL GROUP BY device_id),
rt AS (SELECT code AS k, min(name) AS name FROM route_codes WHERE kind = 'route' AND code IS NOT NULL GROUP BY code)
SELECT p.device_id, coalesce(dev.plate, '-99') AS vehicle_id, loc_time, lng, lat, speed, angle,
       coalesce(rt.name, '-99') AS busline_name, city, year, month, day
FROM p LEFT JOIN dev ON dev.k = p.device_id LEFT JOIN rt ON rt.k = p.route_code
"""

# Reference SQL: pings, distinct vehicles and hired share per local day of taxi pings.
DAILY_TAXI_SUMMARY_SQL = f"""
WITH pings AS ({TAXI_PINGS_SQL})
SELECT DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER) AS day,
       count(*) AS pings,
       count(DISTINCT vehicle_id) AS vehicles,
       CAST(avg(CASE WHEN operation_status = 1 THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS hired_share
FROM pings GROUP BY 1
"""
