"""Standardising landed vehicle-position lines.

Every position feed is a comma-separated text layout. A `PositionLayout`
declares, as data, how many fields a line needs, which must be non-blank,
which must parse as numbers, which clock and box checks apply and how the
output columns are derived. `parse_positions` turns landed lines into typed
rows plus a `reason` column (null when the line is accepted), all as one
projection, so a scan -> parse -> filter stage runs inside one whole-stage
codegen span. Deduplication (`keep_least`) is the only shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytrace.config import AS_OF_EPOCH, CITY_CODE, LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN, MAX_SPEED, ZONE
from citytrace.functions.text import blank, blank_or_null_text, fence, field, fields
from citytrace.functions.times import date_time_fields_to_epoch, epoch_to_local, local_date_int
from citytrace.operators.dedup import keep_least
from citytrace.sources.tables import landing_day_int

# Builds one output column from the field array `f` and the line's path.
ColumnRule = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PositionLayout:
    """Declarative description of one delimited position feed."""

    feed: str
    min_fields: int
    required: tuple[int, ...]
    columns: tuple[str, ...]
    keys: tuple[str, ...] = ("vehicle_id", "loc_time")
    # Extra output columns by name; base columns (loc_time, lng, lat, speed,
    # angle, city, year, month, day) are always available.
    rules: dict[str, ColumnRule] = dc_field(default_factory=dict)
    # Fields that must parse: index -> Spark type.
    numbers: dict[int, str] = dc_field(default_factory=dict)
    null_text_is_blank: bool = False
    remove_spaces: bool = False
    reject_future: bool = True
    check_box: bool = False
    same_day_as_landing: bool = False
    speed_field: int = 6
    angle_default: int | None = None
    # "round": speed is decimal(4,1) half up; "truncate": whole number toward zero, in [0, 900).
    speed_mode: str = "round"
    # Extra reject test (reason bad_number), e.g. an optional field that must parse when present.
    bad_if: ColumnRule | None = None


def _speed_expr(mode: str) -> Column:
    raw = F.col("_speed_raw")
    if mode == "truncate":
        return F.when(raw >= 0, F.floor(raw)).otherwise(F.ceil(raw))
    return raw


def _decimal(f: Column, i: int, p: int, s: int) -> Column:
    return (field(f, i)).try_cast(f"decimal({p},{s})")


def parse_positions(
    lines: DataFrame,
    layout: PositionLayout,
    as_of_epoch: int = AS_OF_EPOCH,
    zone: str = ZONE,
    city: int = CITY_CODE,
) -> DataFrame:
    """Typed rows with a `reason` column: null for accepted lines, else why it was rejected.

    Reasons, first that applies: short, blank_field, bad_number, bad_time,
    future, bad_speed, out_of_box, other_day.
    """
    line = F.col("line")
    if layout.remove_spaces:
        line = F.regexp_replace(line, " ", "")
    df = lines.withColumn("_f", fields(line, drop_trailing_empty=True))
    f = F.col("_f")
    path = F.col("path")

    is_blank = blank_or_null_text if layout.null_text_is_blank else blank
    any_blank = F.lit(False)
    for i in layout.required:
        any_blank = any_blank | is_blank(field(f, i))

    bad_number = F.lit(False)
    for i, t in layout.numbers.items():
        v = field(f, i)
        bad_number = bad_number | v.isNull() | (v).try_cast(t).isNull()
    if layout.bad_if is not None:
        bad_number = bad_number | layout.bad_if(f, path)

    df = df.withColumn("loc_time", date_time_fields_to_epoch(field(f, 0), field(f, 1), zone))
    df = df.withColumn("_speed_raw", (field(f, layout.speed_field)).try_cast("decimal(38,18)"))
    base = {
        "lng": _decimal(f, 4, 10, 6),
        "lat": _decimal(f, 5, 10, 6),
        "speed": (_speed_expr(layout.speed_mode)).try_cast("decimal(4,1)"),
        "city": F.lit(city),
    }
    angle = (field(f, 7)).try_cast("int")
    if layout.angle_default is not None:
        angle = F.when(blank_or_null_text(field(f, 7)), F.lit(layout.angle_default)).otherwise(angle)
    base["angle"] = angle
    for name, expr in base.items():
        df = df.withColumn(name, expr)
    df = df.withColumn("_local", epoch_to_local(F.col("loc_time"), zone))
    df = (
        df.withColumn("year", F.year("_local"))
        .withColumn("month", F.month("_local"))
        .withColumn("day", F.dayofmonth("_local"))
    )
    for name, rule in layout.rules.items():
        df = df.withColumn(name, rule(f, path))

    df = df.withColumn("_n", F.size(f)).withColumn("_any_blank", any_blank).withColumn("_bad_number", bad_number)
    df = df.withColumn("_day_ok", local_date_int(F.col("_local")) == landing_day_int(path))
    df = fence(df.drop("_f"))
    n = F.col("_n")
    any_blank = F.col("_any_blank")
    bad_number = F.col("_bad_number")
    speed_ok = F.col("_speed_raw") < F.lit(MAX_SPEED)
    if layout.speed_mode == "truncate":
        t = _speed_expr("truncate")
        speed_ok = (t >= 0) & (t < F.lit(MAX_SPEED))
    in_box = (
        F.col("lng").between(LNG_MIN, LNG_MAX) & F.col("lat").between(LAT_MIN, LAT_MAX)
    )
    reason = (
        F.when(n < layout.min_fields, "short")
        .when(any_blank, "blank_field")
        .when(bad_number | F.col("_speed_raw").isNull() | F.col("lng").isNull() | F.col("lat").isNull(), "bad_number")
        .when(F.col("loc_time").isNull(), "bad_time")
    )
    if layout.reject_future:
        reason = reason.when(F.col("loc_time") > F.lit(as_of_epoch), "future")
    reason = reason.when(~speed_ok, "bad_speed")
    if layout.check_box:
        reason = reason.when(~in_box, "out_of_box")
    if layout.same_day_as_landing:
        reason = reason.when(~F.col("_day_ok"), "other_day")
    return df.withColumn("reason", reason).drop("_local", "_speed_raw", "_n", "_any_blank", "_bad_number", "_day_ok")


def accepted(parsed: DataFrame, layout: PositionLayout) -> DataFrame:
    """Accepted rows, deduplicated by the layout's key (least row wins)."""
    ok = parsed.filter(F.col("reason").isNull()).select(*layout.columns)
    return keep_least(ok, list(layout.keys), list(layout.columns))


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the landed path and line with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("path", "line", "reason")


def standardise(lines: DataFrame, layout: PositionLayout, as_of_epoch: int = AS_OF_EPOCH, zone: str = ZONE) -> DataFrame:
    """Landed lines -> deduplicated standard rows of the layout."""
    return accepted(parse_positions(lines, layout, as_of_epoch, zone), layout)
