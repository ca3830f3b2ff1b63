"""Zone-explicit time expressions.

The session time zone belongs to whoever runs the job, so nothing here relies
on it: local texts are parsed with the zone spelled into the pattern, and
epoch seconds are turned into local wall-clock `timestamp_ntz` values with
`convert_timezone`. All of it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytrace.config import ZONE

_EPOCH_NTZ = "1970-01-01 00:00:00"


def parse_local(text: Column, fmt: str, zone: str = ZONE) -> Column:
    """Instant (TIMESTAMP) of a local time text; null when it does not parse strictly."""
    return F.try_to_timestamp(F.concat(text, F.lit(" " + zone)), F.lit(fmt + " VV"))


def local_text_to_epoch(text: Column, fmt: str, zone: str = ZONE) -> Column:
    """Epoch seconds of a local time text; null when it does not parse."""
    return F.unix_seconds(parse_local(text, fmt, zone))


def date_time_fields_to_epoch(date_field: Column, time_field: Column, zone: str = ZONE) -> Column:
    """Epoch seconds of a `yyyyMMdd` field plus an `HHmmss` field without leading zeros."""
    date_field, time_field = F.trim(date_field), F.trim(time_field)
    ok = date_field.rlike(r"^[0-9]{8}$") & time_field.rlike(r"^[0-9]{1,6}$")
    text = F.concat(date_field, F.lpad(time_field, 6, "0"))
    return F.when(ok, local_text_to_epoch(text, "yyyyMMddHHmmss", zone))


def epoch_to_local(epoch: Column, zone: str = ZONE) -> Column:
    """Local wall clock (timestamp_ntz) of epoch seconds."""
    utc = F.timestamp_add("SECOND", epoch, F.to_timestamp_ntz(F.lit(_EPOCH_NTZ)))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def instant_to_local(ts: Column, zone: str = ZONE) -> Column:
    """Local wall clock (timestamp_ntz) of an instant (TIMESTAMP)."""
    return epoch_to_local(F.unix_seconds(ts), zone)


def local_ntz_to_epoch(local: Column, zone: str = ZONE) -> Column:
    """Epoch seconds of a local wall-clock timestamp_ntz."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    return F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit(_EPOCH_NTZ)), utc)


def local_date_int(local: Column) -> Column:
    """`yyyyMMdd` as an int from a local timestamp_ntz."""
    return F.year(local) * 10000 + F.month(local) * 100 + F.dayofmonth(local)


def five_minute_slot(local: Column) -> Column:
    """The day's five-minute slot, 1 to 288, of a local timestamp_ntz."""
    return F.floor((F.hour(local) * 60 + F.minute(local)) / 5).cast("int") + 1


def with_local_parts(df, epoch_col: str = "loc_time", zone: str = ZONE, prefix: str = ""):
    """Adds int `year`, `month`, `day` of the local date of an epoch-second column."""
    local = epoch_to_local(F.col(epoch_col), zone)
    return (
        df.withColumn("_local", local)
        .withColumn(prefix + "year", F.year("_local"))
        .withColumn(prefix + "month", F.month("_local"))
        .withColumn(prefix + "day", F.dayofmonth("_local"))
        .drop("_local")
    )


def calendar_keys(df, epoch_col: str = "loc_time", zone: str = ZONE, h1: int = 7, h2: int = 9):
    """Date and time texts, parts, local day bounds, an `[h1, h2)` hour flag and the 5-minute slot."""
    local = epoch_to_local(F.col(epoch_col), zone)
    day_start_local = F.date_trunc("DAY", F.col("_local"))
    return (
        df.withColumn("_local", local)
        .withColumn("fdate", local_date_int(F.col("_local")))
        .withColumn("ftime", F.date_format("_local", "HHmmss"))
        .withColumn("year", F.year("_local"))
        .withColumn("month", F.month("_local"))
        .withColumn("day", F.dayofmonth("_local"))
        .withColumn("hour", F.hour("_local"))
        .withColumn("day_start", local_ntz_to_epoch(day_start_local.cast("timestamp_ntz"), zone))
        .withColumn(
            "day_end",
            local_ntz_to_epoch(F.timestamp_add("DAY", F.lit(1), day_start_local.cast("timestamp_ntz")), zone),
        )
        .withColumn("in_hours", (F.col("hour") >= h1) & (F.col("hour") < h2))
        .withColumn("slot", five_minute_slot(F.col("_local")))
        .drop("_local")
    )
