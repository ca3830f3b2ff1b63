"""JSON message parsing.

Leaves are read as strings and typed afterwards with `try_cast`, because a
single field of an unexpected type makes `from_json` reject the whole record.
A `_corrupt_record` column tells parsed messages (null) from truncated or
non-object ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def parse_object(value: Column, schema: str) -> Column:
    """Struct parsed from a JSON object text; leaves should be declared STRING."""
    return F.from_json(value, f"{schema}, {CORRUPT} STRING", {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def parse_array(value: Column, element_schema: str) -> Column:
    """Array of structs parsed from a JSON array text (null when it does not parse)."""
    return F.from_json(value, f"array<struct<{element_schema}>>")


def parsed_ok(obj: Column) -> Column:
    """True when the object parsed: not null and no corrupt text."""
    return obj.isNotNull() & obj[CORRUPT].isNull()


def text_or_default(c: Column, default: str = "-99") -> Column:
    """Blank or null text -> default."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default)).otherwise(c)


def int_or_default(c: Column, default: int = -99) -> Column:
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default)).otherwise(F.trim(c).try_cast("int"))


def long_or_default(c: Column, default: int = -99) -> Column:
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default).cast("bigint")).otherwise(F.trim(c).try_cast("bigint"))


def double_or_default(c: Column, default: float = 0.0) -> Column:
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(default)).otherwise(F.trim(c).try_cast("double"))
