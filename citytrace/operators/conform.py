"""Conforming typed columns: blank defaults by type, padding, trimming, scale and code books."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytrace.functions.text import code_book, pad_left_keep

# Default of a blank value by type: -99 for ints and text, 0 for doubles and longs.
BLANK_DEFAULTS = {"string": "-99", "int": -99, "bigint": 0, "double": 0.0}


@dataclass(frozen=True)
class Conform:
    type: str = "string"  # string, int, bigint, double or decimal(p,s)
    pad: int | None = None  # left-pad text with zeros to this width, never truncating
    book: dict | None = None  # label -> code; unknown labels become -99
    default: object | None = None  # overrides the type's blank default


def conform_columns(df: DataFrame, spec: dict[str, Conform]) -> DataFrame:
    """Applies each column's rule; columns not in `spec` are left as they are."""
    out = df
    for name, c in spec.items():
        v = F.trim(F.col(name).cast("string"))
        blank = v.isNull() | (v == "")
        if c.book is not None:
            val = code_book(v, c.book, -99)
            default = c.default if c.default is not None else -99
        else:
            if c.pad:
                v = pad_left_keep(v, c.pad)
            val = v if c.type == "string" else v.try_cast(c.type)
            default = c.default if c.default is not None else BLANK_DEFAULTS.get(c.type, 0)
        out = out.withColumn(name, F.when(blank, F.lit(default)).otherwise(val).cast(c.type if c.book is None else "int"))
    return out
