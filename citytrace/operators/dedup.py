"""One row per key.

Both helpers rank rows within their key by a `row_number` window and keep the
first. Spark plans `row_number() ... = 1` with a window group limit applied
before the shuffle as well as after it, so each task forwards only its best
row per key: re-sent copies of a line collapse map-side, and no group is ever
materialised as a list. Keys here are fine-grained (entity and second, or a
message coordinate), so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*columns)


def keep_least(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the least row, comparing non-key columns in the listed order (nulls
    first). With no keys the result is the distinct rows."""
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    if not keys or not rest:
        return df.select(*columns).distinct()
    return _first_per_key(df, keys, rest, columns)


def keep_first_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the row with the least `order` tuple (first seen on a stream); ties
    go to the least remaining columns."""
    rest = [c for c in columns if c not in keys and c not in order]
    return _first_per_key(df, keys, list(order) + rest, columns)
