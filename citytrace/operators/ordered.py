"""Order-dependent operators that stay distributed for large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str = "prev",
) -> DataFrame:
    """Adds `out` = struct(v) of the previous row's `value` within `part` in `order`
    (null for a group's first row).

    A plain `lag` over `partitionBy(part)` would put a whole group in one task.
    Here rows are windowed per (part, bucket) and only the last value of each
    bucket crosses to the next bucket, through a window over bucket summaries
    whose size is bounded by the number of buckets, not rows. `bucket` must be
    non-decreasing in `order` (e.g. the hour of an arrival time).
    """
    keys = list(part) + ["_bk"]
    d = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w)).withColumn("_pv", F.lag(F.struct(F.col(value).alias("v"))).over(w))
    summary = d.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    wb = Window.partitionBy(*part).orderBy("_bk")
    summary = summary.withColumn("_pb", F.lag("_last").over(wb)).select(*keys, "_pb")
    d = d.join(summary, keys, "left")
    return d.withColumn(out, F.when(F.col("_rn") == 1, F.col("_pb")).otherwise(F.col("_pv"))).drop("_bk", "_rn", "_pv", "_pb")
