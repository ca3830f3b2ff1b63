"""Many-to-one lookups against dimension tables.

Dimensions are first made unique on their key (least non-null value wins), so
a lookup can never multiply fact rows. Whether the dimension is broadcast is
left to the planner: with adaptive execution Spark broadcasts a side whose
measured size is under `spark.sql.autoBroadcastJoinThreshold` and falls back
to a shuffle join above it, so a dimension that grows is still joined safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytrace.config import GRID_VERSION_BY_CARRIER


def unique_dim(dim: DataFrame, key: str, value: str, key_as: str, value_as: str) -> DataFrame:
    """One row per key carrying the least non-null value."""
    return (
        dim.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key_as))
        .agg(F.min(F.col(value)).alias(value_as))
    )


def lookup(df: DataFrame, dim: DataFrame, on: Column | str, key: str, value: str, out: str, default=None) -> DataFrame:
    """Left lookup of `dim[value]` by `dim[key] == on`, with a default for misses."""
    k = f"_lk_{out}"
    small = unique_dim(dim, key, value, k, f"_lv_{out}")
    on_col = F.col(on) if isinstance(on, str) else on
    joined = df.join(small, on_col == F.col(k), "left").drop(k)
    val = F.col(f"_lv_{out}")
    if default is not None:
        val = F.coalesce(val, F.lit(default))
    return joined.withColumn(out, val).drop(f"_lv_{out}")


def grid_city_codes(grid_dim: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Grid -> city adcode per carrier: (source, grid_fid, city_code int).

    The grid's city name in its carrier's grid version is matched exactly to
    the city dimension's name; several adcodes give the least. Grids that miss
    either step are absent, so lookups fall back to -99.
    """
    versions = grid_dim.sparkSession.createDataFrame(
        [(c, v) for c, v in GRID_VERSION_BY_CARRIER.items()], "source string, create_time int"
    )
    cities = (
        city_dim.filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(F.min((F.col("adcode")).try_cast("int")).alias("city_code"))
        .filter(F.col("city_code").isNotNull())
    )
    grids = grid_dim.select("grid_fid", "city_name", "create_time").join(F.broadcast(versions), "create_time")
    return (
        grids.join(cities, "city_name")
        .groupBy("source", "grid_fid")
        .agg(F.min("city_code").alias("city_code"))
    )


def resolve_grid_city(df: DataFrame, codes: DataFrame, grid_col: str, out: str) -> DataFrame:
    """Adds `out` = adcode of `grid_col` for the row's carrier (`source`), -99 on any miss."""
    c = codes.select(
        F.col("source").alias(f"_s_{out}"), F.col("grid_fid").alias(f"_g_{out}"), F.col("city_code").alias(f"_c_{out}")
    )
    joined = df.join(
        c, (F.col("source") == F.col(f"_s_{out}")) & (F.col(grid_col) == F.col(f"_g_{out}")), "left"
    )
    return joined.withColumn(out, F.coalesce(F.col(f"_c_{out}"), F.lit(-99))).drop(
        f"_s_{out}", f"_g_{out}", f"_c_{out}"
    )
