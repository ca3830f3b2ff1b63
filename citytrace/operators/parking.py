"""Parking catalog: each road section with its district, berth list and tariff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parking_catalog(areas: DataFrame, sections: DataFrame, berths: DataFrame) -> DataFrame:
    """One row per section: its area and district, its berth codes in the register's order
    (ascending `berth_id`), and the tariff of the first berth that has one.

    Berths name their section; sections that share a name share the berths. Repeated
    rows count once. A section without berths has an empty list and no tariff.
    """
    areas = areas.groupBy("area_id").agg(F.min("area_name").alias("area_name"), F.min("canton_name").alias("district_name"))
    tariff = F.struct("strategy_name", "work_pricing", "no_work_pricing", "tariff_items")
    priced = F.when(F.col("strategy_name").isNotNull(), F.col("berth_id"))
    held = (
        berths.filter(F.col("section_name").isNotNull())
        .dropDuplicates(["berth_id"])
        .groupBy("section_name")
        .agg(
            F.array_sort(F.collect_list(F.struct("berth_id", "berth_code"))).alias("_berths"),
            F.min_by(tariff, priced).alias("tariff"),
        )
    )
    out = sections.dropDuplicates(["section_id"]).join(areas, "area_id", "left").join(held, "section_name", "left")
    codes = F.coalesce(F.col("_berths.berth_code"), F.array().cast("array<string>"))
    return out.select("section_id", "section_name", "area_name", "district_name", codes.alias("berths"), "tariff")
