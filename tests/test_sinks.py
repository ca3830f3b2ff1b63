"""Writers: partitioned appends, exact partition replacement, staged upserts, retention."""

from __future__ import annotations

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from citytrace.plans.loads import daily_reload, standard_load
from citytrace.plans.positions import FLEET_DAILY, TAXI, taxi_gps_std
from citytrace.sinks.writers import append_partitioned, compact, drop_expired_partitions, replace_partitions


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_partitions_rerun_changes_nothing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "t")
    a = spark.createDataFrame([(1, 20240101, "x"), (2, 20240102, "y")], "k int, d int, v string")
    replace_partitions(a, out, ["d"])
    b = spark.createDataFrame([(3, 20240102, "z")], "k int, d int, v string")
    replace_partitions(b, out, ["d"])
    replace_partitions(b, out, ["d"])
    got = _rows(spark.read.parquet(out).select("k", "d", "v"))
    assert got == [(1, 20240101, "x"), (3, 20240102, "z")]


def test_compacting_a_day_keeps_the_others(spark, scratch_dir):
    for name, options in (("text", {"fmt": "text", "value": "v"}), ("parquet", {})):
        out = os.path.join(scratch_dir, name)
        for day in (20240101, 20240102, 20240102):
            compact(spark.createDataFrame([("x", day), ("x", day)], "v string, d int"), out, ["d"], **options)
        assert spark.read.format(name).load(out).groupBy("d").count().orderBy("d").collect() == [(20240101, 1), (20240102, 1)]


def test_bucketed_append_to_catalog_table(spark, scratch_dir):
    df = spark.createDataFrame([("a", 2, 20240101), ("a", 1, 20240101), ("b", 1, 20240102)], "vehicle_id string, loc_time bigint, day int")
    append_partitioned(df, os.path.join(scratch_dir, "b"), ["day"], ["loc_time"], bucket_by="vehicle_id", buckets=4, table="bucketed_pings")
    assert spark.table("bucketed_pings").count() == 3
    spark.sql("DROP TABLE bucketed_pings")


def test_drop_expired_partitions_drops_everything_older(spark, scratch_dir):
    df = spark.createDataFrame([(i, d) for i, d in enumerate([20240329, 20240331, 20240401, 20240405])], "id int, fdate int")
    df.write.partitionBy("fdate").option("path", os.path.join(scratch_dir, "r")).saveAsTable("speeds_retained")
    dropped = drop_expired_partitions(spark, "speeds_retained", "fdate", 20240401)
    assert sorted(dropped) == ["fdate=20240329", "fdate=20240331"]
    assert sorted(r.fdate for r in spark.table("speeds_retained").collect()) == [20240401, 20240405]
    drop_expired_partitions(spark, "speeds_retained", "fdate", 20240401)
    assert spark.table("speeds_retained").count() == 2
    spark.sql("DROP TABLE speeds_retained")


def test_standard_load_and_daily_reload(spark, small_dir, scratch_dir):
    standard_load(spark, small_dir, TAXI, scratch_dir)
    std = spark.read.parquet(os.path.join(scratch_dir, "taxi"))
    assert std.count() == taxi_gps_std(spark, small_dir).count()
    rej = spark.read.parquet(os.path.join(scratch_dir, "taxi_rejects"))
    assert rej.filter(F.col("reason").isNull()).count() == 0
    from citytrace.plans.positions import fleet_gps_daily_reload

    busiest = fleet_gps_daily_reload(spark, small_dir).groupBy("year", "month", "day").count().orderBy(F.desc("count")).first()
    day = f"{busiest.year:04d}-{busiest.month:02d}-{busiest.day:02d}"
    daily_reload(spark, small_dir, FLEET_DAILY, day, scratch_dir)
    first = _rows(spark.read.parquet(os.path.join(scratch_dir, "fleet_daily")))
    assert len(first) == busiest["count"]
    daily_reload(spark, small_dir, FLEET_DAILY, day, scratch_dir)
    assert _rows(spark.read.parquet(os.path.join(scratch_dir, "fleet_daily"))) == first
