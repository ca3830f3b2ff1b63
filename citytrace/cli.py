"""Command-line runner: computes one job and writes its table.

    python -m citytrace.cli positions.taxi_gps_std /data/landing /data/std/taxi \
        --partition-by city,year,month,day

The job is named as `<plans module>.<function>`; it is called with the
session and the landed-data folder and its result is written as Parquet (or
JSON lines) with the given partition columns. Partitions present in the result
are replaced, so a rerun of the same job and input changes nothing.
"""

from __future__ import annotations

import argparse
import importlib

from citytrace.session import configure
from citytrace.sinks.writers import replace_partitions


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="citytrace")
    ap.add_argument("job", help="plans module and function, e.g. positions.taxi_gps_std")
    ap.add_argument("data_dir", help="folder holding the landed tables")
    ap.add_argument("out", help="output folder")
    ap.add_argument("--partition-by", default="", help="comma-separated partition columns")
    ap.add_argument("--format", default="parquet", choices=["parquet", "json"])
    args = ap.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = configure(SparkSession.builder.appName(f"citytrace {args.job}").getOrCreate())
    module, func = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"citytrace.plans.{module}"), func)
    df = job(spark, args.data_dir)
    parts = [p for p in args.partition_by.split(",") if p]
    if args.format == "parquet" and parts:
        replace_partitions(df, args.out, parts)
    else:
        w = df.write.mode("overwrite")
        if parts:
            w = w.partitionBy(*parts)
        (w.parquet if args.format == "parquet" else w.json)(args.out)


if __name__ == "__main__":
    main()
