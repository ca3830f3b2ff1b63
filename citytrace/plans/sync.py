"""Table sync jobs over the road-speed source: rule-driven copies, incremental
syncs by a two-column cursor, cursor reconciliation and retention."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.config import local_epoch
from citytrace.operators.mapping import Rule, apply_mapping
from citytrace.session import checkpoint_dir
from citytrace.sinks.versions import VersionedTable
from citytrace.sources.tables import load

CURSOR = ("fdate", "period")

# Rules of the full copy: same-named columns, a constant source tag, an unmapped remark.
COPY_RULES = [
    Rule("road_id", "road_id", type="bigint"),
    Rule("fdate", "fdate", type="int"),
    Rule("period", "period", type="int"),
    Rule("speed", "speed", type="double"),
    Rule("travel_time", "travel_time", type="double"),
    Rule("data_source", constant="road_speeds"),
    Rule("remark"),
]


def rule_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rule-driven copy of the road-speed table; duplicate mapped rows collapse."""
    return apply_mapping(load(spark, data_dir, "road_speeds"), COPY_RULES)


def _map_sync(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("road_id").cast("bigint"),
        F.col("fdate").cast("int"),
        F.col("period").cast("int"),
        F.coalesce(F.col("speed"), F.lit(-99.0)).alias("speed"),
        F.col("travel_time"),
        F.col("sample_count"),
        F.lit("road_speeds").alias("source"),
        F.col("create_time"),
    )


def sync_round(source: DataFrame, cursor: tuple[int, int] | None, now: _dt.datetime | str) -> DataFrame:
    """One sync round: rows past the cursor, mapped and stamped with the round time.

    The cursor predicate is a plain filter on the source columns, so it is
    pushed into the scan (Parquet row groups or a JDBC WHERE clause).
    """
    df = source
    if cursor is not None:
        a0, b0 = cursor
        df = df.filter((F.col("fdate") > a0) | ((F.col("fdate") == a0) & (F.col("period") > b0)))
    return _map_sync(df.withColumn("create_time", F.to_timestamp(F.lit(str(now))))).distinct()


def high_water_mark(df: DataFrame, cols=CURSOR) -> DataFrame:
    """One row: the greatest (a, b) of the table compared as a tuple (nulls for an empty table)."""
    return df.agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_m")).select(*[F.col(f"_m.{c}").alias(c) for c in cols])


def replay_syncs(source: DataFrame, period_s: int = 300) -> DataFrame:
    """The target after syncing every `period_s` seconds from the first to the last update.

    Equivalent to running the rounds one after another, computed in one pass:
    a row is held from round a = ceil(update_time / period); the cursor after a
    round is the greatest (fdate, period) of all rows held so far (a held row
    that was not copied is never above the cursor). So a row is copied exactly
    in its first round, when its tuple exceeds the greatest tuple of rows held
    in earlier rounds. Only per-round maxima go through the (small, ordered)
    window; rows are joined back to their round.
    """
    us = period_s * 1_000_000
    rows = source.withColumn("_round", F.ceil(F.unix_micros("update_time") / us).cast("bigint")).withColumn(
        "_key", F.struct(*[F.col(c) for c in CURSOR])
    )
    per_round = rows.groupBy("_round").agg(F.max("_key").alias("_round_max"))
    w = Window.orderBy("_round").rowsBetween(Window.unboundedPreceding, -1)
    per_round = per_round.withColumn("_before", F.max("_round_max").over(w)).select("_round", "_before")
    copied = rows.join(per_round, "_round").filter(F.col("_before").isNull() | (F.col("_key") > F.col("_before")))
    copied = copied.withColumn("create_time", F.timestamp_micros(F.col("_round") * us))
    return _map_sync(copied).distinct()


def incremental_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road-speed target after repeated five-minute syncs by the (fdate, period) cursor."""
    return replay_syncs(load(spark, data_dir, "road_speeds"))


def reconcile_cursor(target: DataFrame, table: str, saved: tuple[int, int] | None) -> DataFrame:
    """Saved cursor vs the target's real high-water mark; the mark wins when they differ."""
    mark = high_water_mark(target)
    sf, sp = saved if saved is not None else (None, None)
    saved_key = F.struct(F.lit(sf).cast("int").alias("a"), F.lit(sp).cast("int").alias("b"))
    mark_key = F.struct(F.col("fdate").alias("a"), F.col("period").alias("b"))
    drift = ~saved_key.eqNullSafe(mark_key)
    return mark.select(
        F.lit(table).alias("table"),
        F.lit(sf).cast("int").alias("saved_fdate"),
        F.lit(sp).cast("int").alias("saved_period"),
        F.col("fdate").alias("mark_fdate"),
        F.col("period").alias("mark_period"),
        drift.alias("drift"),
        F.when(drift, F.col("fdate")).otherwise(F.lit(sf).cast("int")).alias("fixed_fdate"),
        F.when(drift, F.col("period")).otherwise(F.lit(sp).cast("int")).alias("fixed_period"),
    )


def save_cursor(spark: SparkSession, cursor_path: str, table: str, cursor: tuple[int | None, int | None], now: str | None = None) -> None:
    """Replaces the table's row in the cursor table, in one step."""
    row = spark.createDataFrame([(table, *cursor, now)], "table string, fdate int, period int, saved_at string")
    VersionedTable(spark, cursor_path, ["table"]).replace(row)


def read_cursor(spark: SparkSession, cursor_path: str, table: str) -> tuple[int, int] | None:
    """The saved cursor of a table, if there is one."""
    cursors = VersionedTable(spark, cursor_path, ["table"])
    row = cursors.read().where(F.col("table") == table).first() if cursors.exists() else None
    return (row.fdate, row.period) if row and row.fdate is not None else None


def correct_cursor(target: DataFrame, cursor_path: str, table: str) -> DataFrame:
    """Compares the saved cursor with the target and saves the high-water mark where they differ.

    Returns the comparison (see `reconcile_cursor`).
    """
    spark = target.sparkSession
    found = reconcile_cursor(target, table, read_cursor(spark, cursor_path, table))
    row = found.first()
    if row.drift:
        save_cursor(spark, cursor_path, table, (row.fixed_fdate, row.fixed_period))
    return spark.createDataFrame([row], found.schema)


def sync_cursor_reconcile(
    spark: SparkSession,
    data_dir: str,
    saved: tuple[int, int] = (20240330, 288),
    target_before: str = "2024-04-01 00:00:00",
    cursor_path: str | None = None,
) -> DataFrame:
    """Drift between a saved sync cursor and the target's high-water mark; the corrected cursor is saved.

    Without `cursor_path`, the cursor table is a new folder beside the checkpoints.
    """
    cursor_path = cursor_path or f"{checkpoint_dir(spark)}/cursors-{uuid.uuid4().hex}"
    save_cursor(spark, cursor_path, "road_speeds", saved)
    target = load(spark, data_dir, "road_speeds").filter(F.unix_seconds("update_time") < local_epoch(target_before))
    return correct_cursor(target, cursor_path, "road_speeds")


def expire_rows(df: DataFrame, date_col: str, as_of: str, keep_days: int) -> DataFrame:
    """Rows dated (int yyyyMMdd) on or after `as_of - keep_days`; everything older goes."""
    cutoff = _dt.date.fromisoformat(as_of) - _dt.timedelta(days=keep_days)
    return df.filter(F.col(date_col) >= int(cutoff.strftime("%Y%m%d")))


def expire_old_rows(spark: SparkSession, data_dir: str, as_of: str = "2024-04-08", keep_days: int = 7) -> DataFrame:
    """Seven-day retention of the road-speed table."""
    return expire_rows(load(spark, data_dir, "road_speeds"), "fdate", as_of, keep_days)


# Reference SQL (DuckDB): seven-day retention as of 2024-04-08.
EXPIRED_ROWS_SQL = (
    "SELECT id, road_id, fdate, period, speed, travel_time, sample_count, timezone('UTC', update_time) AS update_time "
    "FROM road_speeds WHERE fdate >= 20240401"
)

# Reference SQL: the full rule-driven copy.
RULE_COPY_SQL = r"""
SELECT DISTINCT coalesce(road_id, -99) AS road_id, coalesce(fdate, -99) AS fdate, coalesce(period, -99) AS period,
       coalesce(speed, -99) AS speed, coalesce(travel_time, -99) AS travel_time,
       'road_speeds' AS data_source, CAST(NULL AS VARCHAR) AS remark
FROM road_speeds
"""

# Reference SQL: saved cursor (20240330, 288) against the high-water mark of the rows
# updated before 2024-04-01 00:00 +08:00.
CURSOR_RECONCILE_SQL = r"""
WITH t AS (SELECT fdate, period FROM road_speeds WHERE epoch(update_time) < 1711900800),
m AS (SELECT fdate, period FROM t ORDER BY fdate DESC, period DESC LIMIT 1),
one AS (SELECT 1 AS k),
j AS (SELECT m.fdate AS mark_fdate, m.period AS mark_period FROM one LEFT JOIN m ON true),
d AS (SELECT *, NOT (mark_fdate IS NOT DISTINCT FROM 20240330 AND mark_period IS NOT DISTINCT FROM 288) AS drift FROM j)
SELECT 'road_speeds' AS "table", 20240330 AS saved_fdate, 288 AS saved_period, mark_fdate, mark_period, drift,
       CASE WHEN drift THEN mark_fdate ELSE 20240330 END AS fixed_fdate,
       CASE WHEN drift THEN mark_period ELSE 288 END AS fixed_period
FROM d
"""

# Reference SQL: the target after five-minute syncs; (fdate, period) is encoded as
# CAST(fdate AS BIGINT) * 1000 + period, which orders like the tuple since period < 1000.
INCREMENTAL_SYNC_SQL = r"""
WITH r AS (SELECT *, CAST(ceil(epoch_us(update_time) / 300000000.0) AS BIGINT) AS rnd FROM road_speeds),
per AS (SELECT rnd, max(CAST(fdate AS BIGINT) * 1000 + period) AS mx FROM r GROUP BY rnd),
cum AS (SELECT rnd, max(mx) OVER (ORDER BY rnd ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM per)
SELECT DISTINCT road_id, fdate, period, coalesce(speed, -99) AS speed, travel_time, sample_count,
       'road_speeds' AS source, make_timestamp(rnd * 300 * 1000000) AS create_time
FROM r JOIN cum USING (rnd)
WHERE before IS NULL OR CAST(fdate AS BIGINT) * 1000 + period > before
"""


def sync_step(
    spark: SparkSession, source: DataFrame, target_path: str, cursor_path: str, now: str, table: str = "road_speeds"
) -> int:
    """One incremental sync: copy source rows past the cursor into the target, then persist the cursor.

    The cursor is the greater of the saved cursor and the target's own high-water
    mark, so after a crash between the append and the cursor write the next step
    trusts the target and copies nothing twice. A step with no new rows adds
    nothing. Returns the number of rows appended.
    """
    saved = read_cursor(spark, cursor_path, table)
    try:
        m = high_water_mark(spark.read.parquet(target_path)).collect()[0]
        mark = (m.fdate, m.period) if m.fdate is not None else None
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        mark = None
    cursor = max([c for c in (saved, mark) if c is not None], default=None)
    rows = sync_round(source, cursor, now).cache()
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(target_path)
        m = high_water_mark(rows).collect()[0]
        cursor = (m.fdate, m.period)
    rows.unpersist()
    if cursor is not None:
        save_cursor(spark, cursor_path, table, cursor, now)
    return n
