"""Jobs over the landing layer itself: scans, reject reports, volumes, compaction, decoding."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.config import AS_OF, CITY_CODE, MAX_SPEED, local_epoch
from citytrace.functions.text import code_book, fence, field, fields
from citytrace.functions.times import date_time_fields_to_epoch
from citytrace.sources.charset import decode_lines
from citytrace.sources.tables import GPS_ROOT, feed_lines, gps_feed, gps_lines, landing_day, provider

# Minimum field count of each position feed's layout.
MIN_FIELDS_BY_FEED = {
    "taxi": 10,
    "taxi_legacy": 10,
    "bus": 10,
    "bus_daily": 13,
    "navigation": 8,
    "ridehail": 17,
    "truck": 16,
    "fleet": 16,
}


def line_outcome(trimmed, f, feed, as_of_epoch: int):
    """The first failing check of a position line (trimmed text and its fields), or `ok`."""
    f0, f1 = field(f, 0), field(f, 1)
    epoch = date_time_fields_to_epoch(f0, f1)
    speed = field(f, 6).try_cast("double")
    need = code_book(feed, MIN_FIELDS_BY_FEED)
    return (
        F.when((trimmed == "") | (trimmed == "\\N"), "blank")
        .when(~F.coalesce(f0.rlike("^[0-9]+$"), F.lit(False)), "header")
        .when(need.isNull() | (F.size(f) < need), "short")
        .when(epoch.isNull(), "bad_time")
        .when(epoch > F.lit(as_of_epoch), "future")
        .when(speed.isNull() | (speed >= MAX_SPEED), "bad_speed")
        .otherwise("ok")
    )


def landing_reject_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Landed position lines per feed and landing day, by outcome (ok or the rejection reason)."""
    lines = gps_lines(spark, data_dir)
    parsed = fence(
        lines.select(
            gps_feed(F.col("path")).alias("feed"),
            landing_day(F.col("path")).alias("landing_day"),
            F.trim("line").alias("_t"),
            fields(F.col("line"), trim=True, drop_trailing_empty=True).alias("_f"),
        )
    )
    out = parsed.select(
        "feed", "landing_day", line_outcome(F.col("_t"), F.col("_f"), F.col("feed"), local_epoch(as_of)).alias("outcome")
    )
    return out.groupBy("feed", "landing_day", "outcome").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def _period_filter(path, period: str):
    """Predicate: the path's landing folder lies in a year, month, day or hour period."""
    day = landing_day(path)
    if len(period) == 4:
        return F.year(day) == int(period)
    if len(period) == 7:
        y, m = period.split("-")
        return (F.year(day) == int(y)) & (F.month(day) == int(m))
    d = _dt.date.fromisoformat(period[:10])
    cond = day == F.lit(d)
    if len(period) > 10:
        hour = int(period[11:13])
        cond = cond & (F.regexp_extract(path, r"_([0-9]{2})\.[^/.]*$", 1) == f"{hour:02d}")
    return cond


def scan_landing(lines: DataFrame, roots: list[str] | None, period: str) -> DataFrame:
    """Lines under any of the roots (including subfolders) whose landing folder is in the period."""
    path = F.col("path")
    if roots:
        cond = F.lit(False)
        for r in roots:
            cond = cond | path.startswith(r.rstrip("/") + "/")
        lines = lines.filter(cond)
    return lines.filter(_period_filter(path, period)).select(
        gps_feed(path).alias("category"),
        provider(path).alias("provider"),
        landing_day(path).alias("landing_date"),
        "line",
    )


def landing_scan(spark: SparkSession, data_dir: str, roots: list[str] | None = None, period: str = "2024-04") -> DataFrame:
    """Lines of several landing roots for one period, with each line's category, provider and folder date."""
    return scan_landing(gps_lines(spark, data_dir), roots or [GPS_ROOT], period)


def landing_volume(
    spark: SparkSession, data_dir: str, first_day: str = "2024-03-25", last_day: str = "2024-04-10", city: int = CITY_CODE
) -> DataFrame:
    """Whole MiB landed per feed, provider and day; -1 where the day's folder has no lines."""
    lines = gps_lines(spark, data_dir).select(
        gps_feed(F.col("path")).alias("feed"),
        provider(F.col("path")).alias("provider"),
        landing_day(F.col("path")).alias("day"),
        (F.octet_length("line") + 1).alias("bytes"),
    )
    volumes = lines.groupBy("feed", "provider", "day").agg(F.sum("bytes").alias("bytes"))
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    grid = volumes.select("feed", "provider").distinct().withColumn("day", F.explode(days))
    out = grid.join(volumes, ["feed", "provider", "day"], "left")
    return out.select(
        "feed",
        "provider",
        F.lit(city).alias("city"),
        "day",
        F.coalesce(F.floor(F.col("bytes") / 1048576), F.lit(-1)).cast("bigint").alias("mib"),
    )


def compact_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Distinct (feed, landing_day, line), optionally only lines starting with `prefix`."""
    if prefix:
        lines = lines.filter(F.col("line").startswith(prefix))
    return lines.select(
        gps_feed(F.col("path")).alias("feed"), landing_day(F.col("path")).alias("landing_day"), "line"
    ).distinct()


def compact_landing_files(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """A landing day's position lines as distinct lines per feed and day, ready to rewrite as few files."""
    return compact_lines(gps_lines(spark, data_dir), prefix)


def charset_decode(spark: SparkSession, data_dir: str, charset: str | None = None) -> DataFrame:
    """Every landed raw line decoded as text, with the charset used (given, or UTF-8/GBK from the bytes)."""
    return decode_lines(feed_lines(spark, data_dir), charset).select("path", "text", "charset")


# Reference SQL (DuckDB): landed position lines per feed, landing day and outcome.
LANDING_OUTCOMES_SQL = r"""
WITH l AS (
  SELECT regexp_extract(path, '^/origin/vehicle/gps/([^/]+)/', 1) AS feed,
         CAST(strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS landing_day,
         trim(line) AS t,
         list_transform(string_split(regexp_replace(trim(line), '(\s*,\s*)+$', ''), ','), lambda x: trim(x)) AS f
  FROM gps_lines
), e AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '[0-9]{8}') AND regexp_full_match(f[2], '[0-9]{1,6}')
              THEN epoch(try_strptime(f[1] || lpad(f[2], 6, '0') || '+0800', '%Y%m%d%H%M%S%z')) END AS ev,
         CASE feed WHEN 'taxi' THEN 10 WHEN 'taxi_legacy' THEN 10 WHEN 'bus' THEN 10 WHEN 'bus_daily' THEN 13
                   WHEN 'navigation' THEN 8 WHEN 'ridehail' THEN 17 WHEN 'truck' THEN 16 WHEN 'fleet' THEN 16 END AS need
  FROM l
), o AS (
  SELECT feed, landing_day,
         CASE WHEN t = '' OR t = '\N' THEN 'blank'
              WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]+'), false) THEN 'header'
              WHEN need IS NULL OR len(f) < need THEN 'short'
              WHEN ev IS NULL THEN 'bad_time'
              WHEN ev > 1712505600 THEN 'future'
              WHEN TRY_CAST(f[7] AS DOUBLE) IS NULL OR TRY_CAST(f[7] AS DOUBLE) >= 900 THEN 'bad_speed'
              ELSE 'ok' END AS outcome
  FROM e
)
SELECT feed, landing_day, outcome, count(*) AS lines FROM o GROUP BY feed, landing_day, outcome
"""

# Reference SQL: whole MiB per feed, provider and day, -1 where the day's folder is missing.
LANDING_VOLUME_SQL = r"""
WITH l AS (
  SELECT regexp_extract(path, '^/origin/vehicle/gps/([^/]+)/', 1) AS feed,
         regexp_extract(path, '/[0-9]{6}/([^/]+)/[0-9]{4}/', 1) AS provider,
         CAST(strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS day,
         strlen(line) + 1 AS bytes
  FROM gps_lines
), v AS (SELECT feed, provider, day, sum(bytes) AS bytes FROM l GROUP BY feed, provider, day),
pairs AS (
  SELECT DISTINCT feed, provider,
         generate_series(DATE '2024-03-25', DATE '2024-04-10', INTERVAL 1 DAY) AS days
  FROM l
), grid AS (SELECT feed, provider, CAST(unnest(days) AS DATE) AS day FROM pairs)
SELECT g.feed, g.provider, 440300 AS city, g.day,
       coalesce(CAST(floor(v.bytes / 1048576) AS BIGINT), -1) AS mib
FROM grid g LEFT JOIN v ON g.feed = v.feed AND g.provider = v.provider AND g.day = v.day
"""

# Reference SQL: position lines landed in April 2024 with category, provider and folder date.
LANDING_SCAN_SQL = r"""
SELECT regexp_extract(path, '^/origin/vehicle/gps/([^/]+)/', 1) AS category,
       regexp_extract(path, '/[0-9]{6}/([^/]+)/[0-9]{4}/', 1) AS provider,
       CAST(strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS landing_date,
       line
FROM gps_lines
WHERE starts_with(path, '/origin/vehicle/gps/') AND regexp_extract(path, '/([0-9]{4}/[0-9]{2})/[0-9]{2}/[^/]*$', 1) = '2024/04'
"""

# Reference SQL: distinct position lines per feed and landing day.
COMPACT_LINES_SQL = r"""
SELECT DISTINCT regexp_extract(path, '^/origin/vehicle/gps/([^/]+)/', 1) AS feed,
       CAST(strptime(regexp_extract(path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS landing_day,
       line
FROM gps_lines
"""
