"""Polled and event feeds: parking snapshots, road incidents, crowd saturation,
detector day polls, and publishing rows back out as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.config import ZONE
from citytrace.functions.jsonparse import parse_object, parsed_ok
from citytrace.functions.times import epoch_to_local, parse_local
from citytrace.operators.dedup import keep_least
from citytrace.operators.ordered import with_previous
from citytrace.sources.tables import messages

ORDER = ["ts", "partition", "offset"]


def parking_snapshot_load(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """One row per road section and poll of on-street parking snapshots."""
    msgs = messages(spark, data_dir, "parking_poll")
    obj = parse_object(
        F.col("value"), "pollTime STRING, sections ARRAY<STRUCT<sectionId: STRING, vacantBerths: STRING, loadIndex: STRING>>"
    )
    poll = parse_local(F.col("_o.pollTime"), "yyyy-MM-dd HH:mm:ss", zone)
    df = msgs.withColumn("_o", obj).filter(parsed_ok(F.col("_o")) & F.col("_o.sections").isNotNull())
    df = df.withColumn("poll_time", poll).filter(F.col("poll_time").isNotNull())
    df = df.select("poll_time", F.explode("_o.sections").alias("_s"))
    local = epoch_to_local(F.unix_seconds("poll_time"), zone)
    out = df.select(
        F.col("_s.sectionId").alias("section_id"),
        "poll_time",
        (F.year(local) * 10000 + F.month(local) * 100 + F.dayofmonth(local)).alias("poll_date"),
        F.hour(local).alias("poll_hour"),
        F.trim(F.col("_s.vacantBerths")).try_cast("int").alias("vacant_berths"),
        F.col("_s.loadIndex").try_cast("double").alias("load_index"),
    )
    cols = ["section_id", "poll_time", "poll_date", "poll_hour", "vacant_berths", "load_index"]
    return keep_least(out, ["section_id", "poll_time"], cols)


def _road_events(spark: SparkSession, data_dir: str) -> DataFrame:
    obj = parse_object(
        F.col("value"),
        "kind STRING, eventId STRING, district STRING, reportTime STRING, desc STRING, status STRING, "
        "statusTime STRING, officer STRING",
    )
    return messages(spark, data_dir, "road_event").withColumn("_o", obj).filter(parsed_ok(F.col("_o")))


def normalise_district(d):
    """A non-empty district name that does not end in 区 gains it; null or empty stays."""
    return F.when(d.isNull() | (d == "") | d.endswith("区"), d).otherwise(F.concat(d, F.lit("区")))


def road_incident_load(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Incident reports with district names normalised to end in 区."""
    df = _road_events(spark, data_dir).filter(F.col("_o.kind") == "report")
    return df.select(
        F.col("_o.eventId").alias("event_id"),
        parse_local(F.col("_o.reportTime"), "yyyy-MM-dd HH:mm:ss", zone).alias("report_time"),
        normalise_district(F.col("_o.district")).alias("district"),
        F.col("_o.desc").alias("description"),
    )


def road_incident_statuses(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Incident status messages (event id, status, time)."""
    df = _road_events(spark, data_dir).filter(F.col("_o.kind") == "status")
    return df.select(
        F.col("_o.eventId").alias("event_id"),
        F.col("_o.status").try_cast("int").alias("status"),
        parse_local(F.col("_o.statusTime"), "yyyy-MM-dd HH:mm:ss", zone).alias("status_time"),
    )


def road_incident_patrols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident patrol messages (event id, officer)."""
    df = _road_events(spark, data_dir).filter(F.col("_o.kind") == "patrol")
    return df.select(F.col("_o.eventId").alias("event_id"), F.col("_o.officer").alias("officer"))


def incidents_without_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incident report ids that have no status message."""
    ev = _road_events(spark, data_dir)
    reports = ev.filter(F.col("_o.kind") == "report").select(F.col("_o.eventId").alias("event_id"))
    statuses = ev.filter(F.col("_o.kind") == "status").select(F.col("_o.eventId").alias("event_id"))
    return reports.filter(F.col("event_id").isNotNull()).join(statuses, "event_id", "left_anti").distinct()


_CROWD_SCHEMA = "feed STRING, data ARRAY<STRUCT<TIMESTAMP: STRING, AREA_ID: STRING, SATURATION: STRING, PEOPLE: STRING>>"


def crowd_rows(msgs: DataFrame, zone: str = ZONE) -> DataFrame:
    df = msgs.withColumn("_o", parse_object(F.col("value"), _CROWD_SCHEMA)).filter(
        parsed_ok(F.col("_o")) & F.col("_o.data").isNotNull()
    )
    df = df.select(F.col("_o.feed").alias("feed"), F.explode("_o.data").alias("_d"))
    return df.select(
        "feed",
        F.col("_d.AREA_ID").alias("area_id"),
        parse_local(F.col("_d.TIMESTAMP"), "MMM d, yyyy h:mm:ss a", zone).alias("snap_time"),
        F.col("_d.SATURATION").try_cast("double").alias("saturation"),
        F.col("_d.PEOPLE").try_cast("int").alias("people"),
    )


def crowd_saturation_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area and element of crowd-saturation snapshots (repeats kept)."""
    return crowd_rows(messages(spark, data_dir, "crowd_saturation"))


def changed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowd snapshots kept only when their first element's time differs from the last one sent by the feed.

    Dropping a repeat never changes the last kept text (it equals it), so
    "differs from the last kept" is "differs from the previous message".
    """
    msgs = messages(spark, data_dir, "crowd_saturation")
    df = msgs.withColumn("_o", parse_object(F.col("value"), _CROWD_SCHEMA)).filter(
        parsed_ok(F.col("_o")) & (F.size("_o.data") > 0)
    )
    df = df.select(*ORDER, F.col("_o.feed").alias("feed"), F.get(F.col("_o.data"), 0)["TIMESTAMP"].alias("snap_text"))
    hour = F.floor(F.unix_seconds("ts") / 3600)
    df = with_previous(df, ["feed"], ORDER, "snap_text", hour)
    keep = F.col("prev").isNull() | ~F.col("snap_text").eqNullSafe(F.col("prev.v"))
    return df.filter(keep).select("feed", "partition", "offset", "snap_text")


def detector_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of a detector's day not emitted by its previous poll of that day.

    The window is one detector-day, bounded by the polls of one day.
    """
    msgs = messages(spark, data_dir, "geomag_poll")
    obj = parse_object(F.col("value"), "detectorId STRING, day STRING, items ARRAY<STRUCT<time: STRING, volume: STRING, speed: STRING>>")
    df = msgs.withColumn("_o", obj).filter(parsed_ok(F.col("_o")) & F.col("_o.items").isNotNull())
    df = df.select(
        *ORDER,
        F.col("_o.detectorId").alias("detector_id"),
        F.col("_o.day").try_cast("int").alias("day"),
        F.array_sort(F.col("_o.items"), lambda a, b: F.when(a["time"] < b["time"], -1).when(a["time"] > b["time"], 1).otherwise(0)).alias("_items"),
    )
    w = Window.partitionBy("detector_id", "day").orderBy(*ORDER)
    df = df.withColumn("_prev_n", F.coalesce(F.lag(F.size("_items")).over(w), F.lit(0)))
    df = df.select("detector_id", "day", "ts", "_prev_n", F.posexplode("_items").alias("pos", "_it"))
    return df.filter(F.col("pos") >= F.col("_prev_n")).select(
        "detector_id",
        "day",
        F.col("pos").cast("int").alias("pos"),
        F.col("_it.time").alias("item_time"),
        F.col("_it.volume").try_cast("int").alias("volume"),
        F.col("_it.speed").try_cast("double").alias("speed"),
        F.col("ts").alias("poll_ts"),
    )


def rows_as_messages(rows: DataFrame, fmt: str = "object", zone: str = ZONE) -> DataFrame:
    """Crowd rows as messages keyed by area: JSON object, one-element JSON array or comma text."""
    snap = F.date_format(epoch_to_local(F.unix_seconds("snap_time"), zone), "yyyy-MM-dd HH:mm:ss")
    obj = F.to_json(
        F.struct("feed", "area_id", snap.alias("snap_time"), "saturation", "people"), {"ignoreNullFields": "false"}
    )
    if fmt == "object":
        value = obj
    elif fmt == "array":
        value = F.concat(F.lit("["), obj, F.lit("]"))
    elif fmt == "text":
        parts = [F.col("feed"), F.col("area_id"), snap, F.col("saturation").cast("string"), F.col("people").cast("string")]
        value = F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts])
    else:
        raise ValueError(f"unknown message format {fmt!r}")
    return rows.select(F.col("area_id").alias("key"), value.alias("value"))


def publish_rows_as_messages(spark: SparkSession, data_dir: str, fmt: str = "object") -> DataFrame:
    """Crowd-saturation rows turned into messages for a topic or files."""
    return rows_as_messages(crowd_saturation_load(spark, data_dir), fmt)


# Reference SQL (DuckDB): distinct report ids without a status message.
INCIDENTS_WITHOUT_STATUS_SQL = r"""
WITH e AS (
  SELECT json_extract_string(value, '$.kind') AS kind, json_extract_string(value, '$.eventId') AS event_id
  FROM feed_messages
  WHERE topic = 'road_event' AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT DISTINCT event_id FROM e
WHERE kind = 'report' AND event_id IS NOT NULL
  AND event_id NOT IN (SELECT event_id FROM e WHERE kind = 'status' AND event_id IS NOT NULL)
"""


# Reference SQL: one row per road section and poll of parking snapshots.
PARKING_SNAPSHOTS_SQL = r"""
WITH m AS (
  SELECT json_extract_string(value, '$.pollTime') AS pt, json_extract(value, '$.sections') AS secs
  FROM feed_messages
  WHERE topic = 'parking_poll' AND json_valid(value) AND json_type(value) = 'OBJECT'
), t AS (
  SELECT pt, try_strptime(pt || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS poll_time, secs FROM m
  WHERE secs IS NOT NULL AND json_type(secs) = 'ARRAY'
), e AS (SELECT pt, poll_time, unnest(from_json(secs, '["JSON"]')) AS s FROM t WHERE poll_time IS NOT NULL),
r AS (
  SELECT json_extract_string(s, '$.sectionId') AS section_id, poll_time,
         CAST(replace(substr(pt, 1, 10), '-', '') AS INTEGER) AS poll_date, CAST(substr(pt, 12, 2) AS INTEGER) AS poll_hour,
         CASE WHEN regexp_full_match(trim(json_extract_string(s, '$.vacantBerths')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(s, '$.vacantBerths')) AS INTEGER) END AS vacant_berths,
         TRY_CAST(json_extract_string(s, '$.loadIndex') AS DOUBLE) AS load_index
  FROM e
), k AS (
  SELECT *, row_number() OVER (PARTITION BY section_id, poll_time
                               ORDER BY vacant_berths NULLS FIRST, load_index NULLS FIRST) AS rn FROM r
)
SELECT section_id, timezone('UTC', poll_time) AS poll_time, poll_date, poll_hour, vacant_berths, load_index FROM k WHERE rn = 1
"""

# Reference SQL: one row per area and element of crowd-saturation snapshots.
CROWD_SATURATION_SQL = r"""
WITH m AS (
  SELECT json_extract_string(value, '$.feed') AS feed, json_extract(value, '$.data') AS d
  FROM feed_messages
  WHERE topic = 'crowd_saturation' AND json_valid(value) AND json_type(value) = 'OBJECT'
), e AS (SELECT feed, unnest(from_json(d, '["JSON"]')) AS s FROM m WHERE d IS NOT NULL AND json_type(d) = 'ARRAY')
SELECT feed, json_extract_string(s, '$.AREA_ID') AS area_id,
       timezone('UTC', try_strptime(json_extract_string(s, '$.TIMESTAMP') || ' +0800', '%b %d, %Y %I:%M:%S %p %z')) AS snap_time,
       TRY_CAST(json_extract_string(s, '$.SATURATION') AS DOUBLE) AS saturation,
       CASE WHEN regexp_full_match(json_extract_string(s, '$.PEOPLE'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(s, '$.PEOPLE') AS INTEGER) END AS people
FROM e
"""

# Reference SQL: incident reports with district names ending in 区.
ROAD_INCIDENTS_SQL = r"""
WITH r AS (
  SELECT json_extract_string(value, '$.eventId') AS event_id,
         try_strptime(json_extract_string(value, '$.reportTime') || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS report_time,
         json_extract_string(value, '$.district') AS d, json_extract_string(value, '$.desc') AS description
  FROM feed_messages
  WHERE topic = 'road_event' AND json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.kind') = 'report'
)
SELECT event_id, timezone('UTC', report_time) AS report_time, CASE WHEN d IS NULL OR d = '' OR ends_with(d, '区') THEN d ELSE d || '区' END AS district, description
FROM r
"""

# Reference SQL: crowd snapshots whose first element's time differs from the feed's previous one.
CHANGED_SNAPSHOTS_SQL = r"""
WITH m AS (
  SELECT ts, partition, "offset", json_extract_string(value, '$.feed') AS feed, json_extract(value, '$.data') AS d
  FROM feed_messages WHERE topic = 'crowd_saturation' AND json_valid(value) AND json_type(value) = 'OBJECT'
), q AS (
  SELECT ts, partition, "offset", feed, json_extract_string(d, '$[0].TIMESTAMP') AS snap_text FROM m
  WHERE d IS NOT NULL AND json_type(d) = 'ARRAY' AND json_array_length(d) > 0
), l AS (
  SELECT *, row_number() OVER w AS rn, lag(snap_text) OVER w AS prev
  FROM q WINDOW w AS (PARTITION BY feed ORDER BY ts, partition, "offset")
)
SELECT feed, partition, "offset", snap_text FROM l WHERE rn = 1 OR snap_text IS DISTINCT FROM prev
"""

# Reference SQL: readings of a detector's day not emitted by its previous poll of that day.
DETECTOR_NEW_READINGS_SQL = r"""
WITH m AS (
  SELECT ts, partition, "offset", json_extract_string(value, '$.detectorId') AS detector_id,
         json_extract_string(value, '$.day') AS day_text, json_extract(value, '$.items') AS it
  FROM feed_messages WHERE topic = 'geomag_poll' AND json_valid(value) AND json_type(value) = 'OBJECT'
), q AS (
  SELECT *, CASE WHEN regexp_full_match(trim(day_text), '[+-]?[0-9]+') THEN TRY_CAST(trim(day_text) AS INTEGER) END AS day,
         list_sort(list_transform(from_json(it, '["JSON"]'), lambda x: struct_pack(
             t := json_extract_string(x, '$.time'), v := json_extract_string(x, '$.volume'), s := json_extract_string(x, '$.speed')))) AS items
  FROM m WHERE it IS NOT NULL AND json_type(it) = 'ARRAY'
), p AS (
  SELECT *, coalesce(lag(len(items)) OVER (PARTITION BY detector_id, day ORDER BY ts, partition, "offset"), 0) AS prev_n FROM q
), e AS (SELECT detector_id, day, ts, prev_n, unnest(items) AS x, generate_subscripts(items, 1) - 1 AS pos FROM p)
SELECT detector_id, day, CAST(pos AS INTEGER) AS pos, x.t AS item_time,
       CASE WHEN regexp_full_match(x.v, '[+-]?[0-9]+') THEN TRY_CAST(x.v AS INTEGER) END AS volume,
       TRY_CAST(x.s AS DOUBLE) AS speed, timezone('UTC', ts) AS poll_ts
FROM e WHERE pos >= prev_n
"""

# Reference SQL: crowd rows as JSON-object messages keyed by area.
PUBLISH_OBJECTS_SQL = f"""
WITH r AS ({CROWD_SATURATION_SQL})
SELECT area_id AS key,
       json_object('feed', feed, 'area_id', area_id,
                   'snap_time', strftime(snap_time + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S'),
                   'saturation', saturation, 'people', people) AS value
FROM r
"""
