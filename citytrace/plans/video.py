"""Video-analytics events: nested messages (headers, pedestrians, vehicles),
the twelve flat message types and routing of raw messages by type.

Flat types are declared as data (`FLAT_TYPES`): the type number and name, and
the columns with their kinds. One function turns any of them into its table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.config import CITY_CODE, FLAT_VIDEO_TYPE_NAMES, NESTED_VIDEO_DESTINATIONS, ZONE
from citytrace.functions.jsonparse import (
    double_or_default,
    int_or_default,
    long_or_default,
    parse_object,
    parsed_ok,
    text_or_default,
)
from citytrace.functions.times import epoch_to_local, instant_to_local, local_text_to_epoch
from citytrace.sources.tables import messages

_HEADER = ["event_refid", "event_cate", "event_type", "server_id", "camera_id", "source_id", "version"]


def _date_parts(local: Column) -> list[Column]:
    return [F.year(local).alias("year"), F.month(local).alias("month"), F.dayofmonth(local).alias("day")]


def _nested(spark: SparkSession, data_dir: str, extra: str = "") -> DataFrame:
    schema = ", ".join(f"{c} STRING" for c in _HEADER + ["event_date"]) + extra
    df = messages(spark, data_dir, "video_ai_nested")
    return df.withColumn("_o", parse_object(F.col("value"), schema)).filter(parsed_ok(F.col("_o")))


def _local_of_text(c: Column, zone: str = ZONE) -> Column:
    return epoch_to_local(local_text_to_epoch(c, "yyyy-MM-dd HH:mm:ss", zone), zone)


def video_nested_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header row per nested video message, dated by its event_date."""
    df = _nested(spark, data_dir)
    local = _local_of_text(F.col("_o.event_date"))
    df = df.withColumn("_l", local).filter(F.col("_l").isNotNull())
    cols = [F.col(f"_o.{c}").alias(c) for c in _HEADER]
    cols[2] = F.col("_o.event_type").try_cast("int").alias("event_type")
    return df.select(*cols, *_date_parts(F.col("_l")))


_PED_FIELDS = ["speed", "start_date", "sex", "age_stage", "upbody_color", "cap", "violation_code"]


def video_nested_pedestrians(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pedestrian of each group in nested video messages."""
    ped = ", ".join(f"{c}: STRING" for c in _PED_FIELDS) + ", rect: STRUCT<top: STRING, left: STRING, bottom: STRING, right: STRING>"
    extra = (
        ", traffic_pedestrians ARRAY<STRUCT<bayonet_direction: STRING, drive_direction: STRING, "
        f"pedestrians: ARRAY<STRUCT<{ped}>>>>"
    )
    df = _nested(spark, data_dir, extra)
    df = df.select(F.col("_o.event_refid").alias("event_refid"), F.explode("_o.traffic_pedestrians").alias("_g"))
    df = df.select("event_refid", "_g", F.explode("_g.pedestrians").alias("_p"))
    p = F.col("_p")
    local = _local_of_text(p["start_date"])
    return df.select(
        "event_refid",
        F.col("_g.bayonet_direction").try_cast("int").alias("bayonet_direction"),
        F.col("_g.drive_direction").try_cast("int").alias("drive_direction"),
        p["speed"].try_cast("double").alias("speed"),
        p["sex"].alias("sex"),
        p["age_stage"].alias("age_stage"),
        p["upbody_color"].alias("upbody_color"),
        p["cap"].alias("cap"),
        p["violation_code"].alias("violation_code"),
        p["rect"]["top"].try_cast("int").alias("rect_top"),
        p["rect"]["left"].try_cast("int").alias("rect_left"),
        p["rect"]["bottom"].try_cast("int").alias("rect_bottom"),
        p["rect"]["right"].try_cast("int").alias("rect_right"),
        *_date_parts(local),
    )


_VEH_FIELDS = [
    "lane", "velocity", "license_plate", "license_plate_type", "vehicle_color", "vehicle_type",
    "bayonet_direction", "drive_direction", "violation_code", "violation_score",
]


def video_nested_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle observation in nested video messages."""
    extra = ", traffic_vehicles ARRAY<STRUCT<" + ", ".join(f"{c}: STRING" for c in _VEH_FIELDS) + ">>"
    df = _nested(spark, data_dir, extra)
    local = _local_of_text(F.col("_o.event_date"))
    df = df.select(F.col("_o.event_refid").alias("event_refid"), local.alias("_l"), F.explode("_o.traffic_vehicles").alias("_v"))
    v = F.col("_v")
    return df.select(
        "event_refid",
        v["lane"].try_cast("int").alias("lane"),
        v["velocity"].try_cast("double").alias("velocity"),
        v["license_plate"].alias("license_plate"),
        v["license_plate_type"].alias("license_plate_type"),
        v["vehicle_color"].alias("vehicle_color"),
        v["vehicle_type"].alias("vehicle_type"),
        v["bayonet_direction"].try_cast("int").alias("bayonet_direction"),
        v["drive_direction"].try_cast("int").alias("drive_direction"),
        v["violation_code"].alias("violation_code"),
        v["violation_score"].try_cast("double").alias("violation_score"),
        *_date_parts(F.col("_l")),
    )


# ---------------------------------------------------------------- flat messages

_SPAN = [("event_fid", "s"), ("start_time", "l"), ("end_time", "l"), ("sample_dura", "i")]
_COUNTS = [("in_num", "i"), ("out_num", "i"), ("wait_num", "i")]
_FLOW = _SPAN + _COUNTS + [
    ("bayonet_direction", "i"), ("flow_direction", "i"), ("area_num", "i"), ("speed", "d"), ("speed_unit", "s"),
]

# Flat type number -> (table name, columns as (name, kind)); kinds: s text, i int, l bigint, d double.
FLAT_TYPES: dict[int, tuple[str, list[tuple[str, str]]]] = {
    2: ("video_rider_flow", _FLOW),
    3: ("video_pedestrian_flow", _FLOW),
    4: ("video_bicycle_count", _SPAN + [("company", "s"), ("area_num", "i"), ("density", "d")]),
    5: (
        "video_vehicle_flow",
        _FLOW + [("queue_num", "i"), ("lane", "i"), ("delta_time", "i"), ("occupancy", "d"), ("vehicle_type", "s")],
    ),
    6: ("video_bus_stop_flow", _SPAN + _COUNTS + [("area_num", "i"), ("density", "d"), ("speed", "d"), ("speed_unit", "s")]),
    7: ("video_bus_boardings", _SPAN + [("vehicle_id", "s"), ("up_num", "i"), ("down_num", "i")]),
    8: ("video_metro_flow", _SPAN + _COUNTS + [("density", "d"), ("speed", "d"), ("speed_unit", "s")]),
    9: (
        "video_accidents",
        [
            ("event_fid", "s"), ("accident_type", "i"), ("accident_id", "s"), ("score", "d"), ("start_time", "l"),
            ("end_time", "l"), ("direction", "i"), ("lanes", "s"),
        ],
    ),
    10: (
        "video_accident_lanes",
        [
            ("accident_id", "s"), ("lane", "i"), ("vehicle_num", "i"), ("speed", "d"), ("queue_length", "d"),
            ("visual_range", "d"), ("start_time", "l"), ("end_time", "l"),
        ],
    ),
    11: (
        "video_pedestrian_features",
        [("event_fid", "s"), ("start_time", "l"), ("end_time", "l"), ("lane", "i"), ("velocity", "d"), ("sex", "s")],
    ),
    12: (
        "video_vehicle_features",
        [
            ("event_fid", "s"), ("start_time", "l"), ("end_time", "l"), ("lane", "i"), ("velocity", "d"),
            ("license_plate", "s"), ("vehicle_color", "s"),
        ],
    ),
}

_DEFAULTERS = {"s": text_or_default, "i": int_or_default, "l": long_or_default, "d": double_or_default}


def flat_type_number(type_text: Column) -> Column:
    """Type number 1-15 from an integer or its name; null otherwise."""
    names = F.create_map(*[x for i, n in enumerate(FLAT_VIDEO_TYPE_NAMES, 1) for x in (F.lit(n), F.lit(i))])
    n = F.trim(type_text).try_cast("int")
    return F.coalesce(F.when(n.between(1, 15), n), F.try_element_at(names, F.trim(type_text)))


def message_id(*cols: str) -> Column:
    """Id stable across reruns: hash of the message coordinates."""
    return F.md5(F.concat_ws("/", *[F.col(c).cast("string") for c in cols]))


def flat_table(msgs: DataFrame, type_no: int, city: int = CITY_CODE, zone: str = ZONE) -> DataFrame:
    """Rows of one flat video type; blanks take defaults; dated by end_time, else arrival."""
    _, cols = FLAT_TYPES[type_no]
    names = sorted({c for c, _ in cols} | {"type", "end_time"})
    obj = parse_object(F.col("value"), ", ".join(f"{c} STRING" for c in names))
    df = msgs.withColumn("_o", obj).filter(parsed_ok(F.col("_o")) & (flat_type_number(F.col("_o.type")) == type_no))
    end = F.trim(F.col("_o.end_time")).try_cast("bigint")
    day_epoch = F.coalesce(end, F.unix_seconds(F.col("ts")))
    local = epoch_to_local(day_epoch, zone)
    return df.select(
        message_id("topic", "partition", "offset").alias("id"),
        *[_DEFAULTERS[k](F.col(f"_o.{c}")).alias(c) for c, k in cols],
        F.lit(city).alias("city"),
        *_date_parts(local),
    )


def video_event_headers(spark: SparkSession, data_dir: str, city: int = CITY_CODE) -> DataFrame:
    """Event headers of flat type 1, with the message's city or the default."""
    msgs = messages(spark, data_dir, "video_ai_flat")
    obj = parse_object(F.col("value"), ", ".join(f"{c} STRING" for c in _HEADER + ["event_date", "type", "city"]))
    df = msgs.withColumn("_o", obj).filter(parsed_ok(F.col("_o")) & (flat_type_number(F.col("_o.type")) == 1))
    ev_local = _local_of_text(F.col("_o.event_date"))
    local = F.coalesce(ev_local, instant_to_local(F.col("ts")))
    city_col = F.coalesce(F.trim(F.col("_o.city")).try_cast("int"), F.lit(city))
    return df.select(
        message_id("topic", "partition", "offset").alias("id"),
        text_or_default(F.col("_o.event_refid")).alias("event_refid"),
        text_or_default(F.col("_o.event_cate")).alias("event_cate"),
        int_or_default(F.col("_o.event_type")).alias("event_type"),
        text_or_default(F.col("_o.server_id")).alias("server_id"),
        text_or_default(F.col("_o.camera_id")).alias("camera_id"),
        text_or_default(F.col("_o.source_id")).alias("source_id"),
        text_or_default(F.col("_o.version")).alias("version"),
        city_col.alias("city"),
        *_date_parts(local),
    )


def _flat_job(type_no: int):
    table, _ = FLAT_TYPES[type_no]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return flat_table(messages(spark, data_dir, "video_ai_flat"), type_no)

    job.__name__ = table
    job.__doc__ = f"Flat video messages of type {type_no} ({FLAT_VIDEO_TYPE_NAMES[type_no - 1]}) as the {table} table."
    return job


video_rider_flow = _flat_job(2)
video_pedestrian_flow = _flat_job(3)
video_bicycle_count = _flat_job(4)
video_vehicle_flow = _flat_job(5)
video_bus_stop_flow = _flat_job(6)
video_bus_boardings = _flat_job(7)
video_metro_flow = _flat_job(8)
video_accidents = _flat_job(9)
video_accident_lanes = _flat_job(10)
video_pedestrian_features = _flat_job(11)
video_vehicle_features = _flat_job(12)


def route_video_messages(msgs: DataFrame, *carried: str) -> DataFrame:
    """Destination per raw video message: nested by event_type, flat by type, else a fallback.

    `carried` names further columns that stay.
    """
    nested_map = F.create_map(*[x for k, v in NESTED_VIDEO_DESTINATIONS.items() for x in (F.lit(str(k)), F.lit(v))])
    obj = parse_object(F.col("value"), "event_type STRING, type STRING")
    ok = parsed_ok(obj)
    nested_dest = F.coalesce(F.when(ok, F.try_element_at(nested_map, F.trim(obj["event_type"]))), F.lit("fallback"))
    flat_no = F.when(ok, flat_type_number(obj["type"]))
    flat_dest = F.when(flat_no.isNotNull(), F.concat(F.lit("type_"), flat_no.cast("string"))).otherwise(F.lit("others"))
    dest = F.when(F.col("topic") == "video_ai_nested", nested_dest).otherwise(flat_dest)
    return msgs.select("topic", "partition", "offset", *carried, dest.alias("destination"))


def video_message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw video message with its destination."""
    return route_video_messages(messages(spark, data_dir, "video_ai_nested", "video_ai_flat"))


def _flat_sql(type_no: int) -> str:
    """Reference SQL (DuckDB) of one flat video table, from its declared columns."""
    name = FLAT_VIDEO_TYPE_NAMES[type_no - 1]
    _, cols = FLAT_TYPES[type_no]

    def col(c: str, kind: str) -> str:
        v = f"json_extract_string(value, '$.{c}')"
        blank = f"({v} IS NULL OR trim({v}) = '')"
        if kind == "s":
            return f"CASE WHEN {blank} THEN '-99' ELSE {v} END AS {c}"
        if kind == "d":
            return f"CASE WHEN {blank} THEN 0.0 ELSE TRY_CAST(trim({v}) AS DOUBLE) END AS {c}"
        t = "INTEGER" if kind == "i" else "BIGINT"
        return (
            f"CASE WHEN {blank} THEN -99 WHEN regexp_full_match(trim({v}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({v}) AS {t}) END AS {c}"
        )

    end = "json_extract_string(value, '$.end_time')"
    end_int = f"CASE WHEN regexp_full_match(trim({end}), '[+-]?[0-9]+') THEN TRY_CAST(trim({end}) AS BIGINT) END"
    return f"""
WITH m AS (
  SELECT *, trim(json_extract_string(value, '$.type')) AS ty FROM feed_messages
  WHERE topic = 'video_ai_flat' AND json_valid(value) AND json_type(value) = 'OBJECT'
), k AS (
  SELECT *, make_timestamp((coalesce({end_int}, CAST(floor(epoch(ts)) AS BIGINT)) + 28800) * 1000000) AS lt
  FROM m WHERE ty = '{type_no}' OR ty = '{name}'
)
SELECT md5(topic || '/' || partition || '/' || "offset") AS id,
       {", ".join(col(c, k) for c, k in cols)},
       440300 AS city, year(lt) AS year, month(lt) AS month, day(lt) AS day
FROM k
"""


# Reference SQL of the flat video tables, one per type.
VIDEO_RIDER_FLOW_SQL = _flat_sql(2)
VIDEO_PEDESTRIAN_FLOW_SQL = _flat_sql(3)
VIDEO_BICYCLE_COUNT_SQL = _flat_sql(4)
VIDEO_VEHICLE_FLOW_SQL = _flat_sql(5)
VIDEO_BUS_STOP_FLOW_SQL = _flat_sql(6)
VIDEO_BUS_BOARDINGS_SQL = _flat_sql(7)
VIDEO_METRO_FLOW_SQL = _flat_sql(8)
VIDEO_ACCIDENTS_SQL = _flat_sql(9)
VIDEO_ACCIDENT_LANES_SQL = _flat_sql(10)
VIDEO_PEDESTRIAN_FEATURES_SQL = _flat_sql(11)
VIDEO_VEHICLE_FEATURES_SQL = _flat_sql(12)


# Reference SQL: one header row per nested video message with a parsable event_date.
VIDEO_NESTED_HEADERS_SQL = r"""
WITH m AS (
  SELECT value, try_strptime(json_extract_string(value, '$.event_date') || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS ev
  FROM feed_messages WHERE topic = 'video_ai_nested' AND json_valid(value) AND json_type(value) = 'OBJECT'
), l AS (SELECT *, make_timestamp(CAST(epoch_us(ev) AS BIGINT) + 28800000000) AS lt FROM m WHERE ev IS NOT NULL)
SELECT json_extract_string(value, '$.event_refid') AS event_refid, json_extract_string(value, '$.event_cate') AS event_cate,
       CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.event_type')), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(value, '$.event_type')) AS INTEGER) END AS event_type,
       json_extract_string(value, '$.server_id') AS server_id, json_extract_string(value, '$.camera_id') AS camera_id,
       json_extract_string(value, '$.source_id') AS source_id, json_extract_string(value, '$.version') AS version,
       year(lt) AS year, month(lt) AS month, day(lt) AS day
FROM l
"""

# Reference SQL: one row per vehicle observation in nested video messages.
VIDEO_NESTED_VEHICLES_SQL = r"""
WITH m AS (
  SELECT value, try_strptime(json_extract_string(value, '$.event_date') || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS ev,
         json_extract(value, '$.traffic_vehicles') AS vs
  FROM feed_messages WHERE topic = 'video_ai_nested' AND json_valid(value) AND json_type(value) = 'OBJECT'
), e AS (
  SELECT json_extract_string(value, '$.event_refid') AS event_refid, ev, unnest(from_json(vs, '["JSON"]')) AS v
  FROM m WHERE vs IS NOT NULL AND json_type(vs) = 'ARRAY'
), l AS (SELECT *, make_timestamp(CAST(epoch_us(ev) AS BIGINT) + 28800000000) AS lt FROM e)
SELECT event_refid,
       CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.lane')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(v, '$.lane')) AS INTEGER) END AS lane,
       TRY_CAST(json_extract_string(v, '$.velocity') AS DOUBLE) AS velocity,
       json_extract_string(v, '$.license_plate') AS license_plate, json_extract_string(v, '$.license_plate_type') AS license_plate_type,
       json_extract_string(v, '$.vehicle_color') AS vehicle_color, json_extract_string(v, '$.vehicle_type') AS vehicle_type,
       CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.bayonet_direction')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(v, '$.bayonet_direction')) AS INTEGER) END AS bayonet_direction,
       CASE WHEN regexp_full_match(trim(json_extract_string(v, '$.drive_direction')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(v, '$.drive_direction')) AS INTEGER) END AS drive_direction,
       json_extract_string(v, '$.violation_code') AS violation_code,
       TRY_CAST(json_extract_string(v, '$.violation_score') AS DOUBLE) AS violation_score,
       year(lt) AS year, month(lt) AS month, day(lt) AS day
FROM l
"""

# Reference SQL: each raw video message with its destination.
VIDEO_MESSAGE_ROUTING_SQL = r"""
WITH m AS (
  SELECT topic, partition, "offset",
         CASE WHEN try(json_type(value)) = 'OBJECT' THEN trim(try(json_extract_string(value, '$.event_type'))) END AS et,
         CASE WHEN try(json_type(value)) = 'OBJECT' THEN trim(try(json_extract_string(value, '$.type'))) END AS ty
  FROM feed_messages WHERE topic IN ('video_ai_nested', 'video_ai_flat')
), n AS (
  SELECT *, CASE WHEN regexp_full_match(ty, '[+-]?[0-9]+') AND TRY_CAST(ty AS INTEGER) BETWEEN 1 AND 15 THEN TRY_CAST(ty AS INTEGER)
                 ELSE list_position(['primary', 'flowRider', 'flowPedestrian', 'countBicycle', 'flowVehicle', 'flowBusStop',
                                     'flowBusVehicle', 'flowMetro', 'accident', 'accidentLane', 'pedestrianFeature',
                                     'vehicleFeature', 'roadBroken', 'pedestrianTrack', 'vehicleTrack'], ty) END AS tn
  FROM m
)
SELECT topic, partition, "offset",
       CASE WHEN topic = 'video_ai_nested' THEN
              CASE et WHEN '0' THEN 'traffic_flow' WHEN '1' THEN 'transit_flow' WHEN '2' THEN 'traffic_accidents'
                      WHEN '3' THEN 'traffic_pedestrians' WHEN '4' THEN 'traffic_vehicles' ELSE 'fallback' END
            WHEN tn IS NOT NULL THEN 'type_' || tn ELSE 'others' END AS destination
FROM n
"""

# Reference SQL: event headers of flat type 1 with defaults and the message's city.
VIDEO_EVENT_HEADERS_SQL = r"""
WITH m AS (
  SELECT *, trim(json_extract_string(value, '$.type')) AS ty,
         try_strptime(json_extract_string(value, '$.event_date') || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS ev
  FROM feed_messages WHERE topic = 'video_ai_flat' AND json_valid(value) AND json_type(value) = 'OBJECT'
), k AS (
  SELECT *, make_timestamp(CAST(coalesce(epoch_us(ev), floor(epoch(ts)) * 1000000) AS BIGINT) + 28800000000) AS lt
  FROM m WHERE ty = '1' OR ty = 'primary'
)
SELECT md5(topic || '/' || partition || '/' || "offset") AS id,
       CASE WHEN coalesce(trim(json_extract_string(value, '$.event_refid')), '') = '' THEN '-99' ELSE json_extract_string(value, '$.event_refid') END AS event_refid,
       CASE WHEN coalesce(trim(json_extract_string(value, '$.event_cate')), '') = '' THEN '-99' ELSE json_extract_string(value, '$.event_cate') END AS event_cate,
       CASE WHEN coalesce(trim(json_extract_string(value, '$.event_type')), '') = '' THEN -99
            WHEN regexp_full_match(trim(json_extract_string(value, '$.event_type')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(value, '$.event_type')) AS INTEGER) END AS event_type,
       CASE WHEN coalesce(trim(json_extract_string(value, '$.server_id')), '') = '' THEN '-99' ELSE json_extract_string(value, '$.server_id') END AS server_id,
       CASE WHEN coalesce(trim(json_extract_string(value, '$.camera_id')), '') = '' THEN '-99' ELSE json_extract_string(value, '$.camera_id') END AS camera_id,
       CASE WHEN coalesce(trim(json_extract_string(value, '$.source_id')), '') = '' THEN '-99' ELSE json_extract_string(value, '$.source_id') END AS source_id,
       CASE WHEN coalesce(trim(json_extract_string(value, '$.version')), '') = '' THEN '-99' ELSE json_extract_string(value, '$.version') END AS version,
       coalesce(CASE WHEN regexp_full_match(trim(json_extract_string(value, '$.city')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(value, '$.city')) AS INTEGER) END, 440300) AS city,
       year(lt) AS year, month(lt) AS month, day(lt) AS day
FROM k
"""

# Reference SQL: one row per pedestrian of each group in nested video messages.
VIDEO_NESTED_PEDESTRIANS_SQL = r"""
WITH m AS (
  SELECT json_extract_string(value, '$.event_refid') AS event_refid, json_extract(value, '$.traffic_pedestrians') AS g
  FROM feed_messages WHERE topic = 'video_ai_nested' AND json_valid(value) AND json_type(value) = 'OBJECT'
), grp AS (
  SELECT event_refid, unnest(from_json(g, '["JSON"]')) AS gr FROM m WHERE g IS NOT NULL AND json_type(g) = 'ARRAY'
), ped AS (
  SELECT event_refid, gr, unnest(from_json(json_extract(gr, '$.pedestrians'), '["JSON"]')) AS p
  FROM grp WHERE json_type(json_extract(gr, '$.pedestrians')) = 'ARRAY'
), l AS (
  SELECT *, make_timestamp(CAST(epoch_us(try_strptime(json_extract_string(p, '$.start_date') || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS BIGINT) + 28800000000) AS lt
  FROM ped
)
SELECT event_refid,
       CASE WHEN regexp_full_match(trim(json_extract_string(gr, '$.bayonet_direction')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(gr, '$.bayonet_direction')) AS INTEGER) END AS bayonet_direction,
       CASE WHEN regexp_full_match(trim(json_extract_string(gr, '$.drive_direction')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(gr, '$.drive_direction')) AS INTEGER) END AS drive_direction,
       TRY_CAST(json_extract_string(p, '$.speed') AS DOUBLE) AS speed,
       json_extract_string(p, '$.sex') AS sex, json_extract_string(p, '$.age_stage') AS age_stage,
       json_extract_string(p, '$.upbody_color') AS upbody_color, json_extract_string(p, '$.cap') AS cap,
       json_extract_string(p, '$.violation_code') AS violation_code,
       CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.rect.top')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(p, '$.rect.top')) AS INTEGER) END AS rect_top,
       CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.rect.left')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(p, '$.rect.left')) AS INTEGER) END AS rect_left,
       CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.rect.bottom')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(p, '$.rect.bottom')) AS INTEGER) END AS rect_bottom,
       CASE WHEN regexp_full_match(trim(json_extract_string(p, '$.rect.right')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(p, '$.rect.right')) AS INTEGER) END AS rect_right,
       year(lt) AS year, month(lt) AS month, day(lt) AS day
FROM l
"""
