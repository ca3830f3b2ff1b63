"""Jobs over stream messages (topic, partition, offset, ts, value).

Each job is a transform of a messages DataFrame, so the same code runs on the
landed message table in batch and on a streaming source (see
`citytrace.streaming`). Order-dependent rules ("first seen wins") use the
message coordinates (ts, partition, offset) as the order, so a replayed or
restarted stream gives the batch result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.config import AS_OF, CITY_CODE, FLEET_CLASS_BY_KEYWORD, LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN, MAX_SPEED, ZONE, local_epoch
from citytrace.functions.jsonparse import parse_array, parse_object, parsed_ok
from citytrace.functions.text import blank, fence, field, fields
from citytrace.functions.times import date_time_fields_to_epoch, epoch_to_local, instant_to_local, local_date_int, local_text_to_epoch
from citytrace.operators.dedup import keep_first_seen, keep_least
from citytrace.operators.lookup import lookup
from citytrace.sources.tables import load, messages

ORDER = ["ts", "partition", "offset"]


def _ts_epoch() -> Column:
    return F.unix_seconds(F.col("ts"))


def _local_parts(df: DataFrame, epoch_col: str, zone: str = ZONE) -> DataFrame:
    local = epoch_to_local(F.col(epoch_col), zone)
    return df.withColumn("_l", local).withColumn("year", F.year("_l")).withColumn("month", F.month("_l")).withColumn(
        "day", F.dayofmonth("_l")
    ).drop("_l")


def _trunc_decimal(c: Column, scale: int, precision: int = 10) -> Column:
    """Truncates toward zero to `scale` places."""
    m = 10**scale
    x = c.try_cast("decimal(38,18)") * m
    t = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return (t / m).cast(f"decimal({precision},{scale})")


def _trunc_int(c: Column) -> Column:
    x = c.try_cast("double")
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("int")


# ---------------------------------------------------------------- taxi JSON daily reload

TAXI_JSON_COLUMNS = [
    "vehicle_id", "loc_time", "lng", "lat", "speed", "angle", "operation_status", "total_mileage",
    "is_validate", "city", "year", "month", "day",
]


def taxi_json_positions(msgs: DataFrame, as_of_epoch: int, zone: str = ZONE, city: int = CITY_CODE) -> DataFrame:
    """Taxi positions from one-element JSON arrays, with a `reason` (null when accepted)."""
    arr = parse_array(
        F.col("value"),
        "id STRING, locationTime STRING, longitude STRING, latitude STRING, driveSpeed STRING, direction STRING, "
        "carState STRING, totalMileage STRING",
    )
    df = msgs.withColumn("_a", arr)
    e = F.get(F.col("_a"), 0)
    loc_time = local_text_to_epoch(e["locationTime"], "yyyy-MM-dd HH:mm:ss", zone)
    speed_raw = e["driveSpeed"].try_cast("decimal(38,18)")
    df = df.select(
        "ts",
        "partition",
        "offset",
        "value",
        "_a",
        F.trim(e["id"]).alias("vehicle_id"),
        loc_time.alias("loc_time"),
        e["longitude"].try_cast("decimal(10,6)").alias("lng"),
        e["latitude"].try_cast("decimal(10,6)").alias("lat"),
        speed_raw.try_cast("decimal(4,1)").alias("speed"),
        speed_raw.alias("_speed_raw"),
        e["direction"].try_cast("int").alias("angle"),
        F.when(F.lower(e["carState"]) == "true", 1).otherwise(0).alias("operation_status"),
        F.floor(e["totalMileage"].try_cast("double") / 1000).cast("int").alias("total_mileage"),
        F.lit(1).alias("is_validate"),
        F.lit(city).alias("city"),
    )
    df = _local_parts(df, "loc_time", zone)
    landing = local_date_int(instant_to_local(F.col("ts"), zone))
    event_day = F.col("year") * 10000 + F.col("month") * 100 + F.col("day")
    in_box = F.col("lng").between(LNG_MIN, LNG_MAX) & F.col("lat").between(LAT_MIN, LAT_MAX)
    reason = (
        F.when(F.col("_a").isNull() | (F.size("_a") == 0), "unparsed")
        .when(blank(F.col("vehicle_id")) | F.col("loc_time").isNull(), "missing_field")
        .when(F.col("loc_time") > F.lit(as_of_epoch), "future")
        .when(F.col("_speed_raw").isNull() | (F.col("_speed_raw") >= MAX_SPEED), "bad_speed")
        .when(F.col("lng").isNull() | F.col("lat").isNull() | ~in_box, "out_of_box")
        .when(event_day != landing, "other_day")
    )
    return df.withColumn("reason", reason).drop("_a", "_speed_raw")


def taxi_json_daily_reload(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily load of taxi positions from JSON messages, per arrival day, one row per (vehicle_id, loc_time)."""
    df = taxi_json_positions(messages(spark, data_dir, "gps_taxi_json"), local_epoch(as_of))
    ok = df.filter(F.col("reason").isNull()).select(*TAXI_JSON_COLUMNS)
    return keep_least(ok, ["vehicle_id", "loc_time"], TAXI_JSON_COLUMNS)


# ---------------------------------------------------------------- navigation tracks

NAV_TRACK_COLUMNS = ["vehicle_id", "data_type", "loc_time", "lng", "lat", "speed", "angle", "city", "year", "month", "day"]


def navigation_track_points(msgs: DataFrame, as_of_epoch: int, step: int = 5, zone: str = ZONE, city: int = CITY_CODE) -> DataFrame:
    """Kept points of navigation track messages, thinned to a `step`-second grid per message.

    A point at t is kept when (t - t0) is a multiple of `step` and t - t0 < step * n,
    where t0 is the message's least point time and n its point count. Works on
    streams: the rule needs only the message itself.
    """
    obj = parse_object(
        F.col("value"),
        "uid STRING, dataType STRING, gpsDatas ARRAY<STRUCT<timestamp: STRING, longitude: STRING, latitude: STRING, "
        "speed: STRING, angle: STRING>>",
    )
    df = msgs.withColumn("_o", obj).filter(
        parsed_ok(F.col("_o")) & F.col("_o.uid").isNotNull() & F.col("_o.dataType").isNotNull() & F.col("_o.gpsDatas").isNotNull()
    )
    pts = F.col("_o.gpsDatas")
    df = df.withColumn("_t0", F.array_min(F.transform(pts, lambda p: p["timestamp"].try_cast("bigint")))).withColumn(
        "_n", F.size(pts)
    )
    df = df.select("ts", "partition", "offset", "_o", "_t0", "_n", F.posexplode(pts).alias("_pos", "_p"))
    t = F.col("_p.timestamp").try_cast("bigint")
    d = t - F.col("_t0")
    speed_raw = F.col("_p.speed").try_cast("decimal(38,18)")
    df = df.filter((F.pmod(d, F.lit(step)) == 0) & (d < F.col("_n") * step)).select(
        *ORDER,
        "_pos",
        F.col("_o.uid").alias("vehicle_id"),
        F.col("_o.dataType").try_cast("int").alias("data_type"),
        t.alias("loc_time"),
        F.col("_p.longitude").try_cast("decimal(10,6)").alias("lng"),
        F.col("_p.latitude").try_cast("decimal(10,6)").alias("lat"),
        speed_raw.try_cast("decimal(6,2)").alias("speed"),
        speed_raw.alias("_speed_raw"),
        F.col("_p.angle").try_cast("int").alias("angle"),
        F.lit(city).alias("city"),
    )
    df = _local_parts(df, "loc_time", zone)
    return df.filter(
        (F.col("_speed_raw") < MAX_SPEED) & (F.col("loc_time") <= as_of_epoch) & (F.col("year") >= 2019)
    ).drop("_speed_raw")


def navigation_track_stream(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Navigation track points thinned to five seconds; per key, the earliest message's point wins."""
    pts = navigation_track_points(messages(spark, data_dir, "gps_nav_track"), local_epoch(as_of))
    return keep_first_seen(pts, ["vehicle_id", "loc_time"], ORDER + ["_pos"], NAV_TRACK_COLUMNS)


# ---------------------------------------------------------------- ride-hail batches

RIDEHAIL_COLUMNS = [
    "vehicle_id", "loc_time", "lng", "lat", "speed", "angle", "company_code", "operation_status", "altitude",
    "position_type", "order_id", "city", "year", "month", "day",
]


def ridehail_batch_points(msgs: DataFrame, zone: str = ZONE, city: int = CITY_CODE) -> DataFrame:
    """One row per element of ride-hail position batches, in the ride-hail ping layout."""
    obj = parse_object(
        F.col("value"),
        "list ARRAY<STRUCT<positionTime: STRING, platformCode: STRING, vehicleNo: STRING, longitude: STRING, "
        "latitude: STRING, speed: STRING, direction: STRING, bizStatus: STRING, elevation: STRING, "
        "positionType: STRING, orderId: STRING>>",
    )
    df = msgs.withColumn("_o", obj).filter(parsed_ok(F.col("_o")) & F.col("_o.list").isNotNull())
    df = df.select(*ORDER, F.posexplode("_o.list").alias("_pos", "_e"))
    e = F.col("_e")
    biz = e["bizStatus"].try_cast("int")
    lng = e["longitude"].try_cast("decimal(38,18)")
    lat = e["latitude"].try_cast("decimal(38,18)")
    df = df.select(
        *ORDER,
        "_pos",
        e["vehicleNo"].alias("vehicle_id"),
        e["positionTime"].try_cast("bigint").alias("loc_time"),
        lng.try_cast("decimal(10,6)").alias("lng"),
        lat.try_cast("decimal(10,6)").alias("lat"),
        lng.alias("_lng"),
        lat.alias("_lat"),
        e["speed"].try_cast("decimal(4,1)").alias("speed"),
        e["direction"].try_cast("int").alias("angle"),
        e["platformCode"].alias("company_code"),
        F.when(biz.isin(1, 2), 1).when(biz.isin(3, 4), 0).otherwise(-99).alias("operation_status"),
        e["elevation"].try_cast("int").alias("altitude"),
        e["positionType"].try_cast("int").alias("position_type"),
        F.coalesce(e["orderId"], F.lit("-99")).alias("order_id"),
        F.lit(city).alias("city"),
    )
    df = _local_parts(df, "loc_time", zone)
    keep = (
        F.col("loc_time").isNotNull()
        & (F.col("year") >= 1972)
        & F.col("_lng").isNotNull()
        & F.col("_lat").isNotNull()
        & (F.col("_lng") != 0)
        & (F.col("_lat") != 0)
    )
    return df.filter(keep).drop("_lng", "_lat")


def ridehail_batch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride-hail batch elements; per (vehicle_id, loc_time) the earliest message's element wins."""
    pts = ridehail_batch_points(messages(spark, data_dir, "gps_ridehail_batch"))
    return keep_first_seen(pts, ["vehicle_id", "loc_time"], ORDER + ["_pos"], RIDEHAIL_COLUMNS)


# ---------------------------------------------------------------- bus messages

BUS_DECODED_COLUMNS = [
    "device_id", "vehicle_id", "loc_time", "lng", "lat", "speed", "angle", "busline_name", "city", "year", "month", "day",
]


def bus_decoded_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Decoded bus messages of type 2 as truncated pings with plate and route name, one row per (device_id, loc_time)."""
    pings = bus_decoded_pings(
        messages(spark, data_dir, "bus_gps_decoded"), load(spark, data_dir, "bus_devices"), load(spark, data_dir, "route_codes"), as_of
    )
    return keep_least(pings, ["device_id", "loc_time"], BUS_DECODED_COLUMNS)


def bus_decoded_pings(msgs: DataFrame, devices: DataFrame, routes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """A ping for each decoded bus message of type 2, repeats included."""
    obj = parse_object(
        F.col("value"),
        "msgType STRING, productId STRING, routeId STRING, subRouteId STRING, longitude STRING, latitude STRING, "
        "speed STRING, direction STRING, gpsTime STRING",
    )
    df = msgs.withColumn("_o", obj).filter(parsed_ok(F.col("_o")) & (F.col("_o.msgType").try_cast("int") == 2))
    gps_ms = F.col("_o.gpsTime").try_cast("bigint")
    df = df.filter(gps_ms.isNotNull()).select(
        F.col("_o.productId").alias("device_id"),
        F.floor(gps_ms / 1000).cast("bigint").alias("loc_time"),
        _trunc_decimal(F.col("_o.longitude"), 6).alias("lng"),
        _trunc_decimal(F.col("_o.latitude"), 6).alias("lat"),
        _trunc_int(F.col("_o.speed")).alias("speed"),
        _trunc_int(F.col("_o.direction")).alias("angle"),
        F.col("_o.routeId").alias("route_id"),
        F.lit(CITY_CODE).alias("city"),
    )
    df = df.filter(F.col("loc_time") <= local_epoch(as_of))
    df = _local_parts(df, "loc_time")
    df = lookup(df, devices, "device_id", "device_id", "plate", "vehicle_id", "-99")
    df = lookup(df, routes.filter(F.col("kind") == "route"), "route_id", "code", "name", "busline_name", "-99")
    return df.select(*BUS_DECODED_COLUMNS)


def classify_bus_csv(msgs: DataFrame, zone: str = ZONE) -> DataFrame:
    """Bus CSV messages with `kind` (empty, faulty, usable), `event_time` and `age_s`."""
    v = F.col("value")
    df = msgs.withColumn("_f", fields(v))
    f = F.col("_f")
    ev = date_time_fields_to_epoch(field(f, 0), field(f, 1), zone)
    is_empty = v.isNull() | (F.trim(v) == "") | (F.trim(v) == "null")
    usable = (F.size(f) >= 13) & ev.isNotNull() & field(f, 4).try_cast("double").isNotNull() & field(f, 5).try_cast("double").isNotNull()
    df = fence(df.withColumn("event_time", ev).withColumn("_empty", is_empty).withColumn("_usable", usable))
    return (
        df.withColumn("kind", F.when(F.col("_empty"), "empty").when(F.col("_usable"), "usable").otherwise("faulty"))
        .withColumn("age_s", _ts_epoch() - F.col("event_time"))
        .drop("_empty", "_usable")
    )


def quality_windows(msgs: DataFrame, width_s: int = 300, max_age_s: int = 900) -> DataFrame:
    """Per arrival window of bus CSV messages: total, usable, faulty, empty and sent (fresh usable) ones."""
    k = F.col("kind")
    counts = classify_bus_csv(msgs).groupBy(F.window("ts", f"{width_s} seconds")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(k == "usable").cast("bigint").alias("usable"),
        F.count_if(k == "faulty").cast("bigint").alias("faulty"),
        F.count_if(k == "empty").cast("bigint").alias("empty"),
        F.count_if((k == "usable") & (F.col("age_s") < max_age_s)).cast("bigint").alias("sent"),
    )
    return counts.select(F.col("window.start").alias("window_start"), "total", "usable", "faulty", "empty", "sent")


def feed_quality_counts(spark: SparkSession, data_dir: str, width_s: int = 300, max_age_s: int = 900) -> DataFrame:
    """Per arrival window: total, usable, faulty, empty and sent (fresh usable) bus feed records."""
    return quality_windows(messages(spark, data_dir, "bus_gps_csv"), width_s, max_age_s)


def loss_windows(msgs: DataFrame, width_s: int = 600, max_age_s: int = 900, limit: float = 0.005) -> DataFrame:
    """Per arrival window of bus CSV messages: share of rejected ones and whether it is within the limit."""
    counts = quality_windows(msgs, width_s, max_age_s)
    rejected = F.col("total") - F.col("sent")
    rate = (rejected / F.col("total")).cast("double")
    return counts.select("window_start", "total", rejected.alias("rejected"), rate.alias("loss_rate"), (rate <= limit).alias("healthy"))


def feed_loss_rate(spark: SparkSession, data_dir: str, width_s: int = 600, max_age_s: int = 900, limit: float = 0.005) -> DataFrame:
    """Per arrival window: share of rejected bus feed records and whether it is within the limit."""
    return loss_windows(messages(spark, data_dir, "bus_gps_csv"), width_s, max_age_s, limit)


def fresh_records(df: DataFrame, max_age_s: int = 900) -> DataFrame:
    """Records younger than `max_age_s` at arrival; future-dated records pass. A plain filter,
    so no watermark drops anything on a stream."""
    return df.filter(F.col("event_time").isNotNull() & (F.col("age_s") < max_age_s))


def stale_record_filter(spark: SparkSession, data_dir: str, max_age_s: int = 900) -> DataFrame:
    """Streamed bus records kept when younger than 15 minutes at arrival."""
    df = classify_bus_csv(messages(spark, data_dir, "bus_gps_csv"))
    return fresh_records(df, max_age_s).select("partition", "offset", "event_time", F.col("age_s").cast("bigint"))


def position_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable bus pings, one per (device, second): the first seen message wins."""
    df = classify_bus_csv(messages(spark, data_dir, "bus_gps_csv")).filter(F.col("kind") == "usable")
    f = F.col("_f")
    df = df.select(
        *ORDER,
        field(f, 3).alias("device_id"),
        F.col("event_time").alias("loc_time"),
        field(f, 4).try_cast("double").alias("lng"),
        field(f, 5).try_cast("double").alias("lat"),
        field(f, 6).try_cast("double").alias("speed"),
    )
    cols = ["device_id", "loc_time", "lng", "lat", "speed", "partition", "offset"]
    return keep_first_seen(df, ["device_id", "loc_time"], ORDER, cols)


BUS_SINK_COLUMNS = [
    "partition", "offset", "fdate", "ftime", "company", "device_id", "lng", "lat", "speed", "heading", "status", "valid", "route",
]


def bus_ping_rows(msgs: DataFrame) -> DataFrame:
    """The first 11 fields of bus CSV messages, typed; uncastable fields are null."""
    v = F.col("value")
    df = msgs.filter(v.isNotNull() & (F.trim(v) != "") & (F.trim(v) != "null")).withColumn("_f", fields(v))
    f = F.col("_f")
    return df.filter(F.size(f) >= 11).select(
        "partition",
        "offset",
        field(f, 0).try_cast("int").alias("fdate"),
        field(f, 1).alias("ftime"),
        field(f, 2).alias("company"),
        field(f, 3).alias("device_id"),
        field(f, 4).try_cast("double").alias("lng"),
        field(f, 5).try_cast("double").alias("lat"),
        field(f, 6).try_cast("double").alias("speed"),
        field(f, 7).try_cast("int").alias("heading"),
        field(f, 8).try_cast("int").alias("status"),
        field(f, 9).try_cast("int").alias("valid"),
        field(f, 10).alias("route"),
    )


def bus_ping_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus CSV messages typed for the Parquet sink partitioned by date (batch form of the stream)."""
    return bus_ping_rows(messages(spark, data_dir, "bus_gps_csv"))


def partner_pings(msgs: DataFrame, devices: DataFrame, routes: DataFrame, max_age_s: int = 900) -> DataFrame:
    """Fresh bus pings for a partner: hashed plates, sub-route or route names, micro-degree coordinates."""
    df = fresh_records(classify_bus_csv(msgs).filter(F.col("kind") == "usable"), max_age_s)
    f = F.col("_f")
    df = df.select(
        F.col("offset").alias("topic_offset"),
        "partition",
        field(f, 3).alias("device_id"),
        F.nullif(field(f, 10), F.lit("")).alias("route_code"),
        F.nullif(field(f, 11), F.lit("")).alias("subroute_code"),
        _trunc_micro(field(f, 4)).alias("lng_micro"),
        _trunc_micro(field(f, 5)).alias("lat_micro"),
        F.date_format(epoch_to_local(F.col("event_time")), "HHmmss").alias("gps_time"),
        field(f, 6).try_cast("double").alias("speed"),
        field(f, 7).try_cast("int").alias("heading"),
    )
    df = lookup(df, devices, "device_id", "device_id", "plate", "_plate")
    df = lookup(df, routes.filter(F.col("kind") == "subroute"), "subroute_code", "code", "name", "_sub")
    df = lookup(df, routes.filter(F.col("kind") == "route"), "route_code", "code", "name", "_route")
    return df.select(
        "topic_offset",
        "partition",
        F.md5(F.col("_plate")).alias("plate_hash"),
        F.coalesce("_sub", "_route", F.lit("")).alias("line_name"),
        "lng_micro",
        "lat_micro",
        "gps_time",
        "speed",
        "heading",
    )


def bus_partner_export(spark: SparkSession, data_dir: str, max_age_s: int = 900) -> DataFrame:
    """Fresh bus pings as a partner gets them."""
    devices, routes = load(spark, data_dir, "bus_devices"), load(spark, data_dir, "route_codes")
    return partner_pings(messages(spark, data_dir, "bus_gps_csv"), devices, routes, max_age_s)


def _trunc_micro(c: Column) -> Column:
    x = c.try_cast("decimal(38,18)") * 1000000
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("bigint")


# ---------------------------------------------------------------- silence alerts

def silence_alerts(msgs: DataFrame, threshold_s: int, as_of_epoch: int, key: str = "topic") -> DataFrame:
    """One alert per gap of at least `threshold_s` between consecutive arrivals of a feed,
    and for the gap from its last arrival to `as_of`.

    Scales with any feed size: with buckets of `threshold_s` seconds, a gap of
    at least the threshold always spans two buckets, so only each bucket's
    first and last arrival matter. Buckets are pre-aggregated (min, max) and
    the window runs over non-empty buckets only, whose count is bounded by the
    time span, not by the data volume.
    """
    e = F.unix_micros(F.col("ts"))
    width = threshold_s * 1_000_000
    b = msgs.groupBy(key, F.floor(e / width).alias("_b")).agg(F.min(e).alias("_first"), F.max(e).alias("_last"))
    w = Window.partitionBy(key).orderBy("_b")
    b = b.withColumn("_next", F.lead("_first").over(w))
    end = as_of_epoch * 1_000_000
    gap_end = F.coalesce(F.col("_next"), F.lit(end))
    out = b.filter(gap_end - F.col("_last") >= width)
    return out.select(
        F.col(key),
        F.timestamp_micros(F.col("_last")).alias("silent_from"),
        F.timestamp_micros(F.col("_last") + width).alias("alert_at"),
        F.timestamp_micros(F.col("_next")).alias("resumed_at"),
    )


def feed_silence_alerts(spark: SparkSession, data_dir: str, threshold_min: int = 30, as_of: str = AS_OF) -> DataFrame:
    """Alerts for feeds silent at least `threshold_min` minutes; re-armed when data returns."""
    return silence_alerts(messages(spark, data_dir).select("topic", "ts"), threshold_min * 60, local_epoch(as_of))


def stepped_silence_alerts(msgs: DataFrame, steps_min: tuple[int, ...], as_of_epoch: int) -> DataFrame:
    """One alert per silence and step that it lasts at least; a silence that goes on has no `resumed_at`."""
    silences = silence_alerts(msgs, min(steps_min) * 60, as_of_epoch)
    lasted = F.unix_micros(F.coalesce("resumed_at", F.timestamp_seconds(F.lit(as_of_epoch)))) - F.unix_micros("silent_from")
    steps = silences.withColumn("step_min", F.explode(F.array(*map(F.lit, steps_min))))
    return steps.filter(lasted >= F.col("step_min").cast("bigint") * 60_000_000).select(
        "topic",
        "silent_from",
        "step_min",
        F.timestamp_micros(F.unix_micros("silent_from") + F.col("step_min").cast("bigint") * 60_000_000).alias("alert_at"),
        "resumed_at",
    )


def feed_silence_escalation(spark: SparkSession, data_dir: str, steps_min: tuple[int, ...] = (5, 15, 30, 60), as_of: str = AS_OF) -> DataFrame:
    """Alerts for feeds silent for 5, 15, 30 and 60 minutes, starting over when data returns."""
    return stepped_silence_alerts(messages(spark, data_dir).select("topic", "ts"), steps_min, local_epoch(as_of))


# ---------------------------------------------------------------- routing and archiving

_CLASS_NAME_BY_CODE = {str(v): k for k, v in FLEET_CLASS_BY_KEYWORD.items()}


def route_fleet_relay(msgs: DataFrame) -> DataFrame:
    """Destination per relayed fleet line from its last field's class code; unknown classes drop."""
    v = F.col("value")
    m = F.create_map(*[x for k, n in _CLASS_NAME_BY_CODE.items() for x in (F.lit(k), F.lit(n))])
    last = F.trim(F.element_at(F.split(v, ",", -1), -1))
    df = msgs.filter(v.isNotNull() & (F.trim(v) != "") & (F.trim(v) != "null"))
    return df.withColumn("destination", F.try_element_at(m, last)).filter(F.col("destination").isNotNull()).select(
        "partition", "offset", "destination", "value"
    )


def fleet_relay_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed fleet position lines with their per-class destination."""
    return route_fleet_relay(messages(spark, data_dir, "fleet_relay"))


def archive_folder(grain: str = "hour", zone: str = ZONE) -> Column:
    """`<topic>/yyyy/MM/dd[/HH[/slot]]` from the local arrival time."""
    local = instant_to_local(F.col("ts"), zone)
    day = F.concat_ws("/", F.col("topic"), F.date_format(local, "yyyy"), F.date_format(local, "MM"), F.date_format(local, "dd"))
    if grain == "day":
        return day
    hour = F.concat_ws("/", day, F.date_format(local, "HH"))
    if grain == "hour":
        return hour
    slot = (F.floor((F.hour(local) * 60 + F.minute(local)) / 5) + 1).cast("int").cast("string")
    return F.concat_ws("/", hour, slot)


def raw_feed_archive(spark: SparkSession, data_dir: str, grain: str = "hour") -> DataFrame:
    """Every message with the archive folder of its arrival day, hour or five-minute slot."""
    return messages(spark, data_dir).select("topic", "partition", "offset", archive_folder(grain).alias("folder"), "value")


# Reference SQL (DuckDB): bus feed messages classified as empty, faulty or usable.
_BUS_CSV_CLASSES_SQL = r"""
WITH m AS (
  SELECT partition, "offset", ts, value,
         string_split(value, ',') AS f
  FROM feed_messages WHERE topic = 'bus_gps_csv'
), c AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[1], '[0-9]{8}') AND regexp_full_match(f[2], '[0-9]{1,6}')
              THEN CAST(epoch(try_strptime(f[1] || lpad(f[2], 6, '0') || '+0800', '%Y%m%d%H%M%S%z')) AS BIGINT) END AS ev,
         CAST(floor(epoch(ts)) AS BIGINT) AS ts_s
  FROM m
)
SELECT *,
       CASE WHEN value IS NULL OR trim(value) = '' OR trim(value) = 'null' THEN 'empty'
            WHEN len(f) >= 13 AND ev IS NOT NULL AND TRY_CAST(f[5] AS DOUBLE) IS NOT NULL
                 AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL THEN 'usable'
            ELSE 'faulty' END AS kind
FROM c
"""

# Reference SQL: per five-minute arrival window, total, usable, faulty, empty and sent records.
FEED_QUALITY_SQL = f"""
WITH k AS ({_BUS_CSV_CLASSES_SQL})
SELECT make_timestamp((ts_s - (ts_s % 300)) * 1000000) AS window_start,
       count(*) AS total,
       count(*) FILTER (WHERE kind = 'usable') AS usable,
       count(*) FILTER (WHERE kind = 'faulty') AS faulty,
       count(*) FILTER (WHERE kind = 'empty') AS empty,
       count(*) FILTER (WHERE kind = 'usable' AND ts_s - ev < 900) AS sent
FROM k GROUP BY 1
"""

# Reference SQL: per ten-minute arrival window, the share of rejected records.
FEED_LOSS_SQL = f"""
WITH k AS ({_BUS_CSV_CLASSES_SQL}),
w AS (
  SELECT make_timestamp((ts_s - (ts_s % 600)) * 1000000) AS window_start, count(*) AS total,
         count(*) FILTER (WHERE kind <> 'usable' OR ts_s - ev >= 900) AS rejected
  FROM k GROUP BY 1
)
SELECT window_start, total, rejected, CAST(rejected AS DOUBLE) / total AS loss_rate,
       CAST(rejected AS DOUBLE) / total <= 0.005 AS healthy
FROM w
"""

# Reference SQL: bus records younger than 15 minutes at arrival (future times pass).
STALE_RECORDS_SQL = f"""
WITH k AS ({_BUS_CSV_CLASSES_SQL})
SELECT partition, "offset", ev AS event_time, ts_s - ev AS age_s
FROM k WHERE ev IS NOT NULL AND ts_s - ev < 900
"""

# Reference SQL: relayed fleet lines routed by the class code in their last field.
FLEET_RELAY_SQL = r"""
SELECT partition, "offset",
       CASE trim(string_split(value, ',')[-1])
            WHEN '16' THEN 'charterbus' WHEN '1' THEN 'coachbus' WHEN '64' THEN 'danger' WHEN '8' THEN 'driving'
            WHEN '256' THEN 'dumper' WHEN '4' THEN 'freight' WHEN '128' THEN 'others' END AS destination,
       value
FROM feed_messages
WHERE topic = 'fleet_relay' AND value IS NOT NULL AND trim(value) NOT IN ('', 'null')
  AND trim(string_split(value, ',')[-1]) IN ('16', '1', '64', '8', '256', '4', '128')
"""

# Reference SQL: the first 11 fields of bus CSV messages, typed.
BUS_PING_SINK_SQL = r"""
WITH m AS (
  SELECT partition, "offset",
         string_split(value, ',') AS f
  FROM feed_messages WHERE topic = 'bus_gps_csv' AND value IS NOT NULL AND trim(value) NOT IN ('', 'null')
)
SELECT partition, "offset",
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS fdate, f[2] AS ftime,
       f[3] AS company, f[4] AS device_id, TRY_CAST(f[5] AS DOUBLE) AS lng, TRY_CAST(f[6] AS DOUBLE) AS lat,
       TRY_CAST(f[7] AS DOUBLE) AS speed,
       CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS heading,
       CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS status,
       CASE WHEN regexp_full_match(f[10], '[+-]?[0-9]+') THEN TRY_CAST(f[10] AS INTEGER) END AS valid,
       f[11] AS route
FROM m WHERE len(f) >= 11
"""

# Reference SQL: every message with its hourly archive folder (local arrival time).
RAW_ARCHIVE_SQL = r"""
SELECT topic, partition, "offset",
       topic || '/' || strftime(make_timestamp(epoch_us(ts) + 28800000000), '%Y/%m/%d/%H') AS folder, value
FROM feed_messages
"""

# Reference SQL: taxi positions from one-element JSON arrays, per arrival day.
TAXI_JSON_DAILY_SQL = r"""
WITH m AS (
  SELECT ts, try(json_extract(value, '$[0]')) AS e FROM feed_messages
  WHERE topic = 'gps_taxi_json' AND try(json_type(value)) = 'ARRAY' AND try(json_array_length(value)) > 0
), t AS (
  SELECT trim(json_extract_string(e, '$.id')) AS vehicle_id,
         CAST(epoch(try_strptime(json_extract_string(e, '$.locationTime') || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS BIGINT) AS loc_time,
         TRY_CAST(json_extract_string(e, '$.longitude') AS DECIMAL(10,6)) AS lng,
         TRY_CAST(json_extract_string(e, '$.latitude') AS DECIMAL(10,6)) AS lat,
         TRY_CAST(json_extract_string(e, '$.driveSpeed') AS DECIMAL(38,18)) AS speed_raw,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.direction'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(e, '$.direction') AS INTEGER) END AS angle,
         CASE WHEN lower(json_extract_string(e, '$.carState')) = 'true' THEN 1 ELSE 0 END AS operation_status,
         CAST(floor(TRY_CAST(json_extract_string(e, '$.totalMileage') AS DOUBLE) / 1000) AS INTEGER) AS total_mileage,
         CAST(floor((epoch(ts) + 28800) / 86400) AS INTEGER) AS landing_dnum
  FROM m WHERE try(json_type(e)) = 'OBJECT'
), ok AS (
  SELECT vehicle_id, loc_time, lng, lat, CAST(speed_raw AS DECIMAL(4,1)) AS speed, angle, operation_status, total_mileage,
         1 AS is_validate, 440300 AS city, DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER) AS d
  FROM t
  WHERE coalesce(vehicle_id, '') <> '' AND loc_time IS NOT NULL AND loc_time <= 1712505600
    AND speed_raw IS NOT NULL AND speed_raw < 900
    AND lng BETWEEN 73.66 AND 135.05 AND lat BETWEEN 3.86 AND 53.55
    AND CAST(floor((loc_time + 28800) / 86400) AS INTEGER) = landing_dnum
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, loc_time
    ORDER BY lng, lat, speed, angle NULLS FIRST, operation_status, total_mileage NULLS FIRST) AS rn FROM ok
)
SELECT vehicle_id, loc_time, lng, lat, speed, angle, operation_status, total_mileage, is_validate, city,
       year(d) AS year, month(d) AS month, day(d) AS day
FROM r WHERE rn = 1
"""

# Reference SQL: decoded bus messages of type 2 as truncated pings with plate and route name.
BUS_DECODED_SQL = r"""
WITH m AS (
  SELECT value FROM feed_messages
  WHERE topic = 'bus_gps_decoded' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND trim(json_extract_string(value, '$.msgType')) = '2'
), t AS (
  SELECT json_extract_string(value, '$.productId') AS device_id,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.gpsTime'), '[+-]?[0-9]+')
              THEN CAST(floor(CAST(json_extract_string(value, '$.gpsTime') AS BIGINT) / 1000) AS BIGINT) END AS loc_time,
         CAST(trunc(TRY_CAST(json_extract_string(value, '$.longitude') AS DECIMAL(38,18)) * 1000000) / 1000000 AS DECIMAL(10,6)) AS lng,
         CAST(trunc(TRY_CAST(json_extract_string(value, '$.latitude') AS DECIMAL(38,18)) * 1000000) / 1000000 AS DECIMAL(10,6)) AS lat,
         CAST(trunc(TRY_CAST(json_extract_string(value, '$.speed') AS DOUBLE)) AS INTEGER) AS speed,
         CAST(trunc(TRY_CAST(json_extract_string(value, '$.direction') AS DOUBLE)) AS INTEGER) AS angle,
         json_extract_string(value, '$.routeId') AS route_id
  FROM m
), dev AS (SELECT device_id AS k, min(plate) AS plate FROM bus_devices WHERE device_id IS NOT NULL GROUP BY device_id),
rt AS (SELECT code AS k, min(name) AS name FROM route_codes WHERE kind = 'route' AND code IS NOT NULL GROUP BY code),
ok AS (
  SELECT t.device_id, coalesce(dev.plate, '-99') AS vehicle_id, loc_time, lng, lat, speed, angle,
         coalesce(rt.name, '-99') AS busline_name, 440300 AS city,
         DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER) AS d
  FROM t LEFT JOIN dev ON dev.k = t.device_id LEFT JOIN rt ON rt.k = t.route_id
  WHERE loc_time IS NOT NULL AND loc_time <= 1712505600
), r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, loc_time
    ORDER BY vehicle_id, lng NULLS FIRST, lat NULLS FIRST, speed NULLS FIRST, angle NULLS FIRST, busline_name) AS rn FROM ok
)
SELECT device_id, vehicle_id, loc_time, lng, lat, speed, angle, busline_name, city, year(d) AS year, month(d) AS month, day(d) AS day
FROM r WHERE rn = 1
"""

# Reference SQL: usable bus pings, the first seen per device and second.
POSITION_DEDUP_SQL = f"""
WITH k AS ({_BUS_CSV_CLASSES_SQL}),
u AS (
  SELECT f[4] AS device_id, ev AS loc_time, TRY_CAST(f[5] AS DOUBLE) AS lng, TRY_CAST(f[6] AS DOUBLE) AS lat,
         TRY_CAST(f[7] AS DOUBLE) AS speed, partition, "offset", ts
  FROM k WHERE kind = 'usable'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, loc_time
    ORDER BY ts, partition, "offset", lng, lat, speed NULLS FIRST) AS rn FROM u
)
SELECT device_id, loc_time, lng, lat, speed, partition, "offset" FROM r WHERE rn = 1
"""

# Reference SQL: fresh bus pings for the partner feed.
BUS_PARTNER_SQL = f"""
WITH k AS ({_BUS_CSV_CLASSES_SQL}),
u AS (SELECT * FROM k WHERE kind = 'usable' AND ts_s - ev < 900),
dev AS (SELECT device_id AS d, min(plate) AS plate FROM bus_devices WHERE device_id IS NOT NULL GROUP BY device_id),
rt AS (SELECT code AS c, min(name) AS name FROM route_codes WHERE kind = 'route' AND code IS NOT NULL GROUP BY code),
sr AS (SELECT code AS c, min(name) AS name FROM route_codes WHERE kind = 'subroute' AND code IS NOT NULL GROUP BY code)
SELECT "offset" AS topic_offset, partition, md5(dev.plate) AS plate_hash,
       coalesce(sr.name, rt.name, '') AS line_name,
       CAST(trunc(TRY_CAST(f[5] AS DECIMAL(38,18)) * 1000000) AS BIGINT) AS lng_micro,
       CAST(trunc(TRY_CAST(f[6] AS DECIMAL(38,18)) * 1000000) AS BIGINT) AS lat_micro,
       strftime(make_timestamp((ev + 28800) * 1000000), '%H%M%S') AS gps_time,
       TRY_CAST(f[7] AS DOUBLE) AS speed,
       CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS heading
FROM u LEFT JOIN dev ON dev.d = u.f[4]
       LEFT JOIN rt ON rt.c = nullif(u.f[11], '')
       LEFT JOIN sr ON sr.c = nullif(u.f[12], '')
"""

# Reference SQL: navigation track points thinned to five seconds; earliest message wins per key.
NAV_TRACK_SQL = r"""
WITH m AS (
  SELECT ts, partition, "offset", json_extract_string(value, '$.uid') AS uid, json_extract_string(value, '$.dataType') AS dt,
         json_extract(value, '$.gpsDatas') AS g
  FROM feed_messages WHERE topic = 'gps_nav_track' AND json_valid(value) AND json_type(value) = 'OBJECT'
), q AS (
  SELECT *, from_json(g, '["JSON"]') AS pts FROM m
  WHERE uid IS NOT NULL AND dt IS NOT NULL AND g IS NOT NULL AND json_type(g) = 'ARRAY'
), e AS (
  SELECT ts, partition, "offset", uid, dt, len(pts) AS n,
         list_min(list_transform(pts, lambda p: TRY_CAST(json_extract_string(p, '$.timestamp') AS BIGINT))) AS t0,
         unnest(pts) AS p, generate_subscripts(pts, 1) AS pos
  FROM q
), v AS (
  SELECT ts, partition, "offset", pos, uid AS vehicle_id,
         CASE WHEN regexp_full_match(trim(dt), '[+-]?[0-9]+') THEN TRY_CAST(trim(dt) AS INTEGER) END AS data_type,
         TRY_CAST(json_extract_string(p, '$.timestamp') AS BIGINT) AS loc_time, t0, n,
         TRY_CAST(json_extract_string(p, '$.longitude') AS DECIMAL(10,6)) AS lng,
         TRY_CAST(json_extract_string(p, '$.latitude') AS DECIMAL(10,6)) AS lat,
         TRY_CAST(json_extract_string(p, '$.speed') AS DECIMAL(38,18)) AS speed_raw,
         CASE WHEN regexp_full_match(json_extract_string(p, '$.angle'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(p, '$.angle') AS INTEGER) END AS angle
  FROM e
), ok AS (
  SELECT *, CAST(speed_raw AS DECIMAL(6,2)) AS speed, 440300 AS city,
         DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER) AS d
  FROM v
  WHERE (loc_time - t0) % 5 = 0 AND loc_time - t0 < 5 * n AND speed_raw < 900 AND loc_time <= 1712505600
    AND year(DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER)) >= 2019
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, loc_time
    ORDER BY ts, partition, "offset", pos, data_type NULLS FIRST, lng NULLS FIRST, lat NULLS FIRST, speed, angle NULLS FIRST) AS rn FROM ok
)
SELECT vehicle_id, data_type, loc_time, lng, lat, speed, angle, city, year(d) AS year, month(d) AS month, day(d) AS day
FROM r WHERE rn = 1
"""

# Reference SQL: ride-hail batch elements; earliest message's element wins per key.
RIDEHAIL_BATCH_SQL = r"""
WITH m AS (
  SELECT ts, partition, "offset", json_extract(value, '$.list') AS l
  FROM feed_messages WHERE topic = 'gps_ridehail_batch' AND json_valid(value) AND json_type(value) = 'OBJECT'
), q AS (SELECT *, from_json(l, '["JSON"]') AS els FROM m WHERE l IS NOT NULL AND json_type(l) = 'ARRAY'),
e AS (SELECT ts, partition, "offset", unnest(els) AS x, generate_subscripts(els, 1) AS pos FROM q),
v AS (
  SELECT ts, partition, "offset", pos,
         json_extract_string(x, '$.vehicleNo') AS vehicle_id,
         CASE WHEN regexp_full_match(json_extract_string(x, '$.positionTime'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(x, '$.positionTime') AS BIGINT) END AS loc_time,
         TRY_CAST(json_extract_string(x, '$.longitude') AS DECIMAL(38,18)) AS lng_raw,
         TRY_CAST(json_extract_string(x, '$.latitude') AS DECIMAL(38,18)) AS lat_raw,
         TRY_CAST(json_extract_string(x, '$.speed') AS DECIMAL(4,1)) AS speed,
         CASE WHEN regexp_full_match(json_extract_string(x, '$.direction'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(x, '$.direction') AS INTEGER) END AS angle,
         json_extract_string(x, '$.platformCode') AS company_code,
         json_extract_string(x, '$.bizStatus') AS biz,
         CASE WHEN regexp_full_match(json_extract_string(x, '$.elevation'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(x, '$.elevation') AS INTEGER) END AS altitude,
         CASE WHEN regexp_full_match(json_extract_string(x, '$.positionType'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(x, '$.positionType') AS INTEGER) END AS position_type,
         coalesce(json_extract_string(x, '$.orderId'), '-99') AS order_id
  FROM e
), ok AS (
  SELECT *, CAST(lng_raw AS DECIMAL(10,6)) AS lng, CAST(lat_raw AS DECIMAL(10,6)) AS lat,
         CASE WHEN biz IN ('1', '2') THEN 1 WHEN biz IN ('3', '4') THEN 0 ELSE -99 END AS operation_status,
         440300 AS city, DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER) AS d
  FROM v
  WHERE loc_time IS NOT NULL AND year(DATE '1970-01-01' + CAST(floor((loc_time + 28800) / 86400) AS INTEGER)) >= 1972
    AND lng_raw IS NOT NULL AND lat_raw IS NOT NULL AND lng_raw <> 0 AND lat_raw <> 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, loc_time
    ORDER BY ts, partition, "offset", pos, lng, lat, speed NULLS FIRST, angle NULLS FIRST, company_code NULLS FIRST,
             operation_status, altitude NULLS FIRST, position_type NULLS FIRST, order_id) AS rn FROM ok
)
SELECT vehicle_id, loc_time, lng, lat, speed, angle, company_code, operation_status, altitude, position_type, order_id,
       city, year(d) AS year, month(d) AS month, day(d) AS day
FROM r WHERE rn = 1
"""

# Reference SQL: silences of at least 30 minutes per topic, including the one up to 2024-04-08 +08:00.
SILENCE_ALERTS_SQL = r"""
WITH d AS (SELECT DISTINCT topic, ts FROM feed_messages),
n AS (SELECT topic, ts, lead(ts) OVER (PARTITION BY topic ORDER BY ts) AS nxt FROM d)
SELECT topic, timezone('UTC', ts) AS silent_from, timezone('UTC', ts + INTERVAL 30 MINUTE) AS alert_at, timezone('UTC', nxt) AS resumed_at
FROM n
WHERE epoch_us(coalesce(nxt, TIMESTAMPTZ '2024-04-08 00:00:00+08:00')) - epoch_us(ts) >= 1800000000
"""
