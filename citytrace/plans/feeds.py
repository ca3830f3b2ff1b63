"""Jobs over other landed text feeds: fare taps, bikes, detectors, weather,
the camera register, checkpoint plate reads and their time texts.

All of them decode raw bytes per line (UTF-8, else GBK), split, validate and
type in one projection, then deduplicate on the table key with one partially
aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.config import AS_OF, CITY_CODE, FARE_TYPE_BY_LABEL, LOCK_STATUS_BY_LABEL, PLATE_HEAD, PROVINCE_CHAR, ZONE, local_epoch
from citytrace.functions import pseudonym
from citytrace.functions.geo import gcj_to_wgs
from citytrace.functions.text import blank, code_book, fence, field, fields, pad_left_keep
from citytrace.functions.times import epoch_to_local, local_date_int, local_text_to_epoch, with_local_parts
from citytrace.operators.dedup import keep_least
from citytrace.sources.charset import decode_lines
from citytrace.sources.tables import feed_lines


def landed(spark: SparkSession, data_dir: str, prefix: str, with_bytes: bool = False) -> DataFrame:
    """Decoded lines under a path prefix: `path, line`, and the original bytes as `value` if asked for."""
    lines = decode_lines(feed_lines(spark, data_dir, prefix))
    return lines.select("path", F.col("text").alias("line"), *(["value"] if with_bytes else []))


def _carried(df: DataFrame) -> list[str]:
    """What parsed rows keep of their landed line."""
    return [c for c in ("path", "line", "value") if c in df.columns]


# ---------------------------------------------------------------- fare taps

FARE_COLUMNS = [
    "card_id", "trans_type", "trans_time", "trans_value", "dev_no", "company_line",
    "line_station", "vehicle_id", "city", "year", "month", "day",
]


def parse_fare_taps(lines: DataFrame, as_of_epoch: int, zone: str = ZONE, city: int = CITY_CODE) -> DataFrame:
    """Typed fare taps with a `reason` (null when accepted)."""
    f = fields(F.col("line"), trim=True)
    df = lines.withColumn("_f", f)
    f = F.col("_f")
    trans_type = code_book(field(f, 2), FARE_TYPE_BY_LABEL, -99)
    veh = field(f, 8)
    bus_like = trans_type.isin(3, 4)
    df = df.select(
        *_carried(df),
        "_f",
        field(f, 0).alias("card_id"),
        trans_type.alias("trans_type"),
        local_text_to_epoch(field(f, 1), "yyyyMMddHHmmss", zone).alias("trans_time"),
        field(f, 3).try_cast("int").alias("trans_value"),
        field(f, 5).alias("dev_no"),
        field(f, 6).alias("company_line"),
        field(f, 7).alias("line_station"),
        F.when(bus_like & ~veh.startswith(PROVINCE_CHAR), F.concat(F.lit(PLATE_HEAD), veh)).otherwise(veh).alias("vehicle_id"),
        F.lit(city).alias("city"),
    )
    df = with_local_parts(df, "trans_time", zone)
    any_blank = F.lit(False)
    for i in (0, 1, 2, 6, 7, 8):
        any_blank = any_blank | blank(field(F.col("_f"), i))
    df = fence(df.withColumn("_blank", any_blank).withColumn("_n", F.size("_f")).drop("_f"))
    reason = (
        F.when(F.col("_n") < 11, "short")
        .when(F.col("_blank"), "blank_field")
        .when(F.col("trans_time").isNull(), "bad_time")
        .when(F.col("trans_time") > F.lit(as_of_epoch), "future")
        .when(F.col("trans_value").isNull(), "bad_number")
    )
    return df.withColumn("reason", reason).drop("_blank", "_n")


def fare_tap_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Fare-card taps: typed, type-coded, bus plates completed, one row per tap key."""
    parsed = parse_fare_taps(landed(spark, data_dir, "/origin/card/fare/"), local_epoch(as_of))
    ok = parsed.filter(F.col("reason").isNull()).select(*FARE_COLUMNS)
    return keep_least(ok, ["card_id", "trans_time", "vehicle_id", "trans_type"], FARE_COLUMNS)


def fare_serving_copy(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Serving copy of fare taps: card pseudonym, local date and time keys, load date, bus plate prefix."""
    return with_tap_keys(fare_tap_std(spark, data_dir, as_of), as_of)


def with_tap_keys(taps: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Standard fare taps in the layout of their serving copy."""
    local = epoch_to_local(F.col("trans_time"))
    load_date = int(as_of[:10].replace("-", ""))
    return taps.select(
        "card_id",
        pseudonym.md5_16(F.col("card_id")).alias("encry_id"),
        "trans_type",
        "trans_time",
        local_date_int(local).alias("fdate"),
        F.date_format(local, "HHmmss").alias("ftime"),
        F.lit(load_date).alias("load_date"),
        "trans_value",
        "vehicle_id",
        F.when(F.col("trans_type").isin(3, 4), pseudonym.plate_prefix(F.col("vehicle_id"))).otherwise(F.lit("")).alias(
            "license_prefix"
        ),
    )


# ---------------------------------------------------------------- bikes

BIKE_LOCK_COLUMNS = ["bike_id", "loc_time", "lng", "lat", "order_no", "lock_status"]


def parse_bike_locks(lines: DataFrame, as_of_epoch: int, zone: str = ZONE) -> DataFrame:
    """Lock and unlock events from SQL dump lines, with a `reason` (null when accepted)."""
    line = F.col("line")
    is_insert = line.startswith("INSERT INTO") & line.contains("VALUES (")
    body = F.regexp_extract(line, r"VALUES \((.*)\)", 1)
    # Split on commas outside single quotes, then strip the quotes.
    parts = F.split(body, r",(?=(?:[^']*'[^']*')*[^']*$)")
    vals = F.transform(parts, lambda v: F.regexp_replace(F.trim(v), r"^'(.*)'$", "$1"))
    df = lines.withColumn("_v", vals)
    v = F.col("_v")
    loc_time = local_text_to_epoch(field(v, 1), "yyyy-M-d H:m:s", zone)
    df = df.select(
        *_carried(df),
        is_insert.alias("_ins"),
        F.size("_v").alias("_n"),
        F.trim(field(v, 0)).alias("bike_id"),
        loc_time.alias("loc_time"),
        field(v, 3).try_cast("decimal(10,6)").alias("lng"),
        field(v, 2).try_cast("decimal(10,6)").alias("lat"),
        field(v, 4).alias("order_no"),
        code_book(field(v, 5), LOCK_STATUS_BY_LABEL, -99).alias("lock_status"),
    )
    df = fence(df)
    reason = (
        F.when(~F.col("_ins"), "not_insert")
        .when(F.col("_n") < 6, "short")
        .when(F.col("loc_time").isNull(), "bad_time")
        .when(F.col("loc_time") > F.lit(as_of_epoch), "future")
    )
    return df.withColumn("reason", reason).drop("_ins", "_n")


def bike_lock_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Bike lock and unlock events, one row per (bike_id, loc_time)."""
    parsed = parse_bike_locks(landed(spark, data_dir, "/origin/bike/lock/"), local_epoch(as_of))
    ok = parsed.filter(F.col("reason").isNull()).select(*BIKE_LOCK_COLUMNS)
    return keep_least(ok, ["bike_id", "loc_time"], BIKE_LOCK_COLUMNS)


BIKE_POSITION_COLUMNS = ["bike_id", "operator", "bike_type", "loc_time", "lng", "lat"]


def parse_bike_positions(lines: DataFrame, operator: int = 1) -> DataFrame:
    """Bike positions in WGS-84 (converted from GCJ-02), with a `reason` (null when accepted)."""
    f = fields(F.col("line"), trim=True)
    df = lines.withColumn("_f", f)
    f = F.col("_f")
    g_lng = field(f, 6).try_cast("double")
    g_lat = field(f, 7).try_cast("double")
    df = df.select(
        *_carried(df),
        F.size("_f").alias("_n"),
        field(f, 3).alias("bike_id"),
        F.lit(operator).alias("operator"),
        field(f, 2).try_cast("int").alias("bike_type"),
        local_text_to_epoch(field(f, 0), "yyyy-MM-dd'T'HH:mm:ss").alias("loc_time"),
        g_lng.alias("_glng"),
        g_lat.alias("_glat"),
    )
    w_lng, w_lat = gcj_to_wgs(F.col("_glng"), F.col("_glat"))
    reason = F.when(F.col("_n") < 8, "short").when(blank(F.col("bike_id")), "blank_field").when(F.col("loc_time").isNull(), "bad_time")
    return fence(df).select(
        *_carried(df), "bike_id", "operator", "bike_type", "loc_time", w_lng.alias("lng"), w_lat.alias("lat"), reason.alias("reason")
    )


def bike_position_std(spark: SparkSession, data_dir: str, operator: int = 1) -> DataFrame:
    """Bike positions in WGS-84, one row per (bike_id, loc_time)."""
    parsed = parse_bike_positions(landed(spark, data_dir, "/origin/bike/position/"), operator)
    return keep_least(parsed.filter(F.col("reason").isNull()), ["bike_id", "loc_time"], BIKE_POSITION_COLUMNS)


# ---------------------------------------------------------------- road detectors

DETECTOR_MEASURES = {"headway": 16, "speed": 19, "occupancy": 22, "interval": 25, "length": 28}


def accepted_detector_records(lines: DataFrame, zone: str = ZONE) -> DataFrame:
    """Typed 37-field detector records, without faulty ones.

    `present` lists the size classes with vehicles as `size` (1 to 5) and `n`.
    """
    df = lines.withColumn("_f", fields(F.col("line"), trim=True))
    f = F.col("_f")
    counts = [field(f, 5 + k).try_cast("int") for k in range(5)]
    meas = {k: field(f, i).try_cast("double") for k, i in DETECTOR_MEASURES.items()}
    rec_time = local_text_to_epoch(field(f, 0), "yyyy-MM-dd HH:mm:ss", zone)
    bad = F.size(f) < 37
    for c in counts:
        bad = bad | c.isNull()
    for c in meas.values():
        bad = bad | c.isNull()
    bad = bad | rec_time.isNull() | (meas["speed"] < 0) | (meas["occupancy"] >= 100000)
    classes = F.array(*[F.struct(F.lit(k + 1).alias("size"), counts[k].alias("n")) for k in range(5)])
    present = F.filter(classes, lambda s: s["n"] > 0)
    return fence(
        df.select(
            *_carried(df),
            bad.alias("_bad"),
            field(f, 1).alias("detector_fid"),
            field(f, 3).alias("lane_fid"),
            rec_time.alias("record_time"),
            *[c.alias(k) for k, c in meas.items()],
            present.alias("present"),
        )
    ).filter(~F.col("_bad")).drop("_bad")


def parse_detector_records(lines: DataFrame, zone: str = ZONE) -> DataFrame:
    """One row per vehicle size class present in a 37-field detector record.

    With no class present the record gives one row of size -1; with several,
    the five measures are zero (they cannot be split by class).
    """
    df = accepted_detector_records(lines, zone)
    several = F.size("present") >= 2
    sizes = F.when(F.size("present") == 0, F.array(F.lit(-1))).otherwise(F.transform("present", lambda s: s["size"]))
    df = df.withColumn("vehicle_size", F.explode(sizes))
    for k in DETECTOR_MEASURES:
        df = df.withColumn(k, F.when(several, F.lit(0.0)).otherwise(F.col(k)))
    local = epoch_to_local(F.col("record_time"), zone)
    uuid = F.md5(F.concat_ws("\u0001", F.col("path"), F.col("line"), F.col("vehicle_size").cast("string")))
    return df.select(
        uuid.alias("uuid"),
        "detector_fid",
        F.hour(local).alias("hh"),
        F.minute(local).alias("mm"),
        "lane_fid",
        "vehicle_size",
        *DETECTOR_MEASURES,
        "record_time",
    )


def detector_record_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road detector records exploded to one row per vehicle size class present."""
    return parse_detector_records(landed(spark, data_dir, "/origin/road/detector/"))


def recent_readings(records: DataFrame, as_of_epoch: int, span: int = 60) -> DataFrame:
    """Readings in `[as_of - span, as_of)`, in time order."""
    return (
        records.filter((F.col("record_time") >= as_of_epoch - span) & (F.col("record_time") < as_of_epoch))
        .select("detector_fid", "lane_fid", "vehicle_size", "record_time", "speed", "occupancy")
        .orderBy("record_time", "detector_fid", "lane_fid", "vehicle_size")
    )


def recent_lane_readings(spark: SparkSession, data_dir: str, as_of: str = "2024-04-02 08:30:00", span: int = 60) -> DataFrame:
    """Detector lane readings of the last minute before `as_of`, in time order."""
    return recent_readings(detector_record_std(spark, data_dir), local_epoch(as_of), span)


# ---------------------------------------------------------------- weather

WEATHER_MEASURES = [
    "t", "slp", "wspd", "wdir", "rhsfc", "rain_1m", "rain_6m", "rain_12m", "rain_30m", "rain_1h",
    "rain_2h", "rain_3h", "rain_6h", "rain_12h", "rain_24h", "rain_48h", "rain_72h", "visibility",
]
WEATHER_COLUMNS = ["grid_fid", "fdate", "slot"] + WEATHER_MEASURES


def parse_weather(lines: DataFrame, as_of_epoch: int, zone: str = ZONE) -> DataFrame:
    """Gridded weather lines, typed, with a `reason` (null when accepted)."""
    df = lines.withColumn("_f", fields(F.col("line"), trim=True))
    f = F.col("_f")
    date = field(f, 1)
    date_ok = (
        (F.length(date) == 8) & local_text_to_epoch(date, "yyyyMMdd", zone).isNotNull()
    ) | ((F.length(date) == 10) & local_text_to_epoch(date, "yyyyMMddHH", zone).isNotNull())
    slot = field(f, 2).try_cast("int")
    vals = [field(f, 3 + i).try_cast("double") for i in range(len(WEATHER_MEASURES))]
    shape_ok = (F.size(f) == 21) & ~F.array_contains(f, "") & date_ok & slot.between(1, 288)
    df = fence(
        df.select(
            *_carried(df),
            F.coalesce(shape_ok, F.lit(False)).alias("_ok"),
            field(f, 0).alias("grid_fid"),
            F.substring(date, 1, 8).try_cast("int").alias("fdate"),
            slot.alias("slot"),
            *[v.alias(n) for v, n in zip(vals, WEATHER_MEASURES)],
        )
    )
    # Every measure must be numeric: one null test over the array of them.
    measures_ok = ~F.exists(F.array(*[F.col(n) for n in WEATHER_MEASURES]), lambda x: x.isNull())
    start = local_text_to_epoch(F.col("fdate").cast("string"), "yyyyMMdd", zone) + (F.col("slot") - 1) * 300
    reason = (
        F.when(~F.col("_ok"), "bad_shape")
        .when(~measures_ok, "bad_number")
        .when(start.isNull(), "bad_time")
        .when(start > F.lit(as_of_epoch), "future")
    )
    return df.withColumn("reason", reason).drop("_ok")


def weather_grid_std(spark: SparkSession, data_dir: str, as_of: str = AS_OF, zone: str = ZONE) -> DataFrame:
    """Gridded weather: one row per (grid_fid, fdate, slot) with 18 measures."""
    parsed = parse_weather(landed(spark, data_dir, "/origin/weather/grid/"), local_epoch(as_of, zone), zone)
    return keep_least(parsed.filter(F.col("reason").isNull()), ["grid_fid", "fdate", "slot"], WEATHER_COLUMNS)


# ---------------------------------------------------------------- camera register

CAMERA_COLUMNS = ["camera_id", "name", "lng", "lat", "direction", "install_date", "city"]


def camera_register_load(spark: SparkSession, data_dir: str, city: int = CITY_CODE) -> DataFrame:
    """The enforcement-camera register as a typed table under a fixed city partition."""
    lines = landed(spark, data_dir, "/origin/register/camera/camera_register.csv")
    f = F.split(F.col("line"), ",", -1)
    df = lines.withColumn("_f", f).filter((F.size("_f") >= 6) & (F.trim(field(F.col("_f"), 0)) != "camera_id"))
    f = F.col("_f")
    df = df.select(
        field(f, 0).alias("camera_id"),
        field(f, 1).alias("name"),
        field(f, 2).try_cast("double").alias("lng"),
        field(f, 3).try_cast("double").alias("lat"),
        field(f, 4).alias("direction"),
        F.try_to_date(field(f, 5), "yyyy-MM-dd").alias("install_date"),
        F.lit(city).alias("city"),
    )
    return keep_least(df, ["camera_id"], CAMERA_COLUMNS)


# ---------------------------------------------------------------- time texts and plate reads

_TIME_TEMPLATE = "1971-01-01 00:00:00"


def repair_time_text(raw: Column, zone: str = ZONE) -> tuple[Column, Column]:
    """(repaired text, epoch seconds): cut over-long text to 19 characters, complete short text
    with the tail of `1971-01-01 00:00:00`; a valid text is kept."""
    valid = local_text_to_epoch(raw, "yyyy-MM-dd HH:mm:ss", zone).isNotNull() & (F.length(raw) == 19)
    n = F.length(raw)
    completed = F.concat(raw, F.substring(F.lit(_TIME_TEMPLATE), n + 1, F.lit(len(_TIME_TEMPLATE))))
    repaired = F.when(valid, raw).when(n > 19, F.substring(raw, 1, 19)).otherwise(completed)
    return repaired, local_text_to_epoch(repaired, "yyyy-MM-dd HH:mm:ss", zone)


def timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct checkpoint pass-time text, repaired to `yyyy-MM-dd HH:mm:ss` with its epoch."""
    lines = landed(spark, data_dir, "/origin/plate/checkpoint/")
    f = F.split(F.col("line"), ",", -1)
    raw = lines.withColumn("_f", f).filter(F.size("_f") >= 29).select(F.trim(field(F.col("_f"), 28)).alias("_raw_t")).distinct()
    repaired, epoch = repair_time_text(F.col("_raw_t"))
    return raw.select(F.col("_raw_t").alias("raw"), repaired.alias("repaired"), epoch.alias("epoch"))


PLATE_READ_COLUMNS = [
    "id", "vehicle_fid", "encry_id", "recognition_time", "upload_time", "detector_id", "lane_fid", "speed",
    "vehicle_type", "plate_type", "illegal_type", "degree_of_confidence", "plate_color", "drive_dir",
    "crossing_type", "capture_address",
]


def _or_default(c: Column) -> Column:
    return F.when(blank(c), F.lit("-99")).otherwise(F.trim(c))


def _plate_reads(df: DataFrame, pick: dict[str, int], min_fields: int) -> DataFrame:
    """Typed plate reads from the fields `_f` (null for foreign lines), with a `reason`."""
    f = F.col("_f")
    df = df.withColumn("_n", F.coalesce(F.size("_f"), F.lit(0)))
    g = {k: field(f, i) for k, i in pick.items()}
    for k in ("pass", "save"):
        df = df.withColumn(f"_{k}", F.trim(g[k]))
    df = df.withColumn("_raw_t", F.col("_pass"))
    pass_txt, pass_epoch = repair_time_text(F.col("_raw_t"))
    df = df.withColumn("recognition_time", pass_epoch).withColumn("_raw_t", F.col("_save"))
    _, save_epoch = repair_time_text(F.col("_raw_t"))
    plate = F.trim(g["plate"])
    out = df.select(
        *_carried(df),
        "_n",
        _or_default(g["id"]).alias("id"),
        plate.alias("vehicle_fid"),
        pseudonym.structured(plate).alias("encry_id"),
        "recognition_time",
        save_epoch.alias("upload_time"),
        pad_left_keep(_or_default(g["detector"]), 8).alias("detector_id"),
        _or_default(g["lane"]).alias("lane_fid"),
        F.coalesce(g["speed"].try_cast("double"), F.lit(-99.0)).alias("speed"),
        _or_default(g["vehicle_type"]).alias("vehicle_type"),
        _or_default(g["plate_type"]).alias("plate_type"),
        _or_default(g.get("status", F.lit(None))).alias("illegal_type"),
        F.coalesce(g["confidence"].try_cast("int"), F.lit(-99)).alias("degree_of_confidence"),
        _or_default(g["plate_color"]).alias("plate_color"),
        _or_default(g["direction"]).alias("drive_dir"),
        _or_default(g.get("crossing", F.lit(None))).alias("crossing_type"),
        _or_default(g["address"]).alias("capture_address"),
    )
    out = fence(out)
    reason = (
        F.when(F.col("_n") < min_fields, "short")
        .when(F.coalesce(F.char_length("vehicle_fid"), F.lit(0)) <= 5, "bad_plate")
        .when(F.col("recognition_time").isNull(), "bad_time")
    )
    return out.withColumn("reason", reason).drop("_n")


def _one_per_pass(parsed: DataFrame) -> DataFrame:
    return keep_least(parsed.filter(F.col("reason").isNull()), ["vehicle_fid", "recognition_time"], PLATE_READ_COLUMNS)


def parse_plate_reads(lines: DataFrame) -> DataFrame:
    """69-field checkpoint plate reads: brace blobs removed, 14 fields picked, times repaired."""
    clean = F.regexp_replace(F.col("line"), r"\{[^}]*\}", "")
    df = lines.withColumn("_f", F.split(clean, ",", -1))
    pick = {
        "speed": 8, "lane": 16, "id": 22, "pass": 28, "plate_type": 30, "plate": 33, "save": 34, "status": 38,
        "direction": 51, "plate_color": 53, "detector": 56, "vehicle_type": 58, "address": 61, "confidence": 68,
    }
    return _plate_reads(df, pick, 69)


def plate_read_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint plate reads with padded detectors and hashed plates, one row per (plate, pass time)."""
    return _one_per_pass(parse_plate_reads(landed(spark, data_dir, "/origin/plate/checkpoint/")))


def parse_plate_reads_bs(lines: DataFrame) -> DataFrame:
    """Backspace-separated checkpoint plate reads; lines without a brace blob are foreign."""
    ours = F.col("line").contains("{") & F.col("line").contains("}")
    df = lines.withColumn("_f", F.when(ours, F.split(F.col("line"), "\u0008", -1)))
    pick = {
        "id": 0, "detector": 1, "plate": 9, "plate_color": 10, "plate_type": 11, "confidence": 12, "direction": 13,
        "lane": 34, "speed": 36, "address": 41, "pass": 43, "save": 46, "vehicle_type": 54, "crossing": 69,
    }
    return _plate_reads(df, pick, 70)


def plate_read_bs_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backspace-separated checkpoint plate reads in the plate-read table layout."""
    return _one_per_pass(parse_plate_reads_bs(landed(spark, data_dir, "/origin/plate/checkpoint_bs/")))


# Reference SQL (DuckDB): gridded weather, one row per grid, date and slot.
WEATHER_GRID_SQL = r"""
WITH l AS (
  SELECT list_transform(string_split(regexp_replace(trim(try(decode(value))), '(\s*,\s*)+$', ''), ','), lambda x: trim(x)) AS f
  FROM feed_lines WHERE starts_with(path, '/origin/weather/grid/')
), v AS (
  SELECT f, CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS slot,
         list_transform(f[4:21], lambda x: TRY_CAST(x AS DOUBLE)) AS m
  FROM l WHERE f IS NOT NULL
), ok AS (
  SELECT f[1] AS grid_fid, CAST(substr(f[2], 1, 8) AS INTEGER) AS fdate, slot, m FROM v
  WHERE len(f) = 21 AND NOT list_contains(f, '')
    AND ((length(f[2]) = 8 AND try_strptime(f[2], '%Y%m%d') IS NOT NULL)
         OR (length(f[2]) = 10 AND try_strptime(f[2], '%Y%m%d%H') IS NOT NULL))
    AND slot BETWEEN 1 AND 288 AND list_count(m) = 18
    AND epoch(strptime(substr(f[2], 1, 8) || '+0800', '%Y%m%d%z')) + (slot - 1) * 300 <= 1712505600
), r AS (
  SELECT *, row_number() OVER (PARTITION BY grid_fid, fdate, slot ORDER BY m) AS rn FROM ok
)
SELECT grid_fid, fdate, slot, m[1] AS t, m[2] AS slp, m[3] AS wspd, m[4] AS wdir, m[5] AS rhsfc, m[6] AS rain_1m,
       m[7] AS rain_6m, m[8] AS rain_12m, m[9] AS rain_30m, m[10] AS rain_1h, m[11] AS rain_2h, m[12] AS rain_3h,
       m[13] AS rain_6h, m[14] AS rain_12h, m[15] AS rain_24h, m[16] AS rain_48h, m[17] AS rain_72h, m[18] AS visibility
FROM r WHERE rn = 1
"""

# Reference SQL: detector records exploded to one row per size class present.
DETECTOR_RECORDS_SQL = r"""
WITH l AS (
  SELECT path, try(decode(value)) AS line FROM feed_lines WHERE starts_with(path, '/origin/road/detector/')
), f AS (
  SELECT path, line, list_transform(string_split(trim(line), ','), lambda x: trim(x)) AS f FROM l WHERE line IS NOT NULL
), t AS (
  SELECT path, line, f[2] AS detector_fid, f[4] AS lane_fid,
         CAST(epoch(try_strptime(f[1] || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS BIGINT) AS record_time,
         list_transform(f[6:10], lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS INTEGER) END) AS c,
         TRY_CAST(f[17] AS DOUBLE) AS headway, TRY_CAST(f[20] AS DOUBLE) AS speed, TRY_CAST(f[23] AS DOUBLE) AS occupancy,
         TRY_CAST(f[26] AS DOUBLE) AS "interval", TRY_CAST(f[29] AS DOUBLE) AS length, len(f) AS n
  FROM f
), ok AS (
  SELECT *, list_filter([1, 2, 3, 4, 5], lambda k: c[k] > 0) AS sizes FROM t
  WHERE n >= 37 AND list_count(c) = 5 AND headway IS NOT NULL AND speed IS NOT NULL AND occupancy IS NOT NULL
    AND "interval" IS NOT NULL AND length IS NOT NULL AND record_time IS NOT NULL AND speed >= 0 AND occupancy < 100000
), e AS (
  SELECT *, len(sizes) >= 2 AS several, unnest(CASE WHEN len(sizes) = 0 THEN [-1] ELSE sizes END) AS vehicle_size FROM ok
), lt AS (SELECT *, make_timestamp((record_time + 28800) * 1000000) AS ts FROM e)
SELECT md5(path || chr(1) || line || chr(1) || CAST(vehicle_size AS VARCHAR)) AS uuid, detector_fid,
       hour(ts) AS hh, minute(ts) AS mm, lane_fid, vehicle_size,
       CASE WHEN several THEN 0.0 ELSE headway END AS headway, CASE WHEN several THEN 0.0 ELSE speed END AS speed,
       CASE WHEN several THEN 0.0 ELSE occupancy END AS occupancy, CASE WHEN several THEN 0.0 ELSE "interval" END AS "interval",
       CASE WHEN several THEN 0.0 ELSE length END AS length, record_time
FROM lt
"""

# Reference SQL: distinct pass-time texts repaired to yyyy-MM-dd HH:mm:ss with their epoch.
TIMESTAMP_REPAIR_SQL = r"""
WITH r AS (
  SELECT DISTINCT trim(string_split(try(decode(value)), ',')[29]) AS raw FROM feed_lines
  WHERE starts_with(path, '/origin/plate/checkpoint/') AND len(string_split(try(decode(value)), ',')) >= 29
), p AS (
  SELECT raw,
         CASE WHEN length(raw) = 19 AND try_strptime(raw, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN raw
              WHEN length(raw) > 19 THEN substr(raw, 1, 19)
              ELSE raw || substr('1971-01-01 00:00:00', length(raw) + 1) END AS repaired
  FROM r
)
SELECT raw, repaired, CAST(epoch(try_strptime(repaired || ' +0800', '%Y-%m-%d %H:%M:%S %z')) AS BIGINT) AS epoch FROM p
"""

# Reference SQL: detector lane readings in [2024-04-02 08:29:00, 08:30:00) +08:00.
RECENT_LANE_READINGS_SQL = f"""
SELECT detector_fid, lane_fid, vehicle_size, record_time, speed, occupancy
FROM ({DETECTOR_RECORDS_SQL})
WHERE record_time >= 1712017740 AND record_time < 1712017800
ORDER BY record_time, detector_fid, lane_fid, vehicle_size
"""

# Reference SQL: fare-card taps, typed, coded, bus plates completed, one row per tap key.
FARE_TAPS_SQL = r"""
WITH l AS (
  SELECT list_transform(string_split(trim(try(decode(value))), ','), lambda x: trim(x)) AS f
  FROM feed_lines WHERE starts_with(path, '/origin/card/fare/')
), t AS (
  SELECT f[1] AS card_id,
         CASE f[3] WHEN '地铁入站' THEN 1 WHEN '地铁出站' THEN 2 WHEN '巴士' THEN 3 WHEN '二维码巴士' THEN 4 ELSE -99 END AS trans_type,
         CAST(epoch(try_strptime(f[2] || '+0800', '%Y%m%d%H%M%S%z')) AS BIGINT) AS trans_time,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS trans_value,
         f[6] AS dev_no, f[7] AS company_line, f[8] AS line_station, f[9] AS veh, f
  FROM l WHERE f IS NOT NULL
), ok AS (
  SELECT card_id, trans_type, trans_time, trans_value, dev_no, company_line, line_station,
         CASE WHEN trans_type IN (3, 4) AND NOT starts_with(veh, '粤') THEN '粤B' || veh ELSE veh END AS vehicle_id,
         440300 AS city, DATE '1970-01-01' + CAST(floor((trans_time + 28800) / 86400) AS INTEGER) AS d
  FROM t
  WHERE len(f) >= 11 AND coalesce(f[1], '') <> '' AND coalesce(f[2], '') <> '' AND coalesce(f[3], '') <> ''
    AND coalesce(f[7], '') <> '' AND coalesce(f[8], '') <> '' AND coalesce(f[9], '') <> ''
    AND trans_time IS NOT NULL AND trans_time <= 1712505600 AND trans_value IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY card_id, trans_time, vehicle_id, trans_type
                               ORDER BY trans_value, dev_no NULLS FIRST, company_line, line_station) AS rn FROM ok
)
SELECT card_id, trans_type, trans_time, trans_value, dev_no, company_line, line_station, vehicle_id, city,
       year(d) AS year, month(d) AS month, day(d) AS day
FROM r WHERE rn = 1
"""

# Reference SQL: serving copy of fare taps (card pseudonym, date and time keys, load date, plate prefix).
FARE_SERVING_SQL = f"""
WITH t AS ({FARE_TAPS_SQL}), l AS (SELECT *, make_timestamp((trans_time + 28800) * 1000000) AS lt FROM t)
SELECT card_id, substr(md5(card_id), 9, 16) AS encry_id, trans_type, trans_time,
       CAST(strftime(lt, '%Y%m%d') AS INTEGER) AS fdate, strftime(lt, '%H%M%S') AS ftime, 20240408 AS load_date,
       trans_value, vehicle_id, CASE WHEN trans_type IN (3, 4) THEN substr(vehicle_id, 1, 2) ELSE '' END AS license_prefix
FROM l
"""
