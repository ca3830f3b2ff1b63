"""Traffic measures over the standard tables: congestion per grid cell, detector flows,
travel times between checkpoints and standing shared bikes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citytrace.config import AS_OF, CITY_CODE, LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN, local_epoch
from citytrace.functions.text import fields
from citytrace.functions.times import epoch_to_local, five_minute_slot, local_date_int
from citytrace.operators.ordered import with_previous
from citytrace.plans.feeds import accepted_detector_records, bike_lock_std, landed, plate_read_bs_std, plate_read_std
from citytrace.plans.positions import (
    NAVIGATION_PINGS_SQL,
    RIDEHAIL_PINGS_SQL,
    TAXI_PINGS_SQL,
    navigation_gps_std,
    ridehail_gps_std,
    taxi_gps_std,
)

UNKNOWN_DETECTOR = "00000-99"
"""Detector id of plate reads that name no detector."""

HOUR = 3600
DAY = 86400


def _cell(per_degree: int) -> list[Column]:
    """Column and row of the grid cell that holds a position."""
    return [F.floor(F.col(c) * per_degree).cast("int").alias(f"cell_{axis}") for c, axis in (("lng", "x"), ("lat", "y"))]


# ---------------------------------------------------------------- congestion


def congestion(pings: DataFrame, free_percent: int = 85) -> DataFrame:
    """Mean speed of the vehicles in each cell of 0.01 degrees and five-minute slot, against the cell's free speed.

    Each vehicle counts once a slot, with its mean speed there. The free speed is the
    least slot speed that `free_percent` % of the cell's slots do not exceed. Pings are
    summed up by vehicle and slot before cells meet, so a busy cell is one row a slot.
    """
    local = epoch_to_local(F.col("loc_time"))
    slot = ["cell_x", "cell_y", "fdate", "period"]
    placed = pings.select(*_cell(100), local_date_int(local).alias("fdate"), five_minute_slot(local).alias("period"), "vehicle_id", "speed")
    per_vehicle = placed.groupBy(*slot, "vehicle_id").agg((F.sum("speed").cast("double") / F.count("speed")).alias("speed"))
    slots = per_vehicle.groupBy(*slot).agg(F.count(F.lit(1)).alias("vehicles"), F.avg("speed").alias("speed"))
    cell = Window.partitionBy("cell_x", "cell_y")
    slots = slots.withColumn("place", F.row_number().over(cell.orderBy("speed"))).withColumn("of", F.count(F.lit(1)).over(cell))
    free = F.max(F.when(F.col("place") == F.ceil(F.col("of") * free_percent / 100), F.col("speed"))).over(cell)
    return slots.withColumn("free_speed", free).select(
        *slot, "vehicles", "speed", "free_speed", F.try_divide("free_speed", "speed").alias("congestion")
    )


def congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and congestion per cell and slot, from taxis, ride-hail cars and navigation users in the country."""
    feeds = [
        job(spark, data_dir).select("vehicle_id", "loc_time", "lng", "lat", F.col("speed").cast("decimal(6,2)").alias("speed"))
        for job in (taxi_gps_std, ridehail_gps_std, navigation_gps_std)
    ]
    pings = reduce(DataFrame.unionAll, feeds)
    return congestion(pings.where(F.col("lng").between(LNG_MIN, LNG_MAX) & F.col("lat").between(LAT_MIN, LAT_MAX)))


# ---------------------------------------------------------------- detectors

SIZE_CLASSES = ("big_vehicle", "mid_vehicle", "small_vehicle", "mini_vehicle", "motorcycle")


def detector_flows(lines: DataFrame, city: int = CITY_CODE) -> DataFrame:
    """Vehicles per detector and five-minute slot: in all, by size, their mean speed and the lanes that reported.

    A line that landed twice counts once. Negative counts are no vehicles. A slot
    without vehicles has no speed.
    """
    text = F.concat_ws(",", fields(F.col("line"), trim=True))
    records = accepted_detector_records(lines).withColumn("line_id", F.unhex(F.sha2(text, 256)))
    local = epoch_to_local(F.col("record_time"))
    counts = [F.coalesce(F.element_at(F.col("by_size"), k + 1), F.lit(0)).cast("bigint").alias(name) for k, name in enumerate(SIZE_CLASSES)]
    once = (
        records.withColumn("by_size", F.map_from_entries("present"))
        .select("line_id", "detector_fid", local_date_int(local).alias("fdate"), five_minute_slot(local).alias("period"), "lane_fid", "speed", *counts)
        .dropDuplicates(["line_id"])
        .withColumn("vehicles", reduce(Column.__add__, map(F.col, SIZE_CLASSES)))
    )
    volume = F.sum("vehicles")
    return once.groupBy("detector_fid", "fdate", "period").agg(
        volume.alias("detect_volume"),
        F.try_divide(F.sum(F.col("speed") * F.col("vehicles")), volume).alias("speed"),
        F.count_distinct("lane_fid").cast("int").alias("statistic_lane_num"),
        *[F.sum(c).alias(c) for c in SIZE_CLASSES],
        F.lit(city).alias("city"),
    )


def section_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic counts per road detector and five-minute slot."""
    return detector_flows(landed(spark, data_dir, "/origin/road/detector/"))


# ---------------------------------------------------------------- checkpoints


def passages(reads: DataFrame, within_s: int = HOUR) -> DataFrame:
    """Successive reads of a vehicle at two different detectors: `from_detector, to_detector, start, seconds`.

    A vehicle is in one place a second: of several reads, the least detector counts.
    """
    once = reads.groupBy("vehicle_fid", "recognition_time").agg(F.min("detector_id").alias("detector_id"))
    once = once.withColumn("at", F.struct("recognition_time", "detector_id"))
    day = F.floor(F.col("recognition_time") / DAY)
    both = with_previous(once, ["vehicle_fid"], ["recognition_time"], "at", day, "before")
    start = F.col("before.v.recognition_time")
    return both.select(
        F.col("before.v.detector_id").alias("from_detector"),
        F.col("detector_id").alias("to_detector"),
        start.alias("start"),
        (F.col("recognition_time") - start).alias("seconds"),
    ).where((F.col("from_detector") != F.col("to_detector")) & (F.col("seconds") <= within_s))


def travel_times(reads: DataFrame) -> DataFrame:
    """Number and median duration of the passages between two detectors, by the local hour in which they start."""
    hour = F.hour(epoch_to_local(F.col("start"))).alias("hour")
    return passages(reads).groupBy("from_detector", "to_detector", hour).agg(
        F.count(F.lit(1)).alias("passages"), F.median("seconds").alias("median_s")
    )


def checkpoint_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times between road checkpoints by hour of day, from the plate reads of both feeds."""
    columns = ["vehicle_fid", "recognition_time", "detector_id"]
    reads = plate_read_std(spark, data_dir).select(*columns).unionAll(plate_read_bs_std(spark, data_dir).select(*columns))
    return travel_times(reads.where(F.col("detector_id") != UNKNOWN_DETECTOR))


# ---------------------------------------------------------------- shared bikes

UNLOCKED, LOCKED = 1, 2


def standing_bikes(events: DataFrame, first: int, last: int) -> DataFrame:
    """Bikes standing in each cell of 0.005 degrees at each full hour from `first` to `last`, and their mean idle hours.

    A bike stands where it was last locked until its next event. Each event thus adds a
    bike to a cell or takes one away, and a cell's stock is the running sum of these
    changes by hour. Bikes are never listed hour by hour. Hours are whole ones since
    1970, which are full local hours in zones that differ from UTC by whole hours.
    """
    own = F.struct(F.col("lock_status").alias("status"), *_cell(200), "loc_time")
    moves = with_previous(events.withColumn("at", own), ["bike_id"], ["loc_time"], "at", F.floor(F.col("loc_time") / DAY), "before")

    def change(event: Column, sign: int) -> Column:
        return F.when(
            event["status"] == LOCKED,
            F.struct(event["cell_x"].alias("cell_x"), event["cell_y"].alias("cell_y"), F.lit(sign).alias("bikes"), (event["loc_time"] * sign).alias("since")),
        )

    hour = F.greatest(F.ceil(F.col("loc_time") / HOUR), F.lit(first // HOUR)).alias("hour")
    changes = moves.select(hour, F.explode(F.array(change(F.col("at"), 1), change(F.col("before.v"), -1))).alias("c"))
    by_hour = changes.where(F.col("c").isNotNull() & (F.col("hour") <= last // HOUR)).groupBy("c.cell_x", "c.cell_y", "hour")
    cell = Window.partitionBy("cell_x", "cell_y").orderBy("hour")
    stock = by_hour.agg(F.sum("c.bikes").alias("bikes"), F.sum("c.since").alias("since")).select(
        "cell_x",
        "cell_y",
        "hour",
        (F.lead("hour", 1, last // HOUR + 1).over(cell) - 1).alias("until"),
        F.sum("bikes").over(cell).alias("bikes"),
        F.sum("since").over(cell).alias("since"),
    )
    at_time = F.col("hour") * HOUR
    return (
        stock.where("bikes > 0")
        .withColumn("hour", F.explode(F.sequence("hour", "until")))
        .select(at_time.alias("at_time"), "cell_x", "cell_y", "bikes", ((at_time - F.col("since") / F.col("bikes")) / HOUR).alias("idle_hours"))
    )


def bike_stock_hourly(spark: SparkSession, data_dir: str, first: str = "2024-03-25 01:00:00", last: str = AS_OF) -> DataFrame:
    """Shared bikes standing in each grid cell at every full hour, for planning their redistribution."""
    events = bike_lock_std(spark, data_dir).where(F.col("lock_status").isin(UNLOCKED, LOCKED) & F.col("lng").isNotNull() & F.col("lat").isNotNull())
    return standing_bikes(events, local_epoch(first), local_epoch(last))


# Reference SQL (DuckDB): speed and congestion per cell and five-minute slot.
CONGESTION_SQL = f"""
WITH pings AS (
  SELECT vehicle_id, loc_time, lng, lat, speed FROM ({TAXI_PINGS_SQL})
  UNION ALL SELECT vehicle_id, loc_time, lng, lat, speed FROM ({RIDEHAIL_PINGS_SQL})
  UNION ALL SELECT vehicle_id, loc_time, lng, lat, speed FROM ({NAVIGATION_PINGS_SQL})
), placed AS (
  SELECT CAST(floor(lng * 100) AS INTEGER) AS cell_x, CAST(floor(lat * 100) AS INTEGER) AS cell_y,
         make_timestamp((loc_time + 28800) * 1000000) AS t, vehicle_id, speed
  FROM pings WHERE lng BETWEEN 73.66 AND 135.05 AND lat BETWEEN 3.86 AND 53.55
), per_vehicle AS (
  SELECT cell_x, cell_y, CAST(strftime(t, '%Y%m%d') AS INTEGER) AS fdate,
         CAST((hour(t) * 60 + minute(t)) // 5 + 1 AS INTEGER) AS period, vehicle_id, avg(speed) AS speed
  FROM placed GROUP BY ALL
), slots AS (
  SELECT cell_x, cell_y, fdate, period, count(*) AS vehicles, avg(speed) AS speed FROM per_vehicle GROUP BY ALL
), free AS (
  SELECT a.cell_x, a.cell_y, min(a.speed) AS free_speed FROM slots a
  WHERE 100 * (SELECT count(*) FROM slots b WHERE b.cell_x = a.cell_x AND b.cell_y = a.cell_y AND b.speed <= a.speed)
        >= 85 * (SELECT count(*) FROM slots b WHERE b.cell_x = a.cell_x AND b.cell_y = a.cell_y)
  GROUP BY ALL
)
SELECT cell_x, cell_y, fdate, period, vehicles, speed, free_speed, free_speed / nullif(speed, 0) AS congestion
FROM slots JOIN free USING (cell_x, cell_y)
"""

# Reference SQL: traffic counts per detector and five-minute slot.
SECTION_FLOW_SQL = r"""
WITH l AS (
  SELECT DISTINCT list_transform(string_split(trim(try(decode(value))), ','), lambda x: trim(x)) AS f
  FROM feed_lines WHERE starts_with(path, '/origin/road/detector/')
), t AS (
  SELECT f, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS t, list_transform(f[6:10], lambda x: TRY_CAST(x AS INTEGER)) AS n,
         TRY_CAST(f[20] AS DOUBLE) AS speed, [TRY_CAST(f[17] AS DOUBLE), TRY_CAST(f[26] AS DOUBLE), TRY_CAST(f[29] AS DOUBLE)] AS others,
         TRY_CAST(f[23] AS DOUBLE) AS occupancy
  FROM l WHERE len(f) >= 37
), ok AS (
  SELECT f, t, speed, list_transform(n, lambda x: greatest(x, 0)) AS n FROM t
  WHERE t IS NOT NULL AND list_count(n) = 5 AND list_count(others) = 3 AND speed >= 0 AND occupancy < 100000
)
SELECT f[2] AS detector_fid, CAST(strftime(t, '%Y%m%d') AS INTEGER) AS fdate,
       CAST((hour(t) * 60 + minute(t)) // 5 + 1 AS INTEGER) AS period, sum(list_sum(n)) AS detect_volume,
       sum(speed * list_sum(n)) / nullif(sum(list_sum(n)), 0) AS speed, count(DISTINCT f[4]) AS statistic_lane_num,
       sum(n[1]) AS big_vehicle, sum(n[2]) AS mid_vehicle, sum(n[3]) AS small_vehicle, sum(n[4]) AS mini_vehicle,
       sum(n[5]) AS motorcycle, 440300 AS city
FROM ok GROUP BY ALL
"""
