"""Restricted-zone jobs over standardised fleet pings: matching, visits and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citytrace.operators.zones import enrich_alerts, match_zones, visit_alerts, visits
from citytrace.plans.positions import FLEET_PINGS_SQL, fleet_gps_std
from citytrace.sources.tables import load


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    pings = fleet_gps_std(spark, data_dir).select("vehicle_id", "loc_time", "lng", "lat", "speed")
    return match_zones(pings, load(spark, data_dir, "zones").select("zone_id", "vertices"))


def zone_point_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet ping inside (or on the edge of) a restricted zone, with that zone."""
    return _matched(spark, data_dir).select("vehicle_id", "loc_time", "zone_id")


def region_visits(spark: SparkSession, data_dir: str, gap_s: int = 60) -> DataFrame:
    """Visits of fleet vehicles to restricted zones with times, dwell, top speed and track."""
    return visits(_matched(spark, data_dir), gap_s)


def restricted_zone_alerts(spark: SparkSession, data_dir: str, gap_s: int = 60, min_dwell_s: int = 30) -> DataFrame:
    """Alerts for fleet vehicles staying over 30 s in a restricted zone, with company, driver and zone text."""
    alerts = visit_alerts(visits(_matched(spark, data_dir), gap_s), min_dwell_s)
    out = enrich_alerts(alerts, load(spark, data_dir, "vehicle_registry"), load(spark, data_dir, "zones"))
    return out.select(
        "vehicle_id", "zone_id", "alert_time", "last_time", "dwell_s", "lng", "lat", "max_speed", "track_text",
        "company_name", "driver_name", "driver_phone", "zone_name",
    )


# Reference SQL (DuckDB): fleet pings matched to zones (boundary inside, greatest zone wins).
# Zones are joined on their bounding box (a range join), then each polygon edge is tested:
# on-edge by a zero cross product inside the edge's box, inside by the even-odd crossing rule.
ZONE_MATCH_SQL = f"""
WITH p AS (SELECT vehicle_id, loc_time, lng, lat, speed FROM ({FLEET_PINGS_SQL})),
z AS (
  SELECT zone_id, vertices,
         list_min(list_transform(vertices, lambda v: v.lng)) AS x0, list_max(list_transform(vertices, lambda v: v.lng)) AS x1,
         list_min(list_transform(vertices, lambda v: v.lat)) AS y0, list_max(list_transform(vertices, lambda v: v.lat)) AS y1
  FROM zones WHERE len(vertices) >= 3
), c AS (
  SELECT p.*, z.zone_id, z.vertices, CAST(p.lng AS DOUBLE) AS x, CAST(p.lat AS DOUBLE) AS y
  FROM p JOIN z ON CAST(p.lng AS DOUBLE) BETWEEN z.x0 AND z.x1 AND CAST(p.lat AS DOUBLE) BETWEEN z.y0 AND z.y1
), e AS (
  SELECT *, list_transform(range(1, len(vertices) + 1), lambda i: struct_pack(
      ax := vertices[i].lng, ay := vertices[i].lat,
      bx := vertices[i % len(vertices) + 1].lng, by := vertices[i % len(vertices) + 1].lat)) AS edges
  FROM c
), h AS (
  SELECT *,
         list_bool_or(list_transform(edges, lambda g:
             (g.bx - g.ax) * (y - g.ay) - (g.by - g.ay) * (x - g.ax) = 0
             AND x BETWEEN least(g.ax, g.bx) AND greatest(g.ax, g.bx)
             AND y BETWEEN least(g.ay, g.by) AND greatest(g.ay, g.by))) AS on_edge,
         len(list_filter(edges, lambda g: ((g.ay > y) <> (g.by > y)) AND x < (g.bx - g.ax) * (y - g.ay) / (g.by - g.ay) + g.ax)) % 2 = 1 AS inside
  FROM e
)
SELECT vehicle_id, loc_time, max(zone_id) AS zone_id FROM h WHERE on_edge OR inside GROUP BY vehicle_id, loc_time
"""

# Reference SQL: matched pings with their fields, for visits.
_MATCHED_SQL = f"""
SELECT p.vehicle_id, p.loc_time, p.lng, p.lat, p.speed, m.zone_id
FROM ({FLEET_PINGS_SQL}) p JOIN ({ZONE_MATCH_SQL}) m ON p.vehicle_id = m.vehicle_id AND p.loc_time = m.loc_time
"""

# Reference SQL: visits per vehicle and zone, split at gaps over 60 s.
REGION_VISITS_SQL = f"""
WITH m AS ({_MATCHED_SQL}),
s AS (SELECT *, CASE WHEN loc_time - lag(loc_time) OVER w > 60 OR lag(loc_time) OVER w IS NULL THEN 1 ELSE 0 END AS st
      FROM m WINDOW w AS (PARTITION BY vehicle_id, zone_id ORDER BY loc_time)),
v AS (SELECT *, sum(st) OVER (PARTITION BY vehicle_id, zone_id ORDER BY loc_time ROWS UNBOUNDED PRECEDING) AS visit FROM s)
SELECT vehicle_id, zone_id, min(loc_time) AS first_time, max(loc_time) AS last_time,
       max(loc_time) - min(loc_time) AS dwell_s, count(*) AS pings, max(speed) AS max_speed,
       list(struct_pack(loc_time := loc_time, lng := lng, lat := lat) ORDER BY loc_time) AS track
FROM v GROUP BY vehicle_id, zone_id, visit
"""

# Reference SQL: alerts for visits over 30 s with company, driver and zone text.
ZONE_ALERTS_SQL = f"""
WITH v AS ({REGION_VISITS_SQL})
SELECT v.vehicle_id, v.zone_id, first_time AS alert_time, last_time, dwell_s, track[1].lng AS lng, track[1].lat AS lat,
       max_speed, array_to_string(list_transform(track, lambda t: CAST(t.lng AS VARCHAR) || ',' || CAST(t.lat AS VARCHAR)), ';') AS track_text,
       r.company_name, r.driver_name, r.driver_phone, z.zone_name
FROM v LEFT JOIN vehicle_registry r ON r.plate = v.vehicle_id LEFT JOIN zones z ON z.zone_id = v.zone_id
WHERE dwell_s > 30
"""
