"""Point-in-polygon matching of pings to zones, and visits built from the matches.

Matching is a theta join made into an equi-join: each zone is expanded into
the grid cells it covers, on a grid that fits its size, each ping is assigned
its cell, the two meet on the cell, and only candidates whose border crosses the
cell get the exact test (an on-edge test, then even-odd ray casting). The zone side is small (cells of a
bounded zone list); adaptive execution broadcasts it when its measured size
is under the broadcast threshold and shuffles both sides otherwise, so no
unchecked broadcast is forced.

Visits are sessions per vehicle and zone with a gap rule. Windows run per
vehicle, zone and day (at most one ping per second, so a window partition is
bounded); pieces that continue across midnight are joined by a small window
over the pieces that reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citytrace.config import ZONE
from citytrace.functions.text import fence
from citytrace.functions.times import epoch_to_local

CELL_DEG = 0.01
ZONE_SPAN = 16
# Degrees by which a cell counts as wider, so that rounding never hides a border that runs along it.
CELL_MARGIN = 1e-9


def _edges(vertices: Column) -> Column:
    """Polygon edges (a, b), closing from the last vertex to the first."""
    n = F.size(vertices)
    rotated = F.concat(F.slice(vertices, 2, n - 1), F.slice(vertices, 1, 1))
    return F.arrays_zip(vertices.alias("a"), rotated.alias("b"))


def contains(vertices: Column, px: Column, py: Column) -> Column:
    """True when (px, py) is inside the polygon or on its boundary (any vertex order)."""
    edges = _edges(vertices)

    def on_edge(e):
        ax, ay, bx, by = e["a"]["lng"], e["a"]["lat"], e["b"]["lng"], e["b"]["lat"]
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        return (
            (cross == 0)
            & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
        )

    def crosses(acc, e):
        ax, ay, bx, by = e["a"]["lng"], e["a"]["lat"], e["b"]["lng"], e["b"]["lat"]
        straddles = (ay > py) != (by > py)
        x_at = (bx - ax) * (py - ay) / (by - ay) + ax
        return F.when(straddles & (px < x_at), ~acc).otherwise(acc)

    return F.exists(edges, on_edge) | F.aggregate(edges, F.lit(False), crosses)


def _touches(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """True when the edge has a point in the box."""
    ax, ay, bx, by = e["a"]["lng"], e["a"]["lat"], e["b"]["lng"], e["b"]["lat"]
    # The box is on both sides of the edge's line, or on it.
    sides = [(bx - ax) * (y - ay) - (by - ay) * (x - ax) for x in (x0, x1) for y in (y0, y1)]
    return (
        (F.least(ax, bx) <= x1) & (F.greatest(ax, bx) >= x0)
        & (F.least(ay, by) <= y1) & (F.greatest(ay, by) >= y0)
        & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)
    )


def zone_cells(zones: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """(level, cx, cy, zone_id, vertices) for the grid cells that a zone covers or touches.

    Cells of level k are `cell * 4**k` degrees wide, so each nests in one of the next level.
    A zone is cut at the first level at which it spans at most `ZONE_SPAN` cells each way,
    so the number of its cells does not depend on its size. `vertices` is null in cells
    that lie wholly inside the zone: their pings need no further test.
    """
    v = F.col("vertices")
    lngs = F.transform(v, lambda p: p["lng"])
    lats = F.transform(v, lambda p: p["lat"])
    bounds = [F.array_min(lngs).alias("w"), F.array_max(lngs).alias("e"), F.array_min(lats).alias("s"), F.array_max(lats).alias("n")]
    z = zones.filter(F.size(v) >= 3).select("zone_id", "vertices", *bounds)
    spans = F.greatest(F.col("e") - F.col("w"), F.col("n") - F.col("s")) / (ZONE_SPAN * cell)
    z = z.withColumn("level", F.ceil(F.log(4.0, F.greatest(spans, F.lit(1.0)))).cast("int"))
    z = z.withColumn("size", F.lit(cell) * F.pow(F.lit(4.0), "level"))
    for name, low, high in (("cx", "w", "e"), ("cy", "s", "n")):
        z = z.withColumn(name, F.explode(F.sequence(F.floor(F.col(low) / F.col("size")), F.floor(F.col(high) / F.col("size")))))
    x0, y0 = F.col("cx") * F.col("size") - CELL_MARGIN, F.col("cy") * F.col("size") - CELL_MARGIN
    x1, y1 = x0 + F.col("size") + 2 * CELL_MARGIN, y0 + F.col("size") + 2 * CELL_MARGIN
    z = fence(z.withColumn("edge", F.exists(_edges(v), lambda e: _touches(e, x0, y0, x1, y1))).withColumn("inner", contains(v, (x0 + x1) / 2, (y0 + y1) / 2)))
    return z.where("edge or inner").select("level", "cx", "cy", "zone_id", F.when(F.col("edge"), v).alias("vertices"))


def match_zones(pings: DataFrame, zones: DataFrame, cell: float = CELL_DEG) -> DataFrame:
    """Pings (vehicle_id, loc_time, lng, lat, ...) with the zone that holds them; the greatest
    zone_id wins when zones overlap; pings in no zone are dropped.

    Each ping meets the candidates of its cell once for each level that zones are cut at,
    which is one level unless some zones are very large (equi-joins, no shuffle of the
    pings when a level's cells are broadcast). It keeps the greatest zone that contains it,
    so there is no aggregation afterwards and the same operator works on a stream (a
    stream-static join).
    """
    x = F.col("lng").cast("double")
    y = F.col("lat").cast("double")
    cells = zone_cells(zones, cell).groupBy("level", "cx", "cy").agg(F.collect_list(F.struct("zone_id", "vertices")).alias("zones"))
    levels = [r.level for r in cells.select("level").distinct().orderBy("level").collect()]
    found, how = pings, "inner" if len(levels) == 1 else "left"
    for k in levels:
        here = cells.where(F.col("level") == k).select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("zones").alias(f"_zones{k}"))
        in_cell = (F.floor(x / (cell * 4**k)) == F.col("_cx")) & (F.floor(y / (cell * 4**k)) == F.col("_cy"))
        found = found.join(here, in_cell, how).drop("_cx", "_cy")
    if not levels:
        return pings.withColumn("zone_id", F.lit(None).cast(zones.schema["zone_id"].dataType)).where("false")
    candidates = F.concat(*[F.coalesce(f"_zones{k}", F.array()) for k in levels]) if len(levels) > 1 else F.col(f"_zones{levels[0]}")
    hits = F.filter(candidates, lambda z: z["vertices"].isNull() | contains(z["vertices"], x, y))
    best = F.array_max(F.transform(hits, lambda z: z["zone_id"]))
    # Fenced, or the exact test would run once for the filter and again for the output.
    return fence(found.select(*pings.columns, best.alias("zone_id"))).filter(F.col("zone_id").isNotNull())


def _second_of_day(epoch: Column, zone: str) -> Column:
    local = epoch_to_local(epoch, zone)
    return F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)


def visits(matched: DataFrame, gap_s: int = 60, zone: str = ZONE) -> DataFrame:
    """One row per visit: first and last time, dwell, pings, top speed and the ordered track.

    Consecutive in-zone pings of a vehicle more than `gap_s` apart start a new
    visit. The work is one linear flow with no branch (so nothing upstream is
    computed twice): a window per vehicle, zone and local day numbers the
    pieces between gaps (at most 86,400 pings per partition); the pieces are
    aggregated; a window over those pieces that reach midnight joins a day's first
    piece to the previous day's last when the gap between them is small; a final
    aggregate merges the joined pieces.
    """
    part = ["vehicle_id", "zone_id"]
    d = matched.withColumn("_day", F.to_date(epoch_to_local(F.col("loc_time"), zone)))
    w = Window.partitionBy(*part, "_day").orderBy("loc_time")
    prev = F.lag("loc_time").over(w)
    d = d.withColumn("_new", F.when(prev.isNull() | (F.col("loc_time") - prev > gap_s), 1).otherwise(0))
    d = d.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pt = F.struct(F.col("loc_time"), F.col("lng"), F.col("lat"))
    pieces = d.groupBy(*part, "_day", "_piece").agg(
        F.min("loc_time").alias("first_time"),
        F.max("loc_time").alias("last_time"),
        F.count(F.lit(1)).alias("pings"),
        F.max("speed").alias("max_speed"),
        F.collect_list(pt).alias("track"),
    )
    # Only pieces that reach midnight can go on in another day; each other piece is a group of its own.
    first, last = (_second_of_day(F.col(c), zone) for c in ("first_time", "last_time"))
    near_midnight = (first <= gap_s) | (86400 - last <= gap_s)
    pieces = pieces.withColumn("_own", F.when(~near_midnight, F.col("first_time")))
    wp = Window.partitionBy(*part, "_own").orderBy("first_time")
    plast = F.lag("last_time").over(wp)
    pieces = pieces.withColumn("_vnew", F.when(plast.isNull() | (F.col("first_time") - plast > gap_s), 1).otherwise(0))
    pieces = pieces.withColumn("_visit", F.sum("_vnew").over(wp.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    g = pieces.groupBy(*part, "_own", "_visit").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("pings").cast("bigint").alias("pings"),
        F.max("max_speed").alias("max_speed"),
        F.array_sort(F.flatten(F.collect_list("track"))).alias("track"),
    )
    return g.select(
        "vehicle_id",
        "zone_id",
        "first_time",
        "last_time",
        (F.col("last_time") - F.col("first_time")).cast("bigint").alias("dwell_s"),
        "pings",
        "max_speed",
        "track",
    )


def enrich_alerts(alerts: DataFrame, registry: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds company, driver and zone text; null when unknown. Registry plates are unique."""
    reg = registry.select(F.col("plate").alias("_plate"), "company_name", "driver_name", "driver_phone")
    zn = zones.select(F.col("zone_id").alias("_zid"), "zone_name")
    out = alerts.join(reg, alerts["vehicle_id"] == reg["_plate"], "left").drop("_plate")
    return out.join(zn, out["zone_id"] == zn["_zid"], "left").drop("_zid")


def visit_alerts(v: DataFrame, min_dwell_s: int = 30) -> DataFrame:
    """Alerts for visits longer than `min_dwell_s`: first position and the track as text."""
    first = F.get(F.col("track"), 0)
    track_text = F.array_join(
        F.transform("track", lambda p: F.concat(p["lng"].cast("string"), F.lit(","), p["lat"].cast("string"))), ";"
    )
    return v.filter(F.col("dwell_s") > min_dwell_s).select(
        "vehicle_id",
        "zone_id",
        F.col("first_time").alias("alert_time"),
        "last_time",
        "dwell_s",
        first["lng"].alias("lng"),
        first["lat"].alias("lat"),
        "max_speed",
        track_text.alias("track_text"),
    )
