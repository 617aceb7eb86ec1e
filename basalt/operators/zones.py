"""Point-in-region join: which points lie strictly inside any zone part.

A zone part is a list of closed rings: ring 0 is the outer boundary, later
rings are holes.  A point is inside a part when it is strictly inside ring 0,
on no ring's boundary and not inside any hole.  The ray-crossing count and
the boundary test run as native higher-order functions over each ring's
edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basalt.functions.prefix import running_totals
from basalt.session import stored

# The grid-exploded part table (with all ring points) is broadcast only up to
# this many vertices in total; beyond it the join shuffles on the grid cell.
BROADCAST_MAX_VERTICES = 200_000

_CROSSINGS = ("aggregate(sequence(0, size({r}) - 2), 0, (acc, i) -> acc + "
              "IF(({r}[i][1] > {y}) != ({r}[i + 1][1] > {y}) AND "
              "{x} < ({r}[i + 1][0] - {r}[i][0]) * try_divide({y} - {r}[i][1], {r}[i + 1][1] - {r}[i][1]) + {r}[i][0], "
              "1, 0))")
_ON_EDGE = ("exists(sequence(0, size({r}) - 2), i -> "
            "({r}[i + 1][0] - {r}[i][0]) * ({y} - {r}[i][1]) = ({r}[i + 1][1] - {r}[i][1]) * ({x} - {r}[i][0]) "
            "AND {x} BETWEEN least({r}[i][0], {r}[i + 1][0]) AND greatest({r}[i][0], {r}[i + 1][0]) "
            "AND {y} BETWEEN least({r}[i][1], {r}[i + 1][1]) AND greatest({r}[i][1], {r}[i + 1][1]))")


def strictly_inside_part(rings: str, x: str, y: str) -> Column:
    """Native predicate: point ``(x, y)`` strictly inside the part described by ``rings``."""
    outer = _CROSSINGS.format(r=f"{rings}[0]", x=x, y=y)
    on_any = "exists({rs}, rg -> {e})".format(rs=rings, e=_ON_EDGE.format(r="rg", x=x, y=y))
    in_hole = "exists(slice({rs}, 2, size({rs})), rg -> {c} % 2 = 1)".format(
        rs=rings, c=_CROSSINGS.format(r="rg", x=x, y=y))
    return F.expr(f"({outer}) % 2 = 1 AND NOT {on_any} AND NOT {in_hole}")


def part_boxes(zones: DataFrame) -> DataFrame:
    """Each part with the bounding box of its outer ring and its vertex count."""
    outer = F.col("rings")[0]
    return zones.select(
        "zone_id", "part_no", "rings",
        F.array_min(F.transform(outer, lambda p: p[0])).alias("bx0"),
        F.array_max(F.transform(outer, lambda p: p[0])).alias("bx1"),
        F.array_min(F.transform(outer, lambda p: p[1])).alias("by0"),
        F.array_max(F.transform(outer, lambda p: p[1])).alias("by1"),
        F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r)).alias("nv"))


def _cell_size(parts: DataFrame) -> float:
    """Grid cell edge: the median part extent (one pass over the small part table)."""
    ext = parts.select(F.greatest(F.col("bx1") - F.col("bx0"), F.col("by1") - F.col("by0")).alias("e"))
    e = ext.agg(F.percentile_approx("e", 0.5, 1000)).first()[0]
    return float(e) if e and e > 0 else 1.0


def points_in_zones(points: DataFrame, zones: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows of ``points`` that fall strictly inside some zone part, with ``zone_id``.

    Parts are copied to the grid cells their bounding box touches and points
    meet them by an equi-join on the cell, so each point is tested only
    against the parts near it.  The exploded part table is broadcast when its
    total vertex count is under a checked bound, else both sides shuffle on
    the cell.
    """
    parts = part_boxes(zones)
    g = F.lit(_cell_size(parts))
    cells = (parts.select("*", F.explode(F.sequence(F.floor(F.col("bx0") / g), F.floor(F.col("bx1") / g))).alias("gx"),
                          F.sequence(F.floor(F.col("by0") / g), F.floor(F.col("by1") / g)).alias("gys"))
             .select("*", F.explode("gys").alias("gy")).drop("gys"))
    total_vertices = cells.agg(F.sum("nv")).first()[0] or 0
    side = F.broadcast(cells) if total_vertices <= BROADCAST_MAX_VERTICES else cells
    pts = points.withColumn("gx", F.floor(F.col(x) / g)).withColumn("gy", F.floor(F.col(y) / g))
    box = ((F.col(x) > F.col("bx0")) & (F.col(x) < F.col("bx1"))
           & (F.col(y) > F.col("by0")) & (F.col(y) < F.col("by1")))
    # CASE keeps the cheap box test first; the ring walk runs only for points inside the box.
    inside = F.when(box, strictly_inside_part("rings", x, y)).otherwise(F.lit(False))
    return (pts.join(side, ["gx", "gy"]).filter(inside)
            .drop("gx", "gy", "rings", "bx0", "bx1", "by0", "by1", "nv"))


def trips_touching(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Ids of trips whose pickup, or complete drop-off, point is strictly inside any zone."""
    pick = trips.select("id", F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y"))
    drop = (trips.filter(F.col("dropoff_longitude").isNotNull() & F.col("dropoff_latitude").isNotNull())
            .select("id", F.col("dropoff_longitude").alias("x"), F.col("dropoff_latitude").alias("y")))
    pts = pick.unionByName(drop).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return points_in_zones(pts, zones).select("id").distinct()


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and their median duration for every pair of a pickup zone and a drop-off zone.

    Where zones overlap, a trip counts for each pair; an end outside all zones has the zone
    NULL.  Durations are counted per value first, so the medians of all pairs come from
    one table of running totals, and a busy pair is spread over many tasks.
    """
    ends = F.explode(F.array(*(F.struct(F.lit(end).alias("end"), F.col(f"{end}_longitude").alias("x"), F.col(f"{end}_latitude").alias("y")) for end in ("pickup", "dropoff"))))
    points = trips.select("id", ends.alias("p")).select("id", "p.end", "p.x", "p.y").where("x is not null and y is not null")
    held = points_in_zones(points, zones).groupBy("id").agg(
        *(F.collect_set(F.when(F.col("end") == end, F.col("zone_id"))).alias(end) for end in ("pickup", "dropoff")))
    # Grouping needs a value that isn't NULL for an end outside all zones.
    zone = lambda end: F.explode(F.when(F.size(end) > 0, F.col(end).cast("array<string>")).otherwise(F.array(F.lit(""))))
    pairs = trips.select("id", "trip_duration").join(held, "id", "left").select("trip_duration", "dropoff", zone("pickup").alias("a")).select("trip_duration", "a", zone("dropoff").alias("b"))
    counted = pairs.groupBy("a", "b", "trip_duration").agg(F.count("*").alias("n"))
    totals = running_totals(counted, ["a", "b"], "trip_duration", ["n"])
    flows = stored(totals, "flows")
    size = flows.groupBy("a", "b").agg(F.max("cum_n").alias("trips"))
    # The middle value, or both of them, are where the running total passes half.
    half = F.col("trips") / 2
    middle = flows.join(size, ["a", "b"]).where((F.col("cum_n") >= half) & (F.col("cum_n") - F.col("n") <= half))
    number = lambda c: F.when(F.col(c) != "", F.col(c).cast("int"))
    return middle.groupBy("a", "b", "trips").agg(((F.min("trip_duration") + F.max("trip_duration")) / 2).alias("median_duration")).select(
        number("a").alias("pickup_zone_id"), number("b").alias("dropoff_zone_id"), "trips", "median_duration")
