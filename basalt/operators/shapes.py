"""Quadrilateral operators: vertex order, rectangle audit, bounding boxes and overlap joins.

Vertices are ``array<array<bigint>>`` of ``[x, y]``.  All geometry is native
higher-order array expressions with exact integer arithmetic, so no row
leaves the JVM.  Overlap joins compare boxes only within cells that adapt to
crowded places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basalt.functions.crowds import overlapping_boxes
from basalt.operators.components import connected_components
from basalt.session import stored


def is_complete(v: Column) -> Column:
    """Exactly four vertices, none of them NULL or short."""
    return v.isNotNull() & (F.size(v) == 4) & F.forall(v, lambda p: p.isNotNull() & (F.size(p) == 2)
                                                       & p[0].isNotNull() & p[1].isNotNull())


def complete_shapes(shapes: DataFrame, vertices: str = "vertices") -> DataFrame:
    """Shapes with exactly four vertices, none of them NULL or short."""
    return shapes.filter(is_complete(F.col(vertices)))


def clockwise(vertices: Column) -> Column:
    """Vertices sorted by ``atan2(y - cy, x - cx)`` descending about their mean point."""
    cx = F.aggregate(vertices, F.lit(0.0), lambda acc, p: acc + p[0].cast("double")) / F.size(vertices)
    cy = F.aggregate(vertices, F.lit(0.0), lambda acc, p: acc + p[1].cast("double")) / F.size(vertices)
    keyed = F.transform(vertices, lambda p: F.struct(
        F.atan2(p[1].cast("double") - cy, p[0].cast("double") - cx).alias("a"), p.alias("p")))
    return F.transform(F.sort_array(keyed, asc=False), lambda s: s["p"])


def is_axis_rectangle(vertices: Column) -> Column:
    """Sorted by x then y into p0..p3: ``p0.x = p1.x, p2.x = p3.x, p0.y = p2.y, p1.y = p3.y``."""
    s = F.array_sort(vertices)
    return ((s[0][0] == s[1][0]) & (s[2][0] == s[3][0]) & (s[0][1] == s[2][1]) & (s[1][1] == s[3][1]))


def bounding_boxes(shapes: DataFrame, key: str = "shape_id", vertices: str = "vertices",
                   carry: tuple[Column, ...] = ()) -> DataFrame:
    v = F.col(vertices)
    xs, ys = F.transform(v, lambda p: p[0]), F.transform(v, lambda p: p[1])
    return shapes.select(key, F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                         F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"), *carry)


_AXES = ("transform(sequence(0, 3), i -> named_struct("
         "'nx', {p}[i][1] - {p}[(i + 1) % 4][1], 'ny', {p}[(i + 1) % 4][0] - {p}[i][0]))")
_PROJ = "transform({p}, v -> v[0] * ax.nx + v[1] * ax.ny)"
_AREA2 = "aggregate(sequence(0, 3), 0L, (acc, i) -> acc + {p}[i][0] * {p}[(i + 1) % 4][1] - {p}[(i + 1) % 4][0] * {p}[i][1])"


def convex_interiors_overlap(pa: str, pb: str) -> Column:
    """True when two convex quadrilaterals (vertices in boundary order) share positive area.

    Separating-axis test over the eight edge normals with exact integer
    projections: the interiors overlap iff no normal separates the shapes,
    where touching projections count as separated.  Shapes of zero area
    never overlap.
    """
    axes = f"filter(concat({_AXES.format(p=pa)}, {_AXES.format(p=pb)}), ax -> ax.nx != 0 OR ax.ny != 0)"
    pa_proj, pb_proj = _PROJ.format(p=pa), _PROJ.format(p=pb)
    test = (f"forall({axes}, ax -> greatest(array_min({pa_proj}), array_min({pb_proj}))"
            f" < least(array_max({pa_proj}), array_max({pb_proj})))")
    return (F.expr(test) & (F.expr(_AREA2.format(p=pa)) != 0) & (F.expr(_AREA2.format(p=pb)) != 0))


def shape_number(key: Column, prefix: str = "Shape_") -> Column:
    return F.regexp_replace(key, f"^{prefix}", "").cast("int")


def box_overlap_pairs(shapes: DataFrame, key: str = "shape_id") -> DataFrame:
    boxes = bounding_boxes(shapes.filter(F.col("vertices").isNotNull()), key)
    pairs = overlapping_boxes(boxes, key, [])
    return pairs.select(shape_number(F.col(f"a_{key}")).alias("shape_1"), shape_number(F.col(f"b_{key}")).alias("shape_2"))


def _polygon_overlaps(shapes: DataFrame, key: str) -> DataFrame:
    boxes = bounding_boxes(complete_shapes(shapes), key, carry=(clockwise(F.col("vertices")).alias("ordered"),))
    return overlapping_boxes(boxes, key, ["ordered"]).filter(convex_interiors_overlap("a_ordered", "b_ordered"))


def polygon_overlap_pairs(shapes: DataFrame, key: str = "shape_id") -> DataFrame:
    """Pairs of quadrilaterals whose interiors overlap; candidates come from the box join."""
    return _polygon_overlaps(shapes, key).select(shape_number(F.col(f"a_{key}")).alias("shape_1"),
                                                 shape_number(F.col(f"b_{key}")).alias("shape_2"))


def overlap_groups(shapes: DataFrame, key: str = "shape_id") -> DataFrame:
    """Every complete shape with its group: the shapes that a chain of overlaps links it with.

    ``group_id`` is the smallest key in the group; a shape that overlaps none is alone.
    """
    groups = connected_components(_polygon_overlaps(shapes, key), f"a_{key}", f"b_{key}")
    named = stored(complete_shapes(shapes).select(key).join(groups, F.col(key) == F.col("node"), "left")
                   .select(key, F.coalesce("component", key).alias("group_id")), "groups")
    return named.join(stored(named.groupBy("group_id").agg(F.count("*").alias("group_size")), "sizes"), "group_id").select(key, "group_id", "group_size")


def flagged_overlap_pairs(shapes: DataFrame, key: str = "shape_id") -> DataFrame:
    """Every strict box-overlap pair with a ``polygon`` flag for a true interior overlap.

    Two convex shapes whose interiors share area have boxes that overlap
    strictly, so the polygon pairs are a subset of the box pairs and one
    join serves both.  Shapes with a missing or short vertex have a box but
    no polygon, so their pairs are never flagged.
    """
    v = F.col("vertices")
    boxes = bounding_boxes(shapes.filter(v.isNotNull()), key, carry=(F.when(is_complete(v), clockwise(v)).alias("ordered"),))
    pairs = overlapping_boxes(boxes, key, ["ordered"])
    both = F.col("a_ordered").isNotNull() & F.col("b_ordered").isNotNull()
    poly = F.when(both, convex_interiors_overlap("a_ordered", "b_ordered")).otherwise(F.lit(False))
    return pairs.select(shape_number(F.col(f"a_{key}")).alias("shape_1"),
                        shape_number(F.col(f"b_{key}")).alias("shape_2"), poly.alias("polygon"))
