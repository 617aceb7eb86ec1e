"""Quadrilateral jobs over ``shapes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.operators import shapes as S
from basalt.sources.tables import load


def _shapes(spark, root):
    return load(spark, root, "shapes")


def _with_vertices(spark, root):
    return _shapes(spark, root).filter(F.col("vertices").isNotNull())


def shape_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of shapes whose interiors overlap, as integer ids (smaller id text first)."""
    return S.polygon_overlap_pairs(_shapes(spark, root))


def shape_overlap_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shapes gathered into groups that overlaps link, each named after its smallest id."""
    return S.overlap_groups(_shapes(spark, root))


def shape_vertex_order(spark: SparkSession, root: str) -> DataFrame:
    """Every shape's vertices in clockwise order about their centroid."""
    return _with_vertices(spark, root).select("shape_id", S.clockwise(F.col("vertices")).alias("vertices"))


def non_rectangular_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Shapes that are not axis-aligned rectangles."""
    return _with_vertices(spark, root).filter(~S.is_axis_rectangle(F.col("vertices"))).select("shape_id")


def shape_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Smallest and largest x and y of every shape."""
    return S.bounding_boxes(_with_vertices(spark, root))


def box_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of shapes whose bounding boxes overlap strictly."""
    return S.box_overlap_pairs(_shapes(spark, root))


def box_polygon_overlap_diff(spark: SparkSession, root: str) -> DataFrame:
    """Pairs found by only one of the box test and the polygon test.

    Polygon overlaps imply strict box overlaps, so every differing pair is a
    box-only pair; both tests run over one flagged candidate join.
    """
    flagged = S.flagged_overlap_pairs(_shapes(spark, root))
    box_only = flagged.filter(~F.col("polygon")).select("shape_1", "shape_2").distinct()
    return box_only.withColumn("side", F.lit("box_only"))


_BOXES = """
WITH b AS (
  SELECT shape_id, CAST(replace(shape_id, 'Shape_', '') AS INT) AS num,
         list_min(list_transform(vertices, lambda p: p[1])) AS min_x, list_min(list_transform(vertices, lambda p: p[2])) AS min_y,
         list_max(list_transform(vertices, lambda p: p[1])) AS max_x, list_max(list_transform(vertices, lambda p: p[2])) AS max_y
  FROM shapes WHERE vertices IS NOT NULL
), bp AS (
  SELECT a.num AS shape_1, c.num AS shape_2 FROM b a, b c
  WHERE a.shape_id < c.shape_id AND a.min_x < c.max_x AND c.min_x < a.max_x
    AND a.min_y < c.max_y AND c.min_y < a.max_y
)
"""

SHAPE_BOUNDING_BOXES_SQL = _BOXES + "SELECT shape_id, min_x, min_y, max_x, max_y FROM b"

BOX_OVERLAP_PAIRS_SQL = _BOXES + "SELECT shape_1, shape_2 FROM bp"

NON_RECTANGULAR_SHAPES_SQL = """
WITH s AS (SELECT shape_id, list_sort(vertices) AS v FROM shapes WHERE vertices IS NOT NULL)
SELECT shape_id FROM s
WHERE NOT (v[1][1] = v[2][1] AND v[3][1] = v[4][1] AND v[1][2] = v[3][2] AND v[2][2] = v[4][2])
"""

SHAPE_VERTEX_ORDER_SQL = """
WITH c AS (
  SELECT shape_id, vertices AS v,
         list_avg(list_transform(vertices, lambda p: p[1]::DOUBLE)) AS cx,
         list_avg(list_transform(vertices, lambda p: p[2]::DOUBLE)) AS cy
  FROM shapes WHERE vertices IS NOT NULL
)
SELECT shape_id, list_transform(list_reverse_sort(list_transform(v, lambda p: {'a': atan2(p[2] - cy, p[1] - cx), 'p': p})),
                                lambda s: s.p) AS vertices
FROM c
"""

# Brute force: every pair of complete shapes, ordered by angle, tested on all
# eight edge normals.
_POLYGON_PAIRS = """
WITH c AS (
  SELECT shape_id, CAST(replace(shape_id, 'Shape_', '') AS INT) AS num, vertices AS v,
         list_avg(list_transform(vertices, lambda p: p[1]::DOUBLE)) AS cx,
         list_avg(list_transform(vertices, lambda p: p[2]::DOUBLE)) AS cy
  FROM shapes
  WHERE vertices IS NOT NULL AND len(vertices) = 4
    AND list_bool_and(list_transform(vertices, lambda p: p IS NOT NULL AND len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL))
), o AS (
  SELECT shape_id, num,
         list_transform(list_reverse_sort(list_transform(v, lambda p: {'a': atan2(p[2] - cy, p[1] - cx), 'p': p})),
                        lambda s: s.p) AS p
  FROM c
), g AS (
  SELECT shape_id, num, p,
         list_transform(range(0, 4), lambda i: {'nx': p[i + 1][2] - p[(i + 1) % 4 + 1][2],
                                               'ny': p[(i + 1) % 4 + 1][1] - p[i + 1][1]}) AS ax,
         list_sum(list_transform(range(0, 4), lambda i: p[i + 1][1] * p[(i + 1) % 4 + 1][2]
                                                       - p[(i + 1) % 4 + 1][1] * p[i + 1][2])) AS area2
  FROM o
), pp AS (
  SELECT a.num AS shape_1, b.num AS shape_2 FROM g a, g b
  WHERE a.shape_id < b.shape_id AND a.area2 <> 0 AND b.area2 <> 0
    AND list_bool_and(list_transform(
          list_filter(list_concat(a.ax, b.ax), lambda x: x.nx <> 0 OR x.ny <> 0),
          lambda x: greatest(list_min(list_transform(a.p, lambda v: v[1] * x.nx + v[2] * x.ny)),
                             list_min(list_transform(b.p, lambda v: v[1] * x.nx + v[2] * x.ny)))
                  < least(list_max(list_transform(a.p, lambda v: v[1] * x.nx + v[2] * x.ny)),
                          list_max(list_transform(b.p, lambda v: v[1] * x.nx + v[2] * x.ny)))))
)
"""

SHAPE_OVERLAP_PAIRS_SQL = _POLYGON_PAIRS + "SELECT shape_1, shape_2 FROM pp"

BOX_POLYGON_OVERLAP_DIFF_SQL = _BOXES.replace("WITH b AS", _POLYGON_PAIRS.rstrip().rstrip('"') + ", b AS", 1) + """
SELECT * FROM (SELECT shape_1, shape_2, 'box_only' AS side FROM (SELECT * FROM bp EXCEPT SELECT * FROM pp))
UNION ALL
SELECT * FROM (SELECT shape_1, shape_2, 'polygon_only' AS side FROM (SELECT * FROM pp EXCEPT SELECT * FROM bp))
"""
