"""Point jobs over ``readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.functions.text import strip_ws
from basalt.operators import points as P
from basalt.sources.tables import load

KMEANS_CENTRES = [0, 100, 200]
DISTANCE_QUERY = 50


def _points(spark, root):
    return load(spark, root, "readings").filter(F.col("x").isNotNull())


def group_mean_upper_median(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed group: mean of x rounded half up to two places, and the upper median."""
    rows = (_points(spark, root).filter(F.col("grp").isNotNull())
            .select(strip_ws(F.col("grp")).alias("grp"), "x"))
    means = (rows.groupBy("grp").agg(F.sum(F.col("x").cast("bigint")).alias("s"), F.count("*").alias("n"))
             .select("grp", P.round_half_up_mean("s", "n").alias("mean_x")))
    return means.join(P.upper_median(rows, "grp", "x"), "grp").select("grp", "mean_x", "upper_median")


def kmeans_1d_step(spark: SparkSession, root: str) -> DataFrame:
    """One k-means step from centres 0, 100, 200: old centre, new mean, sorted members."""
    out = P.kmeans_step(_points(spark, root), "name", "x", KMEANS_CENTRES)
    return out.select(F.col("centre").cast("int").alias("centre"), "new_centre", "members")


def kmeans_1d_until_stable(spark: SparkSession, root: str) -> DataFrame:
    """k-means from centres 0, 100, 200 until the centres stop moving."""
    return P.kmeans_until_stable(_points(spark, root), "x", KMEANS_CENTRES).select(
        "centre", "points", F.col("steps").cast("int").alias("steps"))


def points_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Point names grouped by distance from 50, nearest first."""
    return P.group_by_distance(_points(spark, root), "name", "x", DISTANCE_QUERY)


def dense_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Count per value, zero-filled over 0..max."""
    return P.dense_histogram(_points(spark, root).select("x"), "x")


GROUP_MEAN_UPPER_MEDIAN_SQL = """
WITH r AS (SELECT regexp_replace(grp, '^\\s+|\\s+$', '', 'g') AS grp, x FROM readings
           WHERE grp IS NOT NULL AND x IS NOT NULL),
ranked AS (SELECT grp, x, row_number() OVER (PARTITION BY grp ORDER BY x) - 1 AS pos,
                  count(*) OVER (PARTITION BY grp) AS n FROM r)
SELECT grp, CAST(round(CAST(avg(x) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS mean_x,
       max(CASE WHEN pos = n // 2 THEN x END) AS upper_median
FROM ranked GROUP BY grp
"""

KMEANS_1D_STEP_SQL = """
WITH a AS (
  SELECT name, x, CASE WHEN abs(x - 0) <= abs(x - 100) AND abs(x - 0) <= abs(x - 200) THEN 0
                       WHEN abs(x - 100) <= abs(x - 200) THEN 100 ELSE 200 END AS centre
  FROM readings WHERE x IS NOT NULL
)
SELECT centre, avg(x) AS new_centre, list(name ORDER BY name COLLATE "C") AS members FROM a GROUP BY centre
"""

POINTS_BY_DISTANCE_SQL = """
SELECT abs(50 - x) AS distance, list(name ORDER BY name COLLATE "C") AS names
FROM readings WHERE x IS NOT NULL GROUP BY 1
"""

DENSE_VALUE_HISTOGRAM_SQL = """
WITH c AS (SELECT x AS value, count(*) AS n FROM readings WHERE x IS NOT NULL GROUP BY x),
r AS (SELECT CAST(unnest(range(0, (SELECT max(x) FROM readings) + 1)) AS INT) AS value)
SELECT coalesce(c.value, r.value) AS value, coalesce(c.n, 0) AS n FROM c FULL JOIN r ON c.value = r.value
"""
