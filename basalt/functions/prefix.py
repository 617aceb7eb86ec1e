"""Ordered running totals per group without ordering a whole group in one task.

A window ``PARTITION BY g ORDER BY x`` sends every row of a group to one task.
Here rows are range-partitioned on ``(g, x)`` instead, so a large group is
spread over consecutive partitions.  Each partition computes local running
sums; per-partition totals (one row per partition and group, a small table)
give every partition its offset; offset plus local sum is the global running
total.  The rows are written with their partition id first, as both are used
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basalt.session import stored


def running_totals(df: DataFrame, keys: list[str], order: str, sums: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (0-based position in ``order`` within ``keys``) and ``cum_<c>``.

    ``cum_<c>`` is the sum of ``c`` over rows of the group up to and including
    the row.  ``order`` should be unique within a group (pre-aggregate first).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = stored(df.repartitionByRange(n_parts, *keys, order).withColumn("_pid", F.spark_partition_id()), "totals")
    w_local = Window.partitionBy("_pid", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", F.row_number().over(w_local).alias("_rn"),
                          *[F.sum(c).over(w_local).alias(f"_lc_{c}") for c in sums])
    totals = ranged.groupBy("_pid", *keys).agg(F.count("*").alias("_tn"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    w_off = (Window.partitionBy(*keys) if keys else Window).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_tn").over(w_off), F.lit(0)).alias("_on"),
                            *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sums])
    joined = local.join(offsets, ["_pid", *keys])
    out = joined.select(*df.columns, (F.col("_rn") - 1 + F.col("_on")).alias("rank"),
                        *[(F.col(f"_lc_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in sums])
    return out
