"""Call-record operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_minutes(start: str, end: str) -> Column:
    """``floor((end - start) / 60 s)`` from exact microsecond differences."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def long_calls(calls: DataFrame, caller: str = "caller", start: str = "start_time", end: str = "end_time",
               flag: str = "flag", over_minutes: int = 60) -> DataFrame:
    """Callers with a flagged call longer than ``over_minutes`` whole minutes, with their longest.

    The test is per call; a caller's calls are never summed.  Aggregation is
    a partial/final max per caller, so a caller with millions of calls adds
    one value per map task to the shuffle.
    """
    qualifying = (calls.filter(F.col(end).isNotNull() & (F.col(flag) == "1"))
                  .select(caller, whole_minutes(start, end).alias("minutes"))
                  .filter(F.col("minutes") > over_minutes))
    return qualifying.groupBy(caller).agg(F.max("minutes").alias("minutes"))
