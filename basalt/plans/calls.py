"""Call-record jobs over ``call_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basalt.operators.calls import long_calls
from basalt.sources.tables import load


def long_calls_by_caller(spark: SparkSession, root: str) -> DataFrame:
    """Callers with a flagged call over sixty whole minutes, with their longest such call."""
    return long_calls(load(spark, root, "call_records"), over_minutes=60)


LONG_CALLS_BY_CALLER_SQL = """
SELECT caller, max(m) AS minutes FROM (
  SELECT caller, CAST(floor(date_diff('microsecond', start_time, end_time) / 60000000.0) AS BIGINT) AS m
  FROM call_records WHERE end_time IS NOT NULL AND flag = '1'
) WHERE m > 60 GROUP BY caller
"""
