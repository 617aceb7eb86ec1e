"""Jobs over ``tagged_records``: routing mixed records and joining prices to quantities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.operators.tagged import keyed_join, split_tagged
from basalt.sources.tables import load

FOOD_TAGS = {"FoodPrice": "price", "FoodQuantity": "quantity"}


def food_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """``{"price": ..., "quantity": ...}``, each ``(item_key, value)``."""
    return split_tagged(load(spark, root, "tagged_records"), FOOD_TAGS)


def tagged_records_split(spark: SparkSession, root: str) -> DataFrame:
    """Every routed record with its target table name."""
    tables = food_tables(spark, root)
    parts = [df.select(F.lit(t).alias("target"), "item_key", "value") for t, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _join(spark, root, how):
    t = food_tables(spark, root)
    return keyed_join(t["price"], t["quantity"], how)


def food_inner_join(spark: SparkSession, root: str) -> DataFrame:
    return _join(spark, root, "inner")


def food_left_join(spark: SparkSession, root: str) -> DataFrame:
    return _join(spark, root, "left")


def food_right_join(spark: SparkSession, root: str) -> DataFrame:
    return _join(spark, root, "right")


def food_full_join(spark: SparkSession, root: str) -> DataFrame:
    return _join(spark, root, "full")


_ROUTED = """
WITH r AS (
  SELECT tag, item_key, regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM tagged_records
), t AS (
  SELECT CASE tag WHEN 'FoodPrice' THEN 'price' ELSE 'quantity' END AS target, item_key,
         TRY_CAST(v AS BIGINT) AS value
  FROM r WHERE tag IN ('FoodPrice', 'FoodQuantity') AND regexp_matches(v, '^-?[0-9]+$')
), p AS (SELECT item_key, max(value) AS price FROM t WHERE target = 'price' GROUP BY 1),
q AS (SELECT item_key, max(value) AS quantity FROM t WHERE target = 'quantity' GROUP BY 1)
"""

TAGGED_RECORDS_SPLIT_SQL = _ROUTED + "SELECT target, item_key, value FROM t WHERE value IS NOT NULL"
FOOD_INNER_JOIN_SQL = _ROUTED + "SELECT p.item_key, price, quantity FROM p JOIN q ON p.item_key = q.item_key"
FOOD_LEFT_JOIN_SQL = _ROUTED + "SELECT p.item_key, price, quantity FROM p LEFT JOIN q ON p.item_key = q.item_key"
FOOD_RIGHT_JOIN_SQL = _ROUTED + """SELECT t.item_key, p.price, t.value AS quantity
FROM t LEFT JOIN p ON p.item_key = t.item_key WHERE t.target = 'quantity' AND t.value IS NOT NULL"""
FOOD_FULL_JOIN_SQL = _ROUTED + """SELECT coalesce(p.item_key, q.item_key) AS item_key, price, quantity
FROM p FULL JOIN q ON p.item_key = q.item_key"""
