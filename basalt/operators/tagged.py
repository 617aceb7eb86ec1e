"""Mixed tagged records and reduce-side style keyed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basalt.functions.text import integer_or_null
from basalt.session import stored


def split_tagged(records: DataFrame, tags: dict[str, str], tag: str = "tag", key: str = "item_key",
                 value: str = "value") -> dict[str, DataFrame]:
    """One table per tag: ``{target: (item_key, value bigint)}``.

    ``tags`` maps an exact tag text to its target name.  Unknown tags and
    values that are not integer text are ignored.  All tables come from the
    same scan; each is a filter over it.
    """
    typed = records.select(F.col(tag).alias("_tag"), F.col(key).alias("item_key"),
                           integer_or_null(F.col(value)).alias("value")).filter(F.col("value").isNotNull())
    return {target: typed.filter(F.col("_tag") == t).select("item_key", "value") for t, target in tags.items()}


def collapse_max(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per key with the greatest value (partial/final aggregation)."""
    return df.groupBy(key).agg(F.max(value).alias(name))


def keyed_join(prices: DataFrame, quantities: DataFrame, how: str, key: str = "item_key") -> DataFrame:
    """Join prices to quantities per key: ``(item_key, price, quantity)``.

    Both sides are collapsed to the greatest value per key before joining,
    except quantities for a right join, where each quantity record is kept.
    """
    p = collapse_max(prices, key, "value", "price")
    if how == "right":
        # One key may have very many quantities, which the join can then split.
        p = stored(p, "prices")
        q = quantities.select(key, F.col("value").alias("quantity"))
    else:
        q = collapse_max(quantities, key, "value", "quantity")
    return p.join(q, key, how).select(key, "price", "quantity")
