"""Basket statistics: per-transaction item lists, costs, inverted index, pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basalt.functions.text import strip_ws
from basalt.session import stored

# Largest number of distinct items of one basket whose pairs are formed in one go;
# bigger baskets are split into blocks of this size.
PAIR_BLOCK_ITEMS = 512


def item_counts(lines: DataFrame, txn: str, item: str) -> DataFrame:
    """Per transaction, ``[item, n]`` entries by count descending, then item."""
    counted = (lines.filter(F.col(item).isNotNull())
               .select(strip_ws(F.col(txn)).alias("txn"), strip_ws(F.col(item)).alias("item"))
               .groupBy("txn", "item").count())
    entries = F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col("item"), F.col("count"))))
    return (counted.groupBy("txn").agg(entries.alias("e"))
            .select("txn", F.array_join(F.transform(
                "e", lambda s: F.concat(F.lit("["), s["item"], F.lit(", "), s["count"].cast("string"), F.lit("]"))),
                " ").alias("item_counts")))


def basket_cost(lines: DataFrame, txn: str, item: str, discount: str = "0.8") -> DataFrame:
    """Sum of item costs per transaction, exact in decimal.

    An item costs its number of ASCII letters and digits, times ``discount``
    when its last character is ``*``.
    """
    chars = F.regexp_count(F.col(item), F.lit("[A-Za-z0-9]")).cast("decimal(18,1)")
    factor = F.when(F.col(item).endswith("*"), F.lit(discount).cast("decimal(2,1)")).otherwise(F.lit(1))
    return (lines.filter(F.col(item).isNotNull())
            .groupBy(F.col(txn).alias("txn"))
            .agg(F.sum(chars * factor).cast("decimal(18,1)").alias("cost")))


def shared_items(lines: DataFrame, txn: str, item: str, min_txns: int = 2) -> DataFrame:
    """Items found in at least ``min_txns`` distinct transactions, with the sorted ids.

    Distinct ``(item, txn)`` pairs are formed first, so repeated rows cost one
    shuffle of pairs rather than growing the per-item lists.
    """
    pairs = (lines.filter(F.col(item).isNotNull())
             .select(strip_ws(F.col(item)).alias("item"), strip_ws(F.col(txn)).alias("txn"))
             .distinct())
    return (pairs.groupBy("item").agg(F.sort_array(F.collect_list("txn")).alias("t"))
            .filter(F.size("t") >= min_txns)
            .select("item", F.array_join("t", ", ").alias("txns")))


def clean_items(lines: DataFrame, txn: str, item: str) -> DataFrame:
    """Distinct ``(txn, item)`` with items trimmed; NULL and empty items dropped."""
    return (lines.select(F.col(txn).alias("txn"), strip_ws(F.col(item)).alias("item"))
            .filter(F.col("item").isNotNull() & (F.col("item") != ""))
            .distinct())


def distinct_items(lines: DataFrame, item: str) -> DataFrame:
    return (lines.select(strip_ws(F.col(item)).alias("item"))
            .filter(F.col("item").isNotNull() & (F.col("item") != "")).distinct())


def pair_support(lines: DataFrame, txn: str, item: str, block: int = PAIR_BLOCK_ITEMS) -> DataFrame:
    """Baskets holding each co-occurring pair of different items, with the basket total.

    Each basket's items are gathered in one sorted list, and its pairs are formed where
    the list is.  A list of more than ``block`` items is cut into blocks, and every two
    blocks (and each block with itself) are dealt out as one row of at most ``block^2``
    pairs, so one enormous basket is spread over many tasks instead of landing in one.
    Pair counts are combined map-side before the final shuffle on the pair.
    """
    gathered = clean_items(lines, txn, item).groupBy("txn").agg(F.sort_array(F.collect_list("item")).alias("items"))
    # Written first, as ordinary baskets stay where they are and only enormous ones are dealt out.
    found = stored(gathered.where(F.col("txn").isNotNull() & (F.size("items") > 1)), "baskets")
    starts = F.sequence(F.lit(1), F.size("items"), F.lit(block))
    # A stated number of tasks, as few bytes of blocks make many pairs.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cut = (found.where(F.size("items") > block).select("txn", "items", F.explode(starts).alias("i"))
           .select("txn", "items", "i", F.explode(F.sequence("i", F.size("items"), F.lit(block))).alias("j"))
           .select("txn", "i", "j", F.slice("items", F.col("i"), F.lit(block)).alias("left"),
                   F.slice("items", F.col("j"), F.lit(block)).alias("right"))
           .repartition(tasks, "txn", "i", "j").select("left", "right"))
    whole = found.where(F.size("items") <= block).select(F.col("items").alias("left"), F.col("items").alias("right"))
    pairs = (whole.union(cut).select(F.explode("left").alias("item_a"), "right")
             .select("item_a", F.explode("right").alias("item_b")).where("item_a < item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
    total = lines.select(F.countDistinct(F.col(txn))).first()[0]
    return counts.withColumn("total_baskets", F.lit(total).cast("bigint"))


def baskets(lines: DataFrame, txn: str, item: str) -> DataFrame:
    """One row per transaction with its set of clean items (possibly empty)."""
    items = clean_items(lines, txn, item).groupBy("txn").agg(F.collect_list("item").alias("items"))
    every = lines.select(F.col(txn).alias("txn")).distinct()
    return (every.join(items, "txn", "left")
            .select("txn", F.coalesce("items", F.array().cast("array<string>")).alias("items")))
