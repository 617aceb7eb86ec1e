"""Frequent itemsets with spark.ml's parallel FP-growth."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basalt.functions.prefix import running_totals
from basalt.session import stored


def frequent_itemsets(baskets: DataFrame, items: str, min_support: float) -> DataFrame:
    """All itemsets in at least ``min_support`` of the baskets, of every size.

    ``baskets`` has one row per basket (an empty basket still counts towards
    the total).  FP-growth partitions the search by item, so no candidate
    sets are shipped around as in level-wise Apriori, and it yields the same
    itemsets and counts.  Output: ``items`` (sorted), ``size``,
    ``support_count``, ordered by size and then count descending.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be in (0, 1]")
    data = baskets.select(F.array_distinct(F.col(items)).alias("_items"))
    n = data.count()
    if n == 0:
        return data.sparkSession.createDataFrame([], "items array<string>, size int, support_count bigint")
    # The exact count threshold, ceil(min_support * n) in decimal arithmetic; FP-growth
    # takes a fraction, so pass one that lands on that count without rounding error.
    needed = math.ceil(Decimal(str(min_support)) * n)
    model = FPGrowth(itemsCol="_items", minSupport=(needed - 0.5) / n, minConfidence=1.0).fit(data)
    return (model.freqItemsets
            .select(F.sort_array("items").alias("items"), F.size("items").alias("size"),
                    F.col("freq").alias("support_count"))
            .orderBy(F.col("size"), F.col("support_count").desc(), F.col("items")))


def association_rules(itemsets: DataFrame, baskets: int) -> DataFrame:
    """For every frequent itemset and item in it: how often who buys the other items buys this one too.

    ``itemsets`` holds all frequent sets with their counts among ``baskets`` baskets, so the
    parts of every set are looked up in the same table.  Output: ``antecedent`` (sorted),
    ``consequent``, ``support_count``, ``confidence`` and ``lift``.
    """
    rules = itemsets.where("size > 1").select("items", "support_count", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support_count")
    known = itemsets.select(F.col("items").alias("antecedent"), F.col("support_count").alias("antecedent_count"))
    single = itemsets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support_count").alias("consequent_count"))
    both = F.col("antecedent_count").cast("double") * F.col("consequent_count")
    return rules.join(known, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "support_count", (F.col("support_count") / F.col("antecedent_count")).alias("confidence"),
        (F.col("support_count").cast("double") * F.lit(baskets) / both).alias("lift"))


def itemset_support(baskets: DataFrame, txn: str, item: str, candidates: DataFrame, few: int = 64, keep: tuple[str, ...] = ()) -> DataFrame:
    """Number of baskets that hold every item of each candidate set.

    ``baskets`` is ``(txn, item)`` with items distinct per basket; ``candidates`` has
    ``items array<string>``, returned sorted, once per set, with 0 where no basket holds
    it; empty sets are left out.  ``keep`` names columns of the candidates to return as
    well; equal sets must agree in them.

    Items are numbered from the rarest on, and sets are short lists of these numbers until
    the end.  Candidates form a prefix tree with each set's rarest item first.  All baskets
    walk down the tree together, one level per pass: a basket keeps only the items that may
    still follow, and baskets that have become equal go on as one row with a count.  So a
    popular item, which comes last, causes few rows.  Below a node with at most ``few``
    candidates these are compared with the baskets that have reached it, and only baskets at
    the other nodes go on.  Each level's nodes are written first, so that Spark knows their
    size and moves baskets and candidates to them only if they are many.
    """
    lines = baskets.select(F.col(txn).alias("txn"), F.col(item).alias("item"))
    rarity = lines.groupBy("item").agg(F.count("*").alias("n")).select("item", F.struct("n", "item").alias("rarity"))
    numbers = stored(running_totals(rarity, [], "rarity", []).select("item", F.col("rank").cast("int").alias("number")), "item-numbers")
    rarest_first = F.sort_array(F.collect_set("number")).alias("rest")
    root = F.array().cast("array<int>").alias("node")
    wanted = candidates.select(F.sort_array(F.array_distinct("items")).alias("items"), *keep).withColumn("item", F.explode("items"))
    wanted = stored(wanted.join(numbers, "item", "left").groupBy("items").agg(rarest_first, *[F.first(c).alias(c) for c in keep]), "itemsets")
    tree = wanted.where("size(rest) = size(items)").select(root, "rest")
    held = lines.join(numbers, "item").groupBy("txn").agg(rarest_first).select(root, "rest", F.lit(1).cast("bigint").alias("n"))
    found = []
    while not tree.isEmpty():
        nodes = stored(tree.groupBy("node").agg((F.count_if(F.size("rest") > 0) > few).alias("many")), "itemset-nodes")
        tree = tree.join(nodes, "node")
        held = stored(held.join(nodes, "node").groupBy("node", "rest", "many").agg(F.sum("n").alias("n")), "itemset-baskets")
        here = stored(tree.where("not many or size(rest) = 0").select("node", F.col("rest").alias("needed")), "itemset-leaves")
        hits = held.join(here, "node").where(F.size(F.array_except("needed", "rest")) == 0)
        found.append(hits.select(F.concat("node", "needed").alias("rest"), "n"))
        tree = tree.where("many and size(rest) > 0")
        tree = stored(tree.select(F.expr("concat(node, slice(rest, 1, 1))").alias("node"), F.expr("slice(rest, 2, size(rest))").alias("rest")), "itemset-tree")
        steps = held.where("many").select("node", "rest", "n", F.posexplode("rest").alias("at", "next"))
        held = steps.select(F.expr("concat(node, array(next))").alias("node"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "n")
    if not found:
        return wanted.select("items", *keep, F.lit(0).cast("bigint").alias("support_count"))
    support = reduce(DataFrame.union, found).groupBy("rest").agg(F.sum("n").alias("n"))
    known = F.when(F.size("rest") == F.size("items"), F.coalesce("n", F.lit(0))).otherwise(0)
    return wanted.join(support, "rest", "left").select("items", *keep, known.cast("bigint").alias("support_count"))
