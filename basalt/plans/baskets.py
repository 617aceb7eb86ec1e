"""Basket jobs over ``basket_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.operators import baskets as B
from basalt.operators.itemsets import association_rules, frequent_itemsets, itemset_support
from basalt.session import stored
from basalt.sources.tables import load

APRIORI_MIN_SUPPORT = 0.01


def _lines(spark, root):
    return load(spark, root, "basket_lines")


def basket_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction, each item with its count, most frequent first."""
    return B.item_counts(_lines(spark, root), "txn", "item")


def basket_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each transaction from its items' letters and digits, with star discounts."""
    return B.basket_cost(_lines(spark, root), "txn", "item")


def shared_basket_items(spark: SparkSession, root: str) -> DataFrame:
    """Inverted index of items in more than one distinct transaction."""
    return B.shared_items(_lines(spark, root), "txn", "item", min_txns=2)


def distinct_basket_items(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct trimmed, non-empty item."""
    return B.distinct_items(_lines(spark, root), "item")


def pair_support_counts(spark: SparkSession, root: str) -> DataFrame:
    """Baskets holding each co-occurring item pair, with the number of baskets."""
    return B.pair_support(_lines(spark, root), "txn", "item")


def apriori_frequent_itemsets(spark: SparkSession, root: str, min_support: float = APRIORI_MIN_SUPPORT) -> DataFrame:
    """Itemsets contained in at least ``min_support`` of the baskets, of every size."""
    return frequent_itemsets(B.baskets(_lines(spark, root), "txn", "item"), "items", min_support)


def basket_association_rules(spark: SparkSession, root: str, min_support: float = APRIORI_MIN_SUPPORT) -> DataFrame:
    """Which item tends to be bought along with which others, from all frequent itemsets."""
    itemsets = stored(apriori_frequent_itemsets(spark, root, min_support), "itemsets")
    return association_rules(itemsets, _lines(spark, root).select("txn").distinct().count())


def basket_bundle_support(spark: SparkSession, root: str) -> DataFrame:
    """For every set of items that someone bought as a whole basket: baskets with just these items, and baskets that hold them all."""
    items = B.clean_items(_lines(spark, root), "txn", "item")
    whole = stored(items.groupBy("txn").agg(F.sort_array(F.collect_list("item")).alias("items")), "baskets")
    bundles = whole.groupBy("items").agg(F.count("*").alias("exact_baskets"))
    return itemset_support(whole.select("txn", F.explode("items").alias("item")), "txn", "item", bundles, keep=("exact_baskets",))


_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

BASKET_ITEM_COUNTS_SQL = f"""
WITH c AS (
  SELECT {_TRIM.format(c='txn')} AS txn, {_TRIM.format(c='item')} AS item, count(*) AS n
  FROM basket_lines WHERE item IS NOT NULL GROUP BY 1, 2
)
SELECT txn, string_agg('[' || item || ', ' || n || ']', ' ' ORDER BY n DESC, item COLLATE "C") AS item_counts
FROM c GROUP BY txn
"""

BASKET_COST_SQL = """
SELECT txn, CAST(sum(CAST(length(regexp_replace(item, '[^A-Za-z0-9]', '', 'g')) AS DECIMAL(18,1))
                     * CASE WHEN suffix(item, '*') THEN 0.8 ELSE 1 END) AS DECIMAL(18,1)) AS cost
FROM basket_lines WHERE item IS NOT NULL GROUP BY txn
"""

SHARED_BASKET_ITEMS_SQL = f"""
WITH p AS (
  SELECT DISTINCT {_TRIM.format(c='item')} AS item, {_TRIM.format(c='txn')} AS txn
  FROM basket_lines WHERE item IS NOT NULL
)
SELECT item, string_agg(txn, ', ' ORDER BY txn COLLATE "C") AS txns
FROM p GROUP BY item HAVING count(*) >= 2
"""

DISTINCT_BASKET_ITEMS_SQL = f"""
SELECT DISTINCT {_TRIM.format(c='item')} AS item FROM basket_lines
WHERE item IS NOT NULL AND {_TRIM.format(c='item')} <> ''
"""

PAIR_SUPPORT_COUNTS_SQL = f"""
WITH b AS (
  SELECT DISTINCT txn, {_TRIM.format(c='item')} AS item FROM basket_lines
  WHERE item IS NOT NULL AND {_TRIM.format(c='item')} <> ''
)
SELECT x.item AS item_a, y.item AS item_b, count(*) AS baskets,
       (SELECT count(DISTINCT txn) FROM basket_lines) AS total_baskets
FROM b x JOIN b y ON x.txn = y.txn AND x.item COLLATE "C" < y.item COLLATE "C"
GROUP BY 1, 2
"""

# Level-wise brute force up to four items (one size beyond any result on the
# bundled tables), pruned to frequent single items.
APRIORI_FREQUENT_ITEMSETS_SQL = f"""
WITH b AS (
  SELECT DISTINCT txn, {_TRIM.format(c='item')} AS item FROM basket_lines
  WHERE item IS NOT NULL AND {_TRIM.format(c='item')} <> ''
), n AS (SELECT count(DISTINCT txn) AS n FROM basket_lines),
f1 AS (SELECT item FROM b GROUP BY item HAVING count(*) >= 0.01 * (SELECT n FROM n)),
bf AS (SELECT b.* FROM b JOIN f1 USING (item)),
c AS (
  SELECT [item] AS items, count(*) AS support_count FROM bf GROUP BY item
  UNION ALL
  SELECT [x.item, y.item], count(*) FROM bf x JOIN bf y ON x.txn = y.txn AND x.item < y.item
  GROUP BY x.item, y.item
  UNION ALL
  SELECT [x.item, y.item, z.item], count(*) FROM bf x
  JOIN bf y ON x.txn = y.txn AND x.item < y.item JOIN bf z ON y.txn = z.txn AND y.item < z.item
  GROUP BY x.item, y.item, z.item
  UNION ALL
  SELECT [x.item, y.item, z.item, w.item], count(*) FROM bf x
  JOIN bf y ON x.txn = y.txn AND x.item < y.item JOIN bf z ON y.txn = z.txn AND y.item < z.item
  JOIN bf w ON z.txn = w.txn AND z.item < w.item
  GROUP BY x.item, y.item, z.item, w.item
)
SELECT items, CAST(len(items) AS INT) AS size, support_count FROM c
WHERE support_count >= 0.01 * (SELECT n FROM n)
"""

# Every frequent set of two or more items, and each of its items in turn as the consequent.
BASKET_ASSOCIATION_RULES_SQL = f"""
WITH f AS ({APRIORI_FREQUENT_ITEMSETS_SQL}),
r AS (SELECT items, support_count, unnest(items) AS consequent FROM f WHERE size > 1)
SELECT a.items AS antecedent, r.consequent, r.support_count, r.support_count / a.support_count AS confidence,
       r.support_count / a.support_count / (c.support_count / (SELECT count(DISTINCT txn) FROM basket_lines)) AS lift
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.consequent) JOIN f c ON c.items = [r.consequent]
"""

BASKET_BUNDLE_SUPPORT_SQL = f"""
WITH l AS (
  SELECT DISTINCT txn, {_TRIM.format(c='item')} AS item FROM basket_lines
  WHERE item IS NOT NULL AND {_TRIM.format(c='item')} <> ''
), b AS (SELECT txn, list(item ORDER BY item) AS items FROM l GROUP BY txn),
s AS (SELECT items, count(*) AS n FROM b GROUP BY items)
SELECT x.items, x.n AS exact_baskets, CAST(sum(y.n) AS BIGINT) AS support_count
FROM s x JOIN s y ON list_has_all(y.items, x.items) GROUP BY x.items, x.n
"""
