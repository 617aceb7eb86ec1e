import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from basalt.operators import baskets as B
from basalt.operators import points as P
from basalt.operators.calls import long_calls
from basalt.operators.itemsets import frequent_itemsets, itemset_support
from basalt.operators.tagged import keyed_join, split_tagged


def test_item_counts_and_cost(spark):
    rows = [("t1", "milk"), ("t1", " milk "), ("t1", "orange"), ("t1", None), ("t2", "Bread*"),
            ("t2", "bread* "), ("t2", "é1*"), ("t2", "")]
    df = spark.createDataFrame(rows, "txn string, item string")
    counts = dict(tuple(r) for r in B.item_counts(df, "txn", "item").collect())
    assert counts["t1"] == "[milk, 2] [orange, 1]"
    assert counts["t2"] == "[, 1] [Bread*, 1] [bread*, 1] [é1*, 1]"
    cost = dict(tuple(r) for r in B.basket_cost(df, "txn", "item").collect())
    assert cost["t1"] == Decimal("14.0")
    assert cost["t2"] == Decimal(str(5 * 0.8 + 5 + 1 * 0.8))


def test_pairs_split_big_baskets_exactly(spark):
    random.seed(3)
    rows = [("big", f"i{k}") for k in range(40)] + [(f"t{j}", f"i{random.randrange(12)}") for j in range(60)
                                                      for _ in range(3)]
    rows += [("t0", None), ("t1", " ")]
    df = spark.createDataFrame(rows, "txn string, item string")
    got = {(r.item_a, r.item_b): r.baskets for r in B.pair_support(df, "txn", "item", block=7).collect()}
    baskets = {}
    for t, i in rows:
        if i and i.strip():
            baskets.setdefault(t, set()).add(i.strip())
    want = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_pairs_are_formed_where_baskets_lie(spark):
    rows = [("t1", "b"), ("t1", " a"), ("t1", "a"), ("t1", "B"), ("t2", "a"), ("t2", "b"), ("t3", "a"), ("t4", None), (None, "a"), (None, "b")]
    pairs = B.pair_support(spark.createDataFrame(rows, "txn string, item string"), "txn", "item", block=2)
    assert sorted(map(tuple, pairs.collect())) == [("B", "a", 1, 4), ("B", "b", 1, 4), ("a", "b", 2, 4)]
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_clean_items_keep_each_item_of_a_basket_once(spark):
    rows = [("t1", " a "), ("t1", "a"), ("t1", "A"), ("t2", None), ("t2", " "), (None, "b"), (None, "b"), ("t3", "c"), ("t3", "c")]
    items = B.clean_items(spark.createDataFrame(rows, "txn string, item string"), "txn", "item")
    assert sorted(items.collect(), key=str) == sorted([("t1", "a"), ("t1", "A"), (None, "b"), ("t3", "c")], key=str)


def test_frequent_itemsets_agree_with_direct_support(spark):
    rows = [("t1", ["a", "b", "c"]), ("t2", ["a", "b"]), ("t3", ["a", "c", "a"]), ("t4", []), ("t5", ["b"])]
    df = spark.createDataFrame(rows, "txn string, items array<string>")
    fi = frequent_itemsets(df, "items", 0.4)
    got = {tuple(r["items"]): r["support_count"] for r in fi.collect()}
    assert got == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2}
    flat = df.select("txn", F.explode(F.array_distinct("items")).alias("item"))
    direct = {tuple(r["items"]): r["support_count"] for r in itemset_support(flat, "txn", "item", fi).collect()}
    assert direct == got


def test_group_centres(spark):
    rows = [("g", 1), ("g", 2), ("g", 3), ("g", 4), ("h", -1), ("h", -2), ("k", 1), ("k", 0), ("k", 0), ("k", 0),
            ("k", 0), ("k", 0), ("k", 0), ("k", 0)]
    df = spark.createDataFrame(rows, "grp string, x int")
    med = dict(tuple(r) for r in P.upper_median(df, "grp", "x").collect())
    assert med == {"g": 3, "h": -1, "k": 0}
    sums = df.groupBy("grp").agg(F.sum(F.col("x").cast("bigint")).alias("s"), F.count("*").alias("n"))
    means = dict(tuple(r) for r in sums.select("grp", P.round_half_up_mean("s", "n")).collect())
    assert means == {"g": Decimal("2.50"), "h": Decimal("-1.50"), "k": Decimal("0.13")}


def test_kmeans_tie_goes_to_smaller_centre_and_empty_centres_vanish(spark):
    rows = [("a", 50), ("b", 0), ("c", 100), ("d", -10)]
    df = spark.createDataFrame(rows, "name string, x int")
    got = {r.centre: (r.new_centre, r.members) for r in P.kmeans_step(df, "name", "x", [0, 100, 500]).collect()}
    assert got == {0: (40 / 3, ["a", "b", "d"]), 100: (100.0, ["c"])}
    stable = P.kmeans_until_stable(df, "x", [0, 100, 200]).collect()
    assert sorted((r.centre, r.points) for r in stable) == [(40 / 3, 3), (100.0, 1)]


def test_dense_histogram(spark):
    df = spark.createDataFrame([(3,), (3,), (-2,), (0,), (None,)], "x int")
    got = [tuple(r) for r in P.dense_histogram(df.filter("x is not null"), "x").collect()]
    assert got == [(-2, 1), (0, 1), (1, 0), (2, 0), (3, 2)]
    neg = spark.createDataFrame([(-3,), (-1,)], "x int")
    assert [tuple(r) for r in P.dense_histogram(neg, "x").collect()] == [(-3, 1), (-1, 1)]


def test_long_calls_are_judged_per_call(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [("a", "x", t0, t0 + 60 * m + dt.timedelta(seconds=59), "1"), ("b", "x", t0, t0 + 61 * m, "1"),
            ("b", "x", t0, t0 + 90 * m, " 1"), ("c", "x", t0, None, "1"), ("d", "x", t0, t0 + 30 * m, "1"),
            ("d", "x", t0, t0 + 40 * m, "1"), ("e", "x", t0 + 90 * m, t0, "1")]
    df = spark.createDataFrame(rows, "caller string, callee string, start_time timestamp_ntz, "
                                     "end_time timestamp_ntz, flag string")
    assert [tuple(r) for r in long_calls(df).collect()] == [("b", 61)]


def test_keyed_joins(spark):
    rows = [("FoodPrice", "Burger", "5"), ("FoodPrice", "Burger", " 6 "), ("FoodQuantity", "Burger", "5"),
            ("FoodPrice", "Pizza", "8"), ("FoodQuantity", "Pizza", "3"), ("FoodPrice", "Fries", "4"),
            ("FoodQuantity", "Cake", "2"), ("FoodQuantity", "Cake", "0"), ("foodprice", "Cake", "9"),
            ("FoodRating", "Pizza", "1"), ("FoodPrice", "Tea", "1a"), ("FoodPrice", "Tea", None),
            ("FoodQuantity", "Tea", "")]
    t = split_tagged(spark.createDataFrame(rows, "tag string, item_key string, value string"),
                     {"FoodPrice": "price", "FoodQuantity": "quantity"})

    def j(how):
        return sorted(tuple(r) for r in keyed_join(t["price"], t["quantity"], how).collect())
    assert j("inner") == [("Burger", 6, 5), ("Pizza", 8, 3)]
    assert j("left") == [("Burger", 6, 5), ("Fries", 4, None), ("Pizza", 8, 3)]
    assert sorted(j("right"), key=str) == sorted([("Burger", 6, 5), ("Cake", None, 0), ("Cake", None, 2),
                                                 ("Pizza", 8, 3)], key=str)
    assert sorted(j("full"), key=str) == sorted([("Burger", 6, 5), ("Cake", None, 2), ("Fries", 4, None),
                                                ("Pizza", 8, 3)], key=str)
