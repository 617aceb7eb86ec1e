"""Table comparison, itemset counts, quantity trends and feature drift on small tables built here."""

import datetime
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from basalt.operators.comparison import _brief, compare_tables
from basalt.operators.features import feature_drift
from basalt.operators.itemsets import itemset_support
from basalt.operators.sales import quantity_trend

ROWS = "k long, a string, b string, c array<string>"


def changes(spark, earlier, later, **options):
    found = compare_tables(spark.createDataFrame(earlier, ROWS), spark.createDataFrame(later, ROWS), ["k"], **options)
    return {r.k: (r.change, r.changed_columns, r.earlier_copies, r.later_copies) for r in found.collect()}


@pytest.mark.parametrize("ranges", [1, 1 << 16])
def test_compare_tables(spark, ranges):
    same = [(1, "x", None, None), (1, "x", None, None), (2, None, None, [None])]
    earlier = same + [(3, "x", None, []), (4, "a", "b", ["p", None]), (5, "", "q", None), (6, "u", "v", None), (None, "n", "n", None), (8, "a", "b", []), (8, "c", "d", [])]
    later = same + [(3, None, "x", []), (4, "a", "b", [None, "p"]), (5, None, "q", None), (6, "u", "v", None), (6, "u", "v", None), (7, "new", "", None), (8, "a", "d", []), (8, "c", "b", [])]
    expected = {3: ("changed", ["a", "b"], 1, 1), 4: ("changed", ["c"], 1, 1), 5: ("changed", ["a"], 1, 1), 6: ("copies", [], 1, 2),
                7: ("added", [], 0, 1), None: ("removed", [], 1, 0), 8: ("changed", [], 2, 2)}
    assert changes(spark, earlier, later, ranges=ranges) == expected
    swapped = changes(spark, later, earlier, ranges=ranges)
    assert swapped[7] == ("removed", [], 1, 0) and swapped[None] == ("added", [], 0, 1) and set(swapped) == set(expected)
    assert changes(spark, earlier, earlier[::-1], ranges=ranges) == {}
    assert changes(spark, [], [], ranges=ranges) == {}


def test_long_texts_are_not_held_to_count_equal_rows(spark):
    rows = spark.createDataFrame([(1, "x" * 5000, None, ["p"])], ROWS).select(F.struct("*").alias("row"))
    row = rows.select(_brief(rows.schema["row"].dataType, ["k"]).alias("row")).select("row.*")
    assert row.dtypes == [("k", "bigint"), ("a", "bigint"), ("b", "bigint"), ("c", "array<string>")]
    assert row.first()["b"] is None


@pytest.mark.parametrize("few", [0, 2, 64])
def test_itemset_support(spark, few):
    rng = np.random.default_rng(3)
    sets = [frozenset(f"i{x}" for x in np.minimum(rng.geometric(0.25, rng.integers(1, 8)), 15)) for _ in range(150)]
    baskets = spark.createDataFrame([(t, i) for t, items in enumerate(sets) for i in items], "txn long, item string")
    asked = set(sets[:60]) | {frozenset(s) for s in (["i1"], ["i1", "unknown"], ["unknown"], ["i14", "i15", "i13", "i12"])}
    rows = [(sorted(s, reverse=True),) for s in asked] + [(["i1", "i1"],), ([],)]
    found = itemset_support(baskets, "txn", "item", spark.createDataFrame(rows, "items array<string>"), few=few).collect()
    assert {tuple(r["items"]): r.support_count for r in found} == {tuple(sorted(s)): sum(s <= b for b in sets) for s in asked}
    assert len(found) == len(asked)


def test_itemset_support_without_baskets(spark):
    baskets, sets = spark.createDataFrame([], "txn long, item string"), spark.createDataFrame([(["a"],)], "items array<string>")
    assert [tuple(r) for r in itemset_support(baskets, "txn", "item", sets).collect()] == [(["a"], 0)]


def test_itemset_support_returns_columns_of_the_candidates(spark):
    baskets = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "b"), (None, "b"), ("t3", None)], "txn string, item string")
    rows = [(["b", "a"], 5), (["a", "b"], 5), (["b"], 6), (["b", None], 7), (["c"], None), ([], 8), (None, 9)]
    found = itemset_support(baskets, "txn", "item", spark.createDataFrame(rows, "items array<string>, sold int"), keep=("sold",))
    assert found.columns == ["items", "sold", "support_count"]
    assert sorted(map(tuple, found.collect()), key=str) == [(["a", "b"], 5, 1), (["b"], 6, 3), (["c"], None, 0), ([None, "b"], 7, 0)]


def test_quantity_trend_equals_plain_windows(spark):
    rng = np.random.default_rng(4)
    start = datetime.date(2024, 1, 1)
    sales = [(start + datetime.timedelta(int(d)), f"s{s}", None if q == 0 else int(q), None if o == 0 else f"o{o}")
             for d, s, q, o in zip(rng.integers(0, 120, 200), rng.integers(0, 4, 200), rng.integers(0, 5, 200), rng.integers(0, 25, 200))]
    found = quantity_trend(spark.createDataFrame(sales, "d date, sku string, qty int, o string"), "d", "sku", "qty", "o", weeks=3).collect()
    expected = {}
    for monday in (start + datetime.timedelta(7 * w) for w in range(40)):
        if monday <= max(s[0] for s in sales) + datetime.timedelta(7):
            for sku in {s[1] for s in sales}:
                ages = [((monday - d).days, q or 0, o) for d, s, q, o in sales if s == sku and 0 < (monday - d).days <= 42]
                if ages:
                    expected[monday, sku] = (sum(q for a, q, _ in ages if a <= 21), sum(q for a, q, _ in ages if a > 21), len({o for a, _, o in ages if a <= 21 and o}))
    assert {(r.report_date, r.sku): (r.quantity, r.previous_quantity, r.orders) for r in found} == expected


def test_quantity_trend_moves_an_order_once(spark):
    d = [datetime.date(2024, 1, day) for day in (1, 9, 10, 29)]
    sales = [(d[0], "s", 1, "o"), (d[0], "s", 1, "o"), (d[1], "s", None, "o"), (d[2], "s", 2, "o"), (d[3], "s", 4, "o"),
             (d[3], None, 8, "o"), (d[3], None, 8, None), (None, "s", 16, "o")]
    trend = quantity_trend(spark.createDataFrame(sales, "d date, sku string, qty int, o string"), "d", "sku", "qty", "o", weeks=2)
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(sku#\d+, order#\d+", plan)) == 1
    found = {(r.report_date.isoformat(), r.sku): (r.quantity, r.previous_quantity, r.orders) for r in trend.collect()}
    assert found == {("2024-01-08", "s"): (2, 0, 1), ("2024-01-15", "s"): (4, 0, 1), ("2024-01-22", "s"): (2, 2, 1),
                     ("2024-01-29", "s"): (0, 4, 0), ("2024-02-05", "s"): (4, 2, 1), ("2024-02-05", None): (16, 0, 1)}


def test_quantity_trend_of_nothing(spark):
    assert quantity_trend(spark.createDataFrame([], "d date, sku string, qty int, o string"), "d", "sku", "qty", "o").collect() == []


def test_feature_drift(spark):
    a, b = [1.0, 2.0, 2.0, 5.0, None], [0.0, 2.0, 9.0]
    rows = lambda xs: spark.createDataFrame([(x, None) for x in xs], "x double, empty int")
    found = {r.feature: tuple(r)[1:] for r in feature_drift(rows(a), rows(b), ["x", "empty"]).collect()}
    share = lambda xs, x: sum(v <= x for v in xs if v is not None) / sum(v is not None for v in xs)
    assert found["x"][:2] == (4, 3) and found["x"][3] == 2
    assert found["x"][2] == pytest.approx(max(abs(share(a, x) - share(b, x)) for x in (0, 1, 2, 5, 9)))
    assert found["empty"] == (0, 0, None, None)
    assert {r.drift for r in feature_drift(rows(a), rows(a + a), ["x"]).collect()} == {0.0}
