import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basalt.operators import cards as C
from basalt.operators import logistic as L
from basalt.operators.metrics import classification_metrics, regression_metrics
from basalt.operators.trees import best_splits, fit_rank_tree
from basalt.sources.tables import load


def test_label_typing_and_completeness(spark):
    base = [0.5] * 30
    rows = [tuple(base) + ('"1"',), tuple(base) + (" 0 ",), tuple(base) + ("2",), tuple(base) + (None,),
            tuple([None] + base[1:]) + ("1",), tuple(base) + ('"1"',)]
    df = spark.createDataFrame(rows, C.FEATURES + ["class"])
    assert sorted(r["class"] for r in C.complete_rows(df).collect()) == [0, 1, 1]
    assert sorted(r["class"] for r in C.clean_txns(df).collect()) == [0, 1]


def test_population_standardization_round_trips(spark, root):
    clean = C.clean_txns(load(spark, root, "card_txns")).withColumn("k", F.monotonically_increasing_id()).cache()
    params = C.fit_moments(clean, C.FEATURES)
    back = C.unstandardize(C.standardize(clean, params), params)
    a = {r.k: r for r in clean.collect()}
    for r in back.collect():
        for f in C.FEATURES:
            assert math.isclose(r[f], a[r.k][f], rel_tol=1e-9, abs_tol=1e-9)


def _sigmoid(z):
    return 1 / (1 + np.exp(-z))


def test_minibatch_descent_matches_numpy_when_one_batch_holds_all_rows(spark):
    rng = np.random.default_rng(0)
    X = rng.normal(size=(300, 3))
    y = (X[:, 0] + 0.5 * X[:, 1] > 0).astype(float)
    df = spark.createDataFrame([tuple(map(float, x)) + (float(t),) for x, t in zip(X, y)], "a double, b double, c double, y double")
    w, steps = L.fit_minibatch_gd(df, ["a", "b", "c"], "y", rate=0.5, steps=7, batch=512, tol=0.0)
    ref = np.zeros(3)
    for _ in range(7):
        ref = ref - 0.5 / 512 * X.T @ (_sigmoid(X @ ref) - y)
    assert steps == 7 and np.allclose(w, ref, rtol=1e-9, atol=1e-12)


def test_sgd_paths_match_numpy_with_full_sampling(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 2))
    y = (X[:, 0] > 0).astype(float)
    df = spark.createDataFrame([tuple(map(float, x)) + (float(t),) for x, t in zip(X, y)], "a double, b double, y double")
    out = L.fit_sgd_paths(df, ["a", "b"], "y", [1.0, 2.0], iterations=4, snapshots=[2, 4], fraction=1.01,
                          reg=0.01, tol=0.0)
    for s in (1.0, 2.0):
        w = np.zeros(2)
        for t in range(1, 5):
            g = X.T @ (_sigmoid(X @ w) - y) / len(y)
            eta = s / math.sqrt(t)
            w = w * (1 - eta * 0.01) - eta * g
            if t in (2, 4):
                assert np.allclose(out[(s, t)], w, rtol=1e-9)


def test_metrics_guard_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    m = classification_metrics(df).first()
    assert (m.tp, m.tn, m.precision, m.recall, m.f1, m.accuracy) == (0, 2, 0.0, 0.0, 0.0, 1.0)
    r = regression_metrics(spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "y double, p double"), "y", "p").first()
    assert r.r2 == 0.0 and math.isclose(r.rmse, 1.0)


def test_rank_tree_finds_planted_split(spark):
    random.seed(2)
    rows = [(float(x), float(random.randint(0, 3)), (1000.0 if x > 5 else 10.0) + random.random())
            for x in [random.uniform(0, 10) for _ in range(400)]]
    df = spark.createDataFrame(rows, "x double, z double, y double")
    best = best_splits(df.withColumn("node", F.lit(0)), ["z", "x"], "y").first()
    # candidates are every 19th distinct value, so the cut lands near, not exactly at, 5
    assert best.feature_index == 1 and 4.0 < best.threshold < 6.0
    tree = fit_rank_tree(df, ["z", "x"], "y", max_depth=3, min_rows=4)
    assert tree.splits[0][0] == "x"
    preds = df.select(tree.predict().alias("p"), "y").collect()
    ys = [r.y for r in preds]
    assert all(min(ys) <= r.p <= max(ys) for r in preds)
    assert len({r.p for r in preds}) <= 8
    mse = sum((r.p - r.y) ** 2 for r in preds) / len(preds)
    assert mse < 0.05 * np.var(ys)


@pytest.mark.parametrize("rows,steps", [(1000, 12), (20_000, 3), (150, 4)])
def test_every_batch_has_its_exact_size(spark, rows, steps):
    # A third of the rows are copies of one another.
    df = spark.range(rows).selectExpr("cast(if(id % 3 = 0, 0, id) as double) as a", "cast(id % 2 as double) as y")
    table = L.batch_table(df, ["a"], "y", steps, 200, seed=1)
    batches = {t: [r.a for r in table.where(f"_t = {t}").collect()] for t in range(steps)}
    assert table.count() == sum(map(len, batches.values()))
    assert {len(b) for b in batches.values()} == {min(rows, 200)}
    each = max(1, rows // 200)
    for epoch in range(0, steps, each):
        unique = [a for t in range(epoch, min(epoch + each, steps)) for a in batches[t] if a]
        assert len(unique) == len(set(unique))
    assert len({tuple(sorted(b)) for b in batches.values()}) == (steps if rows > 200 else 1)


def test_step_sizes_share_a_pass_but_not_their_paths(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(400, 2))
    df = spark.createDataFrame([(*map(float, x), float(x[0] > 0.3)) for x in X], "a double, b double, y double")
    fit = lambda sizes: L.fit_sgd_paths(df, ["a", "b"], "y", sizes, 6, [3, 6])
    both = fit([1.0, 5.0])
    assert set(both) == {(s, n) for s in (1.0, 5.0) for n in (3, 6)}
    for key, weights in (fit([1.0]) | fit([5.0])).items():
        assert np.allclose(both[key], weights, rtol=1e-9)
