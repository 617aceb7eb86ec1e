"""Jobs whose result has no single SQL statement, checked by laws, brute force or accuracy."""

import math

from pyspark.sql import functions as F
from basalt.plans import cards, trip_models, trips
from basalt.sources.tables import load
from tests.oracle import duck


def test_profile_exact_moments_and_quartile_ranks(spark, root):
    got = {r.column_name: r for r in trips.trip_profile(spark, root).collect()}
    for c in ["trip_duration", "pickup_latitude", "dropoff_longitude"]:
        n, mean, sd, lo, hi = duck(root, f"SELECT count({c}), avg({c}), stddev_samp({c}), min({c}), max({c}) "
                                         f"FROM taxi_trips")[0]
        r = got[c]
        assert r.n == n and math.isclose(r.mean, mean, rel_tol=1e-9) and math.isclose(r.stddev, sd, rel_tol=1e-9)
        assert (r.min_value, r.max_value) == (lo, hi)
        vals = sorted(v for (v,) in duck(root, f"SELECT {c} FROM taxi_trips WHERE {c} IS NOT NULL"))
        for p, q in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_approximate_log_mad_filter_is_close_to_exact(spark, root):
    exact = {r.id for r in trips.trip_log_mad_filter(spark, root).collect()}
    approx = {r.id for r in trips.trip_log_mad_filter_approx(spark, root).collect()}
    n = load(spark, root, "taxi_trips").count()
    assert len(exact ^ approx) <= 0.01 * n


def _classifier_laws(pred, rows_in_test):
    rows = pred.collect()
    assert len(rows) == rows_in_test
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1 if r.probability > 0.5 else 0)


def test_minibatch_and_scaled_logistic_laws(spark, root):
    raw = cards.C.complete_rows(load(spark, root, "card_txns"))
    split = cards.split_rows(raw, cards.C.FEATURES + ["class"], (0.8, 0.2), ("train", "test"))
    _classifier_laws(cards.fraud_minibatch_logistic(spark, root), split.filter("split = 'test'").count())
    clean = cards.split_rows(cards.C.clean_txns(load(spark, root, "card_txns")), cards.C.FEATURES + ["class"],
                             (0.8, 0.2), ("train", "test"))
    _classifier_laws(cards.fraud_scaled_logistic(spark, root), clean.filter("split = 'test'").count())


def test_search_grid_laws(spark, root):
    rows = cards.fraud_lbfgs_sgd_search(spark, root).collect()
    assert len(rows) == 12
    for method in ("lbfgs", "sgd"):
        mine = [r for r in rows if r.method == method]
        chosen = [r for r in mine if r.chosen]
        assert len(chosen) == 1
        best = max(r.validation_f1 for r in mine)
        assert chosen[0].validation_f1 == best
        assert chosen[0] == next(r for r in mine if r.validation_f1 == best)
        assert all(0.0 <= r.validation_f1 <= 1.0 for r in mine)


def test_search_report_covers_the_test_split(spark, root):
    report = {r.method: r for r in cards.fraud_search_test_report(spark, root).collect()}
    assert set(report) == {"lbfgs", "sgd"} and report["lbfgs"].step is None and report["sgd"].step is not None
    clean = cards.split_rows(cards.C.clean_txns(load(spark, root, "card_txns")), cards.C.FEATURES + ["class"], (0.6, 0.2, 0.2), ("train", "validation", "test"))
    rows = [clean.filter(f"split = 'test' and class = {c}").count() for c in (0, 1)]
    for r in report.values():
        assert [r.true_negatives + r.false_positives, r.true_positives + r.false_negatives] == rows
        assert r.accuracy == (r.true_positives + r.true_negatives) / sum(rows) and 0 <= r.pr_area <= 1 and 0 <= r.roc_area <= 1


def _prediction_laws(spark, root, df, col, lo, hi, max_distinct):
    ids = {r.id for r in load(spark, root, "trip_requests").select("id").collect()}
    rows = df.collect()
    assert len(rows) == len(ids) and {r.id for r in rows} == ids
    values = {r[col] for r in rows}
    assert None not in values and len(values) <= max_distinct
    assert all(lo - 1e-6 <= v <= hi + 1e-6 for v in values)


def test_tree_predictions_stay_within_training_labels(spark, root):
    train, _ = trip_models.rank_tree_training(spark, root)
    lo, hi = train.agg(F.min("trip_duration"), F.max("trip_duration")).first()
    _prediction_laws(spark, root, trip_models.trip_rank_tree_model(spark, root), "trip_duration", lo, hi, 8)
    train2, _ = trip_models.indexed_training(spark, root)
    lo, hi = train2.agg(F.min("trip_duration"), F.max("trip_duration")).first()
    _prediction_laws(spark, root, trip_models.trip_tree_log_mad(spark, root), "prediction", lo, hi, 1024)
    _prediction_laws(spark, root, trip_models.trip_tree_indexed_features(spark, root), "prediction", lo, hi, 1024)


def test_cross_validation_grid(spark, root):
    rows = trip_models.trip_tree_cross_validation(spark, root).collect()
    assert len(rows) == 18 and sum(r.best for r in rows) == 1
    best = next(r for r in rows if r.best)
    assert best.mean_rmse == min(r.mean_rmse for r in rows) and all(r.mean_rmse > 0 for r in rows)
    assert [(r.max_depth, r.min_rows_per_node, r.max_bins) for r in rows][:3] == [(5, 5, 32), (5, 5, 64), (5, 10, 32)]
