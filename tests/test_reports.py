"""Reports agree with the jobs they describe; strict inputs are refused."""

import json
import math

import pytest
from pyspark.sql import types as T

from basalt.operators import outliers
from basalt.plans import cards, trip_models, trips
from basalt.sources.files import read_records
from basalt.sources.tables import load


def test_fraud_report_counts_predictions(spark, root):
    r = cards.fraud_scaled_logistic_report(spark, root).first()
    assert r.true_positives + r.false_positives + r.true_negatives + r.false_negatives == cards.fraud_scaled_logistic(spark, root).count()
    assert [c.feature for c in r.coefficients] == ["txn_time", *(f"v{i}" for i in range(1, 29)), "amount"]


def test_tree_report(spark, root):
    r = trip_models.trip_tree_indexed_report(spark, root).first()
    assert r.rmse >= 0 and r.r_squared <= 1 and r.nodes % 2 == 1 and r.depth <= 10
    assert math.isclose(sum(x.importance for x in r.importances), 1)


def test_log_mad_bounds_hold_for_kept_trips(spark, root):
    bounds = {r.column_name: r for r in trips.trip_log_mad_bounds(spark, root).collect()}
    kept = trips.log_mad_clean(load(spark, root, "taxi_trips"))[0]
    low, high = kept.selectExpr("min(trip_duration)", "max(trip_duration)").first()
    assert bounds["trip_duration"].lower_bound <= low and high <= bounds["trip_duration"].upper_bound
    assert set(bounds) == {"trip_duration", "distance_m"}


def test_fences_of_an_empty_table_keep_nothing(spark):
    empty = spark.createDataFrame([], "x double")
    assert outliers.filter_iqr(empty, ["x"]).count() == 0 and outliers.filter_mad(empty, ["x"]).count() == 0


def test_bad_record_raises(spark, tmp_path):
    (tmp_path / "in.txt").write_text("a,1\nb,x\n")
    rows = read_records(spark, str(tmp_path / "in.txt"), ",", [("k", T.StringType()), ("n", T.IntegerType())], on_bad="fail")
    with pytest.raises(Exception, match="bad record"):
        rows.select("k").collect()
