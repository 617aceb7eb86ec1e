"""Trip-duration regression jobs over ``taxi_trips``, ``zones`` and ``trip_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.operators import outliers as O
from basalt.operators import trips as T
from basalt.operators.metrics import regression_metrics
from basalt.operators.trees import (best_splits, cross_validate, describe_tree, fit_rank_tree,
                                    tree_pipeline)
from basalt.operators.zones import trips_touching
from basalt.plans.trips import log_mad_clean
from basalt.session import materialize
from basalt.sources.tables import load

SEED = 42
RANK_FEATURES = ["vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                 "dropoff_latitude", "pickup_hour", "pickup_weekday", "pickup_day_of_year"]
LOG_MAD_FEATURES = ["vendor_index", "passenger_count", "distance_m", "pickup_hour", "pickup_day",
                    "pickup_month", "flag"]
INDEXED_FEATURES = ["vendor_id", "passenger_count", "distance_m", "pickup_hour", "pickup_day", "pickup_month",
                    "flag_index"]
CV_GRID = [{"maxDepth": d, "minInstancesPerNode": m, "maxBins": b}
           for d in (5, 10, 15) for m in (5, 10, 20) for b in (32, 64)]


def _features(df: DataFrame) -> DataFrame:
    return (T.add_calendar_features(T.add_trip_metrics(df))
            .withColumn("vendor_index", F.col("vendor_id") - 1)
            .withColumn("flag", (F.col("store_and_fwd_flag") == "Y").cast("int")))


def _split(trips: DataFrame) -> DataFrame:
    return T.split_by_key(trips, "id", (0.8, 0.2), SEED)


def trip_best_split(spark: SparkSession, root: str) -> DataFrame:
    """The single threshold split of all complete trips that most lowers duration variance."""
    rows = _features(load(spark, root, "taxi_trips"))
    cond = F.lit(True)
    for c in RANK_FEATURES:
        cond = cond & F.col(c).isNotNull()
    rows = rows.filter(cond).select(*RANK_FEATURES, "trip_duration").withColumn("node", F.lit(0))
    best = best_splits(rows, RANK_FEATURES, "trip_duration")
    names = F.array(*[F.lit(c) for c in RANK_FEATURES])
    return best.select(F.element_at(names, F.col("feature_index") + 1).alias("feature"), "threshold", "score",
                       "left_n", "right_n")


def rank_tree_training(spark: SparkSession, root: str):
    """Cleaned, zone-touching trips split by id; training rows fenced by IQR with positive speed."""
    trips = T.consistent_durations(load(spark, root, "taxi_trips"))
    cols = [c for c in trips.columns if c != "id"]
    deduped = trips.groupBy(*cols).agg(F.min("id").alias("id"))
    touching = deduped.join(trips_touching(deduped, load(spark, root, "zones")), "id", "left_semi")
    # Checkpointed once: the fences and every tree level read these rows again.
    split = materialize(_split(_features(touching)))
    train = split.filter(F.col("split") == "train")
    fenced = O.filter_iqr(train.filter(F.col("distance_m").isNotNull() & F.col("speed_kmh").isNotNull()),
                          ["distance_m", "speed_kmh"], 1.5).filter(F.col("speed_kmh") > 0)
    cond = F.lit(True)
    for c in RANK_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return fenced.filter(cond), split.filter(F.col("split") == "test")


def _rank_tree(spark, root):
    train, test = rank_tree_training(spark, root)
    n = train.count()
    tree = fit_rank_tree(train, RANK_FEATURES, "trip_duration", max_depth=3, min_rows=max(1, -(-n // 100)))
    return tree, test


def trip_rank_tree_model(spark: SparkSession, root: str) -> DataFrame:
    """Depth-3 rank-split tree predictions of duration for every trip request."""
    tree, _ = _rank_tree(spark, root)
    requests = T.add_calendar_features(load(spark, root, "trip_requests"))
    return requests.select("id", tree.predict().cast("double").alias("trip_duration"))


def trip_rank_tree_report(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE and R-squared of the rank tree."""
    tree, test = _rank_tree(spark, root)
    return regression_metrics(test.withColumn("prediction", tree.predict()), "trip_duration", "prediction")


def _log_mad_tree(spark, root):
    split = _split(load(spark, root, "taxi_trips"))
    train, _ = log_mad_clean(split.filter(F.col("split") == "train"), exact=True)
    pipe, _ = tree_pipeline(LOG_MAD_FEATURES, "trip_duration", depth=10, bins=64, min_rows=20)
    model = pipe.fit(_features(train))
    return model, _features(split.filter(F.col("split") == "test"))


def trip_tree_log_mad(spark: SparkSession, root: str) -> DataFrame:
    """Depth-10 tree on log-MAD-cleaned trips; predictions for every trip request."""
    model, _ = _log_mad_tree(spark, root)
    req = _features(load(spark, root, "trip_requests").withColumn("trip_duration", F.lit(None).cast("int")))
    return model.transform(req).select("id", F.col("prediction").cast("double").alias("prediction"))


def trip_tree_log_mad_report(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE and R-squared on the unfiltered test split."""
    model, test = _log_mad_tree(spark, root)
    return regression_metrics(model.transform(test), "trip_duration", "prediction")


def indexed_training(spark: SparkSession, root: str):
    split = _split(load(spark, root, "taxi_trips"))
    train, _ = log_mad_clean(split.filter(F.col("split") == "train"), exact=True)
    return _features(train), _features(split.filter(F.col("split") == "test"))


def _indexed_tree(spark, root):
    train, test = indexed_training(spark, root)
    pipe, _ = tree_pipeline(INDEXED_FEATURES, "trip_duration", depth=10, bins=64, min_rows=20,
                            index_flag="store_and_fwd_flag", max_categories=4)
    return pipe.fit(train), test


def trip_tree_indexed_features(spark: SparkSession, root: str) -> DataFrame:
    """Tree pipeline with an indexed flag and categorical low-cardinality features; request predictions."""
    model, _ = _indexed_tree(spark, root)
    req = _features(load(spark, root, "trip_requests").withColumn("trip_duration", F.lit(None).cast("int")))
    return model.transform(req).select("id", F.col("prediction").cast("double").alias("prediction"))


def trip_tree_indexed_report(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE, R-squared, depth, node count and feature importances of the indexed tree, in one row."""
    model, test = _indexed_tree(spark, root)
    tree = describe_tree(model, INDEXED_FEATURES)
    shares = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(x).alias("importance")) for f, x in tree["importances"].items()])
    return regression_metrics(model.transform(test), "trip_duration", "prediction").select(
        "rmse", F.col("r2").alias("r_squared"), F.lit(tree["depth"]).cast("int").alias("depth"), F.lit(tree["nodes"]).cast("int").alias("nodes"), shares.alias("importances"))


def trip_tree_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold cross-validated RMSE of each depth, leaf-size and bins combination."""
    train, _ = indexed_training(spark, root)
    folds = train.withColumn("fold", F.pmod(F.xxhash64(F.lit(SEED), F.col("id")), F.lit(3)).cast("int"))
    pipe, tree = tree_pipeline(INDEXED_FEATURES, "trip_duration", index_flag="store_and_fwd_flag", max_categories=4)
    # The indexing stages learn category lists, not labels: fit them once and
    # cross-validate only the tree over the indexed, checkpointed features.
    from pyspark.ml import Pipeline
    prep = Pipeline(stages=pipe.getStages()[:-1]).fit(folds)
    indexed = materialize(prep.transform(folds).select(tree.getFeaturesCol(), "trip_duration", "fold"))
    try:
        rmse = cross_validate(indexed, tree, tree, "trip_duration", CV_GRID, "fold", folds=3)
    finally:
        indexed.unpersist()
    best = min(range(len(rmse)), key=lambda i: (rmse[i], i))
    rows = [(g["maxDepth"], g["minInstancesPerNode"], g["maxBins"], r, i == best)
            for i, (g, r) in enumerate(zip(CV_GRID, rmse))]
    return spark.createDataFrame(rows, "max_depth int, min_rows_per_node int, max_bins int, mean_rmse double, "
                                       "best boolean")


# Brute force: every candidate of every feature scored with window sums.
TRIP_BEST_SPLIT_SQL = """
WITH t AS (
  SELECT vendor_id::DOUBLE AS f0, passenger_count::DOUBLE AS f1, pickup_longitude AS f2, pickup_latitude AS f3,
         dropoff_longitude AS f4, dropoff_latitude AS f5, hour(pickup_datetime)::DOUBLE AS f6,
         (isodow(pickup_datetime) - 1)::DOUBLE AS f7, dayofyear(pickup_datetime)::DOUBLE AS f8,
         trip_duration::DOUBLE AS y
  FROM taxi_trips
  WHERE vendor_id IS NOT NULL AND passenger_count IS NOT NULL AND pickup_longitude IS NOT NULL
    AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
    AND pickup_datetime IS NOT NULL AND trip_duration IS NOT NULL
), tot AS (SELECT count(*) AS n, sum(y) AS ts, sum(y * y) AS tss, CAST(floor(sqrt(count(*))) AS BIGINT) AS q FROM t),
long AS (
  SELECT 0 AS f, f0 AS x, y FROM t UNION ALL SELECT 1, f1, y FROM t UNION ALL SELECT 2, f2, y FROM t
  UNION ALL SELECT 3, f3, y FROM t UNION ALL SELECT 4, f4, y FROM t UNION ALL SELECT 5, f5, y FROM t
  UNION ALL SELECT 6, f6, y FROM t UNION ALL SELECT 7, f7, y FROM t UNION ALL SELECT 8, f8, y FROM t
), v AS (SELECT f, x, count(*) AS c, sum(y) AS s, sum(y * y) AS ss FROM long GROUP BY f, x),
r AS (
  SELECT f, x, row_number() OVER w - 1 AS rnk, count(*) OVER (PARTITION BY f) AS m,
         sum(c) OVER w AS lc, sum(s) OVER w AS ls, sum(ss) OVER w AS lss
  FROM v WINDOW w AS (PARTITION BY f ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), cand AS (
  SELECT * FROM r, tot
  WHERE n - lc > 0
    AND (m <= q OR (m // (q + 1) > 0 AND rnk % (m // (q + 1)) = 0 AND rnk // (m // (q + 1)) BETWEEN 1 AND q))
)
SELECT ['vendor_id', 'passenger_count', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
        'dropoff_latitude', 'pickup_hour', 'pickup_weekday', 'pickup_day_of_year'][f + 1] AS feature,
       x AS threshold,
       ((lss - ls * ls / lc) + ((tss - lss) - (ts - ls) * (ts - ls) / (n - lc))) / n AS score,
       lc AS left_n, n - lc AS right_n
FROM cand ORDER BY score, f, x LIMIT 1
"""
