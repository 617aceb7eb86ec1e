"""Card-fraud jobs over ``card_txns``: cleaning, statistics and three classifiers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.operators import cards as C
from basalt.operators import logistic as L
from basalt.operators.metrics import auc_metrics, classification_metrics, f1_expr
from basalt.operators.trips import key_uniform
from basalt.sources.tables import load

SEED = 42
GD_FEATURES = [f"v{i}" for i in range(1, 29)] + ["amount"]
SEARCH_ITERATIONS = [50, 100, 200]
SEARCH_STEPS = [10.0, 15.0, 20.0]


def _txns(spark, root):
    return load(spark, root, "card_txns")


def card_txn_clean(spark: SparkSession, root: str) -> DataFrame:
    """Complete, labelled card transactions with exact duplicates removed."""
    return C.clean_txns(_txns(spark, root))


def card_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing (NULL or NaN) values per column of the raw transactions."""
    return C.missing_counts(_txns(spark, root))


def card_feature_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population and sample deviation of every feature over the cleaned rows."""
    return C.moments(C.clean_txns(_txns(spark, root)), C.FEATURES)


def card_feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with every feature standardized by population statistics."""
    clean = C.clean_txns(_txns(spark, root))
    return C.standardize(clean, C.fit_moments(clean, C.FEATURES), use="pop", constant="keep")


def split_rows(df: DataFrame, cols: list[str], weights, names, seed: int = SEED) -> DataFrame:
    """Adds ``split`` from a hash of the row's contents, so equal rows share a split."""
    key = F.xxhash64(*[F.col(c) for c in cols])
    u = key_uniform(key, seed)
    total, acc, expr = float(sum(weights)), 0.0, None
    for w, n in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(n)) if expr is None else expr.when(u < acc, F.lit(n))
    return df.withColumn("split", expr.otherwise(F.lit(names[-1])))


def _minibatch_model(spark, root):
    rows = C.complete_rows(_txns(spark, root))
    rows = split_rows(rows, C.FEATURES + ["class"], (0.8, 0.2), ("train", "test"))
    train = rows.filter(F.col("split") == "train")
    params = C.fit_moments(train, GD_FEATURES)
    scaled = C.standardize(rows, params, use="pop", constant="keep").withColumn("bias", F.lit(1.0))
    feats = GD_FEATURES + ["bias"]
    w, _ = L.fit_minibatch_gd(scaled.filter(F.col("split") == "train").withColumnRenamed("class", "label"),
                              feats, "label", rate=0.001, steps=200, batch=2048, tol=1e-6, seed=SEED)
    return rows, params, w, feats


def fraud_minibatch_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of a mini-batch-descent logistic model on standardized features."""
    rows, params, w, feats = _minibatch_model(spark, root)
    test = rows.filter(F.col("split") == "test")
    scaled_names = {f: f"_z_{f}" for f in GD_FEATURES}
    z = test
    for f in GD_FEATURES:
        mean, sp, _ = params[f]
        z = z.withColumn(scaled_names[f], (F.col(f) - F.lit(mean)) / F.lit(sp) if sp else F.col(f))
    z = z.withColumn("_z_bias", F.lit(1.0))
    scored = L.score(z, w, [scaled_names[f] for f in GD_FEATURES] + ["_z_bias"])
    return scored.select(*C.FEATURES, F.col("class").alias("label"), "probability", "prediction")


_COUNTS = {"tp": "true_positives", "fp": "false_positives", "tn": "true_negatives", "fn": "false_negatives"}


def fraud_minibatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, accuracy, and precision, recall and F1 of fraud, of the mini-batch model on its test split."""
    return classification_metrics(fraud_minibatch_logistic(spark, root)).withColumnsRenamed(_COUNTS)


def _search(spark, root):
    rows = split_rows(C.clean_txns(_txns(spark, root)), C.FEATURES + ["class"], (0.6, 0.2, 0.2),
                      ("train", "validation", "test"))
    train = rows.filter(F.col("split") == "train")
    params = C.fit_moments(train, C.FEATURES)
    scaled = C.standardize(rows, params, use="samp", constant="zero").withColumnRenamed("class", "label").persist()
    tr = scaled.filter(F.col("split") == "train")
    # The fits are independent and each is a chain of small jobs, so they are
    # submitted from separate driver threads and share the cluster.
    with ThreadPoolExecutor(max_workers=len(SEARCH_ITERATIONS) + 1) as pool:
        lbfgs = [pool.submit(L.fit_lbfgs, tr, C.FEATURES, "label", it, False, 0.0) for it in SEARCH_ITERATIONS]
        sgd = pool.submit(L.fit_sgd_paths, tr, C.FEATURES, "label", SEARCH_STEPS, max(SEARCH_ITERATIONS),
                          SEARCH_ITERATIONS, 0.5, 0.01, 0.001, SEED)
        models = [("lbfgs", it, None, f.result()[0]) for it, f in zip(SEARCH_ITERATIONS, lbfgs)]
        paths = sgd.result()
    for it in SEARCH_ITERATIONS:
        for s in SEARCH_STEPS:
            models.append(("sgd", it, s, paths[(s, it)]))
    return scaled, models


def _graded(scaled: DataFrame, models: list) -> list[tuple]:
    """Validation F1 of every model, and whether it is its method's best (the first of equals)."""
    fraud = lambda w: (L.sigmoid(L.margin(w, C.FEATURES)) >= 0.5).cast("int")
    f1 = scaled.filter(F.col("split") == "validation").agg(*[f1_expr(F.col("label"), fraud(w)).alias(f"f{i}") for i, (*_, w) in enumerate(models)]).first()
    best = {}
    for i, (method, *_) in enumerate(models):
        if method not in best or f1[i] > f1[best[method]]:
            best[method] = i
    return [(method, it, step, float(f1[i]), best[method] == i) for i, (method, it, step, _) in enumerate(models)]


def fraud_lbfgs_sgd_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation F1 of each L-BFGS and SGD grid point, with the chosen model per method."""
    scaled, models = _search(spark, root)
    table = _graded(scaled, models)
    scaled.unpersist()
    return spark.createDataFrame(table, "method string, iterations int, step double, validation_f1 double, chosen boolean")


def fraud_search_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Test measures of the L-BFGS and the SGD model that the search chooses by validation F1."""
    scaled, models = _search(spark, root)
    test, out = scaled.filter(F.col("split") == "test"), []
    for (method, it, step, _, chosen), (*_, w) in zip(_graded(scaled, models), models):
        if chosen:
            scored = L.score(test, w, C.FEATURES, inclusive=True)
            areas = auc_metrics(scored)
            out.append((method, it, step, *classification_metrics(scored).first(), areas["roc_auc"], areas["pr_auc"]))
    scaled.unpersist()
    counts = ", ".join(f"{name} long" for name in _COUNTS.values())
    return spark.createDataFrame(out, f"method string, iterations int, step double, {counts}, accuracy double, precision double, recall double, f1 double, roc_area double, pr_area double")


def _scaled_logistic(spark, root):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    rows = split_rows(C.clean_txns(_txns(spark, root)), C.FEATURES + ["class"], (0.8, 0.2), ("train", "test"))
    params = C.fit_moments(rows.filter(F.col("split") == "train"), ["txn_time", "amount"])
    feats = [f"v{i}" for i in range(1, 29)] + ["_s_txn_time", "_s_amount"]
    prepared = rows
    for c in ("txn_time", "amount"):
        mean, _, ss = params[c]
        prepared = prepared.withColumn(f"_s_{c}", (F.col(c) - F.lit(mean)) / F.lit(ss) if ss else F.lit(0.0))
    assembled = VectorAssembler(inputCols=feats, outputCol="_features").transform(prepared) \
        .withColumn("label", F.col("class"))
    model = LogisticRegression(featuresCol="_features", labelCol="label", maxIter=20, regParam=0.0,
                               fitIntercept=True).fit(assembled.filter(F.col("split") == "train"))
    test = model.transform(assembled.filter(F.col("split") == "test"))
    prob = vector_to_array(F.col("probability"))[1]
    scored = test.select(*C.FEATURES, "label", prob.alias("probability")) \
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    return model, feats, scored


def fraud_scaled_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of an unregularized logistic model with scaled time and amount."""
    return _scaled_logistic(spark, root)[2]


def fraud_scaled_logistic_report(spark: SparkSession, root: str) -> DataFrame:
    """Test measures, exact ROC and PR areas, intercept and coefficients of the scaled model, in one row."""
    model, feats, scored = _scaled_logistic(spark, root)
    areas = auc_metrics(scored)
    weight = {f.removeprefix("_s_"): float(x) for f, x in zip(feats, model.coefficients)}
    weights = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(weight[f]).alias("coefficient")) for f in C.FEATURES])
    return classification_metrics(scored).withColumnsRenamed(_COUNTS).withColumns({
        "roc_area": F.lit(areas["roc_auc"]), "pr_area": F.lit(areas["pr_auc"]), "intercept": F.lit(float(model.intercept)), "coefficients": weights})


CARD_MISSING_COUNTS_SQL = "UNPIVOT (SELECT " + ", ".join(
    [f"count_if({c} IS NULL OR isnan({c})) AS {c}" for c in C.FEATURES] + ["count_if(class IS NULL) AS class"]
) + " FROM card_txns) ON COLUMNS(*) INTO NAME column_name VALUE missing"

_CLEAN = """
WITH t AS (
  SELECT * EXCLUDE (class), regexp_replace(class, '^[\\s"]+|[\\s"]+$', '', 'g') AS c FROM card_txns
), clean AS (
  SELECT DISTINCT * EXCLUDE (c), CAST(c AS INT) AS class FROM t
  WHERE c IN ('0', '1') AND """ + " AND ".join(f"{c} IS NOT NULL" for c in C.FEATURES) + """
)
"""

CARD_TXN_CLEAN_SQL = _CLEAN + "SELECT * FROM clean"

CARD_FEATURE_MOMENTS_SQL = _CLEAN + "SELECT feature, m.mean, m.std_pop, m.std_samp FROM (UNPIVOT (SELECT " + ", ".join(
    f"{{'mean': avg({c}), 'std_pop': stddev_pop({c}), 'std_samp': stddev_samp({c})}} AS {c}" for c in C.FEATURES
) + " FROM clean) ON COLUMNS(*) INTO NAME feature VALUE m)"

CARD_FEATURE_STANDARDIZE_SQL = _CLEAN + ", s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in C.FEATURES
) + " FROM clean) SELECT " + ", ".join(
    f"CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN {c} ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in C.FEATURES
) + ", class FROM clean, s"
