"""Evaluation of classifiers and regressors in single aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _safe(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Confusion counts, accuracy, and precision, recall and F1 of class 1 (zero denominators give 0)."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
               F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    prec, rec = _safe(tp, tp + fp), _safe(tp, tp + fn)
    return c.select("tp", "fp", "tn", "fn", _safe(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"),
                    F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec)).alias("f1"))


def f1_expr(label, pred):
    """F1 of class 1 as an aggregate expression (0 when undefined)."""
    tp = F.count_if((label == 1) & (pred == 1))
    fp = F.count_if((label == 0) & (pred == 1))
    fn = F.count_if((label == 1) & (pred == 0))
    den = 2 * tp + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise((2 * tp).cast("double") / den)


def auc_metrics(df: DataFrame, label: str = "label", score: str = "probability") -> dict[str, float]:
    """Exact areas under the ROC and precision-recall curves (no score binning)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    out = {}
    for name, metric in (("roc_auc", "areaUnderROC"), ("pr_auc", "areaUnderPR")):
        ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName=metric, numBins=0)
        out[name] = ev.evaluate(data)
    return out


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """RMSE and R-squared in one aggregation; R-squared is 0 when the label is constant."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    a = df.agg(F.count("*").alias("n"), F.sum((y - p) * (y - p)).alias("sse"),
               F.var_pop(y).alias("var"))
    return a.select("n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                    F.when(F.col("var") == 0, F.lit(0.0))
                    .otherwise(1 - (F.col("sse") / F.col("n")) / F.col("var")).alias("r2"))
