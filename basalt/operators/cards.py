"""Card transaction cleaning, missing-value counts, moments and standardization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = ["txn_time"] + [f"v{i}" for i in range(1, 29)] + ["amount"]
LABEL_TEXT = r'^[\s"]+|[\s"]+$'


def typed_label(c: str = "class"):
    """The class text without surrounding spaces and double quotes, as 0/1, else NULL."""
    t = F.regexp_replace(F.col(c), LABEL_TEXT, "")
    return F.when(t.isin("0", "1"), t.cast("int"))


def complete_rows(txns: DataFrame) -> DataFrame:
    """Rows with every feature present and a valid 0/1 class (``class`` typed as int)."""
    typed = txns.withColumn("class", typed_label("class"))
    cond = F.lit(True)
    for c in FEATURES + ["class"]:
        cond = cond & F.col(c).isNotNull()
    return typed.filter(cond).select(*FEATURES, "class")


def clean_txns(txns: DataFrame) -> DataFrame:
    """Complete rows with exact duplicates removed."""
    return complete_rows(txns).distinct()


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, missing)``: NULLs, plus NaNs in floating columns, in one aggregation."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    cols = [f.name for f in df.schema.fields]
    return df.agg(*aggs).unpivot([], cols, "column_name", "missing")


def moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, mean, std_pop, std_samp)`` per column, in one aggregation."""
    aggs = []
    for c in cols:
        aggs.append(F.struct(F.lit(c).alias("feature"), F.avg(c).alias("mean"),
                             F.stddev_pop(c).alias("std_pop"), F.stddev_samp(c).alias("std_samp")).alias(c))
    return df.agg(*aggs).select(F.explode(F.array(*cols)).alias("m")).select("m.*")


def fit_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float, float]]:
    """``{col: (mean, std_pop, std_samp)}`` as driver-side scalars (model parameters)."""
    return {r["feature"]: (r["mean"], r["std_pop"], r["std_samp"]) for r in moments(df, cols).collect()}


def standardize(df: DataFrame, params: dict[str, tuple[float, float, float]], use: str = "pop",
                constant: str = "keep") -> DataFrame:
    """``(x - mean) / std`` per fitted column.

    ``use`` picks the population or sample deviation.  A zero (or missing)
    deviation leaves the column unchanged with ``constant="keep"``, or sets it
    to 0 with ``constant="zero"``.
    """
    out = df
    for c, (mean, sp, ss) in params.items():
        sd = sp if use == "pop" else ss
        if not sd:
            if constant == "zero":
                out = out.withColumn(c, F.lit(0.0))
            continue
        out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(sd))
    return out


def unstandardize(df: DataFrame, params: dict[str, tuple[float, float, float]]) -> DataFrame:
    """Inverse of population standardization with constant columns kept."""
    out = df
    for c, (mean, sp, _) in params.items():
        if sp:
            out = out.withColumn(c, F.col(c) * F.lit(sp) + F.lit(mean))
    return out
