"""Taxi-trip feature, quality and exploration operators.

All per-row work is native Column arithmetic; aggregates are single passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basalt.functions.geo import haversine_m

PROFILE_COLUMNS = ["trip_duration", "passenger_count", "pickup_longitude", "pickup_latitude",
                   "dropoff_longitude", "dropoff_latitude"]


def distance_m() -> Column:
    return haversine_m(F.col("pickup_latitude"), F.col("pickup_longitude"),
                       F.col("dropoff_latitude"), F.col("dropoff_longitude"))


def speed_kmh(dist: Column, seconds: Column) -> Column:
    """Metres over seconds in km/h; NULL for a NULL distance or a zero duration."""
    return F.try_divide(dist, seconds.cast("double")) * F.lit(3.6)


def add_trip_metrics(trips: DataFrame) -> DataFrame:
    """Adds ``distance_m`` (haversine, metres) and ``speed_kmh``."""
    return (trips.withColumn("distance_m", distance_m())
            .withColumn("speed_kmh", speed_kmh(F.col("distance_m"), F.col("trip_duration"))))


def add_calendar_features(trips: DataFrame, ts: str = "pickup_datetime", prefix: str = "pickup_") -> DataFrame:
    """Hour, day of month, month, weekday (Monday 0) and day of year of a zone-less timestamp."""
    t = F.col(ts)
    return (trips.withColumn(f"{prefix}hour", F.hour(t))
            .withColumn(f"{prefix}day", F.dayofmonth(t))
            .withColumn(f"{prefix}month", F.month(t))
            .withColumn(f"{prefix}weekday", F.weekday(t))
            .withColumn(f"{prefix}day_of_year", F.dayofyear(t)))


def elapsed_seconds(start: str = "pickup_datetime", end: str = "dropoff_datetime") -> Column:
    return F.expr(f"timestampdiff(SECOND, {start}, {end})")


def consistent_durations(trips: DataFrame) -> DataFrame:
    """Trips whose stated duration equals drop-off minus pickup in whole seconds."""
    return trips.filter(F.col("trip_duration") == elapsed_seconds())


def inconsistent_durations(trips: DataFrame) -> DataFrame:
    """Trips whose stated duration differs from the elapsed whole seconds."""
    return (trips.select("id", "trip_duration", elapsed_seconds().alias("elapsed_seconds"))
            .filter(~F.col("trip_duration").eqNullSafe(F.col("elapsed_seconds"))))


def flag_suspect_trips(trips: DataFrame) -> DataFrame:
    """Five overlapping flags by duration and distance; a NULL distance sets neither distance flag."""
    d, dist = F.col("trip_duration"), F.col("distance_m")
    zero = F.coalesce(dist == 0, F.lit(False))
    return trips.select(
        "id",
        (d > 86_400).alias("over_24h"),
        d.between(79_200, 86_400).alias("h22_to_24h"),
        (d <= 300).alias("under_5min"),
        zero.alias("zero_distance"),
        (zero & (d < 6_000)).alias("zero_distance_under_6000s"))


def feature_dedup(trips: DataFrame, key: str = "id") -> DataFrame:
    """Distinct rows once ``key`` is dropped (NULLs equal NULLs)."""
    return trips.drop(key).distinct()


def top_k(df: DataFrame, by: str, k: int = 5, tiebreak: str = "id") -> DataFrame:
    """The ``k`` largest rows by ``by`` (ties by ``tiebreak``) with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    ``k`` rows per partition; the rank is numbered over those ``k`` rows only.
    """
    best = df.orderBy(F.col(by).desc(), F.col(tiebreak).asc()).limit(k)
    w = Window.orderBy(F.col(by).desc(), F.col(tiebreak).asc())
    return best.withColumn("rank", F.row_number().over(w))


def key_uniform(key: Column, seed: int) -> Column:
    """A deterministic uniform number in [0, 1) from a key and a seed (53-bit hash)."""
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each key kept with probability ``fraction``, independent of partitioning."""
    return df.filter(key_uniform(F.col(key), seed) < fraction)


def split_by_key(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = 42,
                 names=("train", "test")) -> DataFrame:
    """Adds ``split``: each key lands in one named split by a hash of key and seed."""
    total = float(sum(weights))
    u = key_uniform(F.col(key), seed)
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)


def frequency_index(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value, its frequency and its index by descending frequency (ties by value).

    The window runs over the distinct values only (one row per value after a
    partial/final count).
    """
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count("*").alias("frequency"))
    w = Window.orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, distinct_values)`` for every column, in one aggregation."""
    row = df.agg(*[F.countDistinct(c).alias(c) for c in cols])
    return row.unpivot([], cols, "feature", "distinct_values")


def log_histogram(df: DataFrame, col: str, bins: int = 150) -> DataFrame:
    """Equal-width bins of ``log10(col)`` over positive values, with empty bins filled.

    ``lo`` and ``hi`` are two scalars; binning is one partial/final count; the
    ``bins``-row frame of bin edges is generated by ``spark.range``.
    """
    pos = df.filter(F.col(col) > 0).select(F.log10(F.col(col).cast("double")).alias("v"))
    lo, hi = pos.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        counts = spark.createDataFrame([], "bin int, n bigint")
        width = 0.0
        lo = 0.0
    else:
        width = (hi - lo) / bins
        if width > 0:
            b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
        else:
            b = F.lit(1)
        counts = pos.groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    out = all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return out.withColumn("sqrt_n", F.sqrt(F.col("n").cast("double"))).orderBy("bin")


def profile(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, min, max and approximate quartiles per column, in one pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min_value"),
                     F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__q")[0].alias("q1"),
                     F.col(f"{c}__q")[1].alias("q2"), F.col(f"{c}__q")[2].alias("q3")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def column_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact min, max, mean and interpolated median per column."""
    from basalt.functions.quantiles import exact_quantiles
    med = exact_quantiles(df.select([F.col(c).cast("double").alias(c) for c in cols]), cols, [0.5])
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min_value"),
                     F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__mean").alias("mean_value"),
                     F.lit(med[(c, 0.5)]).cast("double").alias("median_value")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
