"""Taxi-trip exploration, feature and cleaning jobs over ``taxi_trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basalt.operators import outliers as O
from basalt.operators import trips as T
from basalt.operators.features import feature_drift
from basalt.operators.zones import trips_touching, zone_flows
from basalt.sources.tables import load

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7
SPLIT_SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)
DRIFT_FEATURES = ["vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
                  "distance_m", "pickup_hour", "pickup_weekday", "pickup_day_of_year"]


def _trips(spark, root):
    return load(spark, root, "taxi_trips")


def trip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, range and approximate quartiles of the numeric trip columns."""
    return T.profile(_trips(spark, root), T.PROFILE_COLUMNS)


def trip_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact min, max, mean and interpolated median of the numeric trip columns."""
    return T.column_report(_trips(spark, root), T.PROFILE_COLUMNS)


def trip_duration_log_histogram(spark: SparkSession, root: str) -> DataFrame:
    """150 equal-width bins of log10 duration with counts and their square roots."""
    return T.log_histogram(_trips(spark, root), "trip_duration", 150)


def longest_trips_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five trips with the longest stated duration."""
    return T.top_k(_trips(spark, root), "trip_duration", 5).select(
        F.col("rank").cast("int").alias("rank"), "id", "trip_duration")


def fastest_trips_top5(spark: SparkSession, root: str) -> DataFrame:
    """The five trips with the highest average speed."""
    fast = T.add_trip_metrics(_trips(spark, root)).filter(F.col("speed_kmh").isNotNull())
    return T.top_k(fast, "speed_kmh", 5).select(F.col("rank").cast("int").alias("rank"), "id", "speed_kmh")


def trip_row_sample(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent Bernoulli sample of trip ids, stable under repartitioning."""
    return T.sample_by_key(_trips(spark, root).select("id"), "id", SAMPLE_FRACTION, SAMPLE_SEED)


def trip_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 train/test assignment of every trip by a hash of its id."""
    return T.split_by_key(_trips(spark, root).select("id"), "id", SPLIT_WEIGHTS, SPLIT_SEED)


def flag_frequency_index(spark: SparkSession, root: str) -> DataFrame:
    """Store-and-forward flag values indexed by descending frequency."""
    return T.frequency_index(_trips(spark, root), "store_and_fwd_flag").select(
        F.col("value").alias("flag"), "frequency", F.col("index").alias("flag_index"))


def model_features(trips: DataFrame, flag_index: DataFrame | None = None) -> DataFrame:
    """The seven tree-model features; ``flag_index`` maps flag -> index when given."""
    f = T.add_calendar_features(T.add_trip_metrics(trips))
    if flag_index is not None:
        f = f.join(flag_index.select(F.col("flag").alias("store_and_fwd_flag"), "flag_index"),
                   "store_and_fwd_flag", "left")
    return f


def trip_categorical_features(spark: SparkSession, root: str, max_categories: int = 4) -> DataFrame:
    """Which of the seven model features have at most ``max_categories`` distinct values."""
    trips = _trips(spark, root)
    f = model_features(trips).withColumn("flag_index", F.col("store_and_fwd_flag"))
    names = ["vendor_id", "passenger_count", "distance_m", "pickup_hour", "pickup_day", "pickup_month", "flag_index"]
    counts = T.distinct_counts(f, names)
    order = F.array(*[F.lit(n) for n in names])
    return (counts.select("feature", F.col("distinct_values").cast("bigint").alias("distinct_values"),
                          (F.col("distinct_values") <= max_categories).alias("categorical"))
            .orderBy(F.array_position(order, F.col("feature"))))


def trip_duration_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose stated duration differs from drop-off minus pickup."""
    return T.inconsistent_durations(_trips(spark, root))


def trip_feature_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trips once the id is dropped."""
    return T.feature_dedup(_trips(spark, root))


def trip_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Pickup hour, day, month, weekday (Monday 0) and day of year."""
    return T.add_calendar_features(_trips(spark, root)).select(
        "id", "pickup_hour", "pickup_day", "pickup_month", "pickup_weekday", "pickup_day_of_year")


def trip_distance_speed(spark: SparkSession, root: str) -> DataFrame:
    """Haversine distance in metres and average speed in km/h."""
    return T.add_trip_metrics(_trips(spark, root)).select("id", "distance_m", "speed_kmh")


def suspect_trip_flags(spark: SparkSession, root: str) -> DataFrame:
    """Five overlapping suspect-trip flags."""
    return T.flag_suspect_trips(T.add_trip_metrics(_trips(spark, root)))


def trip_iqr_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trips inside the 1.5 IQR fences on both distance and speed."""
    m = (T.add_trip_metrics(_trips(spark, root)).select("id", "distance_m", "speed_kmh")
         .filter(F.col("distance_m").isNotNull() & F.col("speed_kmh").isNotNull()))
    return O.filter_iqr(m, ["distance_m", "speed_kmh"], 1.5).select("id")


def trip_mad_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trips within three MADs of the median on duration and distance."""
    m = (T.add_trip_metrics(_trips(spark, root))
         .select("id", F.col("trip_duration").cast("double").alias("trip_duration"), "distance_m")
         .filter(F.col("distance_m").isNotNull()))
    return O.filter_mad(m, ["trip_duration", "distance_m"], 3.0).select("id")


def trips_touching_zones(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose pickup or drop-off lies strictly inside any zone."""
    return trips_touching(_trips(spark, root), load(spark, root, "zones"))


def trip_zone_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and their median duration between every pair of zones, and to and from outside."""
    return zone_flows(_trips(spark, root), load(spark, root, "zones"))


def log_mad_clean(trips: DataFrame, exact: bool = True):
    """Trips kept by the two-stage log-MAD fence, and the fence bounds."""
    m = T.add_trip_metrics(trips)
    return O.filter_log_mad(m, 3.0, exact)


def trip_log_mad_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Duration (seconds) and distance (metres) outside which the log-MAD filter drops trips; a stage without trips has no row."""
    bounds = log_mad_clean(_trips(spark, root))[1]
    rows = [(name, *bounds[key]) for name, key in (("trip_duration", "trip_duration_seconds"), ("distance_m", "distance_metres"))]
    return spark.createDataFrame([r for r in rows if r[1] == r[1]], "column_name string, lower_bound double, upper_bound double")


def trip_log_mad_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trips kept by the log-duration then log-distance MAD fences (exact medians)."""
    return log_mad_clean(_trips(spark, root), exact=True)[0].select("id")


def trip_log_mad_filter_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same fences with approximate medians, for very large inputs."""
    return log_mad_clean(_trips(spark, root), exact=False)[0].select("id")


def trip_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the trips to predict differ from the past trips that the models learn from, per feature."""
    past, asked = (T.add_calendar_features(load(spark, root, name).withColumn("distance_m", T.distance_m())) for name in ("taxi_trips", "trip_requests"))
    return feature_drift(past, asked, DRIFT_FEATURES).withColumnsRenamed({"known": "trips", "new": "requests"})


_METRICS = """
WITH m AS (
  SELECT *, 2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_m
  FROM (SELECT *, pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
                  + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                    * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2) AS h
        FROM taxi_trips)
), ms AS (
  SELECT *, CASE WHEN trip_duration <> 0 THEN distance_m / trip_duration * 3.6 END AS speed_kmh FROM m
)
"""

TRIP_DISTANCE_SPEED_SQL = _METRICS + "SELECT id, distance_m, speed_kmh FROM ms"

SUSPECT_TRIP_FLAGS_SQL = _METRICS + """
SELECT id, trip_duration > 86400 AS over_24h, trip_duration BETWEEN 79200 AND 86400 AS h22_to_24h,
       trip_duration <= 300 AS under_5min, coalesce(distance_m = 0, false) AS zero_distance,
       coalesce(distance_m = 0 AND trip_duration < 6000, false) AS zero_distance_under_6000s
FROM ms
"""

TRIP_CALENDAR_FEATURES_SQL = """
SELECT id, hour(pickup_datetime) AS pickup_hour, day(pickup_datetime) AS pickup_day,
       month(pickup_datetime) AS pickup_month, isodow(pickup_datetime) - 1 AS pickup_weekday,
       dayofyear(pickup_datetime) AS pickup_day_of_year
FROM taxi_trips
"""

TRIP_DURATION_CONSISTENCY_SQL = """
SELECT id, trip_duration, date_diff('second', pickup_datetime, dropoff_datetime) AS elapsed_seconds
FROM taxi_trips WHERE trip_duration IS DISTINCT FROM date_diff('second', pickup_datetime, dropoff_datetime)
"""

TRIP_FEATURE_DEDUP_SQL = """
SELECT DISTINCT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
       pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
FROM taxi_trips
"""

LONGEST_TRIPS_TOP5_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trip_duration DESC, id) AS INT) AS rank, id, trip_duration
FROM taxi_trips ORDER BY trip_duration DESC, id LIMIT 5
"""

FASTEST_TRIPS_TOP5_SQL = _METRICS + """
SELECT CAST(row_number() OVER (ORDER BY speed_kmh DESC, id) AS INT) AS rank, id, speed_kmh
FROM ms WHERE speed_kmh IS NOT NULL ORDER BY speed_kmh DESC, id LIMIT 5
"""

FLAG_FREQUENCY_INDEX_SQL = """
SELECT store_and_fwd_flag AS flag, count(*) AS frequency,
       CAST(row_number() OVER (ORDER BY count(*) DESC, store_and_fwd_flag) - 1 AS INT) AS flag_index
FROM taxi_trips GROUP BY store_and_fwd_flag
"""

TRIP_CATEGORICAL_FEATURES_SQL = _METRICS + """
, d AS (
  SELECT count(DISTINCT vendor_id) AS vendor_id, count(DISTINCT passenger_count) AS passenger_count,
         count(DISTINCT distance_m) AS distance_m, count(DISTINCT hour(pickup_datetime)) AS pickup_hour,
         count(DISTINCT day(pickup_datetime)) AS pickup_day, count(DISTINCT month(pickup_datetime)) AS pickup_month,
         count(DISTINCT store_and_fwd_flag) AS flag_index
  FROM ms
)
SELECT feature, distinct_values, distinct_values <= 4 AS categorical
FROM (UNPIVOT d ON COLUMNS(*) INTO NAME feature VALUE distinct_values)
"""

TRIP_COLUMN_REPORT_SQL = """
SELECT column_name, s.* FROM (UNPIVOT (SELECT
  {'min_value': min(trip_duration)::DOUBLE, 'max_value': max(trip_duration)::DOUBLE,
   'mean_value': avg(trip_duration)::DOUBLE, 'median_value': quantile_cont(trip_duration, 0.5)::DOUBLE} AS trip_duration,
  {'min_value': min(passenger_count)::DOUBLE, 'max_value': max(passenger_count)::DOUBLE,
   'mean_value': avg(passenger_count)::DOUBLE, 'median_value': quantile_cont(passenger_count, 0.5)::DOUBLE} AS passenger_count,
  {'min_value': min(pickup_longitude), 'max_value': max(pickup_longitude),
   'mean_value': avg(pickup_longitude), 'median_value': quantile_cont(pickup_longitude, 0.5)} AS pickup_longitude,
  {'min_value': min(pickup_latitude), 'max_value': max(pickup_latitude),
   'mean_value': avg(pickup_latitude), 'median_value': quantile_cont(pickup_latitude, 0.5)} AS pickup_latitude,
  {'min_value': min(dropoff_longitude), 'max_value': max(dropoff_longitude),
   'mean_value': avg(dropoff_longitude), 'median_value': quantile_cont(dropoff_longitude, 0.5)} AS dropoff_longitude,
  {'min_value': min(dropoff_latitude), 'max_value': max(dropoff_latitude),
   'mean_value': avg(dropoff_latitude), 'median_value': quantile_cont(dropoff_latitude, 0.5)} AS dropoff_latitude
  FROM taxi_trips) ON COLUMNS(*) INTO NAME column_name VALUE s)
"""

TRIP_DURATION_LOG_HISTOGRAM_SQL = """
WITH v AS (SELECT log10(trip_duration) AS v FROM taxi_trips WHERE trip_duration > 0),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 150 AS width FROM v),
c AS (SELECT CASE WHEN b.width > 0 THEN least(CAST(floor((v.v - b.lo) / b.width) AS BIGINT) + 1, 150) ELSE 1 END AS bin,
             count(*) AS n FROM v, b GROUP BY 1),
bins AS (SELECT CAST(unnest(range(1, 151)) AS INT) AS bin)
SELECT bins.bin, b.lo + (bins.bin - 1) * b.width AS lower, b.lo + bins.bin * b.width AS upper,
       coalesce(c.n, 0) AS n, sqrt(coalesce(c.n, 0)) AS sqrt_n
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""

TRIP_IQR_FILTER_SQL = _METRICS + """
, f AS (SELECT * FROM ms WHERE distance_m IS NOT NULL AND speed_kmh IS NOT NULL),
q AS (SELECT quantile_cont(distance_m, 0.25) AS d1, quantile_cont(distance_m, 0.75) AS d3,
             quantile_cont(speed_kmh, 0.25) AS s1, quantile_cont(speed_kmh, 0.75) AS s3 FROM f)
SELECT id FROM f, q
WHERE distance_m BETWEEN d1 - 1.5 * (d3 - d1) AND d3 + 1.5 * (d3 - d1)
  AND speed_kmh BETWEEN s1 - 1.5 * (s3 - s1) AND s3 + 1.5 * (s3 - s1)
"""

TRIP_MAD_FILTER_SQL = _METRICS + """
, f AS (SELECT id, CAST(trip_duration AS DOUBLE) AS t, distance_m AS d FROM ms WHERE distance_m IS NOT NULL),
med AS (SELECT median(t) AS mt, median(d) AS md FROM f),
a AS (SELECT median(abs(t - mt)) AS mad_t, median(abs(d - md)) AS mad_d FROM f, med)
SELECT id FROM f, med, a WHERE abs(t - mt) <= 3 * mad_t AND abs(d - md) <= 3 * mad_d
"""

TRIP_LOG_MAD_FILTER_SQL = _METRICS + """
, s1 AS (SELECT *, ln(trip_duration + 1) AS y FROM ms),
m1 AS (SELECT median(y) AS med FROM s1),
a1 AS (SELECT median(abs(y - med)) AS mad FROM s1, m1),
k1 AS (SELECT s1.* FROM s1, m1, a1 WHERE abs(y - med) <= 3 * mad AND distance_m IS NOT NULL),
s2 AS (SELECT *, ln(distance_m + 1) AS z FROM k1),
m2 AS (SELECT median(z) AS med FROM s2),
a2 AS (SELECT median(abs(z - med)) AS mad FROM s2, m2)
SELECT id FROM s2, m2, a2 WHERE abs(z - med) <= 3 * mad
"""

# Brute force over every (point, part) pair with an even-odd ray count.
_ENDS_IN_ZONES = """
WITH pts AS (
  SELECT id, 'pickup' AS kind, pickup_longitude AS x, pickup_latitude AS y FROM taxi_trips
  UNION ALL
  SELECT id, 'dropoff', dropoff_longitude, dropoff_latitude FROM taxi_trips
  WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
), edges AS (
  SELECT zone_id, part_no, r AS ring_no, rings[r + 1][i][1] AS x1, rings[r + 1][i][2] AS y1,
         rings[r + 1][i + 1][1] AS x2, rings[r + 1][i + 1][2] AS y2
  FROM zones, range(0, len(rings)) t(r), range(1, len(rings[r + 1])) u(i)
), hits AS (
  SELECT p.id, p.kind, e.zone_id, e.part_no, e.ring_no,
         sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
                   AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (p.y - e.y1) = (e.y2 - e.y1) * (p.x - e.x1)
                 AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM pts p, edges e GROUP BY ALL
), parts AS (
  SELECT id, kind, zone_id, part_no FROM hits GROUP BY ALL
  HAVING bool_and(NOT on_edge)
     AND max(CASE WHEN ring_no = 0 THEN crossings % 2 END) = 1
     AND coalesce(max(CASE WHEN ring_no > 0 AND crossings % 2 = 1 THEN 1 END), 0) = 0
)
"""

TRIPS_TOUCHING_ZONES_SQL = _ENDS_IN_ZONES + "SELECT DISTINCT id FROM parts"

TRIP_ZONE_FLOWS_SQL = _ENDS_IN_ZONES + """
, held AS (SELECT DISTINCT id, kind, zone_id FROM parts)
SELECT p.zone_id AS pickup_zone_id, d.zone_id AS dropoff_zone_id, count(*) AS trips, median(trip_duration) AS median_duration
FROM taxi_trips t LEFT JOIN held p ON p.id = t.id AND p.kind = 'pickup' LEFT JOIN held d ON d.id = t.id AND d.kind = 'dropoff'
GROUP BY 1, 2
"""

_DRIFT_VALUES = """
  SELECT {side} AS side, unnest([
    {{'f': 'vendor_id', 'x': CAST(vendor_id AS DOUBLE)}}, {{'f': 'passenger_count', 'x': passenger_count}},
    {{'f': 'pickup_longitude', 'x': pickup_longitude}}, {{'f': 'pickup_latitude', 'x': pickup_latitude}},
    {{'f': 'dropoff_longitude', 'x': dropoff_longitude}}, {{'f': 'dropoff_latitude', 'x': dropoff_latitude}},
    {{'f': 'distance_m', 'x': 2 * 6371000.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END))}},
    {{'f': 'pickup_hour', 'x': hour(pickup_datetime)}}, {{'f': 'pickup_weekday', 'x': isodow(pickup_datetime) - 1}},
    {{'f': 'pickup_day_of_year', 'x': dayofyear(pickup_datetime)}}], recursive := true)
  FROM (SELECT *, pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
                  + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                    * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2) AS h FROM {table})
"""

TRIP_FEATURE_DRIFT_SQL = f"""
WITH v AS ({_DRIFT_VALUES.format(side=0, table='taxi_trips')} UNION ALL {_DRIFT_VALUES.format(side=1, table='trip_requests')}),
t AS (
  SELECT f, count(x) FILTER (side = 0) AS trips, count(x) FILTER (side = 1) AS requests,
         min(x) FILTER (side = 0) AS low, max(x) FILTER (side = 0) AS high
  FROM v GROUP BY f
), s AS (
  SELECT f, x, sum(count(*) FILTER (side = 0)) OVER w AS a, sum(count(*) FILTER (side = 1)) OVER w AS b,
         count(*) FILTER (side = 1) AS here
  FROM v WHERE x IS NOT NULL GROUP BY f, x WINDOW w AS (PARTITION BY f ORDER BY x)
)
SELECT f AS feature, trips, requests, max(abs(a / trips - b / requests)) AS drift,
       CASE WHEN trips > 0 AND requests > 0 THEN CAST(coalesce(sum(here) FILTER (x < low OR x > high), 0) AS BIGINT) END AS outside_range
FROM t LEFT JOIN s USING (f) GROUP BY f, trips, requests
"""
