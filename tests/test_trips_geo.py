import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from basalt.functions.crowds import overlapping_boxes
from basalt.functions.quantiles import exact_quantiles
from basalt.operators import shapes as S
from basalt.operators import trips as T
from basalt.operators.zones import points_in_zones


def test_exact_quantiles_match_numpy_with_ties(spark):
    random.seed(5)
    vals = [float(random.choice([1, 2, 2, 3, 5, 8])) for _ in range(3000)] + [random.gauss(0, 1) for _ in range(999)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(7)
    got = exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.75, 1.0])
    for p in [0.0, 0.25, 0.5, 0.75, 1.0]:
        assert math.isclose(got[("x", p)], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)
    assert exact_quantiles(df.limit(0), ["x"], [0.5])[("x", 0.5)] is None


def test_metrics_calendar_flags(spark):
    t = dt.datetime(2016, 1, 4, 23, 30)  # a Monday
    rows = [("a", 40.0, -74.0, 41.0, -74.0, 3600, t), ("b", 40.0, -74.0, 40.0, -74.0, 0, t),
            ("c", 40.0, -74.0, None, -74.0, 100000, t)]
    df = spark.createDataFrame(rows, "id string, pickup_latitude double, pickup_longitude double, "
                                     "dropoff_latitude double, dropoff_longitude double, trip_duration int, "
                                     "pickup_datetime timestamp_ntz")
    m = {r.id: r for r in T.add_calendar_features(T.add_trip_metrics(df)).collect()}
    assert math.isclose(m["a"].distance_m, 2 * 6371000 * math.asin(math.sin(math.radians(0.5))), rel_tol=1e-12)
    assert math.isclose(m["a"].speed_kmh, m["a"].distance_m / 3600 * 3.6)
    assert m["b"].speed_kmh is None and m["c"].distance_m is None
    assert (m["a"].pickup_weekday, m["a"].pickup_hour, m["a"].pickup_day_of_year) == (0, 23, 4)
    flags = {r.id: tuple(r)[1:] for r in T.flag_suspect_trips(T.add_trip_metrics(df)).collect()}
    assert flags["b"] == (False, False, True, True, True)
    assert flags["c"] == (True, False, False, False, False)


def test_key_splits_do_not_depend_on_partitioning(spark):
    ids = spark.range(20000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("id"))
    a = {r.id: r.split for r in T.split_by_key(ids.repartition(3), "id").collect()}
    b = {r.id: r.split for r in T.split_by_key(ids.repartition(11), "id").collect()}
    assert a == b
    test = sum(1 for v in a.values() if v == "test")
    assert abs(test - 4000) <= 4 * math.sqrt(0.16 * 20000) + 1
    s1 = {r.id for r in T.sample_by_key(ids.repartition(2), "id", 0.01, 7).collect()}
    s2 = {r.id for r in T.sample_by_key(ids.repartition(9), "id", 0.01, 7).collect()}
    assert s1 == s2 and abs(len(s1) - 200) <= 4 * math.sqrt(200 * 0.99) + 1


def test_log_histogram_with_single_value(spark):
    df = spark.createDataFrame([(10,), (10,), (0,)], "trip_duration int")
    rows = T.log_histogram(df, "trip_duration", 150).collect()
    assert len(rows) == 150 and rows[0].n == 2 and sum(r.n for r in rows) == 2


def _brute_pairs(shapes):
    def ordered(v):
        cx, cy = sum(p[0] for p in v) / 4, sum(p[1] for p in v) / 4
        return sorted(v, key=lambda p: math.atan2(p[1] - cy, p[0] - cx), reverse=True)

    def overlap(a, b):
        def axes(p):
            return [(p[i][1] - p[(i + 1) % 4][1], p[(i + 1) % 4][0] - p[i][0]) for i in range(4)]

        def area(p):
            return sum(p[i][0] * p[(i + 1) % 4][1] - p[(i + 1) % 4][0] * p[i][1] for i in range(4))
        if area(a) == 0 or area(b) == 0:
            return False
        for nx, ny in axes(a) + axes(b):
            if nx == 0 and ny == 0:
                continue
            pa = [x * nx + y * ny for x, y in a]
            pb = [x * nx + y * ny for x, y in b]
            if max(min(pa), min(pb)) >= min(max(pa), max(pb)):
                return False
        return True
    out = set()
    items = [(k, ordered(v)) for k, v in shapes]
    for (ka, a), (kb, b) in __import__("itertools").combinations(items, 2):
        if overlap(a, b):
            lo, hi = sorted([ka, kb])
            out.add((int(lo[6:]), int(hi[6:])))
    return out


def test_polygon_overlaps_match_brute_force(spark):
    random.seed(11)
    shapes = []
    for i in range(1, 121):
        x, y = random.randint(-50, 50), random.randint(-50, 50)
        w, h = random.randint(1, 15), random.randint(1, 15)
        if i % 5 == 0:
            s = random.randint(1, 6)
            v = [[x, y], [x + w, y], [x + w + s, y + h], [x + s, y + h]]
        else:
            v = [[x, y], [x + w, y], [x + w, y + h], [x, y + h]]
        random.shuffle(v)
        shapes.append((f"Shape_{i}", v))
    shapes += [("Shape_200", [[0, 0], [10, 0], [10, 10], [0, 10]]), ("Shape_201", [[0, 0], [10, 0], [10, 10], [0, 10]]),
               ("Shape_202", [[10, 0], [20, 0], [20, 10], [10, 10]]), ("Shape_203", [[20, 10], [30, 10], [30, 20], [20, 20]]),
               ("Shape_204", [[2, 2], [3, 2], [3, 3], [2, 3]]), ("Shape_205", [[5, 5], [5, 5], [5, 5], [5, 5]])]
    df = spark.createDataFrame(shapes + [("Shape_999", None)], "shape_id string, vertices array<array<bigint>>")
    got = {tuple(r) for r in S.polygon_overlap_pairs(df).collect()}
    assert got == _brute_pairs(shapes)
    assert (200, 201) in got and (200, 202) not in got and (200, 204) in got
    boxes = {tuple(r) for r in S.box_overlap_pairs(df).collect()}
    assert {p for p in got} <= boxes


def test_points_in_zones_respect_holes_and_edges(spark):
    square = [[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 10.0], [0.0, 0.0]],
              [[4.0, 4.0], [6.0, 4.0], [6.0, 6.0], [4.0, 6.0], [4.0, 4.0]]]
    tri = [[[20.0, 0.0], [30.0, 0.0], [25.0, 10.0], [20.0, 0.0]]]
    zones = spark.createDataFrame([(1, "sq", 0, square), (2, "tri", 0, tri), (2, "tri", 1, [[[40.0, 0.0], [41.0, 0.0], [41.0, 1.0], [40.0, 0.0]]])],
                                  "zone_id int, zone_name string, part_no int, rings array<array<array<double>>>")
    pts = [("in", 1.0, 1.0), ("hole", 5.0, 5.0), ("hole_edge", 4.0, 5.0), ("edge", 0.0, 5.0), ("corner", 10.0, 10.0),
           ("tri", 25.0, 5.0), ("tri_out", 21.0, 5.0), ("part2", 40.9, 0.5), ("far", 100.0, 100.0)]
    df = spark.createDataFrame(pts, "name string, x double, y double")
    got = {r.name for r in points_in_zones(df, zones).collect()}
    assert got == {"in", "tri", "part2"}


def test_exact_quantiles_of_several_columns(spark):
    random.seed(8)
    vals = [float(random.randint(0, 50)) for _ in range(2000)] + [random.random() for _ in range(501)]
    rows = [(v, None if i % 3 else int(v * 7), None) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "x double, y int, z double").repartition(5)
    got = exact_quantiles(df, ["x", "y", "z"], [0.1, 0.5, 0.9])
    for p in [0.1, 0.5, 0.9]:
        assert math.isclose(got[("x", p)], float(np.quantile(vals, p)), rel_tol=1e-12)
        assert math.isclose(got[("y", p)], float(np.quantile([r[1] for r in rows if r[1] is not None], p)), rel_tol=1e-12)
        assert got[("z", p)] is None


def test_box_pairs_with_mixed_sizes_match_brute_force(spark):
    random.seed(21)
    boxes = []
    for i in range(300):
        x, y = random.randint(-1000, 1000), random.randint(-1000, 1000)
        w = random.choice([1, 2, 3, 5, 40, 700, 3000])
        h = random.choice([1, 2, 4, 60, 2500])
        boxes.append((f"Shape_{i}", x, y, x + w, y + h))
    boxes.append(("Shape_900", -5000, -5000, 5000, 5000))
    boxes.append(("Shape_901", 0, 0, 0, 10))  # zero width: overlaps nothing
    df = spark.createDataFrame(boxes, "shape_id string, min_x long, min_y long, max_x long, max_y long")
    got = {(r.a_shape_id, r.b_shape_id) for r in overlapping_boxes(df, "shape_id", [], crowd=2).collect()}
    want = set()
    for a in boxes:
        for b in boxes:
            if a[0] < b[0] and a[1] < b[3] and b[1] < a[3] and a[2] < b[4] and b[2] < a[4]:
                want.add((a[0], b[0]))
    assert got == want


def test_flagged_pairs_agree_with_separate_joins(spark, root):
    from basalt.sources.tables import load
    shapes = load(spark, root, "shapes")
    flagged = S.flagged_overlap_pairs(shapes).collect()
    boxes = {tuple(r) for r in S.box_overlap_pairs(shapes).collect()}
    polys = {tuple(r) for r in S.polygon_overlap_pairs(shapes).collect()}
    assert {(r.shape_1, r.shape_2) for r in flagged} == boxes
    assert {(r.shape_1, r.shape_2) for r in flagged if r.polygon} == polys
    assert polys <= boxes
