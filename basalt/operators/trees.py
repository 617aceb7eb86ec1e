"""Regression trees: an exact variance-reduction split search and a shallow tree grown from it,
plus spark.ml decision-tree pipelines and cross-validation.

The split search works level by level: every row carries the id of its current
node, candidate statistics for all nodes and features of a level come from one
grouped pass, and only the chosen splits (a handful of numbers per level)
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basalt.functions.prefix import running_totals
from basalt.session import materialize


def candidate_count(n: Column, mode: str = "sqrt") -> Column:
    """Number of thresholds tried for a node of ``n`` rows."""
    if mode == "sqrt":
        return F.floor(F.sqrt(n.cast("double"))).cast("bigint")
    if mode == "log2":
        return F.floor(F.log2(n.cast("double"))).cast("bigint")
    return F.lit(10).cast("bigint")


def best_splits(rows: DataFrame, features: list[str], label: str, node: str = "node",
                mode: str = "sqrt") -> DataFrame:
    """Per node, the ``x <= t`` split with the lowest weighted variance.

    With ``n`` rows in a node, ``q = floor(sqrt(n))`` and ``m`` sorted distinct
    values of a feature, candidates are all values when ``m <= q``, else the
    values at zero-based positions ``i * floor(m / (q + 1))``, ``i = 1..q``.
    Score: ``(SSE_left + SSE_right) / n``; splits with an empty side are
    skipped; ties go to the earlier feature, then the lower threshold.

    Output: ``node, feature_index, threshold, score, left_n, right_n``.
    """
    shift = rows.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    y = F.col(label).cast("double") - F.lit(shift)
    long = rows.select(F.col(node).alias("node"), y.alias("y"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("f"), F.col(c).cast("double").alias("x")) for i, c in enumerate(features)])).alias("p"))
    per_value = (long.groupBy("node", F.col("p.f").alias("f"), F.col("p.x").alias("x"))
                 .agg(F.count("*").alias("c"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss")))
    ranked = running_totals(per_value, ["node", "f"], "x", ["c", "s", "ss"])
    node_stats = (rows.groupBy(F.col(node).alias("node"))
                  .agg(F.count("*").alias("n"), F.sum(y).alias("ts"), F.sum(y * y).alias("tss")))
    distinct = per_value.groupBy("node", "f").agg(F.count("*").alias("m"))
    # One row per open node, and per node and feature: a few dozen at most.
    cand = ranked.join(F.broadcast(node_stats), "node").join(F.broadcast(distinct), ["node", "f"])
    q = candidate_count(F.col("n"), mode)
    step = F.floor(F.col("m") / (q + 1))
    is_cand = (F.col("m") <= q) | ((step > 0) & (F.col("rank") % step == 0)
                                   & (F.col("rank") / step >= 1) & (F.col("rank") / step <= q))
    ln, ls, lss = F.col("cum_c"), F.col("cum_s"), F.col("cum_ss")
    rn, rs, rss = F.col("n") - ln, F.col("ts") - ls, F.col("tss") - lss
    sse = (lss - ls * ls / ln) + (rss - rs * rs / rn)
    scored = (cand.filter(is_cand & (rn > 0))
              .select("node", "f", "x", (sse / F.col("n")).alias("score"), ln.alias("left_n"), rn.alias("right_n")))
    best = scored.groupBy("node").agg(F.min(F.struct("score", "f", "x", "left_n", "right_n")).alias("b"))
    return best.select("node", F.col("b.f").alias("feature_index"), F.col("b.x").alias("threshold"),
                       F.col("b.score").alias("score"), F.col("b.left_n").alias("left_n"),
                       F.col("b.right_n").alias("right_n"))


class RankTree:
    """A fitted shallow tree: ``splits[node] = (feature, threshold)``, ``leaves[node] = mean``."""

    def __init__(self, features: list[str], splits: dict[int, tuple[str, float]], leaves: dict[int, float]):
        self.features, self.splits, self.leaves = features, splits, leaves

    def predict(self, node: int = 0) -> Column:
        """Nested ``CASE`` routing a row from ``node`` to its leaf mean."""
        if node in self.splits:
            f, t = self.splits[node]
            return F.when(F.col(f).cast("double") <= F.lit(t), self.predict(2 * node + 1)).otherwise(
                self.predict(2 * node + 2))
        return F.lit(self.leaves[node])

    def leaf_of(self, node: int = 0) -> Column:
        if node in self.splits:
            f, t = self.splits[node]
            return F.when(F.col(f).cast("double") <= F.lit(t), self.leaf_of(2 * node + 1)).otherwise(
                self.leaf_of(2 * node + 2))
        return F.lit(node)


def fit_rank_tree(rows: DataFrame, features: list[str], label: str, max_depth: int = 3,
                  min_rows: int = 10, mode: str = "sqrt") -> RankTree:
    """Grow a tree level by level from ``best_splits``.

    A node becomes a leaf holding its mean label at ``max_depth``, with fewer
    than ``min_rows`` rows, or with no valid split.  Children of node ``k`` are
    ``2k + 1`` (left) and ``2k + 2``.
    """
    data = materialize(rows.select(*features, label))
    splits: dict[int, tuple[str, float]] = {}
    frontier = [0]
    # A row's node follows from the splits so far, so the rows are written only once.
    placed = data.withColumn("node", F.lit(0))
    try:
        for _ in range(max_depth):
            counts = {r["node"]: r["n"] for r in placed.filter(F.col("node").isin(frontier))
                      .groupBy("node").agg(F.count("*").alias("n")).collect()}
            open_nodes = [k for k in frontier if counts.get(k, 0) >= min_rows]
            if not open_nodes:
                break
            chosen = best_splits(placed.filter(F.col("node").isin(open_nodes)), features, label, mode=mode).collect()
            if not chosen:
                break
            frontier = []
            for r in chosen:
                k = r["node"]
                splits[k] = (features[r["feature_index"]], r["threshold"])
                frontier += [2 * k + 1, 2 * k + 2]
            placed = data.withColumn("node", RankTree(features, splits, {}).leaf_of())
        means = {r["node"]: float(r["m"]) for r in
                 placed.groupBy("node").agg(F.avg(F.col(label).cast("double")).alias("m")).collect()}
    finally:
        data.unpersist()
    return RankTree(features, splits, means)


def tree_pipeline(features: list[str], label: str, depth: int = 10, bins: int = 64, min_rows: int = 20,
                  index_flag: str | None = None, max_categories: int | None = None):
    """A spark.ml ``Pipeline`` ending in a variance-impurity ``DecisionTreeRegressor``.

    With ``index_flag`` the flag column is indexed by descending frequency
    first (an unseen value gets one extra index); with ``max_categories``
    features with at most that many distinct values are marked categorical.
    Invalid or unseen values are kept rather than failing the job.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler, VectorIndexer
    from pyspark.ml.regression import DecisionTreeRegressor
    stages = []
    if index_flag:
        stages.append(StringIndexer(inputCol=index_flag, outputCol="flag_index", handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
    stages.append(VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"))
    vec = "_raw"
    if max_categories:
        stages.append(VectorIndexer(inputCol="_raw", outputCol="_indexed", maxCategories=max_categories,
                                    handleInvalid="keep"))
        vec = "_indexed"
    tree = DecisionTreeRegressor(featuresCol=vec, labelCol=label, maxDepth=depth, maxBins=bins,
                                 minInstancesPerNode=min_rows, impurity="variance")
    stages.append(tree)
    return Pipeline(stages=stages), tree


def describe_tree(model, features: list[str]) -> dict:
    """Depth, node count and feature importances of a fitted tree pipeline's last stage."""
    tree = model.stages[-1]
    return {"depth": tree.depth, "nodes": tree.numNodes,
            "importances": dict(zip(features, [float(x) for x in tree.featureImportances.toArray()]))}


def cross_validate(data: DataFrame, pipeline, tree, label: str, grid: list[dict], fold_col: str,
                   folds: int = 3, parallelism: int = 8) -> list[float]:
    """Mean RMSE of each grid point over ``folds`` key-assigned folds, in grid order."""
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import CrossValidator
    maps = [{getattr(tree, k): v for k, v in point.items()} for point in grid]
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=maps, numFolds=folds, foldCol=fold_col,
                        evaluator=RegressionEvaluator(labelCol=label, metricName="rmse"),
                        parallelism=parallelism)
    return [float(x) for x in cv.fit(data).avgMetrics]
