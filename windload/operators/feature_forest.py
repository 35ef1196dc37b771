"""Random-forest regression on several features, one forest per turbine.

A turbine's training hours are bounded by the span of its series, so they meet
in one task. Features are binned once; then many trees grow side by side, level by
level. At each level, one histogram per feature holds the bootstrap weight and
label sum of every open node and bin, and each node takes the split that lowers the
variance most (ties: the first feature, then the lowest threshold).

The model is a table with one row per turbine and tree. Nodes stand in arrays in
heap order: the children of node i are 2i + 1 and 2i + 2.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.power import is_missing
from windload.operators.forest import candidate_thresholds

# The per-group code is shipped with each task, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_SCHEMA = "turbine_id long, tree int, feature array<int>, threshold array<double>, value array<double>"
ROWS_TOGETHER = 300_000  # rows of all trees that grow side by side, which bounds a task's memory


def bootstrap_weights(n_rows: int, seed: Sequence[int]) -> np.ndarray:
    """How often a tree sees each row: Poisson(1), drawn again if it sees none."""
    rng = np.random.default_rng(seed)
    weights = rng.poisson(1.0, n_rows)
    while not weights.any():
        weights = rng.poisson(1.0, n_rows)
    return weights.astype(float)


def grow_trees(
    bins: np.ndarray, thresholds: Sequence[np.ndarray], y: np.ndarray, weights: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature (-1 at leaves), threshold and mean label of every node, one row per tree.

    bins[:, f] is the number of thresholds[f] below each row's feature f. A row
    goes right if its feature is above the threshold. weights holds a row per
    tree. The trees grow side by side: a level's nodes are numbered tree by tree,
    so one histogram per feature serves them all.
    """
    trees, size, centre = len(weights), 2 ** (max_depth + 1) - 1, y.mean()
    feature, threshold, value = np.full((trees, size), -1, np.int32), np.zeros((trees, size)), np.full((trees, size), centre)
    node, seen = np.nonzero(weights)
    bins, weights = bins[seen], weights[node, seen]
    sums = weights * (y[seen] - centre)
    for depth in range(max_depth + 1):
        level, width = slice(2**depth - 1, 2 ** (depth + 1) - 1), trees * 2**depth
        weight = np.bincount(node, weights, width)
        total = np.bincount(node, sums, width)
        mean = np.divide(total, weight, out=np.zeros(width), where=weight > 0)
        value[:, level] = centre + mean.reshape(trees, -1)
        if depth == max_depth:
            break
        best = np.repeat(1e-12 * np.maximum(np.bincount(node >> depth, np.abs(sums), trees), 1.0), 2**depth)
        chosen, cut, edge = np.full(width, -1, np.int32), np.zeros(width, np.int64), np.zeros(width)
        for f, edges in enumerate(thresholds):
            if not len(edges):
                continue
            at, shape = node * (len(edges) + 1) + bins[:, f], (width, len(edges) + 1)
            left = np.bincount(at, weights, width * shape[1]).reshape(shape).cumsum(axis=1)[:, :-1]
            low = np.bincount(at, sums, width * shape[1]).reshape(shape).cumsum(axis=1)[:, :-1]
            right, high = weight[:, None] - left, total[:, None] - low
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = low**2 / left + high**2 / right - (total**2 / weight)[:, None]
            gain = np.where((left > 0) & (right > 0), gain, -np.inf)
            place = gain.argmax(axis=1)
            top = gain[np.arange(width), place]
            better = top > best
            best[better], chosen[better], cut[better], edge[better] = top[better], f, place[better], edges[place[better]]
        feature[:, level], threshold[:, level] = chosen.reshape(trees, -1), edge.reshape(trees, -1)
        goes_on = chosen[node] >= 0
        bins, weights, sums, node = bins[goes_on], weights[goes_on], sums[goes_on], node[goes_on]
        node = 2 * node + (bins[np.arange(len(node)), chosen[node]] > cut[node])
    return feature, threshold, np.clip(value, y.min(), y.max())


def fit_feature_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    time: str = "window_start",
    n_trees: int = 100,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> DataFrame:
    """A forest per turbine on all features, as a table of trees (see TREE_SCHEMA).

    Rows with a missing feature or label are left out; an empty table gives no
    trees. The seed is combined with turbine and tree, and rows are ordered by
    time, so a fit repeats whatever the partitioning.
    """
    features = list(features)
    rows = train.select("turbine_id", F.unix_micros(time).alias("_t"), F.col(label).cast("double").alias("_y"), *[F.col(f).cast("double").alias(f) for f in features])
    for column in (*features, "_y"):
        rows = rows.where(~is_missing(column))

    def fit(keys: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_t", "_y", *features], kind="mergesort")
        x, y, turbine = group[features].to_numpy(float), group["_y"].to_numpy(float), int(keys[0])
        edges = [candidate_thresholds(x[:, f], max_bins) for f in range(len(features))]
        bins = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
        together, trees = max(1, ROWS_TOGETHER // len(y)), []
        for start in range(0, n_trees, together):
            numbers = range(start, min(start + together, n_trees))
            weights = np.stack([bootstrap_weights(len(y), [seed, turbine & 0x7FFFFFFF, tree]) for tree in numbers])
            trees += [(turbine, tree, *grown) for tree, *grown in zip(numbers, *grow_trees(bins, edges, y, weights, max_depth))]
        return pd.DataFrame(trees, columns=["turbine_id", "tree", "feature", "threshold", "value"])

    # Fitting costs far more than the rows weigh, so the turbines are spread over
    # a fixed number of tasks rather than coalesced by size.
    tasks = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.where("turbine_id IS NOT NULL").repartition(tasks, "turbine_id").groupBy("turbine_id").applyInPandas(fit, TREE_SCHEMA)


def tree_values(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The mean label of the leaf that each row reaches."""
    node, row = np.zeros(len(x), np.int64), np.arange(len(x))
    while (feature[node] >= 0).any():
        inner, right = feature[node] >= 0, x[row, feature[node]] > threshold[node]
        node = np.where(inner, 2 * node + 1 + right, node)
    return value[node]


def predict_feature_forest(rows: DataFrame, trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """The rows of turbines with a forest, with the mean of its trees as prediction; null if a feature is missing."""
    features = list(features)
    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema), "prediction double"])

    def predict(group: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        if not len(group) or not len(forest):
            return group.iloc[:0].assign(prediction=pd.Series(dtype=float))
        x = group[features].to_numpy(float)
        found = np.stack([tree_values(x, *(np.asarray(a) for a in tree)) for tree in forest.sort_values("tree")[["feature", "threshold", "value"]].itertuples(index=False)])
        # Rounding must not carry the mean outside the values it is taken over.
        mean = np.clip(found.mean(axis=0), found.min(axis=0), found.max(axis=0))
        return group.assign(prediction=np.where(np.isnan(x).any(axis=1), np.nan, mean))

    return rows.groupBy("turbine_id").cogroup(trees.groupBy("turbine_id")).applyInPandas(predict, schema)
