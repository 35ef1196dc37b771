"""Random-forest regression of hourly power on mean wind, one forest per turbine.

Training runs per turbine in applyInPandas: a turbine's training rows are its
gold hours, bounded by the span of its series rather than by its raw row
count. The rows are binned once on at most max_bins candidate thresholds,
then all trees are grown together on per-bin bootstrap sums (count, sum, sum
of squares), choosing at each node the threshold with the largest drop in
variance, to depth max_depth.

With one feature every tree is a step function on the bins, and so is the
forest's mean. The fitted model is therefore stored as a small table of
(turbine, lower, upper, prediction) steps, at most max_bins per turbine, and
scoring is an equi-join on turbine with a range condition, inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windload.sources.catalog import read_latest, write_version

# The per-group code is shipped with each task, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_SCHEMA = "turbine_id long, step int, lower double, upper double, prediction double, label_min double, label_max double"


def candidate_thresholds(x: np.ndarray, max_bins: int) -> np.ndarray:
    """At most max_bins - 1 split thresholds: midpoints of distinct values when few, else quantiles."""
    u = np.unique(x)
    if len(u) <= 1:
        return np.empty(0)
    if len(u) <= max_bins:
        return (u[:-1] + u[1:]) / 2.0
    qs = np.quantile(x, np.arange(1, max_bins) / max_bins, method="lower")
    t = np.unique(qs)
    return t[t < u[-1]]


def leaf_means(w: np.ndarray, s: np.ndarray, ss: np.ndarray, max_depth: int) -> np.ndarray:
    """Mean label of the leaf that holds each bin, for all trees at once.

    The arrays hold weight, label sum and sum of squares per tree (row) and bin
    (column); every tree has some weight. A node is a run of bins. Level by level
    each node is cut after the bin where the variance drops most (ties: the first).
    """
    bins = w.shape[1]
    wb, sb, ssb = (np.c_[np.zeros(len(a)), a.cumsum(axis=1)] for a in (w, s, ss))
    w_to, s_to = wb[:, 1:].ravel(), sb[:, 1:].ravel()
    first, place = np.arange(len(w)) * bins, np.arange(w.size)
    for depth in range(max_depth + 1):
        sizes = np.diff(np.r_[first, w.size])
        tree, low = np.divmod(first, bins)
        n, t, tt = (a[tree, low + sizes] - a[tree, low] for a in (wb, sb, ssb))
        if depth == max_depth:
            break
        node = np.repeat(np.arange(len(first)), sizes)
        left, left_sum = w_to - wb[tree, low][node], s_to - sb[tree, low][node]
        right, right_sum = n[node] - left, t[node] - left_sum
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left_sum**2 / left + right_sum**2 / right - (t**2 / n)[node]
        gain = np.where((left > 0) & (right > 0), gain, -np.inf)
        best = np.maximum.reduceat(gain, first)
        cut = np.minimum.reduceat(np.where(gain == best[node], place, w.size), first)
        cut = cut[best > 1e-12 * np.maximum(np.abs(tt - t * t / n), 1.0)]
        if not len(cut):
            break
        first = np.sort(np.r_[first, cut + 1])
    return np.repeat(t / n, sizes).reshape(w.shape)


def fit_forest_steps(
    x: np.ndarray,
    y: np.ndarray,
    n_trees: int = 100,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int | Sequence[int] = 42,
) -> tuple[np.ndarray, np.ndarray]:
    """(thresholds, prediction per bin) of a bootstrap regression forest on one feature.

    Each tree sees a Poisson(1) bootstrap of the rows; a tree whose bootstrap
    is empty is drawn again.
    """
    thr = candidate_thresholds(x, max_bins)
    nb = len(thr) + 1
    b = np.searchsorted(thr, x, side="left")
    rng = np.random.default_rng(seed)
    centre = y.mean()
    about = y - centre
    squares, sums = about * about, np.zeros((3, n_trees, nb))
    for tree in range(n_trees):
        wt = rng.poisson(1.0, size=len(x)).astype(float)
        while not wt.any():
            wt = rng.poisson(1.0, size=len(x)).astype(float)
        for i, weights in enumerate((wt, wt * about, wt * squares)):
            sums[i, tree] = np.bincount(b, weights=weights, minlength=nb)
    return thr, centre + leaf_means(*sums, max_depth).mean(axis=0)


def _steps_for_group(keys: tuple, pdf: pd.DataFrame, n_trees: int, max_depth: int, max_bins: int, seed: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["_t", "feature", "label"], kind="mergesort")
    x = pdf["feature"].to_numpy(dtype=float)
    y = pdf["label"].to_numpy(dtype=float)
    turbine = int(keys[0])
    thr, pred = fit_forest_steps(x, y, n_trees, max_depth, max_bins, seed=[seed, turbine & 0x7FFFFFFF])
    lower = np.concatenate([[-np.inf], thr])
    upper = np.concatenate([thr, [np.inf]])
    return pd.DataFrame({
        "turbine_id": turbine,
        "step": np.arange(len(pred), dtype="int32"),
        "lower": lower,
        "upper": upper,
        "prediction": pred,
        "label_min": float(y.min()),
        "label_max": float(y.max()),
    })


def fit_forest(
    train: DataFrame,
    n_trees: int = 100,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
    time: str = "window_start",
) -> DataFrame:
    """A forest per turbine from its (feature, label) training rows, as a step table.

    The seed is combined with the turbine id, and rows are ordered by time
    inside each group, so a fit repeats whatever the partitioning.
    """
    rows = train.select("turbine_id", F.unix_micros(time).alias("_t"), "feature", "label")
    # Fitting costs far more than the rows weigh, so the turbines are spread
    # over a fixed number of tasks rather than coalesced by size.
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def fit(keys, pdf):
        return _steps_for_group(keys, pdf, n_trees, max_depth, max_bins, seed)

    return rows.repartition(parts, "turbine_id").groupBy("turbine_id").applyInPandas(fit, STEP_SCHEMA)


def predict_forest(rows: DataFrame, steps: DataFrame, x: str = "feature") -> DataFrame:
    """Appends the forest prediction: the step whose (lower, upper] holds x, per turbine."""
    s = steps.select(F.col("turbine_id").alias("_tid"), F.col("lower").alias("_lo"), F.col("upper").alias("_hi"),
                     F.col("prediction").alias("prediction"))
    cond = (F.col("turbine_id") == F.col("_tid")) & (F.col(x) > F.col("_lo")) & (F.col(x) <= F.col("_hi"))
    return rows.join(s, cond).drop("_tid", "_lo", "_hi")


def save_model(model: DataFrame, folder: str) -> str:
    """Store a model table (forest steps or line coefficients) as the newest version
    in folder; earlier versions stay. Returns the version's location."""
    return write_version(model, folder)


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest stored version of a model table for scoring, without refitting."""
    model = read_latest(spark, folder)
    if model is None:
        raise ValueError(f"no model stored in {folder}")
    return model


def distinct_predictions(steps: DataFrame, keys: Sequence[str] = ("turbine_id",)) -> DataFrame:
    """Number of distinct predictions per turbine (at most max_bins)."""
    return steps.groupBy(*keys).agg(F.count_distinct("prediction").alias("n_values"))

