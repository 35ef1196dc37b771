"""The forest on several features equals a plain one that tries every split on the same bootstrap."""

import os

import numpy as np
from pyspark.sql import functions as F

from windload.operators import feature_forest as ff
from windload.operators.forest import candidate_thresholds
from windload.plans import jobs
from windload.sources.catalog import scan_table


def _plain_tree(x, y, weights, edges, depth):
    """A function from a row to its leaf's mean, by recursion over rows."""
    mean = np.average(y, weights=weights)
    best = (1e-9, None)
    for f in range(x.shape[1]):
        for edge in edges[f]:
            right = x[:, f] > edge
            if weights[right].sum() and weights[~right].sum():
                means = np.where(right, np.average(y[right], weights=weights[right]), np.average(y[~right], weights=weights[~right]))
                gain = (weights * ((y - mean) ** 2 - (y - means) ** 2)).sum()
                best = max(best, (gain, (f, edge)), key=lambda found: found[0])
    if not depth or best[1] is None:
        return lambda row: mean
    f, edge = best[1]
    right = x[:, f] > edge
    above = _plain_tree(x[right], y[right], weights[right], edges, depth - 1)
    below = _plain_tree(x[~right], y[~right], weights[~right], edges, depth - 1)
    return lambda row: above(row) if row[f] > edge else below(row)


def test_equals_plain_forest(spark):
    rng = np.random.default_rng(8)
    x = np.c_[rng.uniform(0, 20, 90), rng.integers(0, 5, 90), np.full(90, 3.0)]
    y = x[:, 0] ** 2 + 40 * (x[:, 1] == 2) + rng.normal(size=90)
    rows = [(7, i, *map(float, x[i]), float(y[i])) for i in range(90)]
    odd = [(7, 200, None, 1.0, 3.0, 5.0), (7, 201, 1.0, float("nan"), 3.0, 5.0), (7, 202, 1.0, 1.0, 3.0, None), (None, 1, 1.0, 1.0, 3.0, 5.0), (8, 1, 1.0, 1.0, 3.0, 0.1)]
    table = spark.createDataFrame(rows + odd, "turbine_id long, t long, a double, b double, c double, label double").withColumn("window_start", F.timestamp_seconds("t"))
    forest = ff.fit_feature_forest(table.repartition(5), ["a", "b", "c"], n_trees=6, max_depth=3, max_bins=8)
    got = {(r.turbine_id, r.t): r.prediction for r in ff.predict_feature_forest(table, forest, ["a", "b", "c"]).collect()}
    edges = [candidate_thresholds(x[:, f], 8) for f in range(3)]
    trees = [_plain_tree(x, y, ff.bootstrap_weights(90, [42, 7, tree]), edges, 3) for tree in range(6)]
    assert np.allclose([got[7, i] for i in range(90)], [np.mean([tree(row) for tree in trees]) for row in x])
    assert got[8, 1] == 0.1 and got[7, 200] is None and got[7, 201] is None and got[7, 202] is not None
    assert ff.fit_feature_forest(table.limit(0), ["a"]).count() == 0


def test_forest_beats_the_mean_and_is_reported_beside_the_line(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.multi_feature_forest_model(spark, folder, scratch).toPandas()
    labels = jobs._feature_hours(spark, folder).where("split = 'train'").groupBy("turbine_id").agg(
        F.avg("label").alias("mean"), F.min("label").alias("low"), F.max("label").alias("high")
    ).toPandas().set_index("turbine_id").loc[rows.turbine_id].reset_index()
    assert len(rows) and ((labels.low <= rows.prediction) & (rows.prediction <= labels.high)).all()
    assert ((rows.prediction - rows.label) ** 2).mean() < ((labels["mean"] - rows.label) ** 2).mean()
    errors = {(r.turbine_id, r.model): r for r in scan_table(spark, scratch, "windfarm", "power_model_errors").collect()}
    for (turbine, model), row in errors.items():
        mine = rows[(rows.turbine_id == turbine) & rows[{"forest": "prediction", "linear": "linear_prediction"}[model]].notna()]
        column = mine.prediction if model == "forest" else mine.linear_prediction
        assert np.isclose(row.rmse, np.sqrt(((column - mine.label) ** 2).mean())) and row.n_test == len(mine)
    assert {turbine for turbine, _ in errors} == set(rows.turbine_id)


def test_trees_grown_side_by_side_equal_trees_grown_alone():
    rng = np.random.default_rng(3)
    x = np.c_[rng.uniform(0, 20, 70), rng.integers(0, 5, 70)]
    edges = [candidate_thresholds(x[:, f], 8) for f in range(2)]
    bins = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    weights = np.stack([ff.bootstrap_weights(70, [1, tree]) for tree in range(9)])
    together = ff.grow_trees(bins, edges, x[:, 0] * x[:, 1], weights, 4)
    for tree in range(9):
        alone = ff.grow_trees(bins, edges, x[:, 0] * x[:, 1], weights[tree : tree + 1], 4)
        assert all(np.array_equal(a[tree], b[0]) for a, b in zip(together, alone))
