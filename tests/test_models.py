"""Split, least squares and forest: exact lines and the forest's laws."""

import math
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from windload.operators import forest as fr
from windload.operators import model as md


def _gold(spark, n=400, curved=False, seed=5):
    rng = random.Random(seed)
    rows = []
    for k in (1, 2):
        for i in range(n):
            x = rng.uniform(0, 20)
            y = (x ** 3 if curved else 100 * x + 50) + rng.gauss(0, 10)
            rows.append((k, 1_704_067_200 + 3600 * i, x, y))
    rows.append((3, 1_704_067_200, 5.0, 1.0))
    rows.append((3, 1_704_070_800, 5.0, 2.0))
    df = spark.createDataFrame(rows, "turbine_id long, e long, wind_speed_ms_hourly_avg double, lv_activepower_kw_hourly_sum double")
    return df.withColumn("window_start", F.timestamp_seconds("e")).drop("e")


def test_split_is_keyed_and_complete(spark):
    split = md.train_test_split(_gold(spark))
    a = {(r.turbine_id, r.window_start): r.split for r in split.collect()}
    b = {(r.turbine_id, r.window_start): r.split for r in md.train_test_split(_gold(spark).repartition(7)).collect()}
    assert a == b and len(a) == 802
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.65 < share < 0.85


def test_line_matches_numpy(spark):
    split = md.train_test_split(_gold(spark))
    train = split.where("split = 'train'")
    fit = {r.turbine_id: r for r in md.fit_linear(train).collect()}
    for k in (1, 2):
        pts = [(r.feature, r.label) for r in train.where(F.col("turbine_id") == k).collect()]
        slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        assert math.isclose(fit[k].slope, slope, rel_tol=1e-9)
        assert math.isclose(fit[k].intercept, intercept, rel_tol=1e-7)
    assert fit[3].slope is None and fit[3].intercept is None


def test_several_features_match_numpy(spark):
    rng = np.random.default_rng(4)
    rows = [(k, float(a), float(b), float(k + 3 * a - 2 * b + e)) for k in (1, 2) for a, b, e in rng.normal(size=(60, 3))]
    rows += [(4, 7.0, float(i), 3.0 * i + 1) for i in range(5)]  # a constant feature takes no part
    rows += [(3, float(i), 2.0 * i, 1.0) for i in range(5)] + [(1, None, 1.0, 5.0), (1, 1.0, float("nan"), 5.0)]
    df = spark.createDataFrame(rows, "turbine_id long, a double, b double, y double")
    fit = {r.turbine_id: r for r in md.fit_linear_features(df, ["a", "b"], "y").collect()}
    for k in (1, 2):
        data = np.array([r[1:] for r in rows[:120] if r[0] == k])
        want = np.linalg.lstsq(np.c_[data[:, :2], np.ones(60)], data[:, 2], rcond=None)[0]
        assert np.allclose([*fit[k].coefficients, fit[k].intercept], want) and fit[k].n_train == 60
    assert fit[3].coefficients is None and fit[3].intercept is None
    assert fit[4].coefficients[0] == 0 and np.allclose([fit[4].coefficients[1], fit[4].intercept], [3, 1])
    scored = md.predict_linear_features(df.where("a is not null"), md.fit_linear_features(df, ["a", "b"], "y"), ["a", "b"])
    assert {r.turbine_id for r in scored.collect()} == {1, 2, 4}
    assert scored.where("turbine_id = 2").selectExpr("max(abs(prediction - y))").first()[0] < 5


def test_metrics_formula(spark):
    scored = spark.createDataFrame([(1, 1.0, 2.0), (1, 3.0, 2.0), (2, 5.0, 5.0)], "turbine_id long, label double, prediction double")
    m = {r.turbine_id: r for r in md.regression_metrics(scored).collect()}
    assert m[1].rmse == 1.0 and m[1].r2 == 0.0 and m[2].r2 is None


def test_forest_laws_and_reload(spark):
    split = md.train_test_split(_gold(spark, curved=True))
    train = split.where("split = 'train'")
    steps = fr.fit_forest(train)
    path = tempfile.mkdtemp(prefix="windload-model-") + "/forest"
    fr.save_model(steps, path)
    test = split.where("split = 'test'")
    scored = fr.predict_forest(test, steps)
    reloaded = fr.predict_forest(test, fr.load_model(spark, path))
    a = sorted((r.turbine_id, r.window_start, r.prediction) for r in scored.collect())
    b = sorted((r.turbine_id, r.window_start, r.prediction) for r in reloaded.collect())
    assert a == b and len(a) == test.where("turbine_id in (1, 2)").count() + test.where("turbine_id = 3").count()
    bounds = {r.turbine_id: (r.lo, r.hi) for r in train.groupBy("turbine_id").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).collect()}
    for k, _, p in a:
        assert bounds[k][0] - 1e-9 <= p <= bounds[k][1] + 1e-9
    counts = fr.distinct_predictions(steps).collect()
    assert all(r.n_values <= 32 for r in counts)
    fst = md.regression_metrics(scored).where("turbine_id = 1").first().r2
    line = md.regression_metrics(md.predict_linear(test, md.fit_linear(train))).where("turbine_id = 1").first().r2
    assert fst > line


def test_forest_is_repeatable(spark):
    train = md.train_test_split(_gold(spark, curved=True)).where("split = 'train'")
    a = sorted(tuple(r) for r in fr.fit_forest(train).collect())
    b = sorted(tuple(r) for r in fr.fit_forest(train.repartition(5)).collect())
    assert a == b


def test_rank_prefers_forest_on_tie(spark):
    m = spark.createDataFrame([(1, "linear", 0.5), (1, "forest", 0.5), (2, "linear", None), (2, "forest", 0.1)], "turbine_id long, model string, r2 double")
    best = {(r.turbine_id, r.model) for r in md.rank_models(m).where("is_best").collect()}
    assert best == {(1, "forest"), (2, "forest")}


def _plain_leaves(w, s, ss, depth):
    """Leaf means of one tree's bins, by recursion."""
    mean, best = s.sum() / w.sum(), (1e-9, 0)
    for cut in range(1, len(w)):
        parts = (slice(0, cut), slice(cut, None))
        if all(w[p].sum() for p in parts):
            gain = sum(s[p].sum() ** 2 / w[p].sum() for p in parts) - s.sum() ** 2 / w.sum()
            best = max(best, (gain, cut), key=lambda found: found[0])
    if not depth or not best[1]:
        return [mean] * len(w)
    cut = best[1]
    return _plain_leaves(w[:cut], s[:cut], ss[:cut], depth - 1) + _plain_leaves(w[cut:], s[cut:], ss[cut:], depth - 1)


def test_leaves_of_all_trees_equal_plain_trees():
    rng = np.random.default_rng(2)
    w = rng.poisson(1.0, (20, 12)).astype(float)
    w[:, 3] += 1
    s = w * rng.normal(size=(20, 12))
    ss = s * s
    want = [_plain_leaves(w[tree], s[tree], ss[tree], 3) for tree in range(20)]
    assert np.allclose(fr.leaf_means(w, s, ss, 3), want)
