"""Exact lower quantiles against a sort, with ties, NaN, nulls and tiny groups."""

import math
import random

from windload.operators import quantiles
from windload.operators.quantiles import lower_quantiles


def _brute(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    k = max(math.ceil(p * len(vals)), 1)
    return vals[k - 1]


def test_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 4, 7, 500, 3000][g]
        for _ in range(n):
            v = rng.choice([0.0, 0.0, 1.5, rng.uniform(-5, 5), round(rng.uniform(0, 100), 1)])
            rows.append((g, v))
        rows.append((g, None))
        rows.append((g, float("nan")))
    rows.append((9, None))
    df = spark.createDataFrame(rows, "g int, v double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9}
    got = {r.g: r for r in lower_quantiles(df, ["g"], "v", probs).collect()}
    assert 9 not in got
    for g in range(6):
        vals = [v for gg, v in rows if gg == g]
        for name, p in probs.items():
            assert got[g][name] == _brute(vals, p), (g, name)
        clean = [v for v in vals if v is not None and not math.isnan(v)]
        assert got[g].n == len(clean)
        assert got[g]["min"] == min(clean) and got[g]["max"] == max(clean)


def test_lower_median_of_even_count(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0)], "g int, v double")
    assert lower_quantiles(df, ["g"], "v", {"m": 0.5}).first().m == 2.0


def test_many_rounds_and_hot_group_still_exact(spark):
    rng = random.Random(3)
    rows = [(0, rng.uniform(0, 1) ** 20) for _ in range(6000)]
    rows += [(1, v) for v in (float("inf"), float("-inf"), 1.0, 2.0, 3.0)]
    rows += [(None, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in lower_quantiles(df, ["g"], "v", {"m": 0.5}, ranges=4).collect()}
    assert got == {0: _brute([v for g, v in rows if g == 0], 0.5), 1: 2.0, None: 5.0}


def test_large_groups_are_narrowed_and_others_sorted(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 4)
    rng = random.Random(3)
    rows = [(0, rng.uniform(0, 1) ** 20) for _ in range(6000)]
    rows += [(1, v) for v in (float("inf"), float("-inf"), 1.0, 2.0, 3.0)]
    rows += [(None, v) for v in (5.0, 7.0, 5.0, 6.0, 9.0)] + [(2, 4.0), (2, 3.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in lower_quantiles(df, ["g"], "v", {"m": 0.5}, ranges=4).collect()}
    assert got == {0: _brute([v for g, v in rows if g == 0], 0.5), 1: 2.0, None: 6.0, 2: 3.0}


def test_small_groups_take_one_pass_after_counting(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_narrowed", lambda *args: 1 / 0)
    df = spark.range(5000).selectExpr("id % 50 AS g", "cast(id AS double) AS v")
    assert {r.g: r.m for r in lower_quantiles(df, ["g"], "v", {"m": 0.5}).collect()} == {g: 49 * 50.0 + g for g in range(50)}
