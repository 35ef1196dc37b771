"""Approximate statistics stay within their promised rank error."""

import math
import random

from windload.operators.profile import summarize_columns
from windload.operators.rollup import approx_reporting_turbines


def _rank_ok(values, q, p, tol):
    vals = sorted(values)
    target = math.ceil(p * len(vals))
    ranks = [i + 1 for i, v in enumerate(vals) if v == q]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * len(vals) + 1


def test_summary_quartiles_within_rank_error(spark):
    rng = random.Random(21)
    rows = [(k, rng.choice([0.0, rng.uniform(0, 50), float(rng.randint(0, 5))])) for k in (1, 2) for _ in range(5000)]
    rows += [(3, 7.0)]
    df = spark.createDataFrame(rows, "turbine_id long, x double")
    got = {r.turbine_id: r for r in summarize_columns(df, columns=["x"]).collect()}
    for k in (1, 2, 3):
        vals = [v for kk, v in rows if kk == k]
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(vals, got[k][name], p, 0.001), (k, name)
        assert got[k].n == len(vals) and got[k]["min"] == min(vals) and got[k]["max"] == max(vals)
    assert got[3].stddev is None


def test_reporting_turbines_close_to_exact(spark):
    import datetime as dt

    rng = random.Random(5)
    rows = []
    for site in ("AAA", "BBB"):
        for day in range(10):
            n = rng.randint(1, 60)
            for t in range(n):
                rows.append((site, 1000 + t, dt.datetime(2024, 1, 1 + day, tzinfo=dt.timezone.utc)))
    df = spark.createDataFrame(rows, "site_code string, turbine_id long, datetime timestamp")
    got = approx_reporting_turbines(df).collect()
    exact = {}
    for site, tid, when in rows:
        exact.setdefault((site, when.date()), set()).add(tid)
    ok = sum(abs(r.n_turbines - len(exact[(r.site_code, r.day)])) <= max(1, 0.1 * len(exact[(r.site_code, r.day)])) for r in got)
    assert len(got) == len(exact) and ok >= 0.95 * len(got)
