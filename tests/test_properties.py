"""Properties: a fleet run equals separate single-turbine runs; histogram counts add up."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import fixtures as fx
from windload.operators.profile import equal_width_histogram
from windload.plans import layers


def _turbine_rows(tid, rng):
    rows = []
    t = 1_704_067_200
    for line in range(300):
        t += 600 * rng.choice([1, 1, 1, 3])
        rows.append((tid, t, line))
    out = []
    for tid_, t, line in rows:
        stamp = dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%d %m %Y %H:%M")
        power = None if rng.random() < 0.05 else rng.uniform(-10, 4500)
        out.append((tid_, "TST", stamp, power, rng.uniform(0, 30), rng.uniform(0, 3600), rng.uniform(0, 360),
                    "f.csv", line, fx.LOADED))
    return out


def test_fleet_equals_single_turbines(spark):
    rng = random.Random(11)
    rows = _turbine_rows(1, rng) + _turbine_rows(2, rng)
    turbines = fx.turbines(spark, rows=[(1, "A", 1, "m", 3000.0, 3.0, 25.0), (2, "B", 1, "m", None, None, None)])
    fleet = layers.build_gold(layers.build_silver(spark.createDataFrame(rows, fx.READING_SCHEMA), turbines))
    together = sorted(tuple(r) for r in fleet.collect())
    apart = []
    for tid in (1, 2):
        one = spark.createDataFrame([r for r in rows if r[0] == tid], fx.READING_SCHEMA)
        apart += [tuple(r) for r in layers.build_gold(layers.build_silver(one, turbines)).collect()]
    assert together == sorted(apart)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e4, 1e4, allow_nan=False), st.just(float("nan"))), min_size=1, max_size=60),
       st.integers(1, 12))
def test_histogram_counts_add_up(spark, values, bins):
    df = spark.createDataFrame([(1, v) for v in values], "k int, v double")
    hist = equal_width_histogram(df, ["k"], "v", bins).collect()
    population = [v for v in values if v is not None and v == v]
    assert sum(r.n for r in hist) == len(population)
    if population:
        assert len(hist) == (bins if max(population) > min(population) else 1)
        assert hist and min(r.bin_low for r in hist) == min(population)
    else:
        assert hist == []


def test_grid_free_gold_equals_silver_rollup(spark):
    import math

    rng = random.Random(13)
    rows = _turbine_rows(1, rng) + _turbine_rows(2, rng)
    # An off-grid reading and a turbine whose power is always missing.
    rows.append((1, "TST", "01 01 2024 05:05", 10.0, 5.0, 5.0, 5.0, "g.csv", 999, fx.LOADED))
    rows += [(3, "TST", f"02 01 2024 0{h}:00", None, 4.0, 1.0, 1.0, "h.csv", h, fx.LOADED) for h in range(4)]
    readings = spark.createDataFrame(rows, fx.READING_SCHEMA)
    turbines = fx.turbines(spark)
    want = {(r[0], r[1]): r for r in layers.build_gold(layers.build_silver(readings, turbines)).collect()}
    got = {(r[0], r[1]): r for r in layers.gold_from_readings(readings, turbines).collect()}
    assert want.keys() == got.keys()
    for k, w in want.items():
        for a, b in zip(w, got[k]):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, a, b)
            else:
                assert a == b, (k, a, b)
