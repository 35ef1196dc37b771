"""Ordered operators across day chunks against straightforward Python versions."""

import math
import random

from pyspark.sql import functions as F

from windload.operators import timeseries as ts


def _series(rng, n_keys=3, n=400, step=600):
    rows = []
    for k in range(n_keys):
        t = 1_700_000_000 + rng.randrange(0, 86400)
        for _ in range(n):
            t += step * rng.choice([1, 1, 1, 2, 5, 150])
            v = None if rng.random() < 0.15 else (float("nan") if rng.random() < 0.05 else rng.uniform(0, 10))
            rows.append((k, t, v))
    return rows


def test_neighbor_values_cross_chunks(spark):
    rng = random.Random(1)
    rows = _series(rng)
    df = spark.createDataFrame(rows, "k int, t long, v double")
    row = F.struct(F.col("t").alias("t"), F.col("v").alias("v"))
    out = ts.neighbor_values(df, ["k"], "t", {"prev": row}, "previous")
    out = ts.neighbor_values(out, ["k"], "t", {"next": row}, "next")
    got = {(r.k, r.t): (r.prev.t if r.prev else None, r.next.t if r.next else None) for r in out.collect()}
    for k in range(3):
        times = sorted(t for kk, t, _ in rows if kk == k)
        for i, t in enumerate(times):
            want = (times[i - 1] if i > 0 else None, times[i + 1] if i + 1 < len(times) else None)
            assert got[(k, t)] == want


def test_fill_linear_matches_python(spark):
    rng = random.Random(2)
    rows = _series(rng, n_keys=2, n=300)
    df = spark.createDataFrame(rows, "k int, timestamp long, v double")
    got = {(r.k, r.timestamp): r.v for r in ts.fill_linear(df, ["k"], "timestamp", ["v"]).collect()}
    for k in range(2):
        pts = sorted((t, v) for kk, t, v in rows if kk == k)
        known = [(t, v) for t, v in pts if v is not None and not math.isnan(v)]
        for t, v in pts:
            if v is not None and not math.isnan(v):
                assert got[(k, t)] == v
                continue
            before = [p for p in known if p[0] < t]
            after = [p for p in known if p[0] > t]
            if not before or not after:
                assert got[(k, t)] is None
            else:
                (t0, v0), (t1, v1) = before[-1], after[0]
                assert math.isclose(got[(k, t)], v0 + (v1 - v0) * (t - t0) / (t1 - t0))


def test_gap_runs_match_the_dense_grid(spark):
    rng = random.Random(4)
    rows = []
    for k in range(4):
        start = 1_700_000_000 + rng.randrange(600)
        rows += [(k, start + 600 * i + (0 if rng.random() < 0.9 else 60)) for i in range(500) if i == 0 or rng.random() < 0.6]
    rows.append((9, 1_700_000_000))  # one reading alone has no grid
    cur = spark.createDataFrame(rows, "turbine_id int, t long").selectExpr("turbine_id", "timestamp_seconds(t) AS datetime")
    got = sorted(tuple(r) for r in ts.gap_runs(cur).collect())
    grid = ts.time_grid(ts.time_bounds(cur.selectExpr("*", "unix_timestamp(datetime) AS epoch")))
    dense = ts.densify(grid, cur, measures=[]).orderBy("turbine_id", "timestamp").collect()
    want, run = [], None
    for row in dense:
        if run and row.is_gap and run[0] == row.turbine_id and run[2] == row.timestamp - 600:
            run[2] = row.timestamp
        elif row.is_gap:
            run = [row.turbine_id, row.timestamp, row.timestamp]
            want.append(run)
        else:
            run = None
    assert len(want) > 100 and got == sorted((k, a, b, (b - a) // 600 + 1) for k, a, b in want)

def test_grid_ends_and_one_reading(spark):
    bounds = spark.createDataFrame([(1, 0, 1800), (2, 100, 100), (3, 0, 1000)], "turbine_id long, first_epoch long, last_epoch long")
    grid = ts.time_grid(bounds).groupBy("turbine_id").agg(F.collect_list("timestamp").alias("s"))
    got = {r.turbine_id: sorted(r.s) for r in grid.collect()}
    assert got == {1: [0, 600, 1200], 3: [0, 600]}
    with_end = ts.time_grid(bounds, include_end=True).groupBy("turbine_id").count()
    assert {r.turbine_id: r["count"] for r in with_end.collect()} == {1: 4, 2: 1, 3: 2}


def test_long_grid_is_chunked(spark):
    bounds = spark.createDataFrame([(1, 0, 600 * 10_000)], "turbine_id long, first_epoch long, last_epoch long")
    grid = ts.time_grid(bounds)
    assert grid.count() == 10_000
    assert grid.agg(F.count_distinct("timestamp")).first()[0] == 10_000


def test_first_readings(spark):
    rows = [(1, 1_700_000_000 + 86400 * (i // 3) + 600 * i) for i in range(40)] + [(2, 1_700_000_000)]
    df = spark.createDataFrame(rows, "turbine_id long, e long").select("turbine_id", F.timestamp_seconds("e").alias("datetime"))
    out = ts.first_readings(df).collect()
    assert sorted(r["rank"] for r in out if r.turbine_id == 1) == list(range(1, 11))
    firsts = sorted(r.datetime for r in out if r.turbine_id == 1)
    assert firsts == sorted(r.datetime for r in df.where("turbine_id = 1").orderBy("datetime").limit(10).collect())
    assert [r["rank"] for r in out if r.turbine_id == 2] == [1]


def test_stuck_runs_match_python(spark):
    rng = random.Random(9)
    rows = []
    for k in range(2):
        t = 1_700_000_000
        v = 5.0
        for _ in range(800):
            t += 600 * rng.choice([1, 1, 1, 1, 2])
            if rng.random() < 0.3:
                v = round(rng.uniform(0, 10), 1)
            rows.append((k, t, None if rng.random() < 0.02 else v))
    df = spark.createDataFrame(rows, "turbine_id int, e long, wind_speed_ms double").select(
        "turbine_id", F.timestamp_seconds("e").alias("datetime"), "wind_speed_ms"
    )
    got = sorted(tuple(r) for r in ts.stuck_runs(df, min_readings=3).collect())
    want = []
    for k in range(2):
        pts = [(t, v) for kk, t, v in rows if kk == k and v is not None]
        run = [pts[0]]
        for t, v in pts[1:] + [(None, None)]:
            if t is not None and t == run[-1][0] + 600 and v == run[-1][1]:
                run.append((t, v))
                continue
            if len(run) >= 3:
                want.append((k, run[0][0], run[-1][0], len(run), run[0][1]))
            run = [(t, v)]
    assert got == sorted(want)


def test_grid_rows_equal_the_joined_grid(spark):
    times = {1: [600 * k for k in (140, 141, 143, 146, 600)] + [600 * 142 + 60], 2: [86399, 86400 * 3 + 5], 3: [1200], 4: [-900, 300, 86400]}
    rows = [(k, t, None if t % 7 else float(t)) for k, found in times.items() for t in found]
    cur = spark.createDataFrame(rows, "turbine_id long, t long, v double").selectExpr("turbine_id", "timestamp_seconds(t) AS datetime", "v")
    bounds = ts.time_bounds(cur.selectExpr("*", "unix_timestamp(datetime) AS epoch"))
    for include_end in (False, True):
        want = ts.densify(ts.time_grid(bounds, include_end=include_end), cur, measures=["v"])
        got = ts.grid_rows(cur, bounds, measures=["v"], include_end=include_end)
        assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_medians_of_large_and_small_series(spark, monkeypatch):
    nan = float("nan")
    rows = [(1, float(v), None) for v in (5, 1, 4, 2, 3, 6)] + [(2, 8.0, nan), (2, 7.0, 1.0), (None, 2.0, 3.0), (3, None, nan)]
    df = spark.createDataFrame(rows, "turbine_id long, a double, b double")
    want = {(1, 3.0, None), (2, 7.0, 1.0), (None, 2.0, 3.0)}
    for most in (2_000_000, 4):
        monkeypatch.setattr(ts, "SORTED_VALUES", most)
        assert {tuple(r) for r in ts.column_medians(df, ["turbine_id"], ["a", "b"]).collect()} == want
    assert ts.column_medians(df, [], ["a", "b"]).collect() == [(4.0, 1.0)]


def test_linear_fill_moves_each_value_once(spark, capsys):
    df = spark.createDataFrame([(1, 0, 1.0), (1, 600, None), (1, 1200, 3.0)], "turbine_id long, timestamp long, v double")
    ts.fill_linear(df, measures=["v"]).explain("formatted")
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert exchanges and not [part for part in exchanges if "_x_" in part]


def test_medians_move_only_the_values_near_them(spark, monkeypatch):
    rng = random.Random(4)
    values = [(k, None if rng.random() < 0.1 else float("nan") if rng.random() < 0.1 else rng.choice([0.0, rng.gauss(5, 3)])) for k in (1, 2) for _ in range(3000)]
    values += [(3, 7.0), (4, None), (5, float("inf")), (5, float("-inf")), (5, 1.0)]
    moved = []
    picked = ts._picked_medians
    monkeypatch.setattr(ts, "_picked_medians", lambda df, *rest: moved.append(df.count()) or picked(df, *rest))
    found = {r.k: r.v for r in ts.column_medians(spark.createDataFrame(values, "k int, v double"), ["k"], ["v"]).collect()}
    known = {k: sorted(v for key, v in values if key == k and v is not None and v == v) for k in (1, 2, 3, 5)}
    assert found == {k: v[(len(v) - 1) // 2] for k, v in known.items()}
    assert sum(moved) <= 5
