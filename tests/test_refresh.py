"""Layers refreshed load by load, against full rebuilds after every load."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from windload.operators.loads import Series
from windload.plans import jobs, layers, refresh
from windload.sources import tables

START = dt.datetime(2018, 1, 30, 22, 0, tzinfo=dt.timezone.utc)


def _row(turbine, at, load, power, line=1, wind=5.0, direction=1.0):
    text = at if at is None or isinstance(at, str) else at.strftime("%d %m %Y %H:%M")
    return (turbine, "TST", text, power, wind, 9.0, direction, f"{turbine}.csv", line, load)


@pytest.fixture(scope="module")
def odd_loads(spark):
    """Five loads made up for the test: repeats, corrections, missing values, late and off-grid first readings, bad times."""
    rng = random.Random(7)
    load = [START + dt.timedelta(days=d, hours=9) for d in (1, 2, 3, 4, 9)]
    slot = lambda k, minutes=0: START + dt.timedelta(minutes=10 * k + minutes)
    power = lambda: rng.choice([None, float("nan"), -3.0, 9000.0, *[float(rng.randrange(50)) for _ in range(8)]])
    rows = [_row(1, slot(k), load[0], power(), k) for k in range(0, 40) if k % 7]
    rows += [_row(1, slot(k), load[1], power(), k) for k in range(30, 190) if k % 11]
    rows += rows[:5]
    rows += [_row(1, slot(50), load[2], 1234.0), _row(1, slot(49), load[2], None)]
    rows += [_row(1, slot(-30), load[3], 7.0), _row(1, slot(250, 5), load[3], 8.0)]
    rows += [_row(1, slot(-40, 4), load[4], 7.0), _row(1, slot(-40, 14), load[4], 3.0)]
    rows += [_row(2, slot(3), load[0], 5.0), _row(2, "never", load[1], 5.0), _row(2, slot(9), load[2], None, wind=float("nan"))]
    rows += [_row(2, slot(3), load[3], 5.0), _row(2, slot(6), load[4], None, direction=None), _row(3, None, load[0], 5.0)]
    # A time on the last slot's day that moves out of the grid once the first reading moves.
    rows += [_row(4, dt.datetime(2018, 1, 30, 23, 50), load[0], 1.0), _row(4, dt.datetime(2018, 1, 31, 0, 5), load[0], 2.0),
             _row(4, dt.datetime(2018, 1, 30, 20, 6), load[1], 3.0)]
    return spark.createDataFrame(rows, fx.READING_SCHEMA)


def _values(df):
    show = lambda v: None if v is None else round(v, 6) if isinstance(v, float) else v
    return {(r[0], r[1]): tuple(map(show, r)) for r in df.collect()}


def _files(folder):
    return sorted(os.path.join(place, f) for place, _, names in os.walk(folder) for f in names)


def test_every_load_leaves_what_a_rebuild_gives(spark, scratch, odd_loads):
    turbines = fx.turbines(spark)
    loads = sorted({r[0].astimezone(dt.timezone.utc).date() if r[0].tzinfo else r[0].date() for r in odd_loads.select("ingested_at").distinct().collect()})
    silver_before = {}
    for day in loads:
        refresh.apply_loads(odd_loads, turbines, scratch, until=day)
        so_far = odd_loads.where(F.to_date("ingested_at") <= F.lit(day))
        rebuilt = layers.build_silver(so_far, turbines).persist()
        silver, gold = _values(rebuilt), _values(layers.build_gold(rebuilt))
        assert _values(refresh.silver_table(spark, scratch)) == silver
        assert _values(refresh.gold_table(spark, scratch)) == gold
        log = {r.turbine_id: r for r in refresh.load_log(spark, scratch).where(F.col("load_day") == F.lit(day)).collect()}
        counts = {r.turbine_id: r.n for r in odd_loads.where(F.to_date("ingested_at") == F.lit(day)).groupBy("turbine_id").agg(F.count("*").alias("n")).collect()}
        assert {t: r.n_rows for t, r in log.items()} == counts
        for turbine, row in log.items():
            now = {k: v for k, v in silver.items() if k[0] == turbine}
            old = {k: v for k, v in silver_before.items() if k[0] == turbine}
            assert row.n_changed_slots == sum(now.get(k) != old.get(k) for k in now.keys() | old.keys()), (day, turbine)
            assert (row.n_slots, row.n_gaps) == (len(now), sum(v[-1] for v in now.values()))
            energy = [v[-1] for k, v in gold.items() if k[0] == turbine and v[-1] is not None]
            assert row.energy_kwh == (pytest.approx(sum(energy), abs=1e-4) if energy else None)
        silver_before = silver

    together = os.path.join(scratch, "together")
    log = _values(refresh.apply_loads(odd_loads, turbines, together))
    assert log == _values(refresh.load_log(spark, scratch)) and len(log) == 13
    files = _files(together)
    assert _values(refresh.apply_loads(odd_loads, turbines, together)) == log and _files(together) == files


def test_a_stopped_run_leaves_no_trace_and_a_late_file_writes_one_day(spark, scratch, odd_loads, monkeypatch):
    turbines, append = fx.turbines(spark), refresh._append
    refresh.apply_loads(odd_loads, turbines, scratch, until=dt.date(2018, 2, 2))
    silver = _values(refresh.silver_table(spark, scratch))

    def stop_before_log(df, root, name, run):
        if name == "load_log":
            raise RuntimeError("stopped")
        append(df, root, name, run)

    monkeypatch.setattr(refresh, "_append", stop_before_log)
    with pytest.raises(RuntimeError):
        refresh.apply_loads(odd_loads, turbines, scratch, until=dt.date(2018, 2, 3))
    monkeypatch.setattr(refresh, "_append", append)
    assert _values(refresh.silver_table(spark, scratch)) == silver
    refresh.apply_loads(odd_loads, turbines, scratch, until=dt.date(2018, 2, 3))
    run = refresh._scan(spark, scratch, "load_log").agg(F.max("run")).first()[0]
    written = refresh._scan(spark, scratch, "days").where(F.col("run") == run).where("turbine_id = 1").collect()
    assert [str(r.day) for r in written] == ["2018-01-31"]


def test_all_loads_of_a_fleet(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    log = jobs.refresh_layers_by_load(spark, folder, scratch)
    readings = tables.readings(spark, folder)
    assert log.agg(F.sum("n_rows")).first()[0] == readings.count()
    silver = layers.build_silver(readings, tables.turbines(spark, folder)).persist()
    assert _values(refresh.silver_table(spark, scratch)) == _values(silver)
    assert _values(refresh.gold_table(spark, scratch)) == _values(layers.build_gold(silver))


def test_no_readings(spark, scratch, odd_loads):
    assert refresh.apply_loads(odd_loads.limit(0), fx.turbines(spark), scratch).count() == 0
    assert refresh.silver_table(spark, scratch).columns == ["turbine_id", *layers.SILVER_COLUMNS]
    assert refresh.gold_table(spark, scratch).count() == 0


def test_a_load_updates_a_series_as_a_rebuild_would():
    rng, times = np.random.default_rng(5), np.arange(40) * 300
    series, values, present, slots = Series(times, 2, 600), np.full((40, 2), np.nan), np.zeros(40, bool), {}
    for _ in range(25):
        at = rng.choice(np.arange(10, 30) if present.sum() < 12 else 40, 3, replace=False)
        new = rng.choice([1.0, 2.0, 3.0, np.nan], (3, 2))
        changed, values[at], present[at] = series.put(at, new), new, True
        first, last = times[present][0], times[present][-1]
        grid = {t: values[t // 300] if present[t // 300] else np.full(2, np.nan) for t in range(first, last, 600)}
        known = [sorted(v[m] for v in grid.values() if not np.isnan(v[m])) for m in range(2)]
        medians = [k[(len(k) - 1) // 2] if k else np.nan for k in known]
        now = {t: (*np.nan_to_num(np.where(np.isnan(v), medians, v), nan=-1.0), bool(present[t // 300])) for t, v in grid.items()}
        assert np.array_equal(series.medians, medians, equal_nan=True)
        assert (series.n_slots, series.n_placed) == (len(now), sum(v[-1] for v in now.values()))
        assert changed == sum(now.get(t) != slots.get(t) for t in now.keys() | slots.keys())
        slots = now
