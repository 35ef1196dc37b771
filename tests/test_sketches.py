"""Quartiles merged from stored daily sketches."""

import datetime as dt
import os
import random

from tests import fixtures as fx
from windload.plans import jobs
from windload.spec import POWER, WIND


def _land(spark, folder, rows):
    spark.createDataFrame(rows, fx.READING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "scada_readings.parquet"))
    return folder


def test_yearly_quartiles_follow_from_daily_sketches(spark, scratch):
    rng, start, load = random.Random(11), dt.datetime(2023, 12, 25), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    row = lambda k, power, at: (1, "TST", (start + dt.timedelta(minutes=10 * k)).strftime("%d %m %Y %H:%M"), power, None, 1.0, 1.0, "a.csv", k, at)
    rows = [row(k, rng.choice([0.0, float("nan"), rng.expovariate(0.01), rng.uniform(2000, 3000)]), load) for k in range(9000)]
    first = jobs.yearly_measure_quartiles(spark, _land(spark, os.path.join(scratch, "a"), rows), os.path.join(scratch, "store"))
    late = [row(k, 5000.0, load + dt.timedelta(days=1)) for k in range(2000, 2100)]
    second = jobs.yearly_measure_quartiles(spark, _land(spark, os.path.join(scratch, "b"), rows + late), os.path.join(scratch, "store"))
    kept = {r[8]: r for r in rows} | {r[8]: r for r in late}
    table = os.path.join(scratch, "store", "daily_sketches")
    written = {day: len(os.listdir(os.path.join(table, day))) for day in os.listdir(table) if day.startswith("day=")}
    assert {day for day, n in written.items() if n > 1} == {"day=2024-01-07", "day=2024-01-08"}
    got = {(r.measure, r.year): r for r in second.collect()}
    assert not any(measure == WIND for measure, _ in got) and first.columns == second.columns
    for year in (2023, 2024):
        values = sorted(r[3] for r in kept.values() if r[3] == r[3] and r[2][6:10] == str(year))
        found = got[POWER, year]
        assert (found.n, found.min, found.max) == (len(values), values[0], values[-1])
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            below, up_to = sum(v < found[name] for v in values), sum(v <= found[name] for v in values)
            assert found[name] in values and below - 0.01 * len(values) <= p * len(values) <= up_to + 0.01 * len(values)


def test_no_readings_give_no_quartiles(spark, scratch):
    assert jobs.yearly_measure_quartiles(spark, _land(spark, scratch, []), os.path.join(scratch, "store")).count() == 0
