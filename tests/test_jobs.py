"""Jobs over a small landed folder, against values worked out by hand."""

import datetime as dt
import math
import os
import statistics

import pytest

from tests import fixtures as fx
from windload.operators import forest
from windload.plans import jobs
from windload.spec import POWER

HEADER = "Date/Time,LV ActivePower (kW),Wind Speed (m/s),Theoretical Power Curve (KWh),Wind Direction (°)\n"
UPLOAD_SCHEMA = (
    "upload_id long, file_name string, turbine_id long, uploaded_at timestamp, content_type string, content string, archive binary"
)


def _at(text):
    return dt.datetime.strptime(text, "%d %m %Y %H:%M")


@pytest.fixture()
def landed(spark, scratch):
    """The seven-row export of turbine 1, two readings of turbine 2, one upload and one forecast."""
    later = fx.LOADED + dt.timedelta(days=1)
    more = [(2, "TST", "01 02 2018 00:00", 5.0, 7.0, 9.0, 1.0, "b.csv", 2, fx.LOADED), (2, "TST", "31 01 2018 22:00", 6.0, 7.0, 9.0, 1.0, "b.csv", 3, fx.LOADED)]
    again = [(1, "TST", "31 01 2018 23:10", 100.0, 4.0, 128.0, 355.0, "golden.csv", 3, later), (1, "TST", "never", 1.0, 1.0, 1.0, 1.0, "golden.csv", 99, later)]
    text = HEADER + "31 01 2018 23:10,111,4,128,355\n05 02 2018 00:00,7,5,9,1\n"
    tables = {
        "scada_readings": spark.createDataFrame([*fx.golden_rows(), *more, *again], fx.READING_SCHEMA),
        "turbines": fx.turbines(spark),
        "scada_uploads": spark.createDataFrame([(1, "u.csv", 1, later, "text/csv", text, None)], UPLOAD_SCHEMA),
        "forecast_docs": spark.createDataFrame([(1, 1, later, "f.json", "metric", fx.GOLDEN_FORECAST)], fx.DOC_SCHEMA),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(scratch, "landed", f"{name}.parquet"))
    return os.path.join(scratch, "landed")


def test_sorted_readings_are_in_order(spark, landed):
    got = [(r.turbine_id, r.datetime.replace(tzinfo=None)) for r in jobs.sorted_readings(spark, landed).collect()]
    assert len(got) == 9 and got == sorted(got)


def test_measure_profiles(spark, landed):
    power = [-2.0, 100.0, 400.0, 1000.0, 4200.0, 50.0, 100.0, 1.0]
    row = jobs.describe_measures(spark, landed).where(f"turbine_id = 1 AND measure = '{POWER}'").first()
    assert (row.n, row.min, row.max) == (8, -2.0, 4200.0)
    assert math.isclose(row["mean"], statistics.mean(power)) and math.isclose(row.stddev, statistics.stdev(power))
    profile = {r.measure: r for r in jobs.profile_measures(spark, landed).where("turbine_id = 1").collect()}
    assert (profile[POWER].n_rows, profile[POWER].n_missing, profile[POWER].missing_share) == (9, 1, 1 / 9)
    assert profile["theoretical_power_curve_kwh"].n_zero == 3


def test_reading_counts(spark, landed):
    row = jobs.reading_counts(spark, landed).where("turbine_id = 1").first()
    assert (row.n_rows, row.n_null_time, row.n_bad_time, row.n_off_grid, row.n_repeats, row.n_negative, row.n_over_rated) == (9, 0, 1, 0, 1, 1, 1)
    assert row.is_registered and not jobs.reading_counts(spark, landed).where("turbine_id = 2").first().is_registered


def test_density_cells_and_outliers(spark, landed):
    cells = {(r.wind_cell, r.power_cell): (r.n, r.mean_power) for r in jobs.wind_power_density_10min(spark, landed).where("turbine_id = 1").collect()}
    assert cells == {(2, -1): (1, -2.0), (4, 0): (1, 100.0), (6, 1): (1, 400.0), (8, 4): (1, 1000.0), (25, 16): (1, 4200.0), (2, 0): (1, 50.0)}
    out = jobs.power_outliers(spark, landed).collect()
    # Sorted: -2, 50, 100, 400, 1000, 4200; quartiles are the second and the fifth.
    assert [(r.lv_activepower_kw, r.q1, r.q3, r.low_fence, r.high_fence) for r in out] == [(4200.0, 50.0, 1000.0, -1375.0, 2425.0)]


def test_actual_and_theoretical_sums(spark, landed):
    rows = jobs.compare_to_theoretical(spark, landed).where("turbine_id = 1").orderBy("window_start").collect()
    assert [(r.actual_sum, r.theoretical_sum, r.actual_minus_theoretical) for r in rows] == [(2300.0, 1840.0, 460.0), (4400.0, 3600.0, 800.0)]


def _files_by_day(table):
    return {day: sorted(os.listdir(os.path.join(table, day))) for day in os.listdir(table) if day.startswith("day=")}


def test_uploads_are_compared_and_merged_by_day(spark, landed, scratch):
    differences = jobs.upload_reading_differences(spark, landed).collect()
    assert [(r.measure, r.upload_value, r.stored_value) for r in differences] == [(POWER, 111.0, 100.0)]
    root = os.path.join(scratch, "merge")
    merged = jobs.merge_uploads_into_bronze(spark, landed, root)
    got = {(r.turbine_id, r.datetime.replace(tzinfo=None)): (r.lv_activepower_kw, r.source) for r in merged.collect()}
    assert len(got) == 10 and got[1, _at("31 01 2018 23:10")] == (111.0, "upload") and got[1, _at("05 02 2018 00:00")] == (7.0, "upload")
    assert got[1, _at("31 01 2018 23:00")] == (-2.0, "readings")
    before = _files_by_day(f"{root}/reading_store")
    again = jobs.merge_uploads_into_bronze(spark, landed, root)
    assert {(r.turbine_id, r.datetime.replace(tzinfo=None)): (r.lv_activepower_kw, r.source) for r in again.collect()} == got
    after = _files_by_day(f"{root}/reading_store")
    assert {day for day in after if after[day] != before.get(day)} == {"day=2018-01-31", "day=2018-02-05"}


def test_merges_of_empty_tables_are_empty(spark, landed, scratch):
    for name in os.listdir(landed):
        spark.read.parquet(os.path.join(landed, name)).limit(0).write.parquet(os.path.join(scratch, "empty", name))
    for job in (jobs.merge_uploads_into_bronze, jobs.upsert_latest_forecasts):
        for _ in range(2):
            got = job(spark, os.path.join(scratch, "empty"), os.path.join(scratch, job.__name__))
            assert got.count() == 0 and got.columns == job(spark, landed).columns


def test_training_ranks_models_by_their_error(spark, data_dir):
    rows = jobs.train_models_from_raw(spark, os.path.join(data_dir, "sf0.001")).collect()
    by_turbine = {}
    for r in rows:
        by_turbine.setdefault(r.turbine_id, []).append(r)
    assert by_turbine and all(len(models) == 2 and sum(m.is_best for m in models) == 1 for models in by_turbine.values())
    for models in by_turbine.values():
        best, other = sorted(models, key=lambda m: not m.is_best)
        assert other.r2 is None or best.rmse <= other.rmse + 1e-9


def test_jobs_resume_from_their_folder(spark, data_dir, scratch, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    run = lambda job, name: sorted(map(str, getattr(jobs, job)(spark, folder, os.path.join(scratch, name)).collect()))
    for job in ("stream_hourly_energy", "stream_bronze_readings", "upsert_latest_forecasts", "ingest_forecast_documents"):
        assert run(job, job) == run(job, job), job
    first = run("score_forecast_forest", "models")

    def fail(*_):
        raise AssertionError("the stored model must be used")

    monkeypatch.setattr(forest, "fit_forest", fail)
    assert run("score_forecast_forest", "models") == first


def test_exports_reach_gold_file_by_file(spark, landed):
    """Two plain copies of the seven-row export, one with its columns turned round, give equal series."""
    lines = [line.split(",") for line in fx.GOLDEN_CSV.strip().splitlines()]
    turned = "\n".join(",".join(fields[::-1]) for fields in lines).upper()
    at = fx.LOADED
    rows = [(1, "a.csv", 1, at, "text/csv", fx.GOLDEN_CSV, None), (2, "b.csv", None, at, "text/csv", turned, None),
            (3, "c.csv", 1, at, "text/csv", HEADER + "31 01 2018 23:10,111,4,128,355\n", None), (4, "d.csv", 1, at, "text/csv", "a,b\n1,2\n", None)]
    spark.createDataFrame(rows, UPLOAD_SCHEMA).write.parquet(os.path.join(os.path.dirname(landed), "exports", "scada_uploads.parquet"))
    gold = jobs.build_gold_from_exports(spark, os.path.join(os.path.dirname(landed), "exports"))
    got = [(r.upload_id, r.member, r.lv_activepower_kw_hourly_sum, r.n_readings) for r in gold.orderBy("upload_id", "window_start").collect()]
    assert got == [(k, None, total, n) for k in (1, 2) for total, n in ((2300.0, 6), (4400.0, 2))]


def test_several_features_beat_wind_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r.turbine_id: r for r in jobs.multi_feature_power_model(spark, folder).collect()}
    line = {r.turbine_id: r for r in jobs.linear_power_model(spark, folder).collect()}
    assert set(rows) == set(line) and all(rows[k].n_train == line[k].n_train for k in rows)
    fitted = [r for r in rows.values() if r.r2 is not None]
    alone = {r.turbine_id: r.r2 for r in jobs.linear_model_metrics(spark, folder).collect()}
    assert fitted and sum(r.r2 >= alone[r.turbine_id] for r in fitted) >= len(fitted) / 2


def test_silver_is_stored_by_column_for_the_comparison_with_the_makers_curve(spark, data_dir):
    """A checkpoint is larger than a stored table, and every reader takes in whole rows."""
    before = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    assert jobs.compare_to_theoretical(spark, os.path.join(data_dir, "sf0.001")).count()
    new = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) - before
    assert not [name for name in new if name.startswith("rdd-")]
