"""Runnable jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the landed Parquet
tables, and returns its result as a DataFrame. Jobs that publish tables write
them below the session's shared checkpoint folder (spark.checkpoint.dir), in
a new folder per run. Given a root of their own, they go on from the tables,
models and stream checkpoints that an earlier run left there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windload.functions.power import clamp_power as clamp_expr
from windload.functions.power import is_missing
from windload.functions.time import epoch_seconds, parse_reading_time, utc_day
from windload.operators import dispatch as dp
from windload.operators import energy as en
from windload.operators import feature_forest as ff
from windload.operators import forecast as fc
from windload.operators import forest as fr
from windload.operators import model as md
from windload.operators import profile as pf
from windload.operators import readings as rd
from windload.operators import rollup as ru
from windload.operators import timeseries as ts
from windload.operators import merge as mg
from windload.operators import sketches as sk
from windload.operators import vanes
from windload.plans import forecasts as fp
from windload.plans import layers, refresh, training
from windload.session import job_folder, stored, use_utc
from windload.sources import tables
from windload.sources import uploads as up
from windload.sources.catalog import latest_version, publish_table, replace_days, scan_days
from windload.spec import MEASURES, POWER, WIND
from windload.streaming import forecasts as sf
from windload.streaming import readings as sr

RAW_COLUMNS = [
    "turbine_id", "site_code", "date_time", *MEASURES, "source_file", "line_no", "ingested_at",
]

STORE_SCHEMA = f"turbine_id long, datetime timestamp, {', '.join(f'{m} double' for m in MEASURES)}, source string"


def _start(spark: SparkSession) -> None:
    use_utc(spark)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return rd.current_readings(tables.readings(spark, folder))


# Row checks on raw readings -------------------------------------------------


def parse_reading_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading's time text as a UTC timestamp and epoch seconds, null if malformed."""
    _start(spark)
    return rd.parse_times(tables.readings(spark, folder))


def negative_power_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with active power below zero."""
    _start(spark)
    return rd.negative_readings(tables.readings(spark, folder), POWER).select(*RAW_COLUMNS)


def negative_theoretical_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with theoretical power below zero."""
    _start(spark)
    return rd.negative_readings(tables.readings(spark, folder), "theoretical_power_curve_kwh").select(*RAW_COLUMNS)


def null_measure_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw reading and null measure."""
    _start(spark)
    return rd.null_measure_readings(tables.readings(spark, folder))


def open_wind_band_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with 2 < wind < 26 m/s: the power histogram's population."""
    _start(spark)
    return rd.open_wind_band(tables.readings(spark, folder)).select(*RAW_COLUMNS)


def operating_range_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with wind within 3 to 25 m/s inclusive."""
    _start(spark)
    return rd.operating_range(tables.readings(spark, folder)).select(*RAW_COLUMNS)


def clamp_power(spark: SparkSession, folder: str) -> DataFrame:
    """Raw power bounded to [0, rated_kw] per turbine, with the capacity applied."""
    _start(spark)
    df = rd.clamp_power(tables.readings(spark, folder), tables.turbines(spark, folder))
    return df.select("turbine_id", "source_file", "line_no", "ingested_at", "date_time", POWER, "rated_kw_used")


def zero_below_cut_in(spark: SparkSession, folder: str) -> DataFrame:
    """Raw power set to zero below each turbine's cut-in wind speed."""
    _start(spark)
    df = rd.zero_below_cut_in(tables.readings(spark, folder), tables.turbines(spark, folder))
    return df.select("turbine_id", "source_file", "line_no", "ingested_at", "date_time", WIND, POWER)


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its parsed time and rejection reason; good rows go to bronze,
    the rest to quarantine."""
    _start(spark)
    checked = rd.validate_readings(tables.readings(spark, folder), tables.turbines(spark, folder))
    root = job_folder(spark, "validate")
    stored = publish_table(checked, root, "windfarm", "validated_readings")
    publish_table(
        stored.where(F.col("reason").isNull()).drop("date_time", "reason"), root, "windfarm", "bronze"
    )
    publish_table(stored.where(F.col("reason").isNotNull()), root, "windfarm", "quarantine")
    return stored.select("turbine_id", "source_file", "line_no", "ingested_at", "date_time", "datetime", "reason")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Readings loaded more than 36 hours after they were taken."""
    _start(spark)
    return rd.late_arrivals(tables.readings(spark, folder))


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Turbine times delivered more than once, with row, version and file counts."""
    _start(spark)
    return rd.duplicate_readings(tables.readings(spark, folder))


def reading_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-turbine tally of raw rows and the faults cleaning removes or changes."""
    _start(spark)
    return rd.reading_counts(tables.readings(spark, folder), tables.turbines(spark, folder))


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One current reading per turbine and time, published as a table."""
    _start(spark)
    cur = _current(spark, folder)
    return publish_table(cur, job_folder(spark, "current"), "windfarm", "current_readings")


def turbine_data_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each UTC day's 144 slots with a usable on-grid reading, per turbine."""
    _start(spark)
    return rd.data_availability(_current(spark, folder))


# Series --------------------------------------------------------------------


def turbine_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last parsed time of each turbine's series."""
    _start(spark)
    return ts.time_bounds(rd.parsed_readings(tables.readings(spark, folder)))


def turbine_time_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's 600-second grid from its first reading to below its last."""
    _start(spark)
    return ts.time_grid(ts.time_bounds(rd.parsed_readings(tables.readings(spark, folder))))


def _dense(spark: SparkSession, folder: str) -> DataFrame:
    cur = stored(_current(spark, folder).select("turbine_id", "datetime", *MEASURES), "current-readings")
    return ts.grid_rows(cur, stored(ts.time_bounds(cur.withColumn("epoch", epoch_seconds("datetime"))), "series-bounds"))


def densify_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every grid slot of every turbine with its reading, or marked as a gap."""
    _start(spark)
    return _dense(spark, folder)


def gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive missing slots per turbine."""
    _start(spark)
    return ts.gap_runs(stored(_current(spark, folder).select("turbine_id", "datetime"), "current-readings"))


def impute_median_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings with missing measures set to the turbine's lower median."""
    _start(spark)
    return ts.impute_median(stored(_current(spark, folder).select("turbine_id", "datetime", *MEASURES), "current-readings"))


def linear_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The clamped, gridded series with missing measures filled on the line between neighbours."""
    _start(spark)
    cur = layers.clean_current(tables.readings(spark, folder), tables.turbines(spark, folder))
    cur = stored(cur.select("turbine_id", "datetime", *MEASURES), "current-readings")
    bounds = stored(ts.time_bounds(cur.withColumn("epoch", epoch_seconds("datetime"))), "series-bounds")
    return ts.fill_linear(ts.grid_rows(cur, bounds)).select("turbine_id", "timestamp", *MEASURES, "is_gap")


def neighbor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Power and time of the previous and next current reading of each turbine."""
    _start(spark)
    return ts.neighbor_readings(_current(spark, folder))


def neighbor_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Power the two neighbours predict at each reading's time, and the deviation."""
    _start(spark)
    return ts.neighbor_interpolation(ts.neighbor_readings(_current(spark, folder)))


def first_readings_per_turbine(spark: SparkSession, folder: str) -> DataFrame:
    """The ten earliest current readings of each turbine."""
    _start(spark)
    cur = _current(spark, folder)
    return ts.first_readings(cur).select("turbine_id", F.col("rank").cast("int"), "datetime", *MEASURES)


def sorted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings in total order by turbine and time."""
    _start(spark)
    cur = _current(spark, folder).select("turbine_id", "datetime", *MEASURES)
    return ts.sort_readings(cur, ["turbine_id", "datetime"])


# Layers ----------------------------------------------------------------------


def build_bronze_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings published as the bronze table, values untouched."""
    _start(spark)
    bronze = layers.build_bronze(tables.readings(spark, folder))
    return publish_table(bronze, job_folder(spark, "bronze"), "windfarm", "bronze")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return layers.build_silver(tables.readings(spark, folder), tables.turbines(spark, folder))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The silver layer: clean readings on a gap-free grid, median-filled."""
    _start(spark)
    return publish_table(_silver(spark, folder), job_folder(spark, "silver"), "windfarm", "silver")


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The gold layer: hourly power sums and mean wind per turbine."""
    _start(spark)
    gold = _gold(spark, folder)
    return publish_table(gold, job_folder(spark, "gold"), "windfarm", "gold")


def build_gold_operating(spark: SparkSession, folder: str) -> DataFrame:
    """The gold layer restricted to hours with mean wind in 3 to 25 m/s."""
    _start(spark)
    gold = layers.gold_from_readings(tables.readings(spark, folder), tables.turbines(spark, folder), operating_only=True)
    return publish_table(gold, job_folder(spark, "gold"), "windfarm", "gold")


def refresh_layers_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings to bronze, silver and gold, each published in turn; returns gold."""
    _start(spark)
    run = layers.refresh_layers(
        tables.readings(spark, folder), tables.turbines(spark, folder), job_folder(spark, "layers")
    )
    return run.gold


def silver_fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine: raw, parsed, current, slotted, gap, placed and unplaced counts."""
    _start(spark)
    raw = tables.readings(spark, folder)
    current = layers.clean_current(raw, tables.turbines(spark, folder)).select("turbine_id", "datetime", *MEASURES, "n_copies")
    current = stored(current, "current-readings")
    parsed = current.groupBy("turbine_id").agg(F.sum("n_copies").alias("n_parsed"), F.count(F.lit(1)).alias("n_current"))
    silver = layers.silver_of_current(current).groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("n_slots"), F.count_if("is_gap").alias("n_gaps")
    )
    counts = raw.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("n_raw")).join(parsed, "turbine_id", "left")
    out = counts.join(silver, "turbine_id", "left").fillna(0, ["n_parsed", "n_current", "n_slots", "n_gaps"])
    return out.select(
        "turbine_id",
        *[F.col(c).cast("long").alias(c) for c in ["n_raw", "n_parsed", "n_current", "n_slots", "n_gaps"]],
        (F.col("n_slots") - F.col("n_gaps")).cast("long").alias("n_placed"),
        (F.col("n_current") - (F.col("n_slots") - F.col("n_gaps"))).cast("long").alias("n_unplaced"),
    )


# Profiles and distributions ---------------------------------------------------


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of each measure per turbine over raw readings."""
    _start(spark)
    return pf.describe_columns(tables.readings(spark, folder))


def summarize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """describe_measures plus approximate quartiles."""
    _start(spark)
    return pf.summarize_columns(tables.readings(spark, folder))


def profile_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and zero counts and shares with statistics, per turbine and measure."""
    _start(spark)
    return pf.profile_columns(tables.readings(spark, folder))


def power_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, exact quartiles, median and maximum of raw power per turbine."""
    _start(spark)
    return pf.box_stats(tables.readings(spark, folder))


def wind_speed_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reading count per turbine and wind speed rounded to whole m/s."""
    _start(spark)
    return pf.rounded_frequency(tables.readings(spark, folder), column=WIND)


def power_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reading count per turbine and power rounded to whole kW."""
    _start(spark)
    return pf.rounded_frequency(tables.readings(spark, folder), column=POWER)


def power_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width power bins per turbine over readings with 2 < wind < 26 m/s."""
    _start(spark)
    pop = rd.open_wind_band(tables.readings(spark, folder))
    return pf.equal_width_histogram(pop, ["turbine_id"], POWER, 10)


def wind_power_density_10min(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean power of current readings per 1 m/s by 250 kW cell."""
    _start(spark)
    cells = pf.density_cells(_current(spark, folder), ["turbine_id"], WIND, POWER, 1.0, 250.0)
    return cells.select("turbine_id", F.col("x_cell").alias("wind_cell"), F.col("y_cell").alias("power_cell"),
                        "n", F.col("mean_y").alias("mean_power"))


def wind_power_density_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean hourly power sum per 1 m/s by 1000 kW cell of gold hours."""
    _start(spark)
    gold = _gold(spark, folder)
    cells = pf.density_cells(gold, ["turbine_id"], "wind_speed_ms_hourly_avg", "lv_activepower_kw_hourly_sum", 1.0, 1000.0)
    return cells.select("turbine_id", F.col("x_cell").alias("wind_cell"), F.col("y_cell").alias("power_cell"),
                        "n", F.col("mean_y").alias("mean_power"))


def power_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Current readings whose power lies outside the turbine's box-plot fences."""
    _start(spark)
    out = pf.flag_outliers(stored(_current(spark, folder).select("turbine_id", "datetime", POWER), "current-readings"))
    return out.select("turbine_id", "datetime", POWER, "q1", "q3", "low_fence", "high_fence")


def power_curve_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Measured against theoretical power per turbine and 1 m/s wind bin."""
    _start(spark)
    cur = layers.clean_current(tables.readings(spark, folder), tables.turbines(spark, folder))
    valid = ~is_missing(POWER) & ~is_missing(WIND) & ~is_missing("theoretical_power_curve_kwh")
    return (
        cur.where(valid)
        .groupBy("turbine_id", F.floor(WIND).alias("wind_bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(POWER).alias("mean_actual"),
            F.avg("theoretical_power_curve_kwh").alias("mean_theoretical"),
        )
        .withColumn("ratio", F.try_divide(F.col("mean_actual"), F.col("mean_theoretical")))
    )


# Fleet roll-ups -----------------------------------------------------------------


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows computed from the readings without building the slot grid."""
    return layers.gold_from_readings(tables.readings(spark, folder), tables.turbines(spark, folder))


def site_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly power, energy and mean wind per farm over its registered turbines."""
    _start(spark)
    return ru.site_hourly_energy(_gold(spark, folder), tables.turbines(spark, folder), tables.sites(spark, folder))


def turbine_monthly_capacity_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy over rated power across the reported time, per turbine."""
    _start(spark)
    return ru.monthly_capacity_factor(_gold(spark, folder), tables.turbines(spark, folder))


def approx_power_quantiles_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of clamped power per farm and month."""
    _start(spark)
    cur = rd.current_readings(tables.readings(spark, folder), extra=("site_code",))
    cur = rd.with_turbine_limits(cur, tables.turbines(spark, folder))
    cur = cur.withColumn(POWER, clamp_expr(POWER, "rated_kw_used"))
    return ru.approx_power_quantiles(cur)


def approx_reporting_turbines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting turbines and exact rows per farm and day."""
    _start(spark)
    parsed = rd.with_parsed_time(tables.readings(spark, folder)).where(F.col("datetime").isNotNull())
    return ru.approx_reporting_turbines(parsed)


# Models ---------------------------------------------------------------------------


def _split(spark: SparkSession, folder: str) -> DataFrame:
    """Gold hours split into train and test, materialised once for reuse."""
    return stored(md.train_test_split(_gold(spark, folder)), "split-hours")


def train_test_split_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's gold hours marked train or test, about 75 to 25, by row key."""
    _start(spark)
    return md.train_test_split(_gold(spark, folder))


def linear_power_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line from hourly mean wind to hourly power sum, per turbine."""
    _start(spark)
    return md.fit_linear(_split(spark, folder).where(F.col("split") == "train"))


def _linear_test(split: DataFrame) -> DataFrame:
    model = md.fit_linear(split.where(F.col("split") == "train"))
    test = split.where(F.col("split") == "test").select("turbine_id", "window_start", "feature", "label")
    return md.predict_linear(test, model)


def linear_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out hours scored with each turbine's fitted line."""
    _start(spark)
    return _linear_test(_split(spark, folder))


def linear_model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE, R^2 and mean label of each turbine's line."""
    _start(spark)
    return md.regression_metrics(_linear_test(_split(spark, folder)))


def fleet_linear_power_model(spark: SparkSession, folder: str) -> DataFrame:
    """One line over all turbines' training hours with its held-out metrics."""
    _start(spark)
    split = _split(spark, folder)
    model = md.fit_linear(split.where(F.col("split") == "train"), keys=())
    scored = md.predict_linear(split.where(F.col("split") == "test"), model, keys=())
    metrics = md.regression_metrics(scored, keys=())
    return model.crossJoin(metrics).select("slope", "intercept", "n_train", "n_test", "rmse", "r2")


def _forest_test(spark: SparkSession, split: DataFrame, model_path: str) -> DataFrame:
    steps = fr.fit_forest(split.where(F.col("split") == "train"))
    fr.save_model(steps, model_path)
    loaded = fr.load_model(spark, model_path)
    test = split.where(F.col("split") == "test").select("turbine_id", "window_start", "feature", "label")
    return fr.predict_forest(test, loaded)


def forest_power_model(spark: SparkSession, folder: str) -> DataFrame:
    """100-tree forest per turbine, saved, then reloaded to score its test hours."""
    _start(spark)
    path = f"{job_folder(spark, 'models')}/forest"
    return _forest_test(spark, _split(spark, folder), path)


def _compare(spark: SparkSession, split: DataFrame, model_path: str) -> DataFrame:
    lin = md.regression_metrics(_linear_test(split)).withColumn("model", F.lit("linear"))
    fst = md.regression_metrics(_forest_test(spark, split, model_path)).withColumn("model", F.lit("forest"))
    both = lin.unionByName(fst)
    return md.rank_models(both).select("turbine_id", "model", "n_test", "rmse", "r2", "is_best")


def compare_power_models(spark: SparkSession, folder: str) -> DataFrame:
    """Linear and forest models ranked per turbine by held-out R^2."""
    _start(spark)
    return _compare(spark, _split(spark, folder), f"{job_folder(spark, 'models')}/forest")


def training_set_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and approximate quartiles of training feature and label."""
    _start(spark)
    train = md.train_test_split(_gold(spark, folder)).where(F.col("split") == "train")
    return pf.summarize_columns(train, columns=["feature", "label"], label="column")


def save_and_reload_power_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models, store them, and score the test hours with the stored models only."""
    _start(spark)
    root = job_folder(spark, "models")
    split = _split(spark, folder)
    train = split.where(F.col("split") == "train")
    fr.save_model(fr.fit_forest(train), f"{root}/forest")
    fr.save_model(md.fit_linear(train), f"{root}/linear")
    test = split.where(F.col("split") == "test").select("turbine_id", "window_start", "feature", "label")
    forest = fr.predict_forest(test, fr.load_model(spark, f"{root}/forest")).withColumn("model", F.lit("forest"))
    line = md.predict_linear(test, fr.load_model(spark, f"{root}/linear")).withColumn("model", F.lit("linear"))
    return forest.unionByName(line)


def train_models_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings to published layers, both models per turbine, ranked; the best is saved."""
    _start(spark)
    return training.train_from_raw(
        tables.readings(spark, folder), tables.turbines(spark, folder), job_folder(spark, "training")
    ).metrics


def compare_to_theoretical(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine and hour: predicted, actual and theoretical power sums side by side."""
    _start(spark)
    silver = stored(_silver(spark, folder), "silver")
    gold = layers.build_gold(silver)
    model = md.fit_linear(md.train_test_split(gold).where(F.col("split") == "train"))
    return training.compare_to_theoretical(gold, silver, model)


# Forecasts ------------------------------------------------------------------------


def forecast_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, day count and hour count of every landed forecast document."""
    _start(spark)
    return fc.document_summary(tables.forecast_docs(spark, folder))


def forecast_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One row per forecast hour of every valid document."""
    _start(spark)
    return fc.forecast_hours(tables.forecast_docs(spark, folder))


def latest_forecast_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One forecast per site and hour, from the most recent document."""
    _start(spark)
    return fc.latest_forecast_hours(fc.forecast_hours(tables.forecast_docs(spark, folder)))


def forecast_operating_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Latest forecast hours with speed in 3 to 25 m/s."""
    _start(spark)
    return fc.operating_hours(fc.latest_forecast_hours(fc.forecast_hours(tables.forecast_docs(spark, folder))))


def _operating_turbine_hours(spark: SparkSession, folder: str) -> DataFrame:
    hours = fc.operating_hours(fc.latest_forecast_hours(fc.forecast_hours(tables.forecast_docs(spark, folder))))
    return fc.fan_out_to_turbines(hours, tables.turbines(spark, folder))


def _score_linear(spark: SparkSession, folder: str) -> DataFrame:
    model = md.fit_linear(_split(spark, folder).where(F.col("split") == "train"))
    rows = _operating_turbine_hours(spark, folder)
    scored = md.predict_linear(rows, model, x="wind_speed_ms_hourly_avg")
    return scored.select("site_id", "turbine_id", "timestamp", "wind_speed_ms_hourly_avg", "doc_id", "prediction")


def score_forecast_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's predicted hourly power sum for in-range forecast hours, by its line."""
    _start(spark)
    return _score_linear(spark, folder)


def _stored_model(spark: SparkSession, folder: str, path: str, fit: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The model stored at path; it is fitted and stored first if there is none."""
    if latest_version(spark, path) is None:
        fr.save_model(fit(_split(spark, folder).where(F.col("split") == "train")), path)
    return fr.load_model(spark, path)


def score_forecast_forest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each turbine's predicted hourly power sum for in-range forecast hours, by its stored forest."""
    _start(spark)
    model = _stored_model(spark, folder, f"{root or job_folder(spark, 'models')}/forest", fr.fit_forest)
    scored = fr.predict_forest(_operating_turbine_hours(spark, folder), model, x="wind_speed_ms_hourly_avg")
    return scored.select("site_id", "turbine_id", "timestamp", "wind_speed_ms_hourly_avg", "doc_id", "prediction")


def forecast_site_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Expected energy per farm and UTC day from the linear forecast scores."""
    _start(spark)
    return fc.daily_site_energy(_score_linear(spark, folder))


def forecast_wind_error(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast wind against the wind the farm's turbines measured in the same hour."""
    _start(spark)
    latest = fc.latest_forecast_hours(fc.forecast_hours(tables.forecast_docs(spark, folder)))
    return fc.wind_error(latest, _gold(spark, folder), tables.turbines(spark, folder))


def forecast_wind_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins of forecast wind speed per site over all forecast hours."""
    _start(spark)
    hours = fc.forecast_hours(tables.forecast_docs(spark, folder))
    return pf.equal_width_histogram(hours, ["site_id"], "wind_speed_ms_hourly_avg", 20)


# Uploads ----------------------------------------------------------------------------


def _upload_parts(spark: SparkSession, folder: str):
    records = up.upload_records(tables.uploads(spark, folder)).checkpoint()
    return records, up.member_layout(records)


def upload_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload file's header names before and after cleaning, with collision flags."""
    _start(spark)
    records = up.upload_records(tables.uploads(spark, folder))
    return up.header_names(records)


def ingest_upload_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every usable upload's records bound to the reading columns, published as a
    table; unusable files and members go to a quarantine list with the reason."""
    _start(spark)
    records, layout = _upload_parts(spark, folder)
    root = root or job_folder(spark, "uploads")
    publish_table(up.rejected_members(layout, records), root, "windfarm", "upload_quarantine")
    rows = up.upload_rows(records, layout).drop("uploaded_at")
    return publish_table(rows, root, "windfarm", "upload_bronze")


def infer_upload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types of each upload member inferred from its values rather than declared."""
    _start(spark)
    records, layout = _upload_parts(spark, folder)
    return up.infer_column_types(records, layout)


def _upload_current(spark: SparkSession, folder: str) -> DataFrame:
    records, layout = _upload_parts(spark, folder)
    return mg.current_uploads(up.upload_rows(records, layout))


def upload_reading_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Per turbine, time and measure held by both an upload and the stored readings,
    the two values where they differ."""
    _start(spark)
    return mg.upload_differences(_upload_current(spark, folder), _current(spark, folder))


def merge_uploads_into_bronze(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stored readings upserted with accepted uploads, an upload replacing the reading
    of the same turbine and time; merging again changes nothing. Only the days that
    the uploads touch are written anew."""
    _start(spark)
    store = f"{root or job_folder(spark, 'merge')}/reading_store"
    day = utc_day("datetime").alias("day")
    if scan_days(spark, store, STORE_SCHEMA).isEmpty():
        replace_days(_current(spark, folder).select("turbine_id", "datetime", *MEASURES, F.lit("readings").alias("source"), day), store)
    uploads = stored(_upload_current(spark, folder), "current-uploads")
    days = [row.day for row in uploads.select(day).distinct().collect()]
    if days:
        touched = scan_days(spark, store, STORE_SCHEMA, days).drop("day")
        replace_days(mg.merge_uploads(touched, uploads).withColumn("day", day), store)
    return scan_days(spark, store, STORE_SCHEMA).drop("day")


# Streams and incremental landing ------------------------------------------------------


def stream_bronze_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Readings ingested as a stream: valid rows appended to bronze, the rest to
    quarantine, exactly once across restarts; returns the bronze table."""
    _start(spark)
    root = root or job_folder(spark, "stream-bronze")
    queries = sr.stream_bronze(
        tables.stream_table(spark, folder, "scada_readings"), tables.turbines(spark, folder),
        f"{root}/bronze", f"{root}/quarantine", f"{root}/checkpoint",
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/bronze")


def stream_hourly_energy(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly power sums per turbine from readings as they arrive, up to 48 hours after
    an hour's end; hours still open are returned with the readings so far."""
    _start(spark)
    root = root or job_folder(spark, "stream-hourly")
    q = sr.run_hourly_energy(
        tables.stream_table(spark, folder, "scada_readings"), tables.turbines(spark, folder),
        f"{root}/hours", f"{root}/open-hours",
    )
    q.awaitTermination()
    return sr.hourly_energy(spark, f"{root}/hours", f"{root}/open-hours")


def stream_score_forecasts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Forecast documents scored as they land with each turbine's stored line and
    appended to a table, exactly once across restarts; returns the table."""
    _start(spark)
    root = root or job_folder(spark, "stream-score")
    model = _stored_model(spark, folder, f"{root}/linear", md.fit_linear)
    q = sf.run_scored_forecasts(
        tables.stream_table(spark, folder, "forecast_docs"), tables.turbines(spark, folder),
        model, f"{root}/scored", f"{root}/checkpoint",
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/scored")


def upsert_latest_forecasts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The latest forecast per site and hour, kept by merging each landed batch of
    documents into a stored table; returns the table."""
    _start(spark)
    root = root or job_folder(spark, "stream-latest")
    q = sf.run_latest_upsert(tables.stream_table(spark, folder, "forecast_docs"), f"{root}/latest", f"{root}/checkpoint")
    q.awaitTermination()
    return sf.latest_forecasts(spark, f"{root}/latest").drop("day")


def ingest_forecast_documents(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Forecast documents landed once each as a table of hours; invalid ones quarantined."""
    _start(spark)
    return fp.ingest_documents(tables.forecast_docs(spark, folder), root or job_folder(spark, "forecasts"))


def refresh_layers_by_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Silver and gold brought up to date with each day's loads, writing only the turbine days a
    load changes; returns what each load did to each turbine's layers."""
    _start(spark)
    return refresh.apply_loads(tables.readings(spark, folder), tables.turbines(spark, folder), root or job_folder(spark, "layers-by-load"))


def yearly_measure_quartiles(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Approximate quartiles of each turbine's measures per year, merged from stored daily sketches;
    a further run sketches only the days that newer loads touch."""
    _start(spark)
    store = f"{root or job_folder(spark, 'sketches')}/daily_sketches"
    readings = tables.readings(spark, folder)
    loaded_to = scan_days(spark, store, sk.SKETCH_SCHEMA).agg(F.max("loaded_to").alias("at")).first().at
    if loaded_to is not None:
        day = utc_day(parse_reading_time("date_time"))
        new_days = readings.where(F.col("ingested_at") > F.lit(loaded_to)).select(day.alias("_day")).distinct()
        readings = readings.join(new_days, day == F.col("_day"), "left_semi")
    sketches = stored(sk.daily_sketches(rd.current_readings(readings)), "new-sketches")
    if not sketches.isEmpty():
        replace_days(sketches, store)
    by_year = scan_days(spark, store, sk.SKETCH_SCHEMA).withColumn("year", F.year("day"))
    return sk.sketch_quantiles(by_year, ["turbine_id", "measure", "year"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})


# Sensor and curve checks ----------------------------------------------------------------


def stuck_wind_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-long or longer runs of one repeated wind speed at consecutive slots, per turbine."""
    _start(spark)
    return ts.stuck_runs(_current(spark, folder))


def wind_vane_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """How far each turbine's wind direction sits from that of its farm's other turbines, per month."""
    _start(spark)
    return vanes.vane_offsets(_current(spark, folder), tables.turbines(spark, folder))


def empirical_power_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Measured power curve per turbine: median and quartiles of clamped power per
    0.5 m/s wind bin over readings in the 3 to 25 m/s operating range."""
    _start(spark)
    cur = layers.clean_current(tables.readings(spark, folder), tables.turbines(spark, folder))
    return pf.empirical_power_curve(stored(rd.operating_range(cur).select("turbine_id", WIND, POWER), "operating-readings"))


def curtailment_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours with three or more readings under 70 % of the maker's curve at usable wind,
    per turbine, with the energy lost against the curve."""
    _start(spark)
    cur = layers.clean_current(tables.readings(spark, folder), tables.turbines(spark, folder))
    return ru.curtailment_hours(cur)


# Reports on energy and model quality ------------------------------------------------------


def build_gold_from_exports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly gold from plain export files that name no turbine, each file as one series;
    bronze, silver and gold are published."""
    _start(spark)
    root = root or job_folder(spark, "exports")
    records, layout = _upload_parts(spark, folder)
    keys = ["upload_id", "series"]
    # A plain file has no member name; series are never null, so they can be joined on.
    series = F.coalesce(F.concat(F.lit("/"), "member"), F.lit("")).alias("series")
    rows = up.upload_rows(records, layout).select("upload_id", series, F.col("row_no").alias("line_no"), "datetime", *MEASURES)
    bronze = publish_table(rows, root, "windfarm", "export_bronze")
    silver = publish_table(layers.build_silver(bronze, None, keys, time_column="datetime"), root, "windfarm", "export_silver")
    gold = publish_table(layers.build_gold(silver, keys), root, "windfarm", "export_gold")
    member = F.when(F.col("series") != "", F.expr("substring(series, 2)"))
    return gold.select("upload_id", member.alias("member"), *[c for c in gold.columns if c not in keys])


def forecast_power_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far forecast farm production missed actual production, by days ahead."""
    _start(spark)
    turbines, gold = tables.turbines(spark, folder), stored(_gold(spark, folder), "gold")
    model = md.fit_linear(md.train_test_split(gold).where(F.col("split") == "train"))
    hours = fc.forecast_hours(tables.forecast_docs(spark, folder), extra=("unit_group",))
    return fc.forecast_accuracy(hours, gold, turbines, model)


def farm_load_forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly load each farm can provide by its newest forecast, with the range past errors make likely."""
    _start(spark)
    turbines, gold = tables.turbines(spark, folder), stored(_gold(spark, folder), "gold")
    model = md.fit_linear(md.train_test_split(gold).where(F.col("split") == "train"))
    hours = fc.forecast_hours(tables.forecast_docs(spark, folder), extra=("unit_group",))
    return dp.load_forecast_ranges(stored(hours, "forecast-hours"), gold, turbines, model)


def day_ahead_imbalances(spark: SparkSession, folder: str) -> DataFrame:
    """Energy each farm scheduled from the last forecast before a local day against what it produced."""
    _start(spark)
    turbines, gold = tables.turbines(spark, folder), stored(_gold(spark, folder), "gold")
    model = md.fit_linear(md.train_test_split(gold).where(F.col("split") == "train"))
    hours = fc.forecast_hours(tables.forecast_docs(spark, folder), extra=("unit_group",))
    return dp.settled_days(hours, gold, turbines, tables.sites(spark, folder), model)


def monthly_energy_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's monthly energy five days after the month and now, with late and corrected readings."""
    _start(spark)
    return en.monthly_restatements(tables.readings(spark, folder), tables.turbines(spark, folder))


def outage_energy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Energy missing from every outage, estimated from the farm's other turbines."""
    _start(spark)
    current = stored(_current(spark, folder).select("turbine_id", "datetime", POWER), "current-readings")
    return en.outage_losses(ts.gap_runs(current), current, tables.turbines(spark, folder))


def walk_forward_power_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each turbine's line when fitted to all earlier months and applied to the next."""
    _start(spark)
    return md.walk_forward_errors(_split(spark, folder))


FEATURES = ["wind", "theoretical", "month", "hour"]


def _feature_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's split gold hours with wind, theoretical power, month and hour of day."""
    gold = layers.build_gold(_silver(spark, folder), sums={"theoretical": "theoretical_power_curve_kwh"})
    return stored(
        md.train_test_split(gold, extra=["theoretical"])
        .where(~is_missing("theoretical"))
        .select("turbine_id", "window_start", "split", "label", F.col("feature").alias("wind"), "theoretical",
                F.month("window_start").cast("double").alias("month"), F.hour("window_start").cast("double").alias("hour")),
        "model-hours",
    )


def multi_feature_power_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each turbine's hourly power fitted on wind, theoretical power, month and hour of day, with held-out errors."""
    _start(spark)
    hours = _feature_hours(spark, folder)
    model = stored(md.fit_linear_features(hours.where("split = 'train'"), FEATURES, "label"), "model")
    test = hours.where("split = 'test'")
    metrics = md.regression_metrics(md.predict_linear_features(test, model, FEATURES)).select("turbine_id", "rmse", "r2")
    sizes = test.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("n_test"))
    return model.join(sizes, "turbine_id", "left").join(metrics, "turbine_id", "left").select(
        "turbine_id", "intercept", *[F.col("coefficients")[i].alias(f"{name}_coef") for i, name in enumerate(FEATURES)],
        "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), "rmse", "r2",
    )


def multi_feature_forest_model(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Held-out hours scored by each turbine's forest on wind, theoretical power, month and hour
    of day, beside the linear model on the same features; the forests are stored and reloaded to
    score, and both models' errors per turbine are published as power_model_errors."""
    _start(spark)
    root = root or job_folder(spark, "feature-forest")
    hours = _feature_hours(spark, folder)
    train, test = hours.where("split = 'train'"), hours.where("split = 'test'").drop("split")
    fr.save_model(ff.fit_feature_forest(train, FEATURES), f"{root}/forests")
    lines = md.fit_linear_features(train, FEATURES, "label")
    scored = stored(
        ff.predict_feature_forest(test, fr.load_model(spark, f"{root}/forests"), FEATURES)
        .join(md.predict_linear_features(test, lines, FEATURES).select("turbine_id", "window_start", F.col("prediction").alias("linear_prediction")),
              ["turbine_id", "window_start"], "left"),
        "scored-hours",
    )
    errors = [
        md.regression_metrics(scored.where(F.col(name).isNotNull()).select("turbine_id", "label", F.col(name).alias("prediction")))
        .withColumn("model", F.lit(model))
        for name, model in (("prediction", "forest"), ("linear_prediction", "linear"))
    ]
    publish_table(errors[0].unionByName(errors[1]), root, "windfarm", "power_model_errors")
    return scored.select(
        "turbine_id", "window_start", "label", "wind", "theoretical", F.col("month").cast("int").alias("month"),
        F.col("hour").cast("int").alias("hour"), "prediction", "linear_prediction",
    )
