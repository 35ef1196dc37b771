"""Silver and gold kept up to date load by load, writing only what a load changes.

A late file changes a few slots of one day, but also the turbine's medians, and
with them every filled gap of its history. So the stored parts hold missing
measures as nulls and hourly sums of known values, per turbine and day, and the
medians lie beside them, one row per turbine and load. A load writes the days it
touches and that one row; silver_table and gold_table put the medians in.

Tables below the root folder, all append-only and split by `run`:
  readings   new or changed readings, clamped
  days       turbine days written by the run; the latest run's rows of a day count
  silver     the slots of these days
  gold       the hours of these days
  load_log   what each load did to each turbine; written last, it commits the run
Rows of a run that stopped before its log was written are never read.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windload.functions.power import nan_to_null
from windload.functions.time import epoch_seconds, floor_epoch, from_epoch, utc_day
from windload.operators.loads import EFFECT_SCHEMA, MEDIANS, load_effects
from windload.plans.layers import SILVER_COLUMNS, clean_current
from windload.session import stored
from windload.spec import DEFAULT_SPEC, MEASURES, POWER, WIND, TurbineSpec

DAY_S = 86400
LOG_COLUMNS = ["load_day", "turbine_id", "n_rows", "n_changed_slots", "n_slots", "n_gaps", "energy_kwh"]
_VALUES = ", ".join(f"{m} double" for m in MEASURES)
SCHEMAS = {
    "readings": f"turbine_id long, epoch long, {_VALUES}",
    "days": "turbine_id long, day date",
    "silver": f"turbine_id long, day date, timestamp long, {_VALUES}, is_gap boolean",
    "gold": "turbine_id long, day date, hour long, power_sum double, n_power long, wind_sum double, n_wind long, n_slots long",
    "load_log": EFFECT_SCHEMA,
}


def _append(df: DataFrame, root: str, name: str, run: int) -> None:
    df.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/{name}")


def _scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table's rows, those of uncommitted runs left out; empty before the first run."""
    schema = f"{SCHEMAS[name]}, run long"
    try:
        table = spark.read.schema(schema).parquet(f"{root}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if name == "load_log":
        return table
    return table.join(_scan(spark, root, "load_log").select("run").distinct(), "run", "left_semi")


def _latest(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row of each key with the largest `order`, by partial aggregation."""
    rest = [c for c in df.columns if c not in (*keys, order)]
    return df.groupBy(*keys).agg(F.max_by(F.struct(order, *rest), order).alias("_row")).select(*keys, "_row.*")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """What each load did to each turbine's layers."""
    return _scan(spark, root, "load_log").select(*LOG_COLUMNS)


def _current_days(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest rows of each turbine day with the turbine's latest medians."""
    newest = _scan(spark, root, "days").groupBy("turbine_id", "day").agg(F.max("run").alias("run"))
    medians = _latest(_scan(spark, root, "load_log").select("turbine_id", "load_day", *MEDIANS), ["turbine_id"], "load_day")
    return _scan(spark, root, name).join(newest, ["turbine_id", "day", "run"], "left_semi").join(medians, "turbine_id")


def silver_table(spark: SparkSession, root: str) -> DataFrame:
    """The silver layer after the last applied load: the rows of layers.build_silver."""
    slots = _current_days(spark, root, "silver").withColumn("datetime", from_epoch("timestamp"))
    for measure, median in zip(MEASURES, MEDIANS):
        slots = slots.withColumn(measure, F.coalesce(measure, median))
    return slots.select("turbine_id", *SILVER_COLUMNS)


def gold_table(spark: SparkSession, root: str, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """The gold layer after the last applied load: the rows of layers.build_gold."""
    def total(known: str, n_known: str, measure: str):
        missing = F.col("n_slots") - F.col(n_known)
        return F.when(missing == 0, F.col(known)).otherwise(F.coalesce(known, F.lit(0.0)) + missing * F.col(f"median_{measure}"))

    power = total("power_sum", "n_power", POWER)
    return _current_days(spark, root, "gold").select(
        "turbine_id",
        from_epoch("hour").alias("window_start"),
        from_epoch(F.col("hour") + spec.hour_s).alias("window_end"),
        power.alias("lv_activepower_kw_hourly_sum"),
        (total("wind_sum", "n_wind", WIND) / F.col("n_slots")).alias("wind_speed_ms_hourly_avg"),
        F.col("n_slots").alias("n_readings"),
        (power * (spec.step_s / spec.hour_s)).alias("energy_kwh"),
    )


def _touched_days(changed: DataFrame, before: DataFrame, after: DataFrame, step_s: int) -> DataFrame:
    """Turbine days with a new or changed reading, or whose grid slots changed.

    The grid grows at either end when earlier or later readings arrive; if the
    first reading moves by other than whole steps, all its slots move.
    """
    old = before.select("turbine_id", F.col("first_epoch").alias("_first"), F.col("last_epoch").alias("_last"))
    bounds = after.where(F.col("first_epoch").isNotNull()).join(old, "turbine_id", "left")
    whole = F.col("_first").isNull() | (F.pmod(F.col("_first") - F.col("first_epoch"), F.lit(step_s)) != 0)
    spans = F.when(whole, F.array(F.struct(F.col("first_epoch").alias("a"), F.col("last_epoch").alias("b")))).otherwise(
        F.filter(
            F.array(F.struct(F.col("first_epoch").alias("a"), F.col("_first").alias("b")),
                    F.struct(F.col("_last").alias("a"), F.col("last_epoch").alias("b"))),
            lambda span: span["a"] < span["b"],
        )
    )
    day = lambda epoch: F.floor(F.col(epoch) / DAY_S)
    grown = bounds.select("turbine_id", F.explode(spans).alias("_s")).select(
        "turbine_id", F.explode(F.sequence(day("_s.a"), day("_s.b"))).alias("_d")
    )
    return grown.union(changed.select("turbine_id", day("epoch"))).distinct().select(
        "turbine_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day")
    )


def _slots(days: DataFrame, bounds: DataFrame, readings: DataFrame, step_s: int) -> DataFrame:
    """The grid slots of the given turbine days with their readings, missing measures null."""
    start = F.unix_date("day").cast("long") * DAY_S
    first, last = F.col("first_epoch"), F.col("last_epoch")
    low = F.greatest(first, first + F.ceil((start - first) / step_s) * step_s)
    high = F.least(start + DAY_S, last) - 1
    grid = days.join(bounds.select("turbine_id", "first_epoch", "last_epoch"), "turbine_id").withColumn("_low", low).withColumn("_high", high)
    grid = grid.where("_low <= _high").select("turbine_id", "day", F.explode(F.sequence("_low", "_high", F.lit(step_s).cast("long"))).alias("timestamp"))
    placed = readings.select("turbine_id", F.col("epoch").alias("timestamp"), *MEASURES, F.lit(False).alias("is_gap"))
    return grid.join(placed, ["turbine_id", "timestamp"], "left").select(
        "turbine_id", "day", "timestamp", *MEASURES, F.coalesce("is_gap", F.lit(True)).alias("is_gap")
    )


def apply_loads(
    readings: DataFrame, turbines: DataFrame, root: str, until: dt.date | None = None, spec: TurbineSpec = DEFAULT_SPEC
) -> DataFrame:
    """Apply all loads not yet applied, up to the day `until`, and return the load log.

    A load is what was ingested on one UTC day; apply a day once it is over. Days up
    to the last applied one are skipped, so applying a load again changes nothing, and
    a run that stopped is simply started again. Several waiting loads are applied
    together, each with its own log rows. Ratings are those of the register at the
    time of a load; after a change of ratings, start anew in another folder.
    """
    spark = readings.sparkSession
    log = _scan(spark, root, "load_log")
    applied = log.agg(F.max("load_day").alias("day")).first().day
    waiting = readings.withColumn("load_day", utc_day("ingested_at"))
    if applied is not None:
        waiting = waiting.where(F.col("load_day") > F.lit(applied))
    if until is not None:
        waiting = waiting.where(F.col("load_day") <= F.lit(until))
    keys = ["load_day", "turbine_id"]
    winners = clean_current(waiting, turbines, spec, keys).select(
        *keys, epoch_seconds("datetime").alias("epoch"), *[nan_to_null(m).alias(m) for m in MEASURES], F.lit(0).cast("long").alias("n_rows")
    )
    counts = waiting.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).select(
        *keys, F.lit(None).cast("long").alias("epoch"), *[F.lit(None).cast("double").alias(m) for m in MEASURES], "n_rows"
    )
    loads = stored(winners.unionByName(counts), "loads")
    if loads.isEmpty():
        return load_log(spark, root)

    known = _latest(_scan(spark, root, "readings"), ["turbine_id", "epoch"], "run").drop("run")
    effects = stored(load_effects(known, loads, spec), "load-effects")
    newest = _latest(loads.where("epoch IS NOT NULL").select(*keys, "epoch", *MEASURES), ["turbine_id", "epoch"], "load_day")
    old = known.select("turbine_id", "epoch", F.struct(*MEASURES).alias("_old"))
    changed = stored(
        newest.join(old, ["turbine_id", "epoch"], "left")
        .where(F.col("_old").isNull() | ~F.col("_old").eqNullSafe(F.struct(*MEASURES)))
        .select("turbine_id", "epoch", *MEASURES),
        "changed-readings",
    )
    before, after = _latest(log.drop("run"), ["turbine_id"], "load_day"), _latest(effects, ["turbine_id"], "load_day")
    days = stored(_touched_days(changed, before, after, spec.step_s), "touched-days")

    run = time.time_ns() // 1000
    _append(changed, root, "readings", run)
    _append(days, root, "days", run)
    now = known.join(changed, ["turbine_id", "epoch"], "left_anti").unionByName(changed)
    slots = stored(_slots(days, after, now, spec.step_s), "changed-slots")
    _append(slots, root, "silver", run)
    hours = slots.groupBy("turbine_id", "day", floor_epoch("timestamp", spec.hour_s).alias("hour")).agg(
        F.sum(POWER).alias("power_sum"), F.count(POWER).alias("n_power"),
        F.sum(WIND).alias("wind_sum"), F.count(WIND).alias("n_wind"), F.count(F.lit(1)).alias("n_slots"),
    )
    _append(hours, root, "gold", run)
    _append(effects, root, "load_log", run)
    return load_log(spark, root)
