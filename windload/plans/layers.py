"""The stored layers: bronze (raw, renamed), silver (clean, gap-free) and gold (hourly).

Each builder is a DataFrame -> DataFrame chain; refresh_layers publishes them
in order, each stage reading the table the previous one published.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.power import clamp_power as clamp_expr
from windload.functions.time import epoch_seconds, floor_epoch, from_epoch
from windload.operators.readings import current_readings, operating_range, with_turbine_limits
from windload.operators.timeseries import (
    column_medians,
    fill_linear,
    grid_rows,
    impute_median,
    placed_in_grid,
    time_bounds,
)
from windload.session import broadcast_if_small, join_on, stored
from windload.sources.catalog import publish_table
from windload.spec import DEFAULT_SPEC, MEASURES, POWER, WIND, TurbineSpec

SILVER_COLUMNS = ["timestamp", "datetime", *MEASURES, "is_gap"]


def build_bronze(readings: DataFrame) -> DataFrame:
    """Raw readings, values untouched, under the cleaned names: date_time becomes datetime."""
    cols = [F.col(c).alias("datetime") if c == "date_time" else F.col(c) for c in readings.columns]
    return readings.select(*cols)


def clean_current(
    readings: DataFrame, turbines: DataFrame | None, spec: TurbineSpec = DEFAULT_SPEC, keys: Sequence[str] = ("turbine_id",)
) -> DataFrame:
    """Current readings (latest load per series and time) with power clamped to [0, rating].

    Without a turbine register the spec's rating holds for all.
    """
    cur = current_readings(readings, keys=keys)
    if turbines is None:
        return cur.withColumn(POWER, clamp_expr(POWER, F.lit(spec.rated_kw)))
    return with_turbine_limits(cur, turbines, spec).withColumn(POWER, clamp_expr(POWER, "rated_kw_used"))


def build_silver(
    readings: DataFrame,
    turbines: DataFrame | None,
    keys: Sequence[str] = ("turbine_id",),
    fill: str = "median",
    include_end: bool = False,
    spec: TurbineSpec = DEFAULT_SPEC,
    time_column: str = "date_time",
    materialize: bool = True,
) -> DataFrame:
    """Clean readings on a gap-free grid with filled measures.

    Latest reading per turbine and time, power clamped to [0, rating] (NaN to
    null), a step_s grid from the first reading to below the last (to it with
    include_end), empty slots marked is_gap, then every missing measure filled:
    "median" with the turbine's lower median of the column, "linear" on the
    line between neighbours first and the median for the ends.

    The current readings feed the bounds, the grid join and the medians; with
    materialize they are written once to the shared folder, so the raw table is
    scanned and de-duplicated once and a lost executor does not send the job
    back to the raw scan.

    A plain export of one turbine has no key and no load columns: pass keys=()
    and no register.
    """
    keys = list(keys)
    if time_column != "date_time":
        readings = readings.withColumnRenamed(time_column, "date_time")
    cur = clean_current(readings, turbines, spec, keys).select(*keys, "datetime", *MEASURES)
    if materialize:
        cur = stored(cur, "current-readings")
    return silver_of_current(cur, keys, fill, include_end, spec)


def silver_of_current(
    cur: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    fill: str = "median",
    include_end: bool = False,
    spec: TurbineSpec = DEFAULT_SPEC,
) -> DataFrame:
    """What build_silver gives, from clean current readings. They are read more than once, so pass a stored table."""
    keys = list(keys)
    bounds = stored(time_bounds(cur.withColumn("epoch", epoch_seconds("datetime")), keys), "series-bounds")
    dense = grid_rows(cur, bounds, keys, MEASURES, spec.step_s, include_end)
    if fill == "linear":
        dense = stored(fill_linear(dense, keys), "filled-slots")
        return impute_median(dense, keys).select(*keys, *SILVER_COLUMNS)
    if fill != "median":
        raise ValueError(f"unknown fill {fill!r}")
    # The readings that find a slot, found from the per-turbine bounds alone, so
    # the medians need no pass over the empty slots.
    placed = placed_in_grid(cur.withColumn("epoch", epoch_seconds("datetime")), bounds, keys, spec.step_s, include_end)
    return impute_median(dense, keys, values=placed.select(*keys, *MEASURES)).select(*keys, *SILVER_COLUMNS)


def build_gold(
    silver: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    operating_only: bool = False,
    spec: TurbineSpec = DEFAULT_SPEC,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per turbine and UTC clock hour: summed power, mean wind, slot count and energy.

    energy_kwh is the power sum times step_s/3600. Every hour is kept unless
    operating_only, which keeps hours whose mean wind lies in [cut_in, cut_out].
    sums adds hourly sums of further columns: output name to silver column.
    """
    sums = dict(sums or {})
    keys = list(keys)
    hour = floor_epoch("timestamp", spec.hour_s)
    gold = (
        silver.groupBy(*keys, hour.alias("_h"))
        .agg(
            F.sum(POWER).alias("lv_activepower_kw_hourly_sum"),
            F.avg(WIND).alias("wind_speed_ms_hourly_avg"),
            F.count(F.lit(1)).alias("n_readings"),
            *[F.sum(column).alias(name) for name, column in sums.items()],
        )
        .select(
            *keys,
            from_epoch("_h").alias("window_start"),
            from_epoch(F.col("_h") + spec.hour_s).alias("window_end"),
            "lv_activepower_kw_hourly_sum",
            "wind_speed_ms_hourly_avg",
            "n_readings",
            (F.col("lv_activepower_kw_hourly_sum") * (spec.step_s / spec.hour_s)).alias("energy_kwh"),
            *sums,
        )
    )
    if operating_only:
        gold = operating_range(gold, "wind_speed_ms_hourly_avg", spec.cut_in_ms, spec.cut_out_ms)
    return gold


@dataclass
class LayerRun:
    """Tables published by one refresh and their row counts."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame
    counts: dict[str, int]


def refresh_layers(
    readings: DataFrame,
    turbines: DataFrame,
    root: str,
    database: str = "windfarm",
    keys: Sequence[str] = ("turbine_id",),
    operating_only: bool = False,
    spec: TurbineSpec = DEFAULT_SPEC,
) -> LayerRun:
    """Publish bronze, then silver from the stored bronze, then gold from the stored silver.

    Each publish replaces its table, so a run stopped anywhere and started
    again, or a second run over unchanged input, leaves every layer as one
    clean run would. Row counts are read from the stored tables and published
    as the layer_counts table, one row per layer.
    """
    bronze = publish_table(build_bronze(readings), root, database, "bronze")
    silver_in = bronze.withColumnRenamed("datetime", "date_time")
    silver = publish_table(build_silver(silver_in, turbines, keys, spec=spec), root, database, "silver")
    gold = publish_table(build_gold(silver, keys, operating_only, spec), root, database, "gold")
    counts = {name: t.count() for name, t in (("bronze", bronze), ("silver", silver), ("gold", gold))}
    spark = readings.sparkSession
    report = spark.createDataFrame(list(counts.items()), "layer string, n_rows long")
    publish_table(report, root, database, "layer_counts")
    return LayerRun(bronze, silver, gold, counts)


def hour_slots(bounds: DataFrame, keys: Sequence[str], step_s: int = 600, hour_s: int = 3600) -> DataFrame:
    """Each clock hour spanned by a series' grid with the number of grid slots in it.

    Slots are first_epoch + step_s*k below last_epoch; every hour from the one
    holding the first slot to the one holding the last has at least one. Hours
    are made in day-sized chunks, spread over tasks, then exploded.
    """
    keys = list(keys)
    n = F.ceil((F.col("last_epoch") - F.col("first_epoch")) / step_s)
    b = bounds.select(*keys, "first_epoch", "last_epoch", n.cast("long").alias("_n")).where(F.col("_n") > 0)
    last_slot = F.col("first_epoch") + (F.col("_n") - 1) * step_s
    b = b.withColumn("_h0", floor_epoch("first_epoch", hour_s)).withColumn("_h1", floor_epoch(last_slot, hour_s))
    per_day = 86400 // hour_s
    chunks = b.select(
        *keys, "first_epoch", "_n", "_h0", "_h1",
        F.explode(F.sequence(F.col("_h0"), F.col("_h1"), F.lit(hour_s * per_day).cast("long"))).alias("_c"),
    ).repartition(*keys, "_c")
    hours = chunks.select(
        *keys, "first_epoch", "_n",
        F.explode(F.sequence(F.col("_c"), F.least(F.col("_c") + (per_day - 1) * hour_s, F.col("_h1")),
                             F.lit(hour_s).cast("long"))).alias("hour"),
    )
    # Slot indexes k with hour <= first + step*k < hour + hour_s, within [0, n).
    lo = F.greatest(F.ceil((F.col("hour") - F.col("first_epoch")) / step_s), F.lit(0))
    hi = F.least(F.ceil((F.col("hour") + hour_s - F.col("first_epoch")) / step_s), F.col("_n"))
    return hours.select(*keys, "hour", (hi - lo).cast("long").alias("n_slots"))


def gold_from_readings(
    readings: DataFrame,
    turbines: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    operating_only: bool = False,
    spec: TurbineSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The gold layer computed without building the 10-minute grid.

    Equal to build_gold(build_silver(readings, turbines)): every filled slot of
    a turbine carries the same median, so an hour's sum is the sum of its
    placed known values plus its missing slots times the median, and its slot
    count follows from the series bounds. Work is one row per reading and one
    per hour instead of one per slot, with no slot-level join.
    """
    keys = list(keys)
    cur = stored(clean_current(readings, turbines, spec, keys).select(*keys, "datetime", *MEASURES), "current-readings")
    cur = cur.withColumn("epoch", epoch_seconds("datetime"))
    bounds = stored(time_bounds(cur, keys), "series-bounds")
    placed = placed_in_grid(cur, bounds, keys, spec.step_s)
    med = column_medians(placed.select(*keys, *MEASURES), keys, [POWER, WIND]).select(
        *keys, F.col(POWER).alias("_mp"), F.col(WIND).alias("_mw")
    )
    known_p = F.when(~F.isnan(POWER), F.col(POWER))
    known_w = F.when(~F.isnan(WIND), F.col(WIND))
    per_hour = placed.groupBy(*keys, floor_epoch(epoch_seconds("datetime"), spec.hour_s).alias("hour")).agg(
        F.sum(known_p).alias("_sp"), F.count(known_p).alias("_np"),
        F.sum(known_w).alias("_sw"), F.count(known_w).alias("_nw"),
    )
    hours = hour_slots(bounds, keys, spec.step_s, spec.hour_s)
    j = join_on(hours.join(per_hour, [*keys, "hour"], "left"), broadcast_if_small(stored(med, "medians")), keys, "left")
    np_, nw = F.coalesce("_np", F.lit(0)), F.coalesce("_nw", F.lit(0))
    power_sum = F.when(F.col("_mp").isNull(), F.col("_sp")).otherwise(
        F.coalesce("_sp", F.lit(0.0)) + (F.col("n_slots") - np_) * F.col("_mp")
    )
    wind_sum = F.when(F.col("_mw").isNull(), F.col("_sw")).otherwise(
        F.coalesce("_sw", F.lit(0.0)) + (F.col("n_slots") - nw) * F.col("_mw")
    )
    wind_n = F.when(F.col("_mw").isNull(), nw).otherwise(F.col("n_slots"))
    gold = j.select(
        *keys,
        from_epoch("hour").alias("window_start"),
        from_epoch(F.col("hour") + spec.hour_s).alias("window_end"),
        power_sum.alias("lv_activepower_kw_hourly_sum"),
        F.try_divide(wind_sum, wind_n).alias("wind_speed_ms_hourly_avg"),
        F.col("n_slots").alias("n_readings"),
    ).withColumn("energy_kwh", F.col("lv_activepower_kw_hourly_sum") * (spec.step_s / spec.hour_s))
    if operating_only:
        gold = operating_range(gold, "wind_speed_ms_hourly_avg", spec.cut_in_ms, spec.cut_out_ms)
    return gold
