"""What dispatchers and traders need from forecasts: expected load with its likely range, and settled days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windload.functions.power import clamp_power
from windload.operators.forecast import SPEED_UNITS, UNIT_GROUPS
from windload.operators.readings import operating_range
from windload.session import broadcast_if_small, stored
from windload.spec import DEFAULT_SPEC, TurbineSpec

RANGE = {"low": 0.1, "high": 0.9}
CELLS = 1000
SPEED = "wind_speed_ms_hourly_avg"


def _speed_ms(speed: str | Column) -> Column:
    """A document's speed in m/s by its unit system; null for unknown systems."""
    speed = F.col(speed) if isinstance(speed, str) else speed
    return F.coalesce(*[F.when(F.col("unit_group") == group, speed * SPEED_UNITS[unit]) for group, unit in UNIT_GROUPS.items()])


def farm_lines(turbines: DataFrame, model: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Registered turbines with a fitted line: farm, slope, intercept and rating."""
    return turbines.select("turbine_id", "site_id", F.coalesce("rated_kw", F.lit(spec.rated_kw)).alias("rated_kw")).join(
        model.where(F.col("slope").isNotNull()).select("turbine_id", "slope", "intercept"), "turbine_id"
    )


def document_speeds(hours: DataFrame) -> DataFrame:
    """Each document's hours from its request on with a speed of 3 to 25 m/s and the whole days ahead.

    If a document lists an hour twice, the first listing counts.
    """
    ahead_us = F.col("timestamp") * 1_000_000 - F.unix_micros("requested_at")
    first = hours.where(ahead_us >= 0).groupBy("doc_id", "site_id", "requested_at", "unit_group", "timestamp").agg(
        F.min(F.struct("day_index", "hour_index", SPEED)).alias("_first")
    )
    speeds = operating_range(first.withColumn("speed", _speed_ms(F.col(f"_first.{SPEED}"))), "speed")
    return speeds.select("doc_id", "site_id", "requested_at", "timestamp", "speed", F.floor(ahead_us / F.lit(86_400_000_000)).cast("int").alias("lead_day"))


def past_errors(speeds: DataFrame, gold: DataFrame, lines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Actual less predicted energy of every document hour, as a share of the farm's capacity."""
    farms = gold.join(lines, "turbine_id").groupBy("site_id", F.unix_timestamp("window_start").alias("timestamp")).agg(
        F.sum("slope").alias("_slope"), F.sum("intercept").alias("_intercept"),
        F.sum("lv_activepower_kw_hourly_sum").alias("_actual"), F.sum("rated_kw").alias("_capacity"),
    )
    miss = (F.col("_actual") - F.col("_intercept") - F.col("_slope") * F.col("speed")) * (spec.step_s / spec.hour_s)
    return speeds.join(farms.where("_capacity > 0"), ["site_id", "timestamp"]).select(
        "lead_day", (F.col("timestamp") + spec.hour_s).alias("ended"), (miss / F.col("_capacity")).alias("error")
    )


def error_quantiles(errors: DataFrame, asked: DataFrame) -> DataFrame:
    """Count and exact lower quantiles of the errors known at each asked time, per lead day.

    `asked` holds a few distinct (known_by, lead_day), one per farm and lead day at
    most. Errors are counted in narrow cells by the asked time from which they are
    known, so no error is copied for every time asked; only errors of the cells that
    hold a wanted rank are looked at one by one. Both tables are read more than
    once: pass stored ones.
    """
    times = asked.select("known_by").distinct()
    next_time = times.withColumn("_after", F.lag("known_by").over(Window.orderBy("known_by")))
    since = F.coalesce("_after", F.lit(-(2**62)))
    cell = F.floor(F.col("error") * CELLS)
    placed = stored(
        errors.join(F.broadcast(next_time), (F.col("ended") > since) & (F.col("ended") <= F.col("known_by")))
        .groupBy("lead_day", F.col("known_by").alias("_from"), cell.alias("_cell"), "error").agg(F.count(F.lit(1)).alias("_n")),
        "placed-errors",
    )
    cells = placed.groupBy("lead_day", "_from", "_cell").agg(F.sum("_n").alias("_n"))
    known = cells.join(broadcast_if_small(asked), "lead_day").where("_from <= known_by").groupBy("known_by", "lead_day", "_cell").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy("known_by", "lead_day")
    ranks = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.ceil(F.lit(p) * F.col("n_errors")).alias("rank")) for name, p in RANGE.items()
    ]))
    wanted = (
        known.withColumn("_up_to", F.sum("_n").over(group.orderBy("_cell"))).withColumn("n_errors", F.sum("_n").over(group))
        .select("*", ranks.alias("_r"))
        .where((F.col("_r.rank") <= F.col("_up_to")) & (F.col("_r.rank") > F.col("_up_to") - F.col("_n")))
        .select("known_by", "lead_day", "_cell", "n_errors", "_r.name", (F.col("_r.rank") - F.col("_up_to") + F.col("_n")).alias("_rank"))
    )
    values = placed.join(wanted, ["lead_day", "_cell"]).where("_from <= known_by").groupBy(
        "known_by", "lead_day", "n_errors", "name", "_rank", "error"
    ).agg(F.sum("_n").alias("_n"))
    running = F.sum("_n").over(Window.partitionBy("known_by", "lead_day", "name").orderBy("error"))
    found = values.withColumn("_up_to", running).where("_up_to >= _rank")
    return found.groupBy("known_by", "lead_day", "n_errors").agg(
        *[F.min(F.when(F.col("name") == name, F.col("error"))).alias(name) for name in RANGE]
    )


def load_forecast_ranges(hours: DataFrame, gold: DataFrame, turbines: DataFrame, model: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Each farm's hourly energy by its newest forecast, with the 10 % and 90 % bounds past errors suggest.

    hours are those of forecast_hours with unit_group. Errors of all farms count that
    were known when the newest forecast was requested, by whole days ahead and as a
    share of capacity; without any the bounds are null.
    """
    lines = stored(farm_lines(turbines, model, spec), "farm-lines")
    newest = hours.groupBy("site_id").agg(F.max(F.struct("requested_at", "doc_id")).alias("_d")).select("site_id", "_d.doc_id")
    speeds = stored(document_speeds(hours.where(F.col("timestamp").isNotNull())), "document-speeds")
    farms = lines.groupBy("site_id").agg(F.sum("slope").alias("_slope"), F.sum("intercept").alias("_intercept"), F.sum("rated_kw").alias("capacity_kw"))
    # Errors end on whole seconds, so the request's second decides.
    expected = stored(
        speeds.join(newest, ["site_id", "doc_id"]).join(farms, "site_id").select(
            "site_id", "timestamp", "doc_id", "lead_day", "capacity_kw", F.unix_seconds("requested_at").alias("known_by"),
            ((F.col("_intercept") + F.col("_slope") * F.col("speed")) * (spec.step_s / spec.hour_s)).alias("expected_kwh"),
        ),
        "expected-load",
    )
    bounds = error_quantiles(past_errors(speeds, gold, lines, spec), expected.select("known_by", "lead_day").distinct())
    bound = lambda name: (F.col("expected_kwh") + F.col(name) * F.col("capacity_kw")).alias(f"{name}_kwh")
    return expected.join(bounds, ["known_by", "lead_day"], "left").select(
        "site_id", "timestamp", "doc_id", "lead_day", "expected_kwh", "capacity_kw",
        F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"), bound("low"), bound("high"),
    )


def settled_days(
    hours: DataFrame, gold: DataFrame, turbines: DataFrame, sites: DataFrame, model: DataFrame, spec: TurbineSpec = DEFAULT_SPEC
) -> DataFrame:
    """Energy scheduled the day before against energy produced, per farm and local day.

    An hour is scheduled by the last document requested before its local day began
    that gives it a speed in a known unit. A turbine's schedule is its line at that
    speed within 0 and its rating, and 0 outside 3 to 25 m/s. Shortfall and surplus
    add up hour by hour; both are null on days without a scheduled hour.
    """
    zones = sites.select("site_id", "timezone")
    local_day = F.to_date(F.from_utc_timestamp("window_start", F.col("timezone")))
    produced = stored(
        gold.select("turbine_id", "window_start", "energy_kwh").join(farm_lines(turbines, model, spec), "turbine_id").join(zones, "site_id")
        .withColumn("local_day", local_day).withColumn("timestamp", F.unix_timestamp("window_start")),
        "produced-hours",
    )
    began = F.to_utc_timestamp(F.col("local_day").cast("timestamp"), F.col("timezone"))
    farm_hours = produced.select("site_id", "timestamp", began.alias("_began")).distinct()
    listed = hours.withColumn("speed", _speed_ms(SPEED)).where(F.col("speed").isNotNull())
    listed = listed.groupBy("site_id", "timestamp", "doc_id", "requested_at").agg(F.min(F.struct("day_index", "hour_index", "speed")).alias("_first"))
    speeds = listed.join(farm_hours, ["site_id", "timestamp"]).where("requested_at < _began").groupBy("site_id", "timestamp").agg(
        F.max(F.struct("requested_at", "doc_id", "_first.speed")).alias("_last")
    ).select("site_id", "timestamp", "_last.speed")
    line = (F.col("intercept") + F.col("slope") * F.col("speed")) * (spec.step_s / spec.hour_s)
    turning = F.col("speed").between(spec.cut_in_ms, spec.cut_out_ms)
    scheduled = F.when(turning, clamp_power(line, "rated_kw")).when(F.col("speed").isNotNull(), 0.0)
    per_hour = produced.join(speeds, ["site_id", "timestamp"], "left").groupBy("site_id", "local_day", "timestamp").agg(
        F.sum("energy_kwh").alias("actual"), F.sum(scheduled).alias("scheduled")
    )
    short = F.col("scheduled") - F.col("actual")
    return per_hour.groupBy("site_id", "local_day").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("actual").alias("energy_kwh"), F.count("scheduled").alias("n_scheduled"),
        F.sum("scheduled").alias("scheduled_kwh"),
        F.sum(F.when(short.isNotNull(), F.greatest(short, F.lit(0.0)))).alias("shortfall_kwh"),
        F.sum(F.when(short.isNotNull(), F.greatest(-short, F.lit(0.0)))).alias("surplus_kwh"),
    )
