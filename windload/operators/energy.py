"""Energy that a report must account for: restated months and unrecorded outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.power import clamp_power, is_missing
from windload.functions.time import epoch_seconds, minute_of_hour, utc_month
from windload.operators.readings import CURRENT_ORDER, with_parsed_time, with_turbine_limits
from windload.spec import DEFAULT_SPEC, POWER, TurbineSpec

DAY_S = 86_400


def monthly_restatements(
    readings: DataFrame, turbines: DataFrame, close_days: int = 5, spec: TurbineSpec = DEFAULT_SPEC
) -> DataFrame:
    """Each turbine's energy per month as known close_days after its end, and as known now.

    Both versions take the latest load per time, of the rows loaded by then. Late
    times came only after the close; corrected ones have another clamped power now.
    One aggregation per turbine and time gives both versions.
    """
    rows = with_turbine_limits(with_parsed_time(readings).where(F.col("datetime").isNotNull()), turbines, spec)
    rows = rows.where(F.pmod(minute_of_hour("datetime"), F.lit(spec.step_s // 60)) == 0)
    month = utc_month("datetime")
    closing = F.timestamp_seconds((F.unix_date(F.add_months(month, 1)) + close_days) * DAY_S)
    version = F.struct(*CURRENT_ORDER, clamp_power(POWER, "rated_kw_used").alias("kw"))
    times = rows.withColumn("month", month).groupBy("turbine_id", "month", "datetime").agg(
        F.max(version).alias("now"), F.max(F.when(F.col("ingested_at") <= closing, version)).alias("then")
    )
    energy = lambda kw: F.coalesce(F.sum(kw), F.lit(0.0)) * (spec.step_s / spec.hour_s)
    late = F.col("then").isNull()
    return times.groupBy("turbine_id", "month").agg(
        energy("then.kw").alias("closed_kwh"), energy("now.kw").alias("current_kwh"),
        F.count(F.lit(1)).alias("n_current"), F.count_if(late).alias("n_late"),
        F.count_if(~late & ~F.col("then.kw").eqNullSafe(F.col("now.kw"))).alias("n_corrected"),
    )


def outage_losses(gaps: DataFrame, current: DataFrame, turbines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Energy missing from each gap, from the share of capacity that the farm's other turbines reached.

    A turbine has no reading in its own gaps, so the mean share of a farm at that
    time is that of its peers. Farms and gaps meet by day: slots are never listed,
    and those without peers cost nothing.
    """
    farm = turbines.select("turbine_id", "site_id")
    power = with_turbine_limits(current.where(~is_missing(POWER)), turbines, spec).join(farm, "turbine_id")
    shares = (
        power.where("rated_kw_used > 0").groupBy("site_id", epoch_seconds("datetime").alias("epoch"))
        .agg(F.avg(clamp_power(POWER, "rated_kw_used") / F.col("rated_kw_used")).alias("share"))
        .withColumn("day", F.floor(F.col("epoch") / DAY_S))
    )
    runs = with_turbine_limits(gaps, turbines, spec).join(farm, "turbine_id")
    first, last = F.floor(F.col("gap_start") / DAY_S), F.floor(F.col("gap_end") / DAY_S)
    days = runs.select("turbine_id", "site_id", "gap_start", "gap_end", F.explode(F.sequence(first, last)).alias("day"))
    in_gap = F.col("epoch").between(F.col("gap_start"), F.col("gap_end")) & (
        F.pmod(F.col("epoch") - F.col("gap_start"), F.lit(spec.step_s)) == 0
    )
    estimated = days.join(shares, ["site_id", "day"]).where(in_gap).groupBy("turbine_id", "gap_start").agg(
        F.count(F.lit(1)).alias("n_estimated"), F.sum("share").alias("shares")
    )
    return runs.join(estimated, ["turbine_id", "gap_start"], "left").select(
        "turbine_id", "gap_start", "gap_end", "n_slots", F.coalesce("n_estimated", F.lit(0)).cast("long").alias("n_estimated"),
        (F.col("rated_kw_used") * (spec.step_s / spec.hour_s) * F.col("shares")).alias("lost_energy_kwh"),
    )
