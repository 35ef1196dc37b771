"""Fleet roll-ups of the gold layer and of current readings: farms, months, days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.power import is_missing
from windload.functions.time import utc_day, utc_month
from windload.spec import DEFAULT_SPEC, POWER, WIND, TurbineSpec


def site_hourly_energy(gold: DataFrame, turbines: DataFrame, sites: DataFrame) -> DataFrame:
    """Farm-level hourly power sum, energy and mean wind over registered turbines.

    Partial aggregation collapses a large farm's rows per task before the
    shuffle on (farm, hour), so a farm holding most rows does not stall a task.
    """
    reg = turbines.select("turbine_id", "site_id").join(sites.select("site_id", "site_code"), "site_id")
    return (
        gold.join(reg, "turbine_id")
        .groupBy("site_code", "window_start")
        .agg(
            F.sum("lv_activepower_kw_hourly_sum").alias("power_sum"),
            F.sum("energy_kwh").alias("energy_kwh"),
            F.avg("wind_speed_ms_hourly_avg").alias("mean_wind"),
            F.count(F.lit(1)).alias("n_turbines"),
        )
    )


def monthly_capacity_factor(gold: DataFrame, turbines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Energy over rated power times covered hours, per turbine and UTC month."""
    rated = turbines.select("turbine_id", F.col("rated_kw").alias("_rated"))
    per_month = gold.groupBy("turbine_id", utc_month("window_start").alias("month")).agg(
        F.sum("energy_kwh").alias("energy_kwh"),
        (F.sum("n_readings") * (spec.step_s / spec.hour_s)).alias("covered_hours"),
    )
    return (
        per_month.join(rated, "turbine_id", "left")
        .withColumn("rated_kw", F.coalesce("_rated", F.lit(spec.rated_kw)))
        .withColumn("capacity_factor", F.try_divide(F.col("energy_kwh"), F.col("rated_kw") * F.col("covered_hours")))
        .select("turbine_id", "month", "energy_kwh", "covered_hours", "rated_kw", "capacity_factor")
    )


def approx_power_quantiles(current: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of power per farm and UTC month."""
    q = F.percentile_approx(POWER, [0.1, 0.5, 0.9], accuracy)
    return (
        current.where(F.col(POWER).isNotNull())
        .groupBy("site_code", utc_month("datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("site_code", "month", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_reporting_turbines(parsed: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Estimated distinct reporting turbines (HyperLogLog++) and exact rows per farm and UTC day."""
    return parsed.groupBy("site_code", utc_day("datetime").alias("day")).agg(
        F.approx_count_distinct("turbine_id", rsd).alias("n_turbines"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def curtailment_hours(
    current: DataFrame,
    share: float = 0.7,
    min_theoretical_kw: float = 100.0,
    min_slots: int = 3,
    spec: TurbineSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Hours where a turbine produced well below its curve while the wind was usable.

    current holds clamped current readings. A reading is curtailed when it lies
    on the 10-minute grid, its wind is within [cut_in, cut_out], the curve gives
    at least min_theoretical_kw and power is below share times the curve. Hours
    with at least min_slots curtailed readings are returned with the power and
    energy lost against the curve.
    """
    e = F.unix_timestamp("datetime")
    usable = (
        (F.pmod(e, F.lit(spec.step_s)) == 0)
        & F.col(WIND).between(F.lit(spec.cut_in_ms), F.lit(spec.cut_out_ms))
        & ~is_missing("theoretical_power_curve_kwh")
        & (F.col("theoretical_power_curve_kwh") >= min_theoretical_kw)
        & ~is_missing(POWER)
    )
    curtailed = usable & (F.col(POWER) < share * F.col("theoretical_power_curve_kwh"))
    lost = F.when(curtailed, F.col("theoretical_power_curve_kwh") - F.col(POWER))
    hourly = current.groupBy("turbine_id", (e - F.pmod(e, F.lit(spec.hour_s))).alias("_h")).agg(
        F.count_if(usable).alias("n_usable"),
        F.count_if(curtailed).alias("n_curtailed"),
        F.sum(lost).alias("lost_kw_sum"),
    )
    return hourly.where(F.col("n_curtailed") >= min_slots).select(
        "turbine_id", F.timestamp_seconds("_h").alias("window_start"), "n_usable", "n_curtailed",
        "lost_kw_sum", (F.col("lost_kw_sum") * (spec.step_s / spec.hour_s)).alias("lost_energy_kwh"),
    )
