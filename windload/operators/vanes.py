"""Wind vanes that have slipped, found by comparing the turbines of a farm with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windload.functions.time import utc_month

DIRECTION = "wind_direction"


def vane_offsets(current: DataFrame, turbines: DataFrame) -> DataFrame:
    """How far each turbine's wind direction sits from its neighbours' per month: the circular
    mean over all pairs of readings of one farm and time, and how well the pairs agree (0 to 1).

    Sums of sines and cosines per farm and time stand for all its pairs, so no pair is
    built. Turbines missing from the register and readings without a finite direction
    are left out, as are months without a pair.
    """
    finite = F.col(DIRECTION).isNotNull() & ~F.isnan(DIRECTION) & (F.abs(DIRECTION) < float("inf"))
    angle = F.radians(DIRECTION)
    rows = current.where(finite).join(turbines.select("turbine_id", "site_id"), "turbine_id").select(
        "turbine_id", "site_id", "datetime", F.sin(angle).alias("s"), F.cos(angle).alias("c")
    )
    farm = Window.partitionBy("site_id", "datetime")
    pairs = rows.select(
        "turbine_id", utc_month("datetime").alias("month"), "s", "c",
        F.sum("s").over(farm).alias("all_s"), F.sum("c").over(farm).alias("all_c"), (F.count("*").over(farm) - 1).alias("n"),
    ).where("n > 0")
    months = pairs.groupBy("turbine_id", "month").agg(
        F.sum("n").alias("n_pairs"),
        (F.sum(F.expr("s * all_c - c * all_s")) / F.sum("n")).alias("sine"),
        (F.sum(F.expr("c * all_c + s * all_s - 1")) / F.sum("n")).alias("cosine"),
    )
    agreement = F.round(F.sqrt(F.expr("sine * sine + cosine * cosine")), 6)
    offset = F.round(F.degrees(F.atan2("sine", "cosine")), 6)
    return months.select(
        "turbine_id", "month", "n_pairs",
        F.when(agreement > 0, F.when(offset == -180, 180.0).otherwise(offset)).alias("offset_deg"), agreement.alias("agreement"),
    )
