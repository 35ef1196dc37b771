"""Quantiles of long periods from stored daily sketches.

A KLL sketch keeps a few kilobytes of a day's values, however many there are, and
sketches merge. So quartiles of a year, a season or a farm need the sketches
only, and a late file renews those of the days it touches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.power import nan_to_null
from windload.functions.time import utc_day
from windload.spec import MEASURES

# Ranks are off by under half a percent of the values with this size, nearly always.
SKETCH_SIZE = 800
SKETCH_SCHEMA = "turbine_id long, measure string, n long, min double, max double, sketch binary, loaded_to timestamp"


def daily_sketches(current: DataFrame, measures: Sequence[str] = MEASURES, size: int = SKETCH_SIZE) -> DataFrame:
    """Count, extremes and sketch of each measure's known values per turbine and UTC day.

    current holds one reading per turbine and time. A day without a known value of a
    measure has a row with n = 0 and no sketch; loaded_to is the newest load in the day.
    """
    values = current.select(
        "turbine_id", utc_day("datetime").alias("day"), "ingested_at",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), nan_to_null(m).alias("value")) for m in measures])).alias("_m"),
    ).select("turbine_id", "day", "ingested_at", "_m.*")
    sketched = values.groupBy("turbine_id", "measure", "day").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", size).alias("sketch"), F.max("ingested_at").alias("loaded_to"),
    )
    return sketched.withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))


def sketch_quantiles(sketches: DataFrame, keys: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """Exact count and extremes, and approximate quantiles, of all values behind the sketches of each key."""
    merged = sketches.where("n > 0").groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double("sketch").alias("_all")
    )
    return merged.select(*keys, "n", "min", *[F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(name) for name, p in probs.items()], "max")
