"""Reconciling uploaded readings with stored readings: audit and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.time import parse_reading_time
from windload.spec import MEASURES


def current_uploads(rows: DataFrame) -> DataFrame:
    """Upload rows with exactly parsed times, one per turbine and time: the latest
    upload wins, then the largest upload_id, then the largest row_no."""
    parsed = rows.withColumn("_dt", parse_reading_time("datetime")).where(F.col("_dt").isNotNull())
    best = F.max(F.struct("uploaded_at", "upload_id", "row_no", *MEASURES)).alias("_w")
    return parsed.groupBy("turbine_id", F.col("_dt").alias("datetime")).agg(best).select(
        "turbine_id", "datetime", *[F.col(f"_w.{c}").alias(c) for c in ["upload_id", "row_no", "uploaded_at", *MEASURES]]
    )


def upload_differences(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per turbine, time and measure present in both where the values differ.

    Null equals null and NaN equals NaN; null differs from a number.
    """
    u = uploads.select("turbine_id", "datetime", "upload_id", *[F.col(m).alias(f"_u_{m}") for m in MEASURES])
    s = stored.select("turbine_id", "datetime", *[F.col(m).alias(f"_s_{m}") for m in MEASURES])
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_u_{m}").alias("upload_value"), F.col(f"_s_{m}").alias("stored_value"))
        for m in MEASURES
    ])
    return (
        u.join(s, ["turbine_id", "datetime"])
        .select("turbine_id", "datetime", "upload_id", F.explode(pairs).alias("_p"))
        .where(~F.col("_p.upload_value").eqNullSafe(F.col("_p.stored_value")))
        .select("turbine_id", "datetime", "_p.measure", "_p.upload_value", "_p.stored_value", "upload_id")
    )


def merge_uploads(store: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert: the store's rows with each (turbine, time) held by an upload replaced by it.

    A full outer join on the key keeps every key of either side exactly once,
    so merging the same uploads again changes nothing.
    """
    u = uploads.select("turbine_id", "datetime", *[F.col(m).alias(f"_u_{m}") for m in MEASURES],
                       F.lit(True).alias("_hit"))
    s = store.select("turbine_id", "datetime", *[F.col(m).alias(f"_s_{m}") for m in MEASURES],
                     F.col("source").alias("_src"))
    j = s.join(u, ["turbine_id", "datetime"], "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.select(
        "turbine_id", "datetime",
        *[F.when(hit, F.col(f"_u_{m}")).otherwise(F.col(f"_s_{m}")).alias(m) for m in MEASURES],
        F.when(hit, F.lit("upload")).otherwise(F.col("_src")).alias("source"),
    )
