"""Weather-forecast documents: validation, flattening, revisions and scoring.

A document is JSON text with a days array, each day holding an hours array
whose elements carry datetimeEpoch and windspeed. Bodies are parsed once into
Spark's VARIANT type on the executors; invalid text becomes null instead of
failing the job, and only the fields used are extracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.time import from_epoch, utc_day
from windload.operators.readings import operating_range
from windload.session import spread

DOC_COLUMNS = ["doc_id", "site_id", "requested_at"]


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Adds is_valid (the body is one JSON object) and _days (its days array, or null).

    The parser takes the first value of a text and ignores the rest. So the body
    is parsed as the first of two elements of an array, the second being the
    body's hash: it comes second only if the body is exactly one value. Of a
    repeated key the last value holds. Documents are dealt over all tasks first.
    """
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.xxhash64(body)
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(","), end.cast("string"), F.lit("]")))
    is_object = F.col(body).rlike(r"^\s*\{")
    # A generated column is parsed once and where the documents were dealt to; filters on a plain one would be moved, parser and all, ahead of that.
    return (
        spread(docs).select("*", F.explode_outer(F.array(whole)).alias("_v"))
        .withColumn("is_valid", F.coalesce((F.try_variant_get("_v", "$[1]", "bigint") == end) & is_object, F.lit(False)))
        .withColumn("_days", F.when(F.col("is_valid"), F.try_variant_get("_v", "$[0].days", "array<variant>")))
        .drop("_v")
    )


def document_summary(docs: DataFrame) -> DataFrame:
    """Per document: validity, number of days and total number of hours."""
    hours = F.expr("aggregate(_days, 0, (acc, d) -> acc + coalesce(size(try_variant_get(d, '$.hours', 'array<variant>')), 0))")
    return parse_documents(docs).select(
        *DOC_COLUMNS,
        "is_valid",
        F.size("_days").cast("int").alias("n_days"),
        F.when(F.col("_days").isNotNull(), hours).cast("int").alias("n_hours"),
    )


# Factors from a forecast speed unit to metres per second.
SPEED_UNITS = {"m/s": 1.0, "km/h": 1 / 3.6, "mph": 0.44704, "kn": 1852 / 3600}


def forecast_hours(docs: DataFrame, extra: tuple[str, ...] = (), speed_unit: str = "m/s") -> DataFrame:
    """One row per hour of every valid document, with day and hour positions.

    timestamp is the hour's datetimeEpoch; wind_speed_ms_hourly_avg its
    windspeed as a double (integers widen), null when absent, converted from
    speed_unit to m/s (no conversion by default, since documents do not state
    their unit).
    """
    factor = SPEED_UNITS[speed_unit]
    days = parse_documents(docs).where(F.col("_days").isNotNull())
    per_day = days.select(*DOC_COLUMNS, *extra, F.posexplode("_days").alias("day_index", "_day"))
    per_hour = per_day.select(
        *DOC_COLUMNS, *extra, "day_index",
        F.posexplode(F.try_variant_get("_day", "$.hours", "array<variant>")).alias("hour_index", "_h"),
    )
    return per_hour.select(
        *DOC_COLUMNS,
        F.col("day_index").cast("int"),
        F.col("hour_index").cast("int"),
        F.try_variant_get("_h", "$.datetimeEpoch", "bigint").alias("timestamp"),
        (F.try_variant_get("_h", "$.windspeed", "double") * F.lit(factor) if factor != 1.0
         else F.try_variant_get("_h", "$.windspeed", "double")).alias("wind_speed_ms_hourly_avg"),
        *extra,
    )


def latest_forecast_hours(hours: DataFrame) -> DataFrame:
    """One forecast per site and hour, from the latest document (then largest doc_id).

    If that document lists the hour twice the first listing wins; its speed is
    kept even when null. n_revisions counts the documents giving the hour.
    Two aggregations keyed by (site, hour[, document]) keep the work spread.
    """
    h = hours.where(F.col("timestamp").isNotNull())
    first_in_doc = h.groupBy("site_id", "timestamp", "doc_id", "requested_at").agg(
        F.min(F.struct("day_index", "hour_index", "wind_speed_ms_hourly_avg")).alias("_f")
    )
    best = F.max(F.struct("requested_at", "doc_id", F.col("_f.wind_speed_ms_hourly_avg").alias("w")))
    return first_in_doc.groupBy("site_id", "timestamp").agg(
        best.alias("_b"), F.count(F.lit(1)).alias("n_revisions")
    ).select(
        "site_id", "timestamp",
        F.col("_b.w").alias("wind_speed_ms_hourly_avg"),
        F.col("_b.doc_id").alias("doc_id"),
        F.col("_b.requested_at").alias("requested_at"),
        "n_revisions",
    )


def operating_hours(latest: DataFrame, cut_in: float = 3.0, cut_out: float = 25.0) -> DataFrame:
    """Forecast hours whose speed lies in [cut_in, cut_out]; others are dropped, not zeroed."""
    return operating_range(latest, "wind_speed_ms_hourly_avg", cut_in, cut_out)


def fan_out_to_turbines(hours: DataFrame, turbines: DataFrame) -> DataFrame:
    """Each site hour once per turbine registered at that site."""
    return hours.join(turbines.select("turbine_id", "site_id"), "site_id")


def daily_site_energy(scored: DataFrame, step_s: int = 600, hour_s: int = 3600) -> DataFrame:
    """Expected energy per site and UTC day from hourly predicted power sums."""
    return (
        scored.groupBy("site_id", utc_day(from_epoch("timestamp")).alias("day"))
        .agg(
            F.sum("prediction").alias("predicted_sum"),
            F.count_distinct("turbine_id").alias("n_turbines"),
            F.count_distinct("timestamp").alias("n_hours"),
        )
        .select("site_id", "day", "predicted_sum", (F.col("predicted_sum") * (step_s / hour_s)).alias("energy_kwh"),
                "n_turbines", "n_hours")
    )


def wind_error(latest: DataFrame, gold: DataFrame, turbines: DataFrame) -> DataFrame:
    """Forecast against measured mean wind over a site's turbines in the same hour."""
    observed = (
        gold.join(turbines.select("turbine_id", "site_id"), "turbine_id")
        .groupBy("site_id", F.unix_timestamp("window_start").alias("timestamp"))
        .agg(F.avg("wind_speed_ms_hourly_avg").alias("observed"), F.count(F.lit(1)).alias("n_turbines"))
    )
    return (
        latest.where(F.col("wind_speed_ms_hourly_avg").isNotNull())
        .join(observed, ["site_id", "timestamp"])
        .select("site_id", "timestamp", F.col("wind_speed_ms_hourly_avg").alias("forecast"), "observed",
                (F.col("wind_speed_ms_hourly_avg") - F.col("observed")).alias("error"), "n_turbines")
    )


# Speed units of the systems a forecast can be requested in.
UNIT_GROUPS = {"metric": "km/h", "us": "mph"}


def forecast_accuracy(hours: DataFrame, gold: DataFrame, turbines: DataFrame, model: DataFrame) -> DataFrame:
    """Forecast against actual farm production per site and whole days ahead.

    hours are those of forecast_hours with unit_group. Per document and hour the
    first listing counts; speeds are converted by their unit system and kept from
    3 to 25 m/s. A farm's lines and production are added up per hour first, so
    documents never fan out to turbines.
    """
    ahead = F.col("timestamp") * 1_000_000 >= F.unix_micros("requested_at")
    first = hours.where(ahead).groupBy("doc_id", "site_id", "requested_at", "unit_group", "timestamp").agg(
        F.min(F.struct("day_index", "hour_index", F.col("wind_speed_ms_hourly_avg").alias("speed"))).alias("first")
    )
    factor = F.coalesce(*[F.when(F.col("unit_group") == group, F.lit(SPEED_UNITS[unit])) for group, unit in UNIT_GROUPS.items()])
    speeds = operating_range(first.withColumn("speed", F.col("first.speed") * factor), "speed")
    lines = turbines.select("turbine_id", "site_id").join(model.where(F.col("slope").isNotNull()), "turbine_id")
    farms = gold.join(lines, "turbine_id").groupBy("site_id", F.unix_timestamp("window_start").alias("timestamp")).agg(
        F.sum("slope").alias("slopes"), F.sum("intercept").alias("intercepts"), F.sum("lv_activepower_kw_hourly_sum").alias("actual")
    )
    miss = F.col("intercepts") + F.col("slopes") * F.col("speed") - F.col("actual")
    lead = F.floor((F.col("timestamp") * 1_000_000 - F.unix_micros("requested_at")) / F.lit(86_400_000_000)).cast("int")
    return speeds.join(farms, ["site_id", "timestamp"]).groupBy("site_id", lead.alias("lead_day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("actual").alias("actual_mean"), F.avg(miss).alias("bias"),
        F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"),
    )
