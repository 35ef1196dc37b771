"""Row-level checks and fixes on raw readings.

Every function keeps one output row per input row unless it says otherwise;
repeated rows stay repeated. Turbine limits come from the register, joined on
turbine_id; the register is one row per turbine, so Spark broadcasts it when
its measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.power import clamp_power as clamp_expr
from windload.functions.power import is_missing
from windload.functions.power import zero_below
from windload.functions.time import epoch_seconds, minute_of_hour, parse_reading_time, utc_day
from windload.spec import DEFAULT_SPEC, MEASURES, POWER, WIND, TurbineSpec

ROW_ID = ["source_file", "line_no", "ingested_at"]
CURRENT_ORDER = ["ingested_at", "source_file", "line_no"]


def with_parsed_time(readings: DataFrame, text: str = "date_time", out: str = "datetime") -> DataFrame:
    """Adds the parsed UTC reading time; malformed text gives null."""
    return readings.withColumn(out, parse_reading_time(text))


def parsed_readings(readings: DataFrame) -> DataFrame:
    """Readings whose time parses, with datetime and epoch added."""
    return (
        with_parsed_time(readings)
        .where(F.col("datetime").isNotNull())
        .withColumn("epoch", epoch_seconds("datetime"))
    )


def parse_times(readings: DataFrame) -> DataFrame:
    """Every reading with its time text parsed to a timestamp and epoch seconds."""
    parsed = with_parsed_time(readings)
    return parsed.select(
        "turbine_id", *ROW_ID[:2], "ingested_at", "date_time", "datetime",
        epoch_seconds("datetime").alias("epoch"),
    )


def current_readings(readings: DataFrame, measures=MEASURES, extra=(), keys=("turbine_id",)) -> DataFrame:
    """One reading per turbine and parsed time: the latest load wins.

    Among rows sharing turbine_id and time, the row with the latest ingested_at,
    then the largest source_file, then the largest line_no is kept with its
    values unchanged. n_copies counts the rows sharing the key. Rows are dealt
    by turbine and day before they are compared, so the task that reads a large
    file need not sort it, and a turbine with many rows still spreads over many
    tasks. Applying it to its own output changes nothing. Columns named in
    extra are taken from the winning row too. A plain export has no load
    columns; of its rows for one time, that with the largest measures is kept.
    """
    order = [c for c in CURRENT_ORDER if c in readings.columns]
    # A generated column is parsed once per row; a filter on a plain one would parse the text a second time.
    parsed = readings.withColumn("datetime", F.explode(F.array(parse_reading_time("date_time")))).where(F.col("datetime").isNotNull())
    row = F.struct(*order, *measures, *extra).alias("_row")
    dealt = parsed.select(*keys, "datetime", utc_day("datetime").alias("_day"), row).repartition(*keys, "_day")
    # Rows are sorted by the grouping columns; the time comes first because it tells most of them apart at once.
    agg = dealt.groupBy("datetime", *keys, "_day").agg(F.max("_row").alias("_w"), F.count(F.lit(1)).alias("n_copies"))
    loads = [c for c in ("source_file", "line_no", "ingested_at") if c in order]
    return agg.select(*keys, "datetime", *[F.col(f"_w.{c}").alias(c) for c in [*measures, *loads, *extra]], "n_copies")


def with_turbine_limits(df: DataFrame, turbines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds rated_kw_used, cut_in_used and registered from the turbine register.

    Unknown ratings and unregistered turbines fall back to the spec.
    """
    reg = turbines.select(
        "turbine_id",
        F.col("rated_kw").alias("_rated"),
        F.col("cut_in_ms").alias("_cut_in"),
        F.lit(True).alias("_registered"),
    )
    return (
        df.join(reg, "turbine_id", "left")
        .withColumn("rated_kw_used", F.coalesce("_rated", F.lit(spec.rated_kw)))
        .withColumn("cut_in_used", F.coalesce("_cut_in", F.lit(spec.cut_in_ms)))
        .withColumn("is_registered", F.coalesce("_registered", F.lit(False)))
        .drop("_rated", "_cut_in", "_registered")
    )


def clamp_power(readings: DataFrame, turbines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Power bounded to [0, rated_kw] per turbine, rows kept, with the capacity applied."""
    df = with_turbine_limits(readings, turbines, spec)
    return df.withColumn(POWER, clamp_expr(POWER, "rated_kw_used"))


def floor_power(df: DataFrame, floor: float = 0.0, column: str = POWER) -> DataFrame:
    """Power below floor becomes floor; the row stays, null stays null, NaN becomes null."""
    p = F.when(~F.isnan(column), F.col(column))
    return df.withColumn(column, F.when(p < floor, F.lit(floor)).otherwise(p))


def cap_power(df: DataFrame, rated_kw: float | str = DEFAULT_SPEC.rated_kw, column: str = POWER) -> DataFrame:
    """Power above the rating (a number or a column name) becomes the rating; NaN becomes null."""
    rated = F.col(rated_kw) if isinstance(rated_kw, str) else F.lit(float(rated_kw))
    p = F.when(~F.isnan(column), F.col(column))
    return df.withColumn(column, F.when(p > rated, rated).otherwise(p))


def count_readings(df: DataFrame, condition=None, keys=()) -> DataFrame:
    """All rows, or rows meeting a condition, per key (one row when no keys)."""
    n = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(n.alias("n_readings"))


def project_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Keeps, copies and renames columns: each output name maps to a source column
    name or a Column; columns not named are dropped."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in mapping.items()])


def zero_below_cut_in(readings: DataFrame, turbines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Power becomes 0 where wind is below the turbine's cut-in speed."""
    df = with_turbine_limits(readings, turbines, spec)
    return df.withColumn(POWER, zero_below(POWER, WIND, "cut_in_used"))


def validate_readings(readings: DataFrame, turbines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Each reading with its parsed time and the first reason to reject it, or null.

    Reasons, first that applies: null_time, bad_time, off_grid (minute not a
    multiple of the cadence), unknown_turbine. Measures are not judged.
    """
    known = turbines.select("turbine_id", F.lit(True).alias("_known"))
    step_min = spec.step_s // 60
    df = with_parsed_time(readings).join(known, "turbine_id", "left")
    reason = (
        F.when(F.col("date_time").isNull(), F.lit("null_time"))
        .when(F.col("datetime").isNull(), F.lit("bad_time"))
        .when(F.pmod(minute_of_hour("datetime"), F.lit(step_min)) != 0, F.lit("off_grid"))
        .when(F.col("_known").isNull(), F.lit("unknown_turbine"))
    )
    return df.withColumn("reason", reason).drop("_known")


def negative_readings(readings: DataFrame, column: str = POWER) -> DataFrame:
    """Rows whose value is below zero; null and NaN are not negative."""
    return readings.where(F.col(column) < 0)


def null_measure_readings(readings: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per reading and measure whose value is null, naming the measure."""
    flags = F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in measures])
    return (
        readings.select("turbine_id", "date_time", *ROW_ID, F.explode(flags).alias("measure"))
        .where(F.col("measure").isNotNull())
    )


def open_wind_band(readings: DataFrame, low: float = 2.0, high: float = 26.0, column: str = WIND) -> DataFrame:
    """Readings with low < wind < high, both ends excluded; null wind drops out."""
    c = F.col(column)
    return readings.where((c > low) & (c < high))


def operating_range(df: DataFrame, column: str = WIND, cut_in: float = 3.0, cut_out: float = 25.0) -> DataFrame:
    """Rows with cut_in <= value <= cut_out, both ends included; null drops out."""
    return df.where(F.col(column).between(F.lit(cut_in), F.lit(cut_out)))


def late_arrivals(readings: DataFrame, max_delay_s: int = 36 * 3600) -> DataFrame:
    """Readings loaded more than max_delay_s after the time they were taken."""
    df = with_parsed_time(readings).where(F.col("datetime").isNotNull())
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("datetime")
    lateness = F.floor(delay_us / F.lit(1_000_000)).cast("long")
    return (
        df.where(delay_us > F.lit(max_delay_s * 1_000_000))
        .withColumn("lateness_s", lateness)
        .select("turbine_id", "datetime", "ingested_at", "source_file", "line_no", "lateness_s")
    )


def duplicate_readings(readings: DataFrame, measures=MEASURES) -> DataFrame:
    """Turbine times held by two or more parsed rows, with row, version and file counts.

    Versions are distinct combinations of the measures, null equal to null and
    NaN equal to NaN (Spark's grouping equality).
    """
    parsed = with_parsed_time(readings).where(F.col("datetime").isNotNull())
    versions = (
        parsed.groupBy("turbine_id", "datetime", *measures)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ingested_at").alias("lo"),
            F.max("ingested_at").alias("hi"),
        )
    )
    files = parsed.groupBy("turbine_id", "datetime").agg(F.count_distinct("source_file").alias("n_files"))
    per_key = versions.groupBy("turbine_id", "datetime").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("lo").alias("first_ingested_at"),
        F.max("hi").alias("last_ingested_at"),
    )
    return (
        per_key.where(F.col("n_rows") >= 2)
        .join(files, ["turbine_id", "datetime"])
        .select("turbine_id", "datetime", "n_rows", "n_versions", "n_files",
                "first_ingested_at", "last_ingested_at")
    )


def reading_counts(readings: DataFrame, turbines: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Per turbine: rows and the faults cleaning removes or changes.

    n_repeats is parsed rows minus distinct parsed times; it is computed from a
    (turbine, time) pre-aggregation so no turbine's rows meet in one task.
    """
    step_min = spec.step_s // 60
    df = with_turbine_limits(with_parsed_time(readings), turbines, spec)
    per_time = df.groupBy("turbine_id", "datetime").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("date_time").isNull()).alias("n_null_time"),
        F.count_if(F.col(POWER) < 0).alias("n_negative"),
        F.count_if(~F.isnan(POWER) & (F.col(POWER) > F.col("rated_kw_used"))).alias("n_over_rated"),
        F.first("is_registered").alias("is_registered"),
    )
    parsed = F.col("datetime").isNotNull()
    return per_time.groupBy("turbine_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_null_time").alias("n_null_time"),
        F.sum(F.when(~parsed, F.col("n") - F.col("n_null_time")).otherwise(0)).alias("n_bad_time"),
        F.sum(F.when(parsed & (F.pmod(minute_of_hour("datetime"), F.lit(step_min)) != 0), F.col("n")).otherwise(0)).alias("n_off_grid"),
        F.sum(F.when(parsed, F.col("n") - 1).otherwise(0)).alias("n_repeats"),
        F.sum("n_negative").alias("n_negative"),
        F.sum("n_over_rated").alias("n_over_rated"),
        F.max("is_registered").alias("is_registered"),
    ).select(
        "turbine_id",
        *[F.col(c).cast("long").alias(c) for c in
          ["n_rows", "n_null_time", "n_bad_time", "n_off_grid", "n_repeats", "n_negative", "n_over_rated"]],
        "is_registered",
    )


def data_availability(current: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of each UTC day's slots with a usable on-grid reading, per turbine.

    current holds one reading per turbine and time (see current_readings).
    """
    on_grid = F.pmod(epoch_seconds("datetime"), F.lit(spec.step_s)) == 0
    usable = on_grid & ~is_missing(POWER) & ~is_missing(WIND)
    return (
        current.groupBy("turbine_id", utc_day("datetime").alias("day"))
        .agg(F.count_if(usable).alias("n_valid"))
        .withColumn("availability", F.col("n_valid") / F.lit(float(spec.slots_per_day)))
    )

