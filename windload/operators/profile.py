"""Data-quality profiles, distributions and box-plot statistics of readings.

Statistics are computed wide, one aggregation over all measures at once, and
only the small per-turbine result is turned into one row per measure, so no
reading is copied per measure before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.power import is_missing
from windload.operators.quantiles import lower_quantiles
from windload.spec import MEASURES, POWER, WIND


def _valid(c: str):
    return F.when(~is_missing(c), F.col(c))


def _stack(wide: DataFrame, keys: Sequence[str], names: Sequence[str], stats: Sequence[str], label: str = "measure") -> DataFrame:
    """One row per key and name from columns named <stat>__<name>."""
    rows = F.array(*[
        F.struct(F.lit(n).alias(label), *[F.col(f"{s}__{n}").alias(s) for s in stats]) for n in names
    ])
    return wide.select(*keys, F.explode(rows).alias("_r")).select(*keys, "_r.*")


def describe_columns(df: DataFrame, keys: Sequence[str] = ("turbine_id",), columns: Sequence[str] = MEASURES, label: str = "measure") -> DataFrame:
    """Per key and column: value count, mean, sample stddev, min and max; null and NaN left out."""
    aggs = []
    for c in columns:
        v = _valid(c)
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    return _stack(wide, keys, columns, ["n", "mean", "stddev", "min", "max"], label)


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    columns: Sequence[str] = MEASURES,
    accuracy: int = 10000,
    label: str = "measure",
) -> DataFrame:
    """describe_columns plus approximate quartiles q25, q50, q75 (rank error at most n/accuracy)."""
    aggs = []
    for c in columns:
        v = _valid(c)
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_q__{c}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    for c in columns:
        for i, q in enumerate(["q25", "q50", "q75"]):
            wide = wide.withColumn(f"{q}__{c}", F.col(f"_q__{c}")[i])
    return _stack(wide, keys, columns, ["n", "mean", "stddev", "min", "max", "q25", "q50", "q75"], label)


def profile_columns(df: DataFrame, keys: Sequence[str] = ("turbine_id",), columns: Sequence[str] = MEASURES) -> DataFrame:
    """Per key and column: rows, missing (null or NaN) and zero counts and shares, and statistics."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        v = _valid(c)
        aggs += [
            F.count_if(is_missing(c)).alias(f"n_missing__{c}"),
            F.count_if(F.col(c) == 0).alias(f"n_zero__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"stddev__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    for c in columns:
        wide = wide.withColumn(f"n_rows__{c}", F.col("_rows"))
    out = _stack(wide, keys, columns, ["n_rows", "n_missing", "n_zero", "mean", "stddev", "min", "max"])
    return out.select(
        *keys, "measure", "n_rows", "n_missing", "n_zero",
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
        (F.col("n_zero") / F.col("n_rows")).alias("zero_share"),
        "mean", "stddev", "min", "max",
    )


def box_stats(df: DataFrame, keys: Sequence[str] = ("turbine_id",), column: str = POWER) -> DataFrame:
    """Minimum, exact lower quartiles and median, and maximum per key."""
    q = lower_quantiles(df, keys, column, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.select(*keys, "min", "q1", "median", "q3", "max")


def rounded_frequency(df: DataFrame, keys: Sequence[str] = ("turbine_id",), column: str = WIND, scale: int = 0) -> DataFrame:
    """Row count per key and value rounded half away from zero; null and NaN left out."""
    bucket = F.round(F.col(column), scale)
    if scale <= 0:
        bucket = bucket.cast("long")
    return (
        df.where(~is_missing(column))
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def equal_width_histogram(df: DataFrame, keys: Sequence[str], column: str, bins: int) -> DataFrame:
    """Counts in bins equal-width bins between each key's minimum and maximum.

    Bin k holds [bin_low, bin_high) with bin_low = lo + (k-1)*w and bin_high =
    lo + k*w, except that the last bin ends at the maximum itself and holds it. Every bin is listed, empty
    ones with n = 0; a key whose values are all equal has one bin.
    """
    keys = list(keys)
    pop = df.select(*keys, F.col(column).cast("double").alias("_v")).where(~is_missing("_v"))
    stats = pop.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    stats = stats.withColumn("_nb", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1)))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_nb"))

    def edge(k):
        return F.col("_lo") + (k - 1) * F.col("_w")

    raw = F.least(F.greatest(F.floor(F.try_divide(F.col("_v") - F.col("_lo"), F.col("_w"))) + 1, F.lit(1)), F.col("_nb"))
    raw = F.coalesce(raw, F.lit(1))
    k = F.when((raw > 1) & (F.col("_v") < edge(raw)), raw - 1).when(
        (raw < F.col("_nb")) & (F.col("_v") >= edge(raw + 1)), raw + 1
    ).otherwise(raw)
    counts = pop.join(stats, keys).groupBy(*keys, k.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = stats.select(*keys, "_lo", "_hi", "_w", "_nb", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin"))
    return (
        all_bins.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
            F.when(F.col("bin") == F.col("_nb"), F.col("_hi"))
            .otherwise(F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        )
    )


def density_cells(df: DataFrame, keys: Sequence[str], x: str, y: str, x_step: float, y_step: float) -> DataFrame:
    """Row count and mean y per key and (floor(x/x_step), floor(y/y_step)) cell; missing values left out."""
    return (
        df.where(~is_missing(x) & ~is_missing(y))
        .groupBy(*keys, F.floor(F.col(x) / x_step).alias("x_cell"), F.floor(F.col(y) / y_step).alias("y_cell"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_y"))
    )


def flag_outliers(df: DataFrame, keys: Sequence[str] = ("turbine_id",), column: str = POWER, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the key's fences q1 - k*IQR and q3 + k*IQR (Tukey).

    Quartiles are exact lower quartiles of the key's non-missing values.
    """
    keys = list(keys)
    q = lower_quantiles(df, keys, column, {"q1": 0.25, "q3": 0.75}).select(*keys, "q1", "q3")
    iqr = F.col("q3") - F.col("q1")
    fenced = (
        df.where(~is_missing(column))
        .join(q, keys)
        .withColumn("low_fence", F.col("q1") - k * iqr)
        .withColumn("high_fence", F.col("q3") + k * iqr)
    )
    return fenced.where((F.col(column) < F.col("low_fence")) | (F.col(column) > F.col("high_fence")))


def empirical_power_curve(
    df: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    wind: str = WIND,
    power: str = POWER,
    bin_ms: float = 0.5,
) -> DataFrame:
    """Per key and wind bin of width bin_ms: reading count and exact lower median,
    quartiles and mean of power — the turbine's measured power curve."""
    keys = list(keys)
    binned = df.where(~is_missing(wind) & ~is_missing(power)).withColumn(
        "wind_bin", (F.floor(F.col(wind) / bin_ms) * bin_ms)
    )
    q = lower_quantiles(binned, [*keys, "wind_bin"], power, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    mean = binned.groupBy(*keys, "wind_bin").agg(F.avg(power).alias("mean_power"))
    return q.join(mean, [*keys, "wind_bin"]).select(
        *keys, "wind_bin", "n", "q1", F.col("median").alias("median_power"), "q3", "mean_power"
    )
