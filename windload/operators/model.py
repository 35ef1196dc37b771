"""Wind-to-power regression per turbine: split, least squares, metrics and ranking.

The line is fitted in closed form from grouped moments (covar_pop / var_pop),
so a fleet of turbines is fitted in one aggregation with partial aggregation
before the shuffle, and the model is a table of (turbine, slope, intercept).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windload.functions.hashing import md5_percent
from windload.functions.power import is_missing
from windload.functions.time import epoch_seconds, utc_month
from windload.session import join_on

FEATURE = "wind_speed_ms_hourly_avg"
LABEL = "lv_activepower_kw_hourly_sum"


def train_test_split(
    gold: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    time: str = "window_start",
    train_percent: int = 75,
    seed: int = 42,
    feature: str = FEATURE,
    label: str = LABEL,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Hours with feature and label, each marked 'train' or 'test' by its key alone.

    The bucket is md5 of 'seed|key|epoch seconds' modulo 100, so the split does
    not depend on partitioning, ordering or the run, and is disjoint and complete.
    Columns named in extra are kept.
    """
    keys = list(keys)
    rows = gold.where(~is_missing(feature) & ~is_missing(label))
    bucket = md5_percent(F.lit(str(seed)), *[F.col(k).cast("string") for k in keys], epoch_seconds(time).cast("string"))
    return rows.select(
        *keys, time,
        F.col(feature).alias("feature"),
        F.col(label).alias("label"),
        F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        *extra,
    )


def fit_linear(train: DataFrame, keys: Sequence[str] = ("turbine_id",)) -> DataFrame:
    """Ordinary least squares of label on feature with an intercept, per key.

    slope = cov(x, y) / var(x) and intercept = mean(y) - slope * mean(x); both
    null when the key's features are all equal.
    """
    grouped = train.groupBy(*keys) if keys else train.groupBy()
    fit = grouped.agg(
        F.covar_pop("feature", "label").alias("_cov"),
        F.var_pop("feature").alias("_var"),
        F.avg("feature").alias("_mx"),
        F.avg("label").alias("_my"),
        F.count(F.lit(1)).alias("n_train"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var"))
    return fit.select(
        *keys,
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        "n_train",
    )


def predict_linear(rows: DataFrame, model: DataFrame, keys: Sequence[str] = ("turbine_id",), x: str = "feature") -> DataFrame:
    """Appends prediction = intercept + slope * x for keys with a fitted line; unclamped."""
    m = model.where(F.col("slope").isNotNull()).select(*keys, "slope", "intercept")
    joined = rows.join(m, list(keys)) if keys else rows.crossJoin(F.broadcast(m))
    return joined.withColumn("prediction", F.col("intercept") + F.col("slope") * F.col(x)).drop("slope", "intercept")


def fit_linear_features(
    rows: DataFrame, features: Sequence[str], label: str = LABEL, keys: Sequence[str] = ("turbine_id",)
) -> DataFrame:
    """Ordinary least squares of label on several features with an intercept, per key.

    Rows with a missing feature or label are left out. Returns keys, coefficients
    (in the order of features), intercept and n_train. A constant feature has the
    coefficient 0; coefficients and intercept are null where the others depend on
    each other. Covariances are aggregated by Spark; only one small system per key
    is solved in Python.
    """
    keys, features, k = list(keys), list(features), len(features)
    for column in (*features, label):
        rows = rows.where(~is_missing(column))
    pairs = [F.covar_pop(a, b) for a in features for b in (*features, label)]
    moments = rows.groupBy(*keys).agg(
        F.array(*pairs).alias("_cov"), F.array(*[F.avg(c) for c in (*features, label)]).alias("_mean"),
        F.array(*[F.min(c) < F.max(c) for c in features]).alias("_varies"), F.count(F.lit(1)).alias("n_train"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            coefficients, intercepts = [], []
            for cov, mean, varies in zip(batch.pop("_cov"), batch.pop("_mean"), batch.pop("_varies")):
                system, used, found = np.array(cov).reshape(k, k + 1), np.flatnonzero(varies), np.zeros(k)
                square = system[np.ix_(used, used)]
                scale = np.sqrt(np.diag(square))
                if len(used) and np.linalg.matrix_rank(square / np.outer(scale, scale), tol=1e-10) < len(used):
                    found = None
                elif len(used):
                    found[used] = np.linalg.solve(square, system[used, k])
                coefficients.append(None if found is None else found.tolist())
                intercepts.append(None if found is None else float(mean[-1] - found @ np.array(mean[:-1])))
            yield batch.assign(coefficients=pd.Series(coefficients, dtype=object, index=batch.index), intercept=pd.Series(intercepts, dtype=float, index=batch.index))

    schema = ", ".join([*(f"{key} {moments.schema[key].dataType.simpleString()}" for key in keys), "n_train long", "coefficients array<double>", "intercept double"])
    return moments.mapInPandas(solve, schema).select(
        *keys, "coefficients", F.when(F.col("coefficients").isNotNull(), F.col("intercept")).alias("intercept"), "n_train"
    )


def predict_linear_features(
    rows: DataFrame, model: DataFrame, features: Sequence[str], keys: Sequence[str] = ("turbine_id",)
) -> DataFrame:
    """Appends prediction, the intercept plus each coefficient times its feature, for keys with a fitted model."""
    fitted = model.where(F.col("coefficients").isNotNull()).select(*keys, "coefficients", "intercept")
    terms = [F.col("coefficients")[i] * F.col(name) for i, name in enumerate(features)]
    return join_on(rows, fitted, list(keys)).withColumn("prediction", sum(terms, F.col("intercept"))).drop("coefficients", "intercept")


def regression_metrics(scored: DataFrame, keys: Sequence[str] = ("turbine_id",)) -> DataFrame:
    """n_test, mean label, RMSE and R^2 = 1 - SSE/SST per key; R^2 null when SST is 0."""
    err = F.col("label") - F.col("prediction")
    grouped = scored.groupBy(*keys) if keys else scored.groupBy()
    m = grouped.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("label").alias("label_mean"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop("label").alias("_var"),
    )
    sst = F.col("_var") * F.col("n_test")
    return m.select(
        *keys, "n_test", "label_mean",
        F.sqrt("_mse").alias("rmse"),
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
    )


def walk_forward_errors(hours: DataFrame, keys: Sequence[str] = ("turbine_id",)) -> DataFrame:
    """Errors of each month's hours under the line fitted to all hours of earlier months, per key.

    hours has feature, label and window_start. Each month is summed up once, by
    means and covariances about them, and earlier months are put together from
    these, so near-constant features lose no precision.
    """
    keys = list(keys)
    hours = hours.withColumn("month", utc_month("window_start"))
    x, y = F.col("feature"), F.col("label")
    moments = F.struct(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.var_pop(x).alias("xx"),
        F.covar_pop(x, y).alias("xy"), F.min(x).alias("low"), F.max(x).alias("high"),
    )
    earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = hours.groupBy(*keys, "month").agg(moments.alias("_m")).withColumn("_past", F.collect_list("_m").over(earlier))

    def total(part) -> Column:
        return F.aggregate("_past", F.lit(0.0), lambda sum_, m: sum_ + m["n"] * part(m))

    lines = (
        months.where(F.size("_past") > 0)
        .withColumn("n_train", total(lambda m: F.lit(1.0)).cast("long"))
        .withColumn("_x", total(lambda m: m["x"]) / F.col("n_train"))
        .withColumn("_y", total(lambda m: m["y"]) / F.col("n_train"))
        .withColumn("_xx", total(lambda m: m["xx"] + (m["x"] - F.col("_x")) * (m["x"] - F.col("_x"))))
        .withColumn("_xy", total(lambda m: m["xy"] + (m["x"] - F.col("_x")) * (m["y"] - F.col("_y"))))
        .withColumn("_varies", F.array_min("_past.low") < F.array_max("_past.high"))
        .withColumn("slope", F.when(F.col("_varies"), F.col("_xy") / F.col("_xx")))
        .select(*keys, "month", "n_train", "slope", (F.col("_y") - F.col("slope") * F.col("_x")).alias("intercept"))
    )
    error = F.col("intercept") + F.col("slope") * x - y
    return hours.join(lines, [*keys, "month"]).groupBy(*keys, "month", "n_train", "slope", "intercept").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(y).alias("label_mean"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def rank_models(metrics: DataFrame, keys: Sequence[str] = ("turbine_id",)) -> DataFrame:
    """Flags per key the model with the highest R^2; null R^2 ranks lowest, ties go by name."""
    w = Window.partitionBy(*keys).orderBy(F.col("r2").desc_nulls_last(), F.col("model").asc())
    return metrics.withColumn("is_best", F.row_number().over(w) == 1)
