"""Training run from raw readings: layers, split, both models, ranking and the saved best."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.functions.time import floor_epoch, from_epoch
from windload.operators import forest as fr
from windload.operators import model as md
from windload.plans.layers import refresh_layers
from windload.session import stored
from windload.spec import DEFAULT_SPEC, THEORETICAL, TurbineSpec


@dataclass
class TrainingRun:
    """Metrics per turbine and model, and where the best models were stored."""

    metrics: DataFrame
    best_linear_path: str
    best_forest_path: str
    layer_counts: dict[str, int]


def train_from_raw(
    readings: DataFrame,
    turbines: DataFrame,
    root: str,
    database: str = "windfarm",
    n_trees: int = 100,
    seed: int = 42,
) -> TrainingRun:
    """Publish bronze, silver and gold, fit a line and a forest per turbine on the
    training hours, rank them on the test hours and store each turbine's best model.

    Reloading a stored model scores the same rows with the same predictions.
    """
    spark = readings.sparkSession
    layers = refresh_layers(readings, turbines, root, database)
    split = stored(md.train_test_split(layers.gold), "split-hours")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").select("turbine_id", "window_start", "feature", "label")
    line = md.fit_linear(train)
    steps = fr.fit_forest(train, n_trees=n_trees, seed=seed)
    fr.save_model(steps, f"{root}/models/forest_all")
    steps = fr.load_model(spark, f"{root}/models/forest_all")
    lin_m = md.regression_metrics(md.predict_linear(test, line)).withColumn("model", F.lit("linear"))
    fst_m = md.regression_metrics(fr.predict_forest(test, steps)).withColumn("model", F.lit("forest"))
    ranked = md.rank_models(lin_m.unionByName(fst_m)).select("turbine_id", "model", "n_test", "rmse", "r2", "is_best")
    ranked = ranked.checkpoint()
    best = ranked.where("is_best").select("turbine_id", "model")
    lin_path, fst_path = f"{root}/models/best_linear", f"{root}/models/best_forest"
    fr.save_model(line.join(best.where(F.col("model") == "linear"), "turbine_id", "left_semi"), lin_path)
    fr.save_model(steps.join(best.where(F.col("model") == "forest"), "turbine_id", "left_semi"), fst_path)
    return TrainingRun(ranked, lin_path, fst_path, layers.counts)


def compare_to_theoretical(
    gold: DataFrame,
    silver: DataFrame,
    model: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    spec: TurbineSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Per gold hour: actual, theoretical and predicted power sums with differences and ratio."""
    keys = list(keys)
    theo = silver.groupBy(*keys, floor_epoch("timestamp", spec.hour_s).alias("_h")).agg(
        F.sum(THEORETICAL).alias("theoretical_sum")
    ).select(*keys, from_epoch("_h").alias("window_start"), "theoretical_sum")
    m = model.select(*keys, "slope", "intercept")
    predicted = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.col("wind_speed_ms_hourly_avg"))
    return (
        gold.join(theo, [*keys, "window_start"], "left")
        .join(m, keys, "left")
        .select(
            *keys, "window_start",
            F.col("lv_activepower_kw_hourly_sum").alias("actual_sum"),
            "theoretical_sum",
            predicted.alias("predicted_sum"),
        )
        .withColumn("actual_minus_theoretical", F.col("actual_sum") - F.col("theoretical_sum"))
        .withColumn("predicted_minus_actual", F.col("predicted_sum") - F.col("actual_sum"))
        .withColumn("actual_to_theoretical", F.try_divide(F.col("actual_sum"), F.col("theoretical_sum")))
    )

