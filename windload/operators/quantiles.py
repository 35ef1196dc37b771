"""Exact lower quantiles per group, however large a group is.

The p-quantile of a group of n values is its ceil(p*n)-th smallest value (the
lower median for p = 0.5: 2 for 1, 2, 3, 4). Most groups are sorted, many of
them in one task. A group of more than SORTED_VALUES would stall its task, so
there the range that holds the value is narrowed instead: each round counts the
group's values in equal ranges between the known bounds, and the range with the
wanted rank gives the next bounds. Counting is aggregated before the shuffle, so
a round moves a bounded number of rows per group and task. Ranges shrink by
three orders of magnitude a round; measured data takes two or three.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windload.session import broadcast_if_small, stored

RANGES = 1024
SORTED_VALUES = 2_000_000


def lower_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], ranges: int = RANGES
) -> DataFrame:
    """Exact ceil(p*n)-th smallest non-null, non-NaN value per group and probability.

    Returns keys, n (the number of values), min, max and one column per name
    in probs. Groups without values are absent. df is read more than once, so
    pass a stored table or a plain choice of its rows.
    """
    keys, names = list(keys), list(probs)
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    groups = stored(
        values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max")),
        "quantile-groups",
    )
    large = groups.where(F.col("n") > SORTED_VALUES)
    if large.isEmpty():
        return _sorted_quantiles(values, groups, keys, probs)
    of_large = F.broadcast(large.select(*[F.col(k).alias(f"_of_{k}") for k in keys]))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], F.lit(True))
    rest = _sorted_quantiles(values.join(of_large, same, "left_anti"), groups.where(F.col("n") <= SORTED_VALUES), keys, probs)
    values = stored(values.join(of_large, same, "left_semi"), "quantile-values")
    return _narrowed_quantiles(values, large, keys, probs, ranges).unionByName(rest)


def _sorted_quantiles(values: DataFrame, groups: DataFrame, keys: list[str], probs: Mapping[str, float]) -> DataFrame:
    """Quantiles by rank in the sorted group; a row with the group's size goes before its values."""
    rows = values.withColumn("_n", F.lit(None).cast("long")).unionByName(
        groups.select(*keys, F.lit(None).cast("double").alias("_v"), F.col("n").alias("_n"))
    )
    order = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first())
    ranked = rows.select(
        *keys, "_v", (F.row_number().over(order) - 1).alias("_rank"),
        F.max("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
    )
    wanted = {name: F.greatest(F.ceil(F.lit(p) * F.col("n")), F.lit(1)) for name, p in probs.items()}
    return (
        ranked.where(F.col("_rank").isin(1, F.col("n"), *wanted.values()))
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"),
             *[F.max(F.when(F.col("_rank") == rank, F.col("_v"))).alias(name) for name, rank in wanted.items()])
    )


def _narrowed_quantiles(
    values: DataFrame, groups: DataFrame, keys: list[str], probs: Mapping[str, float], ranges: int
) -> DataFrame:
    """Quantiles by narrowing the range that holds them."""
    names = list(probs)
    ranks = [
        F.struct(F.lit(name).alias("_name"), F.greatest(F.ceil(F.lit(p) * F.col("n")), F.lit(1)).cast("long").alias("_rank"))
        for name, p in probs.items()
    ]
    bounds = groups.select(*keys, F.explode(F.array(*ranks)).alias("_r"), F.col("min").alias("_low"), F.col("max").alias("_high"))
    bounds = stored(bounds.select(*keys, "_r.*", "_low", "_high"), "quantile-bounds")
    found = []
    while True:
        found.append(bounds.where("_low = _high").select(*keys, "_name", F.col("_low").alias("_answer")))
        bounds = bounds.where("_low < _high")
        if bounds.isEmpty():
            break
        bounds = stored(_narrowed(values, bounds, keys, ranges), "quantile-bounds")
    answers = reduce(DataFrame.unionByName, found).groupBy(*keys).pivot("_name", names).agg(F.first("_answer"))
    same = [groups[k].eqNullSafe(answers[k]) for k in keys] or [F.lit(True)]
    return groups.join(answers, reduce(lambda a, b: a & b, same)).select(
        *[groups[k] for k in keys], "n", "min", "max", *names
    )


def _narrowed(values: DataFrame, bounds: DataFrame, keys: list[str], ranges: int) -> DataFrame:
    """The range, between the given bounds, that holds the wanted rank, and the rank within it.

    Both bounds count on their own, so every round leaves fewer values even if
    all others fall into one range.
    """
    v, low, high = F.col("_v"), F.col("_low"), F.col("_high")
    share = (v - low) / (high - low)
    place = F.when(v == low, -1).when(v == high, ranges).otherwise(
        F.least(F.coalesce(F.floor(F.nanvl(share, F.lit(0.0)) * ranges), F.lit(0)), F.lit(ranges - 1))
    )
    wanted = broadcast_if_small(bounds.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_name", "_rank", "_low", "_high"))
    inside = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], v.between(low, high))
    counted = (
        values.join(wanted, inside).groupBy(*keys, "_name", "_rank", place.cast("int").alias("_place"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(v).alias("_low"), F.max(v).alias("_high"))
    )
    running = F.sum("_n").over(Window.partitionBy(*keys, "_name").orderBy("_place"))
    return (
        counted.withColumn("_before", running - F.col("_n"))
        .where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n")))
        .select(*keys, "_name", (F.col("_rank") - F.col("_before")).alias("_rank"), "_low", "_high")
    )
