"""Joins in which single keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HOT_KEYS = 1000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of a stored table with one row per key, which says in `n` how many rows the key has.

    At most MOST_HOT_KEYS keys can have more than that fraction of all rows. They are
    broadcast, so their rows stay where they are; all others are joined by a shuffle.
    """
    hot = F.col("n") > rows.count() / MOST_HOT_KEYS
    few = F.broadcast(keys.filter(hot))
    spread = rows.join(few.select(on), on, "left_anti").join(keys.filter(~hot), on)
    return rows.join(few, on).unionByName(spread)
