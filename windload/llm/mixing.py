"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time
is the number of words its source has sent up to its end, divided by the
source's target; serving documents in order of finish time keeps all sources in
proportion at every moment. The mix is cut where the total budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windload.llm.storage import broadcast_if_small, stored
from windload.llm.words import WORD_PATTERN

_ROWS_A_BUCKET = 20_000


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source.

    `sizes` has `source` and `size` (words per document). Sources in code-point
    order, null last, take the given weights in turn and share `share` of all
    words; no target exceeds `most` times its source's words, and what is cut
    off is shared again by weight. One row per source passes through one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    per_source = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("ceiling", F.col("source_size") * most)
        .withColumn("level", F.col("ceiling") / F.col("weight"))
        .withColumn("budget", F.least(F.sum("source_size").over(everything) * share, F.sum("ceiling").over(everything)))
    )
    # Raise one common level: a source is full once the level passes its ceiling / weight.
    full_before = F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levelled = per_source.withColumn("full", full_before + F.col("level") * open_weight <= F.col("budget"))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("ceiling")).otherwise(0.0)).over(everything)
    still_open = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return levelled.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("ceiling"))
        .otherwise(F.least(F.col("ceiling"), left * F.col("weight") / still_open)).alias("target"),
        "budget",
    )


def _running_total(df: DataFrame, keys: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add `name`, the running sum of `size` per key in `order`.

    `bucket` must never fall along that order. Totals are taken per bucket first,
    so no key, however large, is ordered in one task.
    """
    df = df.withColumn("bucket", bucket)
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys, "bucket").agg(F.sum("size").alias("in_bucket")).select(
        *(F.col(k).alias(f"{k}_of") for k in keys), F.col("bucket").alias("bucket_of"),
        F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("offset"),
    )
    same = F.col("bucket") == F.col("bucket_of")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_of"))
    inside = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("inside", F.sum("size").over(inside))
        .join(offsets, same)
        .withColumn(name, F.col("offset") + F.col("inside"))
        .drop("bucket", "bucket_of", "offset", "inside", *(f"{k}_of" for k in keys))
    )


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """Add `size` in words and `place`, by which a source's documents are shuffled."""
    return documents.withColumn("size", word_count("text")).withColumn(
        "place", F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"), F.col("doc_id").alias("id"), F.col("size").alias("words"))
    )


def _last_places(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: source_of, source_size, target, and for each pass through the source the last place taken."""
    sized = stored(sized.select("doc_id", "source", "size", "place"), "mix-sizes")
    targets = stored(source_targets(sized, weights, share, most), "mix-targets")
    budget = targets.agg(F.max("budget")).first()[0] or 0.0
    wanted = targets.select(F.col("source").alias("source_of"), "source_size", "target")
    buckets = max(1, math.ceil(sized.count() / _ROWS_A_BUCKET))
    bucket = F.floor((F.col("place.shuffled") / F.lit(2.0**64) + 0.5) * buckets)
    queued = stored(
        _running_total(sized.filter("size > 0"), ["source"], bucket, ["place"], "sent")
        .join(broadcast_if_small(wanted), F.col("source").eqNullSafe(F.col("source_of"))).drop("source_of"),
        "mix-queues",
    )
    finish = [(F.lit(p) * F.col("source_size") + F.col("sent")) / F.col("target") for p in range(math.ceil(most))]
    served = queued.select("place", "size", F.explode(F.array(*finish)).alias("finish")).filter("finish < 2")
    served = _running_total(served, [], F.floor(F.col("finish") * buckets), ["finish", "place"], "total")
    last = served.filter(F.col("total") <= F.lit(budget)).agg(F.max("finish")).first()[0] or 0.0
    places = queued.groupBy(F.col("source").alias("of")).agg(
        F.array(*(F.max(F.when(f <= F.lit(last), F.col("place"))) for f in finish)).alias("last_places")
    )
    return stored(
        wanted.join(places, F.col("source_of").eqNullSafe(F.col("of")), "left").drop("of"), "mix-last-places"
    )


def _with_copies(sized: DataFrame, last_places: DataFrame) -> DataFrame:
    taken = F.filter("last_places", lambda last: last.isNotNull() & (F.col("place") <= last))
    return sized.join(
        broadcast_if_small(last_places), F.col("source").eqNullSafe(F.col("source_of"))
    ).withColumn("copies", F.when(F.col("size") > 0, F.coalesce(F.size(taken), F.lit(0))).otherwise(0).cast("long"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    share: float = 1.0,
    most: float = 3.0,
    seed: int = 11,
) -> DataFrame:
    """How often each document enters the mix.

    Takes `doc_id`, `source` and `text`; other columns are ignored. Returns one
    row per input row: doc_id, source, size (words), source_size, target (words
    for its source), copies (0 to `most` rounded up) and taken (size * copies).
    A source whose target exceeds its words is repeated from its start.

    Null or blank texts have size 0 and are never taken; a null source is a
    source; rows with a repeated or null doc_id are documents of their own, and
    repeated rows are taken alike; an empty table gives an empty result. The
    order is a hash of the document id, so reruns agree.
    """
    sized = stored(_sized(documents.select("doc_id", "source", "text"), seed).drop("text"), "mix-documents")
    return _with_copies(sized, _last_places(sized, weights, share, most)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(
    documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, most: float = 3.0, seed: int = 11
) -> DataFrame:
    """The documents that the mix takes, with all their columns and `copies`, how often each is taken.

    A column of that name which the documents already have is replaced. Texts are not shuffled: what decides is one row per source.
    """
    kept = documents.select("doc_id", "source", "text", F.struct(*documents.columns).alias("row"))
    last_places = _last_places(_sized(documents.select("doc_id", "source", "text"), seed), weights, share, most)
    return _with_copies(_sized(kept, seed), last_places).filter("copies > 0").select(
        *(F.col("row").getField(name).alias(name) for name in documents.columns if name.lower() != "copies"), "copies"
    )
