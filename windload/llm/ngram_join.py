"""Similarity join of documents on word n-grams.

Which documents can be similar at all follows from sizes. If two sets reach the
threshold, at most d shingles are in only one of them, where d follows from the
smaller size. Deal all shingles into d + 1 parts by hash: at least one part is
then equal in both. So documents that share no part are discarded unseen, and
the rest are multiplied block by block (`similar_sets`). No link is lost.

Below a threshold of EXACT_PERCENT the parts hold so few shingles that unrelated
documents share them. There, bands of MinHash signatures choose the candidates,
and a link is missed with a chance of less than one in ten million.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windload.llm.minhash import band_keys
from windload.llm.similar_sets import linked_documents
from windload.llm.storage import broadcast_if_small, stored
from windload.llm.words import mix

EXACT_PERCENT = 88


def _size_class(n: int, percent: int) -> tuple[int, int, int, int]:
    """Number and largest size of the class of sets of size n, then of the class below."""
    number, low, below = 0, 1, 0
    while True:
        high = low * 100 // percent
        if n <= high:
            return number, high, number - 1, below
        number, low, below = number + 1, high + 1, high


def part_keys(percent: int):
    """Keys of a shingle set, of which any two sets that reach the threshold share one.

    A set has the keys of its size class and of the class below, where a smaller
    partner may be. Sets so small that only equal ones reach the threshold have none.
    """

    def keys(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        if n * 100 < percent * (n + 1):
            return np.empty(0, np.uint64)
        found, spread = [], mix(shingles)
        number, high, number_below, high_below = _size_class(n, percent)
        for size_class, largest in ((number, high), (number_below, high_below)):
            if size_class < 0:
                continue
            parts = largest * (100 - percent) // percent + 1
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, (spread % np.uint64(parts)).astype(np.int64), shingles)
            found.append(mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64((size_class + 1) << 32))))
        return np.concatenate(found)

    return keys


def _keys(percent: int):
    return part_keys(percent) if percent >= EXACT_PERCENT else band_keys(percent)


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of high Jaccard similarity.

    Two documents link when 100 * intersection >= percent * union of their sets
    of distinct `width`-word shingles. A text with fewer words is one shingle.
    Takes doc_id and text; returns one row per input row: doc_id, n_shingles and
    component_id, the smallest doc_id that links lead to, the row's own included.

    A null, empty or blank text has no shingles and links with nothing. Copies
    and repeated rows share a component. Texts of any length are used whole. An
    empty table gives an empty result; other columns are ignored.
    """
    return linked_documents(documents, width, percent, _keys(percent)).drop("text_hash")


def distinct_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates, with all their columns.

    Of each group that `similar_documents` finds, the document with the smallest
    doc_id stays, once if it is repeated. Rows without a doc_id or without text
    stay.
    """
    grouped = stored(linked_documents(documents, width, percent, _keys(percent)), "near-duplicates")
    gone = stored(grouped.filter("component_id <> doc_id").select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_text")), "gone")
    text_hash = F.xxhash64(documents["text"])
    same = (documents["doc_id"] == gone["gone_id"]) & (text_hash == gone["gone_text"])
    kept = documents.join(broadcast_if_small(gone), same, "left_anti")
    repeated = grouped.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("doc_id", "component_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    # Rows that share a doc_id may share a text too: number them and keep the first.
    copy = F.row_number().over(Window.partitionBy("doc_id", text_hash).orderBy(F.length("text")))
    single = F.col("doc_id").isNull() | F.col("text").isNull()
    return kept.select(F.struct("*").alias("row"), F.when(single, 1).otherwise(copy).alias("number")).filter("number = 1").select("row.*")
