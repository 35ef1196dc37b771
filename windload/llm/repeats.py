"""Removing word sequences that other documents have too.

Of every window of consecutive words, the run of a few words with the smallest
hash is its anchor (winnowing), so equal windows have equal anchors, and few
places of a text are anchors at all. Anchors are the seeds: only where one
occurs again is anything compared. A seed is extended to both sides over all
windows that it is the anchor of. Most repeats agree over that whole region, and
one hash per region settles them. Where the surroundings of a seed differ, the
windows around it are compared one by one. Adjoining windows make up the maximal
repeats, which go from all documents but the first that has them.

Groups are never gathered: a region or window knows the first document that has
it from a minimum, taken in part before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.llm.hot_keys import join_counted
from windload.llm.storage import stored
from windload.llm.words import WORD_PATTERN, mix, shingle_hashes, word_hashes

LAST = 2**63 - 1
_ROWS = 1 << 19
_CHARS = 1 << 23
_WORD = re.compile(WORD_PATTERN)


def _hashes_at(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The hash of the `length` words from each start on."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(length):
        total = (total ^ words[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return mix(total)


def seeds(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of `length` words: per anchor its hash, the hash of its region, and the first window and number of windows it is chosen by."""
    if len(words) < length:
        empty = np.empty(0, np.int64)
        return empty.view(np.uint64), empty.view(np.uint64), empty, empty
    short = max(1, length * 2 // 5)
    anchors = shingle_hashes(words, short)
    choices = np.lib.stride_tricks.sliding_window_view(anchors, length - short + 1)
    chosen = choices.argmin(axis=1) + np.arange(len(choices))
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    windows = np.diff(first, append=len(chosen))
    ends = _hashes_at(words, first, length) + np.uint64(3) * _hashes_at(words, first + windows - 1, length)
    return anchors[chosen[first]], mix(ends + windows.astype(np.uint64)), first, windows


def _batches(rows: Iterator[tuple[int, int, list[np.ndarray]]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from (doc, text_hash, columns) per document."""
    parts, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], names=names)

    for doc, text_hash, columns in rows:
        n = len(columns[0])
        if n:
            parts.append([np.full(n, doc), np.full(n, text_hash), *(c.view(np.int64) if c.dtype == np.uint64 else c for c in columns)])
            size += n
        if size > _ROWS:
            yield batch()
            parts, size = [], 0
    if parts:
        yield batch()


def _texts(documents: DataFrame) -> DataFrame:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    return documents.select(doc.alias("doc"), F.xxhash64("text").alias("text_hash"), "text")


def _found_seeds(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc, text_hash, text in zip(*batch.columns):
                    anchor, region, first, windows = seeds(word_hashes(text.as_py(), fold_case=False), length)
                    once = np.unique(region, return_index=True)[1]
                    yield doc.as_py(), text_hash.as_py(), [anchor[once], region[once], first[once].astype(np.int32), windows[once].astype(np.int32)]

        yield from _batches(rows(), ["doc", "text_hash", "anchor", "region", "first", "windows"])

    return texts.mapInArrow(find, "doc long, text_hash long, anchor long, region long, first int, windows int")


def _single_windows(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The hash of every window around the given seeds."""
    around = places.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "windows", "anchor")).alias("around"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for doc, text_hash, text, seeds_here in zip(*batch.columns):
                    first, windows, anchor = (seeds_here.values.field(i).to_numpy() for i in range(3))
                    at = np.arange(windows.sum()) + np.repeat(first - np.cumsum(windows) + windows, windows)
                    window = _hashes_at(word_hashes(text.as_py(), fold_case=False), at, length)
                    yield doc.as_py(), text_hash.as_py(), [np.repeat(anchor, windows), window, at.astype(np.int32)]

        yield from _batches(rows(), ["doc", "text_hash", "anchor", "window", "first"])

    return texts.join(around, ["doc", "text_hash"]).mapInArrow(find, "doc long, text_hash long, anchor long, window long, first int")


def _known_windows(texts: DataFrame, length: int) -> DataFrame:
    """doc, text_hash, first and windows: runs of windows that a document with a smaller doc_id has too."""
    counted = [F.count("*").alias("n"), F.min("doc").alias("first_doc")]
    found = stored(_found_seeds(texts, length), "seeds")
    again = found.groupBy("anchor").agg(*counted, (F.min("region") != F.max("region")).alias("differ")).filter("n > 1")
    met = stored(join_counted(found, stored(again, "repeated-seeds"), ["anchor"]).drop("n"), "met-seeds")
    differing = met.filter("differ").drop("first_doc", "differ")
    regions = stored(differing.groupBy("anchor", "region").agg(*counted), "regions")
    extended = stored(join_counted(differing, regions, ["anchor", "region"]), "extended-seeds")
    single = stored(_single_windows(texts, extended.filter("doc = first_doc"), length), "windows")
    shared = stored(single.groupBy("anchor", "window").agg(*counted).filter("n > 1"), "repeated-windows")
    columns = ["doc", "text_hash", "first", "windows"]
    return (
        met.filter("NOT differ AND doc > first_doc").select(columns)
        .unionByName(extended.filter("doc > first_doc").select(columns))
        .unionByName(join_counted(single, shared, ["anchor", "window"]).filter("doc > first_doc").withColumn("windows", F.lit(1)).select(columns))
    )


def _covered(words: np.ndarray, length: int, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which words lie in the given runs of windows, or in a window that occurs earlier in the same text."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + windows + length - 1, -1)
    if len(words) > length:
        hashes = shingle_hashes(words, length)
        order = np.argsort(hashes, kind="stable")
        later = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        np.add.at(edges, later, 1)
        np.add.at(edges, later + length, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """Every document without the word sequences of `length` words or more that occur earlier.

    A word goes if a window of `length` consecutive words covers it whose words also
    stand, unchanged, in a document with a smaller doc_id or earlier in the same one.
    Takes doc_id and text; returns one row per input row: doc_id, text (the words
    left, joined by a space), n_words and n_removed (words before, and gone), and
    repeats (first_word and n_words of each maximal run that is gone).

    A null, empty or blank text has no words and gives an empty text. Rows that share
    a doc_id take nothing from each other; rows without one come after all others. An
    empty table gives an empty result; other columns are ignored.
    """
    texts = _texts(documents)
    known = _known_windows(texts, length).groupBy("doc", "text_hash").agg(F.collect_set(F.struct("first", "windows")).alias("known"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
            ("repeats", pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
        ])
        for batch in batches:
            rows, size = [], 0
            for doc, text, runs in zip(*(batch.column(name) for name in ("doc", "text", "known"))):
                text, doc = text.as_py() or "", doc.as_py()
                words = _WORD.findall(text)
                first, windows = (runs.values.field(i).to_numpy() for i in range(2)) if runs.is_valid else (np.empty(0, np.int64),) * 2
                gone = _covered(word_hashes(text, fold_case=False), length, first, windows)
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                kept = [word for word, known in zip(words, gone.tolist()) if not known] if len(edges) else words
                rows.append({
                    "doc_id": None if doc == LAST else doc, "text": " ".join(kept), "n_words": len(words), "n_removed": len(words) - len(kept),
                    "repeats": [{"first_word": int(a), "n_words": int(b - a)} for a, b in edges],
                })
                size += len(text)
                if size > _CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return texts.join(known, ["doc", "text_hash"], "left").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long, repeats array<struct<first_word: long, n_words: long>>"
    )
