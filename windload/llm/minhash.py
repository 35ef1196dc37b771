"""MinHash fingerprints of documents, and near duplicates found by their bands.

A signature holds, for each of many universal hash functions, the smallest hash
of the text's word shingles. The share of equal places in two signatures
estimates the Jaccard similarity of the texts. A fingerprint keeps one byte of
each place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windload.llm.similar_sets import linked_documents
from windload.llm.storage import stored
from windload.llm.words import mix, shingle_set

HASHES = 128
_random = np.random.default_rng(97)
_FACTORS = _random.integers(1, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 2**62, HASHES, dtype=np.uint64)
_CHUNK = 2048

_NEIGHBOUR_COLUMNS = pa.schema([
    ("part", pa.int32()), ("place", pa.string()), ("doc_id", pa.int64()), ("n_chars", pa.int64()),
    ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()),
    ("near_edited", pa.float64()), ("near_next", pa.float64()), ("text", pa.string()),
])
_NEIGHBOUR_SCHEMA = (
    "part int, place string, doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, "
    "edited_fingerprint binary, near_edited double, near_next double, text string"
)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles; all ones for the empty set."""
    lowest = np.full(HASHES, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), _CHUNK):
        hashed = (shingles[start : start + _CHUNK, None] * _FACTORS + _OFFSETS) >> np.uint64(32)
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    return lowest


def fingerprint(text: str | None, width: int = 5) -> bytes:
    """One byte per hash function; equal for equal texts."""
    return (mix(signature(shingle_set(text, width))) >> np.uint64(56)).astype(np.uint8).tobytes()


def likeness(first: bytes, second: bytes) -> float:
    """Estimated Jaccard similarity of two texts, from 0 to 1, with chance matches taken off."""
    equal = np.mean(np.frombuffer(first, np.uint8) == np.frombuffer(second, np.uint8))
    return float(max(0.0, (equal - 1 / 256) / (255 / 256)))


def band_keys(percent: int):
    """Keys of a shingle set, one per band of its signature, for joining sets that agree on a whole band.

    Bands are as long as they can be while sets at the threshold share none with
    a chance of less than one in ten million.
    """
    chance = percent / 100
    rows = next(r for r in (16, 8, 4, 2, 1) if (1 - chance**r) ** (HASHES // r) < 1e-7 or r == 1)

    def keys(shingles: np.ndarray) -> np.ndarray:
        places = signature(shingles).reshape(-1, rows)
        odd = np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        return mix(mix(places * odd).sum(axis=1, dtype=np.uint64) + np.arange(len(places), dtype=np.uint64))

    return keys


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near duplicates: doc_id, n_shingles and component_id per document.

    Documents that agree on a band of their MinHash signatures are candidates;
    their exact Jaccard similarity decides. Nulls, blank texts, copies and empty
    tables are treated as in `ngram_join.similar_documents`.
    """
    return linked_documents(documents, width, percent, band_keys(percent)).drop("text_hash")


def _edited(text: str, following: str) -> str:
    kept = len(text) - len(text) // 3
    return text[:kept] + following[: len(text) - kept]


def _compared(part: int, place: str, doc_id, text: str, own: bytes, next_text: str | None, next_print: bytes | None) -> dict:
    """A result row, complete only if the next document is given."""
    row = {"part": part, "place": place, "doc_id": doc_id, "n_chars": len(text), "fingerprint": own}
    if next_text is None:
        return row | {"text": text}
    edited = _edited(text, next_text)
    changed = fingerprint(edited)
    return row | {
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "replace")).digest(), "edited_fingerprint": changed,
        "near_edited": likeness(own, changed), "near_next": likeness(own, next_print),
    }


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one after it; the partition's first and last are passed on with their texts."""
    last = None
    for batch in batches:
        rows = []
        for part, doc_id, text in zip(batch.column("part"), batch.column("doc_id"), batch.column("text")):
            part, doc_id, text = part.as_py(), doc_id.as_py(), text.as_py() or ""
            own = fingerprint(text)
            if last is None:
                rows.append({"part": part, "place": "first", "text": text, "fingerprint": own})
            else:
                rows.append(_compared(part, "inside", *last, text, own))
            last = (doc_id, text, own)
        yield pa.RecordBatch.from_pylist(rows, _NEIGHBOUR_COLUMNS)
    if last is not None:
        yield pa.RecordBatch.from_pylist([_compared(part, "last", *last, None, None)], _NEIGHBOUR_COLUMNS)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            done = _compared(row["part"], "inside", row["doc_id"], row["text"], row["fingerprint"], row["next_text"], row["next_print"])
            yield pa.RecordBatch.from_pylist([done], _NEIGHBOUR_COLUMNS)


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The edited copy has its last third (rounded down, in code points) replaced
    by as many code points from the start of the next document in descending
    order of doc_id; after the last comes the first. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hex), near_edited and
    near_next (estimated similarity to the edited copy and to the next document).

    A null text counts as empty, and two empty texts are alike. Rows that share a
    doc_id follow each other by a hash of their texts; a null doc_id comes last.
    A single document is its own next. An empty table gives an empty result;
    other columns are ignored.

    Texts are shuffled once, into ranges of doc_id. Only the first and last
    document of each range meet outside it.
    """
    ranged = (
        documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(F.col("doc_id").desc_nulls_last(), F.col("tie"))
        .sortWithinPartitions(F.col("doc_id").desc_nulls_last(), "tie")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    compared = stored(ranged.mapInArrow(_in_order, _NEIGHBOUR_SCHEMA), "neighbours")
    firsts = compared.filter("place = 'first'").select(F.col("part").alias("at"), F.col("text").alias("next_text"), F.col("fingerprint").alias("next_print"))
    order = Window.orderBy("part")
    follows = compared.filter("place = 'first'").select(
        F.col("part").alias("of"),
        F.coalesce(F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("next_part"),
    )
    bridged = (
        compared.filter("place = 'last'").select("part", "doc_id", "text", "fingerprint")
        .join(follows, F.col("part") == F.col("of")).join(firsts, F.col("next_part") == F.col("at"))
        .select("part", "doc_id", "text", "fingerprint", "next_text", "next_print")
        .mapInArrow(_across, _NEIGHBOUR_SCHEMA)
    )
    return compared.filter("place = 'inside'").unionByName(bridged).select(
        "doc_id", "n_chars", F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
        F.lower(F.hex("fingerprint")).alias("fingerprint"), F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )
