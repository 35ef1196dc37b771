"""Compressing vectors to one byte per part (product quantisation), exactly reproducible.

Vectors are cut into equal parts, and each part position has a codebook that
Lloyd's rounds improve. The parts stay where they are: they lie partitioned by
their position, their codebook entry and a salt, and each round every partition
sums up the members it holds. Only parts that changed their entry move, to the
partition of the new one. A popular entry is spread over many partitions by the
salt, and what reaches the driver is one sum per entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.llm.storage import stored
from windload.llm.vectors import as_matrix, squared_distances, whole_vectors

OWNED_ROWS = 100_000


@dataclass(frozen=True)
class VectorCodes:
    """The codebooks (part position, entry, component) and one row per vector: vec_id, label, code and error."""

    codebooks: np.ndarray
    codes: DataFrame


def _comparable(vectors: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """The vectors that can be cut into equal parts and are as long as the first of them, and the length of a part."""
    vectors = vectors.filter(F.size("vector") % parts == 0)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    length = first[0] if first else parts
    return vectors.filter(F.size("vector") == length), length // parts


def _assigned(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The members with their nearest entry, and whether it is a new one."""
    shared = members.sparkSession.sparkContext.broadcast(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            positions, before = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
            parts, nearest = as_matrix(batch.column("part"), books.shape[2]), np.zeros(len(batch), np.int32)
            for position in np.unique(positions):
                at = positions == position
                nearest[at] = squared_distances(parts[at], books[position]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("position"), pa.array(nearest), batch.column("salt"), batch.column("part"), pa.array(nearest != before)],
                names=["position", "entry", "salt", "part", "moved"],
            )

    return members.mapInArrow(assign, "position int, entry int, salt int, part array<int>, moved boolean")


def _updated(codebooks: np.ndarray, members: DataFrame) -> np.ndarray:
    """Each entry as the mean of its members, rounded down; entries without members stay."""
    width, codebooks = codebooks.shape[2], codebooks.copy()
    sums = members.groupBy("position", "entry").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("part")[i]) for i in range(width)]).alias("total"))
    for row in sums.collect():
        codebooks[row.position, row.entry] = np.array(row.total) // row.n
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> VectorCodes:
    """Train a codebook per part position and encode every vector with it.

    Takes vec_id, embedding and, if it is there, label. A component x counts as
    floor(scale * x). The codebooks start as the parts of the vectors with the
    smallest vec_id. Each round gives every part its nearest entry (ties: the lower
    one) and replaces each entry by the mean of its parts, rounded down. `code`
    lists a vector's entries in part order; `error` is the sum of the squared
    distances to them.

    Rows without a usable vector are left out (see `whole_vectors`), as are those
    whose length differs from that of the smallest vec_id or isn't a multiple of
    `parts`. Rows that repeat a vec_id count as vectors of their own, null ones come
    last. An empty table gives an empty result; other columns are ignored.
    """
    kept, width = _comparable(stored(whole_vectors(vectors, scale), "vectors"), parts)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([row.vector for row in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    salts = kept.count() // OWNED_ROWS + 1
    pieces = F.array(*[F.slice("vector", i * width + 1, width) for i in range(parts)])
    members = kept.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"), F.posexplode(pieces).alias("position", "part")
    ).withColumn("entry", F.lit(-1))
    for _ in range(rounds if first else 0):
        assigned = stored(_assigned(members, codebooks), "members")
        arrived = stored(assigned.filter("moved").repartition("position", "entry", "salt"), "moved-members")
        members = assigned.filter("NOT moved").unionByName(arrived)
        codebooks = _updated(codebooks, members)
    return VectorCodes(codebooks, _encoded(kept, codebooks))


def _encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        parts, _, width = books.shape
        for batch in batches:
            rows = as_matrix(batch.column("vector"), parts * width)
            code, error = np.zeros((len(rows), parts), np.int32), np.zeros(len(rows), np.int64)
            for i in range(parts if len(rows) else 0):
                distances = squared_distances(rows[:, i * width : (i + 1) * width], books[i])
                code[:, i] = distances.argmin(axis=1)
                error += distances.min(axis=1)
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts), pa.array(code.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(error)], names=["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(encode, f"vec_id long, label {label}, code array<int>, error long")
