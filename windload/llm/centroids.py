"""Clustering vectors around centroids, with an exact search that skips most distances.

For each centroid the others are listed by their distance to it. A search walks
the list of the nearest centroid known so far and changes to another list as soon
as it finds a nearer one. By the triangle inequality, nothing beyond twice the
current distance can be nearer, so the walk ends there. Many vectors walk at once
in numpy. Rows never move: each task sums up its own vectors by cluster.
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


@dataclass(frozen=True)
class Clustering:
    """The centroids (rows of whole numbers) and one row per vector: vec_id, cluster and squared distance."""

    centroids: np.ndarray
    members: DataFrame


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (ties: the smaller number), its squared distance, and how many distances were computed."""
    between = squared_distances(centroids, centroids)
    neighbours = np.argsort(between, axis=1, kind="stable")
    reach = np.take_along_axis(between, neighbours, axis=1)
    nearest, place = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    walking, computed = np.arange(len(vectors)), len(vectors)
    while len(walking):
        walking = walking[place[walking] < len(centroids)]
        walking = walking[reach[nearest[walking], place[walking]] <= 4 * distance[walking]]
        met = neighbours[nearest[walking], place[walking]]
        place[walking] += 1
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        computed += len(rows)
        found = ((vectors[rows] - centroids[met]) ** 2).sum(axis=1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (met < nearest[rows]))
        rows = rows[nearer]
        nearest[rows], distance[rows], place[rows] = met[nearer], found[nearer], 0
    return nearest, distance, computed


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    shared, width = vectors.sparkSession.sparkContext.broadcast(centroids), centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        sums, counts = np.zeros(known.shape, np.int64), np.zeros(len(known), np.int64)
        for batch in batches:
            rows = as_matrix(batch.column("vector"), width)
            nearest = nearest_centroids(rows, known)[0]
            np.add.at(sums, nearest, rows)
            counts += np.bincount(nearest, minlength=len(known))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": held, "n": counts[held], "total": sums[held].tolist()}, pa.schema(
            [("cluster", pa.int64()), ("n", pa.int64()), ("total", pa.list_(pa.int64()))]
        ))

    partial, centroids = vectors.mapInArrow(add_up, "cluster long, n long, total array<long>"), centroids.copy()
    totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
    for row in totals.collect():
        centroids[row.cluster] = np.array(row.total) // row.n
    return centroids


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256, seed: int = 2
) -> Clustering:
    """Group all vectors around centroids by Lloyd's rounds.

    Takes vec_id and embedding. A component x counts as floor(scale * x). The first
    centroids are the vectors with the smallest SHA-256 of "seed:vec_id". Each round
    gives every vector its nearest centroid (ties: the smaller number) and moves the
    centroids to the mean of their vectors, rounded down; then vectors are assigned
    once more.

    Rows without a usable vector of `components` components are left out (see
    `whole_vectors`). Rows that repeat a vec_id count as vectors of their own, and
    null ones cannot be first centroids before others are. Fewer vectors than
    `clusters` make as many centroids. An empty table gives an empty result; other
    columns are ignored.
    """
    kept = stored(whole_vectors(vectors, scale).filter(F.size("vector") == components).select("vec_id", "vector"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        centroids = _moved(kept, centroids)
    shared = kept.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest, distance, _ = nearest_centroids(as_matrix(batch.column("vector"), components), shared.value)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return Clustering(centroids, kept.mapInArrow(assign, "vec_id long, cluster int, distance long"))
