"""Codes and clusters of vectors equal plain loops over exact whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from windload.llm import queries
from windload.llm.centroids import cluster_vectors, nearest_centroids
from windload.llm.vector_codes import compress_vectors
from windload.llm.vectors import LARGEST, squared_distances, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, salt string, entry string, part string, cluster string"


def _table(spark, vectors, first=0):
    extra = ("theirs",) * 4
    return spark.createDataFrame([(first + i, v, None if i % 7 == 3 else i % 3, *extra) for i, v in enumerate(vectors)], SCHEMA)


def _random_vectors(n, length, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.3, (9, length))
    return (centres[rng.integers(0, 9, n)] + rng.normal(0, 0.05, (n, length))).astype(np.float32).tolist()


def _whole(vectors, scale):
    return [[math.floor(float(np.float32(x)) * scale) for x in v] for v in vectors]


def _nearest(vector, entries):
    return min((sum((a - b) ** 2 for a, b in zip(vector, entry)), i) for i, entry in enumerate(entries))


def _lloyd(vectors, entries, rounds):
    entries = [list(e) for e in entries]
    for _ in range(rounds):
        held = {}
        for v in vectors:
            held.setdefault(_nearest(v, entries)[1], []).append(v)
        for i, members in held.items():
            entries[i] = [sum(column) // len(members) for column in zip(*members)]
    return entries


def test_codes_equal_plain_rounds(spark):
    vectors = _random_vectors(150, 8)
    vectors[20:50] = [vectors[20]] * 30
    odd = [None, [], [1.0, None] * 4, [math.nan] * 8, [math.inf] * 8, [0.5] * 4, [0.5] * 7]
    found = compress_vectors(_table(spark, vectors).unionByName(_table(spark, odd, 1000)).repartition(5), parts=4, entries=12, rounds=3)
    whole = _whole(vectors, 1024)
    want_codes, want_errors = [""] * len(whole), [0] * len(whole)
    for part in range(4):
        pieces = [v[2 * part : 2 * part + 2] for v in whole]
        entries = _lloyd(pieces, pieces[:12], 3)
        assert found.codebooks[part].tolist() == entries
        for i, piece in enumerate(pieces):
            error, entry = _nearest(piece, entries)
            want_codes[i] += f"{entry:02x}"
            want_errors[i] += error
    got = {r.vec_id: r for r in found.codes.collect()}
    assert sorted(got) == list(range(len(whole)))
    assert ["".join(f"{e:02x}" for e in got[i].code) for i in range(len(whole))] == want_codes
    assert [got[i].error for i in range(len(whole))] == want_errors
    assert got[3].label is None and got[4].label == 1


def test_clusters_equal_plain_rounds(spark):
    vectors = _random_vectors(120, 6, seed=2)
    vectors[10:30] = [vectors[10]] * 20
    odd = [None, [1.0, None] * 3, [0.5] * 5, [-math.inf] * 6]
    found = cluster_vectors(_table(spark, vectors).unionByName(_table(spark, odd, 1000)).repartition(4), clusters=15, rounds=3, components=6)
    whole = _whole(vectors, 256)
    first = sorted(range(len(whole)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:15]
    centroids = _lloyd(whole, [whole[i] for i in first], 3)
    assert found.centroids.tolist() == centroids
    got = {r.vec_id: (r.distance, r.cluster) for r in found.members.collect()}
    assert got == {i: _nearest(v, centroids) for i, v in enumerate(whole)}


def test_search_skips_distances_and_settles_ties():
    rng = np.random.default_rng(5)
    centroids = rng.integers(-500, 500, (60, 3))
    centroids[40] = centroids[7]
    vectors = np.concatenate([rng.integers(-500, 500, (400, 3)), centroids])
    nearest, distance, computed = nearest_centroids(vectors, centroids)
    assert [(int(d), int(c)) for d, c in zip(distance, nearest)] == [_nearest(v, centroids.tolist()) for v in vectors.tolist()]
    assert nearest[440] == 7 and computed < 0.6 * len(vectors) * len(centroids)


def test_large_components_stay_exact(spark):
    rows = np.array([[LARGEST, -LARGEST, 5], [LARGEST - 1, -LARGEST, 7]])
    assert squared_distances(rows, rows).tolist() == [[0, 5], [5, 0]]
    assert whole_vectors(_table(spark, [[1e30, -1e30, -0.5]]), 2).first().vector == [LARGEST, -LARGEST, -1]


@pytest.mark.parametrize("query", [queries.compress_embeddings, queries.cluster_embeddings])
def test_queries_on_landed_vectors(spark, data_dir, query):
    rows = query(spark, f"{data_dir}/sf0.001").collect()
    assert len({r.vec_id for r in rows}) == len(rows) == spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").count()
    again = query(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(rows) == sorted(again)


def test_empty_and_few_vectors(spark):
    assert compress_vectors(_table(spark, [None])).codes.count() == 0
    assert cluster_vectors(_table(spark, [None])).members.count() == 0
    few = _table(spark, _random_vectors(3, 64))
    assert {r.error for r in compress_vectors(few).codes.collect()} == {0}
    assert {r.distance for r in cluster_vectors(few).members.collect()} == {0}
