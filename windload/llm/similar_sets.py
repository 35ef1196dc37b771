"""Documents linked by the Jaccard similarity of their word shingles.

Two ways of finding candidates (`ngram_join` and `minhash`) share what follows
here. Documents with equal shingle sets count once. Sets that share a candidate
key form clusters. Unrelated sets can be chained into a large one, so large ones
are split where no rare shingle is shared. Clusters are dealt into blocks of
bounded size, and in each block one sparse matrix product of document by shingle
incidence gives all overlaps. Only links that connect something leave a block, so rows stay in
proportion to documents however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windload.llm.components import connected_components
from windload.llm.hot_keys import join_counted
from windload.llm.storage import broadcast_if_small, stored
from windload.llm.words import mix, shingle_set

BLOCK_SETS = 1024
BLOCK_SHINGLES = 1_000_000
_DENSE = 48

_SET_COLUMNS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64())])
_KEY_COLUMNS = pa.schema([("key", pa.int64()), ("set_id", pa.int64())])
_LINK_COLUMNS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def set_hash(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set of shingles; null for the empty set."""
    if not len(shingles):
        return None
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, n_shingles (size of the set) and set_id (equal for equal sets) per document."""

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names = [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                names.append(set_hash(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], schema=_SET_COLUMNS
            )

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        name_sets, "doc_id long, text_hash long, n_shingles long, set_id long"
    )


def candidate_keys(documents: DataFrame, width: int, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(key, set_id) for each key of each distinct set; `keys` maps sorted shingles to uint64 keys.

    A set that occurs often gives its keys once per input partition, not once per copy.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found, owners, rows = [], [], 0
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                name = set_hash(shingles)
                if name is None or name in seen:
                    continue
                seen.add(name)
                found.append(keys(shingles).view(np.int64))
                owners.append(np.full(len(found[-1]), name))
                rows += len(found[-1])
                if rows > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))], schema=_KEY_COLUMNS)
                    found, owners, rows = [], [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))], schema=_KEY_COLUMNS)

    return documents.select("text").mapInArrow(emit, "key long, set_id long")


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union, as a boolean matrix.

    The incidence matrix is multiplied with its transpose. Shingles of few sets
    add to the counts pair by pair; those of many sets are multiplied as dense
    blocks. Sets are in order of size, so each block of rows meets only columns
    whose size allows a link. `sets` must be in order of size.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    owners = np.repeat(np.arange(n), sizes)
    shingles = np.concatenate(sets) if n else np.empty(0, np.uint64)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    starts = np.flatnonzero(np.diff(shingles, prepend=~shingles[:1]) != 0) if len(shingles) else np.empty(0, np.int64)
    counts = np.diff(starts, append=len(shingles))
    total = np.zeros((n, n), np.int32)
    for count in range(2, _DENSE):
        columns = starts[counts == count]
        first, second = np.triu_indices(count, 1)
        for part in range(0, len(columns), max(1, (1 << 21) // len(first))):
            rows = owners[columns[part : part + max(1, (1 << 21) // len(first)), None] + np.arange(count)]
            a, b = rows[:, first].ravel(), rows[:, second].ravel()
            near = sizes[a] * 100 >= sizes[b] * percent
            np.add.at(total.reshape(-1), a[near] * n + b[near], 1)
    dense = np.flatnonzero(counts >= _DENSE)
    for part in range(0, len(dense), 4096):
        columns = dense[part : part + 4096]
        incidence = np.zeros((n, len(columns)), np.float32)
        rows = np.concatenate([owners[starts[c] : starts[c] + counts[c]] for c in columns])
        incidence[rows, np.repeat(np.arange(len(columns)), counts[columns])] = 1
        for low in range(0, n, 256):
            high = min(n, low + 256)
            reach = int(np.searchsorted(sizes * percent, sizes[high - 1] * 100, side="right"))
            total[low:high, low:reach] += (incidence[low:high] @ incidence[low:reach].T).astype(np.int32)
    both = sizes[:, None] + sizes[None, :]
    linked = np.triu((100 + percent) * total.astype(np.int64) >= percent * both, 1)
    return linked | linked.T


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """For each connected group of a symmetric matrix, one link from every member to its first."""
    links, open_rows = [], np.ones(len(linked), bool)
    for first in np.flatnonzero(linked.any(axis=1)):
        if not open_rows[first]:
            continue
        group = np.zeros(len(linked), bool)
        front = np.array([first])
        while len(front):
            group[front] = True
            front = np.flatnonzero(linked[front].any(axis=0) & ~group)
        open_rows &= ~group
        links += [(int(member), int(first)) for member in np.flatnonzero(group) if member != first]
    return links


def _block_links(width: int, percent: int):
    def link(block: pa.Table) -> pa.Table:
        sets = {}
        for name, text in zip(block.column("set_id"), block.column("text")):
            shingles = shingle_set(text.as_py(), width)
            if set_hash(shingles) == name.as_py():  # a repeated doc_id may bring another text
                sets[name.as_py()] = shingles
        names = sorted(sets, key=lambda name: (len(sets[name]), name))
        found = spanning_links(overlaps([sets[name] for name in names], percent))
        return pa.Table.from_pylist([{"a": names[a], "b": names[b]} for a, b in found], schema=_LINK_COLUMNS)

    return link


def _with_texts(documents: DataFrame, sets: DataFrame) -> DataFrame:
    """`sets` (doc_id and text_hash of a document that has the set) with that document's text."""
    texts = documents.select(F.col("doc_id").cast("long").alias("text_id"), F.xxhash64("text").alias("hash_of_text"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("text_id")) & (F.col("text_hash") == F.col("hash_of_text"))
    return sets.join(texts, same).drop("text_id", "hash_of_text")


def _links_in_blocks(documents: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """`placed` has doc_id, text_hash, set_id, cluster and blocks (an array of block numbers) per set."""
    return stored(
        _with_texts(documents, placed)
        .select("set_id", "text", "cluster", F.explode("blocks").alias("block"))
        .groupBy("cluster", "block").applyInArrow(_block_links(width, percent), "a long, b long"),
        "block-links",
    )


def _blocks() -> Column:
    """How many blocks a group of sets fills."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))


def _sharing(keys: DataFrame, on: list[str]) -> DataFrame:
    """Links (a, b) from each set to the first one that has the same key; `keys` is a stored table with set_id."""
    several = F.min("set_id") < F.max("set_id")
    firsts = keys.groupBy(*on).agg(F.count("*").alias("n"), F.min("set_id").alias("b"), several.alias("several")).filter("several").drop("several")
    return join_counted(keys, stored(firsts, "shared-keys"), on).select(F.col("set_id").alias("a"), "b")


def _split_clusters(documents: DataFrame, clustered: DataFrame, width: int, percent: int) -> DataFrame:
    """`clustered` with clusters of several blocks split into parts that no link can join.

    A set of n shingles shares at least percent * n / 100 of them with any set it
    links to. So if all order their shingles alike, two linked sets share one of the
    first n - percent * n / 100 + 1. The order here is by how many sets of the
    cluster have a shingle, rare ones first: what many texts have in common (phrases,
    a site's template) joins nothing, and most sets stand alone afterwards.
    """
    large = stored(clustered.groupBy(F.col("cluster").alias("of")).agg(_blocks().alias("n_blocks")).filter("n_blocks > 2").select("of"), "large-clusters")
    if large.isEmpty():
        return clustered

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            for row, (cluster, name, text) in enumerate(zip(*batch.columns), 1):
                shingles = shingle_set(text.as_py(), width).view(np.int64)
                found.append((np.full(len(shingles), cluster.as_py()), shingles, np.full(len(shingles), name.as_py())))
                rows += len(shingles)
                if rows > 1 << 19 or row == len(batch):
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], names=["cluster", "shingle", "set_id"])
                    found, rows = [], 0

    members = stored(clustered.join(broadcast_if_small(large), F.col("cluster") == F.col("of")).drop("of"), "large-cluster-sets")
    texts = _with_texts(documents, members).select("cluster", "set_id", "text")
    found = stored(texts.mapInArrow(emit, "cluster long, shingle long, set_id long"), "set-shingles")
    counts = stored(found.groupBy("cluster", "shingle").agg(F.count("*").alias("n")).filter("n > 1"), "shingle-counts")
    shared = join_counted(found, counts, ["cluster", "shingle"]).groupBy("set_id").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("shared"))
    # Shingles of no other set come first and join nothing; the rest of the first ones are keys.
    alone = F.col("n_shingles") - F.size("shared")
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    keys = members.join(shared, "set_id").select(
        "cluster", "set_id", F.explode(F.slice("shared", 1, F.greatest(first - alone, F.lit(0)).cast("int"))).alias("key")
    ).select("cluster", F.col("key.shingle").alias("shingle"), "set_id")
    parts = connected_components(_sharing(stored(keys, "rare-shingles"), ["cluster", "shingle"]))
    split = members.join(parts, F.col("set_id") == F.col("node")).select(*[c for c in clustered.columns if c != "cluster"], F.col("component").alias("cluster"))
    return stored(clustered.join(broadcast_if_small(large), F.col("cluster") == F.col("of"), "left_anti").unionByName(split), "split-clusters")


def _verified_links(documents: DataFrame, clustered: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among the sets of each cluster; `clustered` has set_id, doc_id, text_hash, n_shingles and cluster."""
    clusters = stored(clustered.groupBy(F.col("cluster").alias("of")).agg(_blocks().alias("n_blocks"), F.count("*").alias("n")), "clusters")
    total = clustered.agg(_blocks()).first()[0] or 1
    joined = clustered.join(clusters, F.col("cluster") == F.col("of")).withColumn(
        "own", F.pmod(F.xxhash64("set_id"), F.col("n_blocks"))
    )
    # Small clusters share blocks. A larger one is dealt into several; the first
    # of them meets every other.
    shared = F.array(F.pmod(F.xxhash64("cluster"), F.lit(2 * total)))
    with_first = F.when(F.col("own") == 0, F.expr("sequence(1L, n_blocks - 1)")).otherwise(F.array("own"))
    small = F.col("n_blocks") == 1
    links = _links_in_blocks(
        documents,
        joined.select(
            "doc_id", "text_hash", "set_id", F.when(small, F.lit(0)).otherwise(F.col("cluster")).alias("cluster"),
            F.when(small, shared).otherwise(with_first).alias("blocks"),
        ),
        width, percent,
    )
    large = joined.filter("n_blocks > 2")
    if large.isEmpty():
        return links
    # What did not join the largest group of its cluster meets all blocks of it.
    found = connected_components(links)
    grouped = stored(
        large.join(found, F.col("set_id") == F.col("node"), "left")
        .select("doc_id", "text_hash", "set_id", "n_shingles", "cluster", "n_blocks", "own", F.coalesce("component", "set_id").alias("part")),
        "cluster-parts",
    )
    main = grouped.groupBy("cluster", "part").agg(F.count("*").alias("n")).groupBy(F.col("cluster").alias("of")).agg(
        F.max_by("part", F.struct("n", "part")).alias("main")
    )
    marked = grouped.join(main, F.col("cluster") == F.col("of")).withColumn("apart", F.col("part") != F.col("main")).drop("of")
    apart = marked.filter("apart").groupBy(F.col("cluster").alias("of")).agg(_blocks().alias("n_apart"))
    dealt = marked.join(apart, F.col("cluster") == F.col("of"))
    slot = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("n_apart"))
    whole = F.transform(F.expr("sequence(0L, n_apart - 1)"), lambda s: s * F.col("n_blocks") + F.col("own"))
    across = F.transform(F.expr("sequence(0L, n_blocks - 1)"), lambda b: slot * F.col("n_blocks") + b)
    rest = _links_in_blocks(
        documents,
        dealt.select(
            "doc_id", "text_hash", "set_id", "cluster",
            F.when(F.col("apart"), F.array_distinct(F.concat(whole, across))).otherwise(whole).alias("blocks"),
        ),
        width, percent,
    )
    return links.unionByName(rest)


def linked_documents(
    documents: DataFrame, width: int, percent: int, keys: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id per document; see `ngram_join.similar_documents`."""
    sets = stored(shingle_sets(documents, width), "shingle-sets")
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "text_hash"))
    members = stored(
        sets.filter("set_id IS NOT NULL").groupBy("set_id").agg(first.alias("first"), F.first("n_shingles").alias("n_shingles"))
        .select("set_id", "first.doc_id", "first.text_hash", "n_shingles"),
        "distinct-sets",
    )
    clusters = connected_components(_sharing(stored(candidate_keys(documents, width, keys), "candidate-keys"), ["key"]))
    clustered = stored(
        members.join(clusters, F.col("set_id") == F.col("node")).select("set_id", "doc_id", "text_hash", "n_shingles", F.col("component").alias("cluster")),
        "clustered-sets",
    )
    clustered = _split_clusters(documents, clustered, width, percent)
    groups = connected_components(_verified_links(documents, clustered, width, percent))
    rooted = members.join(groups, F.col("set_id") == F.col("node"), "left").select(
        F.col("set_id").alias("member"), "doc_id", F.coalesce("component", "set_id").alias("root")
    )
    lowest = rooted.groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("component_id"))
    named = stored(rooted.join(lowest, F.col("root") == F.col("of")).select("member", "component_id"), "components")
    return sets.join(named, F.col("set_id") == F.col("member"), "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
