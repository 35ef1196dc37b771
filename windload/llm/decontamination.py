"""Finding benchmark items in documents, edited ones too.

Edit distance is hard to search by, so windows of words are embedded by a random
walk: at each step the walk emits the word it stands on, and the word and the
step decide whether it moves on. Two windows that differ by a few edits soon
walk in step again, so their emitted sequences agree in most places. Comparing
a few sampled places finds such pairs; this is repeated with other walks until
the wanted recall is reached. A final alignment gives the exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.llm.storage import stored
from windload.llm.words import mix, shingle_hashes, word_hashes

_SAMPLED = 4
_BATCH_WORDS = 400_000
_MAP_BITS = 20
ITEMS_AT_ONCE = 20_000
LEAST_WORDS = 8

_MATCH_COLUMNS = pa.schema([
    ("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64()),
])


def _folded_words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower())


def _window(n: int) -> int:
    """Window length for an item of n words: the largest power of two that fits in twice.

    Windows of documents start every half window, so a stretch of one and a half
    windows without edits holds one that equals a window of the item.
    """
    return 1 << int(math.log2(n / 2))


@dataclass(frozen=True)
class Walk:
    """One random walk over windows of `size` words, and the steps at which it is sampled."""

    size: int
    factors: np.ndarray
    sampled: tuple[int, ...]

    def keys(self, words: np.ndarray, starts: np.ndarray, first_seen: np.ndarray | None = None):
        """Windows (as positions in `starts`) and the key of their sampled words.

        With `first_seen`, a map of hashed first samples, windows whose first
        sampled word occurs in no item are dropped as soon as it is known.
        """
        alive, at = np.arange(len(starts)), starts.copy()
        last, key = starts + self.size - 1, np.zeros(len(starts), np.uint64)
        for step in range(self.sampled[-1] + 1):
            symbols = words[at]
            if step in self.sampled:
                if first_seen is not None and step == self.sampled[0]:
                    kept = first_seen[symbols >> np.uint64(64 - _MAP_BITS)]
                    alive, at, last, key, symbols = alive[kept], at[kept], last[kept], key[kept], symbols[kept]
                key = (key ^ symbols) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step + 1)
            at += ((symbols * self.factors[step]) >> np.uint64(63)).astype(np.int64)
            np.minimum(at, last, out=at)
        return alive, mix(key)


def walk_agreement(walk: Walk, words: np.ndarray, at: np.ndarray, others: np.ndarray, other_at: np.ndarray) -> np.ndarray:
    """Share of steps at which walks over pairs of windows, starting at `at` and `other_at`, emit the same word."""
    ends, other_ends, equal = at + walk.size - 1, other_at + walk.size - 1, np.zeros(len(at))
    for factor in walk.factors:
        word, other = words[at], others[other_at]
        equal += word == other
        at = np.minimum(at + ((word * factor) >> np.uint64(63)).astype(np.int64), ends)
        other_at = np.minimum(other_at + ((other * factor) >> np.uint64(63)).astype(np.int64), other_ends)
    return equal / len(walk.factors)


@dataclass(frozen=True)
class Index:
    """Items as word hashes laid end to end, and for each walk the words it may see first and its sorted keys with their windows.

    `short` has the items of fewer than LEAST_WORDS words by length: their sorted hashes, and their ids in the same order.
    """

    ids: list[int]
    words: np.ndarray
    ends: np.ndarray
    similarity: float
    tables: list[tuple[Walk, np.ndarray, np.ndarray, np.ndarray]]
    short: dict[int, tuple[np.ndarray, list[int]]]


def build_index(items: list[tuple[int, str]], similarity: float, recall: float) -> Index:
    """Index items so that a window as similar as `similarity` is met with probability `recall`.

    Items of fewer than LEAST_WORDS words are too short to be recognised when edited; they are matched as they are.
    """
    hashed = [(i, _folded_words(text)) for i, text in items]
    known = [(i, words) for i, words in hashed if len(words) >= LEAST_WORDS]
    short = {}
    for length in {len(words) for _, words in hashed if 0 < len(words) < LEAST_WORDS}:
        found = sorted((int(shingle_hashes(words, length)[0]), i) for i, words in hashed if len(words) == length)
        short[length] = np.array([key for key, _ in found], np.uint64), [i for _, i in found]
    repeats = math.ceil(math.log(1 - recall) / math.log(1 - similarity**_SAMPLED))
    random, tables = np.random.default_rng(41), []
    lengths = np.array([len(words) for _, words in known], np.int64)
    ends, words = np.cumsum(lengths), np.concatenate([np.empty(0, np.uint64), *(words for _, words in known)])
    sizes = np.array([_window(n) for n in lengths], np.int64)
    for size in np.unique(sizes):
        starts = np.concatenate([np.arange(end - n, end - size + 1) for end, n in zip(ends[sizes == size], lengths[sizes == size])])
        for _ in range(repeats):
            steps = 2 * int(size)
            sampled = tuple(int(s) for s in np.sort(random.choice(steps, _SAMPLED, replace=False)))
            walk = Walk(int(size), random.integers(1, 2**62, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1), sampled)
            _, keys = walk.keys(words, starts)
            seen = np.zeros(1 << _MAP_BITS, bool)
            seen[_first_samples(walk, words, starts) >> np.uint64(64 - _MAP_BITS)] = True
            order = np.argsort(keys, kind="stable")
            tables.append((walk, seen, keys[order], starts[order]))
    return Index([i for i, _ in known], words, ends, similarity, tables, short)


def _first_samples(walk: Walk, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    at = starts.copy()
    for step in range(walk.sampled[0]):
        at += ((words[at] * walk.factors[step]) >> np.uint64(63)).astype(np.int64)
        np.minimum(at, starts + walk.size - 1, out=at)
    return words[at]


def aligned_edits(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits that turn the item into some stretch of the region, and the stretch (start, end)."""
    places = np.arange(len(region) + 1)
    cost, origin = np.zeros(len(region) + 1, np.int64), places.copy()
    for word in item:
        ahead = np.minimum(cost[1:] + 1, cost[:-1] + (region != word))
        from_left = np.where(cost[:-1] + (region != word) <= cost[1:] + 1, origin[:-1], origin[1:])
        fresh, source = np.concatenate([[cost[0] + 1], ahead]), np.concatenate([[origin[0]], from_left])
        # Words that only the region has cost one each: a running minimum of cost - place.
        best = np.minimum.accumulate((fresh - places) * (len(places) + 1) + places)
        holder = best % (len(places) + 1)
        cost, origin = fresh[holder] + places - holder, source[holder]
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end


def _short_items(index: Index, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, int]]:
    for text, words in enumerate(texts):
        for length, (keys, ids) in index.short.items():
            if len(words) < length:
                continue
            found, first = np.unique(shingle_hashes(words, length), return_index=True)
            low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
            for at in np.flatnonzero(high > low):
                for item in range(low[at], high[at]):
                    yield text, ids[item], int(first[at]), length, 0


def find_items(index: Index, texts: list[np.ndarray], most_edits: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, first word, words, edits) for each item found in a list of word-hash arrays; at most one per pair."""
    yield from _short_items(index, texts)
    ends = np.cumsum([len(words) for words in texts])
    words = np.concatenate(texts) if texts else np.empty(0, np.uint64)
    begins, candidates, grids = ends - [len(t) for t in texts], set(), {}
    for walk, seen, keys, windows in index.tables:
        if walk.size not in grids:
            grids[walk.size] = np.concatenate([np.arange(b, e - walk.size + 1, walk.size // 2) for b, e in zip(begins, ends)])
        starts = grids[walk.size]
        if not len(starts):
            continue
        alive, found = walk.keys(words, starts, seen)
        low, high = np.searchsorted(keys, found, "left"), np.searchsorted(keys, found, "right")
        met = np.repeat(starts[alive], high - low)
        window = windows[np.arange(len(met)) + np.repeat(low - np.cumsum(high - low) + (high - low), high - low)]
        near = walk_agreement(walk, words, met, index.words, window) >= index.similarity
        met, window = met[near], window[near]
        item, text = np.searchsorted(index.ends, window, "right"), np.searchsorted(ends, met, "right")
        offset = window - np.r_[0, index.ends][item]
        candidates.update(zip(text.tolist(), item.tolist(), (met - offset - begins[text]).tolist()))
    done = set()
    for text, k, start in sorted(candidates):
        if (text, k) in done:
            continue
        item = index.words[index.ends[k - 1] if k else 0 : index.ends[k]]
        allowed = int(len(item) * most_edits)
        begin = max(0, start - allowed)
        region = texts[text][begin : max(0, start) + len(item) + allowed]
        if len(set(item.tolist()).difference(region.tolist())) > allowed:  # each missing word takes an edit
            continue
        edits, first, end = aligned_edits(item, region)
        if edits <= allowed:
            done.add((text, k))
            yield text, index.ids[k], begin + first, end - first, edits


def _in_batches(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Word hashes of the texts of a column, some at a time, with the position of the first."""
    part, first, size = [], 0, 0
    for i, text in enumerate(column):
        part.append(_folded_words(text.as_py()))
        size += len(part[-1])
        if size >= _BATCH_WORDS:
            yield first, part
            part, first, size = [], i + 1, 0
    yield first, part


def _indexes(benchmark: DataFrame, similarity: float, recall: float) -> list:
    """Broadcast indexes, each of about ITEMS_AT_ONCE items. A larger benchmark takes more of them, and a task holds one at a time."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL").distinct()
    rounds = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds))
    return [
        context.broadcast(build_index([tuple(row) for row in items.filter(part == r).collect()], similarity, recall))
        for r in range(rounds)
    ]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, most_edits: float = 0.2, similarity: float = 0.7, recall: float = 0.95
) -> DataFrame:
    """Every benchmark item that occurs in a document, in full but for some edits.

    `benchmark` has item_id and text. Returns doc_id, item_id, first_word,
    n_words (where in the document) and edits (word insertions, deletions and
    replacements), one row per document and item, if edits are at most
    `most_edits` of the item's words. Case and white space do not count.
    Items of fewer than LEAST_WORDS words are found only without edits.

    `similarity` is the share of walk steps that a window with edits keeps, and
    `recall` the chance to meet such a window; a passage with a window free of
    edits is always found. Null or blank texts match nothing; repeated rows
    match alike; empty tables give an empty result; other columns are ignored.
    """

    def finder(index):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for first, texts in _in_batches(batch.column("text")):
                    for text, *match in find_items(index.value, texts, most_edits):
                        rows.append(dict(zip(_MATCH_COLUMNS.names, (batch.column("doc_id")[first + text].as_py(), *match))))
                yield pa.RecordBatch.from_pylist(rows, _MATCH_COLUMNS)

        return find

    texts, schema = documents.select(F.col("doc_id").cast("long"), "text"), "doc_id long, item_id long, first_word long, n_words long, edits long"
    found = [texts.mapInArrow(finder(index), schema) for index in _indexes(benchmark, similarity, recall)]
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, most_edits: float = 0.2, similarity: float = 0.7, recall: float = 0.95
) -> DataFrame:
    """The documents in which `find_contamination` finds nothing, with all their columns."""

    def keeper(index):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for first, texts in _in_batches(batch.column("text")):
                    clean[[first + text for text, *_ in find_items(index.value, texts, most_edits)]] = False
                yield batch.filter(pa.array(clean))

        return keep

    first, *others = _indexes(benchmark, similarity, recall)
    kept = documents.mapInArrow(keeper(first), documents.schema)
    for index in others:
        kept = stored(kept, "clean-documents").mapInArrow(keeper(index), documents.schema)
    return kept
