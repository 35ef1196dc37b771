"""Quality classification of documents by co-training.

Two classifiers see different sides of a document: what it says (character
sequences) and what is known about it (source, language, size and layout). Over
a few rounds each labels the unlabelled documents it is sure of and hands them
to the other as further examples. Both are then calibrated on labelled documents
kept apart, and their log-odds are averaged to score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.llm.words import word_hashes

_GRAM_BUCKETS = 509
_LANG_BUCKETS, _SOURCE_BUCKETS = 8, 32
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_SIGN = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])

_EXAMPLE_COLUMNS = pa.schema([("doc_id", pa.int64()), ("quality", pa.float64()), ("content", pa.binary()), ("metadata", pa.binary())])
_SCORE_COLUMNS = pa.schema([
    ("doc_id", pa.int64()), ("content_score", pa.float64()), ("metadata_score", pa.float64()),
    ("quality_score", pa.float64()), ("accepted", pa.bool_()),
])


def features(text: str | None, lang: str | None, source: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The content view and the metadata view of a document; null for a null or blank text."""
    words = word_hashes(text)
    if not len(words):
        return None
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] * np.uint32(65599) + wide[1:-1] * np.uint32(257) + wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(8)
    counts = np.bincount(grams % np.uint32(_GRAM_BUCKETS), minlength=_GRAM_BUCKETS) / max(1, len(grams))
    repeats = np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0.0
    content = np.concatenate([np.sqrt(counts), [np.sqrt((counts**2).sum()), repeats]])
    lines = int((data == 10).sum()) + 1
    layout = [
        np.log1p(len(data)), np.log1p(lines), np.log1p(len(data) / lines), len(data) / len(words),
        _UPPER[data].mean(), _DIGIT[data].mean(), _SIGN[data].mean(), len(np.unique(words)) / len(words),
        np.log1p(len(words)) * len(np.unique(words)) / len(words),
    ]
    known = np.zeros(_LANG_BUCKETS + _SOURCE_BUCKETS)
    known[zlib.crc32((lang or "").encode()) % _LANG_BUCKETS] = 1
    known[_LANG_BUCKETS + zlib.crc32((source or "").encode()) % _SOURCE_BUCKETS] = 1
    return content.astype(np.float32), np.concatenate([layout, known]).astype(np.float32)


@dataclass(frozen=True)
class View:
    """A calibrated logistic regression: log-odds are (x - mean) / scale @ weights + bias."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights + self.bias, -12, 12)


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _regression(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Logistic regression by Newton steps; the last weight is the constant.

    Sums are taken over some rows at a time, so no further copy of x is held.
    """
    size = x.shape[1] + 1
    weights, ridge = np.zeros(size), np.full(size, penalty)
    ridge[-1] = 1e-6
    for _ in range(12):
        slope, curve = -ridge * weights, np.diag(ridge)
        for start in range(0, len(x), 1024):
            part = np.ones((min(1024, len(x) - start), size))
            part[:, :-1] = x[start : start + 1024]
            p = _chance(np.clip(part @ weights, -30, 30))
            slope += part.T @ (y[start : start + 1024] - p)
            curve += (part * (p * (1 - p) + 1e-6)[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def _fit_view(x: np.ndarray, y: np.ndarray) -> View:
    mean, scale = x.mean(axis=0, dtype=np.float64).astype(np.float32), x.std(axis=0) + np.float32(1e-3)
    weights = _regression((x - mean) / scale, y, penalty=5.0)
    return View(mean, scale, weights[:-1], float(weights[-1]))


def _calibrated(view: View, x: np.ndarray, y: np.ndarray) -> View:
    slope, shift = _regression(view.log_odds(x)[:, None], y, penalty=0.1)
    return View(view.mean, view.scale, view.weights * slope, float(view.bias * slope + shift))


def co_train(
    content: np.ndarray, metadata: np.ndarray, quality: np.ndarray, rounds: int = 3, sure: float = 0.98
) -> tuple[View, View] | None:
    """Fit both views; `quality` is 0, 1 or NaN where unknown. Null unless both classes have examples."""
    labelled = np.flatnonzero(~np.isnan(quality))
    apart, taught = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    if any(len(np.unique(quality[part])) < 2 for part in (apart, taught)):
        return None
    open_rows = np.flatnonzero(np.isnan(quality))
    views, sides = [None, None], (content, metadata)
    lessons = [(taught, quality[taught])] * 2
    for _ in range(rounds):
        views = [_fit_view(side[rows], y) for side, (rows, y) in zip(sides, lessons)]
        for learner, teacher in ((0, 1), (1, 0)):
            p = _chance(_calibrated(views[teacher], sides[teacher][apart], quality[apart]).log_odds(sides[teacher][open_rows]))
            certain = (p >= sure) | (p <= 1 - sure)
            lessons[learner] = (
                np.concatenate([taught, open_rows[certain]]), np.concatenate([quality[taught], np.round(p[certain])])
            )
    views = [_fit_view(side[rows], y) for side, (rows, y) in zip(sides, lessons)]
    return tuple(_calibrated(view, side[apart], quality[apart]) for view, side in zip(views, sides))


def fit_quality_model(documents: DataFrame, labels: DataFrame, examples: int = 8000, unlabelled: int = 8000) -> tuple[View, View] | None:
    """Co-train on about `examples` labelled and `unlabelled` further documents, chosen by a hash of doc_id (of the text where it is null).

    `labels` has doc_id and quality (0 or 1). Null labels are ignored; of
    conflicting ones the majority holds, and a tie counts as good.
    """
    place = F.xxhash64("doc_id", F.lit(13)) / F.lit(2.0**64) + 0.5
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    share = examples / max(1, known.count())
    sampled = (
        known.filter(place < F.lit(share)).groupBy(F.col("doc_id").cast("long").alias("labelled_id"))
        .agg(F.round(F.avg("quality")).cast("double").alias("quality"))
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text", "lang", "source")
    pool = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.lit(14)) / F.lit(2.0**64) + 0.5 < F.lit(unlabelled / max(1, documents.count()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, lang, source, quality in zip(*batch.columns):
                views = features(text.as_py(), lang.as_py(), source.as_py())
                if views:
                    rows.append({
                        "doc_id": doc_id.as_py(), "quality": quality.as_py(),
                        "content": views[0].tobytes(), "metadata": views[1].tobytes(),
                    })
            yield pa.RecordBatch.from_pylist(rows, _EXAMPLE_COLUMNS)

    # `sampled` has about `examples` rows of two numbers, however many labels there are.
    rows = (
        texts.join(F.broadcast(sampled), F.col("doc_id") == F.col("labelled_id"), "left").drop("labelled_id")
        .filter(F.col("quality").isNotNull() | pool)
        .mapInArrow(encode, "doc_id long, quality double, content binary, metadata binary").collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), row["content"]))
    content, metadata = (np.array([np.frombuffer(row[k], np.float32) for row in rows]) for k in ("content", "metadata"))
    return co_train(content, metadata, np.array([np.nan if row["quality"] is None else row["quality"] for row in rows]))


def _scores(model: tuple[View, View] | None, text, lang, source) -> tuple[float, float, float]:
    """Chance of good quality by content, by metadata and by both."""
    views = features(text.as_py(), lang.as_py(), source.as_py())
    if views is None:
        return 0.0, 0.0, 0.0
    if model is None:
        return 1.0, 1.0, 1.0
    odds = np.array([float(view.log_odds(x)) for view, x in zip(model, views)])
    return (*map(float, _chance(odds)), float(_chance(odds.mean())))


def score_quality(documents: DataFrame, model: tuple[View, View] | None, threshold: float = 0.5) -> DataFrame:
    """doc_id, the score of each view, quality_score (all 0 to 1) and accepted for every document.

    A document is accepted if quality_score reaches the threshold. A null or
    blank text scores 0. Without a model, for want of labels, every other
    document scores 1. Repeated rows are scored alike; an empty table gives an
    empty result; columns besides doc_id, text, lang and source are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, *document in zip(*batch.columns):
                scores = _scores(shared.value, *document)
                rows.append(dict(zip(_SCORE_COLUMNS.names, (doc_id.as_py(), *scores, scores[-1] >= threshold))))
            yield pa.RecordBatch.from_pylist(rows, _SCORE_COLUMNS)

    return documents.select(F.col("doc_id").cast("long"), "text", "lang", "source").mapInArrow(
        score, "doc_id long, content_score double, metadata_score double, quality_score double, accepted boolean"
    )


def accepted_documents(documents: DataFrame, model: tuple[View, View] | None, threshold: float = 0.5) -> DataFrame:
    """The documents that `score_quality` accepts, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name) for name in ("text", "lang", "source")]
            yield batch.filter(pa.array([_scores(shared.value, *document)[-1] >= threshold for document in zip(*columns)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
