"""Language identification with a string kernel.

Two texts are as similar as the character n-grams of several lengths they both
contain, whatever their counts (a blended-spectrum presence kernel). Nyström
landmarks turn the kernel into a finite feature space, where one ridge
regression per language separates it from the rest. Since the kernel is linear
in the presence of n-grams, landmarks and regressions fold into one weight per
n-gram and language, and texts are scored by matrix products.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST = 4
_BITS = 15
_BATCH = 64
_SLICE = 256
_OTHER = 32

_SAMPLE_COLUMNS = pa.schema([("lang", pa.string()), ("grams", pa.binary())])
_PREDICTED_COLUMNS = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """Weights per hashed n-gram (rows; the last is a constant) and language (columns)."""

    languages: list[str]
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    """The lower-case letter for each code point; a blank for all that are not letters."""
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint32)
    for point in range(sys.maxunicode + 1):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def present_grams(text: str | None) -> np.ndarray | None:
    """Which hashed n-grams of 1 to LONGEST letters a text contains; null if it has no letter."""
    if not text:
        return None
    points = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = points != _OTHER
    if not kept.any():
        return None
    kept[1:] |= points[:-1] != _OTHER  # runs of other characters count as one blank
    points = points[kept]
    present = np.zeros(1 << _BITS, bool)
    hashed = np.zeros(len(points), np.uint32)
    for length in range(1, LONGEST + 1):
        if length > len(points):
            break
        hashed = hashed[: len(points) - length + 1] * np.uint32(0x01000193) + points[length - 1 :] + np.uint32(length)
        present[(hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)] = True
    return present


def _unpacked(packed: np.ndarray) -> np.ndarray:
    return np.unpackbits(packed, axis=1).astype(np.float32)


def presence_kernel(packed: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The kernel of texts, given as packed bits of present n-grams, with others as unpacked rows; some texts at a time to save memory."""
    parts, sizes = [np.empty((0, len(others)), np.float32)], np.sqrt(others.sum(axis=1))
    for start in range(0, len(packed), _SLICE):
        grams = _unpacked(packed[start : start + _SLICE])
        parts.append((grams @ others.T) / (np.sqrt(grams.sum(axis=1))[:, None] * sizes))
    return np.concatenate(parts)


def fit_language_model(
    examples: DataFrame, per_language: int = 1000, most: int = 6000, landmarks: int = 300, ridge: float = 0.05
) -> LanguageModel:
    """Learn from `text` and `lang` of the given rows.

    The model is fitted on a sample: about `per_language` texts of each
    language and `most` in all, chosen by a hash of the text. Copies of a text in
    one language count once. Rows without a language or
    a letter teach nothing; without any examples the model knows no language.
    """
    spark = examples.sparkSession
    known = examples.select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
    texts = known.select("lang", F.xxhash64("text")).distinct()
    counts = {row["lang"]: row["n"] for row in texts.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    wanted = min(per_language, most / max(1, len(counts)))
    shares = spark.createDataFrame([(k, min(1.0, wanted / n)) for k, n in counts.items()], "lang string, portion double")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                grams = present_grams(text.as_py())
                if grams is not None:
                    rows.append({"lang": lang.as_py(), "grams": np.packbits(grams).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, _SAMPLE_COLUMNS)

    place = F.xxhash64("text", F.lit(5)) / F.lit(2.0**64) + 0.5
    sample = (
        known.join(F.broadcast(shares), "lang").filter(place < F.col("portion")).select("text", "lang").distinct()
        .mapInArrow(encode, "lang string, grams binary").collect()
    )
    if not sample:
        return LanguageModel([], np.zeros(((1 << _BITS) + 1, 0), np.float32))
    sample.sort(key=lambda row: (row["grams"], row["lang"]))
    languages = sorted({row["lang"] for row in sample})
    grams = np.array([np.frombuffer(row["grams"], np.uint8) for row in sample])
    labels = np.array([languages.index(row["lang"]) for row in sample])
    landmark = np.random.default_rng(3).permutation(len(grams))[:landmarks]
    chosen = _unpacked(grams[landmark])
    values, vectors = np.linalg.eigh(presence_kernel(grams[landmark], chosen).astype(np.float64))
    solid = values > 1e-6 * values.max()
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    features = np.hstack([presence_kernel(grams, chosen) @ whiten, np.ones((len(grams), 1))])
    weight = (1 / np.bincount(labels, minlength=len(languages)))[labels][:, None] * len(labels) / len(languages)
    goal = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
    scale = ridge * len(labels) / features.shape[1]
    solution = np.linalg.solve((features * weight).T @ features + scale * np.eye(features.shape[1]), (features * weight).T @ goal)
    per_landmark = (whiten @ solution[:-1]) / np.sqrt(chosen.sum(axis=1))[:, None]
    weights = np.vstack([chosen.T @ per_landmark, solution[-1:]])
    return LanguageModel(languages, weights.astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every document, from its whole text alone.

    A null text or one without letters is `und` with score 0, as is everything if
    the model knows no language. Ties go to the first language by name. Repeated
    rows are scored alike; an empty table gives an empty result; other columns
    are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = shared.value.languages, shared.value.weights
        for batch in batches:
            found, scores = [], []
            for start in range(0, len(batch), _BATCH):
                texts = batch.column("text")[start : start + _BATCH]
                grams = np.zeros((len(texts), 1 << _BITS), np.float32)
                for i, text in enumerate(texts):
                    present = present_grams(text.as_py())
                    if present is not None:
                        grams[i] = present
                sizes = grams.sum(axis=1)
                if not languages:
                    sizes[:] = 0
                margins = (grams @ weights[:-1]) / np.sqrt(np.maximum(sizes, 1))[:, None] + weights[-1] if languages else None
                for i, size in enumerate(sizes):
                    best = int(margins[i].argmax()) if size else None
                    found.append(languages[best] if size else UNDETERMINED)
                    scores.append(float(np.clip((margins[i, best] + 1) / 2, 0, 1)) if size else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], schema=_PREDICTED_COLUMNS
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
