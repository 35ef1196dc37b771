"""Embedding vectors as whole numbers, so that distances and means are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27
_EXACT_IN_FLOATS = 1 << 20


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector with each component x as floor(scale * x), an array of ints.

    Takes vec_id, embedding and, if it is there, label. Rows whose vector is null, empty or holds a null or
    non-finite component are dropped. Scaled components beyond LARGEST count as LARGEST, so that no sum of
    squares overflows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"),
    )
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int").alias("label")
    return vectors.filter((F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long"), label, scaled.alias("vector"))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of `width` ints as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances between two lists of whole-number vectors, as a matrix."""
    largest = max((int(np.abs(part).max()) for part in (rows, others) if part.size), default=0)
    if largest < _EXACT_IN_FLOATS and rows.shape[1] <= 2048:
        a, b = rows.astype(np.float64), others.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((rows - other) ** 2).sum(axis=1) for other in others], axis=1)
