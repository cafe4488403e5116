"""Embedding vectors as whole numbers, so that sums and comparisons come out the same in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def whole_number_vectors(
    rows: DataFrame, scale: int, size: int, id_col: str, vector_col: str, *others: str
) -> DataFrame:
    """Columns id, vector (each component x as floor(scale * x)) and `others`.

    Rows stay if their vector has exactly `size` components, none of them null
    or non-finite.
    """
    vector = F.col(vector_col)
    return rows.where((F.size(vector) == size) & F.forall(vector, _usable)).select(
        F.col(id_col).alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        *others,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of one size as the rows of a matrix of doubles, which holds whole numbers up to 2**53 exactly."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
