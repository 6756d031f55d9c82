"""Integer vectors made from tables of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 24
"""Largest component that is told apart from larger ones."""


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite, F.lit(False))


def whole_numbers(scale: int, vector: str = "embedding") -> Column:
    """The components times ``scale``, rounded down; those beyond ``LARGEST`` end up just above it."""
    most = float(LARGEST + 1)

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(most)), F.lit(-most))).cast("int")

    return F.transform(vector, whole)


def require_shape(vectors: DataFrame, column: str, exact_bits: int) -> int:
    """Number of components of all vectors.

    It is an error if vectors differ in it, or if a sum of products of their components
    may need more than ``exact_bits`` bits.
    """
    sizes = vectors.agg(
        F.min(F.size(column)).alias("least"), F.max(F.size(column)).alias("most"),
        F.max(F.array_max(F.transform(column, F.abs))).alias("largest"),
    ).first()
    dims, largest = sizes["most"] or 0, sizes["largest"] or 0
    if sizes["least"] != sizes["most"]:
        raise ValueError(f"vectors have {sizes['least']} to {dims} components")
    if largest > LARGEST or dims * largest**2 >= 1 << exact_bits:
        raise ValueError("components are too large for exact sums")
    return dims


def as_matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(column), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel()))
