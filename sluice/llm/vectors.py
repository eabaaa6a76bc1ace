"""Embedding vectors as whole numbers, for results that are exact and the same
on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
_LIMIT = float(1 << 15)  # keeps sums of products of 100,000 components within 64 bits


def whole_numbers(vector: Column) -> Column:
    """``floor(256 * x)`` of each component.  Null where the vector or a
    component is null, not finite, or beyond 32768 in size."""
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < _LIMIT))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column without nulls as rows of ``width`` numbers.  Shorter
    vectors continue with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int32)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, place] = values
    return out
