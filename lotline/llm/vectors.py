"""Columns of number arrays as numpy matrices, and back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def scaled(vector: Column | str, scale: float, offset: int = 0) -> Column:
    """Each entry times ``scale``, rounded down, plus ``offset``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)) + offset)


def longest(rows: DataFrame, vector: str) -> int:
    """The number of entries of the longest vector."""
    return rows.agg(F.coalesce(F.max(F.size(vector)), F.lit(0))).first()[0]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A row for each vector, filled up with zeros to ``size`` entries."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    entries = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return entries.reshape(-1, size)
    out = np.zeros((len(column), size), entries.dtype)
    out[np.arange(size) < lengths[:, None]] = entries
    return out
