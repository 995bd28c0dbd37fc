"""Whitening vectors: uncorrelated components of unit variance.

Means and the covariance are added up from partial sums of each task, centred
before anything is multiplied.  What reaches the driver depends on the number
of dimensions alone; there the leading components are found by contour
integration (see ``eigen``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.eigen import largest_eigenpairs
from lotline.llm.vectors import longest, matrix
from lotline.session import ship_package

#: Components whose variance is a smaller share of the total are taken for rounding errors.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """What whitening needs to know of the rows it was fitted to."""

    count: int
    sums: list  # of each dimension; whole numbers if the vectors hold whole numbers
    components: np.ndarray  # unit vectors, a column each
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.variances / self.total_variance).tolist()

    def apply(self, vector: Column | str) -> Column:
        """The vector's whitened components, as an array."""
        mean = np.array([s / self.count for s in self.sums])
        size, weights = len(mean), self.components / np.sqrt(self.variances)

        @F.pandas_udf("array<double>")
        def whitened(rows: pd.Series) -> pd.Series:
            return pd.Series(list((matrix(pa.array(rows), size) - mean) @ weights))

        return whitened(vector)


def _added(rows: DataFrame, of, kind: str) -> list:
    """The sum over all rows of what ``of`` makes of a batch: numbers in a fixed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    partial = rows.mapInArrow(run, f"place long, value {kind}")
    return [r.value for r in partial.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]


def fit_whitening(rows: DataFrame, vector_column: str, components: int) -> Whitening | None:
    """Fit at most ``components`` components, by falling variance, to all rows.

    Vectors hold whole numbers (array<bigint>) or doubles; a null vector takes
    no part, and a shorter one is filled up with zeros.  Components without
    variance are left out: repeated or few rows give fewer.  Without rows
    there is no result (None).
    """
    ship_package(rows.sparkSession, "lotline")
    vectors = rows.where(F.col(vector_column).isNotNull()).select(vector_column)
    count, size = vectors.count(), longest(vectors, vector_column)
    if not count or not size:
        return None
    kind = vectors.schema[0].dataType.elementType.simpleString()
    sums = _added(vectors, lambda column: matrix(column, size).sum(axis=0), kind)
    mean = np.array([s / count for s in sums])
    upper = np.triu_indices(size)

    def products(column: pa.Array) -> np.ndarray:
        centred = matrix(column, size) - mean
        return (centred.T @ centred)[upper]

    covariance = np.zeros((size, size))
    covariance[upper] = _added(vectors, products, "double")
    covariance = (covariance + np.triu(covariance, 1).T) / count
    variances, found = largest_eigenpairs(covariance, components)
    total = float(np.trace(covariance))
    kept = variances > LEAST_SHARE * total
    return Whitening(count, sums, found[:, kept], variances[kept], total)


def identity_error(rows: DataFrame, whitened_column: str, components: int) -> float:
    """How far the covariance of whitened rows is from the identity, at most in any entry."""
    w = F.col(whitened_column)
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = rows.agg(*[F.covar_pop(w[i], w[j]).alias(f"c{i}_{j}") for i, j in pairs]).first() if pairs else []
    return max((abs(c - (i == j)) for (i, j), c in zip(pairs, found)), default=0.0)
