"""Whitens embeddings: projects them on the leading components of their
covariance and scales each to variance one.

Spark adds up the covariance over all different vectors, each centred before it is
multiplied; only its matrix, as wide as a vector is long, reaches the driver, which
finds the components. They are sent to all tasks for the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.eigen import leading_components
from portflow.llm.sums import sum_arrays
from portflow.llm.vectors import matrix

_LONGEST = float(1 << 63)


@dataclass(frozen=True)
class Whitening:
    """What is known of the fitted vectors: how many there are, their sums, the
    components as rows, each one's variance and share of the total variance, and how
    far the covariance of the whitened vectors is from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ (self.components.T / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum of (n x - sum)^2 over the components, exact, and where it exceeds 64 bits.
        Sums that wrap on the way are right again if their total fits."""
        apart = self.n * vectors - self.sums.astype(np.int64)
        size = ((self.n * vectors.astype(float) - self.sums) ** 2).sum(axis=1)
        return (apart * apart).sum(axis=1), size >= _LONGEST * (1 - 1e-9)


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 4) -> Whitening | None:
    """Fit on the different vectors of whole numbers in a column of `vectors`.

    Repeated vectors count once, null ones not at all, and shorter ones end in zeros.
    There are fewer components where the vectors vary in fewer directions: none if
    all are equal. Without any vector there is no model."""
    fitted = vectors.where(F.col(vector_col).isNotNull()).select(vector_col).distinct().checkpoint()
    n, width = fitted.agg(F.count("*"), F.max(F.size(vector_col))).first()
    if not n:
        return None
    total = lambda measure: sum_arrays(fitted, lambda batch: {"sum": measure(matrix(batch.column(0), width))})["sum"]

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    sums = total(lambda x: x.sum(axis=0))
    mean = sums / n
    covariance = total(spread) / n
    variances, rows = leading_components(covariance, components)
    if not len(rows):
        return Whitening(n, sums, rows, variances, variances, 0.0)
    scale = rows.T / np.sqrt(variances)

    def whitened_spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scale
        return np.vstack([white.T @ white, white.sum(axis=0)])

    white = total(whitened_spread) / n
    error = np.abs(white[:-1] - np.outer(white[-1], white[-1]) - np.eye(len(rows))).max()
    return Whitening(n, sums, rows, variances, variances / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error), a row for
    every row of `vectors` with a vector and every component, numbered from 1.

    `deviation` is the exact sum over the vector of (n x - sum)^2, null where it
    exceeds a long; the other measures are those of the model. Repeated rows are
    repeated; no vectors, and vectors that never vary, give no rows. What a vector
    has beyond the length of the fitted ones is left out."""
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not len(model.components):
                continue
            x, count = matrix(batch.column("vector"), len(model.sums))[:, : len(model.sums)], len(model.components)
            deviation, over = model.deviations(x)
            rows = len(x) * count
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(rows, model.n)),
                "deviation": pa.array(np.repeat(deviation, count), mask=np.repeat(over, count)),
                "whitened": pa.array(model.project(x).ravel()),
                "explained": pa.array(np.tile(model.explained, len(x))),
                "identity_error": pa.array(np.full(rows, model.identity_error))})

    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where("vector is not null")
    return given.mapInArrow(project, schema).withColumnRenamed("id", id_col)
