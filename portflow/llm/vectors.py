"""Vectors of whole numbers: which rows have one, and their numpy form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors without missing and non-finite components; false for null."""
    known = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(known, F.lit(False))


def in_steps(vector: Column, steps: int = 256) -> Column:
    """Each component as the number of whole steps of 1/`steps` below it."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """One row per vector, as wide as the longest one or `width`; shorter vectors
    end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out
