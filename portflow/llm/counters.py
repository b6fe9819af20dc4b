"""Counts of hashed elements over all texts in a table of fixed size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portflow.llm.hashing import chunks

BITS = 22
_SLICES = 64
_WIDTH = (1 << BITS) // _SLICES


def counter(hashes: np.ndarray) -> np.ndarray:
    """Index of the counter that each 64-bit hash belongs to."""
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def hashed_counts(texts: DataFrame, elements: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Totals of the 2**22 counters over the hashes that `elements` gives for each
    chunk of the only column of `texts`. Elements that share a counter are counted
    together."""
    out = np.zeros((_SLICES, _WIDTH))
    for part, total in summed_slices(texts, elements).collect():
        out[part] = np.frombuffer(total, dtype=f"u{len(total) // _WIDTH}")
    return out.ravel()


def summed_slices(texts: DataFrame, elements: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The totals in slices, which are summed apart, each in the fewest bytes that hold
    its numbers, so that they take little of the driver's memory."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BITS, dtype=np.uint32)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                np.add.at(counts, counter(elements(part)), 1)
        kind = np.uint16 if counts.max() < 1 << 16 else np.uint32
        parts = [p.astype(kind).tobytes() for p in counts.reshape(_SLICES, _WIDTH)]
        yield pa.record_batch({"slice": pa.array(range(_SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_WIDTH, dtype=np.uint64)
        for batch in batches:
            for part in batch.column("counts"):
                data = part.as_buffer()
                total += np.frombuffer(data, dtype=np.uint16 if data.size == 2 * _WIDTH else np.uint32)
        least = total.astype(np.min_scalar_type(total.max()))
        yield pa.record_batch({"slice": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([least.tobytes()], pa.binary())})

    return texts.mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(add, "slice int, counts binary")
