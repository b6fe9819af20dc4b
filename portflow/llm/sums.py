"""Sums of numpy arrays over all rows of a table, added up by Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(rows: DataFrame, measure: Callable[[pa.RecordBatch], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Element-wise sums, by name, of the arrays that `measure` makes of each
    batch. Each task sends one array per name; only the totals reach the driver.
    Names that no batch has are missing."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, values in measure(batch).items():
                totals[name] = totals[name] + values if name in totals else np.asarray(values, dtype=float)
        yield _record(totals)

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, shape = None, None
        for batch in batches:
            for value, form in zip(batch.column("total"), batch.column("shape").to_pylist()):
                part, shape = np.frombuffer(value.as_buffer()), form
                total = part.copy() if total is None else total + part
        yield _record({key[0].as_py(): total.reshape(shape)})

    schema = "name string, shape array<int>, total binary"
    summed = rows.mapInArrow(partial, schema).groupBy("name").applyInArrow(add, schema)
    return {r["name"]: np.frombuffer(r["total"]).reshape(r["shape"]) for r in summed.collect()}


def _record(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({
        "name": pa.array(list(totals), pa.string()),
        "shape": pa.array([list(t.shape) for t in totals.values()], pa.list_(pa.int32())),
        "total": pa.array([t.astype(float).tobytes() for t in totals.values()], pa.binary()),
    })
