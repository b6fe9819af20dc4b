"""Scores the quality of texts from their statistics.

Random Fourier features approximate a Gaussian kernel over some twenty numbers
per text. Ridge regression on them needs only sums over the labelled texts,
which Spark adds up, one part per fold. The score of each labelled text under the
regression that left its fold out then calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portflow.llm.calibration import Calibration, isotonic
from portflow.llm.hashing import chunks, sequence_hashes, text_buffers, word_hashes
from portflow.llm.sums import sum_arrays

_FOLDS = 4
_BINS = 400
#: Bytes counted in each text: lower case, upper case, digits, white space, line
#: ends, sentence marks, other ASCII marks, and bytes of characters beyond ASCII.
_CLASSES = [
    bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t\r\n", b"\n", b".,;:?'\"-()",
    bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:?'\"-()"), bytes(range(128, 256)),
]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, over the whole text; null counts as empty."""
    return np.concatenate([_statistics(part) for _, part in chunks(texts)] or [np.zeros((0, len(_CLASSES) + 9))])


def _statistics(texts: pa.Array) -> np.ndarray:
    raw, bounds = text_buffers(texts)
    size = np.maximum(np.diff(bounds), 1)
    columns = [np.log1p(np.diff(bounds))]
    for members in _CLASSES:
        table = np.zeros(256, dtype=bool)
        table[list(members)] = True
        sums = np.concatenate([[0], np.cumsum(table[raw])])
        columns.append(np.sqrt(np.diff(sums[bounds]) / size))
    words, first = word_hashes(texts)
    count = np.diff(first)
    some = np.maximum(count, 1)
    repeated = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]]))])[: len(words) + 1]
    pairs = sequence_hashes(words, 2)
    distinct = np.array([(len(np.unique(words[a:b])), len(np.unique(pairs[a : max(b - 1, a)]))) for a, b in zip(first[:-1], first[1:])]).reshape(-1, 2)
    ends = np.maximum(bounds[1:] - 1, 0)
    last = raw[ends] if len(raw) else np.zeros(len(texts), np.uint8)
    columns += [
        np.log1p(count), size / some / 10, np.diff(repeated[first]) / some,
        distinct[:, 0] / some, distinct[:, 1] / some, distinct[:, 0] / np.sqrt(some) / 10,
        np.isin(last, list(b".!?")), (count == 0).astype(float),
    ]
    return np.column_stack([np.asarray(c, dtype=float) for c in columns])


@dataclass(frozen=True)
class QualityModel:
    """Trained scorer: the chance that a text would be labelled good."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    calibration: Calibration

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(scaled))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.round(self.calibration(self.features(text_statistics(texts)) @ self.weights), 6)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  features: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 11) -> QualityModel:
    """Fit a scorer to `labels` (id, 0 or 1) of `docs`, using every labelled text.

    Labels that are null or whose text is missing are left out. Without any
    label, or with one value only, scores are the calibrated share of good ones
    (0.5 without labels)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column("text"))
            yield pa.record_batch({"id": batch.column("id"), "statistics": pa.array(list(rows), pa.list_(pa.float64()))})

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("label is not null")
    described = given.mapInArrow(describe, f"id {given.schema['id'].dataType.simpleString()}, statistics array<double>")
    rows = described.join(known, "id").select("statistics", "label", F.pmod(F.xxhash64("id"), F.lit(_FOLDS)).cast("int").alias("fold")).checkpoint()

    def moments(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x = _matrix(batch)
        return {"moments": np.stack([np.full(x.shape[1], len(x)), x.sum(0), (x * x).sum(0)])} if len(x) else {}

    totals = sum_arrays(rows, moments).get("moments", np.array([[1.0], [0.0], [0.0]]) * np.ones(len(_CLASSES) + 9))
    mean = totals[1] / totals[0]
    spread = np.sqrt(np.maximum(totals[2] / totals[0] - mean**2, 0)) + 1e-3
    rng = np.random.default_rng(seed)
    directions, shifts = rng.normal(0, 1 / width, (len(mean), features)), rng.uniform(0, 2 * np.pi, features)
    flat = Calibration(np.zeros(1), np.full(1, 0.5))
    blank = QualityModel(mean, spread, directions, shifts, np.zeros(features + 1), flat)

    def normal_equations(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        x, y, fold = blank.features(_matrix(batch)), batch.column("label").to_numpy(), batch.column("fold").to_numpy()
        return {str(k): np.column_stack([x[fold == k].T @ x[fold == k], x[fold == k].T @ y[fold == k]]) for k in np.unique(fold)}

    parts = sum_arrays(rows, normal_equations)
    if not parts:
        return blank
    total = sum(parts.values())

    def solve(sums: np.ndarray) -> np.ndarray:
        penalty = np.eye(features + 1) * ridge * max(sums[-1, -2], 1)
        return np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    left_out = np.array([solve(total - parts.get(str(k), 0)) for k in range(_FOLDS)])

    def bins(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        raw = (blank.features(_matrix(batch)) * left_out[batch.column("fold").to_numpy()]).sum(1)
        at = np.clip((raw + 0.5) / 2 * _BINS, 0, _BINS - 1).astype(int)
        return {"bins": np.stack([np.bincount(at, w, _BINS) for w in (batch.column("label").to_numpy(), np.ones(len(at)))])}

    positives, counts = sum_arrays(rows, bins)["bins"]
    centres = (np.arange(_BINS) + 0.5) / _BINS * 2 - 0.5
    return QualityModel(mean, spread, directions, shifts, solve(total), isotonic(centres, positives, counts))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, len(_CLASSES) + 9))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of each text: higher where a good label is likelier.
    Null and empty texts get the score of an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)
