"""Mines hard negatives: vectors of other labels that lie almost as near to an
anchor as vectors of its own label do.

Scores are inner products of whole numbers. To multiply fewer times, the components
of several candidates are made non-negative by a bias and packed into separated
fields of one wide integer, which is multiplied once by each component of an anchor.
The fields of the sum are then unpacked into the exact scores. The wide integer has 53
bits, those that a double holds exactly, so the products are plain matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portflow.llm.vectors import matrix

_WIDE = 53
_NONE = np.iinfo(np.int64).min


def packed_products(candidates: np.ndarray, anchors: np.ndarray, at_once: int = 128) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products of every row of `candidates` with `at_once` rows of
    `anchors` at a time, and the first of these. Products beyond 64 bits become the
    nearest 64-bit number."""
    bias, shift = -min(0, int(candidates.min(initial=0))), -min(0, int(anchors.min(initial=0)))
    greatest = [int(a.max(initial=0)) + b for a, b in ((candidates, bias), (anchors, shift))]
    width = max(1, (candidates.shape[1] * greatest[0] * greatest[1]).bit_length())
    fields = _WIDE // width
    if not fields:
        for start in range(0, len(anchors), at_once):
            exact = candidates.astype(object) @ anchors[start : start + at_once].T.astype(object)
            yield start, np.clip(exact, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)
        return
    biased = candidates + bias
    padded = np.vstack([biased, np.zeros((-len(biased) % fields, biased.shape[1]), np.int64)])
    packed = sum(padded[field::fields] * 2.0 ** (field * width) for field in range(fields))
    own = shift * biased.sum(axis=1)
    for start in range(0, len(anchors), at_once):
        part = anchors[start : start + at_once]
        total = (packed @ (part + shift).T.astype(float)).astype(np.int64)
        unpacked = np.stack([total >> (field * width) & ((1 << width) - 1) for field in range(fields)], axis=1)
        yield start, unpacked.reshape(-1, len(part))[: len(biased)] - own[:, None] - bias * part.sum(axis=1)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector", block_rows: int = 1 << 14) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which `anchor` holds. Each has as positives the first
    `positives` other rows of its label. For each of them, its negatives are the first
    `negatives` rows of other labels that score from `lowest` to `highest` percent of
    what the positive does. Higher scores come first, equal ones by smaller id.

    Rows without an id, label or vector take no part. Shorter vectors end in zeros. A
    repeated row counts as often as it occurs, but rows with an anchor's id are never
    its positives. Anchors without positives or negatives have no rows.

    Anchors meet all rows in blocks of about `block_rows` rows on either side, each pair
    of blocks in its own task: those of their label first, then, knowing which
    scores count, the others."""
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in (id_col, label_col))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and vector is not null")
    total, chosen = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, anchor_blocks = (max(1, math.ceil(n / block_rows)) for n in (total, chosen))
    dealt = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.drop("anchor").withColumn("block", dealt("id", blocks)).withColumn("anchor_block", each(anchor_blocks))
    anchors = rows.where("anchor").select("id", "label", "vector", F.xxhash64("label", "vector").alias("version")).distinct()

    def compare(asked: DataFrame, keys: list[str], search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        asked = asked.withColumn("anchor_block", dealt("id", anchor_blocks)).withColumn("block", each(blocks))
        asked = asked.toDF(*asked.columns)  # Both sides come from one table: give this one columns of its own.
        return candidates.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, schema)

    def first(found: DataFrame, keys: list[str], score: str, other: str, most: int, name: str) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc(score), other)
        return found.withColumn(name, F.row_number().over(order)).where(F.col(name) <= most)

    near = compare(anchors, ["label", "block", "anchor_block"], _nearest(positives),
                   f"id {id_type}, version long, positive_id {id_type}, positive_score long")
    near = first(near, ["id", "version"], "positive_score", "positive_id", positives, "place")
    known = near.groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    found = compare(anchors.join(known, ["id", "version"]), ["block", "anchor_block"], _almost_as_near(negatives, lowest, highest),
                    f"id {id_type}, version long, place int, positive_id {id_type}, positive_score long, negative_id {id_type}, negative_score long")
    found = first(found, ["id", "version", "place"], "negative_score", "negative_id", negatives, "rank")
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _sides(candidates: pa.Table, anchors: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The candidates by ascending id, and both sides' vectors at equal width."""
    candidates = candidates.sort_by("id")
    a, b = matrix(candidates["vector"]), matrix(anchors["vector"])
    width = max(a.shape[1], b.shape[1])
    return candidates, matrix(candidates["vector"], width), matrix(anchors["vector"], width)


def _nearest(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The first candidates of each anchor, other than itself."""

    def search(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        candidates, x, asked = _sides(candidates, anchors)
        ids, own = candidates["id"].to_numpy(), anchors["id"].to_numpy()
        of, which, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, score in packed_products(x, asked) if len(x) else ():
            columns = np.arange(score.shape[1])
            score[ids[:, None] == own[start : start + len(columns)]] = _NONE
            for _ in range(min(most, len(x))):
                best = score.argmax(axis=0)
                value = score[best, columns]
                kept = value != _NONE
                of.append(start + columns[kept])
                which.append(best[kept])
                scores.append(value[kept])
                score[best, columns] = _NONE
        of, which = np.concatenate(of), np.concatenate(which)
        return pa.table({
            "id": anchors["id"].take(of), "version": anchors["version"].take(of),
            "positive_id": candidates["id"].take(which), "positive_score": np.concatenate(scores)})

    return search


def _almost_as_near(most: int, lowest: int, highest: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor's positives, the first candidates of other labels whose score is
    within the given percentages of theirs."""

    def search(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        candidates, x, asked = _sides(candidates, anchors)
        labels, own = candidates["label"].to_numpy(), anchors["label"].to_numpy()
        wanted = [[(p, -(-lowest * p["positive_score"] // 100), highest * p["positive_score"] // 100) for p in row] for row in anchors["positives"].to_pylist()]
        wanted = [[w for w in row if w[1] <= w[2]] for row in wanted]
        low = np.array([min((w[1] for w in row), default=0) for row in wanted], dtype=np.int64)
        high = np.array([max((w[2] for w in row), default=-1) for row in wanted], dtype=np.int64)
        of, which, scores, positives = [], [], [], []
        for start, score in packed_products(x, asked) if len(x) else ():
            span = slice(start, start + score.shape[1])
            column, row = np.nonzero(((score >= low[span]) & (score <= high[span]) & (labels[:, None] != own[span])).T)
            value = score[row, column]
            order = np.lexsort((row, -value, column))
            column, row, value = column[order], row[order], value[order]
            bounds = np.searchsorted(column, np.arange(score.shape[1] + 1))
            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                falling = -value[a:b]
                for positive, least, greatest in wanted[start + k] if a < b else ():
                    begin, end = np.searchsorted(falling, -greatest), np.searchsorted(falling, -least, side="right")
                    for at in range(a + int(begin), a + min(int(begin) + most, int(end))):
                        of.append(start + k)
                        which.append(row[at])
                        scores.append(value[at])
                        positives.append(positive)
        of, which = np.array(of, dtype=np.int64), np.array(which, dtype=np.int64)
        return pa.table({
            "id": anchors["id"].take(of), "version": anchors["version"].take(of), "place": pa.array([p["place"] for p in positives], pa.int32()),
            "positive_id": pa.array([p["positive_id"] for p in positives], candidates.schema.field("id").type),
            "positive_score": pa.array([p["positive_score"] for p in positives], pa.int64()),
            "negative_id": candidates["id"].take(which), "negative_score": pa.array(scores, pa.int64())})

    return search
