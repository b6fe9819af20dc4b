"""Puts documents in the order of their ids without one task seeing them all."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Parts that texts are dealt to at most. In larger corpora the parts grow.
MOST_PARTS = 20_000
_SAMPLED_IDS = 200


def in_id_order(docs: DataFrame, id_col: str, text_col: str, part_bytes: int = 16 << 20, with_next: bool = False) -> DataFrame:
    """(part, id, text, extra): the documents in parts of about `part_bytes` of
    text, or more where there would be over `MOST_PARTS` of them. Each partition
    holds one part in ascending id order; ids grow from part to part. Rows without
    an id come first; equal ids go by their text's hash. Parts are bounded by some
    200 sampled ids each, which decide about their sizes only.

    `with_next` ends each part with a copy, marked `extra`, of the document that
    follows it; after the last document comes the first.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size, rows = given.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = min(max(1, math.ceil((size or 0) / part_bytes)), MOST_PARTS)
    shares = [i / parts for i in range(1, parts)]
    cuts = []
    if shares:
        ids = given.select("id").sample(min(1.0, _SAMPLED_IDS * parts / rows), seed=1)
        cuts = ids.agg(F.percentile_approx("id", shares, 20 * parts)).first()[0] or []
    bounds = np.unique(np.array(cuts, dtype=np.int64))

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, known, side="right"), pa.int32())

    placed = given.select(part_of("id").alias("part"), "id", "text", F.lit(False).alias("extra"))
    if with_next:
        least = lambda: F.min(F.struct("id", F.xxhash64("text").alias("hash")))
        firsts = sorted(tuple(r) for r in placed.groupBy("part").agg(least().alias("first")).select("part", "first.id", "first.hash").collect())
        follower = [(firsts[i - 1][0], *first[1:]) for i, first in enumerate(firsts)] if len(firsts) > 1 else [(f[0], *f[1:]) for f in firsts]
        if not follower:
            return placed
        heads = F.broadcast(docs.sparkSession.createDataFrame(follower, "before int, i long, h long"))
        copies = placed.join(heads, F.col("id").eqNullSafe(F.col("i")) & (F.xxhash64("text") == F.col("h")))
        placed = placed.unionByName(copies.select(F.col("before").alias("part"), "id", "text", F.lit(True).alias("extra")).dropDuplicates(["part", "id"]))
    return placed.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "extra", "id", F.xxhash64("text"))
