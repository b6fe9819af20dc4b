"""Packs texts into training sequences of one length by patterns.

Pieces are counted by length, and whole patterns of lengths are packed at once:
longest first, each length goes to the patterns that are filled least, which splits
them where there are fewer pieces than packs. That takes as long as there are
different lengths, however many texts there are. Patterns then meet the pieces by
their rank among those of equal length. Patterns that stay too empty are given up;
their pieces are laid one behind the other and cut where a sequence is full.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portflow.llm.joins import sent_if_small
from portflow.llm.token_store import encoder


class Pattern(NamedTuple):
    """`packs` sequences with the same contents: (length, how many of it) in order."""

    packs: int
    contents: tuple[tuple[int, int], ...]


class Run(NamedTuple):
    """Where the pieces of one length lie whose rank is from `first` to `last`: each
    `together` of them one behind the other, the first of all at token `position` of
    all sequences in a row, the next group one sequence further."""

    length: int
    first: int
    last: int
    position: int
    together: int


def shortest_pack_first(counts: Mapping[int, int], capacity: int) -> list[tuple[int, Pattern]]:
    """Patterns for `counts` pieces of each length, with the room that is left in them."""
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    most = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while most and not by_room[most]:
                most -= 1
            if most < length:
                full = capacity // length
                for packs, held in ((left // full, full), (1, left % full)):
                    if packs and held:
                        by_room[capacity - held * length].append(Pattern(packs, ((length, held),)))
                        most = max(most, capacity - held * length)
                break
            packs, contents = by_room[most].pop()
            placed = min(left, packs)
            if packs > placed:
                by_room[most].append(Pattern(packs - placed, contents))
            held = contents[-1][1] if contents[-1][0] == length else 0
            by_room[most - length].append(Pattern(placed, (*contents[: len(contents) - (held > 0)], (length, held + 1))))
            left -= placed
    return [(room, pattern) for room, patterns in enumerate(by_room) for pattern in patterns]


def lay_out(counts: Mapping[int, int], capacity: int, most_padding: int) -> list[Run]:
    """Places for `counts` pieces of each length. No sequence but the last is padded by
    more than `most_padding` tokens."""
    runs: list[Run] = []
    ranks: Counter[int] = Counter()

    def add(length: int, pieces: int, position: int, together: int) -> None:
        runs.append(Run(length, ranks[length], ranks[length] + pieces - 1, position, together))
        ranks[length] += pieces

    sequences, loose = 0, Counter()
    for room, (packs, contents) in shortest_pack_first(counts, capacity):
        if room > most_padding:
            for length, held in contents:
                loose[length] += packs * held
            continue
        position = sequences * capacity
        for length, held in contents:
            add(length, packs * held, position, held)
            position += length * held
        sequences += packs
    position = sequences * capacity
    for length, pieces in sorted(loose.items(), reverse=True):
        add(length, pieces, position, pieces)
        position += length * pieces
    return runs


def pack_texts(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, most_padding: int = 32,
               id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 100_000) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, sequence_id, offset) for every piece
    of every row of `docs`.

    A text's tokens are followed by `end_id`, which is all that null, empty and blank
    texts have. Texts of more than `capacity` tokens are cut into pieces of that length
    and a rest; few others are cut, to fill sequences up. `start` is where a piece
    begins in its text and `offset` where it lies in its sequence; `ids_crc32` is the
    checksum of its ids as little-endian 32-bit numbers. Repeated rows are packed as
    often as they occur, rows without an id like any other; no rows give none."""
    given = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    id_type = given.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, checks, totals = [], [], [], [], []
            for row, tokens in enumerate(encoder(tokenizer_file).encode(batch.column("text"))):
                ids = _with_end(tokens, end_id)
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    checks.append(zlib.crc32(piece))
                    totals.append(len(ids))
            at = pa.array(rows, pa.int64())
            yield pa.record_batch({
                "id": batch.column("id").take(at), "version": batch.column("version").take(at), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64()), "doc_tokens": pa.array(totals, pa.int64())})

    pieces = given.mapInArrow(cut, f"id {id_type}, version long, start long, length long, ids_crc32 long, doc_tokens long").checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = lay_out(counts, capacity, most_padding)
    # There are as many runs as the lengths need, whatever the number of texts.
    places = docs.sparkSession.createDataFrame(runs, "size long, first long, last long, position long, together long")
    nth = F.col("rank") - F.col("first")
    position = F.col("position") + F.floor(nth / F.col("together")) * capacity + nth % F.col("together") * F.col("length")
    ranked = _ranked(pieces, max(1, round(sum(counts.values()) / bucket_rows)))
    placed = ranked.join(F.broadcast(places), (F.col("length") == F.col("size")) & F.col("rank").between(F.col("first"), F.col("last")))
    placed = placed.select("id", "version", "start", "length", "ids_crc32", "doc_tokens", position.cast("long").alias("position"))
    if any(run.position % capacity + run.together * run.length > capacity for run in runs):
        placed = _cut_where_full(placed, given, tokenizer_file, capacity, end_id)
    sequence = F.floor(F.col("position") / capacity).cast("long")
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         sequence.alias("sequence_id"), (F.col("position") % capacity).alias("offset"))


def _with_end(tokens: np.ndarray, end_id: int) -> np.ndarray:
    return np.append(tokens, end_id).astype("<u4")


def _ranked(pieces: DataFrame, buckets: int) -> DataFrame:
    """Each piece's rank, from 0, among those of its length, counted in buckets so that
    no task sees all pieces of a frequent length."""
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "version", "start"), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "bucket", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "bucket").orderBy("id", "version", "start")
    return dealt.withColumn("row", F.row_number().over(inside)).join(before, ["length", "bucket"]).withColumn("rank", F.col("before") + F.col("row") - 1)


def _cut_where_full(placed: DataFrame, given: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Cut the pieces that reach into the next sequence, and take the checksums of both
    parts from the texts."""

    @F.arrow_udf("long")
    def checksum(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        tokens = encoder(tokenizer_file).encode(texts)
        return pa.array([zlib.crc32(_with_end(t, end_id)[a : a + n]) for t, a, n in zip(tokens, starts.to_pylist(), lengths.to_pylist())], pa.int64())

    fits = capacity - F.col("position") % capacity
    placed = placed.withColumn("fits", F.least("length", fits)).checkpoint()
    whole, over = placed.where("fits = length").drop("fits"), placed.where("fits < length")
    parts = over.withColumn("part", F.explode(F.array(
        F.struct(F.col("start"), F.col("fits").alias("length"), F.col("position")),
        F.struct((F.col("start") + F.col("fits")).alias("start"), (F.col("length") - F.col("fits")).alias("length"), (F.col("position") + F.col("fits")).alias("position")),
    ))).select("id", "version", "doc_tokens", "part.*")
    asked = sent_if_small(parts.select(F.col("version").alias("of"), "start", "length").distinct())
    texts = given.select("version", "text").join(asked, F.col("version") == F.col("of"))
    checked = texts.select("version", "start", "length", checksum("text", "start", "length").alias("ids_crc32")).dropDuplicates(["version", "start", "length"])
    return whole.unionByName(parts.join(checked, ["version", "start", "length"]))
