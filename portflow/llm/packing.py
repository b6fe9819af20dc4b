"""Packs documents into training sequences of several permitted lengths.

Best fit with variable capacities: the longest piece first, each into the open
sequence that it leaves least room in. When none has room, a new one is opened in
the length that costs least per token it can be filled with; in the end every
sequence shrinks to the least length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096, 8192)


def sequence_cost(length: int, longest: int) -> float:
    """Compute of one sequence: a share in proportion to its length and, for
    attention, one that grows with its square; a few tokens' worth to handle it."""
    return 8 + length * (1 + 0.25 * length / longest)


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and place in it of each size, and the length of every sequence. No
    size may exceed the greatest length."""
    lengths = sorted(lengths)
    longest = lengths[-1]
    costs = [sequence_cost(c, longest) for c in lengths]
    # Tokens of all pieces up to each size: what can still fill a gap.
    volume = np.cumsum(np.bincount(sizes, minlength=longest + 1) * np.arange(longest + 1)).tolist()
    order = np.argsort(-sizes, kind="stable")
    rest = int(sizes.sum())
    sequence, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[int] = []
    opened: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(longest + 1)]
    some = 0  # bit r is set while a sequence has room for exactly r tokens
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = some >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[space].pop()
            if not by_room[space]:
                some ^= 1 << space
        else:
            def per_token(k: int) -> float:
                gap = lengths[k] - size
                return costs[k] / max(1, size + min(gap, min(volume[gap], rest - size)))

            space = lengths[min((k for k in range(len(lengths)) if lengths[k] >= size), key=per_token)]
            chosen = len(room)
            room.append(space)
            opened.append(space)
        sequence[i], place[i] = chosen, opened[chosen] - space
        room[chosen] = space - size
        by_room[space - size].append(chosen)
        some |= 1 << (space - size)
        rest -= size
    used = np.array(opened, dtype=np.int64) - np.array(room, dtype=np.int64)
    return sequence, place, np.array(lengths)[np.searchsorted(lengths, used)]


def pack_documents(docs: DataFrame, tokens: Column, id_col: str = "doc_id", lengths: Sequence[int] = LENGTHS, group_size: int = 50_000) -> DataFrame:
    """(id, start, n_tokens, sequence, place, length) for every piece of every row
    of `docs`, whose number of tokens is `tokens`.

    A document longer than the greatest length is cut into pieces of that length
    and a rest; `start` is where a piece begins in its document and `place` where it
    lies in its sequence. Documents are dealt at random into groups of about
    `group_size` pieces that are packed apart, so that no task sees them all. Null
    and negative numbers of tokens count as 0; such documents take up no room but
    get their row. Repeated rows are packed as often as they occur."""
    longest = max(lengths)
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("n"))
    pieces = counted.select("id", "n", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(longest).cast("long"))).alias("start"))
    pieces = pieces.select("id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("n_tokens")).checkpoint()
    groups = max(1, round(pieces.count() / group_size))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start", "n_tokens"), F.lit(groups)).cast("int"))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.select(["id", "start", "n_tokens"]).sort_by([("id", "ascending"), ("start", "ascending"), ("n_tokens", "ascending")])
        sequence, place, length = best_fit(table["n_tokens"].to_numpy(), lengths)
        number = sequence + (key[0].as_py() << 32)
        return table.append_column("sequence", pa.array(number)).append_column("place", pa.array(place)).append_column("length", pa.array(length[sequence].astype(np.int64)))

    schema = f"id {id_type}, start long, n_tokens long, sequence long, place long, length long"
    return dealt.groupBy("group").applyInArrow(pack, schema).withColumnRenamed("id", id_col)
