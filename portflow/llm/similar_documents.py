"""Groups of near-identical documents: an n-gram Jaccard join that filters
candidates under several global token orders at once.

Two texts whose shingle sets have a Jaccard similarity of at least t must share
k shingles among the first n - ceil(t n) + k of each set, whichever order all
shingles are put in. Texts that share so many with any others are therefore
brought together by their first shingles under one order, compared only where they also share enough of their
first shingles under every order, and then verified on their whole sets. "Enough"
follows from how many elements two sets may differ in: those that one has and the
other lacks can be counted up to the last rank that both lists of first shingles
reach.

All orders begin with the same random share of all shingles, those that occur in
few texts first, by counts kept in a fixed number of hashed counters; they break
ties differently. Counters shared by several shingles make an order less
selective, never wrong.

The job is linear in the number of texts but for groups of different texts that
resemble each other: these are split into blocks that are compared two by two in
separate tasks, which return only the links that join them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.components import connected_components
from portflow.llm.counters import counter, hashed_counts
from portflow.llm.hashing import chunks, mix, sequence_hashes, shingle_sets, word_hashes
from portflow.llm.joins import join_totals, sent_if_small

_ORDERS = (0x1F3D5B79, 0x2E4C6A88, 0x3B597795)
_SPARE_PERCENT = 3
_MATRIX_COLUMNS = 4096


def similar_documents(docs: DataFrame, shingle: int = 3, percent: int = 90, id_col: str = "doc_id",
                      text_col: str = "text", block_shingles: int = 1 << 20, block_texts: int = 1024) -> DataFrame:
    """(id, n_shingles, component_id) for every row of `docs`.

    Letters A-Z count as lower case and words are separated by ASCII white space.
    A text's set holds its distinct runs of `shingle` words; a text of fewer
    words has all of them as its one run. Two texts are linked when
    100 * |intersection| >= percent * |union|. `component_id` is the least id
    that links lead to, the row's own included. Null, empty and blank texts have
    an empty set and no links. Repeated rows have equal sets and so are linked; a
    row without an id belongs to its group all the same. No rows give no rows;
    other columns are ignored.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    orders = _Orders.over(given.select("text"), shingle, percent)
    id_type = given.schema["id"].dataType.simpleString()
    described = given.mapInArrow(
        _described(shingle, percent, orders), f"id {id_type}, n long, set binary, first array<long>")
    one = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "n", "first"))
    sets = described.where("n > 0").groupBy("set").agg(one.alias("one")).select(
        "set", F.xxhash64("set").alias("key"), "one.id", "one.n", "one.first").checkpoint()
    # Different sets of few shingles differ too much to be linked.
    index = sets.where(100 * F.col("n") >= percent * (F.col("n") + 1)).select("key", F.explode("first").alias("token")).repartition("token")
    shared = index.groupBy("token").agg(F.min("key").alias("centre"), F.count("*").alias("texts")).where("texts > 1")
    met = index.join(shared, "token").groupBy("key").agg(F.count("*").alias("met"), F.collect_set("centre").alias("centres"))
    smallest = F.ceil(F.col("n") * percent / 100)
    near = sets.join(sent_if_small(met), "key").where(F.col("met") >= _spare(smallest)).withColumn("centre", F.explode("centres"))
    size = {"texts": block_texts, "shingles": block_shingles}
    gathered = _in_blocks(near.select("centre", "set", "n", "first"), **size)
    possible = gathered.groupBy("centre", "a", "b").applyInArrow(_possible(percent, orders), "one binary, two binary")
    families = connected_components(possible).select(F.col("node").alias("set"), F.col("component").alias("centre"))
    members = _in_blocks(families.join(sets.select("set", "id", "n"), "set"), **size)
    links = _texts_of(given, members, shingle).groupBy("centre", "a", "b").applyInArrow(_linked(percent, orders), "one binary, two binary")
    rows = given.mapInArrow(_keyed(shingle), f"id {id_type}, n long, set binary")
    groups = connected_components(links).withColumnRenamed("node", "set")
    whole = sets.select("set", "id").join(groups, "set")
    least = whole.groupBy("component").agg(F.min("id").alias("least_id"))
    linked = whole.select("set", "component").join(least, "component").select("set", "least_id")
    alone = sets.select("set", F.col("id").alias("own_id"))
    return (
        rows.select("id", "n", "set").join(alone, "set", "left").join(linked, "set", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                F.coalesce("least_id", "own_id", "id").alias("component_id"))
    )


@dataclass(frozen=True)
class _Orders:
    """The global orders: which shingles come early, and how rare those are."""

    bits: int
    levels: np.ndarray

    @classmethod
    def over(cls, texts: DataFrame, shingle: int, percent: int) -> "_Orders":
        """Orders by the counts of early shingles over all texts. They are about
        twice as many as the first shingles that similar sets are sought by."""
        bits = max(0, int(np.log2(100 / (1.9 * (100 - percent + _SPARE_PERCENT)))))

        def early(part: pa.Array) -> np.ndarray:
            runs = sequence_hashes(word_hashes(part)[0], shingle)
            return runs[runs & np.uint64((1 << bits) - 1) == 0]

        return cls(bits, np.minimum(np.round(4 * np.log2(hashed_counts(texts, early) + 1)), 127).astype(np.uint8))

    def rank(self, shingles: np.ndarray, order: int) -> np.ndarray:
        """Place of each shingle in one of the orders."""
        late = (shingles & np.uint64((1 << self.bits) - 1) != 0).astype(np.uint64) << np.uint64(63)
        level = self.levels[counter(shingles)].astype(np.uint64) << np.uint64(56)
        return late | level | mix(shingles + np.uint64(order)) >> np.uint64(8)


def _spare(n):
    """How many first shingles a set of n has to share with one similar enough."""
    return n * _SPARE_PERCENT // 100 + 1 if isinstance(n, int) else F.floor(n * _SPARE_PERCENT / 100) + 1


def _first(shingles: np.ndarray, order: int, percent: int, orders: _Orders) -> np.ndarray:
    """The shingles that come first under one global order: as many as a similar
    set may lack, and those to spare."""
    keep = len(shingles) + (-percent * len(shingles) // 100) + _spare(len(shingles))
    if keep >= len(shingles):
        return shingles
    return shingles[np.argpartition(orders.rank(shingles, order), keep - 1)[:keep]]


def _set_key(shingles: np.ndarray) -> bytes:
    """128-bit value of a set."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(_ORDERS[0])).sum()], dtype=np.uint64).tobytes()


def _described(shingle: int, percent: int, orders: _Orders) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, keys, first = [], [], []
            for s in shingle_sets(batch.column("text"), shingle):
                n.append(len(s))
                keys.append(_set_key(s))
                first.append(_first(s, _ORDERS[0], percent, orders) if len(s) else s)
            flat = np.concatenate(first).view(np.int64) if first else np.zeros(0, np.int64)
            starts = np.concatenate([[0], np.cumsum([len(f) for f in first])]).astype(np.int32)
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array(n, pa.int64()), "set": pa.array(keys, pa.binary()),
                "first": pa.ListArray.from_arrays(pa.array(starts), pa.array(flat)),
            })

    return describe


def _keyed(shingle: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s)) for s in shingle_sets(batch.column("text"), shingle)]
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array([n for n, _ in found], pa.int64()), "set": pa.array([k for _, k in found], pa.binary())})

    return describe


def _texts_of(given: DataFrame, members: DataFrame, shingle: int) -> DataFrame:
    """The members with their whole shingle sets, from the texts of their ids."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(batch.column("text")):
                found = list(shingle_sets(texts, shingle))
                part = pa.Table.from_batches([batch.slice(start, len(texts)).select(["centre", "a", "b", "own", "set"])])
                part = part.append_column("shingles", pa.array([s.tobytes() for s in found], pa.binary()))
                # Another text may have the same id.
                same = [_set_key(s) == key for s, key in zip(found, part["set"].to_pylist())]
                yield from part.filter(pa.array(same, pa.bool_())).to_batches()

    wanted = sent_if_small(members.withColumnRenamed("id", "wanted").drop("n"))
    texts = given.join(wanted, F.col("id").eqNullSafe(F.col("wanted")))
    return texts.select("text", "centre", "a", "b", "own", "set").mapInArrow(sets, "centre binary, a int, b int, own int, set binary, shingles binary")


def _in_blocks(members: DataFrame, texts: int, shingles: int) -> DataFrame:
    """Each member once for every pair (a, b) of its centre's blocks that includes
    its own; centres with few members have one block."""
    blocks = F.greatest(F.ceil(F.count("*") / texts), F.ceil(F.sum("n") / shingles)).cast("int")
    sizes = members.groupBy("centre").agg(blocks.alias("blocks"), F.count("*").alias("n_rows")).checkpoint()
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    placed = join_totals(members, sizes, "centre").withColumn("own", own)
    return (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")}).drop("other", "blocks")
    )


def _possible(percent: int, orders: _Orders) -> Callable:
    """Pairs that join all sets whose first shingles, under the first order, allow a
    link: one less than the members of each group."""

    def keep(table: pa.Table) -> pa.Table:
        first = [f.values.to_numpy().view(np.uint64) for f in table.column("first")]
        n, keys = table.column("n").to_numpy(), table.column("set").to_pylist()
        close = _comparable(n, table.column("own").to_numpy(), percent) & _may_link(first, n, _ORDERS[0], percent, orders)
        return _pairs(keys, _joining(close))

    return keep


def _pairs(keys: list[bytes], found: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"one": pa.array([keys[i] for i, _ in found], pa.binary()), "two": pa.array([keys[j] for _, j in found], pa.binary())})


def _joining(close: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that join the rows of each connected part of a symmetric matrix."""
    found, new = [], np.ones(len(close), dtype=bool)
    for root in range(len(close)):
        todo = [root] if new[root] else []
        new[root] = False
        while todo:
            near = np.flatnonzero(close[todo.pop()] & new)
            new[near] = False
            todo += near.tolist()
            found += [(root, int(j)) for j in near]
    return found


def _linked(percent: int, orders: _Orders) -> Callable:
    """Links between the sets of two blocks, or of one."""

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("set").to_pylist()
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table.column("shingles")]
        found = linked_sets(sets, table.column("own").to_numpy(), percent, orders)
        return _pairs(keys, found)

    return compare


def _comparable(n: np.ndarray, block: np.ndarray, percent: int) -> np.ndarray:
    """Which two sets are alike enough in size and have not met in another task."""
    close = 100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n)
    if block.min() != block.max():
        close &= block[:, None] != block[None, :]
    np.fill_diagonal(close, False)
    return close


def _may_link(first: list[np.ndarray], n: np.ndarray, order: int, percent: int, orders: _Orders) -> np.ndarray:
    """Which two sets differ little enough in their first shingles of one order."""
    common = _shared(first)
    ranks = [np.sort(orders.rank(f, order)) for f in first]
    last = np.array([r[-1] for r in ranks])
    reached = np.array([np.searchsorted(r, last, side="right") for r in ranks])
    apart = reached + reached.T - 2 * common
    return (common > 0) & ((100 + percent) * apart <= (100 - percent) * (n[:, None] + n[None, :]))


def linked_sets(sets: list[np.ndarray], block: np.ndarray, percent: int, orders: _Orders) -> list[tuple[int, int]]:
    """Links that join the sets similar enough: one less than the members of each
    group. With sets of two blocks, only those of different blocks are compared."""
    n = np.array([len(s) for s in sets])
    close = _comparable(n, block, percent)
    for order in _ORDERS:
        if not close.any():
            return []
        close &= _may_link([_first(s, order, percent, orders) for s in sets], n, order, percent, orders)
    rows = np.flatnonzero(close.any(axis=1))
    if not len(rows):
        return []
    n, close = n[rows], close[np.ix_(rows, rows)]
    both = _shared([sets[i] for i in rows])
    close &= 100 * both >= percent * (n[:, None] + n[None, :] - both)
    return [(int(rows[i]), int(rows[j])) for i, j in _joining(close)]


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = count[column] > 1
    row, column = row[kept], (np.cumsum(count > 1) - 1)[column[kept]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    out = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [start, start + _MATRIX_COLUMNS])
        has = np.zeros((len(sets), min(_MATRIX_COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32)
        has[row[a:b], column[a:b] - start] = 1
        out += has @ has.T
    return out
