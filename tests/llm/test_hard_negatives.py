import random

import numpy as np
from pyspark.sql import functions as F

from portflow.llm.hard_negatives import hard_negatives, packed_products

SCHEMA = "anchor string, vec_id long, label int, vector array<long>, rank int, version string"


def test_products_are_exact_at_every_size():
    rng = np.random.default_rng(5)
    for limit in (2, 300, 70_000, 10**7, 2 * 10**8):
        a, b = rng.integers(-limit, limit, (37, 12)), rng.integers(-limit, limit // 2 + 1, (11, 12))
        parts = list(packed_products(a, b, at_once=4))
        assert [start for start, _ in parts] == [0, 4, 8]
        assert (np.hstack([p for _, p in parts]) == a @ b.T).all()
    huge = np.array([[1 << 62], [-(1 << 62)], [3]])
    assert next(packed_products(huge, huge))[1].max() == np.iinfo(np.int64).max


def _brute_force(rows, every, positives=5, negatives=3):
    rows = [(i, label, v) for _, i, label, v, *_ in rows if None not in (i, label, v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in {(i, label, tuple(v)) for i, label, v in rows if i % every == 0}:
        scored = sorted((-score(v, w), j, other) for j, other, w in rows)
        for minus, j, _ in [s for s in scored if s[2] == label and s[1] != i][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            out += [(i, j, rank, s[1], -minus, -s[0]) for rank, s in enumerate(near[:negatives], 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rnd = random.Random(7)
    centres = [[rnd.randint(-9, 9) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(500):
        label = 0 if i % 3 == 0 else rnd.randint(0, 3)
        centre = centres[label if rnd.random() < 0.8 else rnd.randint(0, 3)]
        rows.append(("", i, label, [c + rnd.randint(-3, 3) for c in centre], 0, ""))
    rows += [("", 1000, 1, None, 0, ""), ("", 1005, None, [1] * 6, 0, ""), ("", None, 1, [1] * 6, 0, ""), ("", 1010, 2, [], 0, ""),
             ("", 1015, 2, [40], 0, ""), ("", 1020, 9, [3] * 6, 0, ""), rows[7], rows[10], rows[10], ("", 10, 3, [5] * 6, 0, "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for block_rows in (90, 10_000):
        got = sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 5 == 0, vector_col="vector", block_rows=block_rows).collect()))
        assert len(got) > 500 and got == _brute_force(rows, 5)


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True), vector_col="vector").collect() == []
