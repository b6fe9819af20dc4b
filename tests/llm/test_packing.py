import itertools
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from portflow.llm.packing import best_fit, pack_documents

SCHEMA = "doc_id long, n int, start string, id string"


def test_every_token_lies_in_one_place(spark):
    rnd = random.Random(1)
    rows = [(i, int(rnd.paretovariate(0.7) * 20) % 30000, "", "") for i in range(3000)]
    rows += [(9000, None, "", ""), (9001, -4, "", ""), (9002, 64, "", ""), (9003, 65, "", ""), (None, 7, "", ""), rows[0], rows[0]]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), F.col("n"), lengths=(16, 32, 64), group_size=6_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, r.n_tokens))
        sequences[r.sequence, r.length].append((r.place, r.n_tokens))
    expected = defaultdict(list)
    for i, n, *_ in rows:
        n = max(n or 0, 0)
        expected[i] += [(s, min(64, n - s)) for s in range(0, max(n, 1), 64)]
    assert {i: sorted(p) for i, p in pieces.items()} == {i: sorted(p) for i, p in expected.items()}
    assert len({s for s, _ in sequences}) == len(sequences) and len({s >> 32 for s, _ in sequences}) > 1
    for (_, length), parts in sequences.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [p for p, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= length and (length == 16 or ends[-1] > length // 2)
    assert sum(max(n or 0, 0) for _, n, *_ in rows) > 0.97 * sum(length for _, length in sequences)


def test_small_cases_come_close_to_the_best_packing():
    rnd = random.Random(2)
    for _ in range(40):
        sizes = np.array([rnd.randint(0, 8) for _ in range(6)])
        total = best_fit(sizes, (4, 8))[2].sum()
        best = min(
            sum(0 if not w else 4 if w <= 4 else 8 for w in (sum(s for s, b in zip(sizes, bins) if b == k) for k in range(6)))
            for bins in itertools.product(range(6), repeat=6) if bins[0] == 0 and all(sum(s for s, b in zip(sizes, bins) if b == k) <= 8 for k in range(6)))
        assert total <= best + 8


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), F.col("n")).collect() == []
