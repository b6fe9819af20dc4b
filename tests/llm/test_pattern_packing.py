import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from portflow.llm.pattern_packing import lay_out, pack_texts, shortest_pack_first

SCHEMA = "position string, doc_id long, text string, version int, length double"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _rows():
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choice(["harbour", "Ferry", "tide", "the", "moored", "x1"]) for _ in range(n))
    texts = [prose(int(rnd.paretovariate(0.8) * 8) % 900) for _ in range(400)] + ["tide"] * 150 + [None, "", "  \n", prose(5000)]
    rows = [("a", i, t, 0, 1.5) for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], ("b", None, "no id here", None, None), ("b", None, None, None, None), ("c", 5, "another text of id five", 1, 0.0)]


@pytest.mark.parametrize("capacity, most_padding", [(2048, 32), (64, 1), (64, 64), (16, 0)])
def test_each_token_lies_in_one_gapless_place(spark, tokenizer_file, capacity, most_padding):
    tokenizer, rows = Tokenizer.from_file(tokenizer_file), _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = pack_texts(docs, tokenizer_file, capacity, most_padding=most_padding, bucket_rows=50).collect()
    pieces, sequences = Counter(), defaultdict(list)
    for r in got:
        pieces[r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    by_id = defaultdict(list)
    for _, i, text, *_ in rows:
        by_id[i].append(np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4"))
    # Every piece is a part of a text of its id, and each id's tokens are all there.
    for i, start, length, check, total in pieces:
        assert any(len(ids) == total and start + length <= total and zlib.crc32(ids[start : start + length]) == check for ids in by_id[i])
    held, due = Counter(), Counter()
    for (i, start, length, _, total), times in pieces.items():
        held.update({(i, total, at): times for at in range(start, start + length)})
    for i, texts in by_id.items():
        for ids in texts:
            due.update((i, len(ids), at) for at in range(len(ids)))
    assert held == due
    padding = []
    for number in sorted(sequences):
        ends = np.cumsum([n for _, n in sorted(sequences[number])])
        assert [o for o, _ in sorted(sequences[number])] == [0, *ends[:-1]] and ends[-1] <= capacity
        padding.append(capacity - int(ends[-1]))
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(padding[:-1], default=0) <= most_padding


def test_patterns_equal_packing_one_piece_after_the_other():
    rnd = random.Random(4)
    for _ in range(60):
        sizes = [rnd.randint(1, rnd.choice([4, 12, 20])) for _ in range(rnd.randint(1, 60))]
        packs = []
        for size in sorted(sizes, reverse=True):
            emptiest = min(range(len(packs)), key=packs.__getitem__, default=None)
            if emptiest is None or packs[emptiest] + size > 20:
                packs.append(size)
            else:
                packs[emptiest] += size
        patterns = shortest_pack_first(Counter(sizes), 20)
        assert Counter(room for room, pattern in patterns for _ in range(pattern.packs)) == Counter(20 - p for p in packs)
        whole = Counter()
        for _, pattern in patterns:
            for length, held in pattern.contents:
                whole[length] += held * pattern.packs
        assert whole == Counter(sizes)


def test_work_does_not_depend_on_the_number_of_texts():
    runs = lay_out({length: 10**12 // length for length in range(1, 2049)}, 2048, 32)
    assert len(runs) < 20_000 and sum(r.last - r.first + 1 for r in runs) == sum(10**12 // n for n in range(1, 2049))


def test_no_documents(spark, tokenizer_file):
    assert pack_texts(spark.createDataFrame([], SCHEMA), tokenizer_file).collect() == []
