import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from portflow.llm.token_store import TokenPart, read_tokens, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, id string, part int"


def test_round_trip_equals_the_tokenizer(spark, data_root, scratch):
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    odd = [None, "", " \n\t ", "It's ΣΑΣ Σ ΑΣ ", "a b c", "é ́x", "A" * 50000, "don't\r\nI'LL 123", "x\x00y", "İı ẞ ﬁ", "a <|endoftext|>b <|endoftext|> c"]
    rows = [(r.doc_id, r.text, "", 1) for r in given] + [(-5 - i, t, "", 1) for i, t in enumerate(odd)] + [(3, "again", "", 1), (None, "no id", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    write_tokens(docs, f"{scratch}/store", FILE, part_bytes=60_000, most_bytes=2_000)
    got = read_tokens(spark, f"{scratch}/store").orderBy("part", "place").collect()
    assert len({r.part for r in got}) > 3
    ids = [-(10**9) if r.id is None else r.id for r in got]
    assert ids == sorted(ids)
    tokenizer = Tokenizer.from_file(FILE)
    expected = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, *_ in rows)
    assert sorted((str(r.id), np.frombuffer(r.tokens, "<u4").tolist()) for r in got) == expected


def test_no_documents_and_foreign_dictionary(spark, scratch):
    write_tokens(spark.createDataFrame([], SCHEMA), f"{scratch}/store", FILE)
    assert read_tokens(spark, f"{scratch}/store").collect() == []
    with open(f"{scratch}/store/part-0000000000.tokens", "rb") as part, pytest.raises(ValueError):
        TokenPart(part.read(), b"another")
