import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from portflow.llm.fingerprints import edit_response, fingerprint, term_counts, train_lexicon

SCHEMA = "doc_id long, text string, id string, part int"


def _docs():
    rnd = random.Random(2)
    texts = [" ".join(f"w{int(rnd.paretovariate(0.4)) % 5000}é" for _ in range(rnd.randint(1, 300))) for _ in range(200)]
    return [(i * 7 % 211, t, "", 1) for i, t in enumerate([*texts, None, "", " ", "x", texts[0], texts[0], "long " * 40000])]


def test_edited_texts_equal_brute_force(spark):
    rows = sorted(_docs())
    docs = spark.createDataFrame(_docs(), SCHEMA).repartition(4)
    got = {r.doc_id: r for r in edit_response(docs, train_lexicon(docs), part_bytes=50_000).collect()}
    assert len(got) == len(rows)
    for (i, text, *_), (_, after, *_) in zip(rows, [*rows[1:], rows[0]]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert np.mean([r.near_edited > r.near_next for r in got.values()]) > 0.85
    assert np.mean([r.near_next for r in got.values()]) < 0.1
    assert all(0 <= x <= 1 for r in got.values() for x in (r.near_edited, r.near_next))


def test_equal_texts_have_equal_fingerprints_wherever_they_stand(spark):
    docs = spark.createDataFrame(_docs(), SCHEMA)
    lexicon = train_lexicon(docs)
    prints = {}
    for r in docs.union(docs.orderBy(F.desc("doc_id"))).select(F.coalesce("text", F.lit("")).alias("t"), fingerprint(lexicon, F.col("text")).alias("f")).collect():
        assert prints.setdefault(r.t, r.f) == r.f
    assert len(set(prints.values())) > 0.98 * len(prints)


def test_one_document_follows_itself_and_none_gives_none(spark):
    docs = spark.createDataFrame([(5, "a b c d", "", 1)], SCHEMA)
    assert [(r.doc_id, r.near_next) for r in edit_response(docs, train_lexicon(docs)).collect()] == [(5, 1.0)]
    assert edit_response(docs.limit(0), train_lexicon(docs.limit(0))).collect() == []


def test_lexicon_leaves_out_common_and_rare_terms(spark):
    # "all" is in every text, "k<i>" in i of 200 texts; repeats within a text count once.
    texts = [" ".join(["all ALL", *(f"k{i}" for i in range(1, 101) if row < i)]) for row in range(200)]
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate([*texts[:-2], None, ""])], SCHEMA).repartition(7)
    counts = [r.texts for r in term_counts(docs.select("text"), most_held=50).collect()]
    assert sorted(counts) == [*range(1, 101), 198]
    lexicon = train_lexicon(docs, least_idf=1.0, most_idf=3.0)
    # 200 / e**3 = 9.96 and 200 / e = 73.6
    assert len(lexicon.kept) == 73 - 10 + 1
    assert len(train_lexicon(docs).kept) == 9 - 2 + 1
    prints = [lexicon.fingerprints(pa.array([t]))[0].tolist() for t in ("all k9 k10 k74", "k10", "K10 k100", "k11")]
    assert prints[0] == prints[1] == prints[2] != prints[3]
