import hashlib
import random
import re

from portflow.llm.benchmark_overlap import benchmark_overlap

DOC = "doc_id long, text string, item_id string, window long"
ITEM = "item_id long, text string, doc_id string"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items):
    found, hit, seen = _words(text), set(), set()
    for item, body in items:
        own = _words(body)
        for part in {tuple(own[i : i + 10]) for i in range(max(len(own) - 9, 1))} - {()}:
            for at in range(len(found) - len(part) + 1):
                if tuple(found[at : at + len(part)]) == part:
                    hit |= set(range(at, at + len(part)))
                    seen |= {str(item)} - {"None"}
    return len(found), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest(), bool(hit)


def test_hits_equal_brute_force(spark):
    rnd = random.Random(3)
    word = lambda: rnd.choice(["aa", "É", "é", "b1", "cc", "x", "Of", "THE"])
    items = [(i, " ".join(word() for _ in range(rnd.choice([3, 9, 10, 11, 25])))) for i in range(20)]
    items += [(3, "q"), (50, "zz yy"), (51, None), (52, "--"), (None, "no id here at all"), items[0], (60, items[1][1])]
    docs = [(0, None), (1, ""), (2, "!? "), (3, "Q"), (4, "the zz-YY."), (5, "no ID here at all")]
    for i in range(6, 40):
        inside = rnd.choice(items)[1] or ""
        cut = inside[: rnd.choice([len(inside), len(inside) - 4])]
        docs.append((i, " ".join([word() for _ in range(30)] + [cut, cut.upper(), word()])))
    docs += [(40, " ".join(["aa b1 x"] * 3000)), docs[10]]
    got = benchmark_overlap(
        spark.createDataFrame([(*d, "s", 1) for d in docs], DOC), spark.createDataFrame([(*i, "s") for i in items], ITEM))
    assert sorted(map(tuple, got.collect())) == sorted((d, *_expected(t, items)) for d, t in docs)


def test_no_documents_and_no_items(spark):
    none, docs = spark.createDataFrame([], ITEM), spark.createDataFrame([(1, "a b", "", 1), (None, "a", "", 1)], DOC)
    assert {(r.doc_id, r.n_words, r.contaminated) for r in benchmark_overlap(docs, none).collect()} == {(1, 2, False), (None, 1, False)}
    assert benchmark_overlap(docs.limit(0), spark.createDataFrame([(1, "a b", "")], ITEM)).collect() == []


def test_main_path_runs_no_python(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 1)], DOC), spark.createDataFrame([(1, "a b", "")], ITEM)
    plan = benchmark_overlap(docs, items)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow(Eval|InPandas)", plan)
