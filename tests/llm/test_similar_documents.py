import itertools
import random
import re

from portflow.llm.components import connected_components
from portflow.llm.similar_documents import similar_documents

SCHEMA = "doc_id long, text string, id string, n long"


def _set(text, k):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def _expected(rows, k, percent):
    sets = [_set(r[1], k) for r in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = group[i], group[j]
            group = [a if g == b else g for g in group]
    return sorted((r[0], len(s), min(q[0] for q, h in zip(rows, group) if h == g)) for r, s, g in zip(rows, sets, group))


def _rows():
    """Made-up texts: families of edited copies, odd white space and characters."""
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 5)))
    texts = [None, "", " \t\n", "one", "One", "one two", "x y z", "É é", "é é", "a b c d", "a b c d"]
    for _ in range(12):
        base = [word() for _ in range(rnd.randint(20, 120))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
    texts.append(" ".join(["again"] * 5000))
    return [(i * 3, t, "x", None) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for k, percent in ((3, 90), (5, 80)):
        got = sorted(map(tuple, similar_documents(docs, k, percent).collect()))
        assert got == _expected(rows, k, percent)


def test_blocks_do_not_change_groups(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, similar_documents(docs, block_texts=3).collect()))
    assert got == _expected(rows, 3, 90)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(4, "a b c d e", "", 1), (4, "a b c d e", "", 1), (None, "A b c d e", "", 1), (None, None, "", 1)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(4, 3, 4), (4, 3, 4), (None, 3, 4), (None, 0, None)]))
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 140)] + [(139, 50), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(31)}, **{x: 50 for x in [50, *range(100, 140)]}}
