import random

import numpy as np
from pyspark.sql import functions as F

from portflow.llm.calibration import isotonic
from portflow.llm.text_quality import quality_score, train_quality

DOC = "doc_id long, text string, quality string, label int"


def test_held_out_accuracy(spark):
    """Made-up sentences against made-up menus, shouting and repetition."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefghié") for _ in range(rnd.randint(1, 9)))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rnd.randint(5, 200))]
        bad = [" | ".join(words), " ".join(words).upper() + "!!", " ".join(words[:3] * 40)][i % 3]
        good = i % 4 > 0
        rows.append((i, " ".join(words).capitalize() + "." if good else bad, "?", 9))
        labels.append((i, int(good), None))
    docs = spark.createDataFrame(rows + [(900, None, "", 1), (901, "", "", 1), (902, "ab " * 90000, "", 1)], DOC)
    known = spark.createDataFrame(labels + [(5000, 1, ""), (3, None, "")], "doc_id long, quality int, text string")
    model = train_quality(docs, known.where("doc_id % 2 = 0"))
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(model, F.col("text")).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 603 and got[900] == got[901]
    right = [(got[i] >= 0.5) == bool(q) for i, q, _ in labels if i % 2]
    assert np.mean(right) > 0.9


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "", 1)], DOC)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert docs.select(quality_score(train_quality(docs, none), F.col("text"))).first()[0] == 0.5
    one = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert docs.limit(0).select(quality_score(train_quality(docs, one), F.col("text"))).collect() == []


def test_isotonic_pools_falling_shares():
    fit = isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([1.0, 0.0, 0.0, 9.0]), np.array([10.0, 10.0, 0.0, 10.0]))
    shares = fit(np.array([-5.0, 0.5, 3.0, 9.0]))
    assert (np.diff(shares) >= 0).all() and 0 < shares[0] < 0.1 and 0.8 < shares[-1] < 1
