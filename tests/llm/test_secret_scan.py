import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from portflow.llm.secret_scan import KINDS, secrets_in, train_secrets, without_secrets

SCHEMA = "doc_id long, text string, kind string, start int"
# All keys and passwords below are made up for these tests.
PATTERNS = [
    (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, re.A | re.I),
    (r"AKIA[A-Z0-9]+", 0, 16, 0), (r"[0-9a-f]+", 0, 32, 0),
]


def _brute_force(text):
    return sorted((m.start(), k, m.end()) for k, (p, group, least, flags) in enumerate(PATTERNS) for m in re.finditer(p, text or "", flags) if len(m[group]) >= least)


def _texts():
    rnd = random.Random(4)
    key = lambda letters, n: "".join(rnd.choice(letters) for _ in range(n))
    made = [None, "", "é" * 40 + "token=" + "a1" * 20, "AKIA" + "Q" * 11, "AKIA" + "Q" * 12 + "é", "ſecret: 12345678", "x" * 70000 + " passwd='hunter2hunter2'"]
    for _ in range(300):
        parts = ["wörd", "mail2.example.com", "secret", "4111111111111111", "ApI_KEY = \"" + key("abcXYZ09+/", rnd.randint(5, 12)), "Token :" + key("0123456789abcdef", rnd.randint(6, 40)),
                 "AKIA" + key("AB01", rnd.randint(5, 20)), key("0123456789abcdef", rnd.randint(28, 36)), "a-long/path/to.some_file", "\n"]
        made.append(" ".join(rnd.choice(parts) for _ in range(rnd.randint(1, 25))))
    return made


@pytest.fixture(scope="module")
def model(spark):
    return train_secrets(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(_texts())], SCHEMA), steps=600)


def test_pattern_findings_equal_brute_force(spark, model):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in docs.select("doc_id", secrets_in(model, F.col("text")).alias("found")).collect():
        got = [(f["start"], KINDS.index(f.kind), f.end) for f in r.found]
        assert got == sorted(got)
        assert [f for f in got if f[1] < 3] == _brute_force(texts[r.doc_id])


def test_learned_findings_on_unseen_keys_and_plain_runs(model):
    import pyarrow as pa

    rnd = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = pa.array(["see " + "".join(rnd.choice(letters) for _ in range(36)) + " here" for _ in range(200)])
    plain = pa.array([f"mail{rnd.randint(1, 9)}.example.com {rnd.randint(10**15, 10**16)}" for _ in range(200)])
    assert np.mean([bool(f) for f in model.findings(keys)]) > 0.9
    assert np.mean([bool(f) for f in model.findings(plain)]) < 0.02


def test_keys_beside_a_pattern_finding(model):
    import pyarrow as pa

    rnd = random.Random(10)
    key = lambda letters, n: "".join(rnd.choice(letters) for _ in range(n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts, places = [], []
    for i in range(200):
        known = "see mail2.example.com/" + key("0123456789abcdef", 32) if i % 2 else "see AKIA" + key("ABCXYZ0123", 16)
        texts.append(f"{known}/{key(letters, 40)} here")
        places.append(len(known) + 1)
    found = model.findings(pa.array(texts))
    assert all(any(k in (1, 2) for _, k, _ in f) for f in found)
    assert np.mean([any(k == 3 and a <= p and b >= p + 40 for a, k, b in f) for f, p in zip(found, places)]) > 0.9
    assert np.mean([any(k == 3 and b < p for _, k, b in f) for f, p in zip(found, places)]) < 0.02


def test_recall_holds_among_many_runs_that_look_like_keys(spark):
    import pyarrow as pa

    rnd = random.Random(11)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    text = lambda: "see " + "".join(rnd.choice(letters) for _ in range(rnd.randint(20, 64))) + " here"
    docs = spark.createDataFrame([(i, text(), "", 1) for i in range(1500)], SCHEMA)
    model = train_secrets(docs, steps=300)
    assert np.mean([bool(f) for f in model.findings(pa.array([text() for _ in range(300)]))]) > 0.9
    assert 0 < model.precision < 0.9


def test_every_run_is_learned_from(spark, monkeypatch):
    from portflow.llm import secret_scan

    seen = []
    monkeypatch.setattr(secret_scan, "_next_round", lambda network, examples, *_: seen.append(examples) or network)
    rnd = random.Random(12)
    # Made-up host names and tokens.
    docs = spark.createDataFrame([(i, f"host{i}.example.com/some/path token={rnd.getrandbits(160):040x}", "", 1) for i in range(6000)], SCHEMA)
    train_secrets(docs)
    windows = seen[0].where(F.col("window").contains(F.lit(b"example.com/some/path"))).select("window").distinct()
    assert windows.where(F.col("window").contains(F.lit(b"host"))).count() >= 6000
    assert seen[0].where(F.col("window").contains(F.lit(b"token="))).where("key = 1").select("window").distinct().count() >= 6000


def test_all_pieces_of_long_runs_are_learned_from_and_calibrate(spark, monkeypatch):
    from portflow.llm import secret_scan

    seen, judged = [], []
    isotonic = secret_scan.isotonic
    monkeypatch.setattr(secret_scan, "_next_round", lambda networks, examples, *_: seen.append(examples) or networks)
    monkeypatch.setattr(secret_scan, "isotonic", lambda centres, positives, totals: judged.append(totals.sum()) or isotonic(centres, positives, totals))
    # Made-up paths and a made-up key, each with its mark far behind the start.
    texts = ["some/long.path/" * 9 + "Zebra/end", "token=" + "0a" * 60 + "Quagga", "AKIA" + "Q" * 16 + "/beside.a.finding/Okapi"]
    train_secrets(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA))
    for mark, key in ((b"Zebra", 0), (b"Quagga", 1), (b"Okapi", 0)):
        assert seen[0].where(F.substring("window", 17, 48).contains(F.lit(mark))).where(F.col("key") == key).count() > 0
    assert judged == [seen[0].count()]


def test_redaction_and_no_documents(spark, model):
    docs = spark.createDataFrame([(1, "é token = abcdefgh1 end", "", 1), (2, None, "", 1), (3, "clean", "", 1)], SCHEMA)
    assert [r[0] for r in docs.orderBy("doc_id").select(without_secrets(model, F.col("text"))).collect()] == ["é [secret] end", None, "clean"]
    none = docs.limit(0)
    assert none.select(secrets_in(train_secrets(none, steps=5), F.col("text"))).collect() == []
