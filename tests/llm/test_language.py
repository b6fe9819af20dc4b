import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from portflow.llm.language import _sequences, language_of, train_languages

SCHEMA = "doc_id long, text string, lang string, score string"


def _docs(seed, count):
    """Made-up words of two invented languages that differ in their syllables."""
    rnd = random.Random(seed)
    syllables = {"aa": ["ka", "to", "mi", "ré", "su"], "bb": ["sch", "ent", "ung", "ki", "or"]}
    word = lambda lang: "".join(rnd.choice(syllables[lang]) for _ in range(rnd.randint(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(rnd.randint(3, 80))).title(), lang, "s") for i in range(count) for lang in [rnd.choice(["aa", "bb"])]]


def test_held_out_accuracy_and_texts_without_letters(spark):
    model = train_languages(spark.createDataFrame(_docs(1, 400) + [(900, None, "aa", ""), (901, "x", None, "")], SCHEMA))
    odd = [(-1, None, "", ""), (-2, "", "", ""), (-3, "12 $ \n!", "", ""), (-4, "字" * 70000, "", ""), (-5, "𝔞", "", "")]
    docs = spark.createDataFrame(_docs(2, 200) + odd, SCHEMA)
    got = {r.doc_id: r for r in docs.select("doc_id", "lang", language_of(model, F.col("text")).alias("found")).collect()}
    assert np.mean([r.found.lang == r.lang for i, r in got.items() if i >= 0]) > 0.98
    assert [tuple(got[i].found) for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert all(0 <= r.found.score <= 1 for r in got.values()) and got[-4].found.lang in ("aa", "bb")
    assert docs.select(language_of(model, F.lit("to mi"), 1.01).lang).first()[0] == "und"


def test_chances_of_a_context_sum_to_one(spark):
    model = train_languages(spark.createDataFrame(_docs(1, 60), SCHEMA))
    last = np.arange(0x110000)
    codes = np.column_stack([np.full(len(last), (ord("k") << 21) | ord("a")), (ord("t") << 21) | last])
    chances = np.exp(model._log_chance(codes, 4))
    assert np.allclose(chances.astype(float).sum(axis=0), 1, atol=1e-4)


def test_the_text_around_it_does_not_change_a_text(spark):
    model = train_languages(spark.createDataFrame(_docs(1, 60), SCHEMA))
    texts = ["Ka to", "", "schor ki", "ung"]
    whole = model.cross_entropies(pa.array(texts))
    assert np.allclose(whole, np.concatenate([model.cross_entropies(pa.array([t])) for t in texts]), equal_nan=True)


def test_letters_and_symbols_beyond_16_bits(spark):
    model = train_languages(spark.createDataFrame(_docs(1, 60), SCHEMA))
    names, _ = model.identify(pa.array(["\U0001F916" * 5, "\U00020000" * 5, "\U00010000" * 5]))
    assert names[0] == "und" and "und" not in names[1:]


def test_every_sequence_counts(spark):
    """More distinct sequences than 200,000, each met once."""
    rnd = random.Random(3)
    text = lambda: "".join(chr(rnd.randint(0x4E00, 0x9FFF)) for _ in range(1000))
    docs = [(i, text(), "aa", "") for i in range(260)] + [(1000, "ka to mi", "bb", "")]
    model = train_languages(spark.createDataFrame(docs, SCHEMA), calibration_share=1000, part_rows=50_000)
    codes, _ = _sequences(pa.array([d[1] for d in docs[:260]]))
    assert len(model.chances[3].files) > 4
    assert model.chances[3].values(*codes.T, 2)[1].mean() > 0.98


def test_nothing_to_learn_from(spark):
    with pytest.raises(ValueError):
        train_languages(spark.createDataFrame([(1, None, "aa", "")], SCHEMA))
