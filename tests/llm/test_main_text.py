import numpy as np
import pytest
from pyspark.sql import functions as F

from portflow.llm.example_pages import example_pages
from portflow.llm.main_text import main_text, text_blocks, train_main_text

ARTICLE = """<body><nav><a href=/>Home</a><a href=/x>News</a></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A  title &amp; more</h1><p>First\n paragraph <i>in</i>line.<p><b>Second &eacute;&#33;<br>line<div class="ad">Buy this now.</div>
<p>Third one.</p><section id="comments"><p>A reader says so.</p></section></article><footer>&copy; 2024</footer><script>var t="</p>";</script>"""


@pytest.fixture(scope="module")
def model():
    return train_main_text(example_pages())


def test_held_out_pages(model):
    right = []
    for html, main in example_pages(200, seed=99):
        blocks = text_blocks(html)
        right += [(b.text in main) == label for b, label in zip(blocks, model.labels(blocks))]
    assert np.mean(right) > 0.99


def test_extraction_and_odd_pages(spark, model):
    pages = [(1, ARTICLE), (2, None), (3, ""), (4, "<nav><a>x</a></nav>"), (5, "<article><p>Cut off in the mid"), (6, "<article>" + "<div>" * 3000 + "<p>Deep.</p>"),
             (7, "<article><p>" + "long text, " * 20000 + "end.</p></article>"), (8, "</p></div><article><p>Stray tags.</i></p>")]
    docs = spark.createDataFrame([(*p, "", 1) for p in pages], "page_id long, html string, text string, n int")
    got = dict(docs.select("page_id", main_text(model, F.col("html"))).collect())
    assert got[1] == "A title & more\nFirst paragraph inline.\nSecond é! line\nThird one."
    assert (got[2], got[3], got[4], got[5], got[6], got[8]) == ("", "", "", "Cut off in the mid", "Deep.", "Stray tags.")
    assert len(got[7]) == len("long text, ") * 20000 + 4
    assert docs.limit(0).select(main_text(model, F.col("html"))).collect() == []


def test_viterbi_finds_the_best_labels(model):
    blocks = text_blocks(ARTICLE)[:8]
    gain = [sum(model.weights.get(f, 0.0) for f in ["", *b.features]) for b in blocks]
    score = lambda labels: sum(g for g, l in zip(gain, labels) if l) + sum(model.steps[a][b] for a, b in zip(labels, labels[1:]))
    every = [[bool(k >> i & 1) for i in range(len(blocks))] for k in range(1 << len(blocks))]
    assert score(model.labels(blocks)) == pytest.approx(max(map(score, every)))


def test_nothing_to_learn_from():
    with pytest.raises(ValueError):
        train_main_text([("", set())])


@pytest.mark.parametrize("inner, text", [
    ("<p>one <svg/> two</p>", "one two"), ("<p>Let <math><mi>x</mi><mspace/></math> be real.</p>", "Let x be real."),
    ("<p>one <svg><title>icon</title><path/></svg> two</p>", "one two"), ("<p>one <svg><g></p><p>two</p>", "one\ntwo"),
    ("<p>A <object>film</object> here.</p><noscript>Please enable scripts.</noscript><p>Last.</p>", "A film here.\nLast.")])
def test_formulas_and_objects_are_text_and_drawings_are_not(model, inner, text):
    assert model.extract(f"<article><h1>A title</h1>{inner}</article>") == f"A title\n{text}"
