import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(spark, scratch):
    """Made-up prose with a planted copy, near copy, benchmark passage, key and junk."""
    rnd = random.Random(6)
    prose = lambda n: " ".join("".join(rnd.choice("abcdeilmnorst") for _ in range(rnd.randint(2, 8))) for _ in range(n)).capitalize() + "."
    texts = [prose(rnd.randint(30, 120)) for _ in range(150)]
    item = prose(25)
    junk = [" | ".join(prose(60).split()).upper() for _ in range(60)]
    planted = [texts[3], texts[4] + " extra", texts[5] + " " + item, prose(40) + ' token = "0123456789abcdef0123456789abcdef" ' + prose(9), None, ""]
    rows = [(i, t, "en", None, len(t or "")) for i, t in enumerate([*texts, *junk, *planted])]
    rows.append(rows[7])
    tables = {
        "documents": spark.createDataFrame(rows, SCHEMA), "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
        "labels": spark.createDataFrame([(i, int(i < 150), 0) for i in range(0, 210, 2)], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    return rows


def test_each_stage_does_its_work_and_keeps_clean_documents(spark, scratch):
    rows = _folder(spark, scratch)
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch)
        assert number == 4 or out.columns == docs.columns
        out.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
    assert not set(range(150, 210)) & set(kept[0]) and len(set(range(150)) - set(kept[0])) <= 3
    assert set(kept[0]) - set(kept[1]) == {210, 211} and len(kept[1]) == len(set(kept[1]))
    assert set(kept[1]) - set(kept[2]) == {212} and sorted(kept[3]) == sorted(kept[2])
    texts = {r.doc_id: r for r in spark.read.parquet(f"{scratch}/3").collect()}
    assert "[secret]" in texts[213].text and "0123456789abcdef" not in texts[213].text and texts[213].n_chars == len(texts[213].text)
    assert all(texts[i].text == rows[i][1] for i in texts if i != 213)
    assert set(kept[4]) == set(kept[3])


def test_shared_and_missing_ids_and_extra_columns(spark, scratch):
    rnd = random.Random(9)
    prose = lambda n: " ".join("".join(rnd.choice("abcdeilmnorst") for _ in range(rnd.randint(2, 8))) for _ in range(n))
    first, second, third, item = prose(60), prose(60), prose(60), prose(20)
    rows = [
        (1, first), (2, first + " end"), (2, second),            # a near copy shares its id with a clean text
        (None, third), (None, third + " end"), (None, prose(60)),  # near copies without an id
        (7, item + " " + prose(30)), (7, prose(40)), (8, None), (8, None), (9, ""), (None, ""),
    ]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", len(t or ""), 1, "x", 2) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, wanted int, key string, version int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.distinct_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    texts = sorted((str(r.doc_id), str(r.text)) for r in kept.collect())
    gone = [rows[1], rows[4] if ("None", third) in texts else rows[3], rows[8]]
    expected = sorted((str(i), str(t)) for i, t in rows)
    for i, t in gone:
        expected.remove((str(i), str(t)))
    assert texts == expected
    unseen = corpus_pipeline.unseen_documents(spark, docs, scratch)
    assert unseen.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in unseen.collect()) == sorted((str(i), str(t)) for i, t in rows if t != rows[6][1])


def test_empty_tables(spark, scratch):
    for name, schema in {"documents": SCHEMA, "benchmark": "item_id long, text string", "labels": "doc_id long, quality int, toxic int"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
