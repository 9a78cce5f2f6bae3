"""The corpus pipeline on small made-up tables with odd rows and columns."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` string, __copy string, `copy` int, size int"


def stored(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], i % 2, 0) for i, r in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_in_order(spark, tmp_path):
    rng = random.Random(3)
    parts = {"xa": ["lo", "mi", "ran", "te"], "xb": ["ghu", "kz", "ovr", "shp"]}
    texts = [(" ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(80)), lang) for lang in ["xa", "xb"] * 60]
    odd = [(None, None), ("", "xa"), ("lo " * 500, "xa"), ("1 2 3 " * 40, None), (texts[0][0] + " " * 200_000, "xa"), texts[2], texts[2]]
    rows = [(i, t, lang, f"s{i % 3}" if i % 7 else None, None, "x", "x", 1, 1) for i, (t, lang) in enumerate(texts + odd)]
    folder = stored(spark, tmp_path, rows + rows[5:6])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns, name
        kept = {r.doc_id for r in after.select("doc_id").collect()}
        assert kept and kept <= before, name
        if name == "quality rules":
            assert not kept & {120, 121, 122} and kept >= set(range(120))
        if name == "SimHash near-dedup":
            assert not kept & {124, 125, 126} and {0, 2} <= kept
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None, None, None, None)]])
def test_nothing_to_pack(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, rows)).count() == 0
