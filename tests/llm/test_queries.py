"""The queries over whole tables: folds, columns, limits and laws."""

import math
import random
import zlib
from collections import Counter

import pytest

from retail_marts.llm import queries, rules


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def texts(spark, sf_small):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}


@pytest.mark.parametrize("query, folds, held", [
    (queries.document_languages, 5, 0), (queries.document_quality, 3, 1), (queries.language_model_scores, 10, 0)])
def test_models_say_which_documents_they_did_not_learn_from(spark, sf_small, texts, query, folds, held):
    rows = query(spark, sf_small).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: fold(i, folds) == held for i in texts}
    if query is not queries.language_model_scores:
        assert all(0 <= r.score <= 1 for r in rows)


def test_predicted_quality_follows_the_score(spark, sf_small):
    assert all(r.predicted == (r.score >= 0.5) for r in queries.document_quality(spark, sf_small).collect())


def test_shards_by_rows(spark, sf_small, texts):
    rows = queries.sharded_documents(spark, sf_small).collect()
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(r.law == "rows" and r.grown_shard is None and r.size == len(texts[r.doc_id].encode()) + 1 for r in rows)


def test_mix_takes_half_as_much_again(spark, sf_small, texts):
    rows = queries.mixed_sources(spark, sf_small).collect()
    sizes = {i: len(t.encode().split()) for i, t in texts.items()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(sizes.values()), abs=max(sizes.values()))


def test_windows_hold_every_token_once(spark, sf_small, texts):
    documents, windows = {}, {}
    for r in queries.packed_documents(spark, sf_small).collect():
        documents.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(documents) == set(texts)
    for pieces, total in [(sorted(p), p[0][2]) for p in documents.values()] + [(sorted(p), None) for p in windows.values()]:
        at = 0
        for start, length, *_ in pieces:
            assert start == at and length > 0
            at += length
        assert at == total if total else at <= 1024


def test_groups_link_fingerprints_of_three_bits(spark, sf_small):
    rows = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in queries.duplicate_groups(spark, sf_small).collect()}
    root = {i: i for i in rows}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sorted(rows):
        for j in rows:
            if j < i and (rows[i][0] ^ rows[j][0]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert {i: c for i, (_, c) in rows.items()} == {i: find(i) for i in rows}


def test_contaminated_documents_name_items(spark, sf_small):
    rows = queries.contaminated_documents(spark, sf_small).collect()
    assert all(r.contaminated == (r.n_hit > 0) == (r.n_items > 0) and len(r.items_sha256) == 64 for r in rows)


def test_whitened_embeddings(spark, sf_small):
    rows = queries.whitened_embeddings(spark, sf_small).collect()
    assert Counter(r.component for r in rows) == dict.fromkeys(range(1, 9), rows[0].n)
    assert all(r.identity_error < 1e-4 and r.deviation >= 0 for r in rows)


def test_verdicts_follow_proven_cutoffs(spark):
    """Made-up texts: some good ones with marks in them, so that cutoffs differ by language."""
    rng = random.Random(12)
    rows = []
    for i in range(1500):
        lang = ("xa", "xb", None)[i % 3]
        marks = rng.choice([0] * 200 + [5, 20]) if lang != "xb" else rng.randint(0, 30)
        marks += 200 * (i % 10 == 0)  # junk without a label
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(60)] + [f"#{j}*|" for j in range(marks)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), lang, 1 if i % 2 else None))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = rules.judge_documents(table, table.select("doc_id", "quality")).collect()
    strata = {r.stratum: [x for x in found if x.stratum == r.stratum] for r in found}
    for mine in strata.values():
        good = [r.badness for r in mine if r.doc_id % 2 and not r.base_failed]
        proven = []
        for cutoff in rules.CUTOFFS:
            k, n = sum(b > cutoff for b in good), len(good)
            chance = sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
            if chance <= 0.05 / len(rules.CUTOFFS) / len(strata):
                proven.append(cutoff)
        cutoff = min(proven, default=None)
        assert {r.cutoff for r in mine} == {cutoff}
        assert all(r.kept == (not r.base_failed and (cutoff is None or r.badness <= cutoff)) for r in mine)
    assert {r.kept for r in found} == {True, False}
