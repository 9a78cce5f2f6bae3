"""Benchmark passages in made-up documents, against a plain search."""

import random
import re

import numpy as np
import pytest

from retail_marts.llm import decontamination
from retail_marts.llm.fm_index import FMIndex

ITEMS = [(1, "How many red boats sail past the old stone pier today?"), (2, "Name the town"), (3, None), (4, " .. "),
         (2, "name THE town"), (None, "never named at all"), (10, "Über den Fluss und weiter")]


def plain(text, window):
    """(words, words hit, items) by looking at every place of every phrase."""
    find = lambda t: re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, items = find(text), set(), set()
    for item, passage in ITEMS:
        w = find(passage)
        for p in [w[i:i + window] for i in range(max(1, len(w) - window + 1))] if w else []:
            for i in range(len(words) - len(p) + 1):
                if words[i:i + len(p)] == p:
                    hit |= set(range(i, i + len(p)))
                    items |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(items)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    passages = [p for _, p in ITEMS if p]
    mixed = [" ".join(rng.choice(passages + ["boats sail past the old", "one, two", "town"]) for _ in range(9)) for _ in range(40)]
    return [None, "", "...", "town", "x" * 300_000, "name the " * 50_000 + "town", passages[0].upper(), *mixed, *mixed[:5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, items string, n_hit string")


@pytest.mark.parametrize("window, most_phrases", [(4, 1000), (4, 5), (10, 1000)])
def test_every_passage_is_found(spark, docs, texts, window, most_phrases):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontamination.find_passages(docs, items, window, most_phrases).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r["items"]) == plain(texts[r.doc_id], window)


def test_spans_can_be_cut_out(spark):
    docs = spark.createDataFrame([(1, "Ah! NAME: the town, or name the town. Só, name it."), (2, None), (2, "clean")], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS[1:2], "item_id long, text string")
    found = decontamination.find_passages(docs, items).join(docs, "doc_id").where("doc_id = 1")
    cut = found.select(decontamination.without_spans(found["text"], found["spans"]).alias("text")).first()
    assert cut.text == "Ah! , or . Só, name it."


def test_empty_tables(docs, spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.find_passages(docs.where("false"), items).count() == 0
    assert decontamination.find_passages(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_index_spans_several_shards(monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 7)
    phrases = decontamination.Phrases({b"a": 1, b"b": 2}, np.array([[0, 1, 2], [1, 1, 2]]), [["1"], ["2"]])
    text = "a a b a b b a a b b a a a b a"
    (found,) = decontamination.search([text], [[]], phrases)
    assert found[1] == sum(len(m[0]) // 2 + 1 for m in re.finditer("a( a)? b", text)) and found[3] == {"1", "2"}


def test_index_finds_all_positions():
    rng = np.random.default_rng(2)
    for most in (1, 2, 9):
        text = rng.integers(1, most + 1, 400)
        phrases = np.array([[0, 0, 1], [0, 1, 1], [1, most, 1], [most, most, most]])
        found = sorted(zip(*(x.tolist() for x in FMIndex(text, most, sample=5).find(phrases))))
        assert found == [(row, i) for row, p in enumerate(phrases) for i in range(400)
                         if (q := p[p > 0].tolist()) == text[i:i + len(q)].tolist()]
