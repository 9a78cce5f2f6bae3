"""Spelling variants in made-up texts, against a comparison of all word pairs."""

import random
import re
from collections import Counter

from retail_marts.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:])


def test_variants_match_all_pairs(spark):
    rng = random.Random(11)
    letters = "abéz"
    texts = [None, "", "¿?", "A" * 30_000 + " " + "a" * 29_999 + " " + "a" * 30_000 + " " + "a" * 29_999]
    for root in ("".join(rng.choices(letters, k=7)) for _ in range(12)):
        texts += [f"{root.upper()} {root}"] * 200
        for _ in range(25):
            i = rng.randrange(7)
            word = root[:i] + rng.choice(["", "a", "éz", "bb"]) + root[i + 1:]
            texts += [f"{word}, x"] * rng.choice([1, 2, 3, 30])
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 3 * counts[w] else None
    docs = spark.createDataFrame([(t, "x", "x") for t in texts], "text string, word string, n string").repartition(5)
    rows = spelling.spelling_variants(docs, shortest=6, ratio=3).collect()
    assert {r.word for r in rows} == set(counts) and any(form.values())
    for r in rows:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            form[r.word], root, counts[r.word], len(near[r.word]), counts.get(form[r.word]))
    assert spelling.spelling_variants(docs.where("false")).count() == 0


def test_neighbourhood_holds_all_edits():
    words = ["abcdefgh", "bcdefgh", "abcdxfgh", "abcdefghé", "zabcdefgh"]
    codes = spelling.codes(words)
    (_, symbols), = spelling.reduced(words[:1])
    around = {c for block in spelling.neighbourhood(symbols) for c in block.ravel().tolist()}
    assert set(codes.tolist()) <= around
