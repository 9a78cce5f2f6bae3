"""The text operators against brute force, on small tables made up to be awkward."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_marts.llm import (chat, language, metric_search, mixing, near_duplicates, packing, passage_quality,
                              pitman_yor, rules, sharding, simhash)

SCHEMA = ("doc_id long, text string, lang string, source string, size string, target string, copies string, "
          "rank string, word string, n string, stratum string, fingerprint string, score string, cell string")


def made_up_texts():
    """Made-up words in two invented languages, with copies, near copies and odd rows."""
    rng = random.Random(7)
    parts = {"xa": ["lo", "mi", "ran", "te"], "xb": ["ghu", "kz", "ovr", "shp"]}
    rows = []
    for i in range(120):
        lang = "xa" if i % 3 else "xb"
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(40, 160))]
        rows.append((" ".join(words), lang, f"s{i % 4}" if i % 9 else None))
    rows += [rows[5]] * 4 + [(rows[6][0] + " lo", "xa", "s0"), (None, "xa", "s1"), ("", None, None), (" \n\t ", "xa", "s2"),
             ("12 34", "xb", "s1"), ("lo mi ran " * 3000, "xa", "s3"), ("lo", None, "s0"), ("$$$ " * 90, "xb", "s3")]
    return rows


@pytest.fixture(scope="module")
def texts():
    return {i: row for i, row in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Every name that operators use inside is also a column here."""
    return spark.createDataFrame([(i, *row, *["x"] * 10) for i, row in texts.items()], SCHEMA).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def words(text):
    return (text or "").encode().split()


def test_mix_meets_targets(docs, texts, none):
    mix = {r.doc_id: r for r in mixing.fair_mix(docs).collect()}
    assert {i: r["size"] for i, r in mix.items()} == {i: len(words(t[0])) for i, t in texts.items()}
    sizes = Counter()
    for i, (_, _, source) in texts.items():
        sizes[source] += mix[i]["size"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [3, 1, 2, 3, 1]))
    targets, free = {}, set(sizes)
    while free:  # give out by weight; cut at twice the source; give out again
        level = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in over} if over else {s: level * weights[s] for s in free}
        free = free - over if over else set()
    for source, target in targets.items():
        mine = [mix[i] for i, t in texts.items() if t[2] == source]
        assert mine[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in mine) - target) <= max(r["size"] for r in mine)
    assert all(r.copies <= 2 for r in mix.values())
    again = {r.doc_id: r.taken for r in mixing.fair_mix(docs.repartition(7)).collect()}
    assert again == {i: r.taken for i, r in mix.items()}
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in mix.values())
    assert mixing.fair_mix(none).count() == 0


def test_shards_are_even_and_gapless(docs, texts, none):
    rows = sharding.shard_documents(docs, 7).collect()
    assert len(rows) == len(texts)
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id][0] or "").encode()) for r in rows)
    assert sharding.shard_documents(none, 7).count() == 0


def test_one_more_shard_moves_few_documents():
    rng = np.random.default_rng(1)
    counts = dict(enumerate(rng.poisson(6, sharding.CELLS).tolist()))

    def owners(shards):
        return {(cell, rank): shard for cell, first, end, shard, _ in sharding.plan_ring(counts, shards)
                for rank in range(first, end)}
    before, after = owners(16), owners(17)
    assert len(before) == len(after) == sum(counts.values())
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.35  # dealing by remainder would move 16 of 17


def test_measures_match_a_plain_count(docs, texts):
    for r in rules.text_measures(docs).collect():
        text = texts[r.doc_id][0] or ""
        w = words(text)
        seen, covered = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[w[i], w[i + 1], w[i + 2]] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(len(x.decode()) for x in w), sum(map(text.count, rules.SYMBOLS)),
            len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.05), (3, 200, 0.05), (9, 200, 0.05), (40, 1000, 0.05), (60, 1000, 0.05), (0, 100_000, 0.05)]
    rows = spark.createDataFrame(cases, "k long, n long, p double")
    found = {(r.k, r.n): r.t for r in rows.select("k", "n", rules.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("t")).collect()}
    for k, n, p in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                             + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
        assert found[k, n] == pytest.approx(1.0 if k >= n * p else exact, rel=1e-7)


def test_cutoffs_need_proof(spark):
    good = spark.createDataFrame([("many", 0.1)] * 600 + [("many", 0.9)] * 60 + [("few", 0.1)] * 20,
                                 "stratum string, badness double")
    found = {r.stratum: r for r in rules.certified_cutoffs(good).collect()}
    assert set(found) == {"many"} and found["many"].cutoff == 1.0


def test_rules_without_labels_keep_what_passes_the_base(spark, docs, none):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = rules.judge_documents(docs, labels).collect()
    assert all(r.kept != r.base_failed for r in rows) and any(r.kept for r in rows)
    assert rules.judge_documents(none, labels).count() == 0


def test_pieces_hold_every_id_once(docs, texts, none):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(docs.coalesce(2), ranks, size=256).collect()
    for i, (text, _, _) in texts.items():
        ids = reference.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    fill = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill[r.sequence_id]
        fill[r.sequence_id] += r.length
    assert sum(n < 256 for n in fill.values()) <= 2 and max(fill.values()) == 256
    assert packing.pack_documents(none, ranks).count() == 0


def test_groups_match_all_pairs(docs, texts, none):
    def slow(text):
        w = (text or "").encode().lower().split()
        runs = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [simhash.xxh64_intdigest(x, 42) for x in runs]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    code = {i: slow(t[0]) for i, t in texts.items()}
    group = {i: i for i in code}
    for _ in code:  # spread the smallest id until nothing changes
        spread = {i: min(group[j] for j in code if (code[i] ^ code[j]).bit_count() <= 3) for i in code}
        if spread == group:
            break
        group = spread
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == code
    assert {r.doc_id: r.component_id for r in rows} == group
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_dense_leaf_is_linked_as_by_all_pairs():
    rng = np.random.default_rng(2)
    codes = np.unique(rng.integers(0, 2**12, 400) | (rng.integers(0, 3, 400) << 40))
    links = [(int(a), int(b)) for a, others in near_duplicates.link_leaf(codes, 2) for b in others]
    group = {int(c): {int(c)} for c in codes}
    for a, b in links:
        assert (a ^ b).bit_count() <= 2
        merged = group[a] | group[b]
        group |= dict.fromkeys(merged, merged)
    assert len(links) < len(codes)
    assert all(b in group[a] for a in group for b in group if (a ^ b).bit_count() <= 2)


def test_links_count_the_highest_bit():
    base = 0x0123456789ABCDEF
    near = [1 << 63 | 1 << a | 1 << b for a in range(63) for b in range(a + 1)]  # two or three bits
    far = [0b1111 << 60, 1 << 63 | 0b111]
    for others in ([], [base ^ 0xFFFF << 20], [base ^ 0xFFFF << 20, base ^ 0xFFFF << 44 ^ 1 << 63]):
        leaves = [[base, base ^ x, *others] for x in near + far]
        rows = pd.DataFrame([(i, c) for i, codes in enumerate(leaves) for c in codes], columns=["leaf", "fingerprint"])
        rows["fingerprint"] = rows["fingerprint"].to_numpy(np.uint64).view(np.int64)
        links = pd.concat(near_duplicates.link_leaves(iter([rows[:501], rows[501:]]), 3))
        assert links.dtypes.tolist() == [np.int64, np.int64]
        found = {frozenset((a % 2**64, b % 2**64)) for a, b in links.itertuples(index=False)}
        assert found == {frozenset((base, base ^ x)) for x in near}


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.3, 8).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[4][1]) for i in range(40)]  # ties
    vectors += [(800, None), (801, [float("nan")] * 8), (802, [None] * 8), (803, [float("inf")] * 8), (804, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    table = table.select("vec_id", metric_search.scaled(F.col("embedding")).alias("vector"))
    found = {}
    for r in metric_search.top_inner_products(table, table.where("vec_id % 20 = 0"), k=4).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors[:740]}
    assert set(found) == {i for i in whole if i % 20 == 0}
    for i, rows in found.items():
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:4]
        assert sorted(rows) == [(k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert metric_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2**20, 2**28])
def test_search_is_exact_for_large_components(spark, monkeypatch, size):
    monkeypatch.setattr(metric_search, "SHARD_ROWS", 40)
    rng = np.random.default_rng(6)
    whole = {i: v for i, v in enumerate(rng.integers(-size, size, (300, 6)).tolist())}
    whole |= {300 + i: [x + i % 3 for x in whole[0]] for i in range(30)}  # nearly alike
    table = spark.createDataFrame(list(whole.items()), "vec_id long, vector array<long>")
    found = {}
    for r in metric_search.top_inner_products(table, table.where("vec_id % 10 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for i, rows in found.items():
        best = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)[:5]
        assert sorted(rows) == [(k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert len(found) == 33


def test_search_skips_most_of_clustered_vectors():
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 1, (40, 16))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.floor(10_000 * (np.repeat(centres, 100, axis=0) + rng.normal(0, 0.01, (4000, 16)))).astype(np.int64)
    longest = float(np.square(vectors).sum(axis=1).max())
    points = metric_search.lifted(vectors, longest)
    root = metric_search.build(points, np.arange(4000), points.mean(axis=0))
    queries = vectors[::200]
    search = metric_search.Search(queries, np.arange(0, 4000, 200), np.full(20, metric_search.NOTHING), longest, 5)
    search.run(root, points.mean(axis=0))
    assert search.compared < 0.15 * len(queries) * len(vectors)
    for i, ids in zip(range(0, 4000, 200), search.ids):
        scores = vectors @ vectors[i]
        assert ids.tolist() == [j for j in np.lexsort((np.arange(4000), -scores)) if j != i][:5]


def test_tokens_of_very_long_runs():
    folder = os.environ["TOKENIZER_DIR"]
    encoding = packing.load_tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    million = 1_000_000
    for text in (" " * million, "a" + "\n" * million + " b", "\u3000\t" * (million // 2) + "b c  ", "a" * million,
                 "x " + " \n" * million + "\r7" + " " * million, "1 " * 200_000, None, "", " " * packing.LONG_GAP + "a"):
        assert packing.token_ids(encoding, text).tolist() == other.encode(text or "", add_special_tokens=False).ids


def test_languages_of_unseen_texts(docs, texts, none):
    model = language.fit_languages(docs, F.col("doc_id") % 4 != 0)
    rows = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    for i, (text, lang, _) in texts.items():
        if not any(c.isalpha() for c in text or ""):
            assert (rows[i].lang_pred, rows[i].score, rows[i].accepted) == ("und", 0.0, False)
        elif i < 120:
            assert rows[i].lang_pred == lang
    nothing = language.fit_languages(none, F.lit(True))
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def invented_text(rng, parts):
    """A text of made-up words."""
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(rng.randint(40, 120)))


def test_texts_in_unknown_languages_are_rejected(spark):
    rng = random.Random(8)
    known = {"xa": ["lo", "mi", "ran", "te"], "xb": ["ghu", "kz", "ovr", "shp"], "xc": ["lo", "ovr", "ee", "dd"]}
    unknown = [["щу", "жа", "пло"], ["cwm", "ybb", "fyn", "gw"], list("abcdefghijklmnopqrstuvwxyz")]
    rows = [(i, invented_text(rng, known[lang]), lang) for i, lang in enumerate(["xa", "xb", "xc"] * 400)]
    rows += [(2000 + i, invented_text(rng, unknown[i % 3]), None) for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table, F.lit(True))
    accepted = {r.doc_id: r.accepted for r in language.identify_languages(table, model).collect()}
    assert sum(accepted[i] for i in range(1200)) >= 0.99 * 1200
    assert sum(accepted[2000 + i] for i in range(90)) <= 0.05 * 90


def test_every_language_is_learned(spark):
    rng = random.Random(9)
    parts = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)] for _ in range(210)]
    rows = [(i, invented_text(rng, parts[i % 210]), f"x{i % 210}") for i in range(210 * 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(table, language.fit_languages(table, F.lit(True))).collect()
    assert len({r.lang_pred for r in found}) == 210
    assert sum(r.lang_pred == f"x{r.doc_id % 210}" for r in found) >= 0.98 * len(found)


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    rng = random.Random(10)
    different = [invented_text(rng, ["lo", "mi", "ran", "te"]) for _ in range(12)]
    rows = [(i, different[i % 12], "xa") for i in range(12 * 30)]
    learned, train = [], language.train
    monkeypatch.setattr(language, "train", lambda texts, *rest: learned.extend(texts) or train(texts, *rest))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    language.fit_languages(table, F.lit(True), most_texts=20, least_each=20)
    assert len(learned) == len({shares.tobytes() for _, shares in learned}) == 12


def test_quality_of_unseen_texts(spark, docs):
    rng = random.Random(4)
    rows = []  # made-up good prose, and the same kind of words with marks on them
    for i in range(300):
        w = ["".join(rng.choices(["an", "ter", "lo", "is"], k=2)) for _ in range(rng.randint(3, 400))]
        rows.append((i, " ".join(w) if i % 2 else " ".join(x.upper() + "!!" for x in w), i % 2))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality")
    model = passage_quality.fit_quality(table, labels, F.col("doc_id") % 5 != 0)
    scores = {r.doc_id: r.score for r in passage_quality.score_quality(table, model).collect()}
    held = [i for i in scores if i % 5 == 0]
    assert sum((scores[i] >= 0.5) == i % 2 for i in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in passage_quality.score_quality(docs, model).collect())
    # A text's score depends on nothing but the text.
    twice = table.unionByName(table.withColumn("doc_id", F.col("doc_id") + 1000)).repartition(7)
    again = {r.doc_id: r.score for r in passage_quality.score_quality(twice, model).collect()}
    assert again == {i + more: s for i, s in scores.items() for more in (0, 1000)}
    assert passage_quality.fit_quality(table, labels.where("quality = 1"), F.lit(True)) is None


def test_language_model_scores(docs, texts, none):
    used = F.col("doc_id") % 5 != 0
    rows = {r.doc_id: r for r in pitman_yor.score_documents(docs, used).collect()}
    tokens = {i: (t[0] or "").encode().lower().split() + [b""] for i, t in texts.items()}
    seen = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(seen.values())
    for i, t in tokens.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in t)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(t), sum(w in seen for w in t), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    held = [r for i, r in rows.items() if i % 5 == 0]
    assert sum(r.score for r in held) > 1.05 * sum(r.base_score for r in held)
    assert pitman_yor.score_documents(none, used).count() == 0
    again = {r.doc_id: r.score for r in pitman_yor.score_documents(docs.repartition(5), used).collect()}
    assert again == pytest.approx({i: r.score for i, r in rows.items()}, rel=1e-9)


def test_language_model_knows_the_word_before(spark):
    # Made-up words: frequent ones follow each other in one order only, rare ones come after "mi".
    texts = ["lo ran te lo ran te mi x%d" % i for i in range(60)]
    order = {100: "lo ran te lo ran te", 101: "te ran lo te ran lo", 102: "lo mi new", 103: "mi lo new"}
    docs = spark.createDataFrame([*enumerate(texts), *order.items()], "doc_id long, text string")
    score = {r.doc_id: r.score for r in pitman_yor.score_documents(docs, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 3 and score[102] > score[103] + 1


def test_dishes_are_a_distribution():
    names = [b"", b"lo", b"mi"]
    spelling = pitman_yor.fit_spelling(*np.unique(pitman_yor.spelled(names)[0], return_counts=True), 0)
    customers = np.zeros(pitman_yor.PLACES, np.int64)
    customers[[0, 1, 2, pitman_yor.OTHER]] = 70, 1, 9, 5
    tables, chances = pitman_yor.seat_dishes(customers, np.minimum(customers, 1), names, spelling, 3)
    assert chances.sum() == pytest.approx(1) and (tables <= customers).all() and (tables[customers > 0] > 0).all()


def test_draws_follow_the_binomial_distribution():
    keys, rows = np.arange(20_000, dtype=np.uint64), np.arange(20_000)
    for n, p in ((1, 0.3), (40, 0.2), (5000, 0.001), (10_000, 0.4)):
        drawn = pitman_yor.Dice(keys, 5).binomial(rows, np.full(20_000, n), np.full(20_000, p))
        assert drawn.mean() == pytest.approx(n * p, rel=0.03) and drawn.var() == pytest.approx(n * p * (1 - p), rel=0.05)


def test_spelling_is_a_distribution():
    names = [b"lo", b"lomi", b"mi", b"a", b"", "é!".encode(), b"lolo"]
    grams, counts = np.unique(pitman_yor.spelled(names)[0], return_counts=True)
    model = pitman_yor.fit_spelling(grams, counts, 0)
    for context in (grams[0] // 64, grams[3] // 64, 5):
        each = context * 64 + np.arange(64)
        p = model.passed_on[context] * model.shorter[each % 64**3]
        at = np.minimum(np.searchsorted(model.grams, each), len(model.grams) - 1)
        assert (p + np.where(model.grams[at] == each, model.own[at], 0)).sum() == pytest.approx(1)


# Made-up chat texts: pieces of control strings and escapes in any order.
PIECES = st.lists(st.sampled_from(["</s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_start|>", "<|im_sep|>", "\\", "<", "[",
                                   "<<SYS>>", "ok ", "\n", "é", "|>"]), max_size=8).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|im_sep|>"]), PIECES), min_size=1, max_size=12))
def test_chats_read_back(spark, turns):
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(chat.gather_turns(rows))
    got = chats.select("formatted", chat.read_turns(F.col("formatted")).alias("read"),
                       chat.read_learned(F.col("segments")).alias("learned")).first()
    assert [tuple(t) for t in got["read"]] == turns
    assert got.learned == "".join(t for r, t in turns if r == "assistant")
    assert "</s>" not in got.formatted and got.formatted.count("<|im_end|>") == len(turns)


def test_layouts_give_the_same_turns(spark):
    # Made-up records of four layouts in one table, with a column that belongs to none.
    rows = [(["x"], "hi", "yo", None, None, None, None), (None, None, None, "hi", "", "yo", None),
            (None, None, None, None, None, None, [("human", "hi"), ("gpt", "yo")]), (["x"], None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "other array<string>, prompt string, response string, instruction string, "
                                        "input string, output string, conversations array<struct<from:string,value:string>>")
    found = [r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(table).collect()]
    assert found == [[("user", "hi"), ("assistant", "yo")], [("user", "hi"), ("user", ""), ("assistant", "yo")],
                     [("user", "hi"), ("assistant", "yo")], None]


CHAT = "array<struct<role:string,content:string>>"


@pytest.mark.parametrize("schema, row, turns", [  # made-up records of common layouts
    (f"prompt string, messages {CHAT}", ("hi", [("user", "hi"), ("assistant", "yo")]), ["user hi", "assistant yo"]),
    ("instruction string, context string, response string", ("sum", "1 2", "3"), ["user sum", "user 1 2", "assistant 3"]),
    ("instruction string, context string, response string", ("sum", None, "3"), ["user sum", "assistant 3"]),
    ("system string, conversations array<struct<from:string,value:string>>", ("be kind", [("human", "hi"), ("gpt", "yo")]),
     ["system be kind", "user hi", "assistant yo"]),
    ("system string, instruction string, input string, output string", ("be kind", "sum", "1 2", "3"),
     ["system be kind", "user sum", "user 1 2", "assistant 3"]),
    (f"data struct<id:int,talk:{CHAT}>, `a.b` string", ((1, [("user", "hi"), (None, None)]), "x"), ["user hi", " "]),
    (f"data struct<id:int,talk:{CHAT}>", ((1, []),), None),
])
def test_common_layouts(spark, schema, row, turns):
    own = chat.Layout(lists=(("data.talk", "role", "content"),))
    table = spark.createDataFrame([row], schema)
    found = chat.canonical_turns(table, (*chat.LAYOUTS, own)).first().turns
    assert (found and [" ".join(t) for t in found]) == turns


def test_unread_records_are_counted(spark):
    table = spark.createDataFrame([("a", "b", None), ("a", None, "c"), ("a", None, "d")], "prompt string, response string, answers string")
    assert [tuple(r) for r in chat.unread_records(table).collect()] == [(["answers", "prompt"], 2)]
