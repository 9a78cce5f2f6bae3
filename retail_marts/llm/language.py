"""Identify languages by averaged subword embeddings.

A text is the average of the embeddings of its character trigrams, hashed into
a fixed number of buckets; a linear layer and a softmax turn the average into
probabilities. Both are trained together by stochastic gradient descent on a
bounded sample of labelled texts. One text in ``HELD_BACK`` is never learned
from. Those in the sample set the temperature of the probabilities. The scores
of all of them set the lowest one to accept, so that about a stated part of
texts like them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.topk import top_k_per_group
from .grams import byte_blocks

BUCKETS = 8192
DIMENSIONS = 16
PAD = b"  "
UNKNOWN = "und"
HELD_BACK = 5

# Case, digits and punctuation say little about a language.
FOLD = np.full(256, 32, np.uint32)
FOLD[128:] = np.arange(128, 256)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte but the last two."""
    b = FOLD[data]
    mixed = (b[:-2] * np.uint32(961) + b[1:-1] * np.uint32(31) + b[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(19)).astype(np.int32)


def dense(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Rows of ``bucket_shares`` from the buckets and shares that are not zero."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (used, shares) in zip(rows, texts):
        row[used] = shares
    return rows


def bucket_shares(texts: list[str | None]) -> np.ndarray:
    """Each text's part of trigrams per bucket."""
    found = np.zeros((len(texts), BUCKETS), np.float32)
    for data, rows, starts in byte_blocks(texts, PAD, 2):
        ends = np.append(starts[1:], len(data)) - 2
        for row, start, end in zip(rows, starts, ends):
            found[row] += np.bincount(buckets(data[start:end + 2]), minlength=BUCKETS)
    return found / found.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``scores`` times ``linear`` is each bucket's part in each language.

    With few languages ``scores`` holds these parts and ``linear`` changes
    nothing; with many it holds the embeddings, so it has ``DIMENSIONS``
    columns at most.
    """

    languages: list[str]
    scores: np.ndarray
    linear: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    lowest: float = 0.0

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        z = (averages @ self.linear + self.bias) / self.temperature
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probabilities per text and language, from whole texts."""
        total = np.zeros((len(texts), self.scores.shape[1]))
        grams = np.zeros(len(texts))
        for data, rows, starts in byte_blocks(texts, PAD, 2):
            # The last two positions of each piece start no trigram of its own.
            each = np.zeros((len(data), self.scores.shape[1]), np.float32)
            each[:-2] = self.scores[buckets(data)]
            ends = np.append(starts[1:], len(data))
            each[ends - 1] = each[ends - 2] = 0
            np.add.at(total, rows, np.add.reduceat(each, starts, axis=0, dtype=np.float64))
            np.add.at(grams, rows, ends - starts - 2)
        return self.probabilities(total / grams[:, None])


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], held: np.ndarray,
          epochs: int = 20, rate: float = 4.0, seed: int = 5) -> LanguageModel:
    """Fit the model to texts given as for ``dense``; those where ``held`` is true only set its temperature."""
    rng = np.random.default_rng(seed)
    held = held & np.isin(labels, labels[~held])  # a language is learned even if all its texts were held back
    learned = np.flatnonzero(~held)
    embeddings = rng.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    linear = np.zeros((DIMENSIONS, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // 32)):
            x = dense([texts[i] for i in batch])
            average = x @ embeddings
            z = average @ linear + bias
            e = np.exp(z - z.max(axis=1, keepdims=True))
            error = e / e.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            used = np.flatnonzero(x.any(axis=0))
            embeddings[used] -= step * 10 * (x[:, used].T @ (error @ linear.T))
            linear -= step * (average.T @ error)
            bias -= step * error.sum(axis=0) * 0.1
    if len(languages) <= DIMENSIONS:
        embeddings, linear = embeddings @ linear, np.eye(len(languages), dtype=np.float32)
    model = LanguageModel(languages, embeddings, linear, bias)
    if held.any():
        averages = np.array([shares @ embeddings[used] for (used, shares), h in zip(texts, held) if h])
        y = labels[held]

        def loss(t: float) -> float:
            model.temperature = t
            return -np.log(model.probabilities(averages)[np.arange(len(y)), y] + 1e-12).mean()
        model.temperature = min(np.geomspace(0.1, 10, 21), key=loss)
    return model


def fit_languages(docs: DataFrame, usable: Column, most_texts: int = 2_000, least_each: int = 100,
                  rejected: float = 0.002) -> LanguageModel:
    """Learn languages from ``text`` and ``lang`` of rows where ``usable`` holds.

    Every value of ``lang`` is learned. ``most_texts`` texts are used, the same
    number of each language as far as there are, chosen by a hash of the text;
    with many languages they are more, ``least_each`` of each. Copies of a text
    count once. Only trigram counts come to the driver, a few KB a text. Rows
    without text or language are left out; without any, the model knows no
    language.

    The part ``rejected`` of all held-back rows scores too low to be accepted.
    If they are too few for such a part, the lowest of their scores is the
    limit. A model of one language is sure of every text and rejects none.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    languages = [r["lang"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    each = max(least_each, most_texts // max(1, len(languages)))
    different = labelled.groupBy("lang", F.xxhash64("text").alias("key")).agg(F.min("doc_id").alias("doc_id"))
    chosen = top_k_per_group(different, ["lang"], [F.col("key"), F.col("doc_id")], each, "doc_id",
                             buckets=16).select("doc_id", "key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            shares = [bucket_shares([t])[0] for t in texts]
            used = [np.flatnonzero(s).astype(np.int16) for s in shares]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([u.tobytes() for u in used], pa.binary()),
                 pa.array([s[u].tobytes() for s, u in zip(shares, used)], pa.binary())],
                ["key", "lang", "buckets", "shares"])

    rows = (labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")  # the sample's ids
            .select("key", "lang", "text").mapInArrow(count, "key long, lang string, buckets binary, shares binary").toArrow())
    if not len(rows) or not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.eye(1, dtype=np.float32), np.zeros(1, np.float32))
    rows = rows.sort_by([("key", "ascending"), ("lang", "ascending")])
    number = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([number[x] for x in rows["lang"].to_pylist()])
    texts = [(np.frombuffer(used.as_py(), np.int16), np.frombuffer(shares.as_py(), np.float32))
             for used, shares in zip(rows["buckets"], rows["shares"])]
    model = train(texts, labels, languages, rows["key"].to_numpy() % HELD_BACK == 0)
    held = labelled.where(F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0)
    lowest = identify_languages(held, model).agg(F.percentile_approx("score", rejected, 100_000)).first()[0]
    model.lowest = lowest or 0.0  # null if no text was held back
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Reads ``doc_id`` and ``text`` only. Returns ``doc_id``, ``lang_pred``,
    ``score`` (the probability) and ``accepted``. Texts that are null or hold
    no letter are ``und`` with score 0 and are not accepted.
    """
    handed = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS x languages numbers

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = handed.value
        for batch in batches:
            lettered = np.array(batch.column(2).to_pylist(), bool) & bool(m.languages)
            p = m.predict(batch.column(1).to_pylist()) if len(lettered) and m.languages else np.zeros((len(lettered), 1))
            best = p.argmax(axis=1)
            score = np.where(lettered, p[np.arange(len(best)), best], 0.0)
            names = [m.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(lettered & (score >= m.lowest))],
                ["doc_id", "lang_pred", "score", "accepted"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    ids = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", lettered.alias("lettered"))
            .mapInArrow(predict, f"doc_id {ids}, lang_pred string, score double, accepted boolean"))
