"""Score text quality from passages by attention-based multiple-instance learning.

Labels say whether a document is good, not which of its passages make it so.
Every passage is encoded, gated attention weighs the passages, and a logistic
layer scores their weighted sum; all of it learns from document labels alone.
Passages are described by how they are written: which kinds of characters
follow each other, and how much short runs of characters repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .grams import byte_blocks

PASSAGE = 1024  # bytes
KINDS = 16
RUNS = 1024
FEATURES = KINDS * KINDS + 2
HIDDEN, GATE = 16, 8

# Kinds of bytes: other control, lower case, upper case, digit, beyond ASCII,
# space, line break, and some marks of their own.
KIND = np.zeros(256, np.uint16)
KIND[97:123], KIND[65:91], KIND[48:58], KIND[128:], KIND[32], KIND[10] = 1, 2, 3, 4, 5, 6
for i, marks in enumerate((b".", b",;:", b"!?", b"'\"-()", b"#*$%&", b"|<>", b"@/\\_=+~^", b"[]{}`"), 7):
    KIND[list(marks)] = i


def passages(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (features, row numbers), one line per passage of ``PASSAGE`` bytes.

    Every text has a passage, if an empty one, and all its bytes are in one.
    Pairs and runs of bytes never reach from one text into the next.
    """
    for data, rows, starts in byte_blocks(texts, b"\n", 0, PASSAGE * 256):
        sizes = np.diff(np.append(starts, len(data)))
        counts = -(-sizes // PASSAGE)
        first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        within = np.arange(len(data)) - np.repeat(starts, sizes)
        passage = np.repeat(first, sizes) + within // PASSAGE
        n = int(counts.sum())
        piece = np.repeat(np.arange(len(sizes)), sizes)
        kind = KIND[data].astype(np.int64)
        inside = piece[:-1] == piece[1:]
        pairs = np.bincount((passage[:-1] * KINDS**2 + kind[:-1] * KINDS + kind[1:])[inside], minlength=n * KINDS**2)
        b = data.astype(np.uint32)
        run = ((b[:-3] * np.uint32(29791) + b[1:-2] * np.uint32(961) + b[2:-1] * np.uint32(31) + b[3:])
               * np.uint32(2654435761)) >> np.uint32(22)
        runs = np.bincount((passage[:-3] * RUNS + run)[piece[:-3] == piece[3:]], minlength=n * RUNS).reshape(n, RUNS)
        long = np.maximum(1, np.bincount(passage, minlength=n))[:, None]
        repeats = (np.square(runs).sum(axis=1, keepdims=True) / long - 1) / 8
        features = np.hstack([np.sqrt(pairs.reshape(n, -1) / long), repeats, long / PASSAGE])
        yield features.astype(np.float32), np.repeat(rows, counts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Weights by name: encode, encode0, tanh, gate, attend, score, score0."""

    w: dict[str, np.ndarray]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encoded passages, both halves of the gate, and attention before its softmax."""
        h = np.tanh(x @ self.w["encode"] + self.w["encode0"])
        t, s = np.tanh(h @ self.w["tanh"]), _sigmoid(h @ self.w["gate"])
        return h, t, s, (t * s) @ self.w["attend"]

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each whole text is good."""
        # Attention is at most the sum of its weights, so exp() cannot overflow
        # and the sums of a long text can be added block by block.
        weight, total = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN))
        for x, rows in passages(texts):
            h, _, _, a = self.encode(x)
            e = np.exp(a)
            np.add.at(weight, rows, e)
            np.add.at(total, rows, e[:, None] * h)
        # Matrix products round a little differently by the number of rows.
        return np.round(_sigmoid(total / weight[:, None] @ self.w["score"] + self.w["score0"]), 6)


def train(x: np.ndarray, rows: np.ndarray, labels: np.ndarray, epochs: int = 30, rate: float = 0.01,
          seed: int = 3) -> PassageModel:
    """Fit by Adam; ``rows`` (sorted) says which text each passage belongs to."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode0": (HIDDEN,), "tanh": (HIDDEN, GATE), "gate": (HIDDEN, GATE),
              "attend": (GATE,), "score": (HIDDEN,), "score0": ()}
    model = PassageModel({k: rng.normal(0, 0.3, s) * (not k.endswith("0")) for k, s in shapes.items()})
    w = model.w
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    firsts = np.searchsorted(rows, np.arange(len(labels) + 1))
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
            counts = firsts[batch + 1] - firsts[batch]
            mine = np.repeat(np.arange(len(batch)), counts)
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            px = x[np.concatenate([np.arange(firsts[i], firsts[i + 1]) for i in batch])]
            h, t, s, a = model.encode(px)
            e = np.exp(a)
            e /= np.add.reduceat(e, starts)[mine]
            pooled = np.add.reduceat(e[:, None] * h, starts)
            error = (_sigmoid(pooled @ w["score"] + w["score0"]) - labels[batch]) / len(batch)
            # Back from the score through attention and encoding.
            d_pooled = error[:, None] * w["score"]
            d_e = (h * d_pooled[mine]).sum(axis=1)
            d_a = e * (d_e - np.add.reduceat(e * d_e, starts)[mine])
            d_ts = d_a[:, None] * w["attend"]
            d_t, d_s = d_ts * s * (1 - t * t), d_ts * t * s * (1 - s)
            d_h = e[:, None] * d_pooled[mine] + d_t @ w["tanh"].T + d_s @ w["gate"].T
            d_in = d_h * (1 - h * h)
            slopes = {"encode": px.T @ d_in, "encode0": d_in.sum(axis=0), "tanh": h.T @ d_t, "gate": h.T @ d_s,
                      "attend": (t * s).T @ d_a, "score": pooled.T @ error, "score0": error.sum()}
            step += 1
            for k, g in slopes.items():
                g = g + 1e-4 * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, most_texts: int = 3_000) -> PassageModel | None:
    """Learn from ``text`` and ``quality`` (0 or 1) of rows where ``usable`` holds.

    At most ``most_texts`` texts are used, half of each label as far as there
    are, chosen by a hash of their ids; their passages' features come to the
    driver. Returns None if a label is missing altogether.
    """
    marked = labels.where(usable & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = None
    for quality in (0, 1):
        some = marked.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts // 2)
        chosen = some if chosen is None else chosen.unionByName(some)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).to_pylist()):
                x = np.vstack([x for x, _ in passages([text])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1], batch.column(1)[i:i + 1].cast(pa.int32()), pa.array([x.astype(np.float16).tobytes()], pa.binary())],
                    ["doc_id", "quality", "features"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # most_texts ids
            .select("doc_id", "quality", "text")
            .mapInArrow(describe, f"doc_id {ids}, quality int, features binary").toArrow().sort_by("doc_id"))
    y = rows["quality"].to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    each = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in rows["features"].to_pylist()]
    return train(np.vstack(each).astype(np.float32), np.repeat(np.arange(len(each)), [len(e) for e in each]), y)


def score_quality(docs: DataFrame, model: PassageModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    A null text is empty and scored like any other; without a model all
    scores are 0.5.
    """
    handed = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            score = handed.value.predict(texts) if handed.value and texts else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {ids}, score double")
