"""Find benchmark passages in training documents with FM-indexes.

A phrase is a window of consecutive words of a benchmark item. Every task joins
the words of its documents into shards of bounded size and builds an FM-index of
each. All phrases are then searched backwards in the index, and the words that
they cover are merged into spans that can be cut out.

The indexes see words as numbers. Words that no phrase has can't be part of an
occurrence, so a run of them is one symbol.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .fm_index import FMIndex

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CLEANED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))

SHARD_WORDS = 1 << 20
TEXT_BLOCK = 1 << 24  # bytes
SPANS = "array<struct<start:long,end:long>>"


@dataclass
class Phrases:
    """Phrases as rows of word numbers, and the items that each stands in."""

    numbers: dict[bytes, int]
    rows: np.ndarray
    items: list[list[str]]


def number_phrases(phrases: pa.Table, window: int) -> Phrases:
    """Number the words of a table of (phrase, items)."""
    numbers: dict[bytes, int] = {}
    rows = np.zeros((len(phrases), window), np.int64)
    for row, words in zip(rows, phrases["phrase"].to_pylist()):
        row[window - len(words):] = [numbers.setdefault(w.encode(), len(numbers) + 1) for w in words]
    return Phrases(numbers, rows, phrases["items"].to_pylist())


def item_phrases(items: DataFrame, window: int) -> DataFrame:
    """Every distinct ``phrase`` of the items' texts with the ids of its ``items``.

    An item with fewer words than ``window`` is one phrase, and one without
    words has none.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


def number_words(text: str | None, numbers: dict[bytes, int]) -> np.ndarray:
    """A text's words as numbers; those without one get the next free number."""
    data = (text or "").encode().translate(CLEANED)
    other, parts, start = len(numbers) + 1, [np.empty(0, np.int32)], 0
    while start < len(data):
        end = data.find(b" ", start + TEXT_BLOCK)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        parts.append(np.fromiter((numbers.get(w, other) for w in words), np.int32, len(words)))
        start = end
    return np.concatenate(parts)


def occurrences(words: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row of ``phrases``, position in ``words``), from one index per shard.

    Shards overlap by a phrase less one word, so none is missed between them.
    """
    other, window = len(phrases.numbers) + 1, phrases.rows.shape[1]
    for start in range(0, len(words), SHARD_WORDS):
        shard = words[start:start + SHARD_WORDS + window - 1]
        known = shard != other
        kept = np.flatnonzero(known | np.r_[True, known[:-1]])
        rows, positions = FMIndex(shard[kept], other).find(phrases.rows)
        yield rows, kept[positions] + start


def search(texts: list[str | None], earlier: list[list[dict]], phrases: Phrases) -> Iterator[tuple]:
    """(number of words, words covered, spans, items) of each text.

    ``earlier`` are spans that other phrases cover.
    """
    words = [number_words(text, phrases.numbers) for text in texts]
    gap = np.array([len(phrases.numbers) + 1], np.int32)  # no phrase spans two texts
    flat = np.concatenate([part for w in words for part in (w, gap)])
    ends = np.cumsum([len(w) + 1 for w in words])
    lengths = (phrases.rows > 0).sum(axis=1)
    cover = np.zeros(len(flat) + 1, np.int32)
    items: list[set[str]] = [set() for _ in texts]
    for rows, positions in occurrences(flat, phrases):
        np.add.at(cover, positions, 1)
        np.add.at(cover, positions + lengths[rows], -1)
        owners = np.searchsorted(ends, positions, side="right")
        for owner, row in set(zip(owners.tolist(), rows.tolist())):
            items[owner].update(phrases.items[row])
    begins = ends - [len(w) + 1 for w in words]
    for text, begin, spans in zip(texts, begins, earlier):
        if spans:
            numbers = {edge: i for i, m in enumerate(re.finditer(WORD, text)) for edge in m.span()}
            for span in spans:
                cover[begin + numbers[span["start"]]] += 1
                cover[begin + numbers[span["end"]] + 1] -= 1
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(cover) > 0]))
    firsts, lasts = edges[::2], edges[1::2]
    for text, w, begin, end, names in zip(texts, words, begins, ends, items):
        a, b = np.searchsorted(firsts, [begin, end])
        places = [m.span() for m in re.finditer(WORD, text)] if b > a else []
        spans = [{"start": places[i - begin][0], "end": places[j - begin - 1][1]}
                 for i, j in zip(firsts[a:b], lasts[a:b])]
        yield len(w), int((lasts[a:b] - firsts[a:b]).sum()), spans, names


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, most_phrases: int = 500_000) -> DataFrame:
    """Where documents repeat passages of benchmark items.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``items``. Returns one row per document, repeated rows included: its
    ``n_words``; ``n_hit``, the words inside any occurrence of a phrase; their
    ``spans`` in characters, from ``start`` up to but without ``end``; and the
    sorted ids of the ``items`` found. A null text has no words. Items without
    an id are found but not named. Without documents the result is empty, and
    without items nothing is found.

    At most ``most_phrases`` phrases are handed to the tasks at once; more are
    searched in several passes over the documents.
    """
    spark = docs.sparkSession
    phrases = item_phrases(items, window)
    passes = max(1, math.ceil(phrases.count() / most_phrases))
    ids = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))

    def one_pass(handed: Broadcast, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                _, texts, spans, items = (c.to_pylist() if i else None for i, c in enumerate(batch.columns))
                rows = list(zip(*search(texts, spans, handed.value)))
                named = [sorted(new.union(old)) for new, old in zip(rows[3], items)]
                columns = [batch.column(0), *([] if last else [batch.column(1)]),
                           pa.array(rows[2], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                           pa.array(named, pa.list_(pa.string())), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *([] if last else ["text"]), "spans", "items", "n_words", "n_hit"])
        return run

    for number in range(passes):
        some = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == number)
        handed = spark.sparkContext.broadcast(number_phrases(some.toArrow(), window))
        last = number == passes - 1
        text = "" if last else "text string, "
        found = (found.select("doc_id", "text", "spans", "items")
                 .mapInArrow(one_pass(handed, last), f"doc_id {ids}, {text}spans {SPANS}, items array<string>, n_words long, n_hit long"))
        if not last:
            ensure_checkpoint_dir(spark)
            found = found.checkpoint()
    return found.select("doc_id", "n_words", "n_hit", "spans", "items")


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without its ``spans``, which are sorted and don't overlap."""
    kept = F.transform(F.sequence(F.lit(0), F.size(spans)), lambda i: F.substring(
        text,
        F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).cast("int") + 1,
        (F.coalesce(F.get(spans, i)["start"], F.char_length(text)) - F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))).cast("int")))
    return F.array_join(kept, "")
