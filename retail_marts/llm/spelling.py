"""Group spelling variants of words through a reduced alphabet.

Every letter is hashed to one of a few symbols. Two words that are one edit
apart are, after this reduction, equal or one edit apart. So the reduced form of
each word and everything one edit away from it is generated and joined with
the reduced vocabulary; the original words then decide. With few symbols there
are far fewer neighbours to generate than with all letters.

Reduced words are handled as numbers: polynomials of their symbols, from which
those of all neighbours follow without building a string. A bitmap of fixed
size of the numbers that occur keeps most of the others out of the join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Letters of a word, as bytes of Latin-1: A-Z in lower case, a-z, and all from
# U+00C0 up. Everything else is a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
SYMBOLS = 8
SYMBOL = (np.arange(256, dtype=np.uint64) * np.uint64(2654435761) >> np.uint64(13)) % np.uint64(SYMBOLS) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
BITMAP_BITS = 27
BUCKET = 32768  # bits that Spark's bitmap functions keep together
PLACES = 4096
COUNTED = 200_000


def text_words(text: str | None) -> list[bytes]:
    """Runs of letters in Latin-1, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, shortest: int) -> DataFrame:
    """``word`` and ``n`` over all texts, for words of at least ``shortest`` letters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):  # one by one, so that no second copy of all texts is held
                counts.update(w for w in text_words(text.as_py()) if len(w) >= shortest)
                if len(counts) >= COUNTED:
                    yield out()
                    counts.clear()
        yield out()
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, BASE, np.uint64)], dtype=np.uint64)


def reduced(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, symbols) of words, those of one length together."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        letters = np.frombuffer("".join([words[i] for i in rows]).encode("latin-1"), np.uint8)
        yield rows, SYMBOL[letters].reshape(len(rows), size)


def codes(words: list[str]) -> np.ndarray:
    """The number of each word's reduced form."""
    out = np.zeros(len(words), np.uint64)
    for rows, symbols in reduced(words):
        out[rows] = (symbols * _powers(symbols.shape[1])[:-1]).sum(axis=1, dtype=np.uint64)
    return out


def neighbourhood(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the reduced words and of all that are one edit away, in blocks of columns."""
    size = symbols.shape[1]
    powers = _powers(size)
    before = np.zeros((len(symbols), size + 1), np.uint64)
    np.cumsum(symbols * powers[:-1], axis=1, dtype=np.uint64, out=before[:, 1:])
    after = before[:, -1:] - before
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for a in range(0, size + 1, PLACES):
        b = min(a + PLACES, size)
        yield before[:, a:b] + after[:, a + 1:b + 1] * INVERSE  # one symbol less
        change = every - symbols[:, a:b, None]  # another symbol, or the same
        yield (before[:, -1:, None] + change * powers[a:b, None]).reshape(len(symbols), -1)
        inside = before[:, a:a + PLACES] + after[:, a:a + PLACES] * np.uint64(BASE)  # one symbol more
        yield (inside[:, :, None] + every * powers[a:a + PLACES, None]).reshape(len(symbols), -1)


def _bit(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITMAP_BITS)


def occurring(coded: DataFrame) -> np.ndarray:
    """A bitmap of the codes in column ``bit``, always of 2 ** ``BITMAP_BITS`` bits."""
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8).reshape(-1, BUCKET // 8)
    parts = (coded.groupBy(F.floor(F.col("bit") / BUCKET).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.col("bit") % BUCKET).alias("bits")))
    for row in parts.toLocalIterator():
        bitmap[row.bucket] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``, ``near_n``) of words exactly one edit apart, both ways round."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = codes(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64)), pa.array(_bit(found).astype(np.int64))],
                                             ["near", "near_n", "code", "bit"])

    coded = vocabulary.mapInArrow(code, "near string, near_n long, code long, bit long")
    handed = vocabulary.sparkSession.sparkContext.broadcast(occurring(coded))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for rows, symbols in reduced(words):
                step = max(1, 100_000 // symbols.shape[1])
                for i in range(0, len(rows), step):
                    found = []
                    for block in neighbourhood(symbols[i:i + step]):
                        bit = _bit(block)
                        row, column = np.nonzero(handed.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                        found.append(np.rec.fromarrays([row, block[row, column].view(np.int64)]))
                    pairs = np.unique(np.concatenate(found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows[i:i + step][pairs["f0"]])), pa.array(np.ascontiguousarray(pairs["f1"]))], ["word", "code"])

    return (vocabulary.select("word").mapInArrow(generate, "word string, code long")
            .join(coded.drop("bit"), "code").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near", "near_n"))


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Words of all texts, each with the frequent word that it is a variant of.

    Reads ``text``; a null text has no words. Words are runs of Latin letters,
    A-Z in lower case, of at least ``shortest`` letters and ``least``
    occurrences. Two are near if they differ by one inserted, deleted or
    replaced letter. Returns ``word``; ``form``, its most frequent near word,
    the first in order of code points if several are, and null unless it is
    ``ratio`` times as frequent; ``root``, the last word reached by following
    forms; ``n``; ``n_near``, how many words are near; and ``form_n``. An empty
    table gives an empty result.

    A word can have no more near words than there are single edits, so the
    groups here are bounded.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = count_words(docs, shortest).where(F.col("n") >= least).checkpoint()
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    words = (vocabulary.join(near, "word", "left")
             .select("word", F.when(frequent, F.col("best.near")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(frequent, -F.col("best.less")).alias("form_n"))).checkpoint()
    # Each step multiplies the count by ``ratio``, which bounds their number.
    # A round doubles how far roots lie from their words.
    rooted = words.where("form is not null").select("word", F.col("form").alias("root"))
    steps = math.log(words.agg(F.max("n")).first()[0] or 1, ratio)
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = rooted.select(F.col("word").alias("root"), F.col("root").alias("further"))
        rooted = rooted.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return (words.join(rooted, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
