"""A hierarchical Pitman-Yor language model of words, the words before them and their spelling.

Every training token is a customer of the restaurant of the word before it,
whose dishes are words. A word's customers share tables; who opens a new table
is passed on, as a customer, to the parent: one restaurant without context. Its
parent spells the word: it has a restaurant for every context of three symbols,
whose parents are the contexts of two, of one and of none. So a word leans on
the one before it, on its own frequency if the two rarely meet, and on its
spelling if it is rare.

The ``OWN_WORDS`` most frequent words are contexts and dishes of their own.
After any other word, the context is the last byte of that word. As dishes the
other words are one, and a restaurant of theirs tells which of them it is. All
words that training never met are one event there, the unknown word: a new
table serves it as often as training words that occur once suggest. Seating is
sampled by Gibbs sampling, one dish at a time given all others, and
probabilities are averaged over samples.

Word counts and seatings are tables that grow with the corpus and stay
distributed. Contexts have at most ``PLACES`` ** 2 cells whatever the corpus, and
spelling ``SYMBOLS`` ** 4, which bounds what reaches the driver and goes back to
every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import ensure_checkpoint_dir

STRENGTH = 1.0
BLOCK = 32  # a dish's customers come in groups of up to 1/32 of those seated
COMMON_WORDS = 50_000

PLACES = 4096  # contexts: frequent words, then the last bytes of all others
OWN_WORDS = PLACES - 256
OTHER = OWN_WORDS  # the dish that stands for all other words

# Symbols: frequent bytes of lower-cased text as they are, all others as two
# half bytes, and the end of a word.
SYMBOLS = 64
PLAIN = b"abcdefghijklmnopqrstuvwxyz0123456789.,!|%$&*#-'"
HALF, STOP = len(PLAIN), SYMBOLS - 1
FIRST = np.concatenate([HALF + np.arange(256) // 16]).astype(np.int32)
FIRST[list(PLAIN)] = np.arange(len(PLAIN))
IS_PLAIN = np.zeros(256, bool)
IS_PLAIN[list(PLAIN)] = True


def spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of every word with the three before it, as one number, and each word's start."""
    data = np.frombuffer(b"".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    wide = np.where(IS_PLAIN[data], 1, 2)
    ends = np.concatenate([[0], np.cumsum(wide)])[np.cumsum(lengths)]
    symbols = np.repeat(FIRST[data], wide)
    second = np.cumsum(wide)[wide == 2] - 1
    symbols[second] = HALF + data[wide == 2] % 16
    # Three stops before each word, as its first context, and one after it.
    starts = np.concatenate([[0], ends[:-1]]) + 4 * np.arange(len(words))
    line = np.full(len(symbols) + 4 * len(words) + 3, STOP, np.int32)
    inside = np.ones(len(line), bool)
    inside[-3:] = False
    for i in range(3):
        inside[starts + i] = False
    inside[starts + 3 + np.diff(np.concatenate([[0], ends]))] = False
    line[inside] = symbols
    grams = ((line[:-3] * SYMBOLS + line[1:-2]) * SYMBOLS + line[2:-1]) * SYMBOLS + line[3:]
    own = np.diff(np.concatenate([[0], ends])) + 1  # symbols with the stop
    first = np.concatenate([[0], np.cumsum(own)[:-1]])
    at = np.arange(own.sum()) - np.repeat(first, own) + np.repeat(starts, own)
    return grams[at], first


class Dice:
    """Random numbers that depend on a dish's ``key`` alone, not on those drawn with it."""

    def __init__(self, keys: np.ndarray, seed: int):
        self.keys, self.thrown = keys.astype(np.uint64) * np.uint64(2) + np.uint64(1), seed << 32

    def uniform(self, rows: np.ndarray) -> np.ndarray:
        """One number between 0 and 1 for each of ``rows``."""
        self.thrown += 1
        x = self.keys[rows] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(self.thrown)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53

    def binomial(self, rows: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Successes in ``n`` tries: exact for small means, by the normal curve for large ones."""
        u = self.uniform(rows)
        none = (1 - p)**n
        drawn = (u >= none).astype(np.int64)
        several = np.flatnonzero((n > 1) & (drawn > 0))
        if not len(several):
            return drawn
        large = n * p > 30
        if large.any():
            spread = np.sqrt(n[large] * p[large] * (1 - p[large]))
            z = np.sqrt(-2 * np.log1p(-u[large])) * np.cos(2 * np.pi * self.uniform(rows[large]))
            drawn[large] = np.clip(np.rint(n[large] * p[large] + spread * z), 0, n[large])
        left = several[~large[several]]
        n, p, chance = n[left], p[left], none[left]
        u = u[left] - chance
        k = 1
        while len(left):  # as long as u lies beyond the chance of k successes or less
            chance = chance * (n - k + 1) / k * p / (1 - p)
            more = (u >= chance) & (k < np.minimum(n, 300))  # beyond that only rounding is left
            k += 1
            left, n, p, u, chance = left[more], n[more], p[more], u[more] - chance[more], chance[more]
            drawn[left] = k
        return drawn


def seat(customers: np.ndarray, parent: np.ndarray, other_tables: np.ndarray, discount: float,
         dice: Dice, tries: int = 2) -> np.ndarray:
    """Draw how many tables the customers of each dish take, given all other dishes.

    Customers sit down one after another, each at a new table with the
    probability that the dishes' parent probabilities give. Of several such
    seatings one is kept by Metropolis-Hastings, which corrects for what early
    customers could not know.
    """
    best = weight = None
    for _ in range(tries):
        seated, tables = np.ones(len(customers), np.int64), np.ones(len(customers), np.int64)
        own = np.zeros(len(customers))
        left = np.flatnonzero(customers > 1)
        while len(left):
            n, t = seated[left], tables[left]
            group = np.minimum(np.maximum(1, n // BLOCK), customers[left] - n)
            new = (STRENGTH + discount * (other_tables[left] + t)) * parent[left]
            total = new + n - discount * t
            own[left] += group * np.log(total)
            tables[left] += dice.binomial(left, group, new / total)
            seated[left] += group
            left = left[seated[left] < customers[left]]
        if best is None:
            best, weight = tables, own
        else:
            moved = np.log(dice.uniform(np.arange(len(customers))) + 1e-300) < own - weight
            best, weight = np.where(moved, tables, best), np.where(moved, own, weight)
    return best


def discount_of(once: float, twice: float) -> float:
    """The usual estimate from how many dishes have one and two customers."""
    return float(np.clip(once / max(1.0, once + 2 * twice), 0.05, 0.95))


@dataclass
class Spelling:
    """Probability of a symbol after three others.

    It is ``own`` of the gram, if seen, plus ``passed_on`` of its context times
    the probability after two symbols, ``shorter``.
    """

    grams: np.ndarray
    own: np.ndarray
    passed_on: np.ndarray
    shorter: np.ndarray

    def log_words(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word's spelling."""
        grams, starts = spelled(words)
        p = self.passed_on[grams // SYMBOLS] * self.shorter[grams % SYMBOLS**3]
        if len(self.grams):
            at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
            p = p + np.where(self.grams[at] == grams, self.own[at], 0)
        return np.add.reduceat(np.log(p), starts)


def fit_spelling(grams: np.ndarray, customers: np.ndarray, seed: int, sweeps: int = 4) -> Spelling:
    """Sample the seating of all context restaurants; ``grams`` are sorted and distinct."""
    cells, above = {3: grams.astype(np.int64)}, {}
    for level in (3, 2, 1):
        cells[level - 1], above[level] = np.unique(cells[level] % SYMBOLS**level, return_inverse=True)
    above[0] = np.zeros(len(cells[0]), np.int64)
    seated = {3: customers.astype(np.int64)}
    tables = {level: np.ones(len(cells[level]), np.int64) for level in cells}

    def totals(level: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(cells[level] // SYMBOLS, values, SYMBOLS**level)

    for sweep in range(sweeps + 1):
        for level in (3, 2, 1):
            seated[level - 1] = np.bincount(above[level], tables[level], len(cells[level - 1])).astype(np.int64)
            tables[level - 1] = np.minimum(tables[level - 1], seated[level - 1])
        discounts = {k: discount_of((seated[k] == 1).sum(), (seated[k] == 2).sum()) for k in cells}
        # From the shortest context on: every probability rests on its parent's.
        chance, dense = np.full(1, 1 / SYMBOLS), np.full(SYMBOLS, 1 / SYMBOLS)
        parents = {}
        for level in (0, 1, 2, 3):
            parents[level] = chance[above[level]]
            d, context = discounts[level], cells[level] // SYMBOLS
            bottom = STRENGTH + totals(level, seated[level])
            passed_on = (STRENGTH + d * totals(level, tables[level])) / bottom
            own = (seated[level] - d * tables[level]) / bottom[context]
            chance = own + passed_on[context] * parents[level]
            if level < 3:
                shorter = np.tile(dense, SYMBOLS) if level else dense
                dense = np.repeat(passed_on, SYMBOLS) * shorter
                dense[cells[level]] += own
        if sweep == sweeps:
            return Spelling(cells[3], own, passed_on, dense)
        for level in (3, 2, 1, 0):
            others = totals(level, tables[level])[cells[level] // SYMBOLS] - tables[level]
            dice = Dice(cells[level], (seed * (sweeps + 1) + sweep) * 4 + level)
            tables[level] = seat(seated[level], parents[level], others, discounts[level], dice)
            if level:
                seated[level - 1] = np.bincount(above[level], tables[level], len(cells[level - 1])).astype(np.int64)


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows, some at a time, which bounds what arrays of their tokens take."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in a row, lower-cased from A to Z, and where each text starts.

    After a text's last word comes the end token, which is empty.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    # Splitting at a last space gives an empty word behind it, as does an empty text.
    ended = pc.binary_join_element_wise(texts, pc.if_else(pc.equal(texts, ""), "", " "), "")
    lists = pc.ascii_split_whitespace(ended)
    starts = np.cumsum(np.concatenate([[0], pc.list_value_length(lists).to_numpy()]))[:-1]
    return pc.list_flatten(lists).cast(pa.binary()), starts


def count_words(docs: DataFrame, usable: Column) -> DataFrame:
    """All words of ``text`` and how often rows where ``usable`` holds have them: ``word``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for used in (True, False):
                found = pc.value_counts(tokens(batch.column(0).filter(pc.equal(batch.column(1), used)))[0])
                n = pc.multiply(found.field(1), int(used))
                yield pa.RecordBatch.from_arrays([found.field(0), n], ["word", "n"])

    return (docs.select("text", F.coalesce(usable, F.lit(False)).alias("used")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def cells_of(words: pa.Array, places: np.ndarray) -> np.ndarray:
    """The context and the dish of every token as one number.

    ``places`` says which of the frequent words each one is, ``OTHER`` or more if
    none. A text's first word follows the end of another text.
    """
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    last = np.where(np.diff(ends) > 0, letters[ends[1:] - 1], 0) if len(letters) else np.zeros(len(words), np.uint8)
    contexts = np.where(places < OTHER, places, OWN_WORDS + last.astype(np.int64))
    return np.roll(contexts, 1) * PLACES + np.minimum(places, OTHER)


def count_cells(docs: DataFrame, usable: Column, own: list[bytes]) -> DataFrame:
    """How often each dish follows each context where ``usable`` holds: ``cell``, ``n``."""
    handed = docs.sparkSession.sparkContext.broadcast(own)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(handed.value, pa.binary())
        for batch in in_pieces(batches):
            words, _ = tokens(batch.column(0))
            found, n = np.unique(cells_of(words, pc.index_in(words, names).fill_null(OTHER).to_numpy()), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n, pa.int64())], ["cell", "n"])

    return docs.where(usable).select("text").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))


@dataclass
class Parent:
    """What a new table serves: known words by their spelling, or the unknown word.

    ``mass`` is the probability that a spelling is a known word.
    """

    spelling: Spelling
    mass: float
    unknown: float

    def chances(self, words: list[bytes], n: np.ndarray) -> np.ndarray:
        known = (1 - self.unknown) * np.exp(self.spelling.log_words(words)) / (self.mass or 1.0)
        return np.where(n > 0, known, self.unknown)


def known_mass(words: DataFrame, spelling: Spelling) -> float:
    """Total probability of the spellings of all words met in training."""
    handed = words.sparkSession.sparkContext.broadcast(spelling)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p = np.exp(handed.value.log_words(batch.column(0).to_pylist())).sum()
                yield pa.RecordBatch.from_arrays([pa.array([p])], ["p"])

    return words.where("n > 0").select("word").mapInArrow(add, "p double").agg(F.sum("p")).first()[0] or 0.0


def with_tables(batch: pa.RecordBatch, drawn: np.ndarray) -> pa.RecordBatch:
    """The rows with ``drawn`` at the end of their third column's lists, which are equally long."""
    held = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
    lists = np.column_stack([held, drawn])
    offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * lists.shape[1]
    return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.ListArray.from_arrays(offsets, lists.ravel())], batch.schema.names)


def seat_words(words: DataFrame, parent: Parent, tables: float, discount: float, seed: int) -> DataFrame:
    """Append one more sampled number of tables to the list ``tables`` of each word.

    A word's draw depends on itself and on figures of the whole table, so it is
    the same however the words are partitioned.
    """
    weight = words.where("n > 0").agg(F.sum(F.pow("n", F.lit(discount)))).first()[0] or 1.0
    handed = words.sparkSession.sparkContext.broadcast(parent)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column(1).to_numpy()
            several = np.flatnonzero(n > 1)  # a single customer takes one table
            names = batch.column(0).take(pa.array(several)).to_pylist()
            dice = Dice(np.array([xxh64_intdigest(w) for w in names], np.uint64), seed)
            drawn = np.minimum(n, 1)
            if len(names):
                share = tables * n[several].astype(float)**discount / weight
                others = np.maximum(0, tables - np.minimum(n[several], np.ceil(share)))
                drawn[several] = seat(n[several], handed.value.chances(names, n[several]), others, discount, dice)
            yield with_tables(batch, drawn)

    return words.mapInArrow(draw, "word binary, n long, tables array<long>")


def spelling_customers(words: DataFrame, own: list[bytes], own_tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grams and their counts over all words and frequent ones, each as often as it has tables.

    At most ``SYMBOLS`` ** 4 rows come to the driver.
    """
    def total(names: list[bytes], t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grams, starts = spelled(names)
        found, where = np.unique(grams, return_inverse=True)
        return found, np.bincount(where, np.repeat(t, np.diff(np.append(starts, len(grams))))).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, n = total(batch.column(0).to_pylist(), batch.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(n)], ["gram", "n"])

    rows = (words.where("n > 0").select("word", F.element_at("tables", -1).alias("t")).mapInArrow(count, "gram int, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    grams, n = rows["gram"].to_numpy(), rows["n"].to_numpy()
    if own:
        more, n_more = total(own, own_tables)
        grams, n = np.concatenate([grams, more]), np.concatenate([n, n_more])
    found, where = np.unique(grams, return_inverse=True)
    return found, np.bincount(where, n, len(found)).astype(np.int64)


def place_sums(cells: DataFrame, value: Column) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``value`` by context and by dish."""
    sums = []
    for key in ("div", "%"):
        rows = cells.groupBy(F.expr(f"cell {key} {PLACES}").cast("int").alias("place")).agg(F.sum(value).alias("n")).toArrow()
        sums.append(np.bincount(rows["place"].to_numpy(), rows["n"].to_numpy(), PLACES).astype(np.int64))
    return sums[0], sums[1]


def seat_dishes(customers: np.ndarray, tables: np.ndarray, own: list[bytes], spelling: Spelling,
                seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Seat the restaurant without context, whose customers are the tables of all contexts.

    Returns the tables of each dish and its probability there. A new table
    serves one of the ``own`` words by its spelling, or the dish ``OTHER``.
    """
    base = np.zeros(PLACES)
    base[OTHER] = 1 / (len(own) + 1)
    if own:
        spelt = np.exp(spelling.log_words(own))
        base[:len(own)] = (1 - base[OTHER]) * spelt / spelt.sum()
    discount, met = discount_of((customers == 1).sum(), (customers == 2).sum()), np.flatnonzero(customers)
    drawn = np.zeros(PLACES, np.int64)
    drawn[met] = seat(customers[met], base[met], tables.sum() - tables[met], discount, Dice(met, seed))
    passed_on = STRENGTH + discount * drawn.sum()
    return drawn, (customers - discount * drawn + passed_on * base) / (STRENGTH + customers.sum())


def seat_cells(cells: DataFrame, chances: np.ndarray, tables: np.ndarray, discount: float, seed: int) -> DataFrame:
    """Append one more sampled number of tables to the list ``tables`` of each context's dishes.

    ``chances`` are their probabilities without context, ``tables`` all tables of each context.
    """
    handed = cells.sparkSession.sparkContext.broadcast((chances, tables))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, tables = handed.value
        for batch in batches:
            if batch.num_rows:
                cell, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                others = tables[cell // PLACES] - batch.column(2).flatten().to_numpy().reshape(len(n), -1)[:, -1]
                drawn = seat(n, chances[cell % PLACES], others, discount, Dice(cell, seed))
                yield with_tables(batch, drawn)

    return cells.mapInArrow(draw, cells.schema)


def common_from(words: DataFrame) -> int:
    """A count that at most ``COMMON_WORDS`` words reach, from the logarithms of all counts."""
    level = F.floor(F.log("n") * 16)
    reached = 0
    rows = words.where("n > 0").groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.max("n").alias("most")).collect()
    for row in sorted(rows, reverse=True):
        reached += row.words
        if reached > COMMON_WORDS:
            return row.most + 1
    return 1


def score_documents(docs: DataFrame, usable: Column, burn_in: int = 1, samples: int = 2, seed: int = 11) -> DataFrame:
    """Log10 probability of every whole text, learned from rows where ``usable`` holds.

    Reads ``doc_id`` and ``text``; a null text has the end token only. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by counts plus 0.1) and ``score`` (by the
    model). Scores of up to ``COMMON_WORDS`` most frequent words go to every
    task; all other tokens are joined with theirs. An empty table gives an
    empty result, and without training rows every word is new.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    words = count_words(docs, usable).checkpoint()
    total, known = (x or 0 for x in words.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())
    base_of = lambda n: np.log10((n + 0.1) / (total + 0.1 * (known + 1)))
    common_n = common_from(words)
    frequent = words.where(F.col("n") >= common_n).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    frequent = frequent.filter(pc.greater(frequent["n"], 1)).slice(0, OWN_WORDS)
    own, own_n = frequent["word"].to_pylist(), frequent["n"].to_numpy()

    others = (words.join(F.broadcast(spark.createDataFrame([(w,) for w in own], "word binary")), "word", "left_anti")
              .select("word", "n", F.array(F.least("n", F.lit(1))).alias("tables")))
    rare, n_rare, once, twice = (x or 0 for x in others.agg(
        F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    discount, tables = discount_of(once, twice), float(n_rare)
    cells = count_cells(docs, usable, own).withColumn("tables", F.array(F.lit(1).cast("long"))).checkpoint()
    single, double = (x or 0 for x in cells.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    cell_discount, last = discount_of(single, double), F.element_at("tables", -1)
    seated, _ = place_sums(cells, F.col("n"))
    context_tables, customers = place_sums(cells, last)
    dishes, drawn, passed = np.minimum(customers, 1), [], []
    for i in range(burn_in + samples):
        spelling = fit_spelling(*spelling_customers(others, own, dishes[:len(own)]), seed + i)
        unknown = min(0.9, once / (STRENGTH + discount * tables)) if n_rare else 1.0
        parent = Parent(spelling, known_mass(others, spelling), unknown)
        others = seat_words(others, parent, tables, discount, seed + i).checkpoint()
        tables = float(others.agg(F.sum(last)).first()[0] or 0)
        drawn.append((parent, tables))
        dishes, chances = seat_dishes(customers, dishes, own, spelling, seed + i)
        cells = seat_cells(cells, chances, context_tables, cell_discount, seed + i).checkpoint()
        context_tables, customers = place_sums(cells, last)
        passed.append(((STRENGTH + cell_discount * context_tables) / (STRENGTH + seated), chances))
    handed = spark.sparkContext.broadcast(drawn[burn_in:])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
                seats = batch.column(2).flatten().to_numpy().reshape(len(n), -1)[:, 1 + burn_in:]
                p = sum((n - discount * seats[:, i] + (STRENGTH + discount * t) * parent.chances(names, n))
                        for i, (parent, t) in enumerate(handed.value)) / samples / (STRENGTH + rare)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(base_of(n)), pa.array(np.log10(p))],
                                                 ["word", "n", "base", "model"])

    scored = others.mapInArrow(predict, "word binary, n long, base double, model double").checkpoint()
    common = scored.where(F.col("n") >= common_n).toArrow()
    # Frequent words come first, so that a word's place is its dish; contexts alone give their model's score.
    values = np.concatenate([np.column_stack([own_n > 0, base_of(own_n), np.zeros(len(own))]),
                             np.column_stack([common["n"].to_numpy() > 0, common["base"].to_numpy(), common["model"].to_numpy()]),
                             np.zeros((1, 3))])
    sampled = F.aggregate(F.slice("tables", 2 + burn_in, samples), F.lit(0).cast("long"), lambda a, b: a + b) / samples
    met = cells.select("cell", (F.col("n") - cell_discount * sampled).cast("float").alias("left")).toArrow()
    met_cells = met["cell"].to_numpy()
    numbers = spark.sparkContext.broadcast((own + common["word"].to_pylist(), values, met_cells, (
        met["left"].to_numpy() / (STRENGTH + seated[met_cells // PLACES])).astype(np.float32), passed[burn_in:]))

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values, met_cells, met_chances, passed = numbers.value
        names, after = pa.array(names, pa.binary()), np.zeros(PLACES**2, np.float32)
        after[met_cells] = met_chances
        for batch in in_pieces(batches):
            words, starts = tokens(batch.column(1))
            place = pc.index_in(words, names).fill_null(len(names)).to_numpy()
            cell = cells_of(words, np.where(place < len(own), place, OTHER))
            context, dish = cell // PLACES, cell % PLACES
            p = after[cell] + sum(a[context] * b[dish] for a, b in passed) / samples
            sums = [np.add.reduceat(x, starts) for x in (values[place, 0], values[place, 1], values[place, 2] + np.log10(p))]
            missing = place == len(names)
            ends = np.cumsum(np.append(0, np.add.reduceat(missing.astype(np.int32), starts)), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(np.append(starts, len(words)))), pa.array(sums[0].astype(np.int64)),
                 pa.array(sums[1]), pa.array(sums[2]), pa.ListArray.from_arrays(ends, words.filter(pa.array(missing)))],
                ["doc_id", "n_tokens", "known", "base", "model", "rest"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    summed = docs.select("doc_id", "text").mapInArrow(
        add_common, f"doc_id {ids}, n_tokens long, known long, base double, model double, rest array<binary>").checkpoint()
    joined = (summed.select("doc_id", F.explode("rest").alias("word")).join(scored, "word").groupBy("doc_id")
              .agg(F.count_if(F.col("n") > 0).alias("known_2"), F.sum("base").alias("base_2"), F.sum("model").alias("model_2")))
    both = lambda name: F.col(name) + F.coalesce(name + "_2", F.lit(0))
    return summed.join(joined, "doc_id", "left").select(
        "doc_id", "n_tokens", both("known").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("model").alias("score"))
