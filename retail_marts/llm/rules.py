"""Quality rules whose cutoffs keep a stated risk of rejecting good documents.

Each document gets plain text measures and one badness: the largest of its
measures, each divided by the value at which it starts to look odd. Documents
over a cutoff are rejected. Labelled good documents say how strict the cutoff
may be: for each stratum and candidate cutoff an exact binomial test asks
whether the share of good documents it rejects is surely below ``max_risk``.
The tests of all strata and cutoffs share one error probability (Bonferroni),
so with probability 1 - ``error`` every chosen cutoff keeps its promise. A
stratum with too few labels to prove anything gets no cutoff and keeps all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .words import GAP_CHARS, word_array

SYMBOLS = "#*$%&|<>"
# The share of a measure at which a document starts to look odd (badness 1).
ODD_SHARES = {"symbol_share": 0.05, "mark_share": 0.15, "upper_share": 0.30,
              "dup_line_share": 0.30, "repeat_share": 0.20}
CUTOFFS = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0)


def _chars_left(text: Column, dropped: str) -> Column:
    return F.char_length(F.regexp_replace(text, dropped, "")).cast("long")


def repeated_window_words(words: Column, grams: Column) -> Column:
    """Words in windows of three that occur twice or more, each counted once.

    ``grams`` holds a 64-bit hash per window. Most texts repeat no window,
    which the distinct hashes show at once; the others are sorted so that
    equal windows meet, and the positions they cover are added up.
    """
    placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    def repeated(s: Column) -> Column:
        return F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["g"] == x["g"], F.lit(False))
                        | F.coalesce(F.get(s, k + 1)["g"] == x["g"], F.lit(False)))
    # A sorted copy has to be named once to be looked into by index.
    starts = F.sort_array(F.flatten(F.transform(F.array(placed), lambda s: F.transform(
        repeated(s), lambda x: x["i"]))))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n"), (p + 3).alias("end")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(covered)


def text_measures(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Text measures per document, from its whole text.

    Reads ``doc_id``, ``text`` and the columns in ``keep``. A null text has no
    words. Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``badness``.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("__text", "\n"), lambda x: F.btrim(x, F.lit(GAP_CHARS)) != "")
    window = lambda i: F.xxhash64(F.get("__words", i), F.get("__words", i + 1), F.get("__words", i + 2))
    counted = (docs.select("doc_id", *keep, text.alias("__text"), word_array(text).alias("__words"))
               .select("doc_id", *keep, "__words", lines.alias("__lines"),
                       F.size("__words").cast("long").alias("n_words"),
                       F.char_length(F.concat_ws("", "__words")).cast("long").alias("word_chars"),
                       _chars_left(F.col("__text"), r"[^#*$%&|<>]+").alias("n_symbols"),
                       _chars_left(F.col("__text"), r"[^!?=_~^+@]+").alias("__marks"),
                       _chars_left(F.col("__text"), r"\P{Lu}+").alias("__upper"))
               .withColumn("__grams", F.when(F.col("n_words") >= 3, F.transform(
                   F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int")), window))
                   .otherwise(F.array().cast("array<bigint>")))
               .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
               .withColumn("n_repeat_words", repeated_window_words(F.col("__words"), F.col("__grams"))))
    share = {"symbol_share": F.try_divide("n_symbols", "word_chars"),
             "mark_share": F.try_divide("__marks", "word_chars"),
             "upper_share": F.try_divide("__upper", "word_chars"),
             "dup_line_share": F.try_divide("n_dup_lines", F.size("__lines")),
             "repeat_share": F.try_divide("n_repeat_words", "n_words")}
    badness = F.greatest(*[F.coalesce(share[k], F.lit(0.0)) / odd for k, odd in ODD_SHARES.items()])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", failed.alias("base_failed"), badness.alias("badness"))


def _log_factorial(x: Column) -> Column:
    """ln x! by Stirling's series, shifted by 8 so that it holds from 0 on to about 1e-11."""
    z = x + 9.0
    series = ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * z) - 1 / (360 * F.pow(z, F.lit(3))) + 1 / (1260 * F.pow(z, F.lit(5))))
    shift = F.lit(0.0)
    for i in range(1, 9):
        shift = shift + F.log(x + float(i))
    return series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial in n and p; 1 where k is not below its mean.

    Below the mean the terms shrink from k downwards, so they are added in
    that order until they no longer count (some multiple of sqrt(n) terms).
    """
    k, n = k.cast("double"), n.cast("double")
    top = (_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
           + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.sequence(F.lit(0), F.least(k, 64 * F.sqrt(n) + 64).cast("int"))
    def add(a: Column, i: Column) -> Column:
        term = a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)
        return F.struct((a["sum"] + term).alias("sum"), term.alias("term"))
    total = F.aggregate(terms, F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term")), add,
                        lambda a: a["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.exp(top) * total))


def certified_cutoffs(good: DataFrame, max_risk: float = 0.05, error: float = 0.05,
                      cutoffs: tuple[float, ...] = CUTOFFS) -> DataFrame:
    """The strictest cutoff per stratum that surely rejects few good documents.

    ``good`` has a ``stratum`` and ``badness`` per document labelled good.
    Returns ``stratum``, ``cutoff``, ``n_good`` and ``n_rejected`` for strata
    where some cutoff could be proven.
    """
    over = [F.struct(F.lit(c).alias("cutoff"), F.sum((F.col("badness") > c).cast("long")).alias("n_rejected"))
            for c in cutoffs]
    tested = (good.groupBy("stratum").agg(F.count("*").alias("n_good"), F.array(*over).alias("tests"))
              .withColumn("strata", F.count("*").over(Window.partitionBy()))
              .select("stratum", "n_good", "strata", F.inline("tests"))
              .withColumn("chance", binomial_tail(F.col("n_rejected"), F.col("n_good"), max_risk)))
    return (tested.where(F.col("chance") <= error / (len(cutoffs) * F.col("strata")))
            .groupBy("stratum").agg(F.min_by(F.struct("cutoff", "n_good", "n_rejected"), "cutoff").alias("best"))
            .select("stratum", "best.*"))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_risk: float = 0.05,
                    error: float = 0.05) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column (null is a
    stratum of its own); ``labels`` has ``doc_id`` and ``quality`` (1 is
    good; other values and nulls say nothing). Documents that fail the base
    rules (under 50 words, or over half their words in repeated windows) are
    rejected whatever the labels. Without labels nothing else is rejected.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    measured = text_measures(named, keep=("stratum",)).checkpoint()
    good = (measured.where(~F.col("base_failed"))
            .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi"))
    cutoffs = certified_cutoffs(good.select("stratum", "badness"), max_risk, error).select("stratum", "cutoff")
    kept = ~F.col("base_failed") & F.coalesce(F.col("badness") <= F.col("cutoff"), F.lit(True))
    return measured.join(cutoffs, "stratum", "left").select(*measured.columns, "cutoff", kept.alias("kept"))
