"""The operators of this package over whole tables, with production parameters.

Each function takes a session and the folder of the tables and returns the
operator's result for every row, as a digest where the result itself is large.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (chat, decontamination, language, metric_search, mixing, near_duplicates, packing, passage_quality,
               pitman_yor, rules, sharding, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 that depends on the document's id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn, then read them back and digest them.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. The digests
    cover every turn's role and text, and all text that a model should learn
    to write, as recovered from the formatted chats.
    """
    chats = chat.format_chats(chat.gather_turns(rows))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("read"),
                         chat.read_learned(F.col("segments")).alias("learned"))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", metric_search.scaled(F.col("embedding")).alias("vector"))
    return metric_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training windows of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of those labelled."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    found = language.identify_languages(docs, language.fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mix = mixing.fair_mix(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "finish_time")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ by three bits or less."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), 3, 3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(3) == 1
    model = passage_quality.fit_quality(docs, _table(spark, data_dir, "labels"), ~held_out)
    return passage_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return rules.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs, held_out = _table(spark, data_dir, "documents"), _fold(10) == 0
    return (pitman_yor.score_documents(docs, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the benchmark items of which they repeat ten words in a row."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight components of largest variance, as whole 1,024ths moved up by 100,000."""
    whole = F.transform(metric_search.scaled(F.col("embedding"), 1024), lambda x: x + 100_000)
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector"))
    return whitening.whiten(vectors, 8).withColumn("deviation", F.col("deviation").try_cast("long"))
