"""Prepare a corpus for training: filter, remove near copies, mix and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run``
stores every stage's result and hands it to the next. All stages but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm import language, mixing, near_duplicates, packing, rules
from retail_marts.session import new_work_dir


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Documents whose id is in ``kept``. Texts are not sorted for it."""
    return docs.join(kept.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return _only(docs, rules.judge_documents(docs, labels).where("kept"))


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no known language for sure."""
    model = language.fit_languages(docs, F.lit(True))
    return _only(docs, language.identify_languages(docs, model).where("accepted"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates.near_duplicate_groups(docs, shingle=3, max_distance=3)
    return _only(docs, groups.where("doc_id = component_id"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources have their target weights; some come twice."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into training windows."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources", source_mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
