"""Joins on keys of which one may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                spread: str | Column, salts: int = SALTS, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on one key, with every key spread over ``salts`` partitions.

    Rows of ``big`` are dealt by a hash of ``spread``, a column that differs
    among the rows of one key; ``small`` is repeated once per salt, so keep it
    narrow. The plan is the same for every input and reads ``big`` once.
    Copies come from a join with the list of salts, because Spark then counts
    them in the size of ``small`` and broadcasts them only if they all fit.
    ``how`` may be inner, left, left_semi or left_anti.
    """
    dealt = big.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = small.crossJoin(small.sparkSession.range(0, salts, 1, 1).select(F.col("id").cast("int").alias("_copy")))
    joined = dealt.join(copies, (F.col(big_key) == F.col(small_key)) & (F.col("_salt") == F.col("_copy")), how)
    return joined.drop("_salt", "_copy")
