"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    tiebreak_col: str, buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    A plain window over a group puts the whole group in one task, which
    breaks when one group holds a third of the rows. Here each group is
    first split into ``buckets`` sub-groups by a hash of ``tiebreak_col``;
    every sub-group keeps its own top ``k``, and only those survivors
    (at most ``k * buckets`` per group) are ranked per group. ``order``
    must be a total order (end it with a unique column) for stable ranks.
    """
    bucket = F.pmod(F.xxhash64(F.col(tiebreak_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (df.withColumn("_bucket", bucket)
                   .withColumn("_local", F.row_number().over(local))
                   .where(F.col("_local") <= k)
                   .drop("_bucket", "_local"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_name, F.row_number().over(final))
                     .where(F.col(rank_name) <= k))
