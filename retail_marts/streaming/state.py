"""Stateful first-version deduplication for streams.

Spark's ``dropDuplicates`` keeps whichever row of a key it meets first
inside a micro-batch, which need not be the first one that landed. Here
the first version is a streaming aggregate instead: per key, the row with
the smallest (landed_at, file name, line number), kept in the state store
as one row per key. In update mode every micro-batch emits the first
versions it changed; an earlier row arriving late replaces the kept one, so
the result does not depend on delivery order.
Each batch costs only its own rows plus state lookups, in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("landed_at", "file_name", "line_number")


def first_versions(stream: DataFrame, key: str) -> DataFrame:
    """First landed versions that a micro-batch brought or changed (update mode).

    ``replaces`` is true where the key had another version in an earlier
    batch. Keys that only met repeats of what they hold are left out: all rows
    of a batch share its timestamp, which tells their version apart.
    """
    seen = stream.withColumn("_seen", F.current_timestamp())
    rank = F.struct(*[F.col(c) for c in ORDER])
    payload = F.struct(*[F.col(c) for c in seen.columns])
    return (seen.groupBy(F.col(key).alias("_key"))
                .agg(F.min_by(payload, rank).alias("_v"), F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
                .where(F.col("_v._seen") == F.col("_last"))
                .select("_v.*", (F.col("_first") < F.col("_last")).alias("replaces")).drop("_seen"))


def resolve_latest(batches: DataFrame, key: str) -> DataFrame:
    """From per-batch emitted versions, the one each key holds after the last batch."""
    columns = [c for c in batches.columns if c != "batch_id"]
    payload = F.struct(*[F.col(c) for c in columns])
    return (batches.groupBy(F.col(key).alias("_key"))
                   .agg(F.max_by(payload, F.col("batch_id")).alias("_v"))
                   .select("_v.*"))
