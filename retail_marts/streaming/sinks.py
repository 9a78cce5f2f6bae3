"""Exactly-once batch sinks for ``foreachBatch``.

Each micro-batch writes into its own ``batch_id=<n>`` folder with overwrite,
so a batch that is retried after a failure replaces its earlier partial
output instead of adding to it. Results are aggregates over all batch
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Store a micro-batch's rows; returns them as stored, so that nothing computes them again."""
    path = f"{table.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_batches(spark: SparkSession, table: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """Rows of all committed batch folders (optionally only batches before ``before``)."""
    df = spark.read.schema(f"{schema}, batch_id long").parquet(table)
    return df.where(F.col("batch_id") < before) if before is not None else df
