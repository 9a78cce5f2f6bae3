"""Replaying the landing table as a sequence of file deliveries.

Backfills and rebuilds of the streaming outputs need the delivered files to
appear again in arrival order. The files of the landing table are split
into batches at quantiles of their arrival time (files that arrived at the
same instant stay together) and each batch is appended, either as the
delimited files or as landing rows, so a running or restarted stream sees
new deliveries appear in landing order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_bounds(landing: DataFrame, batches: int) -> list[float]:
    """Arrival-time cut points (epoch seconds) splitting the files into ``batches`` groups.

    Only the per-file arrival times are ranked, approximately, by Spark;
    the driver receives ``batches - 1`` numbers.
    """
    files = landing.groupBy("file_name").agg(F.min("landed_at").alias("ts"))
    epoch = files.select(F.unix_micros("ts").cast("double").alias("t"))
    probs = [i / batches for i in range(1, batches)]
    return sorted(set(epoch.approxQuantile("t", probs, 0.001))) if probs else []


def deliveries(landing: DataFrame, root: str, batches: int, as_files: bool = True) -> Iterator[int]:
    """Write the landed files to ``root`` batch by batch, yielding after each batch.

    With ``as_files`` each batch becomes the delimited files it holds;
    otherwise the batch's landing rows are appended as Parquet, a queue of
    lines that keeps file name, line number and arrival time.
    """
    bounds = batch_bounds(landing, batches)
    t = F.unix_micros(F.col("landed_at")).cast("double")
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > lo)
        if hi is not None:
            cond = cond & (t <= hi)
        part = landing.where(cond)
        if not as_files:
            part.write.mode("append").parquet(root)
            yield i
            continue
        (part.select("entity", "file_name", "line_number", "line")
             .repartition("entity", "file_name")
             .sortWithinPartitions("entity", "file_name", "line_number")
             .select("entity", "file_name", "line")
             .write.mode("append").partitionBy("entity", "file_name").text(root))
        yield i
