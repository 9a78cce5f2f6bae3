"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``root``.

    ``links`` has longs ``a`` and ``b``. Rounds alternate between hanging a
    node's larger neighbours, then its smaller ones, on its smallest neighbour,
    until every node hangs on its root. Their number grows with the logarithm
    of the links. Roots themselves have no row.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before, now = None, state(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (both.where("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = smaller.unionByName(least.withColumnRenamed("least", "b")).distinct().checkpoint()
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
