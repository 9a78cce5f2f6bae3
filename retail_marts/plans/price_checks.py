"""Landed order lines beside the list price of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import merge
from ..operators.skew import salted_join
from ..tables import ORDER_ITEMS


def price_periods(products: DataFrame, landed: DataFrame) -> DataFrame:
    """When each list price of a product held: ``list_price`` from ``priced_at`` up to ``until``.

    ``products`` is the snapshot, whose lowest price holds before the first
    landed one; ``landed`` has the price rows with file, line and arrival time.
    """
    latest = F.max_by("product_price", F.struct("file_name", "line_number"))
    new = landed.groupBy("product_id", F.col("landed_at").alias("priced_at")).agg(latest.alias("list_price"))
    start = landed.select("product_id", F.lit(None).cast("double").alias("product_price")).unionByName(
        products.select("product_id", "product_price"))
    first = start.groupBy("product_id").agg(F.lit(None).cast("timestamp").alias("priced_at"), F.min("product_price").alias("list_price"))
    following = F.lead("priced_at").over(Window.partitionBy("product_id").orderBy(F.asc_nulls_first("priced_at")))
    return first.unionByName(new).withColumn("until", following)


def landed_list_prices(lines: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Each landed order line, as it first landed, with the list price valid at that instant.

    A product's prices cover all time without a gap, so every line meets exactly
    one of them. Lines of a best seller are spread over many tasks.
    """
    first = merge.pick_version(lines, ORDER_ITEMS.key, ORDER_ITEMS.columns, latest=False)
    periods = price_periods(products, prices).withColumnRenamed("product_id", "_product")
    met = salted_join(first, periods, "order_item_product_id", "_product", "order_item_id", how="left")
    valid = (F.coalesce(F.col("landed_at") >= F.col("priced_at"), F.lit(True))
             & F.coalesce(F.col("landed_at") < F.col("until"), F.lit(True)))
    return met.where(valid).select("order_item_id", F.col("order_item_product_id").alias("product_id"), "landed_at",
                                   F.col("order_item_product_price").alias("charged_price"), "list_price", "priced_at")
