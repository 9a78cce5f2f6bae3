"""From the revenue on raw order lines to the revenue in the reports, cause by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money
from ..operators import joins, quality
from ..operators.skew import salted_join
from ..tables import ORDER_ITEMS

CAUSES = ("rejected", "no_order", "no_product", "no_category")
ITEMS = ("raw", *CAUSES, "repeated_keys", "published")


def revenue_bridge(raw_lines: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines and amounts of raw order lines, of those each cause keeps out of the reports, and of what is published.

    ``raw_lines`` are not cleaned, the other tables are. Lines without a finite
    amount are left out; a null amount is 0. Causes are taken away, so their
    figures are negative. ``repeated_keys`` is what lines count beyond once
    because order, product or category ids repeat.
    """
    subtotal = F.col("order_item_subtotal")
    amount = F.coalesce(subtotal, F.lit(0.0))
    lines = raw_lines.where(money.is_finite(amount)).select(
        F.col("order_item_order_id").alias("_order"), F.col("order_item_product_id").alias("_product"), amount.alias("amount"),
        quality.all_rules(ORDER_ITEMS).alias("clean"), F.monotonically_increasing_id().alias("_line"))
    per_order = orders.groupBy("order_id").agg(F.count("*").alias("n_orders"))
    counted = joins.product_multiplicity(joins.product_dimension(products, categories))
    per_product = (products.select("product_id").distinct().join(counted, F.col("product_id") == F.col("mp_product_id"), "left")
                   .select("product_id", F.coalesce("multiplicity", F.lit(0)).alias("n_products")))
    met = salted_join(lines.join(per_order, F.col("_order") == F.col("order_id"), "left"),
                      per_product, "_product", "product_id", "_line", how="left")
    cause = (F.when(~F.col("clean"), "rejected").when(F.col("n_orders").isNull(), "no_order")
             .when(F.col("n_products").isNull(), "no_product").when(F.col("n_products") == 0, "no_category"))
    times = F.when(cause.isNull(), F.col("n_orders") * F.col("n_products")).otherwise(1)
    counted = met.select("amount", cause.alias("cause"), F.explode(F.sequence(F.lit(1).cast("long"), times)).alias("copy"))
    published = F.col("cause").isNull()
    shown = F.array_compact(F.array(F.when(F.col("copy") == 1, "raw"), F.col("cause"), F.when(published, "published"),
                                    F.when(published & (F.col("copy") > 1), "repeated_keys")))
    sums = (counted.select("amount", F.explode(shown).alias("item")).groupBy("item")
            .agg(F.count("*").alias("lines"), money.money_sum("amount").alias("amount")))
    sign = F.when(F.col("item").isin(*CAUSES), -1).otherwise(1)
    every = orders.sparkSession.createDataFrame([(i,) for i in ITEMS], "item string")
    return every.join(sums, "item", "left").select(
        "item", (F.coalesce("lines", F.lit(0)) * sign).cast("long").alias("lines"),
        (F.coalesce("amount", F.lit(0.0)) * sign + F.lit(0.0)).alias("amount"))
