"""Approximate answers with stated error bounds, cheaper than exact ones at scale."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, money


def approx_distinct_customers_monthly(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and estimated distinct customers per month.

    HyperLogLog++ sketches of ``rsd`` relative standard deviation are built
    per task and merged, so memory per group is a few kilobytes whatever
    the number of customers; small months are counted exactly by the
    sketch's sparse mode.
    """
    return (orders.groupBy(dates.period("order_date").alias("PERIOD"))
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.approx_count_distinct("order_customer_id", rsd).alias("customers")))


def approx_order_value_quantiles(order_sales_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of finite order values per year.

    Greenwald-Khanna summaries with rank error 1/``accuracy`` are merged
    across tasks; every returned value is one of the year's order values.
    """
    q = F.percentile_approx("SUBTOTAL", [0.5, 0.9, 0.99], accuracy)
    return (order_sales_df.where(money.is_finite("SUBTOTAL"))
                          .groupBy("YEAR")
                          .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
                          .select("YEAR", "orders", F.col("q")[0].alias("p50"),
                                  F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitter_products(order_items: DataFrame, min_share: float = 0.01,
                          slack: float = 0.001) -> DataFrame:
    """Products on at least ``min_share`` of the lines, with their share.

    A one-pass frequent-items sketch (bounded memory per task) proposes
    every product above ``min_share - slack``; at most 1 / (min_share -
    slack) candidates exist, a proven bound, so they are broadcast into a
    second pass that counts their lines exactly.
    """
    ids = order_items.select(F.col("order_item_product_id").alias("product_id"))
    candidates = ids.freqItems(["product_id"], support=min_share - slack)
    cand = candidates.select(F.explode("product_id_freqItems").alias("cand"))
    # Candidates count as themselves, every other line in one shared group,
    # so one aggregate yields both the candidates' lines and the total.
    counted = (ids.join(F.broadcast(cand), F.col("product_id") == F.col("cand"), "left")
                  .groupBy("cand").agg(F.count(F.lit(1)).alias("lines")))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy())
    return (counted.select(F.col("cand").alias("product_id"), share.alias("share"))
                   .where(F.col("product_id").isNotNull() & (F.col("share") >= min_share)))


def frequent_product_sets(order_items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Every product set contained in at least ``min_share`` of the orders.

    Each order becomes the set of its distinct product ids and Spark ML's
    parallel FP-growth mines the frequent sets. Products below the support
    floor are dropped before it builds its trees; at most the mean number of
    products per order / ``min_share`` can be above it.
    """
    baskets = (order_items.where(F.col("order_item_product_id").isNotNull())
                          .groupBy("order_item_order_id")
                          .agg(F.collect_set("order_item_product_id").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min_share, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(F.array_sort("items").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").alias("orders"))
