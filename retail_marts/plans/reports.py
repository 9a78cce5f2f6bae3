"""The seven stored reports and the intermediates they share.

Inputs are cleaned (silver) tables. Every function returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, money, text
from ..operators import joins
from ..operators.skew import salted_join


def orders_per_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per customer full name, most orders first.

    Orders are counted per customer id before the join, so a hot account
    (a shared walk-in customer) becomes one row per task instead of a
    skewed join partition. Each customer row then contributes its id's
    count, which equals counting the joined rows; namesakes merge.
    """
    per_id = (orders.groupBy(F.col("order_customer_id").alias("cid"))
                    .agg(F.count(F.lit(1)).alias("n")))
    names = customers.select("customer_id", text.full_name().alias("FULL_NAME"))
    joined = per_id.join(names, per_id.cid == names.customer_id, "inner")
    return (joined.groupBy("FULL_NAME")
                  .agg(F.sum("n").cast("long").alias("Q_ORDER"))
                  .orderBy(F.col("Q_ORDER").desc()))


def daily_product_totals(dated: DataFrame) -> DataFrame:
    """Dated lines summed per order date and product: units and exact money parts.

    The sum runs map-side first, so even a product on a tenth of all lines
    leaves each task as one row per day. Monthly and quarterly category
    reports both regroup this small table instead of the lines.
    """
    return (dated.groupBy("order_date", "product_id")
                 .agg(F.sum("order_item_quantity").alias("units"),
                      *money.money_parts("order_item_subtotal")))


def product_day_changes(lines: DataFrame) -> DataFrame:
    """Totals per order date and product of lines that count (``sign`` 1) or no longer count (-1)."""
    return lines.groupBy("order_date", "product_id").agg(
        F.sum("sign").alias("n"), F.sum(F.col("order_item_quantity") * F.col("sign")).alias("units"),
        *money.change_parts("order_item_subtotal", "sign"))


def daily_from_changes(totals: DataFrame) -> DataFrame:
    """Summed :func:`product_day_changes` in the form of :func:`daily_product_totals`."""
    return totals.select("order_date", "product_id", "units", F.col("exact").alias("m_exact"),
                         F.when(F.col("n_large") > 0, F.col("large")).alias("m_large"),
                         *[(F.col(f"n_{k}") > 0).alias(f"m_{k}") for k in ("nan", "pos", "neg")])


def _per_category(daily: DataFrame, dim: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Regroup daily product totals per time key and product, attach categories, re-sum.

    ``keys`` maps each time-key name to its expression over ``order_date``.
    The join input is one row per time key and product instead of one per
    line, so the line table is never shuffled on the product id.
    """
    per_product = (daily.groupBy(*[e.alias(n) for n, e in keys.items()], "product_id")
                        .agg(F.sum("units").alias("units"), *money.merge_money_parts()))
    joined = per_product.join(dim.withColumnRenamed("product_id", "dim_product_id"),
                              F.col("product_id") == F.col("dim_product_id"), "inner")
    return (joined.groupBy(*keys, text.category_label().alias("CATEGORY_NAME"))
                  .agg(F.sum("units").alias("units"), *money.merge_money_parts()))


def monthly_category_units_from(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly units per category from daily product totals."""
    return (_per_category(daily, dim, {"PERIOD": dates.period("order_date")})
            .select("PERIOD", "CATEGORY_NAME", F.col("units").cast("long").alias("Q_ITEM"))
            .orderBy("PERIOD"))


def quarterly_category_revenue_from(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Quarterly revenue per category from daily product totals."""
    keys = {"YEAR": F.year("order_date"), "TRIMESTER": F.quarter("order_date")}
    return (_per_category(daily, dim, keys)
            .select("YEAR", "TRIMESTER", "CATEGORY_NAME", money.finish_money().alias("TOTAL")))


def quarterly_revenue_from(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Revenue per quarter over all categories, rounded once, from daily product totals."""
    keys = {"YEAR": F.year("order_date"), "TRIMESTER": F.quarter("order_date")}
    return (_per_category(daily, dim, keys).groupBy(*keys).agg(*money.merge_money_parts())
            .select(*keys, money.finish_money().alias("TOTAL")))


def order_sales_from(dated: DataFrame, dim: DataFrame, sort: bool = True) -> DataFrame:
    """Order totals over lines whose product and category survive, per order date.

    Each line counts once per matching product-dimension row; the
    per-product multiplicity table (one narrow row per product) says how
    many, so the lines meet a table of ids and counts rather than the
    product and category rows. They are then gathered by order before they
    are summed: an order's lines come from many tasks, where partial sums
    would take more room than the lines.
    """
    mult = joins.product_multiplicity(dim)
    matched = salted_join(dated, mult, "product_id", "mp_product_id", "order_id")
    # A product id held by several dimension rows repeats its lines, as the join would.
    gathered = matched.select("order_date", "order_id", "order_item_subtotal", "multiplicity").repartition("order_id")
    weighted = gathered.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("multiplicity"))))
    df = (weighted.groupBy("order_date", F.col("order_id").alias("ORDER_ID"))
                  .agg(money.money_sum("order_item_subtotal").alias("SUBTOTAL"))
                  .select("order_date",
                          dates.year_text("order_date").alias("YEAR"),
                          dates.month_text("order_date").alias("MONTH"),
                          dates.day_text("order_date").alias("DAY"),
                          "ORDER_ID", "SUBTOTAL"))
    return df.orderBy(F.col("order_date").desc()) if sort else df


def avg_order_value_daily(order_sales_df: DataFrame) -> DataFrame:
    """Exact mean order value per day, rounded half away from zero."""
    return (order_sales_df.groupBy(F.col("YEAR").alias("year"), F.col("MONTH").alias("month"),
                                   F.col("DAY").alias("day"))
                          .agg(money.mean_cents_rounded("SUBTOTAL").alias("subtotal_avg"))
                          .orderBy("year", "month", "day"))


def avg_order_value_monthly(order_sales_df: DataFrame) -> DataFrame:
    """Exact mean order value per month over orders, not over daily means."""
    return (order_sales_df.groupBy("YEAR", "MONTH")
                          .agg(money.mean_cents_rounded("SUBTOTAL").alias("TOTAL_AVG"))
                          .orderBy("YEAR", "MONTH"))


def avg_order_value_yearly(order_sales_df: DataFrame) -> DataFrame:
    """Exact mean order value per year over orders."""
    return (order_sales_df.groupBy("YEAR")
                          .agg(money.mean_cents_rounded("SUBTOTAL").alias("TOTAL_AVG"))
                          .orderBy("YEAR"))


def avg_order_value_rollup(order_sales_df: DataFrame) -> DataFrame:
    """Mean order value per day, month, year and overall in a single pass.

    A rollup aggregates every grain from one scan of ``order_sales``; the
    grouping id names the grain.
    """
    g = (order_sales_df.rollup("YEAR", "MONTH", "DAY")
                       .agg(F.grouping_id().alias("gid"),
                            F.count(F.lit(1)).alias("orders"),
                            money.mean_cents_rounded("SUBTOTAL").alias("avg_value")))
    grain = (F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "month")
              .when(F.col("gid") == 3, "year").otherwise("all"))
    return g.select(grain.alias("grain"), "YEAR", "MONTH", "DAY", "orders", "avg_value")


def order_totals(order_items: DataFrame) -> DataFrame:
    """Per order id, the sum of its cleaned line subtotals, unrounded, no join."""
    x = F.col("order_item_subtotal")
    return (order_items.groupBy(F.col("order_item_order_id").alias("ORDER_ID"))
                       .agg(money.money_sum_unrounded(x).alias("TOTAL")))


def large_canceled_orders(order_items: DataFrame, orders: DataFrame,
                          status: str = "CANCELED", threshold: float = 1000.0) -> DataFrame:
    """Orders with exactly ``status`` whose rounded line total exceeds ``threshold``.

    Totals come from the lines alone (no product or category join). The
    threshold applies after rounding to cents and is strict; NaN and
    +Infinity count as larger. Both filters run before the join: the status
    test reaches the orders scan and the total test shrinks the aggregate.
    """
    totals = (order_items.groupBy(F.col("order_item_order_id").alias("total_order_id"))
                         .agg(money.money_sum("order_item_subtotal").alias("TOTAL"))
                         .where(F.col("TOTAL") > F.lit(threshold)))
    o = orders.where(F.col("order_status") == F.lit(status)).select(
        "order_id", "order_date", "order_customer_id", "order_status")
    return (totals.join(o, totals.total_order_id == o.order_id, "inner")
                  .select(F.col("total_order_id").alias("ORDER_ID"), "TOTAL",
                          F.col("order_date").alias("ORDER_DATE"),
                          F.col("order_customer_id").alias("CUSTOMER_ID"),
                          F.col("order_status").alias("ORDER_STATUS")))


# Stored name of each report in the lake and the serving database.
STORED_NAMES = {
    "orders_per_customer": "pregunta_1",
    "monthly_category_units": "pregunta_2",
    "avg_order_value_daily": "pregunta_3_1",
    "avg_order_value_monthly": "pregunta_3_2",
    "avg_order_value_yearly": "pregunta_3_3",
    "large_canceled_orders": "pregunta_4",
    "quarterly_category_revenue": "pregunta_5",
}
