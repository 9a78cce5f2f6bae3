"""The relational steps the reports are made of, each as a small query of its own.

Every function takes cleaned tables and shows one step: a projection,
rename, qualified reference, filter, join, aggregate, sort or scalar
function, in the form the reports use it. They double as worked examples
of the library's building blocks and as checks of each step on real
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, money, text
from ..operators.skew import salted_join


# --- projections and names ---------------------------------------------------

def project_columns(orders: DataFrame) -> DataFrame:
    """Selected columns and a computed one."""
    return orders.select("order_id", "order_customer_id",
                         dates.period("order_date").alias("PERIOD"))


def rename_columns(order_items: DataFrame) -> DataFrame:
    """Per-order line totals renamed by position, as the original order totals are."""
    totals = order_items.groupBy("order_item_order_id").agg(
        money.money_sum("order_item_subtotal"))
    return totals.toDF("ORDER_ID", "TOTAL")


def qualified_columns(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aliased tables referred to as ``alias.column``."""
    o, c = orders.alias("O"), customers.select("customer_id", "customer_fname").alias("C")
    return (salted_join(o, c, "O.order_customer_id", "C.customer_id", "O.order_id")
             .select(F.col("O.order_id").alias("ORDER_ID"),
                     F.col("C.customer_fname").alias("FIRST_NAME"),
                     F.col("O.order_status").alias("STATUS")))


# --- filters -----------------------------------------------------------------

def filter_not_null(customers: DataFrame) -> DataFrame:
    """Not-null tests written as SQL text and as a Column, chained."""
    return customers.filter("customer_lname is not null").filter(F.col("customer_zipcode").isNotNull())


def filter_greater_than(order_items: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Strict comparison with a constant; null never passes."""
    return order_items.filter(f"order_item_subtotal > {threshold}")


def filter_equals(orders: DataFrame, status: str = "CANCELED") -> DataFrame:
    """Case-sensitive string equality."""
    return orders.where(F.col("order_status") == status)


def filter_conjunction(order_items: DataFrame) -> DataFrame:
    """Two predicates, chained and combined with AND."""
    return (order_items.filter(F.col("order_item_quantity") > 1)
                       .filter((F.col("order_item_product_price") > 50) & (F.col("order_item_subtotal") > 100)))


# --- joins -------------------------------------------------------------------

def join_orders_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's name; unmatched orders drop."""
    c = customers.select("customer_id", text.full_name().alias("FULL_NAME"))
    return (salted_join(orders, c, "order_customer_id", "customer_id", "order_id")
                  .select("order_id", "order_date", "customer_id", "FULL_NAME"))


def join_totals_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """An aggregate joined back to its parent table: order totals with their orders."""
    totals = order_items.groupBy(F.col("order_item_order_id").alias("t_order_id")).agg(
        money.money_sum("order_item_subtotal").alias("TOTAL"))
    return (totals.join(orders, totals.t_order_id == orders.order_id, "inner")
                  .select(F.col("t_order_id").alias("ORDER_ID"), "TOTAL", "order_date",
                          "order_status"))


# --- aggregations ------------------------------------------------------------

def group_count(orders: DataFrame) -> DataFrame:
    """Rows per customer id (rows, not distinct values)."""
    return orders.groupBy("order_customer_id").count()


def group_sum_int(order_items: DataFrame) -> DataFrame:
    """Integer units per product, as a 64-bit sum."""
    return order_items.groupBy("order_item_product_id").agg(
        F.sum("order_item_quantity").alias("units"))


def group_sum_double(order_items: DataFrame) -> DataFrame:
    """Money per product: the exact sum of the doubles, rounded to cents."""
    return order_items.groupBy("order_item_product_id").agg(
        money.money_sum("order_item_subtotal").alias("revenue"))


def group_by_expression(orders: DataFrame) -> DataFrame:
    """Grouping on computed keys: orders per year, quarter and status."""
    return (orders.groupBy(F.year("order_date").alias("YEAR"),
                           F.quarter("order_date").alias("QUARTER"), "order_status")
                  .agg(F.count(F.lit(1)).alias("orders")))


def group_avg_of_sums(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Average of per-order sums per order status, averaged exactly in cents."""
    per_order = order_items.groupBy(F.col("order_item_order_id").alias("oid")).agg(
        money.money_sum("order_item_subtotal").alias("total"))
    joined = per_order.join(orders.select("order_id", "order_status").distinct(),
                            F.col("oid") == F.col("order_id"))
    return joined.groupBy("order_status").agg(money.mean_cents_rounded("total").alias("avg_total"))


# --- sorts -------------------------------------------------------------------

def sort_desc(order_items: DataFrame) -> DataFrame:
    """Units per product, largest first (nulls last)."""
    return group_sum_int(order_items).orderBy(F.col("units").desc())


def sort_asc(orders: DataFrame) -> DataFrame:
    """Orders per month, earliest month first (nulls first)."""
    return (orders.groupBy(dates.period("order_date").alias("PERIOD"))
                  .agg(F.count(F.lit(1)).alias("orders")).orderBy("PERIOD"))


def sort_multi_key(orders: DataFrame) -> DataFrame:
    """Orders per year, month and status, sorted by all three."""
    return (orders.groupBy(dates.year_text("order_date").alias("YEAR"),
                           dates.month_text("order_date").alias("MONTH"), "order_status")
                  .agg(F.count(F.lit(1)).alias("orders"))
                  .orderBy("YEAR", "MONTH", "order_status"))


# --- scalar functions --------------------------------------------------------

def fn_concat_ws(customers: DataFrame) -> DataFrame:
    """First name and surname joined by a space; a null part is skipped."""
    return customers.select("customer_id", text.full_name().alias("FULL_NAME"))


def fn_upper(categories: DataFrame) -> DataFrame:
    """Category names upper-cased by full Unicode rules; null stays null."""
    return categories.select("category_id", text.category_label().alias("CATEGORY_NAME"))


def fn_date_format(orders: DataFrame) -> DataFrame:
    """Order dates as zero-padded yyyyMM, yyyy, MM and dd text."""
    d = "order_date"
    return orders.select("order_id", dates.period(d).alias("PERIOD"), dates.year_text(d).alias("YEAR"),
                         dates.month_text(d).alias("MONTH"), dates.day_text(d).alias("DAY"))


def fn_year(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.year("order_date").alias("YEAR"))


def fn_quarter(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", F.quarter("order_date").alias("QUARTER"))


def fn_round(order_items: DataFrame) -> DataFrame:
    """Half-away-from-zero rounding of each subtotal to cents, from its shortest decimal form."""
    return order_items.select("order_item_id", "order_item_subtotal",
                              money.round_half_away("order_item_subtotal").alias("rounded"))


# --- SQL over named views ----------------------------------------------------

STATUS_MIX = """
SELECT order_status, count(*) AS orders, count(DISTINCT order_customer_id) AS customers,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM {orders}
WHERE order_customer_id IN (SELECT customer_id FROM {customer} WHERE customer_state = 'CA')
GROUP BY order_status
"""


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str = STATUS_MIX) -> DataFrame:
    """Run ``query`` over ``tables``, which it names in braces.

    Names hold for this query only, so the session's own views stay as they are.
    """
    return spark.sql(query, **tables)
