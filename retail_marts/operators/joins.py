"""The sales-line join shared by the unit, sales and revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import salted_join

SALES_LINE_COLUMNS = [
    "order_item_id", "order_id", "order_date", "order_status", "product_id",
    "category_id", "category_name", "order_item_quantity", "order_item_subtotal",
]


def product_dimension(products: DataFrame, categories: DataFrame,
                      extra_category_columns: tuple[str, ...] = ()) -> DataFrame:
    """Products with their category rows: one row per matching pair.

    Both sides are small next to the order lines; joining them first means
    the large line table meets a single dimension in one join.
    """
    p = products.select(F.col("product_id"), F.col("product_category_id"))
    c = categories.select(F.col("category_id"), F.col("category_name"), *extra_category_columns)
    return p.join(c, p.product_category_id == c.category_id, "inner").drop("product_category_id")


def sales_lines(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                categories: DataFrame, extra_order_columns: tuple[str, ...] = (),
                extra_category_columns: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of order lines to orders, products and categories.

    Repeated keys multiply rows and unmatched lines drop. Only the columns
    the reports read are carried, so the scans prune everything else.
    A best seller may be on a large part of the lines, so the product join
    is salted by order.
    """
    li = order_items.select(
        "order_item_id", "order_item_order_id", "order_item_product_id",
        "order_item_quantity", "order_item_subtotal")
    o = orders.select("order_id", "order_date", "order_status", *extra_order_columns)
    dim = product_dimension(products, categories, extra_category_columns)
    with_product = salted_join(li, dim, "order_item_product_id", "product_id", "order_item_order_id")
    joined = with_product.join(o, with_product.order_item_order_id == o.order_id, "inner")
    return joined.select(*SALES_LINE_COLUMNS, *extra_order_columns, *extra_category_columns)


def dated_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines joined to their orders: the one large join of the reports.

    Carries only what the reports need (order id, date, status, product,
    quantity, subtotal). Repeated orders rows multiply their lines.
    """
    li = order_items.select("order_item_order_id", "order_item_product_id",
                            "order_item_quantity", "order_item_subtotal")
    o = orders.select("order_id", "order_date", "order_status")
    return (li.join(o, li.order_item_order_id == o.order_id, "inner")
              .select("order_id", "order_date", "order_status",
                      F.col("order_item_product_id").alias("product_id"),
                      "order_item_quantity", "order_item_subtotal"))


def product_multiplicity(dim: DataFrame) -> DataFrame:
    """How many product-dimension rows each product id matches (repeated ids count twice)."""
    return dim.groupBy(F.col("product_id").alias("mp_product_id")).agg(
        F.count(F.lit(1)).alias("multiplicity"))
