"""Tables for people outside the pipeline: a star schema and a copy without personal data."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..operators.skew import salted_join


def one_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key``: of several, the smallest by ``columns``, whole."""
    return df.groupBy(key).agg(F.min(F.struct(*columns)).alias("_row")).select(key, "_row.*")


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer id, with name and place."""
    return one_per_key(customers, "customer_id", "customer_fname", "customer_lname", "customer_city",
                       "customer_state", "customer_zipcode")


def product_dimension(products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per product id, with its category and department where they exist."""
    departments = one_per_key(departments, "department_id", "department_name")
    categories = (one_per_key(categories, "category_id", "category_department_id", "category_name")
                  .withColumnRenamed("category_department_id", "department_id")
                  .join(departments.withColumn("known", F.lit(True)), "department_id", "left")
                  .withColumn("department_id", F.when(F.col("known"), F.col("department_id"))).drop("known"))
    products = (one_per_key(products, "product_id", "product_category_id", "product_name", "product_price")
                .withColumnRenamed("product_category_id", "category_of_product"))
    return (products.join(categories, F.col("category_of_product") == F.col("category_id"), "left")
            .select("product_id", "product_name", "product_price", "category_id", "category_name", "department_id",
                    "department_name"))


def sales_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line, with the ids of the dimension rows that exist.

    ``customers`` and ``products`` are the dimensions. Every join is a left
    join to one row per id, so no line is lost or doubled. Joins on customer
    and product are salted, as one of either may be on a large part of the rows.
    """
    orders = one_per_key(orders, "order_id", "order_date", "order_customer_id")
    orders = salted_join(orders, customers.select("customer_id"), "order_customer_id", "customer_id", "order_id",
                         how="left").drop("order_customer_id")
    dated = lines.join(orders, lines["order_item_order_id"] == orders["order_id"], "left")
    return (salted_join(dated, products.select("product_id", "category_id", "department_id"), "order_item_product_id",
                        "product_id", "order_item_id", how="left")
            .select("order_item_id", "order_id", "order_date", "customer_id", "product_id", "category_id",
                    "department_id", "order_item_quantity", "order_item_subtotal"))


def with_customer_key(df: DataFrame, id_column: str, secret: bytes) -> DataFrame:
    """Add ``customer_key``, an HMAC-SHA256 of the id under ``secret``.

    Spark writes literals of built-in functions into plans and event logs; a
    Python function keeps the secret out of both.
    """
    @pandas_udf("string")
    def key(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            codes, values = pd.factorize(ids)
            keys = [hmac.new(secret, str(int(v)).encode(), hashlib.sha256).hexdigest() for v in values]
            yield pd.Series(keys, dtype=object).take(codes).reset_index(drop=True)

    return df.withColumn("customer_key", key(id_column))
