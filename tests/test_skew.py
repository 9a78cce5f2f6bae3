"""The salted join equals a plain join on a key that holds most rows."""

import pytest
from pyspark.sql import functions as F

from retail_marts.operators.skew import salted_join
from retail_marts.plans import analytics, exports, steps


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up lines: key 7 holds most rows, key 3 has two dimension rows, 99 has none.
    big = spark.createDataFrame(
        [(i, 7 if i % 3 else (i % 11)) for i in range(600)] + [(1000, None), (1001, 99)],
        "line_id long, product long")
    small = spark.createDataFrame(
        [(k, f"p{k}") for k in range(11)] + [(3, "p3-copy"), (None, "no-id")],
        "product_id long, name string")
    plain = big.join(small, F.col("product") == F.col("product_id"), how)
    salted = salted_join(big, small, "product", "product_id", "line_id", how=how)
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_copies_are_broadcast_only_if_they_all_fit(spark):
    big, small = spark.range(10).toDF("product"), spark.range(60_000).toDF("product_id")  # 0.5 MB, copied 16 times
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    try:
        joined = salted_join(big.where("product > 3"), small, "product", "product_id", "product", how="left")
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def broadcasts(spark, plan):
    """Whether a join broadcasts a table when at most 2 MB may be; ``plan`` gets a number of big and of small rows."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2m")
    try:
        return "BroadcastHashJoin" in plan(spark.range(10_000_000), spark.range(60_000))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_star_schema_shuffles_copies_of_its_dimensions(spark):
    def facts(big, small):
        lines = big.selectExpr("id order_item_id", "id order_item_order_id", "id order_item_product_id",
                               "1 order_item_quantity", "1D order_item_subtotal")
        return exports.sales_facts(lines, big.selectExpr("id order_id", "current_date() order_date", "id order_customer_id"),
                                   small.selectExpr("id customer_id"),
                                   small.selectExpr("id product_id", "1 category_id", "1 department_id"))

    assert not broadcasts(spark, facts)


def test_revenue_per_state_shuffles_copies_of_customers(spark):
    def revenue(big, small):
        sales = big.selectExpr("id order_id", "id order_customer_id", "current_date() order_date", "1D order_item_subtotal")
        return analytics.state_yearly_revenue(sales, small.selectExpr("id customer_id", "string(id) customer_state"))

    assert not broadcasts(spark, revenue)


def test_customer_names_of_orders_shuffle_copies_of_customers(spark):
    def named(big, small):
        return steps.join_orders_customer(
            big.selectExpr("id order_id", "id order_customer_id", "current_date() order_date"),
            small.selectExpr("id customer_id", "string(id) customer_fname", "string(id) customer_lname"))

    assert not broadcasts(spark, named)
