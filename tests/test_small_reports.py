"""Hand-written cases of single reports and readers."""

from datetime import date

from pyspark.sql import functions as F

from retail_marts import tables as t
from retail_marts.plans import analytics, steps
from retail_marts.sources.delimited import parse_line
from retail_marts.sources.landing import read_restored


def test_dates_need_their_whole_form(spark):
    forms = ["2024-12-01", "2024-12-01 00:00:00.0", "2024-12-01 7:30", "2024", "2024-12", "2024-1-5",
             "2024-12-01T10:00", "2024-12-01 junk", "2024-02-30", "01/12/2024", "n/a", ""]
    lines = spark.createDataFrame([(i, f"1|{f}|2|CLOSED") for i, f in enumerate(forms)], "i long, line string")
    rows = lines.select("i", parse_line(F.col("line"), t.ORDERS)["order_date"].alias("d")).orderBy("i").collect()
    assert [r.d for r in rows] == [date(2024, 12, 1)] * 3 + [None] * 9


def test_an_entity_without_files_is_empty(spark, tmp_path):
    rows = read_restored(spark, str(tmp_path), t.ORDERS)
    assert rows.columns == t.ORDERS.columns and rows.count() == 0


def test_gap_is_the_revenue_of_lost_lines(spark):
    # Order 1 is repeated and complete; order 2 has a line of an unknown product; order 3 is unknown.
    lines = spark.createDataFrame([(1, 7, 10.0), (2, 7, 5.0), (2, 8, 2.5), (3, 7, 1.0)],
                                  "order_item_order_id long, order_item_product_id long, order_item_subtotal double")
    orders = spark.createDataFrame([(1,), (1,), (2,)], "order_id long")
    dim = spark.createDataFrame([(7,), (7,)], "product_id long")
    found = analytics.order_total_gap(lines, orders, dim).collect()
    assert {tuple(r) for r in found} == {(2, 7.5, 5.0, 2.5), (3, 1.0, 0.0, 1.0)}


def test_duplicate_report_names_raw_tables(spark):
    rows = spark.createDataFrame([(1, None, 3, "A"), (1, None, 3, "B")], t.ORDERS.ddl)
    found = analytics.duplicate_keys({"orders": rows}, [t.ORDERS]).collect()
    assert [tuple(r) for r in found] == [("shop_orders", 1, 2, 2)]


def test_month_over_month_needs_the_month_just_before(spark):
    units = spark.createDataFrame([("202312", "A", 5), ("202401", "A", 7), ("202403", "A", 9), ("202401", None, 1)],
                                  "PERIOD string, CATEGORY_NAME string, Q_ITEM long")
    found = {(r.PERIOD, r.CATEGORY_NAME): r.prev_q_item for r in analytics.category_month_over_month(units).collect()}
    assert found == {("202312", "A"): None, ("202401", "A"): 5, ("202403", "A"): None, ("202401", None): None}


def test_named_tables_leave_session_views_alone(spark):
    spark.range(3).createOrReplaceTempView("orders")
    orders = spark.createDataFrame([(1, None, 3, "A")], t.ORDERS.ddl)
    assert steps.sql_over_views(spark, {"orders": orders}, "SELECT count(*) FROM {orders}").first()[0] == 1
    assert spark.table("orders").count() == 3


def test_orders_of_a_customer_are_grouped_once(spark):
    """Orders are distinct before they are counted, so nothing groups them a second time."""
    orders, items = (spark.createDataFrame([], spec.ddl) for spec in (t.ORDERS, t.ORDER_ITEMS))
    summary = analytics.customer_order_summary(orders, items)
    assert "distinct" not in summary._jdf.queryExecution().analyzed().toString()


def test_departments_count_an_order_once_a_month_without_a_table_of_orders(spark):
    # Order 1 has two lines of one department, whose id stands for two names, and one of another.
    sales = spark.createDataFrame(
        [(1, date(2024, 1, 5), 7, 2, 1.5), (1, date(2024, 1, 5), 7, 1, 2.0), (1, date(2024, 1, 5), 8, 1, 4.0),
         (2, date(2024, 1, 9), 7, 1, 8.0), (2, date(2024, 2, 9), 7, 1, 16.0), (3, date(2024, 2, 9), 9, 1, 32.0)],
        "order_id long, order_date date, category_department_id int, order_item_quantity int, order_item_subtotal double")
    departments = spark.createDataFrame([(7, "Shoes"), (7, "Boots"), (8, "Boots")], "department_id int, department_name string")
    found = analytics.department_monthly_revenue(sales, departments)
    assert {tuple(r) for r in found.collect()} == {
        ("202401", "Shoes", 11.5, 4, 2), ("202401", "Boots", 15.5, 5, 2), ("202402", "Shoes", 16.0, 1, 1),
        ("202402", "Boots", 16.0, 1, 1)}
    grouped = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "HashAggregate(" in line]
    assert grouped and not any("order_id" in line.split("functions=")[0] for line in grouped)
