"""The relational steps of ``steps`` stated as plain SQL over the raw tables (see report_sql)."""

from __future__ import annotations

from .report_sql import (QUARTERLY_CATEGORY_REVENUE_SQL, _with,
                         mean_cents_sql, money_sum_sql, upper_sql)

PROJECT_COLUMNS_SQL = _with() + """
SELECT order_id, order_customer_id, strftime(order_date, '%Y%m') AS "PERIOD" FROM clean_orders"""

RENAME_COLUMNS_SQL = _with() + f"""
SELECT order_item_order_id AS "ORDER_ID", {money_sum_sql('order_item_subtotal')} AS "TOTAL"
FROM clean_order_items GROUP BY 1"""

QUALIFIED_COLUMNS_SQL = _with() + """
SELECT O.order_id AS "ORDER_ID", C.customer_fname AS "FIRST_NAME", O.order_status AS "STATUS"
FROM clean_orders O JOIN clean_customer C ON O.order_customer_id = C.customer_id"""

FILTER_NOT_NULL_SQL = _with() + """
SELECT * FROM clean_customer WHERE customer_lname IS NOT NULL AND customer_zipcode IS NOT NULL"""

FILTER_GREATER_THAN_SQL = _with() + "SELECT * FROM clean_order_items WHERE order_item_subtotal > 100.0"

FILTER_EQUALS_SQL = _with() + "SELECT * FROM clean_orders WHERE order_status = 'CANCELED'"

FILTER_CONJUNCTION_SQL = _with() + """
SELECT * FROM clean_order_items
WHERE order_item_quantity > 1 AND order_item_product_price > 50 AND order_item_subtotal > 100"""

JOIN_ORDERS_CUSTOMER_SQL = _with() + """
SELECT o.order_id, o.order_date, c.customer_id,
       concat_ws(' ', c.customer_fname, c.customer_lname) AS "FULL_NAME"
FROM clean_orders o JOIN clean_customer c ON o.order_customer_id = c.customer_id"""

JOIN_TOTALS_ORDERS_SQL = _with() + f""",
t AS (SELECT order_item_order_id AS oid, {money_sum_sql('order_item_subtotal')} AS total
      FROM clean_order_items GROUP BY 1)
SELECT t.oid AS "ORDER_ID", t.total AS "TOTAL", o.order_date, o.order_status
FROM t JOIN clean_orders o ON o.order_id = t.oid"""

GROUP_COUNT_SQL = _with() + """
SELECT order_customer_id, CAST(count(*) AS BIGINT) AS count FROM clean_orders GROUP BY 1"""

GROUP_SUM_INT_SQL = _with() + """
SELECT order_item_product_id, CAST(sum(order_item_quantity) AS BIGINT) AS units
FROM clean_order_items GROUP BY 1"""

GROUP_SUM_DOUBLE_SQL = _with() + f"""
SELECT order_item_product_id, {money_sum_sql('order_item_subtotal')} AS revenue
FROM clean_order_items GROUP BY 1"""

GROUP_BY_EXPRESSION_SQL = _with() + """
SELECT CAST(year(order_date) AS INTEGER) AS "YEAR", CAST(quarter(order_date) AS INTEGER) AS "QUARTER",
       order_status, CAST(count(*) AS BIGINT) AS orders
FROM clean_orders GROUP BY 1, 2, 3"""

GROUP_AVG_OF_SUMS_SQL = _with() + f""",
t AS (SELECT order_item_order_id AS oid, {money_sum_sql('order_item_subtotal')} AS total
      FROM clean_order_items GROUP BY 1),
j AS (SELECT t.total, o.order_status FROM t
      JOIN (SELECT DISTINCT order_id, order_status FROM clean_orders) o ON o.order_id = t.oid)
SELECT order_status, {mean_cents_sql('total')} AS avg_total FROM j GROUP BY 1"""

SORT_DESC_SQL = GROUP_SUM_INT_SQL + " ORDER BY units DESC"

SORT_ASC_SQL = _with() + """
SELECT strftime(order_date, '%Y%m') AS "PERIOD", CAST(count(*) AS BIGINT) AS orders
FROM clean_orders GROUP BY 1 ORDER BY 1"""

SORT_MULTI_KEY_SQL = _with() + """
SELECT strftime(order_date, '%Y') AS "YEAR", strftime(order_date, '%m') AS "MONTH", order_status,
       CAST(count(*) AS BIGINT) AS orders
FROM clean_orders GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

FN_CONCAT_WS_SQL = _with() + """
SELECT customer_id, concat_ws(' ', customer_fname, customer_lname) AS "FULL_NAME" FROM clean_customer"""

FN_UPPER_SQL = _with() + f"""
SELECT category_id, {upper_sql('category_name')} AS "CATEGORY_NAME" FROM clean_categories"""

FN_DATE_FORMAT_SQL = _with() + """
SELECT order_id, strftime(order_date, '%Y%m') AS "PERIOD", strftime(order_date, '%Y') AS "YEAR",
       strftime(order_date, '%m') AS "MONTH", strftime(order_date, '%d') AS "DAY"
FROM clean_orders"""

FN_YEAR_SQL = _with() + 'SELECT order_id, CAST(year(order_date) AS INTEGER) AS "YEAR" FROM clean_orders'

FN_QUARTER_SQL = _with() + """
SELECT order_id, CAST(quarter(order_date) AS INTEGER) AS "QUARTER" FROM clean_orders"""

FN_ROUND_SQL = _with() + """
SELECT order_item_id, order_item_subtotal,
       CASE WHEN isfinite(order_item_subtotal)
            THEN CAST(round(CAST(CAST(order_item_subtotal AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)
            ELSE order_item_subtotal END AS rounded
FROM clean_order_items"""

TABLE_SCAN_SQL = _with() + "SELECT * FROM clean_orders"

TABLE_OVERWRITE_SQL = _with() + "SELECT * FROM clean_products WHERE product_price > 100"

TABLE_OVERWRITE_SCHEMA_SQL = QUARTERLY_CATEGORY_REVENUE_SQL

PUBLISH_TABLE_SQL = _with() + "SELECT * FROM clean_categories"

SQL_OVER_VIEWS_SQL = _with() + """
SELECT o.order_status, count(*) AS orders, count(DISTINCT o.order_customer_id) AS customers,
       min(o.order_date) AS first_date, max(o.order_date) AS last_date
FROM clean_orders o
WHERE EXISTS (SELECT 1 FROM clean_customer c
              WHERE c.customer_id = o.order_customer_id AND c.customer_state = 'CA')
GROUP BY o.order_status"""

# Query name -> SQL, for the test suite.
STEPS_SQL = {
    "project_columns": PROJECT_COLUMNS_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "qualified_columns": QUALIFIED_COLUMNS_SQL,
    "filter_not_null": FILTER_NOT_NULL_SQL,
    "filter_greater_than": FILTER_GREATER_THAN_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "filter_conjunction": FILTER_CONJUNCTION_SQL,
    "join_orders_customer": JOIN_ORDERS_CUSTOMER_SQL,
    "join_totals_orders": JOIN_TOTALS_ORDERS_SQL,
    "group_count": GROUP_COUNT_SQL,
    "group_sum_int": GROUP_SUM_INT_SQL,
    "group_sum_double": GROUP_SUM_DOUBLE_SQL,
    "group_by_expression": GROUP_BY_EXPRESSION_SQL,
    "group_avg_of_sums": GROUP_AVG_OF_SUMS_SQL,
    "sort_desc": SORT_DESC_SQL,
    "sort_asc": SORT_ASC_SQL,
    "sort_multi_key": SORT_MULTI_KEY_SQL,
    "fn_concat_ws": FN_CONCAT_WS_SQL,
    "fn_upper": FN_UPPER_SQL,
    "fn_date_format": FN_DATE_FORMAT_SQL,
    "fn_year": FN_YEAR_SQL,
    "fn_quarter": FN_QUARTER_SQL,
    "fn_round": FN_ROUND_SQL,
    "table_scan": TABLE_SCAN_SQL,
    "table_overwrite": TABLE_OVERWRITE_SQL,
    "table_overwrite_schema": TABLE_OVERWRITE_SCHEMA_SQL,
    "publish_table": PUBLISH_TABLE_SQL,
    "sql_over_views": SQL_OVER_VIEWS_SQL,
}
