"""The further analyses stated as plain SQL over the raw tables (see report_sql)."""

from __future__ import annotations

from .report_sql import SALES_CTE, _with, money_sum_sql, upper_sql

_money_exact = "CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"


def _exact(x: str) -> str:
    return f"sum(CASE WHEN isfinite({x}) THEN {_money_exact.format(x=x)} END)"


SALES_WITH_EXTRAS = """,
sales AS (
  SELECT li.order_item_id, o.order_id, o.order_date, o.order_status, o.order_customer_id,
         p.product_id, c.category_id, c.category_name, c.category_department_id,
         li.order_item_quantity, li.order_item_subtotal
  FROM clean_order_items li
  JOIN clean_orders o ON o.order_id = li.order_item_order_id
  JOIN clean_products p ON p.product_id = li.order_item_product_id
  JOIN clean_categories c ON c.category_id = p.product_category_id)"""

SALES = SALES_CTE.format(categories="clean_categories")

DEDUPE_ORDER_ITEMS_SQL = _with() + "SELECT DISTINCT * FROM clean_order_items"

DEPARTMENT_MONTHLY_REVENUE_SQL = _with(SALES_WITH_EXTRAS) + f"""
SELECT strftime(s.order_date, '%Y%m') AS "PERIOD", d.department_name,
       {money_sum_sql('s.order_item_subtotal')} AS revenue,
       CAST(sum(s.order_item_quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders
FROM sales s JOIN clean_departments d ON d.department_id = s.category_department_id
GROUP BY 1, 2"""

CATEGORY_QUARTER_REVENUE_SHARE_SQL = _with(SALES) + f""",
g AS (
  SELECT CAST(year(order_date) AS INTEGER) AS "YEAR", CAST(quarter(order_date) AS INTEGER) AS "TRIMESTER",
         {upper_sql('category_name')} AS "CATEGORY_NAME", {_exact('order_item_subtotal')} AS exact
  FROM sales WHERE isfinite(order_item_subtotal) GROUP BY 1, 2, 3)
SELECT "YEAR", "TRIMESTER", "CATEGORY_NAME", CAST(round(exact, 2) AS DOUBLE) AS revenue,
       CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY "YEAR", "TRIMESTER") AS DOUBLE) AS share
FROM g"""

_CUSTOMER_SUMMARY = """,
per_order AS (
  SELECT order_item_order_id AS oid, count(*) AS lines, sum(order_item_quantity) AS units,
         {exact} AS exact, bool_or(isnan(order_item_subtotal)) AS has_nan,
         bool_or(order_item_subtotal = CAST('inf' AS DOUBLE)) AS has_inf
  FROM clean_order_items {where} GROUP BY 1),
pairs AS (
  SELECT order_customer_id AS customer_id, order_id, min(order_date) AS first_order,
         max(order_date) AS last_order
  FROM clean_orders GROUP BY 1, 2),
summary AS (
  SELECT p.customer_id, count(DISTINCT p.order_id) AS orders,
         CAST(coalesce(sum(po.lines), 0) AS BIGINT) AS lines,
         CAST(coalesce(sum(po.units), 0) AS BIGINT) AS units,
         sum(po.exact) AS exact, bool_or(po.has_nan) AS has_nan, bool_or(po.has_inf) AS has_inf,
         min(p.first_order) AS first_order, max(p.last_order) AS last_order
  FROM pairs p LEFT JOIN per_order po ON po.oid = p.order_id GROUP BY 1)"""

CUSTOMER_ORDER_SUMMARY_SQL = _with(_CUSTOMER_SUMMARY.format(
    exact=_exact("order_item_subtotal"), where="")) + """
SELECT customer_id, CAST(orders AS BIGINT) AS orders, lines, units,
       CASE WHEN has_nan THEN CAST('NaN' AS DOUBLE) WHEN has_inf THEN CAST('inf' AS DOUBLE)
            ELSE coalesce(CAST(round(exact, 2) AS DOUBLE), 0.0) END AS revenue,
       first_order, last_order
FROM summary"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _with(_CUSTOMER_SUMMARY.format(
    exact=_exact("order_item_subtotal"), where="WHERE isfinite(order_item_subtotal)")) + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(exact, 0) DESC, customer_id) AS INTEGER) AS rank,
       customer_id, CAST(orders AS BIGINT) AS orders,
       coalesce(CAST(round(exact, 2) AS DOUBLE), 0.0) AS revenue
FROM summary ORDER BY coalesce(exact, 0) DESC, customer_id LIMIT 100"""

STATE_YEARLY_REVENUE_SQL = _with(SALES_WITH_EXTRAS) + f"""
SELECT c.customer_state, CAST(year(s.order_date) AS INTEGER) AS "YEAR",
       {money_sum_sql('s.order_item_subtotal')} AS revenue,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders
FROM sales s JOIN clean_customer c ON c.customer_id = s.order_customer_id
GROUP BY 1, 2"""

ORDER_STATUS_MONTHLY_SQL = _with() + """
SELECT strftime(order_date, '%Y%m') AS "PERIOD", order_status, CAST(count(*) AS BIGINT) AS orders
FROM clean_orders GROUP BY 1, 2"""

MONTHLY_CANCELLATION_RATE_SQL = _with() + """
SELECT strftime(order_date, '%Y%m') AS "PERIOD", CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE order_status = 'CANCELED') AS BIGINT) AS canceled,
       count(*) FILTER (WHERE order_status = 'CANCELED') / count(*) AS rate
FROM (SELECT DISTINCT * FROM clean_orders) GROUP BY 1"""

PRODUCT_SALES_SUMMARY_SQL = _with() + f"""
SELECT order_item_product_id AS product_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(order_item_quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT order_item_order_id) AS BIGINT) AS orders,
       {money_sum_sql('order_item_subtotal')} AS revenue
FROM clean_order_items GROUP BY 1"""

TOP_PRODUCTS_PER_CATEGORY_SQL = _with(SALES) + f""",
g AS (
  SELECT {upper_sql('category_name')} AS "CATEGORY_NAME", product_id,
         {_exact('order_item_subtotal')} AS exact
  FROM sales WHERE isfinite(order_item_subtotal) GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY "CATEGORY_NAME" ORDER BY exact DESC, product_id) AS rk
  FROM g)
SELECT "CATEGORY_NAME", CAST(rk AS INTEGER) AS rank, product_id,
       CAST(round(exact, 2) AS DOUBLE) AS revenue
FROM r WHERE rk <= 5"""

SUBTOTAL_MISMATCH_LINES_SQL = _with() + """
SELECT order_item_id, order_item_order_id, order_item_quantity, order_item_product_price,
       order_item_subtotal, order_item_quantity * order_item_product_price AS expected,
       order_item_subtotal - order_item_quantity * order_item_product_price AS difference
FROM clean_order_items
WHERE isfinite(order_item_subtotal) AND isfinite(order_item_product_price)
  AND abs(order_item_subtotal - order_item_quantity * order_item_product_price) > 0.005"""

ORPHAN_ORDER_ITEMS_SQL = _with() + """
SELECT order_item_id, order_item_order_id, order_item_product_id,
       order_item_order_id NOT IN (SELECT order_id FROM clean_orders) AS missing_order,
       order_item_product_id NOT IN (SELECT product_id FROM clean_products) AS missing_product
FROM clean_order_items
WHERE order_item_order_id NOT IN (SELECT order_id FROM clean_orders)
   OR order_item_product_id NOT IN (SELECT product_id FROM clean_products)"""

ORDERS_WITHOUT_LINES_SQL = _with() + """
SELECT DISTINCT * FROM clean_orders
WHERE order_id NOT IN (SELECT order_item_order_id FROM clean_order_items)"""


def _dup(table: str, name: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name, {key} AS key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT r) AS BIGINT) AS versions
FROM (SELECT {key}, {table} AS r FROM {table} WHERE {key} IS NOT NULL)
GROUP BY {key} HAVING count(*) >= 2"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join([
    _dup("categories", "categories", "category_id"),
    _dup("customers", "customers", "customer_id"),
    _dup("departments", "departments", "department_id"),
    _dup("order_items", "order_items", "order_item_id"),
    _dup("shop_orders", "shop_orders", "order_id"),
    _dup("products", "products", "product_id"),
])

_ORDER_SALES = f""",
order_sales AS (
  SELECT order_date, order_id, {money_sum_sql('order_item_subtotal')} AS "SUBTOTAL"
  FROM sales GROUP BY 1, 2)"""

DAILY_REVENUE_TRAILING_30D_SQL = _with(SALES, _ORDER_SALES) + """,
d AS (
  SELECT order_date,
         sum(CAST(CAST(CAST("SUBTOTAL" AS VARCHAR) AS DECIMAL(20,2)) * 100 AS BIGINT)) AS c
  FROM order_sales WHERE isfinite("SUBTOTAL") GROUP BY 1)
SELECT order_date, CAST(c AS DOUBLE) / 100 AS revenue,
       CAST(sum(c) OVER (ORDER BY order_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
            AS DOUBLE) / 100 AS trailing_30d
FROM d"""

_MONTHLY_UNITS = f""",
mu AS (
  SELECT strftime(order_date, '%Y%m') AS "PERIOD", {upper_sql('category_name')} AS "CATEGORY_NAME",
         CAST(sum(order_item_quantity) AS BIGINT) AS "Q_ITEM",
         year(order_date) * 12 + month(order_date) - 1 AS m
  FROM sales GROUP BY 1, 2, 4)"""

CATEGORY_MONTH_OVER_MONTH_SQL = _with(SALES, _MONTHLY_UNITS) + """
SELECT a."PERIOD", a."CATEGORY_NAME", a."Q_ITEM", b."Q_ITEM" AS prev_q_item,
       a."Q_ITEM" - b."Q_ITEM" AS change
FROM mu a LEFT JOIN mu b
  ON a."CATEGORY_NAME" IS NOT DISTINCT FROM b."CATEGORY_NAME" AND b.m = a.m - 1"""

BASKET_SIZE_HISTOGRAM_SQL = _with() + """
SELECT lines, CAST(count(*) AS BIGINT) AS orders FROM (
  SELECT order_item_order_id, CAST(count(*) AS BIGINT) AS lines FROM clean_order_items GROUP BY 1)
GROUP BY 1"""

CUSTOMER_COHORT_RETENTION_SQL = _with() + """,
m AS (SELECT DISTINCT order_customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi
      FROM clean_orders),
f AS (SELECT order_customer_id, min(mi) AS ci FROM m GROUP BY 1)
SELECT lpad(CAST(f.ci // 12 AS VARCHAR), 4, '0') || lpad(CAST(f.ci % 12 + 1 AS VARCHAR), 2, '0') AS cohort,
       CAST(m.mi - f.ci AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS customers
FROM m JOIN f USING (order_customer_id) GROUP BY 1, 2"""

NAMESAKE_CUSTOMERS_SQL = _with() + """
SELECT concat_ws(' ', customer_fname, customer_lname) AS "FULL_NAME",
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM clean_customer GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2"""

SILVER_REJECT_COUNTS_SQL = """
SELECT 'categories' AS table_name, 'category_id' AS column_name, 'not null' AS rule,
       CAST(count(*) FILTER (WHERE category_id IS NULL) AS BIGINT) AS failed FROM categories
UNION ALL SELECT 'categories', 'category_department_id', 'not null',
       count(*) FILTER (WHERE category_department_id IS NULL) FROM categories
UNION ALL SELECT 'categories', 'category_name', 'not null',
       count(*) FILTER (WHERE category_name IS NULL) FROM categories
UNION ALL SELECT 'customer', 'customer_id', 'not null', count(*) FILTER (WHERE customer_id IS NULL) FROM customers
UNION ALL SELECT 'customer', 'customer_fname', 'not null',
       count(*) FILTER (WHERE customer_fname IS NULL) FROM customers
UNION ALL SELECT 'customer', 'custome_email', 'not null',
       count(*) FILTER (WHERE custome_email IS NULL) FROM customers
UNION ALL SELECT 'customer', 'customer_password', 'not null',
       count(*) FILTER (WHERE customer_password IS NULL) FROM customers
UNION ALL SELECT 'departments', 'department_id', 'not null',
       count(*) FILTER (WHERE department_id IS NULL) FROM departments
UNION ALL SELECT 'departments', 'department_name', 'not null',
       count(*) FILTER (WHERE department_name IS NULL) FROM departments
UNION ALL SELECT 'order_items', 'order_item_id', 'not null',
       count(*) FILTER (WHERE order_item_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_order_id', 'not null',
       count(*) FILTER (WHERE order_item_order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_product_id', 'not null',
       count(*) FILTER (WHERE order_item_product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_quantity', 'positive',
       count(*) FILTER (WHERE NOT coalesce(order_item_quantity > 0, false)) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_subtotal', 'positive',
       count(*) FILTER (WHERE NOT coalesce(order_item_subtotal > 0, false)) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_product_price', 'positive',
       count(*) FILTER (WHERE NOT coalesce(order_item_product_price > 0, false)) FROM order_items
UNION ALL SELECT 'orders', 'order_id', 'not null', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'order_date', 'not null', count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
UNION ALL SELECT 'orders', 'order_customer_id', 'not null',
       count(*) FILTER (WHERE order_customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'products', 'product_id', 'not null', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL SELECT 'products', 'product_category_id', 'not null',
       count(*) FILTER (WHERE product_category_id IS NULL) FROM products
UNION ALL SELECT 'products', 'product_name', 'not null',
       count(*) FILTER (WHERE product_name IS NULL) FROM products
UNION ALL SELECT 'products', 'product_price', 'positive',
       count(*) FILTER (WHERE NOT coalesce(product_price > 0, false)) FROM products"""

SILVER_QUARANTINE_SQL = """
SELECT *, list_sort(list_filter([
    CASE WHEN order_item_id IS NULL THEN 'item_id_null' END,
    CASE WHEN order_item_order_id IS NULL THEN 'order_id_null' END,
    CASE WHEN order_item_product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN NOT coalesce(order_item_quantity > 0, false) THEN 'quantity_not_positive' END,
    CASE WHEN NOT coalesce(order_item_subtotal > 0, false) THEN 'subtotal_not_positive' END,
    CASE WHEN NOT coalesce(order_item_product_price > 0, false) THEN 'price_not_positive' END],
    lambda x: x IS NOT NULL)) AS failed_rules
FROM order_items
WHERE order_item_id IS NULL OR order_item_order_id IS NULL OR order_item_product_id IS NULL
   OR NOT coalesce(order_item_quantity > 0, false) OR NOT coalesce(order_item_subtotal > 0, false)
   OR NOT coalesce(order_item_product_price > 0, false)"""

# Query name -> SQL, for the test suite.
ANALYTICS_SQL = {
    "dedupe_order_items": DEDUPE_ORDER_ITEMS_SQL,
    "department_monthly_revenue": DEPARTMENT_MONTHLY_REVENUE_SQL,
    "category_quarter_revenue_share": CATEGORY_QUARTER_REVENUE_SHARE_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "state_yearly_revenue": STATE_YEARLY_REVENUE_SQL,
    "order_status_monthly": ORDER_STATUS_MONTHLY_SQL,
    "monthly_cancellation_rate": MONTHLY_CANCELLATION_RATE_SQL,
    "product_sales_summary": PRODUCT_SALES_SUMMARY_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "subtotal_mismatch_lines": SUBTOTAL_MISMATCH_LINES_SQL,
    "orphan_order_items": ORPHAN_ORDER_ITEMS_SQL,
    "orders_without_lines": ORDERS_WITHOUT_LINES_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "daily_revenue_trailing_30d": DAILY_REVENUE_TRAILING_30D_SQL,
    "category_month_over_month": CATEGORY_MONTH_OVER_MONTH_SQL,
    "basket_size_histogram": BASKET_SIZE_HISTOGRAM_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "namesake_customers": NAMESAKE_CUSTOMERS_SQL,
    "silver_reject_counts": SILVER_REJECT_COUNTS_SQL,
    "silver_quarantine": SILVER_QUARANTINE_SQL,
}

ORDER_TOTAL_GAP_SQL = _with() + f""",
l AS (SELECT li.*, order_item_order_id IN (SELECT order_id FROM clean_orders)
             AND order_item_product_id IN (
               SELECT product_id FROM clean_products p
               JOIN clean_categories c ON c.category_id = p.product_category_id) AS reached
      FROM clean_order_items li),
g AS (SELECT order_item_order_id AS order_id, {money_sum_sql('order_item_subtotal')} AS line_total,
             {_exact('CASE WHEN NOT reached THEN order_item_subtotal END')} AS lost FROM l GROUP BY 1),
j AS (SELECT order_item_order_id AS order_id, {money_sum_sql('order_item_subtotal')} AS joined_total
      FROM l WHERE reached GROUP BY 1)
SELECT g.order_id, g.line_total, coalesce(j.joined_total, 0.0) AS joined_total,
       CAST(round(lost, 2) AS DOUBLE) AS gap
FROM g LEFT JOIN j ON j.order_id = g.order_id WHERE round(lost, 2) <> 0"""

ANALYTICS_SQL["order_total_gap"] = ORDER_TOTAL_GAP_SQL

PRODUCT_ABC_CLASSES_SQL = _with() + f""",
g AS (SELECT order_item_product_id AS product_id, {_exact('order_item_subtotal')} AS exact
      FROM clean_order_items WHERE isfinite(order_item_subtotal) GROUP BY 1),
r AS (SELECT *, sum(exact) OVER (ORDER BY exact DESC, product_id ROWS UNBOUNDED PRECEDING) AS upto,
             sum(exact) OVER () AS everything FROM g)
SELECT product_id, CAST(round(exact, 2) AS DOUBLE) AS revenue,
       CAST(upto AS DOUBLE) / CAST(everything AS DOUBLE) AS cumulative_share,
       CASE WHEN (upto - exact) / everything < 0.80 THEN 'A'
            WHEN (upto - exact) / everything < 0.95 THEN 'B' ELSE 'C' END AS class
FROM r"""

ANALYTICS_SQL["product_abc_classes"] = PRODUCT_ABC_CLASSES_SQL
