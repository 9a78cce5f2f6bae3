"""The reports stated as plain SQL over the raw tables.

Each constant is one self-contained query that a second engine (DuckDB,
say) can run over views named after the raw tables: departments,
categories, products, customers, shop_orders, order_items. The test suite
checks the Spark plans against them. The SQL spells out the same rules
as the library: silver filters, exact decimal money sums from each
double's shortest text form, half-away-from-zero rounding, and NaN or
infinity deciding a sum they occur in.
"""

from __future__ import annotations

# Silver tables as common table expressions.
CLEAN_CTES = """
clean_categories AS (
  SELECT * FROM categories
  WHERE category_id IS NOT NULL AND category_department_id IS NOT NULL
    AND category_name IS NOT NULL),
clean_customer AS (
  SELECT * FROM customers
  WHERE customer_id IS NOT NULL AND customer_fname IS NOT NULL
    AND custome_email IS NOT NULL AND customer_password IS NOT NULL),
clean_departments AS (
  SELECT * FROM departments
  WHERE department_id IS NOT NULL AND department_name IS NOT NULL),
clean_order_items AS (
  SELECT * FROM order_items
  WHERE order_item_id IS NOT NULL AND order_item_order_id IS NOT NULL
    AND order_item_product_id IS NOT NULL AND order_item_quantity > 0
    AND order_item_subtotal > 0 AND order_item_product_price > 0),
clean_orders AS (
  SELECT * FROM shop_orders
  WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL),
clean_products AS (
  SELECT * FROM products
  WHERE product_id IS NOT NULL AND product_category_id IS NOT NULL
    AND product_name IS NOT NULL AND product_price > 0)"""

SALES_CTE = """,
sales AS (
  SELECT li.order_item_id, o.order_id, o.order_date, o.order_status, p.product_id,
         c.category_id, c.category_name, li.order_item_quantity, li.order_item_subtotal
  FROM clean_order_items li
  JOIN clean_orders o ON o.order_id = li.order_item_order_id
  JOIN clean_products p ON p.product_id = li.order_item_product_id
  JOIN {categories} c ON c.category_id = p.product_category_id)"""


def money_sum_sql(x: str) -> str:
    """Exact sum of a double column rounded to cents, NaN and infinity first."""
    return (f"CASE WHEN bool_or(isnan({x})) THEN CAST('NaN' AS DOUBLE) "
            f"WHEN bool_or({x} = CAST('inf' AS DOUBLE)) THEN CAST('inf' AS DOUBLE) "
            f"ELSE CAST(round(sum(CASE WHEN isfinite({x}) THEN "
            f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) END), 2) AS DOUBLE) END")


def money_sum_unrounded_sql(x: str) -> str:
    return (f"CASE WHEN bool_or(isnan({x})) THEN CAST('NaN' AS DOUBLE) "
            f"WHEN bool_or({x} = CAST('inf' AS DOUBLE)) THEN CAST('inf' AS DOUBLE) "
            f"ELSE CAST(sum(CASE WHEN isfinite({x}) THEN "
            f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) END) AS DOUBLE) END")


def mean_cents_sql(x: str) -> str:
    """Exact mean of cent amounts rounded half away from zero, in integers."""
    c = f"CAST(CAST(CAST({x} AS VARCHAR) AS DECIMAL(20,2)) * 100 AS BIGINT)"
    c = f"CASE WHEN isfinite({x}) THEN {c} END"
    return (f"CASE WHEN bool_or(isnan({x})) THEN CAST('NaN' AS DOUBLE) "
            f"WHEN bool_or({x} = CAST('inf' AS DOUBLE)) THEN CAST('inf' AS DOUBLE) "
            f"ELSE CAST(sign(sum({c})) * ((2 * abs(sum({c})) + count({c})) // (2 * count({c}))) "
            f"AS DOUBLE) / 100 END")


def upper_sql(x: str) -> str:
    """Full Unicode upper case: sharp s becomes SS, as Spark's upper does."""
    return f"upper(replace({x}, 'ß', 'ss'))"


def _with(*ctes: str) -> str:
    return "WITH" + CLEAN_CTES + "".join(ctes) + "\n"


SALES = SALES_CTE.format(categories="clean_categories")
SALES_RAW_CATEGORIES = SALES_CTE.format(categories="categories")

ORDER_SALES_CTE = f""",
order_sales AS (
  SELECT order_date, strftime(order_date, '%Y') AS "YEAR", strftime(order_date, '%m') AS "MONTH",
         strftime(order_date, '%d') AS "DAY", order_id AS "ORDER_ID",
         {money_sum_sql('order_item_subtotal')} AS "SUBTOTAL"
  FROM sales GROUP BY order_date, order_id)"""

CLEAN_CATEGORIES_SQL = _with() + "SELECT * FROM clean_categories"
CLEAN_CUSTOMER_SQL = _with() + "SELECT * FROM clean_customer"
CLEAN_DEPARTMENTS_SQL = _with() + "SELECT * FROM clean_departments"
CLEAN_ORDER_ITEMS_SQL = _with() + "SELECT * FROM clean_order_items"
CLEAN_ORDERS_SQL = _with() + "SELECT * FROM clean_orders"
CLEAN_PRODUCTS_SQL = _with() + "SELECT * FROM clean_products"

SALES_LINES_SQL = _with(SALES) + "SELECT * FROM sales"

ORDERS_PER_CUSTOMER_SQL = _with() + """
SELECT concat_ws(' ', c.customer_fname, c.customer_lname) AS "FULL_NAME",
       CAST(count(*) AS BIGINT) AS "Q_ORDER"
FROM clean_orders o JOIN clean_customer c ON c.customer_id = o.order_customer_id
GROUP BY 1 ORDER BY 2 DESC"""

MONTHLY_CATEGORY_UNITS_SQL = _with(SALES) + f"""
SELECT strftime(order_date, '%Y%m') AS "PERIOD", {upper_sql('category_name')} AS "CATEGORY_NAME",
       CAST(sum(order_item_quantity) AS BIGINT) AS "Q_ITEM"
FROM sales GROUP BY 1, 2 ORDER BY 1"""

ORDER_SALES_SQL = _with(SALES, ORDER_SALES_CTE) + """
SELECT * FROM order_sales ORDER BY order_date DESC"""

AVG_ORDER_VALUE_DAILY_SQL = _with(SALES, ORDER_SALES_CTE) + f"""
SELECT "YEAR" AS year, "MONTH" AS month, "DAY" AS day, {mean_cents_sql('"SUBTOTAL"')} AS subtotal_avg
FROM order_sales GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

AVG_ORDER_VALUE_MONTHLY_SQL = _with(SALES, ORDER_SALES_CTE) + f"""
SELECT "YEAR", "MONTH", {mean_cents_sql('"SUBTOTAL"')} AS "TOTAL_AVG"
FROM order_sales GROUP BY 1, 2 ORDER BY 1, 2"""

AVG_ORDER_VALUE_YEARLY_SQL = _with(SALES, ORDER_SALES_CTE) + f"""
SELECT "YEAR", {mean_cents_sql('"SUBTOTAL"')} AS "TOTAL_AVG"
FROM order_sales GROUP BY 1 ORDER BY 1"""

AVG_ORDER_VALUE_ROLLUP_SQL = _with(SALES, ORDER_SALES_CTE) + f"""
SELECT 'day' AS grain, "YEAR", "MONTH", "DAY", CAST(count(*) AS BIGINT) AS orders,
       {mean_cents_sql('"SUBTOTAL"')} AS avg_value FROM order_sales GROUP BY 2, 3, 4
UNION ALL
SELECT 'month', "YEAR", "MONTH", NULL, CAST(count(*) AS BIGINT),
       {mean_cents_sql('"SUBTOTAL"')} FROM order_sales GROUP BY 2, 3
UNION ALL
SELECT 'year', "YEAR", NULL, NULL, CAST(count(*) AS BIGINT),
       {mean_cents_sql('"SUBTOTAL"')} FROM order_sales GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, NULL, CAST(count(*) AS BIGINT),
       {mean_cents_sql('"SUBTOTAL"')} FROM order_sales"""

ORDER_TOTALS_SQL = _with() + f"""
SELECT order_item_order_id AS "ORDER_ID", {money_sum_unrounded_sql('order_item_subtotal')} AS "TOTAL"
FROM clean_order_items GROUP BY 1"""

LARGE_CANCELED_ORDERS_SQL = _with() + f""",
totals AS (
  SELECT order_item_order_id AS order_id, {money_sum_sql('order_item_subtotal')} AS total
  FROM clean_order_items GROUP BY 1)
SELECT t.order_id AS "ORDER_ID", t.total AS "TOTAL", o.order_date AS "ORDER_DATE",
       o.order_customer_id AS "CUSTOMER_ID", o.order_status AS "ORDER_STATUS"
FROM totals t JOIN clean_orders o ON o.order_id = t.order_id
WHERE o.order_status = 'CANCELED' AND t.total > 1000"""

_QUARTERLY = f"""
SELECT CAST(year(order_date) AS INTEGER) AS "YEAR", CAST(quarter(order_date) AS INTEGER) AS "TRIMESTER",
       {upper_sql('category_name')} AS "CATEGORY_NAME",
       {money_sum_sql('order_item_subtotal')} AS "TOTAL"
FROM sales GROUP BY 1, 2, 3"""

QUARTERLY_CATEGORY_REVENUE_SQL = _with(SALES) + _QUARTERLY
QUARTERLY_CATEGORY_REVENUE_RAW_CATEGORIES_SQL = _with(SALES_RAW_CATEGORIES) + _QUARTERLY

# Rows each bronze table holds after a full load: the non-blank lines of its entity.
BRONZE_FULL_LOAD_SQL = """
SELECT entity AS table_name, CAST(count(*) AS BIGINT) AS row_count
FROM landing_lines WHERE NOT regexp_matches(line, '^\\s*$')
GROUP BY entity"""

SILVER_FULL_REFRESH_SQL = _with() + """
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS rows_in,
       (SELECT count(*) FROM clean_categories) AS rows_out
UNION ALL SELECT 'customer', (SELECT count(*) FROM customers), (SELECT count(*) FROM clean_customer)
UNION ALL SELECT 'departments', (SELECT count(*) FROM departments),
                 (SELECT count(*) FROM clean_departments)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
                 (SELECT count(*) FROM clean_order_items)
UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM clean_products)"""


GOLD_FULL_REFRESH_SQL = (
    "SELECT 'pregunta_1' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ("
    + ORDERS_PER_CUSTOMER_SQL + ")"
    + " UNION ALL SELECT 'pregunta_2', count(*) FROM (" + MONTHLY_CATEGORY_UNITS_SQL + ")"
    + " UNION ALL SELECT 'pregunta_3_1', count(*) FROM (" + AVG_ORDER_VALUE_DAILY_SQL + ")"
    + " UNION ALL SELECT 'pregunta_3_2', count(*) FROM (" + AVG_ORDER_VALUE_MONTHLY_SQL + ")"
    + " UNION ALL SELECT 'pregunta_3_3', count(*) FROM (" + AVG_ORDER_VALUE_YEARLY_SQL + ")"
    + " UNION ALL SELECT 'pregunta_4', count(*) FROM (" + LARGE_CANCELED_ORDERS_SQL + ")"
    + " UNION ALL SELECT 'pregunta_5', count(*) FROM (" + QUARTERLY_CATEGORY_REVENUE_SQL + ")")

OVERWRITE_WITH_SCHEMA_CHECK_SQL = _with() + """
SELECT * FROM clean_orders WHERE order_status = 'COMPLETE'"""

OVERWRITE_REPLACING_SCHEMA_SQL = MONTHLY_CATEGORY_UNITS_SQL
