"""Each query against its plain-SQL statement, run by DuckDB over the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from retail_marts import catalog
from retail_marts.plans import analytics_sql, report_sql, steps_sql

RAW_TABLES = ["departments", "categories", "products", "customers", "shop_orders", "order_items",
              "landing_lines"]

PAIRS = {
    "clean_categories": report_sql.CLEAN_CATEGORIES_SQL,
    "clean_customer": report_sql.CLEAN_CUSTOMER_SQL,
    "clean_departments": report_sql.CLEAN_DEPARTMENTS_SQL,
    "clean_order_items": report_sql.CLEAN_ORDER_ITEMS_SQL,
    "clean_orders": report_sql.CLEAN_ORDERS_SQL,
    "clean_products": report_sql.CLEAN_PRODUCTS_SQL,
    "sales_lines": report_sql.SALES_LINES_SQL,
    "orders_per_customer": report_sql.ORDERS_PER_CUSTOMER_SQL,
    "monthly_category_units": report_sql.MONTHLY_CATEGORY_UNITS_SQL,
    "order_sales": report_sql.ORDER_SALES_SQL,
    "avg_order_value_daily": report_sql.AVG_ORDER_VALUE_DAILY_SQL,
    "avg_order_value_monthly": report_sql.AVG_ORDER_VALUE_MONTHLY_SQL,
    "avg_order_value_yearly": report_sql.AVG_ORDER_VALUE_YEARLY_SQL,
    "avg_order_value_rollup": report_sql.AVG_ORDER_VALUE_ROLLUP_SQL,
    "order_totals": report_sql.ORDER_TOTALS_SQL,
    "large_canceled_orders": report_sql.LARGE_CANCELED_ORDERS_SQL,
    "quarterly_category_revenue": report_sql.QUARTERLY_CATEGORY_REVENUE_SQL,
    "quarterly_category_revenue_raw_categories":
        report_sql.QUARTERLY_CATEGORY_REVENUE_RAW_CATEGORIES_SQL,
    "bronze_full_load": report_sql.BRONZE_FULL_LOAD_SQL,
    "silver_full_refresh": report_sql.SILVER_FULL_REFRESH_SQL,
    "gold_full_refresh": report_sql.GOLD_FULL_REFRESH_SQL,
    "overwrite_with_schema_check": report_sql.OVERWRITE_WITH_SCHEMA_CHECK_SQL,
    "overwrite_replacing_schema": report_sql.OVERWRITE_REPLACING_SCHEMA_SQL,
}
PAIRS.update(analytics_sql.ANALYTICS_SQL)
PAIRS.update(steps_sql.STEPS_SQL)


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v if math.isinf(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    df = getattr(catalog, name)(spark, folder)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    result = con.execute(PAIRS[name])
    expected = Counter(tuple(norm(x) for x in r) for r in result.fetchall())
    assert [d[0] for d in result.description] == df.columns
    assert got == expected
