"""Ready-made queries over a folder of shop tables.

Each function takes a session and the folder that holds the raw snapshot
tables (``<name>.parquet``) and returns a lazy DataFrame. They wire the
readers, the silver rules and the report plans together the way the jobs
do, so any report can be run on its own.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import erasure, incremental, jobs, landed_jobs, withdrawal
from . import tables as t
from .functions import dates, money
from .operators import joins, merge, quality
from .plans import (analytics, bridge, estimates, exports, identity, landed_changes, landing_checks, models,
                    price_checks, purchases, reports, similar, steps)
from .session import new_work_dir
from .sources import monthly, raw
from .streaming import alerts
from .streaming import jobs as stream_jobs
from .sources.lake import SchemaMismatchError, overwrite_table, read_table
from .sources.landing import parse_landed, read_restored, restore_files


def _clean(spark: SparkSession, data_dir: str, spec: t.TableSpec) -> DataFrame:
    return quality.clean(raw.load_raw(spark, data_dir, spec), spec)


def _dated_and_dim(spark: SparkSession, data_dir: str,
                   raw_categories: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cleaned lines joined to their orders, and the product dimension."""
    categories = (raw.load_raw(spark, data_dir, t.CATEGORIES) if raw_categories
                  else _clean(spark, data_dir, t.CATEGORIES))
    dated = joins.dated_lines(_clean(spark, data_dir, t.ORDER_ITEMS), _clean(spark, data_dir, t.ORDERS))
    return dated, joins.product_dimension(_clean(spark, data_dir, t.PRODUCTS), categories)


def _sales(spark: SparkSession, data_dir: str, raw_categories: bool = False) -> DataFrame:
    categories = (raw.load_raw(spark, data_dir, t.CATEGORIES) if raw_categories
                  else _clean(spark, data_dir, t.CATEGORIES))
    return joins.sales_lines(_clean(spark, data_dir, t.ORDER_ITEMS),
                             _clean(spark, data_dir, t.ORDERS),
                             _clean(spark, data_dir, t.PRODUCTS),
                             categories)


# --- silver -----------------------------------------------------------------

def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with id, department and name present."""
    return _clean(spark, data_dir, t.CATEGORIES)


def clean_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with id, first name, email and password present."""
    return _clean(spark, data_dir, t.CUSTOMER)


def clean_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments with id and name present (drops a header loaded as data)."""
    return _clean(spark, data_dir, t.DEPARTMENTS)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with all ids present and positive quantity, subtotal and price."""
    return _clean(spark, data_dir, t.ORDER_ITEMS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with id, date and customer present; any status."""
    return _clean(spark, data_dir, t.ORDERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with id, category and name present and a positive price."""
    return _clean(spark, data_dir, t.PRODUCTS)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows of all six tables that silver rejects; returns those of order lines."""
    lake = jobs.Lake(f"{new_work_dir(spark, 'quarantine')}/lake")
    landed_jobs.quarantine_tables(raw.load_all_raw(spark, data_dir), lake)
    return lake.read(spark, "quarantine", t.ORDER_ITEMS.name)


def silver_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of the silver rules, per table."""
    return quality.reject_counts(raw.load_all_raw(spark, data_dir), list(t.ALL))


# --- gold -------------------------------------------------------------------

def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines joined to their orders, products and categories."""
    return _sales(spark, data_dir)


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report 1: orders per customer full name, most first."""
    return reports.orders_per_customer(_clean(spark, data_dir, t.ORDERS),
                                       _clean(spark, data_dir, t.CUSTOMER))


def monthly_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report 2: units per month and upper-cased category."""
    dated, dim = _dated_and_dim(spark, data_dir)
    return reports.monthly_category_units_from(reports.daily_product_totals(dated), dim)


def _order_sales(spark: SparkSession, data_dir: str, sort: bool = False) -> DataFrame:
    return reports.order_sales_from(*_dated_and_dim(spark, data_dir), sort=sort)


def order_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's joined line total per order date, rounded to cents."""
    return _order_sales(spark, data_dir, sort=True)


def avg_order_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report 3.1: exact mean order value per day."""
    return reports.avg_order_value_daily(_order_sales(spark, data_dir))


def avg_order_value_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report 3.2: exact mean order value per month, over orders."""
    return reports.avg_order_value_monthly(_order_sales(spark, data_dir))


def avg_order_value_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report 3.3: exact mean order value per year, over orders."""
    return reports.avg_order_value_yearly(_order_sales(spark, data_dir))


def avg_order_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value per day, month, year and overall in one pass."""
    return reports.avg_order_value_rollup(_order_sales(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's clean line total, unrounded, without any join."""
    return reports.order_totals(_clean(spark, data_dir, t.ORDER_ITEMS))


def large_canceled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report 4: CANCELED orders whose rounded line total exceeds 1000."""
    return reports.large_canceled_orders(_clean(spark, data_dir, t.ORDER_ITEMS),
                                         _clean(spark, data_dir, t.ORDERS))


def quarterly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report 5: revenue per year, quarter and upper-cased category."""
    dated, dim = _dated_and_dim(spark, data_dir)
    return reports.quarterly_category_revenue_from(reports.daily_product_totals(dated), dim)


def quarterly_category_revenue_raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly report with uncleaned categories, as the original layer stored it."""
    dated, dim = _dated_and_dim(spark, data_dir, raw_categories=True)
    return reports.quarterly_category_revenue_from(reports.daily_product_totals(dated), dim)


# --- ingestion and layer jobs -----------------------------------------------

def _restored_landing(spark: SparkSession, data_dir: str, purpose: str,
                      entity: str | None = None) -> tuple[str, str]:
    """Write the landed lines back as files in a new work folder.

    Returns (work folder, root of the restored files).
    """
    work = new_work_dir(spark, purpose)
    landing = raw.load_landing(spark, data_dir)
    if entity is not None:
        landing = landing.where(F.col("entity") == entity)
    return work, restore_files(landing, f"{work}/source")


def _ingest(spark: SparkSession, data_dir: str, spec: t.TableSpec) -> DataFrame:
    work, source = _restored_landing(spark, data_dir, f"ingest-{spec.name}", spec.entity)
    lake = jobs.Lake(f"{work}/lake")
    return jobs.publish(read_restored(spark, source, spec), lake, "bronze", spec.name)


def ingest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze categories from the landed comma-separated files."""
    return _ingest(spark, data_dir, t.CATEGORIES)


def ingest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze customers from the landed pipe-separated files."""
    return _ingest(spark, data_dir, t.CUSTOMER)


def ingest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze departments from the landed pipe-separated file."""
    return _ingest(spark, data_dir, t.DEPARTMENTS)


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze order lines from the landed pipe-separated files."""
    return _ingest(spark, data_dir, t.ORDER_ITEMS)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders from the landed pipe-separated files."""
    return _ingest(spark, data_dir, t.ORDERS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze products from the landed pipe-separated files."""
    return _ingest(spark, data_dir, t.PRODUCTS)


def bronze_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore every landed file and load the six bronze tables from them."""
    work, source = _restored_landing(spark, data_dir, "bronze")
    return jobs.run_bronze(spark, source, jobs.Lake(f"{work}/lake"))


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the six raw tables into a new lake's silver layer."""
    lake = jobs.Lake(f"{new_work_dir(spark, 'silver')}/lake")
    return jobs.run_silver(spark, raw.load_all_raw(spark, data_dir), lake)


def gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables and build the seven stored reports from them."""
    lake = jobs.Lake(f"{new_work_dir(spark, 'gold')}/lake")
    raw_tables = raw.load_all_raw(spark, data_dir)
    silver = {spec.name: quality.clean(raw_tables[spec.name], spec) for spec in t.ALL}
    return jobs.run_gold(spark, silver, lake)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the landed files, then silver, then gold."""
    work, source = _restored_landing(spark, data_dir, "refresh")
    return jobs.run_end_to_end(spark, source, jobs.Lake(f"{work}/lake"))


def overwrite_with_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean orders, replace them with the COMPLETE ones, then try a renamed column.

    The third write is refused and the table keeps the second write's rows.
    """
    path = f"{new_work_dir(spark, 'checked-overwrite')}/orders"
    orders = _clean(spark, data_dir, t.ORDERS)
    overwrite_table(orders, path)
    overwrite_table(orders.where(F.col("order_status") == "COMPLETE"), path)
    try:
        overwrite_table(orders.withColumnRenamed("order_id", "ORDER_KEY"), path)
    except SchemaMismatchError:
        pass
    else:
        raise RuntimeError("a renamed column was accepted by a checked overwrite")
    return read_table(spark, path)


def overwrite_replacing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store order_sales, then replace rows and schema with monthly_category_units."""
    path = f"{new_work_dir(spark, 'replacing-overwrite')}/report"
    overwrite_table(_order_sales(spark, data_dir), path, replace_schema=True)
    overwrite_table(monthly_category_units(spark, data_dir), path, replace_schema=True)
    return read_table(spark, path)


# --- further analyses -------------------------------------------------------

def dedupe_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines with exact repeats removed."""
    return analytics.dedupe_rows(_clean(spark, data_dir, t.ORDER_ITEMS))


def department_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per month and department."""
    sales = joins.sales_lines(_clean(spark, data_dir, t.ORDER_ITEMS), _clean(spark, data_dir, t.ORDERS),
                              _clean(spark, data_dir, t.PRODUCTS), _clean(spark, data_dir, t.CATEGORIES),
                              extra_category_columns=("category_department_id",))
    return analytics.department_monthly_revenue(sales, _clean(spark, data_dir, t.DEPARTMENTS))


def category_quarter_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue and share of its quarter."""
    return analytics.category_quarter_revenue_share(_sales(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, lines, units, revenue, first and last order date."""
    return analytics.customer_order_summary(_clean(spark, data_dir, t.ORDERS),
                                            _clean(spark, data_dir, t.ORDER_ITEMS)).drop("_exact")


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest revenue."""
    return analytics.top_customers_by_revenue(_clean(spark, data_dir, t.ORDERS),
                                              _clean(spark, data_dir, t.ORDER_ITEMS))


def state_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per customer state and year."""
    sales = joins.sales_lines(_clean(spark, data_dir, t.ORDER_ITEMS), _clean(spark, data_dir, t.ORDERS),
                              _clean(spark, data_dir, t.PRODUCTS), _clean(spark, data_dir, t.CATEGORIES),
                              extra_order_columns=("order_customer_id",))
    return analytics.state_yearly_revenue(sales, _clean(spark, data_dir, t.CUSTOMER))


def order_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per month and status as written."""
    return analytics.order_status_monthly(_clean(spark, data_dir, t.ORDERS))


def monthly_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's distinct orders that are CANCELED."""
    return analytics.monthly_cancellation_rate(_clean(spark, data_dir, t.ORDERS))


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product id on the lines: lines, units, distinct orders, revenue."""
    return analytics.product_sales_summary(_clean(spark, data_dir, t.ORDER_ITEMS))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest revenue in each category."""
    return analytics.top_products_per_category(_sales(spark, data_dir))


def subtotal_mismatch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose subtotal differs from quantity times price by over half a cent."""
    return analytics.subtotal_mismatch_lines(_clean(spark, data_dir, t.ORDER_ITEMS))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose order or product is missing from the clean tables."""
    return analytics.orphan_order_items(_clean(spark, data_dir, t.ORDER_ITEMS),
                                        _clean(spark, data_dir, t.ORDERS),
                                        _clean(spark, data_dir, t.PRODUCTS))


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean orders that have no clean line."""
    return analytics.orders_without_lines(_clean(spark, data_dir, t.ORDERS),
                                          _clean(spark, data_dir, t.ORDER_ITEMS))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table, ids on several rows, with their number of versions."""
    return analytics.duplicate_keys(raw.load_all_raw(spark, data_dir), list(t.ALL))


def daily_revenue_trailing_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order date and over the trailing thirty days."""
    return analytics.daily_revenue_trailing_30d(_order_sales(spark, data_dir))


def category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly category units beside the previous month's units."""
    return analytics.category_month_over_month(monthly_category_units(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in class A, B or C by their part in total revenue."""
    return analytics.product_abc_classes(_clean(spark, data_dir, t.ORDER_ITEMS))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders per line count."""
    return analytics.basket_size_histogram(_clean(spark, data_dir, t.ORDER_ITEMS))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per first-order month, counted in each month they order."""
    return analytics.customer_cohort_retention(_clean(spark, data_dir, t.ORDERS))


def namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full names shared by several customer ids."""
    return analytics.namesake_customers(_clean(spark, data_dir, t.CUSTOMER))


# --- landed deliveries ------------------------------------------------------

def _landed(spark: SparkSession, data_dir: str, spec: t.TableSpec, clean: bool = True) -> DataFrame:
    """Parsed landed rows of one entity with file, line and arrival time."""
    parsed = parse_landed(raw.load_landing(spark, data_dir), spec)
    return quality.clean(parsed, spec) if clean else parsed


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines, header lines and rows that lost a field."""
    return landing_checks.file_audit(raw.load_landing(spark, data_dir), list(t.ALL))


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files repeating an earlier file of the same entity."""
    return landing_checks.resent_files(raw.load_landing(spark, data_dir))


def _silver_lake(spark: SparkSession, data_dir: str, purpose: str, *specs: t.TableSpec) -> jobs.Lake:
    """A new lake whose silver layer holds the clean snapshot of the given tables."""
    lake = jobs.Lake(f"{new_work_dir(spark, purpose)}/lake")
    for spec in specs:
        jobs.publish(_clean(spark, data_dir, spec), lake, "silver", spec.name)
    return lake


def landing_reject_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed order and line rows failing the silver rules; the others enter silver."""
    landing = raw.load_landing(spark, data_dir)
    lake = _silver_lake(spark, data_dir, "landing-rejects", t.ORDERS, t.ORDER_ITEMS)
    orders = landed_jobs.quarantine_landed(landing, lake, t.ORDERS)
    items = landed_jobs.quarantine_landed(landing, lake, t.ORDER_ITEMS)
    landed_jobs.merge_latest(landing, lake, t.ORDERS)
    landed_jobs.merge_order_lines(landing, lake)
    return orders.unionByName(items)


def _upsert(spark: SparkSession, data_dir: str, spec: t.TableSpec) -> DataFrame:
    lake = _silver_lake(spark, data_dir, f"upsert-{spec.name}", spec)
    return landed_jobs.merge_latest(raw.load_landing(spark, data_dir), lake, spec)


def upsert_orders_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver orders after merging the landed files by order id."""
    return _upsert(spark, data_dir, t.ORDERS)


def upsert_customers_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver customers after merging the landed files by customer id."""
    return _upsert(spark, data_dir, t.CUSTOMER)


def upsert_products_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver products after merging the landed files by product id."""
    return _upsert(spark, data_dir, t.PRODUCTS)


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history of every customer version with its validity interval."""
    lake = jobs.Lake(f"{new_work_dir(spark, 'customer-history')}/lake")
    return landed_jobs.merge_customer_history(raw.load_landing(spark, data_dir), _clean(spark, data_dir, t.CUSTOMER),
                                              lake)


def quarterly_category_revenue_with_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quarterly report, rebuilt after merging landed files into silver."""
    landing = raw.load_landing(spark, data_dir)
    lake = _silver_lake(spark, data_dir, "landed-revenue", t.ORDERS, t.ORDER_ITEMS, t.PRODUCTS, t.CATEGORIES)
    orders, products = (landed_jobs.merge_latest(landing, lake, spec) for spec in (t.ORDERS, t.PRODUCTS))
    dim = joins.product_dimension(products, lake.read(spark, "silver", t.CATEGORIES.name))
    daily = reports.daily_product_totals(joins.dated_lines(landed_jobs.merge_order_lines(landing, lake), orders))
    return jobs.publish(reports.quarterly_category_revenue_from(daily, dim), lake, "gold",
                        reports.STORED_NAMES["quarterly_category_revenue"], replace_schema=True)


def landed_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per quarter as published, with the landed files merged, and the change."""
    landing = raw.load_landing(spark, data_dir)
    specs = (t.ORDER_ITEMS, t.ORDERS, t.PRODUCTS, t.CATEGORIES)
    lake = _silver_lake(spark, data_dir, "restatement", *specs)
    lines, orders, products, categories = (lake.read(spark, "silver", spec.name) for spec in specs)
    merged_orders, merged_products = (landed_jobs.merge_latest(landing, lake, spec) for spec in (t.ORDERS, t.PRODUCTS))
    return landed_changes.revenue_restatement(
        (lines, orders, joins.product_dimension(products, categories)),
        (landed_jobs.merge_order_lines(landing, lake), merged_orders,
         joins.product_dimension(merged_products, categories)))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each status change that landed files bring to an order."""
    return landed_changes.order_status_transitions(_clean(spark, data_dir, t.ORDERS),
                                                   _landed(spark, data_dir, t.ORDERS))


def landed_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed files into a full lake, refresh its reports and count the changed rows."""
    lake = _silver_lake(spark, data_dir, "landed-refresh", *t.ALL)
    jobs.run_gold(spark, {spec.name: lake.read(spark, "silver", spec.name) for spec in t.ALL}, lake)
    return landed_jobs.refresh_gold(raw.load_landing(spark, data_dir), lake)


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed files week by week, updating only the report figures that each delivery touches."""
    lake = _silver_lake(spark, data_dir, "incremental-refresh", *t.ALL)
    return incremental.refresh_by_week(raw.load_landing(spark, data_dir), lake)


def withdraw_delivery(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 1, 14)) -> DataFrame:
    """Merge all landed files, then take those of one day back out of silver and the reports."""
    lake, landing = _silver_lake(spark, data_dir, "withdrawal", *t.ALL), raw.load_landing(spark, data_dir)
    landed_jobs.merge_landed(landing, lake)
    return withdrawal.withdraw_day(landing, raw.load_all_raw(spark, data_dir), lake, day)


def erase_inactive_customers(spark: SparkSession, data_dir: str, before: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Customers after erasing those without orders since ``before`` from every layer that holds them."""
    lake, landing = _silver_lake(spark, data_dir, "erasure", t.ORDERS, t.CUSTOMER), raw.load_landing(spark, data_dir)
    copies = landing.where(F.col("entity") == t.CUSTOMER.entity)
    jobs.publish(copies, lake, *erasure.LANDED_COPIES)
    jobs.publish(raw.load_raw(spark, data_dir, t.CUSTOMER), lake, "bronze", t.CUSTOMER.name)
    for spec in (t.ORDERS, t.CUSTOMER):
        landed_jobs.merge_latest(landing, lake, spec)
    return erasure.erase_inactive(spark, lake, before)


def prune_lake_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean tables twice, as two daily refreshes do, and delete the versions no longer needed."""
    lake = _silver_lake(spark, data_dir, "pruning", *t.ALL)
    for spec in t.ALL:
        jobs.publish(_clean(spark, data_dir, spec), lake, "silver", spec.name)
    return jobs.prune_layer(spark, lake, "silver", [spec.name for spec in t.ALL])


def order_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales lines by month, merge landed files, and replace only the months that changed."""
    landing = raw.load_landing(spark, data_dir)
    lake = _silver_lake(spark, data_dir, "monthly-lines", t.ORDERS, t.ORDER_ITEMS, t.PRODUCTS, t.CATEGORIES)
    items, orders, products, categories = (lake.read(spark, "silver", s.name)
                                           for s in (t.ORDER_ITEMS, t.ORDERS, t.PRODUCTS, t.CATEGORIES))
    path = lake.path("gold", "sales_lines")
    monthly.replace_months(joins.sales_lines(items, orders, products, categories), path, "order_date")
    orders, products = (landed_jobs.merge_latest(landing, lake, spec) for spec in (t.ORDERS, t.PRODUCTS))
    revised = joins.sales_lines(landed_jobs.merge_order_lines(landing, lake), orders, products, categories)
    months = monthly.replace_months(revised, path, "order_date")
    stored = monthly.read_months(spark, path, revised.schema)
    totals = stored.groupBy(dates.period("order_date").alias("PERIOD")).agg(
        F.count("*").alias("lines"), F.sum("order_item_quantity").alias("units"),
        money.money_sum("order_item_subtotal").alias("revenue"))
    return totals.join(months.select("PERIOD", "replaced"), "PERIOD")


def landed_line_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines with the price charged and the list price when they landed."""
    return price_checks.landed_list_prices(_landed(spark, data_dir, t.ORDER_ITEMS), _clean(spark, data_dir, t.PRODUCTS),
                                           _landed(spark, data_dir, t.PRODUCTS))


# --- customers over time ----------------------------------------------------

def customer_purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each customer's orders, a week apart at most."""
    return purchases.purchase_bursts(_clean(spark, data_dir, t.ORDERS))


def repeat_purchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still to order again, by days since their first order."""
    return purchases.repeat_purchase_survival(_clean(spark, data_dir, t.ORDERS))


def customer_reach_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of any week, month or year, from stored daily sketches."""
    lake = jobs.Lake(f"{new_work_dir(spark, 'reach')}/lake")
    return purchases.reach_by_range(jobs.publish(purchases.daily_reach(_clean(spark, data_dir, t.ORDERS)), lake, "gold", "daily_reach"))


def frequent_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that a tenth of the customers bought one after another."""
    sales = joins.sales_lines(*[_clean(spark, data_dir, s) for s in (t.ORDER_ITEMS, t.ORDERS, t.PRODUCTS, t.CATEGORIES)],
                              extra_order_columns=("order_customer_id",))
    return purchases.purchase_sequences(sales)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that stand for the same person, by email, name and place."""
    return identity.identity_groups(_clean(spark, data_dir, t.CUSTOMER))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What keeps revenue on raw order lines out of the reports."""
    return bridge.revenue_bridge(raw.load_raw(spark, data_dir, t.ORDER_ITEMS),
                                 *[_clean(spark, data_dir, s) for s in (t.ORDERS, t.PRODUCTS, t.CATEGORIES)])


# --- exports ----------------------------------------------------------------

def sales_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a star schema of the clean tables; returns its fact table."""
    lake = jobs.Lake(f"{new_work_dir(spark, 'star')}/lake")
    customers = jobs.publish(exports.customer_dimension(_clean(spark, data_dir, t.CUSTOMER)), lake, "star", "customers")
    products = jobs.publish(
        exports.product_dimension(*[_clean(spark, data_dir, s) for s in (t.PRODUCTS, t.CATEGORIES, t.DEPARTMENTS)]),
        lake, "star", "products")
    facts = exports.sales_facts(dedupe_order_items(spark, data_dir), _clean(spark, data_dir, t.ORDERS), customers,
                                products)
    return jobs.publish(facts, lake, "star", "sales")


def pseudonymised_orders_export(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Store orders and customers under keyed hashes of the customer id; returns the orders.

    Pass the same ``secret`` to get the same keys again. Without one, a new
    secret is drawn and forgotten, and nobody can link this export to others.
    """
    secret = secret or secrets.token_bytes(32)
    lake = jobs.Lake(f"{new_work_dir(spark, 'pseudonymised')}/lake")
    orders = exports.with_customer_key(_clean(spark, data_dir, t.ORDERS), "order_customer_id", secret)
    customers = exports.with_customer_key(_clean(spark, data_dir, t.CUSTOMER), "customer_id", secret)
    jobs.publish(customers.select("customer_key", "customer_city", "customer_state"), lake, "export", "customers")
    return jobs.publish(orders.select("order_id", "order_date", "customer_key", "order_status"), lake, "export",
                        "orders")


# --- streams over landed deliveries -----------------------------------------
# Each replays the landing table in arrival order into a new work folder and
# runs the stream after every delivery batch, restarting it from its
# checkpoint each time.

def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order files streamed into bronze with each file's arrival time."""
    return stream_jobs.landing_ingest(spark, raw.load_landing(spark, data_dir),
                                      new_work_dir(spark, "stream-ingest"))


def incremental_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze tables appended file by file, each file once; returns order lines."""
    tables_out = stream_jobs.incremental_bronze(spark, raw.load_landing(spark, data_dir),
                                                new_work_dir(spark, "incremental-bronze"))
    return tables_out["order_items"].select(*t.ORDER_ITEMS.columns, "file_name")


def stream_hourly_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and files per entity and hour of arrival, from a stream."""
    return stream_jobs.hourly_landing_volume(spark, raw.load_landing(spark, data_dir),
                                             new_work_dir(spark, "stream-hourly"))


def stream_first_version_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """First landed version of each streamed order."""
    return stream_jobs.first_version_orders(spark, raw.load_landing(spark, data_dir),
                                            new_work_dir(spark, "stream-first-orders"))


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per order from streamed lines, each line counted once."""
    return stream_jobs.order_totals(spark, raw.load_landing(spark, data_dir),
                                    new_work_dir(spark, "stream-order-totals"))


def stream_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and lines per category from streamed, deduplicated lines."""
    return stream_jobs.category_units(spark, raw.load_landing(spark, data_dir),
                                      _clean(spark, data_dir, t.PRODUCTS),
                                      _clean(spark, data_dir, t.CATEGORIES),
                                      new_work_dir(spark, "stream-category-units"))


def stream_late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed orders landing more than a week after their date."""
    return stream_jobs.late_order_lines(spark, raw.load_landing(spark, data_dir),
                                        new_work_dir(spark, "stream-late-orders"))


def stream_new_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date, streamed orders missing from the stored orders."""
    return stream_jobs.new_orders_daily(spark, raw.load_landing(spark, data_dir),
                                        _clean(spark, data_dir, t.ORDERS),
                                        new_work_dir(spark, "stream-new-orders"))


def stream_daily_revenue_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue from streamed lines, days closed after a lateness limit."""
    return stream_jobs.daily_revenue_watermarked(spark, raw.load_landing(spark, data_dir),
                                                 upsert_orders_from_landing(spark, data_dir),
                                                 new_work_dir(spark, "stream-daily-revenue"))


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed orders that kept the same open status for over two weeks."""
    return alerts.stuck_orders(spark, raw.load_landing(spark, data_dir), new_work_dir(spark, "stream-stuck-orders"))


def stream_orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """New streamed orders without any line a week after they landed."""
    return alerts.orders_without_lines(spark, raw.load_landing(spark, data_dir), _clean(spark, data_dir, t.ORDERS),
                                       new_work_dir(spark, "stream-orders-without-lines"))


# --- estimates --------------------------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and estimated distinct customers per month."""
    return estimates.approx_distinct_customers_monthly(_clean(spark, data_dir, t.ORDERS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per year."""
    return estimates.approx_order_value_quantiles(_order_sales(spark, data_dir))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of the lines, with their share."""
    return estimates.heavy_hitter_products(_clean(spark, data_dir, t.ORDER_ITEMS))


# --- models -----------------------------------------------------------------

def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation probability of every 2024 order, from a model fit on 2021-2023."""
    work = new_work_dir(spark, "cancellation-model")
    scores, auc = models.cancellation_model(_clean(spark, data_dir, t.ORDERS),
                                            _clean(spark, data_dir, t.ORDER_ITEMS),
                                            model_path=f"{work}/model")
    spark.createDataFrame([("areaUnderROC", float(auc))], "metric string, value double") \
         .write.mode("overwrite").parquet(f"{work}/metrics")
    return scores


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments over recency, frequency and spend."""
    return models.customer_segments(_clean(spark, data_dir, t.ORDERS),
                                    _clean(spark, data_dir, t.ORDER_ITEMS),
                                    _clean(spark, data_dir, t.CUSTOMER))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended products per customer from implicit-feedback ALS."""
    return models.product_recommendations(_clean(spark, data_dir, t.ORDERS),
                                          _clean(spark, data_dir, t.ORDER_ITEMS))


def similar_products_by_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products of which a tenth of all buyers or more buy both."""
    return similar.similar_products(_clean(spark, data_dir, t.ORDER_ITEMS), _clean(spark, data_dir, t.ORDERS))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the next three months' revenue per category, by trend and season."""
    return models.monthly_revenue_forecast(models.monthly_revenue(*_dated_and_dim(spark, data_dir)))


def order_total_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with lines that the sales reports leave out, and the revenue of those lines."""
    dim = joins.product_dimension(_clean(spark, data_dir, t.PRODUCTS), _clean(spark, data_dir, t.CATEGORIES))
    return analytics.order_total_gap(_clean(spark, data_dir, t.ORDER_ITEMS), _clean(spark, data_dir, t.ORDERS), dim)


# --- single relational steps ------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: selected and computed columns."""
    return steps.project_columns(_clean(spark, data_dir, t.ORDERS))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: columns renamed by position."""
    return steps.rename_columns(_clean(spark, data_dir, t.ORDER_ITEMS))


def qualified_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: aliased tables and alias.column references."""
    return steps.qualified_columns(_clean(spark, data_dir, t.ORDERS), _clean(spark, data_dir, t.CUSTOMER))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: not-null filters in SQL-text and Column form."""
    return steps.filter_not_null(_clean(spark, data_dir, t.CUSTOMER))


def filter_greater_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: a strict comparison with a constant."""
    return steps.filter_greater_than(_clean(spark, data_dir, t.ORDER_ITEMS))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: case-sensitive string equality."""
    return steps.filter_equals(_clean(spark, data_dir, t.ORDERS))


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: predicates chained and combined with AND."""
    return steps.filter_conjunction(_clean(spark, data_dir, t.ORDER_ITEMS))


def join_orders_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: orders joined to their customers."""
    return steps.join_orders_customer(_clean(spark, data_dir, t.ORDERS),
                                      _clean(spark, data_dir, t.CUSTOMER))


def join_totals_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: an aggregate joined back to its parent table."""
    return steps.join_totals_orders(_clean(spark, data_dir, t.ORDER_ITEMS),
                                    _clean(spark, data_dir, t.ORDERS))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: rows per group."""
    return steps.group_count(_clean(spark, data_dir, t.ORDERS))


def group_sum_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: integer sums per group."""
    return steps.group_sum_int(_clean(spark, data_dir, t.ORDER_ITEMS))


def group_sum_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: exact money sums per group."""
    return steps.group_sum_double(_clean(spark, data_dir, t.ORDER_ITEMS))


def group_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: grouping on computed keys."""
    return steps.group_by_expression(_clean(spark, data_dir, t.ORDERS))


def group_avg_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: an exact mean of earlier sums."""
    return steps.group_avg_of_sums(_clean(spark, data_dir, t.ORDER_ITEMS),
                                   _clean(spark, data_dir, t.ORDERS))


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: one descending sort key."""
    return steps.sort_desc(_clean(spark, data_dir, t.ORDER_ITEMS))


def sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: one ascending sort key."""
    return steps.sort_asc(_clean(spark, data_dir, t.ORDERS))


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: several ascending sort keys."""
    return steps.sort_multi_key(_clean(spark, data_dir, t.ORDERS))


def fn_concat_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: strings joined with a separator, nulls skipped."""
    return steps.fn_concat_ws(_clean(spark, data_dir, t.CUSTOMER))


def fn_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: full Unicode upper case."""
    return steps.fn_upper(_clean(spark, data_dir, t.CATEGORIES))


def fn_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: dates as zero-padded text."""
    return steps.fn_date_format(_clean(spark, data_dir, t.ORDERS))


def fn_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: calendar year of a date."""
    return steps.fn_year(_clean(spark, data_dir, t.ORDERS))


def fn_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: calendar quarter of a date."""
    return steps.fn_quarter(_clean(spark, data_dir, t.ORDERS))


def fn_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step: exact half-away-from-zero rounding to cents."""
    return steps.fn_round(_clean(spark, data_dir, t.ORDER_ITEMS))


# --- reads and writes -------------------------------------------------------

def csv_scan_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read of the comma-separated categories files delivered in the landing table."""
    _, source = _restored_landing(spark, data_dir, "csv-comma", t.CATEGORIES.entity)
    return read_restored(spark, source, t.CATEGORIES)


def csv_scan_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed read of the pipe-separated order files delivered in the landing table."""
    _, source = _restored_landing(spark, data_dir, "csv-pipe", t.ORDERS.entity)
    return read_restored(spark, source, t.ORDERS)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean orders as a lake table and read its current version back."""
    path = f"{new_work_dir(spark, 'table-scan')}/orders"
    overwrite_table(_clean(spark, data_dir, t.ORDERS), path)
    return read_table(spark, path)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean products, then replace them with those priced over 100."""
    path = f"{new_work_dir(spark, 'table-overwrite')}/products"
    products = _clean(spark, data_dir, t.PRODUCTS)
    overwrite_table(products, path)
    overwrite_table(products.where(F.col("product_price") > 100), path)
    return read_table(spark, path)


def table_overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store order totals, then replace rows and schema with the quarterly report."""
    path = f"{new_work_dir(spark, 'table-overwrite-schema')}/report"
    overwrite_table(order_totals(spark, data_dir), path, replace_schema=True)
    overwrite_table(quarterly_category_revenue(spark, data_dir), path, replace_schema=True)
    return read_table(spark, path)


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean categories to a lake's silver layer (no database configured)."""
    lake = jobs.Lake(f"{new_work_dir(spark, 'publish')}/lake")
    return jobs.publish(_clean(spark, data_dir, t.CATEGORIES), lake, "silver", "categories")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and customers per order status in one state, written as SQL over named tables."""
    names = {"orders": t.ORDERS, "customer": t.CUSTOMER}
    return steps.sql_over_views(spark, {n: _clean(spark, data_dir, s) for n, s in names.items()})


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets in at least half a percent of orders, by FP-growth."""
    return estimates.frequent_product_sets(_clean(spark, data_dir, t.ORDER_ITEMS))
