"""The three layer jobs and the end-to-end refresh.

bronze: delimited source files -> typed tables, replaced whole.
silver: bronze tables -> rows passing the row rules, stored and published.
gold:   silver tables -> the seven reports, stored and published.

Each layer reads what the previous one stored, each table is written once
to the lake and the database copy is made from the stored rows. Errors from
either sink propagate, so a later layer never runs on a failed one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables as t
from .operators import joins, quality
from .plans import reports
from .session import new_work_dir
from .sources.jdbc import JdbcTarget, write_jdbc
from .sources.lake import overwrite_table, prune_table, read_table, remove_dir
from .sources.landing import read_restored


@dataclass(frozen=True)
class Lake:
    """Where the layers live: ``<root>/<layer>/<table>``."""

    root: str
    fmt: str = "parquet"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return read_table(spark, self.path(layer, name), self.fmt)


def together(*steps: Callable[[], Any]) -> list:
    """Run steps that don't need each other side by side; one alone may not fill a cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def publish(df: DataFrame, lake: Lake, layer: str, name: str,
            jdbc: JdbcTarget | None = None, replace_schema: bool = False) -> DataFrame:
    """Store ``df`` as ``layer/name``, then copy the stored rows to ``<layer>.<name>``.

    Returns the stored table, so callers count or reuse what was written
    instead of computing ``df`` again.
    """
    overwrite_table(df, lake.path(layer, name), lake.fmt, replace_schema=replace_schema)
    stored = lake.read(df.sparkSession, layer, name)
    if jdbc is not None:
        write_jdbc(stored, jdbc, f"{layer}.{name}")
    return stored


def prune_layer(spark: SparkSession, lake: Lake, layer: str, names: list[str]) -> DataFrame:
    """Delete the versions of a layer's tables that this process wrote and later replaced.

    Returns (table_name, row_count, versions_left, bytes_freed), rows counted afterwards.
    """
    rows = []
    for name in names:
        left, freed = prune_table(spark, lake.path(layer, name))
        rows.append((name, lake.read(spark, layer, name).count(), left, freed))
    return spark.createDataFrame(rows, "table_name string, row_count long, versions_left long, bytes_freed long")


def run_bronze(spark: SparkSession, source_root: str, lake: Lake) -> DataFrame:
    """Load every entity's restored source files into its bronze table.

    Returns (table_name, row_count) for the six tables.
    """
    counts = []
    for spec in t.ALL:
        stored = publish(read_restored(spark, source_root, spec), lake, "bronze", spec.name)
        counts.append((spec.name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_silver(spark: SparkSession, bronze: dict[str, DataFrame], lake: Lake,
               jdbc: JdbcTarget | None = None, raw_categories: bool = False) -> DataFrame:
    """Clean each bronze table into silver; returns (table_name, rows_in, rows_out).

    ``raw_categories`` stores the categories unfiltered, as the original
    layer did, so that incomplete category rows still reach the reports.
    """
    counts = []
    for spec in t.ALL:
        source = bronze[spec.name]
        keep_raw = raw_categories and spec is t.CATEGORIES
        cleaned = source if keep_raw else quality.clean(source, spec)
        stored = publish(cleaned, lake, "silver", spec.name, jdbc)
        counts.append((spec.name, source.count(), stored.count()))
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint")


def run_gold(spark: SparkSession, silver: dict[str, DataFrame], lake: Lake, jdbc: JdbcTarget | None = None,
             use_steps: Callable[[DataFrame, DataFrame], None] | None = None) -> DataFrame:
    """Build and store the seven reports; returns (report_name, row_count).

    The one large join, order lines to orders, is evaluated once and kept in a
    new work folder. Per-order totals (for the three average reports) and
    per-day product totals (for the monthly unit and quarterly revenue
    reports) are each computed once from it and kept there too; the product
    dimension is joined only to those. The folder is deleted at the end;
    before that ``use_steps`` gets the per-order and the per-day totals.
    """
    work = new_work_dir(spark, "gold-steps")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    try:
        dated = kept(joins.dated_lines(silver["order_items"], silver["orders"]).drop("order_status"), "lines")
        dim = joins.product_dimension(silver["products"], silver["categories"])
        per_order, totals = together(
            lambda: kept(reports.order_sales_from(dated, dim, sort=False), "orders"),
            lambda: kept(reports.product_day_changes(dated.withColumn("sign", F.lit(1))), "days"))
        daily = reports.daily_from_changes(totals)
        built = {
            "orders_per_customer": reports.orders_per_customer(silver["orders"], silver["customer"]),
            "monthly_category_units": reports.monthly_category_units_from(daily, dim),
            "avg_order_value_daily": reports.avg_order_value_daily(per_order),
            "avg_order_value_monthly": reports.avg_order_value_monthly(per_order),
            "avg_order_value_yearly": reports.avg_order_value_yearly(per_order),
            "large_canceled_orders": reports.large_canceled_orders(silver["order_items"],
                                                                   silver["orders"]),
            "quarterly_category_revenue": reports.quarterly_category_revenue_from(daily, dim),
        }

        def store(report: str) -> tuple[str, int]:
            name = reports.STORED_NAMES[report]
            return name, publish(built[report], lake, "gold", name, jdbc, replace_schema=True).count()

        counts = together(*[partial(store, report) for report in built])
        if use_steps is not None:
            use_steps(per_order, totals)
    finally:
        remove_dir(spark, work)
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def run_end_to_end(spark: SparkSession, source_root: str, lake: Lake,
                   jdbc: JdbcTarget | None = None, raw_categories: bool = False) -> DataFrame:
    """Bronze, then silver, then gold; each layer reads the previous layer's stored tables."""
    run_bronze(spark, source_root, lake).collect()
    bronze = {spec.name: lake.read(spark, "bronze", spec.name) for spec in t.ALL}
    run_silver(spark, bronze, lake, jdbc, raw_categories).collect()
    silver = {spec.name: lake.read(spark, "silver", spec.name) for spec in t.ALL}
    return run_gold(spark, silver, lake, jdbc)
