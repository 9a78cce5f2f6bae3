"""Erasing the personal data of customers who stopped ordering.

Sales figures depend on ids, cities and states only, so those stay. Everything
that tells who a customer is goes from each layer that holds it: the stored copies
of landed files, the typed bronze rows, silver and the report that lists names.
A reload from the erased copies gives the erased rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables as t
from .jobs import Lake, publish
from .landed_jobs import HISTORY
from .plans import reports
from .sources.delimited import parse_line, parse_line_as_text
from .sources.lake import prune_table, table_exists

ERASED = "ERASED"
REPLACED = ("customer_fname", "custome_email", "customer_password")  # must be present in a clean row
EMPTIED = ("customer_lname", "customer_street", "customer_zipcode")
LANDED_COPIES = ("landed", t.CUSTOMER.name)
OTHER_COPIES = (("bronze", t.CUSTOMER.name), ("quarantine", t.CUSTOMER.name), ("silver", HISTORY))


class EarlierVersionsError(RuntimeError):
    """Raised when old versions that other runs wrote may still hold erased data."""


def inactive_customers(orders: DataFrame, before: dt.date) -> DataFrame:
    """``customer_id`` of customers whose latest order is older than ``before``."""
    latest = orders.groupBy(F.col("order_customer_id").alias("customer_id")).agg(F.max("order_date").alias("latest"))
    return latest.where(F.col("latest") < F.lit(before)).select("customer_id")


def erased_fields(field: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Personal columns without their values; what was null stays null, so that a row's verdict stays."""
    return ({c: F.when(field(c).isNotNull(), F.lit(ERASED)) for c in REPLACED}
            | {c: F.lit(None).cast("string") for c in EMPTIED})


def _changes(old: DataFrame, ids: DataFrame, customer_id: Column, new: dict[str, Column]) -> DataFrame:
    """``old`` with the columns ``new`` in rows of ``ids``, and ``_changed`` where that made a difference."""
    marked = old.withColumn("_id", customer_id).join(ids.select(F.col("customer_id").alias("_id"), F.lit(True).alias("_gone")),
                                                     "_id", "left")
    differs = reduce(Column.__or__, [~F.col(c).eqNullSafe(value) for c, value in new.items()])
    return marked.withColumns({c: F.when(F.col("_gone"), value).otherwise(F.col(c)) for c, value in new.items()}
                              | {"_changed": F.coalesce(F.col("_gone") & differs, F.lit(False))}
                              ).select(*old.columns, "_changed")


def erase_rows(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """``customers`` with the personal columns of ``ids`` (distinct) erased, and ``_changed``."""
    return _changes(customers, ids, F.col("customer_id"), erased_fields())


def erase_lines(landing: DataFrame, ids: DataFrame) -> DataFrame:
    """Landed customer lines with the personal fields of ``ids`` (distinct) erased, and ``_changed``.

    Headers, blank lines and lines without a readable id stay as they are.
    """
    spec = t.CUSTOMER
    fields = parse_line_as_text(F.col("line"), spec)
    new = erased_fields(lambda c: fields[c])
    line = F.to_csv(F.struct(*[new.get(c, fields[c]).alias(c) for c in spec.columns]), {
        "sep": spec.sep, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return _changes(landing, ids, parse_line(F.col("line"), spec)[spec.key], {"line": line})


def erase_inactive(spark: SparkSession, lake: Lake, before: dt.date) -> DataFrame:
    """Erase customers whose latest order is older than ``before`` from all layers of ``lake``.

    ``orders_per_customer`` then counts the orders of all of them under one
    name. Silver comes last, so a run that stops half way is simply repeated; a
    second run writes nothing. Earlier versions of the tables are deleted if
    this process wrote them. If others remain, everything is erased all the same
    and :class:`EarlierVersionsError` names the tables whose old versions have to go.
    Returns the silver customer table.
    """
    orders = lake.read(spark, "silver", t.ORDERS.name)
    ids = inactive_customers(orders, before)
    silver, report = ("silver", t.CUSTOMER.name), ("gold", reports.STORED_NAMES["orders_per_customer"])

    def stored(table: tuple[str, str]) -> bool:
        return table_exists(spark, lake.path(*table), lake.fmt)

    def replace(table: tuple[str, str], after: DataFrame) -> None:
        if not after.where("_changed").isEmpty():
            publish(after.drop("_changed"), lake, *table)

    if stored(LANDED_COPIES):
        replace(LANDED_COPIES, erase_lines(lake.read(spark, *LANDED_COPIES), ids))
    for table in filter(stored, OTHER_COPIES):
        replace(table, erase_rows(lake.read(spark, *table), ids))
    customers = erase_rows(lake.read(spark, *silver), ids)
    if not stored(report) or not customers.where("_changed").isEmpty():
        publish(reports.orders_per_customer(orders, customers), lake, *report)
    replace(silver, customers)
    if lake.fmt == "parquet":
        paths = [lake.path(*table) for table in (LANDED_COPIES, *OTHER_COPIES, report, silver) if stored(table)]
        old = [path for path in paths if prune_table(spark, path)[0] > 1]
        if old:
            raise EarlierVersionsError(f"versions that earlier runs wrote remain beside the erased tables {', '.join(old)}")
    return lake.read(spark, *silver)
