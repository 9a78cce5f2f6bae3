"""Merges of landed files into a stored lake, and the reports on what they change."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from retail_marts import catalog, jobs
from retail_marts import tables as t
from retail_marts.plans import exports, landed_changes
from retail_marts.sources import raw

from .landing_data import SCHEMA, at, landing_rows
from .test_landing_real import parsed_landed, passes, snapshot
from .test_landing_real import landing as odd_landing
from .test_landing_real import odd


@pytest.fixture(scope="module")
def landing(spark):
    return spark.createDataFrame(landing_rows(), SCHEMA)


# Made-up shop; names, emails and passwords are invented.
TABLES = {
    t.CATEGORIES: [(1, 1, "boots"), (2, 1, "hats")],
    t.CUSTOMER: [(10, "Ana", "Ruiz", "a@example.com", "x", "1 Main St", "Lima", "LI", "00725"),
                 (13, "Eva", "Paz", "e@example.com", "x", None, None, None, None)],
    t.DEPARTMENTS: [(1, "shoes")],
    t.ORDER_ITEMS: [(1, 7, 7, 1, 40.0, 40.0), (1, 7, 7, 1, 40.0, 40.0)],
    t.ORDERS: [(1, dt.date(2024, 11, 20), 10, "PENDING"), (7, dt.date(2024, 1, 1), 13, "COMPLETE")],
    t.PRODUCTS: [(7, 1, "Boot", None, 40.0, None), (8, 2, "Hat", None, 5.0, None)],
}


def filled_lake(spark, path):
    lake = jobs.Lake(str(path))
    for spec, rows in TABLES.items():
        jobs.publish(spark.createDataFrame(rows, spec.ddl), lake, "silver", spec.name)
    return lake


def rows_of(df):
    return Counter(str(tuple(r)) for r in df.collect())


def test_status_transitions_on_real_landings(spark, odd, odd_landing):
    held, expected = defaultdict(set), Counter()
    for order, date, _, status in snapshot(odd, t.ORDERS):
        held[order].add((status, date))
    landed = [(m["landed_at"], m["file_name"], m["line_number"], row)
              for row, m in parsed_landed(odd_landing, t.ORDERS) if passes(t.ORDERS, row)]
    for when, _, _, (order, _, _, status) in sorted(landed, key=lambda x: x[:3]):
        others = [p for p in held[order] if p[0] != status]
        for old, since in others:
            expected[order, old, status, when, (when.date() - since).days] += 1
        if others or not held[order]:
            held[order] = {(status, when.date())}
    got = Counter(tuple(r) for r in catalog.order_status_transitions(spark, odd).collect())
    assert got == expected and len(got) > 100


def test_status_transitions_with_several_starting_pairs_and_null(spark):
    day = dt.date(2024, 12, 1)
    orders = spark.createDataFrame(
        [(1, day, 1, "NEW"), (1, dt.date(2024, 11, 30), 1, "NEW"), (2, day, 1, None), (2, day, 1, "NEW")], t.ORDERS.ddl)
    landed = spark.createDataFrame(
        [(1, day, 1, "NEW", at(0), "a", 1), (1, day, 1, None, at(24), "b", 1), (1, day, 1, "NEW", at(48), "c", 1),
         (2, day, 1, "NEW", at(24), "b", 2), (3, day, 1, "NEW", at(0), "a", 2), (3, day, 1, "PAID", at(24), "b", 3)],
        t.ORDERS.ddl + ", landed_at timestamp, file_name string, line_number long")
    got = {(r[0], r[1], r[2], r[4]) for r in landed_changes.order_status_transitions(orders, landed).collect()}
    assert got == {(1, "NEW", None, 1), (1, "NEW", None, 2), (1, None, "NEW", 1), (2, None, "NEW", 1),
                   (3, "NEW", "PAID", 1)}


def test_star_counts_every_line_once(spark):
    made = {spec.name: spark.createDataFrame(rows + rows, spec.ddl) for spec, rows in TABLES.items()}
    lines = spark.createDataFrame([(1, 7, 7, 1, 40.0, 40.0), (2, 99, 8, 2, 10.0, 5.0), (3, 1, 55, 1, 1.0, 1.0)],
                                  t.ORDER_ITEMS.ddl)
    products = exports.product_dimension(made["products"], made["categories"], made["departments"].where("false"))
    facts = exports.sales_facts(lines, made["orders"], exports.customer_dimension(made["customer"].where(
        "customer_id = 10")), products)
    assert sorted(map(tuple, facts.collect())) == [
        (1, 7, dt.date(2024, 1, 1), None, 7, 1, None, 1, 40.0),
        (2, None, None, None, 8, 2, None, 2, 10.0),
        (3, 1, dt.date(2024, 11, 20), 10, None, None, None, 1, 1.0)]


def test_customer_keys_depend_on_id_and_secret_only(spark, odd):
    ids = spark.range(3000).selectExpr("id % 1000 AS id").repartition(5)

    def keys(secret):
        return {(r.id, r.customer_key) for r in exports.with_customer_key(ids, "id", secret).collect()}
    one, other = keys(b"one"), keys(b"other")  # made-up secrets
    assert one == keys(b"one") and len(one) == len({k for _, k in one}) == 1000
    assert not {k for _, k in one} & {k for _, k in other}
    plan = exports.with_customer_key(ids, "id", b"hidden")._jdf.queryExecution().toString()
    assert "hidden" not in plan
    export = catalog.pseudonymised_orders_export(spark, odd, b"one")
    orders = catalog.clean_orders(spark, odd)
    assert (sorted(r["count"] for r in export.groupBy("customer_key").count().collect())
            == sorted(r["count"] for r in orders.groupBy("order_customer_id").count().collect()))
