"""Estimates against exact values within their stated error, and the stream that closes days."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from retail_marts import catalog
from retail_marts import tables as t
from retail_marts.streaming import jobs

from .landing_data import SCHEMA, at


def test_distinct_customers_within_stated_error(spark, sf_medium):
    exact = defaultdict(list)
    for r in catalog.clean_orders(spark, sf_medium).select("order_date", "order_customer_id").collect():
        exact[r.order_date.strftime("%Y%m")].append(r.order_customer_id)
    got = {r.PERIOD: (r.orders, r.customers) for r in catalog.approx_distinct_customers_monthly(spark, sf_medium).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in exact.items()}
    for month, (_, customers) in got.items():  # four times the stated deviation of 1%
        assert customers == pytest.approx(len(set(exact[month])), rel=0.04, abs=1)


def test_order_value_quantiles_within_stated_rank_error(spark, sf_medium):
    values = defaultdict(list)
    for r in catalog.order_sales(spark, sf_medium).where("SUBTOTAL < double('inf')").collect():
        values[r.YEAR].append(r.SUBTOTAL)
    rows = catalog.approx_order_value_quantiles(spark, sf_medium).collect()
    assert {r.YEAR: r.orders for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        year = sorted(values[r.YEAR])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = sum(v < value for v in year), sum(v <= value for v in year)
            slack = 1 + len(year) / 10_000
            assert below - slack <= q * len(year) <= upto + slack


def test_heavy_hitters_are_exact(spark, sf_medium):
    lines = Counter(r[0] for r in catalog.clean_order_items(spark, sf_medium).select("order_item_product_id").collect())
    expected = {p: n / lines.total() for p, n in lines.items() if n >= 0.01 * lines.total()}
    got = {r.product_id: r.share for r in catalog.approx_heavy_hitter_products(spark, sf_medium).collect()}
    assert got == pytest.approx(expected) and got


def test_lines_for_closed_days_are_dropped_and_others_kept(spark, tmp_path):
    """Made-up deliveries: after day 11 only lines up to three days older count."""
    orders = spark.createDataFrame([(d, dt.date(2024, 12, d), 1, "COMPLETE") for d in (1, 10, 11, 25)], t.ORDERS.ddl)
    files = {"a": [11], "b": [1, 10], "c": [25]}
    rows = [(name, i, "order_items", f"{day}|{day}|7|1|5.0|5.0", at(hour))
            for hour, (name, days) in enumerate(files.items()) for i, day in enumerate(days)]
    got = jobs.daily_revenue_watermarked(spark, spark.createDataFrame(rows, SCHEMA), orders, str(tmp_path), batches=3)
    assert sorted((r.order_date.day, r.lines, r.revenue) for r in got.collect()) == [(10, 1, 5.0), (11, 1, 5.0)]
