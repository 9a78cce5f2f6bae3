"""Landed-delivery checks, upserts and history on a small made-up landing table."""

import datetime as dt

import pytest

from retail_marts import tables as t
from retail_marts.plans import landing_checks
from retail_marts.sources.landing import parse_landed

from .landing_data import SCHEMA, at, landing_rows


@pytest.fixture(scope="module")
def landing(spark):
    return spark.createDataFrame(landing_rows(), SCHEMA)


def test_file_audit(landing):
    got = {r.file_name: (r.lines, r.blank_lines, r.header_lines, r.bad_rows)
           for r in landing_checks.file_audit(landing, list(t.ALL)).collect()}
    assert got["landing/orders/o1.csv"] == (6, 1, 1, 2)
    assert got["landing/orders/o2.csv"] == (4, 0, 0, 1)
    assert got["landing/order_items/i1.csv"] == (6, 1, 0, 1)
    assert got["landing/order_items/i2.csv"] == (2, 0, 0, 1)
    assert got["landing/customer/c2.csv"] == (3, 0, 0, 0)


def test_resent_file_detection(landing):
    got = [tuple(r) for r in landing_checks.resent_files(landing).collect()]
    assert got == [("landing/orders/o2_resent.csv", "landing/orders/o2.csv", at(29), at(5))]


def test_reject_lines(landing):
    parsed = parse_landed(landing, t.ORDERS)
    got = {(r.file_name, r.line_number): r.failed_rules
           for r in landing_checks.reject_lines(parsed, t.ORDERS).collect()}
    assert got[("landing/orders/o1.csv", 1)] == ["customer_id_null", "order_date_null",
                                                  "order_id_null"]
    assert got[("landing/orders/o1.csv", 5)] == ["order_date_null"]
    assert got[("landing/orders/o1.csv", 6)] == ["customer_id_null"]
    assert ("landing/orders/o1.csv", 4) not in got  # blank lines never appear
