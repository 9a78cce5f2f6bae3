"""Alerts from streams equal a plain walk through all landed lines, however these are batched."""

import datetime as dt
from itertools import groupby

import pytest

from retail_marts import catalog
from retail_marts import tables as t
from retail_marts.operators import quality
from retail_marts.sources.landing import parse_landed
from retail_marts.sources.raw import load_landing
from retail_marts.streaming import alerts

from .landing_data import SCHEMA, T0


def day(n, seconds=0):
    return T0 + dt.timedelta(days=n, seconds=seconds)


def landed(landing, spec):
    return sorted(quality.clean(parse_landed(landing, spec), spec).collect(),
                  key=lambda r: (r.landed_at, r.file_name, r.line_number))


def latest(landing):
    return max(r.landed_at for r in landing.select("landed_at").collect())


def expected_stuck(landing, days):
    end, found = latest(landing), []
    for order, rows in groupby(sorted(landed(landing, t.ORDERS), key=lambda r: r.order_id), key=lambda r: r.order_id):
        periods = [(status, next(same).landed_at) for status, same in groupby(rows, key=lambda r: r.order_status)]
        for (status, since), until in zip(periods, [*[p[1] for p in periods[1:]], end]):
            if status not in ("COMPLETE", "CLOSED", "CANCELED") and until - since > dt.timedelta(days=days):
                found.append((order, status, since))
    return sorted(found, key=str)


def expected_without_lines(landing, known, days):
    end, first, lines = latest(landing), {}, {}
    for r in landed(landing, t.ORDERS):
        first.setdefault(r.order_id, r)
    for r in landed(landing, t.ORDER_ITEMS):
        lines.setdefault(r.order_item_order_id, r.landed_at)
    wait = dt.timedelta(days=days)
    return sorted(((o, r.order_date, r.order_customer_id, r.order_status, r.landed_at) for o, r in first.items()
                   if o not in known and r.landed_at + wait < end and lines.get(o, end) > r.landed_at + wait), key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def orders_file(name, when, *lines):
    return [(name, i, "orders", line, when) for i, line in enumerate(lines, 1)]


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up deliveries with changes and lines exactly at, just before and just after the limits."""
    data = orders_file("a", day(0), *[f"{i}|2024-12-01|9|PENDING" for i in range(1, 9)], "9|2024-12-01|9|COMPLETE",
                       "10|2024-12-01|9|", "11|2024-12-01|9|Complete")
    data += [("l1", 1, "order_items", "1|1|7|1|5.0|5.0", day(-1)), ("l2", 1, "order_items", "2|2|7|1|5.0|5.0", day(7)),
             ("l3", 1, "order_items", "3|3|7|1|5.0|5.0", day(7, 1)), ("l3", 2, "order_items", "4|4|7|0|5.0|5.0", day(7, 1))]
    data += orders_file("b", day(10), "4|2024-12-01|9|PENDING", "5|2024-12-01|9|ON_HOLD", "5|2024-12-01|9|PENDING")
    data += orders_file("c", day(14), "1|2024-12-01|9|COMPLETE", "2|2024-12-01|9|PENDING")
    data += orders_file("d", day(14, 1), "3|2024-12-01|9|CLOSED", "9|2024-12-01|9|PENDING")
    data += orders_file("e", day(20), "4|2024-12-01|9|PENDING", "6|2024-12-01|9|PROCESSING", "12|2024-12-20|9|PENDING")
    data += [("p", 1, "products", "7|1|Boot||50.0|img/7", day(28, 1))]
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("batches,files", [(1, None), (4, None), (3, 1)])
def test_made_up_deliveries(spark, made_up, tmp_path, batches, files):
    stuck = alerts.stuck_orders(spark, made_up, str(tmp_path / "a"), batches, files_per_trigger=files)
    got = rows(stuck)
    assert got == expected_stuck(made_up, 14)
    assert {r[0] for r in got} == {2, 3, 4, 5, 6, 7, 8, 10, 11} and len(got) == 9
    known = spark.createDataFrame([(8,), (8,)], "order_id long")
    lost = rows(alerts.orders_without_lines(spark, made_up, known, str(tmp_path / "b"), batches, files_per_trigger=files))
    assert lost == expected_without_lines(made_up, {8}, 7)
    assert {r[0] for r in lost} == {3, 4, 5, 6, 7, 9, 10, 11, 12}


def test_stored_deliveries(spark, sf_small):
    landing = load_landing(spark, sf_small)
    stuck = expected_stuck(landing, 14)
    assert stuck and rows(catalog.stream_stuck_orders(spark, sf_small)) == stuck
    known = {r.order_id for r in catalog.clean_orders(spark, sf_small).select("order_id").collect()}
    lost = expected_without_lines(landing, known, 7)
    assert lost and rows(catalog.stream_orders_without_lines(spark, sf_small)) == lost
