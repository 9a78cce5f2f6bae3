"""Reports on customers over time, prices and lost revenue, against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from retail_marts import catalog
from retail_marts import tables as t
from retail_marts.operators import quality
from retail_marts.plans import bridge, price_checks, purchases

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def orders(spark, sf_small):
    return catalog.clean_orders(spark, sf_small).cache()


@pytest.fixture(scope="module")
def dates(orders):
    """Order ids per customer and date."""
    found = defaultdict(lambda: defaultdict(set))
    for r in orders.collect():
        found[r.order_customer_id][r.order_date].add(r.order_id)
    return found


def test_bursts(orders, dates):
    expected = set()
    for customer, days in dates.items():
        burst = []
        for day in [*sorted(days), None]:
            if burst and (day is None or (day - burst[-1]).days > 7):
                expected.add((customer, burst[0], burst[-1], len(set().union(*[days[d] for d in burst]))))
                burst = []
            burst.append(day)
    assert {tuple(r) for r in purchases.purchase_bursts(orders).collect()} == expected


def test_a_gap_at_the_limit_does_not_end_a_burst(spark):
    rows = [(1, DAY, 5, None), (2, DAY + dt.timedelta(7), 5, None), (2, DAY + dt.timedelta(15), 5, None)]
    got = purchases.purchase_bursts(spark.createDataFrame(rows, t.ORDERS.schema)).collect()
    assert sorted((r.burst_start, r.burst_end, r.orders) for r in got) == [(rows[0][1], rows[1][1], 2), (rows[2][1], rows[2][1], 1)]


def test_survival_by_hand(spark):
    """Five made-up customers: two wait 3 days, one 10; one is watched for 5 days, one for 10 without ordering again."""
    end = DAY + dt.timedelta(20)
    days = {1: [0, 3], 2: [2, 2, 5, 9], 3: [4, 14], 4: [15], 5: [10, 10], 6: [30]}
    rows = [(i, DAY + dt.timedelta(d), c, None) for c, ds in days.items() for i, d in enumerate(ds)]
    got = [tuple(r) for r in purchases.repeat_purchase_survival(spark.createDataFrame(rows, t.ORDERS.schema), end).orderBy("days").collect()]
    assert got == [(3, 5, 2, pytest.approx(0.6)), (10, 2, 1, pytest.approx(0.3))]


def test_reach_is_close(spark, sf_small, dates):
    rows = catalog.customer_reach_by_range(spark, sf_small).collect()
    every = sorted({d for days in dates.values() for d in days})
    assert {(r.range_end, r.days) for r in rows} == set(product(every, (7, 30, 365)))
    for r in rows[::7]:
        exact = sum(any(0 <= (r.range_end - d).days < r.days for d in days) for days in dates.values())
        assert abs(r.customers - exact) <= max(5, 0.05 * exact)


def test_sequences_match_all_candidates(spark):
    rows = [(1, "a", 1), (1, "b", 1), (1, "b", 2), (1, "a", 3), (2, "b", 1), (2, "A", 2), (2, "a", 9), (3, "b", 5), (3, "a", 6), (3, "c", 6),
            (4, "c", 1), (4, "a", 2), (4, "a", 2)]
    sales = spark.createDataFrame([(c, x, DAY + dt.timedelta(d)) for c, x, d in rows], "order_customer_id long, category_name string, order_date date")

    def follows(customer, sequence):
        at = 0
        for category in sequence:
            at = min((d for c, x, d in rows if c == customer and x.upper() == category and d > at), default=None)
            if at is None:
                return False
        return True
    expected = {}
    for length in range(1, 5):
        for sequence in product("ABC", repeat=length):
            n = sum(follows(c, sequence) for c in (1, 2, 3, 4))
            if n >= 2:
                expected[sequence] = (length, n)
    got = purchases.purchase_sequences(sales, 0.5).collect()
    assert {tuple(r.sequence): (r.length, r.customers) for r in got} == expected and len(got) == len(expected)


def test_sequences_leave_no_customers_behind(spark, tmp_path):
    """Made-up purchases: only counts stay on disk, not what each customer bought."""
    sales = spark.range(900).selectExpr("id % 30 AS order_customer_id", "concat('c', id % 3) AS category_name",
                                        "date_add(DATE'2024-01-01', int(id / 450)) AS order_date")
    shared = spark.conf.get("spark.checkpoint.dir")
    checkpoints = spark.sparkContext.getCheckpointDir() or shared

    def files():
        return {os.path.join(d, f) for root in (shared, checkpoints.removeprefix("file:")) for d, _, names in os.walk(root) for f in names}
    before = files()
    assert purchases.purchase_sequences(sales).count() > 0
    new = [f for f in files() - before if not f.endswith(".crc")]
    assert new and all("/found-" in f for f in new)


def test_list_price_at_landing(spark):
    """Made-up prices: two at one instant, one after the line, one product only in the snapshot, one nowhere."""
    at = [dt.datetime(2025, 1, d) for d in range(1, 8)]
    meta = "file_name string, line_number long, landed_at timestamp"
    prices = spark.createDataFrame([(1, 5.0, "a", 1, at[2]), (1, 6.0, "b", 1, at[2]), (1, 7.0, "b", 2, at[2]), (1, 9.0, "c", 1, at[5]),
                                    (4, 3.0, "c", 1, at[5])], f"product_id long, product_price double, {meta}")
    products = spark.createDataFrame([(1, 2.0), (1, float("nan")), (2, float("nan")), (2, 8.0)], "product_id long, product_price double")
    lines = [(10, 1, at[1]), (11, 1, at[2]), (12, 1, at[4]), (13, 1, at[6]), (14, 2, at[3]), (15, 3, at[3]), (16, 4, at[3]), (10, 1, at[6])]
    rows = spark.createDataFrame([(i, 1, p, 1, 1.0, 1.5, "f", n, ts) for n, (i, p, ts) in enumerate(lines)], f"{t.ORDER_ITEMS.ddl}, {meta}")
    got = {r.order_item_id: (r.list_price, r.priced_at) for r in price_checks.landed_list_prices(rows, products, prices).collect()}
    assert got == {10: (2.0, None), 11: (7.0, at[2]), 12: (7.0, at[2]), 13: (9.0, at[5]), 14: (8.0, None), 15: (None, None), 16: (None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_list_prices_of_all_landed_lines(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = catalog.landed_line_list_price(spark, path)
    lines = catalog._landed(spark, path, t.ORDER_ITEMS)
    assert got.count() == lines.select("order_item_id").distinct().count() == got.select("order_item_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revenue_bridge(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = {r["item"]: r for r in catalog.revenue_bridge(spark, path).collect()}
    assert list(sorted(rows)) == sorted(bridge.ITEMS)
    orders = Counter(r.order_id for r in catalog.clean_orders(spark, path).collect())
    categories = Counter(r.category_id for r in catalog.clean_categories(spark, path).collect())
    products = defaultdict(int)
    for r in catalog.clean_products(spark, path).collect():
        products[r.product_id] += categories[r.product_category_id]
    expected = defaultdict(lambda: [0, Decimal(0)])
    raw = catalog.raw.load_raw(spark, path, t.ORDER_ITEMS)
    for r in raw.withColumn("clean", quality.all_rules(t.ORDER_ITEMS)).collect():
        x = Decimal(repr(r.order_item_subtotal or 0.0))
        if not x.is_finite():
            continue
        cause = ("rejected" if not r.clean else "no_order" if r.order_item_order_id not in orders else
                 "no_product" if r.order_item_product_id not in products else
                 "no_category" if not products[r.order_item_product_id] else None)
        times = 0 if cause else orders[r.order_item_order_id] * products[r.order_item_product_id]
        for item, n in (("raw", 1), (cause, -1), ("published", times), ("repeated_keys", max(0, times - 1))):
            expected[item][0] += n
            expected[item][1] += n * x
    for item in bridge.ITEMS:
        lines, amount = expected[item]
        assert (rows[item].lines, Decimal(repr(rows[item].amount))) == (lines, amount.quantize(Decimal("0.01"), ROUND_HALF_UP)), item


def test_months_of_sales_lines(spark, sf_small):
    before = defaultdict(lambda: [0, 0])
    for r in catalog.sales_lines(spark, sf_small).collect():
        month = before[f"{r.order_date:%Y%m}"]
        month[0] += 1
        month[1] += r.order_item_quantity
    rows = {r.PERIOD: r for r in catalog.order_lines_by_month(spark, sf_small).collect()}
    assert "202412" not in before and rows["202412"].replaced
    for period, r in rows.items():
        assert r.replaced or [r.lines, r.units] == before[period]


def test_ranks_follow_total_revenue(spark):
    """Made-up amounts on both sides of the size from which amounts are added as doubles."""
    amounts = {1: [1.5e13], 2: [9.5e12, 9.5e12], 3: [1e13, 1e12], 4: [5.0]}
    items = spark.createDataFrame([(i, c, c, 1, a, a) for c, many in amounts.items() for i, a in enumerate(many)], t.ORDER_ITEMS.schema)
    orders = spark.createDataFrame([(c, DAY, c, "COMPLETE") for c in amounts], t.ORDERS.schema)
    top = catalog.analytics.top_customers_by_revenue(orders, items).collect()
    assert [r.customer_id for r in sorted(top, key=lambda r: r["rank"])] == [2, 1, 3, 4]
    sales = items.selectExpr("'c' category_name", "order_item_product_id product_id", "order_item_subtotal")
    top = catalog.analytics.top_products_per_category(sales).collect()
    assert [r.product_id for r in sorted(top, key=lambda r: r["rank"])] == [2, 1, 3, 4]
