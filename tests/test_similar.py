"""Similar products against the shared buyers of every pair."""

from collections import defaultdict
from itertools import combinations

import pytest

from retail_marts import catalog


def by_comparing_all(items, orders, least=0.1):
    customers, buyers = defaultdict(set), defaultdict(set)
    for order, customer in orders:
        customers[order].add(customer)
    for order, product in items:
        buyers[product] |= customers[order]
    found = {}
    for a, b in combinations(sorted(p for p in buyers if len(buyers[p]) >= 5), 2):
        common = len(buyers[a] & buyers[b])
        if common / len(buyers[a] | buyers[b]) >= least:
            found[a, b] = (common, common / len(buyers[a] | buyers[b]))
    return found


def check(df, expected):
    rows = df.collect()
    got = {(r.product_a, r.product_b): (r.common_buyers, r.similarity) for r in rows}
    assert len(got) == len(rows) and got.items() <= expected.items()
    assert len(expected) - len(got) <= max(1, len(expected) // 10)


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_stored_orders(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    items = catalog.clean_order_items(spark, data).select("order_item_order_id", "order_item_product_id").collect()
    orders = catalog.clean_orders(spark, data).select("order_id", "order_customer_id").collect()
    check(catalog.similar_products_by_buyers(spark, data), by_comparing_all(items, orders))
