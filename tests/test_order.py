"""Reports that promise an order return their rows in that order."""

import pytest

from retail_marts import catalog


def nulls_first(v):
    return (v is not None, v)


CASES = {
    "orders_per_customer": (lambda r: r.Q_ORDER, True, None),
    "monthly_category_units": (lambda r: r.PERIOD, False, nulls_first),
    "order_sales": (lambda r: r.order_date, True, None),
    "avg_order_value_daily": (lambda r: (r.year, r.month, r.day), False, lambda v: v),
    "avg_order_value_monthly": (lambda r: (r.YEAR, r.MONTH), False, lambda v: v),
    "avg_order_value_yearly": (lambda r: r.YEAR, False, lambda v: v),
    "sort_desc": (lambda r: r.units, True, None),
    "sort_asc": (lambda r: r.PERIOD, False, nulls_first),
    "sort_multi_key": (lambda r: (r.YEAR, r.MONTH, r.order_status or ""), False, lambda v: v),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_rows_come_sorted(spark, sf_small, name):
    key, descending, wrap = CASES[name]
    rows = getattr(catalog, name)(spark, sf_small).collect()
    keys = [key(r) for r in rows]
    for a, b in zip(keys, keys[1:]):
        if descending:
            # Descending with nulls last: a null is only ever followed by nulls.
            assert b is None or (a is not None and a >= b)
        else:
            assert wrap(a) <= wrap(b)
