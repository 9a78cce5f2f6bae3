"""A small made-up landing table: deliveries of orders, order lines, customers and products.

Includes a header line, blank lines, a resent file, an impossible date, a
short row, a word in a number column, status changes of one order across
files, a customer changed twice (once to the same values) and a repriced
product. Names, emails and amounts are invented.
"""

import datetime as dt

T0 = dt.datetime(2024, 12, 1, 8, 0, 0)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


FILES = [
    ("landing/orders/o1.csv", "orders", at(0), [
        "order_id|order_date|order_customer_id|order_status",
        "1|2024-11-20 00:00:00.0|10|PENDING",
        "2|2024-11-30|11|COMPLETE",
        "",
        "3|2024-02-30|12|CANCELED",
        "4|2024-11-21|abc|COMPLETE",
    ]),
    ("landing/orders/o2.csv", "orders", at(5), [
        "1|2024-11-20|10|CANCELED",
        "5|2024-12-01|10|PENDING",
        "5|2024-12-01|10|COMPLETE",
        "6|2024-12-01",
    ]),
    ("landing/orders/o2_resent.csv", "orders", at(29), [
        "1|2024-11-20|10|CANCELED",
        "5|2024-12-01|10|PENDING",
        "5|2024-12-01|10|COMPLETE",
        "6|2024-12-01",
    ]),
    ("landing/order_items/i1.csv", "order_items", at(1), [
        "100|1|7|2|20.0|10.0",
        "101|2|7|1|10.005|10.0",
        "102|2|8|0|5.0|5.0",
        "   ",
        "103|5|8|1|NaN|5.0",
        "104|9|7|two|1.0|1.0",
    ]),
    ("landing/order_items/i2.csv", "order_items", at(30), [
        "100|1|7|3|30.0|10.0",
        "105|5|7|1|10.0|10.0|extra",
    ]),
    ("landing/customer/c1.csv", "customer", at(2), [
        "10|Ana|Ruiz|a@example.com|x|1 Main St|Lima|LI|00725",
        "11|Luis||l@example.com|x||||",
    ]),
    ("landing/customer/c2.csv", "customer", at(26), [
        "10|Ana|Ruiz|a@example.com|x|1 Main St|Lima|LI|00725",
        "10|Ana|Ruiz|ana@example.com|x|9 High St|Lima|LI|00725",
        "12||Nobody|n@example.com|x||||",
    ]),
    ("landing/products/p1.csv", "products", at(3), [
        "7|1|Boot||50.0|img/7",
        "9|2|Shoe||0|img/9",
    ]),
]


def landing_rows():
    rows = []
    for name, entity, ts, lines in FILES:
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, entity, line, ts))
    return rows


SCHEMA = "file_name string, line_number long, entity string, line string, landed_at timestamp"
