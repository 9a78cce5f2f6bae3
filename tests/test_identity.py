"""Identity groups equal a comparison of every pair of rows."""

import pytest

from retail_marts import catalog
from retail_marts import tables as t
from retail_marts.plans.identity import identity_groups

SCHEMA = "customer_id long, customer_fname string, customer_lname string, custome_email string, " \
         "customer_city string, customer_state string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_comparing_all(rows):
    def norm(x):
        return " ".join((x or "").upper().split())

    people = [(r[0], norm(" ".join(x for x in r[1:3] if x is not None)), norm(r[3]), norm(r[4]), norm(r[5])) for r in rows]
    root = {p[0]: p[0] for p in people}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, name, email, *place) in enumerate(people):
        for b, other, mail, *where in people[:i]:
            near = all([name, other, *place]) and place == where and one_edit(name, other)
            if near or (email and email == mail):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    groups = {c: find(c) for c in root}
    return {c: (g, list(groups.values()).count(g)) for c, g in groups.items()}


def found(df):
    rows = df.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    return {r.customer_id: (r.group_id, r.members) for r in rows}


def test_names_emails_and_places(spark):
    """Made-up customers: chains, edits at either end, white space, accents and values that link nothing."""
    rows = [
        (1, "Ana", "Ruiz", "a@example.com", "Lima", "LI"), (2, "Anna", "Ruiz", "b@example.com", " lima", "li"),
        (3, "Anna", "Ruis", "c@example.com", "LIMA", "LI"), (4, "Zed", "Ko", " C@Example.com ", None, None),
        (5, "Ana", "Ruiz", "e@example.com", "Cusco", "LI"), (6, "Ána", "Ruiz", "f@example.com", "Cusco", "LI"),
        (7, "Aan", "Ruiz", "g@example.com", "Cusco", "LI"), (8, "Bo", None, " ", "Lima", None),
        (9, "Bo", None, "", "Lima", None), (10, "Strauß", "X", "h@example.com", "Ulm", "BW"),
        (11, "STRAUSS", "  X ", "i@example.com", "Ulm", "BW"), (12, " ", " ", "j@example.com", "Ulm", "BW"),
        (13, "Q", "", "k@example.com", "Ulm", "BW"), (14, "W", None, "l@example.com", "Ulm", "BW"),
        (15, "😀b", None, "m@example.com", "Ulm", "BW"), (16, "b", None, "n@example.com", "Ulm", "BW"),
        (5, "Eve", "Moved", "o@example.com", "Ica", "IC"), (17, "Ivo", "New", "O@example.com", None, "IC"),
        (17, "Ivo", "New", "O@example.com", None, "IC"),
    ]
    got = found(identity_groups(spark.createDataFrame(rows, SCHEMA)))
    assert got == by_comparing_all(rows)
    assert got[4] == (1, 4) and got[17] == (5, 3) and got[7] == (7, 1) and got[8] == (8, 1)


def test_a_value_shared_by_many_customers(spark):
    rows = [(i, f"N{i}", "X" * (i % 50), "shared@example.com" if i % 3 == 0 else f"{i}@example.com", "Ulm", "BW")
            for i in range(300, 900)]  # made up
    assert found(identity_groups(spark.createDataFrame(rows, SCHEMA))) == by_comparing_all(rows)


def test_no_customers(spark):
    assert identity_groups(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_customers(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    columns = [f.split()[0] for f in SCHEMA.split(", ")]
    rows = [tuple(r) for r in catalog.clean_customer(spark, data).select(*columns).collect()]
    assert len(rows) > 100 and t.CUSTOMER.key == "customer_id"
    assert found(catalog.customer_identity_groups(spark, data)) == by_comparing_all(rows)
