"""Landed-delivery queries on the odd table set against brute-force Python versions."""

import csv
import io
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from retail_marts import catalog
from retail_marts import tables as t

from .test_ingest import brute_force, norm


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def landing(odd):
    rows = pq.read_table(f"{odd}/landing_lines.parquet").to_pylist()
    for r in rows:
        r["landed_at"] = r["landed_at"].replace(tzinfo=None)
    return rows


def passes(spec, row):
    values = dict(zip(spec.columns, row))
    for rule in spec.rules:
        v = values[rule.column]
        if v is None:
            return False
        if rule.kind == "positive" and not (isinstance(v, float) and math.isnan(v)) and not v > 0:
            return False
    return True


def parsed_landed(landing, spec):
    out = []
    for r in landing:
        if r["entity"] != spec.entity:
            continue
        rows = brute_force([r["line"]], spec)
        if rows:
            out.append((rows[0], r))
    return out


def snapshot(odd, spec):
    rows = pq.read_table(f"{odd}/{spec.raw_name}.parquet").to_pylist()
    return [tuple(r[c] for c in spec.columns) for r in rows if passes(spec, tuple(r[c] for c in spec.columns))]


@pytest.mark.parametrize("spec", [t.ORDERS, t.CUSTOMER, t.PRODUCTS], ids=lambda s: s.name)
def test_upserts(spark, odd, landing, spec):
    latest = {}
    for row, meta in parsed_landed(landing, spec):
        if not passes(spec, row):
            continue
        rank = (meta["landed_at"], meta["file_name"], meta["line_number"])
        if row[0] not in latest or rank > latest[row[0]][0]:
            latest[row[0]] = (rank, row)
    expected = [r for r in snapshot(odd, spec) if r[0] not in latest] + [v[1] for v in latest.values()]
    name = {"orders": "upsert_orders_from_landing", "customer": "upsert_customers_from_landing",
            "products": "upsert_products_from_landing"}[spec.name]
    got = getattr(catalog, name)(spark, odd).collect()
    assert Counter(norm(tuple(r)) for r in got) == Counter(norm(r) for r in expected)


def test_resent_files(spark, odd, landing):
    files = defaultdict(list)
    meta = {}
    for r in landing:
        files[r["file_name"]].append((r["line_number"], r["line"]))
        meta[r["file_name"]] = (r["entity"], r["landed_at"])
    content = {f: tuple(sorted(v)) for f, v in files.items()}
    expected = set()
    for f, (entity, ts) in meta.items():
        twins = [(meta[g][1], g) for g in files if g != f and meta[g][0] == entity
                 and content[g] == content[f] and meta[g][1] < ts]
        if twins:
            o_ts, o = min(twins)
            expected.add((f, o, ts, o_ts))
    got = {tuple(r) for r in catalog.resent_file_detection(spark, odd).collect()}
    assert got == expected


def test_file_audit(spark, odd, landing):
    per_file = defaultdict(lambda: [None, None, 0, 0, 0, 0])
    for r in landing:
        spec = t.BY_ENTITY[r["entity"]]
        acc = per_file[r["file_name"]]
        acc[0], acc[1] = r["entity"], r["landed_at"]
        acc[2] += 1
        line = r["line"]
        if not re.fullmatch(r"\s*", line):
            fields = next(csv.reader(io.StringIO(line), delimiter=spec.sep, quotechar='"'))
            if fields and fields[0].lower() == spec.key:
                acc[4] += 1
                continue
            typed = brute_force([line], spec)[0]
            padded = (fields + [None] * len(spec.columns))[:len(spec.columns)]
            lost = any(f not in (None, "") and v is None for f, v in zip(padded, typed))
            if len(fields) != len(spec.columns) or lost:
                acc[5] += 1
        else:
            acc[3] += 1
    expected = {(f, *v) for f, v in per_file.items()}
    got = {tuple(r) for r in catalog.landing_file_audit(spark, odd).collect()}
    assert got == expected


def test_reject_lines(spark, odd, landing):
    expected = set()
    for spec in (t.ORDERS, t.ORDER_ITEMS):
        for row, meta in parsed_landed(landing, spec):
            values = dict(zip(spec.columns, row))
            failed = sorted(r.name for r in spec.rules if values[r.column] is None or (
                r.kind == "positive" and not (isinstance(values[r.column], float)
                                              and math.isnan(values[r.column]))
                and not values[r.column] > 0))
            if failed:
                expected.add((meta["file_name"], meta["line_number"], spec.entity, meta["line"],
                              tuple(failed)))
    got = {(r.file_name, r.line_number, r.entity, r.line, tuple(r.failed_rules))
           for r in catalog.landing_reject_lines(spark, odd).collect()}
    assert got == expected


def test_first_version_stream(spark, odd, landing):
    first = {}
    for row, meta in parsed_landed(landing, t.ORDERS):
        if not passes(t.ORDERS, row):
            continue
        rank = (meta["landed_at"], meta["file_name"], meta["line_number"])
        if row[0] not in first or rank < first[row[0]][0]:
            first[row[0]] = (rank, row + (meta["landed_at"],))
    got = catalog.stream_first_version_orders(spark, odd).collect()
    assert Counter(tuple(r) for r in got) == Counter(v[1] for v in first.values())


def first_items(landing):
    first = {}
    for row, meta in parsed_landed(landing, t.ORDER_ITEMS):
        if not passes(t.ORDER_ITEMS, row):
            continue
        rank = (meta["landed_at"], meta["file_name"], meta["line_number"])
        if row[0] not in first or rank < first[row[0]][0]:
            first[row[0]] = (rank, row)
    return [v[1] for v in first.values()]


def test_stream_order_totals(spark, odd, landing):
    acc = defaultdict(lambda: [0, 0, []])
    for row in first_items(landing):
        a = acc[row[1]]
        a[0] += 1
        a[1] += row[3]
        a[2].append(row[4])
    got = {r.order_id: (r.lines, r.units, r.total) for r in catalog.stream_order_totals(spark, odd).collect()}
    assert set(got) == set(acc)
    for oid, (lines, units, subs) in acc.items():
        g = got[oid]
        assert g[:2] == (lines, units)
        if any(math.isnan(s) for s in subs):
            assert math.isnan(g[2])
        elif any(math.isinf(s) for s in subs):
            assert g[2] == math.inf
        else:
            from decimal import Decimal
            assert g[2] == float(sum(Decimal(repr(s)) for s in subs))


def test_stream_category_units(spark, odd, landing):
    products = [r for r in snapshot(odd, t.PRODUCTS)]
    cats = [r for r in snapshot(odd, t.CATEGORIES)]
    acc = defaultdict(lambda: [0, 0])
    for row in first_items(landing):
        for p in products:
            if p[0] != row[2]:
                continue
            for c in cats:
                if c[0] == p[1]:
                    key = c[2].upper() if c[2] is not None else None
                    acc[key][0] += row[3]
                    acc[key][1] += 1
    got = {r.CATEGORY_NAME: (r.units, r.lines) for r in catalog.stream_category_units(spark, odd).collect()}
    # Python's upper() folds sharp s to SS like Spark's.
    assert got == {k: tuple(v) for k, v in acc.items()}


def test_stream_new_and_late_orders(spark, odd, landing):
    known = {r[0] for r in snapshot(odd, t.ORDERS)}
    new = defaultdict(set)
    late = Counter()
    for row, meta in parsed_landed(landing, t.ORDERS):
        if not passes(t.ORDERS, row):
            continue
        if row[0] not in known:
            new[row[1]].add(row[0])
        days = (meta["landed_at"].date() - row[1]).days
        if days > 7:
            late[(row[0], row[1], meta["landed_at"], meta["file_name"], days)] += 1
    got_new = {r.order_date: r.orders for r in catalog.stream_new_orders_daily(spark, odd).collect()}
    assert got_new == {d: len(ids) for d, ids in new.items()}
    got_late = Counter(tuple(r) for r in catalog.stream_late_order_lines(spark, odd).collect())
    assert got_late == late


def test_stream_hourly_volume(spark, odd, landing):
    acc = defaultdict(lambda: [0, set()])
    for r in landing:
        if re.fullmatch(r"\s*", r["line"]):
            continue
        hour = r["landed_at"].replace(minute=0, second=0, microsecond=0)
        acc[(r["entity"], hour)][0] += 1
        acc[(r["entity"], hour)][1].add(r["file_name"])
    got = {(r.entity, r.window_start): (r.lines, r.files)
           for r in catalog.stream_hourly_landing_volume(spark, odd).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in acc.items()}


def test_stream_ingest_and_incremental_bronze(spark, odd, landing):
    expected = Counter()
    for row, meta in parsed_landed(landing, t.ORDERS):
        expected[norm(row + (meta["landed_at"],))] += 1
    got = Counter(norm(tuple(r)) for r in catalog.stream_landing_ingest(spark, odd).collect())
    assert got == expected
    items = Counter(norm(row + (meta["file_name"],)) for row, meta in parsed_landed(landing, t.ORDER_ITEMS))
    got_items = Counter(norm(tuple(r)) for r in catalog.incremental_bronze_load(spark, odd).collect())
    assert got_items == items


def upserted(odd, landing, spec):
    latest = {}
    for row, meta in parsed_landed(landing, spec):
        if not passes(spec, row):
            continue
        rank = (meta["landed_at"], meta["file_name"], meta["line_number"])
        if row[0] not in latest or rank > latest[row[0]][0]:
            latest[row[0]] = (rank, row)
    return [r for r in snapshot(odd, spec) if r[0] not in latest] + [v[1] for v in latest.values()]


def test_quarterly_revenue_with_landed(spark, odd, landing):
    from decimal import ROUND_HALF_UP, Decimal

    orders = defaultdict(list)
    for o in upserted(odd, landing, t.ORDERS):
        orders[o[0]].append(o)
    products = defaultdict(list)
    for p in upserted(odd, landing, t.PRODUCTS):
        products[p[0]].append(p)
    cats = defaultdict(list)
    for c in snapshot(odd, t.CATEGORIES):
        cats[c[0]].append(c)
    lines = snapshot(odd, t.ORDER_ITEMS) + first_items(landing)
    groups = defaultdict(list)
    for li in lines:
        for o in orders.get(li[1], []):
            for p in products.get(li[2], []):
                for c in cats.get(p[1], []):
                    q = (o[1].month - 1) // 3 + 1
                    groups[(o[1].year, q, c[2].upper())].append(li[4])
    expected = {}
    for k, subs in groups.items():
        if any(math.isnan(s) for s in subs):
            expected[k] = "NaN"
        elif any(math.isinf(s) for s in subs):
            expected[k] = math.inf
        else:
            expected[k] = float(sum(Decimal(repr(s)) for s in subs).quantize(
                Decimal("0.01"), rounding=ROUND_HALF_UP))
    got = {(r.YEAR, r.TRIMESTER, r.CATEGORY_NAME): ("NaN" if math.isnan(r.TOTAL) else r.TOTAL)
           for r in catalog.quarterly_category_revenue_with_landed(spark, odd).collect()}
    assert got == expected


def test_customer_history(spark, odd, landing):
    snap = defaultdict(set)
    for r in snapshot(odd, t.CUSTOMER):
        snap[r[0]].add(r)
    landed = defaultdict(list)
    for row, meta in parsed_landed(landing, t.CUSTOMER):
        if passes(t.CUSTOMER, row):
            landed[row[0]].append(((meta["landed_at"], meta["file_name"], meta["line_number"]), row))
    expected = Counter()
    for cid in set(snap) | set(landed):
        versions = sorted(landed.get(cid, []))
        kept, prev = [], None
        for i, (rank, row) in enumerate(versions):
            repeat = (row == prev) if i > 0 else (snap.get(cid) == {row})
            if not repeat:
                kept.append((rank[0], row))
            prev = row
        first_from = kept[0][0] if kept else None
        for row in snap.get(cid, set()):
            expected[row + (None, first_from, first_from is None)] += 1
        for j, (start, row) in enumerate(kept):
            end = kept[j + 1][0] if j + 1 < len(kept) else None
            expected[row + (start, end, end is None)] += 1
    got = Counter(tuple(r) for r in catalog.customer_history_scd2(spark, odd).collect())
    assert got == expected


def test_frequent_product_sets(spark, odd):
    import itertools

    baskets = defaultdict(set)
    for row in snapshot(odd, t.ORDER_ITEMS):
        baskets[row[1]].add(row[2])
    n = len(baskets)
    expected = {}
    for k in range(1, 4):
        counts = Counter(c for b in baskets.values() for c in itertools.combinations(sorted(b), k))
        expected.update({c: (k, m) for c, m in counts.items() if m >= 0.005 * n})
    got = {tuple(r["items"]): (r["size"], r["orders"])
           for r in catalog.frequent_product_sets(spark, odd).collect()}
    assert {k: v for k, v in got.items() if v[0] <= 3} == expected
