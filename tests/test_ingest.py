"""Ingestion of real landed files against a brute-force parser written with the csv module."""

import csv
import datetime as dt
import io
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from retail_marts import catalog
from retail_marts import tables as t


def parse_long(v, bits=64):
    if v is None or not re.fullmatch(r"[+-]?\d+", v):
        return None
    n = int(v)
    return n if -2 ** (bits - 1) <= n < 2 ** (bits - 1) else None


def parse_double(v):
    if v is None:
        return None
    try:
        return float(v)
    except ValueError:
        return None


def parse_date(v):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})( .*)?", v or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


CONVERT = {"bigint": parse_long, "int": lambda v: parse_long(v, 32), "double": parse_double,
           "date": parse_date, "string": lambda v: v}


def brute_force(lines, spec):
    out = []
    types = [f.dataType.simpleString() for f in spec.schema.fields]
    for line in lines:
        if not line.strip():
            continue
        fields = next(csv.reader(io.StringIO(line), delimiter=spec.sep, quotechar='"'))
        fields = (fields + [None] * len(types))[:len(types)]
        out.append(tuple(CONVERT[ty](f if f != "" else None) for ty, f in zip(types, fields)))
    return out


def norm(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("spec", list(t.ALL), ids=lambda s: s.name)
def test_ingest_matches_brute_force(spark, data_root, folder, spec):
    data_dir = f"{data_root}/{folder}"
    landing = pq.read_table(f"{data_dir}/landing_lines.parquet").to_pylist()
    lines = [r["line"] for r in landing if r["entity"] == spec.entity]
    expected = Counter(norm(r) for r in brute_force(lines, spec))
    got = Counter(norm(tuple(r)) for r in getattr(catalog, f"ingest_{spec.name}")(spark, data_dir).collect())
    assert got == expected


@pytest.mark.parametrize("spec", list(t.ALL), ids=lambda s: s.name)
def test_in_place_parse_matches_brute_force(spark, data_root, spec):
    from retail_marts.sources import raw
    from retail_marts.sources.landing import parse_landed

    data_dir = f"{data_root}/odd"
    landing = pq.read_table(f"{data_dir}/landing_lines.parquet").to_pylist()
    lines = [r["line"] for r in landing if r["entity"] == spec.entity]
    expected = Counter(norm(r) for r in brute_force(lines, spec))
    parsed = parse_landed(raw.load_landing(spark, data_dir), spec).select(*spec.columns)
    assert Counter(norm(tuple(r)) for r in parsed.collect()) == expected
