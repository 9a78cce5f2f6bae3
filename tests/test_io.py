"""Delimited parsing, restored landing files and lake overwrites."""

import csv
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from retail_marts import catalog
from retail_marts import tables as t
from retail_marts.sources import lake
from retail_marts.sources.landing import parse_landed, read_restored, restore_files
from retail_marts.sources.raw import LANDING_SCHEMA

# Made-up order lines covering the awkward cases of a delivered file.
ORDER_LINES = [
    "1|2024-11-29 00:00:00.0|564|CLOSED",
    "",
    "   ",
    "order_id|order_date|order_customer_id|order_status",
    "2|2024-02-30|5|x",
    "3|29/11/2024|5",
    "4|2024-11-29|5|A|extra",
    "5|n/a|abc|",
    "6|2024-11-29|5| sp ",
    '7|2024-11-29|"5"|"a|b"',
    "99999999999999999999|2024-01-01|1|y",
]


def brute_force_orders(lines):
    """Parse order lines the slow, obvious way."""
    out = []
    for line in lines:
        if not line.strip():
            continue
        fields = next(csv.reader(io.StringIO(line), delimiter="|", quotechar='"'))
        fields = (fields + [None] * 4)[:4]
        fields = [f if f != "" else None for f in fields]

        def as_long(v):
            try:
                n = int(v)
            except (TypeError, ValueError):
                return None
            return n if -2**63 <= n < 2**63 else None

        def as_date(v):
            m = re.match(r"^(\d{4})-(\d{2})-(\d{2})(?: .*)?$", v or "")
            if not m:
                return None
            try:
                return dt.date(int(m[1]), int(m[2]), int(m[3]))
            except ValueError:
                return None

        out.append((as_long(fields[0]), as_date(fields[1]), as_long(fields[2]), fields[3]))
    return out


def landing_df(spark, lines, entity="orders", name="landing/orders/a.csv"):
    ts = dt.datetime(2024, 12, 1, 10, 0, 0)
    return spark.createDataFrame(
        [(name, i + 1, entity, line, ts) for i, line in enumerate(lines)],
        "file_name string, line_number long, entity string, line string, landed_at timestamp")


def key(r):
    return tuple((x is not None, str(x)) for x in r)


def test_restored_files_parse_like_brute_force(spark, tmp_path):
    root = restore_files(landing_df(spark, ORDER_LINES), str(tmp_path / "src"))
    got = sorted((tuple(r) for r in read_restored(spark, root, t.ORDERS).collect()), key=key)
    assert got == sorted(brute_force_orders(ORDER_LINES), key=key)


def test_in_place_parse_equals_file_parse(spark, tmp_path):
    land = landing_df(spark, ORDER_LINES)
    root = restore_files(land, str(tmp_path / "src"))
    a = read_restored(spark, root, t.ORDERS, with_file_name=True)
    b = parse_landed(land, t.ORDERS).select(*t.ORDERS.columns, "file_name")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert {r.file_name for r in a.collect()} == {"landing/orders/a.csv"}


def test_checked_overwrite_refuses_new_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5).withColumn("v", F.lit("a"))
    lake.overwrite_table(df, path)
    lake.overwrite_table(df.where("id < 2"), path)
    with pytest.raises(lake.SchemaMismatchError):
        lake.overwrite_table(df.withColumnRenamed("id", "key"), path)
    assert lake.read_table(spark, path).count() == 2
    # Names compare without case.
    lake.overwrite_table(df.withColumnRenamed("id", "ID"), path)
    assert lake.read_table(spark, path).count() == 5


def test_replacing_overwrite_takes_new_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.overwrite_table(spark.range(3), path)
    lake.overwrite_table(spark.range(2).select(F.col("id").cast("string").alias("s")), path,
                         replace_schema=True)
    back = lake.read_table(spark, path)
    assert back.columns == ["s"] and back.count() == 2


def test_uncommitted_version_is_ignored(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.overwrite_table(spark.range(3), path)
    # A version folder without the commit marker, as a failed job leaves it.
    broken = tmp_path / "t" / lake.VERSIONS / ("9" * 20 + "-broken")
    broken.mkdir()
    (broken / "part-00000.parquet").write_bytes(b"not parquet")
    assert lake.read_table(spark, path).count() == 3


def test_delivered_files_are_read_by_position(spark, tmp_path):
    """Made-up landed lines: quotes, short and long rows, a header, a blank line and a bad date."""
    when = dt.datetime(2024, 12, 1)
    files = {"categories": ["1,10,Cleats", '2,10,"Rods, Reels"', "3,,", "x,10,Golf", "4|10|Hats"],
             "orders": ["order_id|order_date|order_customer_id|order_status", "1|2024-11-30 00:00:00.0|7|COMPLETE", "",
                        "2|2024-02-30|8|closed|more", "3|2024-12-01"]}
    landed = [(f"{entity}.csv", i, entity, line, when) for entity, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(landed, LANDING_SCHEMA).write.parquet(f"{tmp_path}/landing_lines.parquet")
    assert sorted(map(tuple, catalog.csv_scan_comma(spark, str(tmp_path)).collect()), key=str) == [
        (1, 10, "Cleats"), (2, 10, "Rods, Reels"), (3, None, None), (None, 10, "Golf"), (None, None, None)]
    assert sorted(map(tuple, catalog.csv_scan_pipe(spark, str(tmp_path)).collect()), key=str) == [
        (1, dt.date(2024, 11, 30), 7, "COMPLETE"), (2, None, 8, "closed"), (3, dt.date(2024, 12, 1), None, None),
        (None, None, None, "order_status")]


def test_pruning_keeps_the_current_version_and_those_of_other_runs(spark, tmp_path):
    path = str(tmp_path / "t")
    assert lake.prune_table(spark, path) == (0, 0)
    for n in (5, 4, 3):
        lake.overwrite_table(spark.range(n), path)
    with pytest.raises(Exception):  # a write that fails leaves a version that is no use to anyone
        lake.overwrite_table(spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    foreign = tmp_path / "t" / lake.VERSIONS / ("0" * 20 + "-earlier")
    foreign.mkdir()
    left, freed = lake.prune_table(spark, path)
    assert left == 2 and freed > 0 and foreign.exists()
    assert lake.read_table(spark, path).count() == 3
    assert lake.prune_table(spark, path) == (2, 0)
