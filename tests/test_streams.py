"""Streams replayed over a small landing table equal their batch formulations."""

import pytest
from pyspark.sql import functions as F

from retail_marts import tables as t
from retail_marts.sources.landing import parse_landed
from retail_marts.streaming import jobs

from .landing_data import SCHEMA, at, landing_rows


@pytest.fixture(scope="module")
def landing(spark):
    return spark.createDataFrame(landing_rows(), SCHEMA)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_ingest_keeps_every_line_once(spark, landing, tmp_path):
    got = jobs.landing_ingest(spark, landing, str(tmp_path), batches=2)
    expected = parse_landed(landing, t.ORDERS).select(*t.ORDERS.columns, "landed_at")
    assert same_rows(got, expected)


def test_incremental_bronze_equals_full_parse(spark, landing, tmp_path):
    tables = jobs.incremental_bronze(spark, landing, str(tmp_path), batches=3)
    for spec in (t.ORDERS, t.ORDER_ITEMS, t.CUSTOMER):
        expected = parse_landed(landing, spec).select(*spec.columns, "file_name")
        assert same_rows(tables[spec.name].select(*spec.columns, "file_name"), expected)


def test_first_version_orders(spark, landing, tmp_path):
    got = jobs.first_version_orders(spark, landing, str(tmp_path), batches=2)
    status = {r.order_id: r.order_status for r in got.collect()}
    assert status == {1: "PENDING", 2: "COMPLETE", 5: "PENDING"}


def test_hourly_volume(spark, landing, tmp_path):
    got = jobs.hourly_landing_volume(spark, landing, str(tmp_path), batches=3)
    rows = {(r.entity, r.window_start): (r.lines, r.files) for r in got.collect()}
    assert rows[("orders", at(0))] == (5, 1)
    assert rows[("order_items", at(1))] == (5, 1)
    assert rows[("orders", at(29))] == (4, 1)
    assert sum(v[0] for v in rows.values()) == landing.where(F.trim("line") != "").count()


def by_columns(df):
    return sorted((tuple("NaN" if x != x else x for x in r) for r in df.collect()), key=str)


def test_results_do_not_depend_on_the_size_of_micro_batches(spark, landing, tmp_path):
    # Made-up products and categories; one Parquet file per trigger.
    products = spark.createDataFrame([(7, 1), (8, 2)], "product_id long, product_category_id long")
    categories = spark.createDataFrame([(1, "boots"), (2, "hats")], "category_id long, category_name string")
    scattered = landing.repartition(7)
    for name, *dims in [("hourly_landing_volume",), ("order_totals",), ("category_units", products, categories)]:
        job = getattr(jobs, name)
        whole = job(spark, landing, *dims, str(tmp_path / f"{name}-a"), batches=1)
        parts = job(spark, scattered, *dims, str(tmp_path / f"{name}-b"), batches=2, files_per_trigger=1)
        assert by_columns(whole) == by_columns(parts)


def test_totals_are_right_after_every_delivery_even_if_an_earlier_row_comes_late(spark, landing, tmp_path):
    """Line 100 first arrives as it landed second (3 units), then as it landed first (2 units)."""
    seen = []
    lines = landing.where("entity = 'order_items'")
    late = lines.where("file_name like '%i2%'").withColumn("landed_at", F.lit(at(0)))
    swapped = lines.where("file_name like '%i1%'").withColumn("landed_at", F.lit(at(1))).unionByName(late)
    # The delivery order follows landed_at; the stream sees the true arrival times.
    true_time = F.when(F.col("file_name").like("%i1%"), F.lit(at(1))).otherwise(F.lit(at(30)))
    original = jobs.landing_stream

    def stream(session, source, files=None):
        if (tmp_path / "order_totals").exists():
            seen.append({r.order_id: r.units for r in jobs.stored_order_totals(spark, str(tmp_path)).collect()})
        return original(session, source, files).withColumn("landed_at", true_time)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "landing_stream", stream)
        last = jobs.order_totals(spark, swapped, str(tmp_path), batches=2)
    assert seen == [{1: 3, 5: 1}]
    assert {r.order_id: r.units for r in last.collect()} == {1: 2, 2: 1, 5: 2}


def test_new_and_late_orders(spark, landing, tmp_path):
    known = spark.createDataFrame([(1, None, 10, "X")], t.ORDERS.ddl).where("order_id = 1")
    new = jobs.new_orders_daily(spark, landing, known, str(tmp_path / "a"), batches=2)
    assert sorted((str(r.order_date), r.orders) for r in new.collect()) == [
        ("2024-11-30", 1), ("2024-12-01", 1)]
    late = jobs.late_order_lines(spark, landing, str(tmp_path / "b"), batches=2)
    assert sorted((r.order_id, r.days_late) for r in late.collect()) == [
        (1, 11), (1, 11), (1, 12)]
