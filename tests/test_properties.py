"""Properties of the rules and reports, and the shape of their physical plans."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retail_marts import catalog, jobs
from retail_marts import tables as t
from retail_marts.operators import joins, quality
from retail_marts.plans import reports
from retail_marts.sources import raw
from retail_marts.sources.jdbc import JdbcTarget
from retail_marts.sources.lake import table_exists

amount = st.one_of(st.none(), st.sampled_from([0.0, -1.0, float("nan"), float("inf")]),
                   st.floats(min_value=-10, max_value=1000, allow_nan=False))
line = st.tuples(st.one_of(st.none(), st.integers(1, 50)), st.one_of(st.none(), st.integers(1, 9)),
                 st.one_of(st.none(), st.integers(1, 9)),
                 st.one_of(st.none(), st.integers(-2, 5)), amount, amount)


@settings(max_examples=15, deadline=None)
@given(st.lists(line, max_size=25))
def test_cleaning_is_idempotent_and_partitions_the_input(spark, rows):
    df = spark.createDataFrame(rows, t.ORDER_ITEMS.ddl)
    once = quality.clean(df, t.ORDER_ITEMS)
    twice = quality.clean(once, t.ORDER_ITEMS)
    rejected = quality.quarantine(df, t.ORDER_ITEMS)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.count() + rejected.count() == len(rows)
    assert rejected.where(F.size("failed_rules") == 0).count() == 0


@pytest.fixture(scope="module")
def silver(spark, sf_small):
    return {s.name: quality.clean(raw.load_raw(spark, sf_small, s), s) for s in t.ALL}


def test_results_ignore_partitioning(silver):
    def quarterly(tables):
        dated = joins.dated_lines(tables["order_items"], tables["orders"])
        dim = joins.product_dimension(tables["products"], tables["categories"])
        return reports.quarterly_category_revenue_from(reports.daily_product_totals(dated), dim)

    a = quarterly(silver)
    b = quarterly({k: v.repartition(7, F.rand(3)) for k, v in silver.items()})
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_orders_per_customer_counts_every_joined_row(silver):
    report = reports.orders_per_customer(silver["orders"], silver["customer"])
    joined = silver["orders"].join(silver["customer"],
                                   F.col("order_customer_id") == F.col("customer_id"))
    assert report.agg(F.sum("Q_ORDER")).first()[0] == joined.count()


def test_monthly_units_sum_to_the_sales_lines(silver):
    dated = joins.dated_lines(silver["order_items"], silver["orders"])
    dim = joins.product_dimension(silver["products"], silver["categories"])
    report = reports.monthly_category_units_from(reports.daily_product_totals(dated), dim)
    sales = joins.sales_lines(silver["order_items"], silver["orders"], silver["products"],
                              silver["categories"])
    assert (report.agg(F.sum("Q_ITEM")).first()[0]
            == sales.agg(F.sum("order_item_quantity")).first()[0])


def plan_of(df):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_status_filter_reaches_the_orders_scan(spark, sf_small):
    plan = plan_of(catalog.large_canceled_orders(spark, sf_small))
    assert "EqualTo(order_status,CANCELED)" in plan


def test_sink_error_stops_the_job_after_the_lake_write(spark, sf_small, tmp_path):
    lake = jobs.Lake(str(tmp_path / "lake"))
    bronze = raw.load_all_raw(spark, sf_small)
    # No driver is registered for this made-up URL, so the database write fails at once.
    target = JdbcTarget("jdbc:unknown-engine://nowhere/shop", {"user": "u", "password": "p"})
    with pytest.raises(Exception):
        jobs.run_silver(spark, bronze, lake, jdbc=target)
    assert table_exists(spark, lake.path("silver", "categories"))
    assert not table_exists(spark, lake.path("silver", "customer"))
    assert "password" not in repr(target)
