"""Models on the sf0.01 tables: held-out quality and output shape."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_marts import catalog
from retail_marts import tables as t
from retail_marts.operators import quality
from retail_marts.sources import raw


@pytest.fixture(scope="module")
def clean(spark, sf_medium):
    return {s.name: quality.clean(raw.load_raw(spark, sf_medium, s), s) for s in t.ALL}


def test_forecast_three_months_per_category(spark, sf_medium):
    fc = catalog.monthly_revenue_forecast(spark, sf_medium)
    per = fc.groupBy("CATEGORY_NAME").agg(F.count(F.lit(1)).alias("n"))
    assert per.where(F.col("n") != 3).count() == 0
    assert fc.where(F.col("forecast_revenue") < 0).count() == 0
    periods = sorted(r.PERIOD for r in fc.select("PERIOD").distinct().collect())
    months = [int(p[:4]) * 12 + int(p[4:]) for p in periods]
    assert len(months) == 3 and months[2] - months[0] == 2
