"""What landed files change: order statuses and published revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, money
from ..operators import joins
from . import reports


def order_status_transitions(orders: DataFrame, landed: DataFrame) -> DataFrame:
    """Each change of an order's status that landed rows bring, with the days it took.

    An order starts with the distinct (status, date) pairs of its ``orders``
    rows. A landed row with another status ends all of them and holds from
    its landing date on. Rows that repeat the held status change nothing, so
    only an order's first landed row has to look at the starting pairs, and
    every later one compares with the row before it. Null is a status.
    """
    pairs = orders.select("order_id", F.col("order_status").alias("held_status"),
                          F.col("order_date").alias("held_date")).distinct()
    # A struct orders and compares null statuses like any other.
    status = F.struct(F.col("held_status").alias("s"))
    start = pairs.groupBy("order_id").agg(F.min(status).alias("low"), F.max(status).alias("high"))
    order = Window.partitionBy("order_id").orderBy("landed_at", "file_name", "line_number")
    new = F.struct(F.col("order_status").alias("s"))
    first = F.row_number().over(order) == 1
    differs = F.when(first, F.col("low").isNull() | (F.col("low") != new) | (F.col("high") != new)).otherwise(
        ~F.lag("order_status").over(order).eqNullSafe(F.col("order_status")))
    landing_date = dates.utc_date("landed_at")
    # Where the held status came from: the last row that set one, if any did.
    set_rows = (landed.select("order_id", "order_status", "landed_at", "file_name", "line_number")
                .join(start, "order_id", "left").withColumn("sets", differs)
                .withColumn("previous", F.lag("order_status").over(order))
                .withColumn("since", F.last(F.when(F.col("sets"), landing_date), ignorenulls=True).over(
                    order.rowsBetween(Window.unboundedPreceding, -1)))
                .where("sets"))

    def result(rows: DataFrame, previous: str, since: str) -> DataFrame:
        return rows.select("order_id", F.col(previous).alias("previous_status"),
                           F.col("order_status").alias("new_status"), F.col("landed_at").alias("changed_at"),
                           F.datediff(landing_date, F.col(since)).alias("days_between"))

    later = result(set_rows.where("since is not null"), "previous", "since")
    from_start = (set_rows.where("since is null").join(pairs, "order_id")
                  .where(~F.col("held_status").eqNullSafe(F.col("order_status"))))
    return later.unionByName(result(from_start, "held_status", "held_date"))


def revenue_restatement(published: tuple[DataFrame, DataFrame, DataFrame],
                        revised: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Revenue per quarter as published and as it would be now, and the difference.

    Both arguments are (order lines, orders, product dimension). Lines without
    a finite subtotal are left out. A quarter that only one side has counts as
    0 on the other.
    """
    def quarters(lines: DataFrame, orders: DataFrame, dim: DataFrame, name: str) -> DataFrame:
        dated = joins.dated_lines(lines.where(money.is_finite("order_item_subtotal")), orders)
        return reports.quarterly_revenue_from(reports.daily_product_totals(dated), dim).withColumnRenamed("TOTAL", name)

    both = quarters(*published, "published").join(quarters(*revised, "revised"), ["YEAR", "TRIMESTER"], "full")
    return (both.fillna(0.0, ["published", "revised"])
            .withColumn("change", money.round_half_away(F.col("revised") - F.col("published"))))
