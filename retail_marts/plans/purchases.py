"""When and how customers order again: bursts, waiting times, reach and sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions import text
from ..session import new_work_dir
from ..sources.lake import remove_dir


def purchase_bursts(orders: DataFrame, gap: int = 7) -> DataFrame:
    """Each customer's orders grouped into bursts, in which orders follow each other by at most ``gap`` days.

    Bursts are found on the customers' order dates, of which even a shared
    account has few. Orders then take the burst of their date.
    """
    mine = Window.partitionBy("order_customer_id").orderBy("order_date")
    new = F.coalesce(F.date_diff("order_date", F.lag("order_date").over(mine)) > gap, F.lit(True))
    days = (orders.select("order_customer_id", "order_date").distinct()
            .withColumn("_start", F.when(new, F.col("order_date")))
            .withColumn("burst_start", F.last("_start", ignorenulls=True).over(mine)).drop("_start"))
    placed = orders.select("order_customer_id", "order_date", "order_id").join(days, ["order_customer_id", "order_date"])
    once = (placed.groupBy("order_customer_id", "burst_start", "order_id").agg(F.max("order_date").alias("last")))
    return (once.groupBy(F.col("order_customer_id").alias("customer_id"), "burst_start")
            .agg(F.max("last").alias("burst_end"), F.count("*").alias("orders")))


def repeat_purchase_survival(orders: DataFrame, end: dt.date = dt.date(2024, 11, 30)) -> DataFrame:
    """How large a part of all customers hasn't ordered again by each number of days after the first order.

    A Kaplan-Meier estimate: customers who had not ordered again by ``end``
    count as waiting until then. Windows without a key run over one row per
    number of days.
    """
    mine = Window.partitionBy("order_customer_id").orderBy("order_date")
    waits = (orders.where(F.col("order_date") <= F.lit(end)).select("order_customer_id", "order_date").distinct()
             .withColumn("place", F.row_number().over(mine)).where("place <= 2")
             .groupBy("order_customer_id").agg(F.min("order_date").alias("first"), F.max("order_date").alias("next"))
             .withColumn("again", F.col("next") > F.col("first"))
             .select(F.date_diff(F.when(F.col("again"), F.col("next")).otherwise(F.lit(end)), "first").alias("days"), "again"))
    later = Window.orderBy(F.desc("days"))
    earlier = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (waits.groupBy("days").agg(F.count("*").alias("customers"), F.count_if("again").alias("reordered"))
            .withColumn("at_risk", F.sum("customers").over(later)).where("reordered > 0")
            .select("days", "at_risk", "reordered",
                    F.product(1 - F.col("reordered") / F.col("at_risk")).over(earlier).alias("still_waiting")))


def daily_reach(orders: DataFrame, precision: int = 14) -> DataFrame:
    """One sketch of the distinct customers per order date, of up to 2 ** ``precision`` bytes."""
    return orders.groupBy("order_date").agg(F.hll_sketch_agg("order_customer_id", precision).alias("customers"))


def reach_by_range(daily: DataFrame, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Distinct customers in the ranges of ``lengths`` days that end on each date, from daily sketches.

    Dates are cut into blocks as long as the range. A range is then the end of
    one block and the beginning of the next, and the sketches of all beginnings
    and ends are running unions: each day's sketch is merged a few times,
    however long the ranges are.
    """
    day = F.unix_date("order_date")
    ranges = daily.select("order_date", "customers", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    # The range's first date is a row of its own, since nobody may have ordered then.
    first = ranges.select(F.date_sub("order_date", F.col("days") - 1).alias("order_date"),
                          F.lit(None).cast("binary").alias("customers"), "days")
    blocks = (ranges.unionByName(first).groupBy("days", "order_date").agg(F.first("customers", ignorenulls=True).alias("customers"))
              .withColumn("block", F.floor(day / F.col("days"))))
    inside = Window.partitionBy("days", "block")
    upto = inside.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = inside.orderBy(F.desc("order_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def union(over: WindowSpec) -> Column:
        return F.when(F.count("customers").over(over) > 0, F.hll_union_agg("customers").over(over))

    parts = blocks.select("days", "order_date", F.col("customers").isNotNull().alias("ordered"),
                          union(upto).alias("upto"), union(since).alias("since"))
    ends = parts.where("ordered").select("days", F.col("order_date").alias("range_end"), "upto",
                                         F.date_sub("order_date", F.col("days") - 1).alias("order_date"))
    starts = parts.select("days", "order_date", "since")
    return ends.join(starts, ["days", "order_date"]).select(
        "range_end", "days", F.hll_sketch_estimate(F.coalesce(F.hll_union("upto", "since"), "upto")).alias("customers"))


def purchase_sequences(sales: DataFrame, share: float = 0.1) -> DataFrame:
    """Sequences of categories that at least ``share`` of the customers bought on ever later dates.

    ``sales`` has ``order_customer_id``, ``order_date`` and ``category_name``.
    Sequences grow one category at a time. For each customer who follows one, the
    earliest date on which it can be complete is kept, which is all that the
    next category needs. These dates lie in a work folder until the end, as
    columns that pack well. The counts are files too: Spark then knows how few
    sequences are left and needn't sort customers by them. Returns ``sequence``,
    ``length`` and ``customers``.
    """
    spark = sales.sparkSession
    work = new_work_dir(spark, "sequences")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    def frequent(followed: DataFrame) -> DataFrame:
        return followed.groupBy("sequence").agg(F.count("*").alias("customers")).where(F.col("customers") >= least)

    try:
        bought = kept(sales.groupBy("order_customer_id", text.category_label().alias("category"))
                      .agg(F.array_sort(F.collect_set("order_date")).alias("dates")), "steps/bought")
        least = share * bought.select("order_customer_id").distinct().count()
        followed = bought.select("order_customer_id", F.array("category").alias("sequence"), F.get("dates", F.lit(0)).alias("done"))
        found = kept(frequent(followed), "found-1")
        every, popular = found, found.select(F.get("sequence", F.lit(0)).alias("category"))
        bought = bought.join(popular, "category", "left_semi")
        length = 1
        while not found.isEmpty():
            length += 1
            later = F.get(F.filter("dates", lambda d: d > F.col("done")), F.lit(0))
            followed = kept(followed.join(found, "sequence", "left_semi").join(bought, "order_customer_id")
                            .select("order_customer_id", F.concat("sequence", F.array("category")).alias("sequence"), later.alias("done"))
                            .where("done is not null"), f"steps/followed-{length}")
            found = kept(frequent(followed), f"found-{length}")
            every = every.unionByName(found)
        return every.select("sequence", F.size("sequence").alias("length"), "customers")
    finally:
        remove_dir(spark, f"{work}/steps")
