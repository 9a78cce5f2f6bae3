"""Alerts on orders for which something has not happened in time.

The clock of these streams is the arrival time of the latest landed line of
any kind. Every micro-batch moves it on and stores, in one write, both what is
overdue by then and what the next batch still has to wait for. A wait is
decided by the one batch that moves the clock past its deadline, so an alert is
written once, however often files are resent or the stream restarts. A batch
that is repeated after a failure replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables as t
from ..operators import quality
from ..sources.delimited import parse_line
from ..sources.lake import make_dirs
from ..sources.landing import parse_landed
from . import sinks
from .jobs import replay_and_run
from .sources import landing_stream
from .state import ORDER

DAY = 24 * 60 * 60 * 1_000_000  # in microseconds
CLOSING_STATUSES = ("COMPLETE", "CLOSED", "CANCELED")


def _move_clock(latest: DataFrame, work: str, batch_id: int) -> tuple[Column, Column]:
    """The clock before and after a batch, in microseconds.

    ``latest`` has one row with the batch's latest arrival time. Before the
    first batch the clock stands before every deadline.
    """
    table, spark = f"{work}/clock", latest.sparkSession
    sinks.write_batch(latest.toDF("latest"), table, batch_id)
    clock = F.unix_micros("latest")
    before, now = (sinks.read_batches(spark, table, "latest timestamp", before=batch_id + 1)
                   .agg(F.max(F.when(F.col("batch_id") < batch_id, clock)), F.max(clock)).first())
    least = -(1 << 63)
    return F.lit(least if before is None else before), F.lit(least if now is None else now)


def _left_by_last_batch(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    make_dirs(spark, table)  # the first batch finds nothing
    return sinks.read_batches(spark, table, schema).where(F.col("batch_id") == batch_id - 1).drop("batch_id")


def stuck_orders(spark: SparkSession, landing: DataFrame, work: str, batches: int = 3, days: int = 14,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Orders that kept one open status for more than ``days`` days: order_id, order_status, since.

    A period starts with an order's first row or a changed status (null is a
    status too) and lasts until the next change. Between batches only the
    current period of each order that isn't closed is kept.
    """
    table = f"{work}/periods"
    schema = ("order_id long, order_status string, landed_at timestamp, file_name string, line_number long, "
              "ongoing boolean, stuck boolean")
    columns = ["order_id", "order_status", *ORDER]
    mine = Window.partitionBy("order_id").orderBy(*ORDER)
    changed = F.lag("landed_at").over(mine).isNull() | ~F.lag("order_status").over(mine).eqNullSafe(F.col("order_status"))
    is_open = ~F.coalesce(F.col("order_status").isin(*CLOSING_STATUSES), F.lit(False))

    def write(batch: DataFrame, batch_id: int) -> None:
        before, now = _move_clock(batch.agg(F.max("landed_at")), work, batch_id)
        rows = quality.clean(parse_landed(batch, t.ORDERS), t.ORDERS).select(*columns)
        waiting = _left_by_last_batch(spark, table, schema, batch_id).where("ongoing").select(*columns)
        deadline = F.unix_micros("landed_at") + days * DAY
        periods = (rows.unionByName(waiting).withColumn("_starts", changed).where("_starts")
                   .withColumn("_until", F.unix_micros(F.lead("landed_at").over(mine))).where(is_open)
                   .select(*columns, F.col("_until").isNull().alias("ongoing"),
                           ((deadline >= before) & (deadline < F.coalesce("_until", now))).alias("stuck")))
        sinks.write_batch(periods.where("ongoing or stuck"), table, batch_id)

    def start(source: str):
        return [landing_stream(spark, source, files_per_trigger).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{work}/_checkpoints/stuck_orders")]

    replay_and_run(landing, work, batches, start, as_files=False)
    return (sinks.read_batches(spark, table, schema).where("stuck")
            .select("order_id", "order_status", F.col("landed_at").alias("since")))


def orders_without_lines(spark: SparkSession, landing: DataFrame, known_orders: DataFrame, work: str,
                         batches: int = 3, days: int = 7, files_per_trigger: int | None = None) -> DataFrame:
    """New orders of which no line landed within ``days`` days after the order's own first row.

    The state store keeps, per order id, the first landed order row and the
    arrival of its first line, whichever comes first. Orders among
    ``known_orders`` are left out. Between batches only the orders that still
    have time are kept.
    """
    table = f"{work}/waiting"
    columns = [*t.ORDERS.columns, "landed_at"]
    schema = f"{t.ORDERS.ddl}, landed_at timestamp, overdue boolean"
    deadline = F.unix_micros("landed_at") + days * DAY

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.write_batch(batch, f"{work}/first_rows", batch_id)
        before, now = _move_clock(new.agg(F.max("latest")), work, batch_id)
        waiting = _left_by_last_batch(spark, table, schema, batch_id).where("not overdue").select(*columns)
        in_time = F.coalesce(F.unix_micros("first_line") <= deadline, F.lit(False))
        fresh = (new.select("first_order.*", "first_line").where(F.col("order_id").isNotNull() & (deadline >= before))
                 .where(~in_time).select(*columns)
                 .join(known_orders.select("order_id"), "order_id", "left_anti"))
        unchanged = waiting.join(new.select(F.col("key").alias("order_id")), "order_id", "left_anti")
        sinks.write_batch(unchanged.unionByName(fresh).withColumn("overdue", deadline < now), table, batch_id)

    def start(source: str):
        lines = landing_stream(spark, source, files_per_trigger)
        parsed = lines.select(*ORDER, *[F.when(F.col("entity") == s.entity, parse_line(F.col("line"), s)).alias(s.name)
                                        for s in (t.ORDERS, t.ORDER_ITEMS)])
        rows = parsed.select(*ORDER, f"{t.ORDERS.name}.*", f"{t.ORDER_ITEMS.name}.*")
        is_order, is_line = quality.all_rules(t.ORDERS), quality.all_rules(t.ORDER_ITEMS)
        # Lines of other kinds only move the clock; they share the null key, as one row per task.
        key = F.when(is_order, F.col("order_id")).when(is_line, F.col("order_item_order_id"))
        first = F.min_by(F.struct(*columns), F.when(is_order, F.struct(*ORDER)))
        kept = rows.groupBy(key.alias("key")).agg(first.alias("first_order"),
                                                  F.min(F.when(is_line, F.col("landed_at"))).alias("first_line"),
                                                  F.max("landed_at").alias("latest"))
        return [kept.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", f"{work}/_checkpoints/orders_without_lines")]

    replay_and_run(landing, work, batches, start, as_files=False)
    return sinks.read_batches(spark, table, schema).where("overdue").select(*columns)
