"""Streaming jobs over delivered files.

Every job reads delivered files with a fixed schema, keeps its progress in
a checkpoint folder and writes through an exactly-once sink, so it can be
stopped after any micro-batch and restarted. ``replay_and_run`` drives a
job through a replay of the landing table: after each delivery batch the
query runs with an ``availableNow`` trigger and stops, and the next batch
starts it again from its checkpoint, which exercises a restart each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from .. import tables as t
from ..functions import dates, money, text
from ..functions.text import is_blank
from ..operators import quality
from ..operators.joins import product_dimension
from . import replay, sinks
from .state import first_versions, resolve_latest
from ..sources.lake import make_dirs
from ..sources.landing import parse_landed
from .sources import entity_file_stream, file_manifest, landing_stream


def replay_and_run(landing: DataFrame, work: str, batches: int,
                   start: Callable[[str], list[DataStreamWriter]], as_files: bool = True) -> None:
    """Deliver the landed files in ``batches`` and run the streams after each one.

    ``start(source_root)`` returns the configured writers (each with its
    own checkpoint); they are started with ``availableNow`` and awaited.
    """
    source = f"{work}/source"
    for _ in replay.deliveries(landing, source, batches, as_files):
        queries = [w.trigger(availableNow=True).start() for w in start(source)]
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


def _clean_stream(spark: SparkSession, source: str, spec: t.TableSpec,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Streamed landed rows of one entity, parsed, passing its silver rules.

    Keeps file_name, line_number and landed_at of every row.
    """
    return quality.clean(parse_landed(landing_stream(spark, source, files_per_trigger), spec), spec)


def landing_ingest(spark: SparkSession, landing: DataFrame, work: str, batches: int = 3) -> DataFrame:
    """Stream delivered order files into the bronze orders table, with each file's arrival time."""
    manifest = file_manifest(landing)
    out = f"{work}/bronze_orders"

    def start(source: str):
        rows = entity_file_stream(spark, source, t.ORDERS).join(manifest, "file_name")
        return [rows.select(*t.ORDERS.columns, "landed_at").writeStream.format("parquet")
                    .option("path", out).option("checkpointLocation", f"{work}/_checkpoints/orders")]

    replay_and_run(landing.where(F.col("entity") == t.ORDERS.entity), work, batches, start)
    return spark.read.schema(t.ORDERS.ddl + ", landed_at timestamp").parquet(out)


def incremental_bronze(spark: SparkSession, landing: DataFrame, work: str,
                       batches: int = 3) -> dict[str, DataFrame]:
    """Append each newly delivered file to its entity's bronze table, once.

    One file-source stream per entity; the stream's checkpoint records the
    files already loaded and the file sink's log makes every append
    exactly-once, so a stop after any batch loses and repeats nothing.
    Returns the six bronze tables, each with a ``file_name`` column.
    """
    def start(source: str):
        writers = []
        for spec in t.ALL:
            # An entity may not have delivered anything yet.
            make_dirs(spark, f"{source}/entity={spec.entity}")
            rows = entity_file_stream(spark, source, spec)
            writers.append(rows.writeStream.format("parquet")
                               .option("path", f"{work}/bronze/{spec.name}")
                               .option("checkpointLocation", f"{work}/_checkpoints/{spec.name}"))
        return writers

    replay_and_run(landing, work, batches, start)
    return {spec.name: spark.read.schema(spec.ddl + ", file_name string")
                            .parquet(f"{work}/bronze/{spec.name}") for spec in t.ALL}


def hourly_landing_volume(spark: SparkSession, landing: DataFrame, work: str, batches: int = 3,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Lines and files per entity and hour of arrival, blank lines left out.

    Each micro-batch stores its number of lines per delivered file and window.
    However the lines of a file are spread over micro-batches, these add up,
    and the file counts once.
    """
    table = f"{work}/hourly_parts"
    schema = "entity string, window_start timestamp, file_name string, lines long"

    def write(batch: DataFrame, batch_id: int) -> None:
        start = F.window("landed_at", "1 hour").start.alias("window_start")
        sinks.write_batch(batch.groupBy("entity", start, "file_name").agg(F.count(F.lit(1)).alias("lines")),
                          table, batch_id)

    def start(source: str):
        lines = landing_stream(spark, source, files_per_trigger).where(~is_blank("line"))
        return [lines.writeStream.foreachBatch(write)
                     .option("checkpointLocation", f"{work}/_checkpoints/hourly")]

    replay_and_run(landing, work, batches, start, as_files=False)
    files = (sinks.read_batches(spark, table, schema).groupBy("entity", "window_start", "file_name")
                  .agg(F.sum("lines").alias("lines")))
    return (files.groupBy("entity", "window_start")
                 .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"))
                 .select("entity", "window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "lines", "files"))


def _first_version_stream(spark: SparkSession, landing: DataFrame, work: str, batches: int,
                          spec: t.TableSpec, name: str, files_per_trigger: int | None = None,
                          on_change: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Run a stream keeping the first landed version of each key of ``spec``.

    Every micro-batch writes the first versions it changed into its own batch
    folder; the table of first versions is the last one written per key.
    ``on_change`` gets each batch's changes: new versions with ``sign`` 1 and,
    where an earlier row arrived late, the versions they replace with -1.
    """
    table = f"{work}/{name}_first"
    schema = spec.ddl + ", file_name string, line_number long, landed_at timestamp"

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.write_batch(batch, table, batch_id)
        if on_change is None:
            return
        changes = new.drop("replaces").withColumn("sign", F.lit(1))
        replaced = new.where("replaces").select(spec.key)
        if not replaced.isEmpty():  # only then are earlier versions read
            old = sinks.read_batches(spark, table, schema, before=batch_id).join(replaced, spec.key, "left_semi")
            changes = changes.unionByName(resolve_latest(old, spec.key).withColumn("sign", F.lit(-1)))
        on_change(changes, batch_id)

    def start(source: str):
        rows = _clean_stream(spark, source, spec, files_per_trigger).select(
            *spec.columns, "file_name", "line_number", "landed_at")
        return [first_versions(rows, spec.key).writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", f"{work}/_checkpoints/{name}")]

    replay_and_run(landing.where(F.col("entity") == spec.entity), work, batches, start,
                   as_files=False)
    return resolve_latest(sinks.read_batches(spark, table, schema), spec.key)


def first_version_orders(spark: SparkSession, landing: DataFrame, work: str,
                         batches: int = 3) -> DataFrame:
    """Streamed orders deduplicated by order id, keeping the first landed version."""
    kept = _first_version_stream(spark, landing, work, batches, t.ORDERS, "orders")
    return kept.select(*t.ORDERS.columns, "landed_at")


def stored_order_totals(spark: SparkSession, work: str) -> DataFrame:
    """Totals per order as of the last micro-batch: the sum of what each batch changed."""
    changes = sinks.read_batches(spark, f"{work}/order_totals", "order_id long, lines long, units long, "
                                 f"{money.CHANGE_COLUMNS}")
    return (changes.groupBy("order_id").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                                            money.changed_sum().alias("total"))
                   .where("lines > 0"))


def order_totals(spark: SparkSession, landing: DataFrame, work: str, batches: int = 3,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per order from streamed lines, each order line counted once.

    The stream keeps the first landed version of every order line. Each
    micro-batch stores by how much it changes the totals of the orders it
    touches, so its cost does not grow with the orders seen before.
    """
    def add(changes: DataFrame, batch_id: int) -> None:
        per_order = (changes.groupBy(F.col("order_item_order_id").alias("order_id"))
                            .agg(F.sum("sign").alias("lines"),
                                 F.sum(F.col("sign") * F.col("order_item_quantity").cast("long")).alias("units"),
                                 *money.change_parts("order_item_subtotal", "sign")))
        sinks.write_batch(per_order, f"{work}/order_totals", batch_id)

    _first_version_stream(spark, landing, work, batches, t.ORDER_ITEMS, "order_items", files_per_trigger, add)
    return stored_order_totals(spark, work)


def stored_category_units(spark: SparkSession, work: str) -> DataFrame:
    """Units and lines per category as of the last micro-batch."""
    changes = sinks.read_batches(spark, f"{work}/category_units", "CATEGORY_NAME string, units long, lines long")
    return (changes.groupBy("CATEGORY_NAME").agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"))
                   .where("lines > 0"))


def category_units(spark: SparkSession, landing: DataFrame, products: DataFrame,
                   categories: DataFrame, work: str, batches: int = 3,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Running units and lines per upper-cased category from streamed, deduplicated order lines.

    Each micro-batch adds up its changes per product, then meets the product
    and category tables, and stores by how much it changes each category.
    """
    dim = product_dimension(products, categories)

    def add(changes: DataFrame, batch_id: int) -> None:
        per_product = (changes.groupBy("order_item_product_id")
                              .agg(F.sum(F.col("sign") * F.col("order_item_quantity").cast("long")).alias("units"),
                                   F.sum("sign").alias("lines")))
        joined = per_product.join(dim, F.col("order_item_product_id") == F.col("product_id"))
        sinks.write_batch(joined.groupBy(text.category_label().alias("CATEGORY_NAME"))
                                .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines")),
                          f"{work}/category_units", batch_id)

    _first_version_stream(spark, landing, work, batches, t.ORDER_ITEMS, "order_items", files_per_trigger, add)
    return stored_category_units(spark, work)


def late_order_lines(spark: SparkSession, landing: DataFrame, work: str, batches: int = 3,
                     days: int = 7) -> DataFrame:
    """Streamed clean orders that landed more than ``days`` calendar days after their date."""
    out = f"{work}/late_orders"

    def start(source: str):
        rows = _clean_stream(spark, source, t.ORDERS)
        late = rows.withColumn("days_late", F.datediff(dates.utc_date("landed_at"), F.col("order_date")))
        return [late.where(F.col("days_late") > days)
                    .select("order_id", "order_date", "landed_at", "file_name", "days_late")
                    .writeStream.format("parquet").option("path", out)
                    .option("checkpointLocation", f"{work}/_checkpoints/late")]

    replay_and_run(landing.where(F.col("entity") == t.ORDERS.entity), work, batches, start,
                   as_files=False)
    return spark.read.schema("order_id long, order_date date, landed_at timestamp, "
                             "file_name string, days_late int").parquet(out)


def new_orders_daily(spark: SparkSession, landing: DataFrame, known_orders: DataFrame,
                     work: str, batches: int = 3) -> DataFrame:
    """Per order date, distinct streamed order ids that the stored orders table lacks."""
    table = f"{work}/new_order_ids"
    known = known_orders.select(F.col("order_id").alias("_known")).distinct()

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(known, F.col("order_id") == F.col("_known"), "left_anti")
        sinks.write_batch(fresh.select("order_date", "order_id").distinct(), table, batch_id)

    def start(source: str):
        rows = _clean_stream(spark, source, t.ORDERS)
        return [rows.writeStream.foreachBatch(write)
                    .option("checkpointLocation", f"{work}/_checkpoints/new_orders")]

    replay_and_run(landing.where(F.col("entity") == t.ORDERS.entity), work, batches, start,
                   as_files=False)
    ids = sinks.read_batches(spark, table, "order_date date, order_id long")
    return ids.groupBy("order_date").agg(F.count_distinct("order_id").alias("orders"))


def daily_revenue_watermarked(spark: SparkSession, landing: DataFrame, orders: DataFrame,
                              work: str, batches: int = 3, lateness: str = "3 days") -> DataFrame:
    """Daily revenue by order date from streamed lines, closing each day after ``lateness``.

    Lines join the static orders table for their order date, which is the
    event time. The watermark trails the latest order date seen by
    ``lateness``; a day's row is written once the watermark passes its end,
    and lines for a day already closed are dropped, as append mode does.
    """
    out = f"{work}/daily_revenue"
    order_dates = orders.select(F.col("order_id").alias("_oid"), "order_date").distinct()

    def start(source: str):
        rows = _clean_stream(spark, source, t.ORDER_ITEMS)
        dated = (rows.join(order_dates, F.col("order_item_order_id") == F.col("_oid"))
                     .withColumn("event_time", dates.utc_midnight("order_date"))
                     .withWatermark("event_time", lateness))
        daily = (dated.groupBy(F.window("event_time", "1 day"))
                      .agg(F.count(F.lit(1)).alias("lines"),
                           *money.money_parts("order_item_subtotal"))
                      .select(dates.utc_date(F.col("window.start")).alias("order_date"), "lines",
                              money.finish_money().alias("revenue")))
        return [daily.writeStream.outputMode("append").format("parquet").option("path", out)
                     .option("checkpointLocation", f"{work}/_checkpoints/daily_revenue")]

    replay_and_run(landing.where(F.col("entity") == t.ORDER_ITEMS.entity), work, batches, start,
                   as_files=False)
    return spark.read.schema("order_date date, lines long, revenue double").parquet(out)
