"""Taking a faulty delivery back out of silver and the reports.

Only ids that the withdrawn files name are looked at: their rows are put
together again from the snapshot and the other merged files, and the reports
follow as they do after a delivery (see :mod:`retail_marts.incremental`).

``merged_files`` keeps listing the withdrawn files, so that later merges skip
them; ``gold_steps/withdrawn_files`` tells that they no longer count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables as t
from .functions import dates
from .incremental import FILES, STEPS, Changes, current_silver, is_current, rebuild, refresh_reports
from .jobs import Lake, publish
from .landed_jobs import LANDED_LINES, row_changes
from .operators import merge, quality
from .plans import reports
from .session import new_work_dir
from .sources.lake import remove_dir, table_exists
from .sources.landing import parse_landed

WITHDRAWN = "withdrawn_files"
TARGETS = {t.CUSTOMER: t.CUSTOMER.name, t.ORDER_ITEMS: LANDED_LINES, t.ORDERS: t.ORDERS.name, t.PRODUCTS: t.PRODUCTS.name}
RESULT = "table_name string, row_count long, rows_added long, rows_removed long"


def _listed(spark: SparkSession, lake: Lake, layer: str, name: str) -> DataFrame:
    """File names on a stored list, none if there is no list yet."""
    if table_exists(spark, lake.path(layer, name), lake.fmt):
        return lake.read(spark, layer, name)
    return spark.createDataFrame([], "file_name string")


def restored_rows(spec: t.TableSpec, snapshot: DataFrame, others: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``ids`` as the snapshot and the ``others`` (landed lines of files in force) give them.

    Landed order lines are apart from the snapshot's, as they first landed and with file and line.
    """
    landed = quality.clean(parse_landed(others, spec), spec).join(ids, spec.key, "left_semi")
    if spec is t.ORDER_ITEMS:
        return merge.pick_version(landed, spec.key, spec.columns, latest=False)
    return merge.upsert_latest(quality.clean(snapshot, spec).join(ids, spec.key, "left_semi"), landed, spec.key)


def withdraw_files(landing: DataFrame, snapshot: dict[str, DataFrame], lake: Lake, files: DataFrame) -> DataFrame:
    """Leave silver and the seven reports as if ``files`` (``file_name``) had never landed.

    ``landing`` holds the lines of all landed files and ``snapshot`` the raw
    tables that silver started from. Files that are withdrawn already are left
    out; without any others nothing is written. While a withdrawal runs, its
    files are off the list of those that the reports reflect, so after a stop half
    way the next run builds the reports from silver and repeats the rest.

    Returns (table_name, row_count, rows_added, rows_removed) for the four
    merged tables and the reports.
    """
    spark = landing.sparkSession
    gone = _listed(spark, lake, STEPS, WITHDRAWN)
    if not is_current(spark, lake):
        rebuild(spark, lake)
    work = new_work_dir(spark, "withdrawal")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    try:
        files = kept(files.select("file_name").distinct().join(gone, "file_name", "left_anti"), "files")
        before = current_silver(spark, lake)
        if files.isEmpty():
            counts = [(name, before[name].count(), 0, 0) for name in sorted(spec.name for spec in TARGETS)]
            counts += [(name, lake.read(spark, "gold", name).count(), 0, 0) for name in reports.STORED_NAMES.values()]
            return spark.createDataFrame(counts, RESULT)
        reflected = kept(lake.read(spark, STEPS, FILES).join(files, "file_name", "left_anti"), "reflected")
        publish(reflected, lake, STEPS, FILES)
        all_gone, ids, rows = gone.unionByName(files), {}, {}
        for spec, target in TARGETS.items():
            own = landing.where(F.col("entity") == spec.entity)
            lines = own.join(files, "file_name", "left_semi")
            merged = _listed(spark, lake, "merged_files", target)
            publish(merged.unionByName(lines.select("file_name")).distinct(), lake, "merged_files", target)
            ids[spec] = kept(quality.clean(parse_landed(lines, spec), spec).select(spec.key).distinct(), f"{target}-ids")
            others = own.join(merged, "file_name", "left_semi").join(all_gone, "file_name", "left_anti")
            now = kept(restored_rows(spec, snapshot[spec.name], others, ids[spec]), f"{target}-now")
            if not table_exists(spark, lake.path("silver", target), lake.fmt):
                rows[spec] = (now, now)  # no order line has landed yet
                continue
            stored = lake.read(spark, "silver", target)
            rows[spec] = (stored.join(ids[spec], spec.key, "left_semi"), now)
            publish(stored.join(ids[spec], spec.key, "left_anti").unionByName(now), lake, "silver", target)
        after = current_silver(spark, lake)
        order_ids = ids[t.ORDERS]
        for lines in rows[t.ORDER_ITEMS]:
            order_ids = order_ids.unionByName(lines.select(F.col("order_item_order_id").alias("order_id")))
        counts = []
        for spec, (was, now) in rows.items():
            changed = row_changes(was.select(*spec.columns), now.select(*spec.columns)).first()
            counts.append((spec.name, after[spec.name].count(), changed.rows_added, changed.rows_removed))
        counts += refresh_reports(spark, lake, Changes(kept(order_ids.distinct(), "order-ids"), ids[t.PRODUCTS],
                                                       ids[t.CUSTOMER], before, after))
        publish(all_gone, lake, STEPS, WITHDRAWN)
        publish(reflected.unionByName(files), lake, STEPS, FILES)
        return spark.createDataFrame(counts, RESULT)
    finally:
        remove_dir(spark, work)


def withdraw_day(landing: DataFrame, snapshot: dict[str, DataFrame], lake: Lake, day: dt.date) -> DataFrame:
    """Withdraw every file that landed on ``day`` (UTC); see :func:`withdraw_files`."""
    files = landing.where(dates.utc_date("landed_at") == F.lit(day)).select("file_name")
    return withdraw_files(landing, snapshot, lake, files)
