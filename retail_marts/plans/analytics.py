"""Analyses beyond the stored reports, on the same cleaned tables.

They answer follow-up questions the stored reports raise: where revenue
comes from (departments, states, products, customers), what the cleaning
and the joins silently lose (orphans, orders without lines, repeated keys)
and how orders evolve over time (statuses, cancellations, cohorts, trends).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, money, text
from ..operators.skew import salted_join
from ..operators.topk import top_k_per_group
from ..tables import TableSpec


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats: all columns equal, null equal to null, NaN equal to NaN.

    Spark's distinct compares grouping keys with NaN normalised, so this is
    one hash aggregate with a map-side pre-pass; repeats collapse before
    the shuffle.
    """
    return df.dropDuplicates()


def department_monthly_revenue(sales: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders per month and department name.

    ``sales`` must carry ``category_department_id``. An order counts at its
    first line of each month and department, found by sorting the lines of one
    order, so that no task holds a table of orders in memory.
    """
    d = departments.select("department_id", "department_name")
    lines = (sales.select("order_id", dates.period("order_date").alias("PERIOD"), "category_department_id",
                          "order_item_quantity", "order_item_subtotal")
             .join(d, F.col("category_department_id") == F.col("department_id"), "inner"))
    of_order = Window.partitionBy("order_id", "PERIOD", "department_name").orderBy("order_id")
    return (lines.withColumn("nth", F.row_number().over(of_order))
                 .groupBy("PERIOD", "department_name")
                 .agg(*money.money_parts("order_item_subtotal"),
                      F.sum("order_item_quantity").cast("long").alias("units"),
                      F.count_if(F.col("nth") == 1).alias("orders"))
                 .select("PERIOD", "department_name", money.finish_money().alias("revenue"),
                         "units", "orders"))


def category_quarter_revenue_share(sales: DataFrame) -> DataFrame:
    """Each upper-cased category's revenue and share of its calendar quarter.

    Non-finite subtotals are left out. The per-quarter total is a window
    over the already aggregated groups, a few dozen rows per quarter.
    """
    groups = (sales.where(money.is_finite("order_item_subtotal"))
                   .groupBy(F.year("order_date").alias("YEAR"),
                            F.quarter("order_date").alias("TRIMESTER"),
                            text.category_label().alias("CATEGORY_NAME"))
                   .agg(money.exact_sum("order_item_subtotal").alias("exact"),
                        money.large_sum("order_item_subtotal").alias("large")))
    quarter = Window.partitionBy("YEAR", "TRIMESTER")
    whole = money.total(F.sum("exact").over(quarter), F.sum("large").over(quarter), None)
    return groups.select(
        "YEAR", "TRIMESTER", "CATEGORY_NAME",
        money.total(F.col("exact"), F.col("large")).alias("revenue"),
        (money.total(F.col("exact"), F.col("large"), None) / whole).alias("share"))


def customer_order_summary(orders: DataFrame, order_items: DataFrame,
                           finite_only: bool = False) -> DataFrame:
    """Per ordering customer: orders, lines, units, revenue, first and last order date.

    Lines are totalled per order first, then attached to each distinct
    (customer, order) pair, so a repeated orders row does not count its
    lines twice and a hot customer meets pre-aggregated rows only. As pairs
    are distinct already, counting them counts the customer's orders.
    """
    li = order_items.where(money.is_finite("order_item_subtotal")) if finite_only else order_items
    per_order = (li.groupBy(F.col("order_item_order_id").alias("oid"))
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum("order_item_quantity").alias("units"),
                        *money.money_parts("order_item_subtotal")))
    pairs = (orders.groupBy(F.col("order_customer_id").alias("customer_id"), "order_id")
                   .agg(F.min("order_date").alias("first_order"),
                        F.max("order_date").alias("last_order")))
    joined = pairs.join(per_order, pairs.order_id == per_order.oid, "left")
    summary = (joined.groupBy("customer_id")
                     .agg(F.count("order_id").alias("orders"),
                          F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                          F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                          *money.merge_money_parts(),
                          F.min("first_order").alias("first_order"),
                          F.max("last_order").alias("last_order")))
    revenue = F.coalesce(money.finish_money(), F.lit(0.0))
    return summary.select("customer_id", "orders", "lines", "units", revenue.alias("revenue"),
                          "first_order", "last_order",
                          F.struct(F.coalesce(money.total(F.col("m_exact"), F.col("m_large"), None), F.lit(0.0)).alias("total"),
                                   F.coalesce("m_exact", F.lit(0).cast(money.EXACT)).alias("exact"))
                          .alias("_exact"))


def top_customers_by_revenue(orders: DataFrame, order_items: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest exact revenue, ties by smaller id.

    A global ordered limit keeps the top ``k`` per partition before merging,
    so only ``k`` rows per task move.
    """
    summary = customer_order_summary(orders, order_items, finite_only=True)
    top = (summary.withColumnRenamed("_exact", "_key")
                  .orderBy(F.col("_key").desc(), F.col("customer_id").asc())
                  .limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("_key").desc(), F.col("customer_id").asc())))
    return ranked.select("rank", "customer_id", "orders", "revenue")


def state_yearly_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer state and order year.

    ``sales`` must carry ``order_customer_id``. Lines are pre-summed per
    (customer, year, order) before the customer join.
    """
    per_order = (sales.groupBy("order_customer_id", F.year("order_date").alias("YEAR"), "order_id")
                      .agg(*money.money_parts("order_item_subtotal")))
    c = customers.select("customer_id", "customer_state")
    joined = salted_join(per_order, c, "order_customer_id", "customer_id", "order_id")
    return (joined.groupBy("customer_state", "YEAR")
                  .agg(*money.merge_money_parts(), F.count_distinct("order_id").alias("orders"))
                  .select("customer_state", "YEAR", money.finish_money().alias("revenue"),
                          "orders"))


def order_status_monthly(orders: DataFrame) -> DataFrame:
    """Orders per month and status as written; null is its own status."""
    return (orders.groupBy(dates.period("order_date").alias("PERIOD"), "order_status")
                  .agg(F.count(F.lit(1)).alias("orders")))


def monthly_cancellation_rate(orders: DataFrame, status: str = "CANCELED") -> DataFrame:
    """Share of each month's distinct order rows whose status is exactly ``status``."""
    return (dedupe_rows(orders)
            .groupBy(dates.period("order_date").alias("PERIOD"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("order_status") == status).alias("canceled"))
            .withColumn("rate", F.col("canceled") / F.col("orders")))


def product_sales_summary(order_items: DataFrame) -> DataFrame:
    """Per product id on the lines: lines, units, distinct orders and revenue."""
    return (order_items.groupBy(F.col("order_item_product_id").alias("product_id"))
                       .agg(F.count(F.lit(1)).alias("lines"),
                            F.sum("order_item_quantity").cast("long").alias("units"),
                            F.count_distinct("order_item_order_id").alias("orders"),
                            money.money_sum("order_item_subtotal").alias("revenue")))


def top_products_per_category(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest exact revenue in each upper-cased category."""
    per_product = (sales.where(money.is_finite("order_item_subtotal"))
                        .groupBy(text.category_label().alias("CATEGORY_NAME"), "product_id")
                        .agg(money.exact_sum("order_item_subtotal").alias("exact"),
                             money.large_sum("order_item_subtotal").alias("large")))
    top = top_k_per_group(per_product, ["CATEGORY_NAME"],
                          [money.total(F.col("exact"), F.col("large"), None).desc(), F.col("exact").desc(),
                           F.col("product_id").asc()], k, "product_id")
    return top.select("CATEGORY_NAME", F.col("rank").cast("int").alias("rank"), "product_id",
                      money.total(F.col("exact"), F.col("large")).alias("revenue"))


def subtotal_mismatch_lines(order_items: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines whose subtotal differs from quantity times price by more than ``tolerance``."""
    expected = F.col("order_item_quantity") * F.col("order_item_product_price")
    return (order_items.where(money.is_finite("order_item_subtotal")
                              & money.is_finite("order_item_product_price"))
                       .select("order_item_id", "order_item_order_id", "order_item_quantity",
                               "order_item_product_price", "order_item_subtotal",
                               expected.alias("expected"))
                       .withColumn("difference", F.col("order_item_subtotal") - F.col("expected"))
                       .where(F.abs("difference") > tolerance))


def orphan_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order or product is missing from the cleaned tables.

    Each side is reduced to its distinct ids before the outer joins, so a
    repeated key never multiplies lines.
    """
    order_ids = orders.select(F.col("order_id").alias("known_order")).distinct()
    product_ids = products.select(F.col("product_id").alias("known_product")).distinct()
    li = order_items.select("order_item_id", "order_item_order_id", "order_item_product_id")
    with_product = salted_join(li, product_ids, "order_item_product_id", "known_product", "order_item_order_id",
                               how="left")
    flagged = (with_product.join(order_ids, F.col("order_item_order_id") == F.col("known_order"), "left")
                 .select("order_item_id", "order_item_order_id", "order_item_product_id",
                         F.col("known_order").isNull().alias("missing_order"),
                         F.col("known_product").isNull().alias("missing_product")))
    return flagged.where(F.col("missing_order") | F.col("missing_product"))


def orders_without_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Distinct order rows with no line in ``order_items``."""
    with_lines = order_items.select(F.col("order_item_order_id").alias("oid")).distinct()
    return dedupe_rows(orders).join(with_lines, F.col("order_id") == F.col("oid"), "left_anti")


def duplicate_keys(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per table, ids held by several rows, with the number of distinct versions.

    Rows are first counted per distinct row (NaN equal to NaN, null to
    null), then per id, so each shuffle carries pre-aggregated rows.
    """
    parts = []
    for spec in specs:
        df = tables[spec.name].where(F.col(spec.key).isNotNull())
        per_row = df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = (per_row.groupBy(F.col(spec.key).alias("key_value"))
                          .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
                          .where(F.col("rows") >= 2))
        parts.append(per_key.select(F.lit(spec.raw_name).alias("table_name"), "key_value",
                                    F.col("rows").cast("long").alias("rows"), "versions"))
    return reduce(DataFrame.unionByName, parts)


def daily_revenue_trailing_30d(order_sales_df: DataFrame) -> DataFrame:
    """Revenue per order date and over the 30 calendar days ending on it.

    Sums are exact in cents. The window runs over one row per date, a
    set bounded by the calendar, after the per-date aggregation.
    """
    per_day = (order_sales_df.where(money.is_finite("SUBTOTAL"))
                             .groupBy("order_date")
                             .agg(F.sum(money.cents("SUBTOTAL")).alias("c"),
                                  money.large_sum("SUBTOTAL").alias("large")))
    days = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(days).rangeBetween(-29, 0)
    return per_day.select("order_date",
                          money.total(F.col("c") / 100, F.col("large"), None).alias("revenue"),
                          money.total(F.sum("c").over(trailing) / 100, F.sum("large").over(trailing), None)
                          .alias("trailing_30d"))


def category_month_over_month(monthly_units: DataFrame) -> DataFrame:
    """Each (month, category) units row beside the previous calendar month's units."""
    month = dates.period_index("PERIOD")
    earlier = Window.partitionBy("CATEGORY_NAME").orderBy(month)
    before = F.when(F.lag(month).over(earlier) == month - 1, F.lag("Q_ITEM").over(earlier))
    return (monthly_units.withColumn("prev_q_item", before)
            .select("PERIOD", "CATEGORY_NAME", "Q_ITEM", "prev_q_item",
                    (F.col("Q_ITEM") - F.col("prev_q_item")).alias("change")))


def basket_size_histogram(order_items: DataFrame) -> DataFrame:
    """Number of orders per line count."""
    per_order = order_items.groupBy("order_item_order_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers per first-order month cohort, counted in each month they order.

    Orders are reduced to distinct (customer, month) pairs first, so a hot
    customer contributes one row per month.
    """
    months = (orders.select("order_customer_id", dates.month_index("order_date").alias("m"))
                    .distinct())
    first = months.groupBy("order_customer_id").agg(F.min("m").alias("cohort_m"))
    joined = months.join(first, "order_customer_id")
    return (joined.groupBy(dates.index_to_period("cohort_m").alias("cohort"),
                           (F.col("m") - F.col("cohort_m")).cast("int").alias("months_since"))
                  .agg(F.count(F.lit(1)).alias("customers")))


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Full names shared by two or more distinct customer ids."""
    return (customers.groupBy(text.full_name().alias("FULL_NAME"))
                     .agg(F.count_distinct("customer_id").alias("customers"))
                     .where(F.col("customers") >= 2))


def order_total_gap(order_items: DataFrame, orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Per order: the line total, the total over lines that reach the reports, and the gap.

    The average order value reports leave out lines whose order, product or
    category did not survive cleaning, the large cancelled orders count them
    all; the gap is the revenue of such lines. Each line counts once, however
    often its order or product is repeated. Orders without a gap are left out.
    Non-finite subtotals are no part of a gap.
    """
    x = F.col("order_item_subtotal")
    known = salted_join(order_items, dim.select("product_id").distinct(), "order_item_product_id",
                        "product_id", "order_item_order_id", how="left")
    reached, lost = F.when(F.col("product_id").isNotNull(), x), F.when(F.col("product_id").isNull(), x)
    totals = (known.groupBy(F.col("order_item_order_id").alias("order_id"))
                   .agg(money.money_sum(x).alias("line_total"), money.money_sum(reached).alias("reached"),
                        money.total(money.exact_sum(x), money.large_sum(x)).alias("finite"),
                        money.total(money.exact_sum(lost), money.large_sum(lost)).alias("lost")))
    there = orders.select(F.col("order_id").alias("known_order")).distinct()
    both = totals.join(there, totals.order_id == there.known_order, "left")
    missing = F.col("known_order").isNull()
    return (both.select("order_id", "line_total",
                        F.coalesce(F.when(~missing, F.col("reached")), F.lit(0.0)).alias("joined_total"),
                        F.when(missing, F.col("finite")).otherwise(F.col("lost")).alias("gap"))
                .where(F.col("gap") != 0))


def product_abc_classes(order_items: DataFrame, a_share: int = 80, b_share: int = 95) -> DataFrame:
    """Products ranked by revenue, in class A, B or C by the revenue ranked before them.

    A product is in A while those before it bring less than ``a_share``
    percent of all revenue, in B while they bring less than ``b_share``.
    Lines without a finite subtotal are left out. Running totals are taken
    within slices of similar revenue and shifted by the totals of the slices
    above, so no task sorts all products.
    """
    subtotal = "order_item_subtotal"
    sold = (order_items.where(money.is_finite(subtotal)).groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.coalesce(money.exact_sum(subtotal), F.lit(0).cast(money.EXACT)).alias("exact"),
                 money.large_sum(subtotal).alias("large"))
            .withColumn("value", money.total(F.col("exact"), F.col("large"), None))
            .withColumn("slice", F.floor(F.log2("value") * 64)))
    parts = [F.sum("exact").cast(money.EXACT).alias("exact"), F.sum("large").alias("large")]
    slices = sold.groupBy("slice").agg(*parts)
    above = Window.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    whole = Window.partitionBy()
    slices = slices.select("slice", *[F.sum(c).over(above).alias(f"above_{c}") for c in ("exact", "large")],
                           *[F.sum(c).over(whole).alias(f"all_{c}") for c in ("exact", "large")])
    inside = (Window.partitionBy("slice").orderBy(F.desc("value"), F.desc("exact"), "product_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def upto(c: str) -> Column:
        zero = F.lit(0).cast(money.EXACT if c == "exact" else "double")
        running = F.coalesce(F.col(f"above_{c}"), zero) + F.coalesce(F.sum(c).over(inside), zero)
        return (running.cast(money.EXACT) if c == "exact" else running).alias(f"upto_{c}")

    ranked = sold.join(slices, "slice").select("*", upto("exact"), upto("large"))
    everything = money.total(F.col("all_exact"), F.col("all_large"), None)
    share = money.total(F.col("upto_exact"), F.when(F.col("all_large").isNotNull(), F.col("upto_large")), None) / everything
    before = (F.col("upto_exact") - F.col("exact")).cast(money.EXACT)
    before_large = F.col("upto_large") - F.coalesce("large", F.lit(0.0))

    def below(percent: int) -> Column:
        # In whole decimals where there are no large amounts, so that no rounding moves a limit.
        return F.when(F.col("all_large").isNull(), before * 100 < F.col("all_exact") * percent).otherwise(
            100 * (before_large + before.cast("double")) < percent * everything)

    return ranked.select("product_id", money.total(F.col("exact"), F.col("large")).alias("revenue"),
                         share.alias("cumulative_share"),
                         F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("class"))
