"""People registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text
from ..operators.components import connected
from ..operators.skew import salted_join
from ..session import ensure_checkpoint_dir

PLACE = ["city", "state"]


def comparable(value: Column) -> Column:
    """Text in upper case with single spaces between words; null if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(value), r"(?U)\s+", " ")), F.lit(""))


def same_value_links(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Link every customer to the smallest id that shares all of its ``keys``; null shares nothing.

    Only values that several ids share are joined back, spread by customer,
    so a value on a large part of all rows doesn't meet in one task.
    """
    rows = rows.dropna(subset=keys).select("customer_id", F.struct(*keys).alias("value"))
    shared = (rows.groupBy(F.col("value").alias("shared")).agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("_last"))
              .where("b < _last").drop("_last"))
    return salted_join(rows, shared, "value", "shared", "customer_id").select(F.col("customer_id").alias("a"), "b")


def one_edit_links(rows: DataFrame) -> DataFrame:
    """Link customers of one place whose names differ by one added, removed or replaced character.

    Each distinct name is cut once at every position. Names with the same rest
    at the same position differ by a replaced character; a rest that is itself
    a name differs from the whole by a removed one. So no two names are ever
    compared, and only as many share a rest as there are characters.
    """
    names = rows.dropna(subset=[*PLACE, "name"]).groupBy(*PLACE, "name").agg(F.min("customer_id").alias("a"))
    at = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")
    rest = F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)"))
    cut = names.select(*PLACE, "name", "a", at).select(*PLACE, rest.alias("rest"), "at", "a")
    cut = cut.repartition(*PLACE, "rest")
    replaced = (cut.groupBy(*PLACE, "rest", "at").agg(F.collect_set("a").alias("ids")).where(F.size("ids") > 1)
                .select(F.explode("ids").alias("a"), F.array_min("ids").alias("b")))
    shorter = names.select(*PLACE, F.col("name").alias("rest"), F.col("a").alias("b"))
    return replaced.unionByName(cut.join(shorter, [*PLACE, "rest"]).select("a", "b"))


def identity_groups(customers: DataFrame) -> DataFrame:
    """The group of ids under which each customer is registered.

    Two rows belong together if they share the id, the email address, or city
    and state with names at most one edit apart; groups are whatever such links
    connect. Returns one row per ``customer_id``: ``group_id``, the smallest id
    of the group, and ``members``, its number of ids.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    rows = customers.select("customer_id", comparable(F.col("custome_email")).alias("email"),
                            comparable(F.col("customer_city")).alias("city"),
                            comparable(F.col("customer_state")).alias("state"),
                            comparable(text.full_name()).alias("name"))
    links = (same_value_links(rows, ["email"]).unionByName(same_value_links(rows, [*PLACE, "name"]))
             .unionByName(one_edit_links(rows)))
    roots = connected(links)
    sizes = roots.groupBy(F.col("root").alias("group")).agg((F.count("*") + 1).alias("size"))
    grouped = (customers.select("customer_id").distinct().join(roots, F.col("customer_id") == F.col("node"), "left")
               .select("customer_id", F.coalesce("root", "customer_id").alias("group_id")))
    return (salted_join(grouped, sizes, "group_id", "group", "customer_id", how="left")
            .select("customer_id", "group_id", F.coalesce("size", F.lit(1)).alias("members")))
