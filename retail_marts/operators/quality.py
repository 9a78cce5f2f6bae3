"""Silver row rules.

A row reaches silver when it passes every rule of its table: listed columns
not null, and positive columns greater than zero (null fails, NaN and
+Infinity pass, as Spark orders NaN above every number). Rules are plain
predicates, so Catalyst merges them into one filter and pushes the not-null
parts into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..tables import Rule, TableSpec


def passes(rule: Rule) -> Column:
    """Predicate that is true exactly when a row passes ``rule``."""
    c = F.col(rule.column)
    if rule.kind == "positive":
        return c.isNotNull() & (c > 0)
    return c.isNotNull()


def fails(rule: Rule) -> Column:
    """Negation of :func:`passes`, never null."""
    return ~passes(rule)


def all_rules(spec: TableSpec) -> Column:
    return reduce(lambda a, b: a & b, (passes(r) for r in spec.rules))


def clean(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``df`` passing all rules of ``spec``, unchanged, repeats kept."""
    return df.where(all_rules(spec))


def failed_rules(spec: TableSpec) -> Column:
    """Sorted array of the names of the rules a row fails."""
    names = sorted(spec.rules, key=lambda r: r.name)
    return F.filter(
        F.array(*[F.when(fails(r), F.lit(r.name)) for r in names]),
        lambda x: x.isNotNull())


def quarantine(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``df`` that ``clean`` drops, with the names of the failed rules.

    Quarantined rows and cleaned rows together are exactly the input.
    """
    return (df.where(~all_rules(spec))
              .select(*spec.columns, failed_rules(spec).alias("failed_rules")))


def reject_counts(tables: dict[str, DataFrame], specs: list[TableSpec]) -> DataFrame:
    """Per table and rule, how many rows break that rule.

    One pass per table: each rule becomes a conditional count in a single
    global aggregate, which Spark computes as partial counts per task.
    The per-table results are unioned into one long table.
    """
    parts = []
    for spec in specs:
        counts = tables[spec.name].agg(
            *[F.count_if(fails(r)).alias(f"r{i}") for i, r in enumerate(spec.rules)])
        stack = F.inline(F.array(*[
            F.struct(F.lit(spec.name).alias("table_name"),
                     F.lit(r.column).alias("column_name"),
                     F.lit(r.kind).alias("rule"),
                     F.col(f"r{i}").alias("failed"))
            for i, r in enumerate(spec.rules)]))
        parts.append(counts.select(stack))
    return reduce(DataFrame.unionByName, parts)
