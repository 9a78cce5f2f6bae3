"""Typed reads of headerless delimited source files.

The schema is always declared, never inferred. Parsing is Spark's CSV
reader in permissive mode: fields bind by position, short rows are padded
with nulls and long rows cut, an empty field is null, a field that is not a
valid value of its type becomes null while its row stays, NaN and Infinity
are valid doubles, and lines that are empty or only white space are
skipped. A date is ``yyyy-MM-dd``, alone or with a space and a time after it;
every other form, and a day that does not exist, is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import TableSpec

CSV_OPTIONS = {"header": "false", "mode": "PERMISSIVE", "quote": '"', "encoding": "UTF-8"}


# Spark's own date parser also takes a lone year, or a date with any text after it.
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"


def whole_date(text: Column) -> Column:
    """The date a text field stands for, null unless the whole field has the form of one."""
    return F.when(text.rlike(DATE_FORM), F.substring(text, 1, 10).try_cast("date"))


def dates_as_text(schema: T.StructType) -> tuple[T.StructType, list[str]]:
    dates = [f.name for f in schema if isinstance(f.dataType, T.DateType)]
    return T.StructType([T.StructField(f.name, T.StringType()) if f.name in dates else f for f in schema]), dates


def read_delimited(spark: SparkSession, path: str, spec: TableSpec,
                   sep: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read the delimited files under ``path`` with the spec's schema and separator."""
    as_text, dates = dates_as_text(schema or spec.schema)
    rows = spark.read.options(**CSV_OPTIONS).option("sep", sep or spec.sep).schema(as_text).csv(path)
    return rows.withColumns({c: whole_date(F.col(c)) for c in dates})


def parse_line(line: Column, spec: TableSpec) -> Column:
    """Parse one text line into a struct of the spec's typed columns.

    Same parser and options as :func:`read_delimited`, for lines that are
    already rows of a table (landed lines, streams).
    """
    as_text, dates = dates_as_text(spec.schema)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in as_text)
    parsed = F.from_csv(line, ddl, {**CSV_OPTIONS, "sep": spec.sep})
    for name in dates:
        parsed = parsed.withField(name, whole_date(parsed[name]))
    return parsed


def parse_line_as_text(line: Column, spec: TableSpec, extra: int = 0) -> Column:
    """Parse a line into string fields, one per column plus ``extra`` more."""
    names = [*spec.columns, *[f"_extra{i}" for i in range(extra)]]
    ddl = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(line, ddl, {**CSV_OPTIONS, "sep": spec.sep})


def field_count(line: Column, sep: str) -> Column:
    """Number of fields of a delimited line, separators inside quotes ignored."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, _regex_quote(sep), -1))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
