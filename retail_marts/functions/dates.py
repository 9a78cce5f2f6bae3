"""Calendar parts of an order date as the reports print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period(c: str | Column) -> Column:
    """``yyyyMM`` text: four-digit year and zero-padded month."""
    return F.date_format(_col(c), "yyyyMM")


def year_text(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy")


def month_text(c: str | Column) -> Column:
    return F.date_format(_col(c), "MM")


def day_text(c: str | Column) -> Column:
    return F.date_format(_col(c), "dd")


def month_index(c: str | Column) -> Column:
    """Months since year 0, so that calendar months subtract as integers."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d) - 1


def period_index(period_col: str | Column) -> Column:
    """Months since year 0 of a ``yyyyMM`` text."""
    p = _col(period_col)
    return F.substring(p, 1, 4).cast("int") * 12 + F.substring(p, 5, 2).cast("int") - 1


def index_to_period(index_col: str | Column) -> Column:
    """The ``yyyyMM`` text of a month index from :func:`month_index`."""
    i = _col(index_col)
    return F.concat(F.lpad(F.floor(i / 12).cast("string"), 4, "0"),
                    F.lpad((F.pmod(i, F.lit(12)) + 1).cast("string"), 2, "0"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """The instant a calendar date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86_400)
