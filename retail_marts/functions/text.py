"""Name expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str = "customer_fname", last: str = "customer_lname") -> Column:
    """First name, a space and surname; the first name alone if the surname is null."""
    return F.concat_ws(" ", F.col(first), F.col(last))


def category_label(c: str = "category_name") -> Column:
    """Category name upper-cased by full Unicode rules, not trimmed."""
    return F.upper(F.col(c))


def is_blank(c: str | Column) -> Column:
    """True for text that is empty or holds only white space."""
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_like(x, F.lit(r"^\s*$"))
