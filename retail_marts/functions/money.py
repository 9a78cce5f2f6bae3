"""Exact money arithmetic as Spark column expressions.

Amounts arrive as doubles. Summing doubles depends on the order of the
additions, and rounding a double average to cents flips on half cents. The
reports therefore add the amounts as decimals, using each double's shortest
decimal form, and round once, half away from zero. NaN and infinities cannot
be decimals; they decide the result on their own: NaN wins, then a lone sign
of infinity, and +Infinity with -Infinity gives NaN.

Amounts of ``LARGE`` and more are kept apart and added as doubles: they could
overflow a decimal, and as doubles they hold hardly any cents anyway.

All helpers are aggregate expressions that run inside Spark's hash
aggregation, so they combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Precision and scale of the exact sums: 20 digits before the point and 18
# after, enough for every double amount in its shortest decimal form.
EXACT = T.DecimalType(38, 18)
# Cents as a decimal, for amounts that are already rounded.
CENTS = T.DecimalType(20, 2)
# Ten million amounts just below this still fit the exact sum.
LARGE = 1e13


def _nan() -> Column:
    return F.lit(float("nan"))


def _pos_inf() -> Column:
    return F.lit(float("inf"))


def _neg_inf() -> Column:
    return F.lit(float("-inf"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for an ordinary number; false for NaN, infinities and null."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != _pos_inf())


def _special(x: Column, exact: Column) -> Column:
    has_nan = F.bool_or(F.isnan(x))
    has_pos = F.bool_or(x == _pos_inf())
    has_neg = F.bool_or(x == _neg_inf())
    return (F.when(has_nan | (has_pos & has_neg), _nan())
            .when(has_pos, _pos_inf())
            .when(has_neg, _neg_inf())
            .otherwise(exact))


def exact_sum(c: str | Column) -> Column:
    """Aggregate: the exact decimal sum of a double column's amounts below ``LARGE``.

    NaN and infinities are left out. Add :func:`large_sum` by :func:`total`.
    """
    x = _col(c)
    return F.sum(F.when(F.abs(x) < LARGE, x.try_cast(EXACT)))


def large_sum(c: str | Column) -> Column:
    """Aggregate: the sum of finite amounts of ``LARGE`` and more, null if there are none."""
    x = _col(c)
    return F.sum(F.when(is_finite(x) & (F.abs(x) >= LARGE), x))


def total(exact: Column, large: Column, scale: int | None = 2) -> Column:
    """Both parts of a sum as one double; ``scale=None`` leaves it unrounded."""
    value = (F.round(exact, scale) if scale is not None else exact).cast("double")
    return F.when(large.isNull(), value).otherwise(large + F.coalesce(value, F.lit(0.0)))


def money_sum(c: str | Column, scale: int = 2) -> Column:
    """Aggregate: exact sum rounded half away from zero, as a double.

    NaN if any value is NaN, else an infinity if one occurs. A group of
    only nulls gives null.
    """
    x = _col(c)
    return _special(x, total(exact_sum(x), large_sum(x), scale))


def money_sum_unrounded(c: str | Column) -> Column:
    """Aggregate: exact sum of the values, converted to the nearest double."""
    x = _col(c)
    return _special(x, total(exact_sum(x), large_sum(x), None))


def round_half_away(c: str | Column, scale: int = 2) -> Column:
    """Round a double exactly, from its shortest decimal form, half away from zero.

    NaN, infinities and amounts beyond the exact type, which are whole
    numbers, pass through unchanged.
    """
    x = _col(c)
    rounded = F.round(x.try_cast(EXACT), scale).cast("double")
    return F.when(is_finite(x), F.coalesce(rounded, x)).otherwise(x)


def cents(c: str | Column) -> Column:
    """A double amount already rounded to cents, as a whole number of cents.

    Null for amounts of ``LARGE`` and more; see :func:`large_sum`.
    """
    x = _col(c)
    return F.when(F.abs(x) < LARGE, (x.try_cast(CENTS) * 100).cast("long"))


def mean_cents_rounded(c: str | Column) -> Column:
    """Aggregate: the exact mean of cent amounts, rounded half away from zero.

    The mean of n amounts with cent total S is computed in integers as
    (2|S| + n) div 2n with the sign of S, so no intermediate rounding can
    move a half cent. NaN or an infinity in the group decides the result. With
    amounts of ``LARGE`` and more the mean is that of the doubles.
    """
    x = _col(c)
    c_x = cents(x)
    whole = F.sum(c_x.cast("decimal(20,0)"))
    n = F.count(c_x)
    magnitude = F.call_function("div", F.abs(whole) * 2 + n, n * 2)
    exact = (magnitude * F.signum(whole)).cast("double") / 100
    return _special(x, F.when(large_sum(x).isNull(), exact).otherwise(F.avg(x)))


# --- two-level money sums ----------------------------------------------------
# A report that first totals lines per order and then totals orders per
# customer (or state) keeps the exact decimal part and the NaN / infinity
# flags separately, so the second level is as exact as summing the lines.

def money_parts(c: str | Column, prefix: str = "m") -> list[Column]:
    """Aggregates: exact decimal sum of the finite values and the special-value flags."""
    x = _col(c)
    return [exact_sum(x).alias(f"{prefix}_exact"),
            large_sum(x).alias(f"{prefix}_large"),
            F.bool_or(F.isnan(x)).alias(f"{prefix}_nan"),
            F.bool_or(x == _pos_inf()).alias(f"{prefix}_pos"),
            F.bool_or(x == _neg_inf()).alias(f"{prefix}_neg")]


def merge_money_parts(prefix: str = "m") -> list[Column]:
    """Aggregates combining :func:`money_parts` columns of several rows."""
    return [F.sum(f"{prefix}_exact").cast(EXACT).alias(f"{prefix}_exact"),
            F.sum(f"{prefix}_large").alias(f"{prefix}_large"),
            F.bool_or(f"{prefix}_nan").alias(f"{prefix}_nan"),
            F.bool_or(f"{prefix}_pos").alias(f"{prefix}_pos"),
            F.bool_or(f"{prefix}_neg").alias(f"{prefix}_neg")]


def finish_money(prefix: str = "m", scale: int | None = 2) -> Column:
    """Row expression: the money value of :func:`money_parts` columns.

    ``scale=None`` leaves the exact sum unrounded (converted to double).
    """
    value = total(F.col(f"{prefix}_exact"), F.col(f"{prefix}_large"), scale)
    nan, pos, neg = (F.coalesce(F.col(f"{prefix}_{k}"), F.lit(False)) for k in ("nan", "pos", "neg"))
    return (F.when(nan | (pos & neg), _nan())
             .when(pos, _pos_inf())
             .when(neg, _neg_inf())
             .otherwise(value))


# --- running sums ------------------------------------------------------------
# A running total adds and takes back amounts. Flags cannot be taken back, so
# special amounts are counted.
CHANGE_COLUMNS = "exact decimal(38,18), large double, n_large long, n_nan long, n_pos long, n_neg long"


def change_parts(c: str | Column, sign: str) -> list[Column]:
    """Aggregates: by how much amounts with ``sign`` 1 (added) or -1 (taken back) change a sum."""
    x, s = _col(c), F.col(sign)
    large = is_finite(x) & (F.abs(x) >= LARGE)

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, s).otherwise(0))

    exact = F.when(F.abs(x) < LARGE, F.when(s > 0, x.try_cast(EXACT)).otherwise((-x).try_cast(EXACT)))
    return [F.coalesce(F.sum(exact), F.lit(0)).cast(EXACT).alias("exact"),
            F.coalesce(F.sum(F.when(large, x * s)), F.lit(0.0)).alias("large"),
            count(large).alias("n_large"), count(F.isnan(x)).alias("n_nan"),
            count(x == _pos_inf()).alias("n_pos"), count(x == _neg_inf()).alias("n_neg")]


def changed_sum(scale: int | None = None) -> Column:
    """Aggregate: the sum that rows of :func:`change_parts` add up to."""
    nan, pos, neg, n_large = (F.sum(c) > 0 for c in ("n_nan", "n_pos", "n_neg", "n_large"))
    value = total(F.sum("exact").cast(EXACT), F.when(n_large, F.sum("large")), scale)
    return F.when(nan | (pos & neg), _nan()).when(pos, _pos_inf()).when(neg, _neg_inf()).otherwise(value)
