"""Monetary sums that are exact to the cent, and ratios that handle division by zero.

Amounts are doubles with at most two decimal places. They are summed as whole cents stored in doubles.
Integer addition is exact up to 2**53, so totals do not depend on row order or partitioning, and equal
totals compare equal. Unlike a decimal, a double keeps the aggregation buffer primitive. Unlike a long,
it cannot overflow: above 90 trillion it rounds, as the double result would anyway.

Amounts are passed as column names, and ``condition`` is a SQL predicate selecting the rows to include.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

THOUSAND = 1_000
MILLION = 1_000_000


def _cents(amount_col: str, condition: str | None = None) -> str:
    return (
        f"IF({condition}, {_cents(amount_col)}, NULL)"
        if condition
        else f"rint({amount_col} * 100)"
    )


def cents(amount_col: str) -> Column:
    """Convert an amount to a whole number of cents."""
    return F.expr(_cents(amount_col))


def total(amount_col: str, condition: str | None = None) -> Column:
    """Return the exact sum of an amount column, or null if there are no values."""
    return F.expr(f"sum({_cents(amount_col, condition)}) / 100")


def sum_or_zero(amount_col: str, condition: str | None = None) -> Column:
    """Return the exact sum of an amount column, or 0 if there are no values."""
    return F.expr(f"coalesce(sum({_cents(amount_col, condition)}), 0) / 100")


def mean(amount_col: str, condition: str | None = None) -> Column:
    """Return the unrounded mean of an amount column, or null if there are no values."""
    return F.expr(f"avg({_cents(amount_col, condition)}) / 100")


def add_amounts(left_col: str, right_col: str) -> Column:
    """Return the exact row-wise sum of two amount columns, treating nulls as 0."""
    return F.expr(
        f"(coalesce({_cents(left_col)}, 0) + coalesce({_cents(right_col)}, 0)) / 100"
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is null or zero."""
    return F.try_divide(
        (
            F.expr(f"{numerator} * 100D")
            if isinstance(numerator, str)
            else numerator * 100.0
        ),
        denominator,
    )


def growth_pct(previous_col: str, current_col: str) -> Column:
    """Return the percent change from ``previous_col`` to ``current_col``, or null if the previous value is zero."""
    return F.expr(f"try_divide(({current_col} - {previous_col}) * 100, {previous_col})")
