"""Date and time expressions. Predicates are SQL strings on a bare column, allowing Parquet predicate pushdown."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def older_than(date_col: str, days: int, as_of: date) -> str:
    """Return a SQL predicate for ``date_col`` being more than ``days`` days before ``as_of``."""
    return f"{date_col} < DATE '{as_of - timedelta(days=days)}'"


def in_years(date_col: str, start_year: int, end_year: int | None = None) -> str:
    """Return a SQL predicate for ``date_col`` falling in the given year or inclusive year range."""
    return f"({date_col} >= DATE '{start_year}-01-01' AND {date_col} <= DATE '{end_year or start_year}-12-31')"


def days_since(date_col: str, as_of: date) -> Column:
    """Return the number of days from ``date_col`` to ``as_of``; negative for dates after ``as_of``."""
    return F.expr(f"datediff(DATE '{as_of}', {date_col})")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.expr(f"trunc(date({timestamp_col}), 'month')")


def quarter_label(date_col: str) -> Column:
    """Format a date as its calendar quarter, e.g. '2025-Q3'."""
    return F.expr(f"concat(year({date_col}), '-Q', quarter({date_col}))")


def month_name(month_col: str) -> Column:
    """Return the abbreviated name for a month number, from 'Jan' (1) to 'Dec' (12)."""
    return F.expr(f"monthname(make_date(2000, {month_col}, 1))")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.expr(
        f"timestampadd(HOUR, hour({timestamp_col}), CAST(date({timestamp_col}) AS TIMESTAMP_NTZ))"
    )


def microseconds_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two TIMESTAMP_NTZ columns, independent of the session time zone."""
    return F.expr(f"bigint(CAST({end_col} - {start_col} AS DECIMAL(18, 6)) * 1000000)")
