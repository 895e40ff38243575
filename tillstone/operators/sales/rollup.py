"""Aggregate sales to a coarser grain, the first step of nearly every sales analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.money import total


def roll_up_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum revenue, transaction count and units sold by ``keys``, preserving the column names.

    An analysis that needs no other keys returns the same result on the rollup as on the full table,
    so jobs that run many analyses can aggregate once and avoid rescanning the table.
    """
    return sales.groupBy(*keys).agg(
        total("revenue").alias("revenue"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("units_sold").alias("units_sold"),
    )


def revenue_in_two_periods(
    sales: DataFrame,
    key: Column | str,
    later_predicate: str,
    output_cols: tuple[str, str],
) -> DataFrame:
    """Return earlier- and later-period revenue as two columns, for keys present in both periods."""
    period_revenue = sales.groupBy(key).agg(
        total("revenue", f"NOT ({later_predicate})").alias(output_cols[0]),
        total("revenue", later_predicate).alias(output_cols[1]),
        F.expr(f"any({later_predicate}) AND NOT every({later_predicate}) AS in_both"),
    )
    return period_revenue.filter("in_both").drop("in_both")
