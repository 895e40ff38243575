"""Compute the exact sum of the top N amounts, for a few values of N, without ranking every row.

A log-scale histogram locates the bucket containing each N-th amount and the totals above it. A second
pass groups only those buckets by distinct value. Both passes aggregate before the shuffle, so the
volume a task has to sort depends on the range of the amounts, not on the row count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.money import cents
from tillstone.operators.ordering import sum_before

# Buckets are 0.4% wide: fewer than 20,000 cover all amounts up to ten trillion, of either sign.
_BUCKET_EXPR = "bigint(signum(cents) * log1p(abs(cents)) * 256)"


def top_n_totals(
    rows: DataFrame,
    amount_col: str,
    cutoffs: Sequence[int],
    cutoff_to_rank: Callable[[Column, Column], Column],
) -> DataFrame:
    """For each cutoff, sum the top N amounts, where N is ``cutoff_to_rank(cutoff, row_count)``.

    Amounts are ordered descending, nulls last. Returns ``mark`` (the cutoff), ``place`` (N), ``top_cents``,
    and the global totals ``all_cents`` and ``valued_rows``. Cutoffs whose N is out of range are omitted.
    """
    bucketed = rows.select(cents(amount_col).alias("cents")).withColumn(
        "bucket", F.expr(_BUCKET_EXPR)
    )
    histogram = bucketed.groupBy("bucket").agg(
        F.count("*").alias("rows"),
        F.count("cents").alias("valued"),
        F.sum("cents").alias("cents"),
    )
    descending_window = Window.orderBy(F.desc_nulls_last("bucket"))
    unbounded_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cutoff_buckets = (
        histogram.select(
            F.col("bucket").alias("marked_bucket"),
            "rows",
            sum_before("rows", descending_window).alias("rows_above"),
            sum_before("cents", descending_window).alias("cents_above"),
            F.sum("rows").over(unbounded_window).alias("all_rows"),
            F.sum("valued").over(unbounded_window).alias("valued_rows"),
            F.sum("cents").over(unbounded_window).alias("all_cents"),
        )
        .withColumn("mark", F.expr(f"explode(array({', '.join(map(str, cutoffs))}))"))
        .withColumn("place", cutoff_to_rank(F.col("mark"), F.col("all_rows")))
        .filter("place > rows_above AND place <= rows_above + rows")
        .drop("rows", "all_rows")
    )

    # The broadcast side has at most one row per cutoff.
    boundary_rows = bucketed.join(
        F.broadcast(cutoff_buckets), F.expr("bucket <=> marked_bucket")
    )
    value_counts = boundary_rows.groupBy(*cutoff_buckets.columns, "cents").agg(
        F.count("*").alias("rows")
    )
    preceding_count = sum_before(
        "rows", Window.partitionBy("mark").orderBy(F.desc("cents"))
    )
    included_values = value_counts.withColumn(
        "taken", F.least("rows", F.col("place") - F.col("rows_above") - preceding_count)
    ).filter("taken > 0")
    return included_values.groupBy("mark", "place", "all_cents", "valued_rows").agg(
        F.expr("max(cents_above) + zeroifnull(sum(cents * taken)) AS top_cents")
    )


def percent_of_rows(percent: Column, rows: Column) -> Column:
    """Return ``percent`` percent of a row count, rounded down using integer arithmetic."""
    return F.call_function("div", rows * percent, F.lit(100))
