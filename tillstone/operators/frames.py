"""DataFrame helpers for unions, scalar subqueries and percent-of-total columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillstone.functions.money import percent, total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``position``, ``name`` and ``row_count`` of each DataFrame, including empty ones, in one job."""
    names = F.lit(list(dfs))
    spark = next(iter(dfs.values())).sparkSession
    zeros = spark.range(1, len(dfs) + 1, numPartitions=1).selectExpr(
        "int(id) AS position", "0 AS one"
    )
    ones = [
        df.selectExpr(f"{position} AS position", "1 AS one")
        for position, df in enumerate(dfs.values(), 1)
    ]
    counts = (
        union_all([zeros, *ones])
        .groupBy("position")
        .agg(F.sum("one").alias("row_count"))
    )
    return counts.select(
        "position", F.element_at(names, F.col("position")).alias("name"), "row_count"
    )


def as_struct(single_row_df: DataFrame) -> Column:
    """Return a single-row DataFrame as a struct-valued scalar subquery, which is null if the DataFrame is empty."""
    return single_row_df.select(F.struct("*")).scalar()


def attach_scalar_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of ``single_row_df``, which must have at most one row, to every row of ``df``."""
    return df.withColumn("_beside", as_struct(single_row_df)).select(
        *df.columns, "_beside.*"
    )


def with_percent_of_total(aggregated_df: DataFrame, **measures: str) -> DataFrame:
    """Add a percent-of-total column for each ``output_name=measure_column`` pair.

    Totals come from a subquery to avoid moving all groups into one partition. The subquery sums every
    numeric column so that Spark can reuse the shuffle of ``aggregated_df`` and scan the input only once.
    """
    numeric_cols = [
        field.name
        for field in aggregated_df.schema
        if isinstance(field.dataType, NumericType)
    ]
    with_totals = aggregated_df.withColumn(
        "_overall",
        as_struct(
            aggregated_df.agg(*(total(name).alias(name) for name in numeric_cols))
        ),
    )
    percent_cols = [
        percent(measure, f"_overall.{measure}").alias(name)
        for name, measure in measures.items()
    ]
    return with_totals.select(*aggregated_df.columns, *percent_cols)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a regular column's expression into each filter, but does not inline generators.
    """
    return df.withColumn(name, F.explode(F.array(value)))
