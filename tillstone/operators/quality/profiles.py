"""Data profiling for the base tables: ranges, totals, value counts and null counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.money import mean, percent, total
from tillstone.operators.frames import attach_scalar_columns, union_all


def sales_profile(sales: DataFrame) -> DataFrame:
    """Return a one-row sales profile: row count, month range, store and category counts, and totals."""
    return sales.agg(
        F.count("*").alias("sales_rows"),
        F.min("month").alias("min_month"),
        F.max("month").alias("max_month"),
        F.count_distinct("store_id").alias("num_stores"),
        F.count_distinct("category").alias("num_categories"),
        total("revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("total_transactions"),
    )


def member_profile(members: DataFrame) -> DataFrame:
    """Return a one-row member table profile: row count, club and tier counts, mean spend and date range."""
    return members.agg(
        F.count("*").alias("total_customers"),
        F.count_distinct("home_club_id").alias("num_home_clubs"),
        F.count_distinct("membership_tier").alias("num_tiers"),
        mean("lifetime_spend").alias("avg_lifetime_spend"),
        F.min("member_since").alias("earliest_member"),
        F.max("last_visit_date").alias("latest_visit"),
    )


def base_table_profile(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Combine the profiles of both base tables into one row."""
    return attach_scalar_columns(sales_profile(sales), member_profile(members))


def load_validation(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Compute control totals for newly loaded base tables: one row for sales and one per membership tier."""
    sales_section = sales_profile(sales).selectExpr(
        "'sales' AS section",
        "sales_rows AS row_count",
        "total_revenue AS total",
        "try_divide(total_revenue, sales_rows) AS mean",
        "min_month",
        "max_month",
        "num_stores AS stores",
        "num_categories AS categories",
    )
    tier_stats = members.groupBy("membership_tier").agg(
        F.count("*").alias("row_count"),
        total("lifetime_spend").alias("total"),
        mean("lifetime_spend").alias("mean"),
    )
    return union_all(
        [tier_stats.selectExpr("'members' AS section", "*"), sales_section]
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value (including null) of each column in one scan, with the column's non-null distinct count."""
    as_strings = df.selectExpr(*(f"string({name}) AS {name}" for name in columns))
    unpivoted = as_strings.unpivot([], None, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )
    column_totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("all_rows"), F.count("value").alias("distinct_values")
    )
    return counts.join(F.broadcast(column_totals), "column_name").select(
        *counts.columns,
        percent("row_count", "all_rows").alias("pct"),
        "distinct_values",
    )


def column_null_counts(df: DataFrame) -> DataFrame:
    """Return each column's position, name, data type, null count and null percentage in one scan."""
    stats_exprs = (
        f"struct({position} AS position, '{name}' AS column_name, '{data_type}' AS data_type, "
        f"count(*) AS row_count, count(*) - count({name}) AS null_count)"
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    )
    column_stats = df.selectExpr(f"array({', '.join(stats_exprs)}) AS columns").select(
        F.inline("columns")
    )
    return column_stats.withColumn("null_pct", percent("null_count", "row_count"))
