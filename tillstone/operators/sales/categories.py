"""Revenue, growth and seasonal adjustment by merchandise category."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import quarter_label
from tillstone.functions.money import cents, growth_pct, percent
from tillstone.operators.frames import with_percent_of_total
from tillstone.operators.sales.rollup import revenue_in_two_periods, roll_up_sales

# Planned demand relative to a baseline month, January to December.
MONTH_FACTORS = (0.85, 0.88, 0.95, 1.00, 1.05, 1.10, 1.15, 1.10, 1.00, 1.05, 1.25, 1.40)

# Category-specific seasons: (first month, last month, in-season factor, off-season factor).
CATEGORY_SEASONS = {
    "Gas Station": (6, 8, 1.15, 0.95),
    "Fresh Produce": (5, 8, 1.20, 0.90),
    "Meat & Seafood": (5, 8, 1.20, 0.90),
    "Electronics": (11, 12, 1.50, 0.85),
    "Home & Garden": (4, 6, 1.30, 0.80),
}


def category_performance(sales: DataFrame) -> DataFrame:
    """Return revenue, revenue share, transactions and units per category. Null categories form their own group."""
    return with_percent_of_total(
        roll_up_sales(sales, "category"), revenue_share_pct="revenue"
    ).selectExpr(
        "category",
        "revenue AS total_revenue",
        "revenue_share_pct",
        "transaction_count AS transactions",
        "try_divide(revenue, transaction_count) AS avg_transaction",
        "units_sold AS units",
    )


def category_growth(sales: DataFrame, split_date: date) -> DataFrame:
    """Return revenue growth for each category with sales both before and on or after ``split_date``.

    Growth is not normalised for the lengths of the two periods.
    """
    revenue_cols = ("first_period_revenue", "second_period_revenue")
    categorised_sales = sales.filter("category IS NOT NULL")
    period_revenue = revenue_in_two_periods(
        categorised_sales, "category", f"month >= DATE '{split_date}'", revenue_cols
    )
    return period_revenue.withColumn("growth_rate_pct", growth_pct(*revenue_cols))


def planned_season_factor(month_col: str, category_col: str) -> Column:
    """Return the planned monthly factor multiplied by the category's seasonal factor, if it has one."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN IF(month({month_col}) BETWEEN {first_month} AND {last_month}, {in_season_factor}, {off_season_factor})"
        for name, (
            first_month,
            last_month,
            in_season_factor,
            off_season_factor,
        ) in CATEGORY_SEASONS.items()
    )
    month_factor = f"element_at(array{MONTH_FACTORS}, month({month_col}))"
    return F.expr(
        f"double({month_factor}) * double(CASE {category_col} {when_clauses} ELSE 1 END)"
    )


def seasonally_adjusted_sales(sales: DataFrame) -> DataFrame:
    """Return actual and seasonally adjusted revenue per store, month and category, using the planned factors."""
    monthly_revenue = roll_up_sales(sales, "store_id", "month", "category").drop(
        "transaction_count", "units_sold"
    )
    with_factor = monthly_revenue.withColumn(
        "factor", planned_season_factor("month", "category")
    )
    return with_factor.withColumn(
        "adjusted_revenue", F.col("revenue") / F.col("factor")
    )


def region_quarter_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return revenue, number of stores with sales, and share of regional revenue per region, quarter and category.

    Unknown stores are grouped under a null region. Sales are pre-aggregated by store before the join,
    which avoids skew from hot stores and makes the row count equal to the distinct store count.
    """
    per_store = roll_up_sales(
        sales, "store_id", F.trunc("month", "quarter").alias("first_day"), "category"
    )
    per_region = (
        per_store.join(stores.select("store_id", "region"), "store_id", "left")
        .groupBy("region", "first_day", "category")
        .agg(F.sum(cents("revenue")).alias("cents"), F.count("*").alias("stores"))
    )
    region_total_cents = F.sum("cents").over(Window.partitionBy("region", "first_day"))
    return per_region.select(
        "region",
        quarter_label("first_day").alias("quarter"),
        "category",
        (F.col("cents") / 100).alias("revenue"),
        "stores",
        percent("cents", region_total_cents).alias("share_pct"),
    )
