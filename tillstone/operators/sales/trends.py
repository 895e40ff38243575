"""Chain-wide sales trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import in_years, quarter_label
from tillstone.functions.money import cents, growth_pct, percent, total
from tillstone.operators.sales.rollup import revenue_in_two_periods, roll_up_sales


def overall_metrics(sales: DataFrame) -> DataFrame:
    """Return one row with chain-wide totals, average transaction value, and store and month coverage."""
    return sales.agg(
        total("revenue").alias("total_revenue"),
        F.sum("transaction_count").alias("total_transactions"),
        F.sum("units_sold").alias("total_units"),
        F.try_divide(total("revenue"), F.sum("transaction_count")).alias(
            "avg_transaction_value"
        ),
        F.count_distinct("store_id").alias("num_stores"),
        F.count_distinct("month").alias("num_months"),
        F.min("month").alias("start_date"),
        F.max("month").alias("end_date"),
    )


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return revenue, transactions and average basket value per month."""
    return roll_up_sales(sales, "month").selectExpr(
        "month",
        "revenue AS monthly_revenue",
        "transaction_count AS monthly_transactions",
        "try_divide(revenue, transaction_count) AS avg_basket",
    )


def quarterly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue and transactions per calendar quarter, including partial quarters."""
    return roll_up_sales(sales, F.trunc("month", "quarter").alias("first_day")).select(
        quarter_label("first_day").alias("quarter"),
        F.col("revenue").alias("quarterly_revenue"),
        F.col("transaction_count").alias("quarterly_transactions"),
    )


def yoy_comparison(sales: DataFrame, year: int) -> DataFrame:
    """Compare monthly revenue in ``year`` with the prior year, excluding months missing from either year."""
    revenue_cols = (f"revenue_{year - 1}", f"revenue_{year}")
    two_year_sales = sales.filter(in_years("month", year - 1, year))
    monthly_revenue = revenue_in_two_periods(
        two_year_sales,
        F.month("month").alias("month_num"),
        in_years("month", year),
        revenue_cols,
    )
    return monthly_revenue.withColumn("yoy_growth_pct", growth_pct(*revenue_cols))


def seasonality_index(sales: DataFrame) -> DataFrame:
    """Return each calendar month's mean revenue as a percentage of the overall monthly mean.

    Each year-month has equal weight, so the indexes may not average 100 when years are incomplete.
    """
    calendar_months = (
        roll_up_sales(sales, "month")
        .groupBy(F.month("month").alias("month_num"))
        .agg(F.sum(cents("revenue")).alias("cents"), F.count("revenue").alias("years"))
    )
    all_months_window = Window.partitionBy()
    month_mean = F.try_divide("cents", "years")
    overall_mean = F.try_divide(
        F.sum("cents").over(all_months_window), F.sum("years").over(all_months_window)
    )
    return calendar_months.select(
        "month_num",
        (month_mean / 100).alias("avg_revenue"),
        percent(month_mean, overall_mean).alias("seasonality_index"),
    )
