"""Entry points that run the sales analyses on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.sales import categories, grid, stores, trends
from tillstone.sources.tables import MEMBERS, SALES, STORES


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall totals, the average transaction value and the period covered."""
    return trends.overall_metrics(SALES.read(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, transactions and basket size, to distinguish traffic growth from basket growth."""
    return trends.monthly_revenue_trend(SALES.read(spark, folder))


def quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and transactions per quarter, matching the grain of the quarterly accounts."""
    return trends.quarterly_revenue(SALES.read(spark, folder))


def yoy_comparison(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return year-over-year growth for each month, which controls for seasonality."""
    return trends.yoy_comparison(SALES.read(spark, folder), period.year)


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index each calendar month against the average month, for inventory and staff planning."""
    return trends.seasonality_index(SALES.read(spark, folder))


def store_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stores by revenue, with basket size and units per transaction."""
    return stores.store_performance(SALES.read(spark, folder))


def top_bottom_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten and bottom five stores by revenue."""
    return stores.top_bottom_stores(SALES.read(spark, folder))


def store_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean, standard deviation and range of revenue across stores."""
    return stores.store_variance(SALES.read(spark, folder))


def same_store_growth(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return like-for-like growth per store and category, excluding the effects of store openings and data gaps."""
    return stores.same_store_growth(SALES.read(spark, folder), period.year)


def store_scorecard(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return store KPIs for regional managers: sales, floor space productivity, members and value at risk."""
    return stores.store_scorecard(
        STORES.read(spark, folder),
        SALES.read(spark, folder),
        MEMBERS.read(spark, folder),
        period.as_of,
    )


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, revenue share, transactions and units per category."""
    return categories.category_performance(SALES.read(spark, folder))


def category_growth(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each category's revenue growth from the months before the split date to those on or after it."""
    return categories.category_growth(SALES.read(spark, folder), period.split_date)


def region_quarter_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's category mix by quarter."""
    return categories.region_quarter_revenue(
        SALES.read(spark, folder), STORES.read(spark, folder)
    )


def seasonally_adjusted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue divided by the planned seasonal factors, for month-over-month comparison."""
    return categories.seasonally_adjusted_sales(SALES.read(spark, folder))


def dense_sales_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales for every store, month and category, filling gaps with zeros."""
    return grid.dense_sales_grid(SALES.read(spark, folder), STORES.read(spark, folder))
