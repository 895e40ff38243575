"""Entry points that run the receipt line analyses on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.receipts import marts, shoppers
from tillstone.sources.tables import MEMBERS, RECEIPT_LINES


def monthly_sales_from_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly sales table from receipt lines, including late-arriving ones."""
    return marts.monthly_sales(RECEIPT_LINES.read(spark, folder))


def member_profiles_from_receipts(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Build each member's purchase profile from receipt lines, with tenure as of the review date."""
    return marts.member_profiles(
        RECEIPT_LINES.read(spark, folder),
        MEMBERS.read(spark, folder),
        period.review_date,
    )


def member_category_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per card with spend pivoted by category, as input for targeting."""
    return marts.member_category_spend(RECEIPT_LINES.read(spark, folder))


def member_home_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's most visited store, to identify outdated home clubs."""
    return shoppers.member_home_store(
        RECEIPT_LINES.read(spark, folder), MEMBERS.read(spark, folder)
    )


def activity_migration(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Summarise transitions between recency bands after the reporting date, to show reactivation and churn."""
    return shoppers.activity_migration(
        RECEIPT_LINES.read(spark, folder), MEMBERS.read(spark, folder), period
    )


def store_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each store's revenue depends on its top customers."""
    return shoppers.store_revenue_concentration(RECEIPT_LINES.read(spark, folder))


def approx_active_members(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active members per store and month, with subtotals and a grand total."""
    return shoppers.approx_active_members(RECEIPT_LINES.read(spark, folder))
