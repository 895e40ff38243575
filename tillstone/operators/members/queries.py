"""Entry points that run the member analyses on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.members import (
    activity,
    clubs,
    concentration,
    duplicates,
    value,
)
from tillstone.sources.tables import MEMBERS, STORES


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of member count, spend and shopping behaviour."""
    return value.customer_overview(MEMBERS.read(spark, folder))


def tier_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each tier's share of members with its share of spend."""
    return value.tier_analysis(MEMBERS.read(spark, folder))


def category_spend_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean member spend per tier in five key categories, for targeting offers."""
    return value.category_spend_by_tier(MEMBERS.read(spark, folder))


def tenure_analysis(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return mean lifetime value and visits by membership tenure."""
    return value.tenure_analysis(MEMBERS.read(spark, folder), period.as_of)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return profiles of the top 20 members by lifetime spend."""
    return value.top_customers(MEMBERS.read(spark, folder))


def top_stores_by_member_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 clubs by the total lifetime spend of their registered members."""
    return value.top_stores_by_member_value(MEMBERS.read(spark, folder))


def activity_status(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return member count and lifetime value by status: active, recent, at risk or churning."""
    return activity.activity_status(MEMBERS.read(spark, folder), period.as_of)


def activity_status_detailed(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Group members into five recency bands, separating win-back candidates from churned members."""
    return activity.activity_status_detailed(MEMBERS.read(spark, folder), period.as_of)


def high_value_at_risk(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top 20 high-value members inactive for over 60 days, as priority win-back targets."""
    return activity.high_value_at_risk(MEMBERS.read(spark, folder), period.as_of)


def store_at_risk_lists(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return each store's top 10 high-value lapsing members and their top spend category, for outreach."""
    return activity.store_at_risk_lists(
        MEMBERS.read(spark, folder), STORES.read(spark, folder), period.as_of
    )


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of spend per member segment, split at the top 1, 5, 10 and 20 percent."""
    return concentration.revenue_concentration(MEMBERS.read(spark, folder))


def pareto_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's spend rank and the cumulative share of spend at that rank."""
    return concentration.pareto_curve(MEMBERS.read(spark, folder))


def pareto_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return 100 exact points on the Pareto curve, for charting."""
    return concentration.pareto_points(MEMBERS.read(spark, folder))


def approx_spend_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate spend thresholds for the top 50, 20, 10, 5 and 1 percent of members, overall and by tier."""
    return concentration.approx_spend_thresholds(MEMBERS.read(spark, folder))


def store_region_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's target share of members under the regional weights."""
    return clubs.store_region_weights(STORES.read(spark, folder))


def assign_home_clubs(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each member a home club by deterministic sampling with the regional weights."""
    return clubs.assign_home_clubs(
        MEMBERS.read(spark, folder), STORES.read(spark, folder)
    )


def duplicate_member_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group memberships linked by shared emails or phones, as candidates for deduplication."""
    return duplicates.duplicate_member_groups(MEMBERS.read(spark, folder))
