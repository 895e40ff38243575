"""Reporting stage 2: save the dashboard summaries. Also provides the deep-dive tables for analysts."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.business import ReportPeriod
from tillstone.operators.dashboard.headlines import executive_summary
from tillstone.operators.members import activity, concentration, value
from tillstone.operators.sales import categories, stores, trends
from tillstone.operators.sales.rollup import roll_up_sales
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Schema
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import MEMBERS, SALES

Analyses = Mapping[str, Callable[[], DataFrame]]

EXECUTIVE_SUMMARY = "exec_summary"
SUMMARY_TABLES = (
    EXECUTIVE_SUMMARY,
    "store_performance_summary",
    "category_performance_summary",
    "customer_tier_summary",
    "customer_activity_summary",
    "high_value_at_risk_customers",
    "monthly_revenue_trend",
    "seasonality_index",
)
DEEP_DIVE_PREFIX = "deep_dive_"


def build_dashboard_summaries(
    sales: DataFrame, members: DataFrame, period: ReportPeriod
) -> Analyses:
    """Return builders for the eight summaries by table name. Except for store performance, sales are scanned once."""
    by_month = materialize(roll_up_sales(sales, "month", "category"))
    return {
        EXECUTIVE_SUMMARY: lambda: executive_summary(
            by_month, members, period
        ).withColumn("report_generated_at", F.localtimestamp()),
        "store_performance_summary": partial(stores.store_performance, sales),
        "category_performance_summary": partial(
            categories.category_performance, by_month
        ),
        "customer_tier_summary": partial(value.tier_analysis, members),
        "customer_activity_summary": partial(
            activity.activity_status, members, period.as_of
        ),
        "high_value_at_risk_customers": partial(
            activity.high_value_at_risk, members, period.as_of
        ),
        "monthly_revenue_trend": partial(trends.monthly_revenue_trend, by_month),
        "seasonality_index": partial(trends.seasonality_index, by_month),
    }


def build_deep_dive_analyses(
    sales: DataFrame, members: DataFrame, period: ReportPeriod
) -> Analyses:
    """Return builders for the nineteen deep-dive analyses, in presentation order."""
    by_month = materialize(roll_up_sales(sales, "month", "category"))
    by_store = materialize(roll_up_sales(sales, "store_id"))
    return {
        "overall_metrics": partial(trends.overall_metrics, sales),
        "monthly_revenue_trend": partial(trends.monthly_revenue_trend, by_month),
        "yoy_comparison": partial(trends.yoy_comparison, by_month, period.year),
        "quarterly_revenue": partial(trends.quarterly_revenue, by_month),
        "top_bottom_stores": partial(stores.top_bottom_stores, by_store),
        "store_variance": partial(stores.store_variance, by_store),
        "category_performance": partial(categories.category_performance, by_month),
        "category_growth": partial(
            categories.category_growth, by_month, period.split_date
        ),
        "customer_overview": partial(value.customer_overview, members),
        "tier_analysis": partial(value.tier_analysis, members),
        "tenure_analysis": partial(value.tenure_analysis, members, period.as_of),
        "top_customers": partial(value.top_customers, members),
        "revenue_concentration": partial(concentration.revenue_concentration, members),
        "activity_status_detailed": partial(
            activity.activity_status_detailed, members, period.as_of
        ),
        "high_value_at_risk": partial(
            activity.high_value_at_risk, members, period.as_of, count=10
        ),
        "category_spend_by_tier": partial(value.category_spend_by_tier, members),
        "top_stores_by_member_value": partial(
            value.top_stores_by_member_value, members
        ),
        "seasonality_index": partial(trends.seasonality_index, by_month),
        EXECUTIVE_SUMMARY: partial(executive_summary, by_month, members, period),
    }


def save_analyses(
    schema: Schema, analyses: Analyses, prefix: str = ""
) -> dict[str, DataFrame]:
    """Concurrently overwrite one table per analysis and return the saved tables.

    A failed analysis leaves its table unchanged and is reported in ``ConcurrentJobsError``; the rest are saved.
    """

    def save(name: str) -> DataFrame:
        schema.replace(prefix + name, analyses[name]())
        return schema.read(prefix + name)

    return run_concurrently(
        schema.spark, {name: partial(save, name) for name in analyses}
    )


def run_executive_analysis(
    schema: Schema, period: ReportPeriod
) -> dict[str, DataFrame]:
    """Rebuild the eight summary tables from the schema's base tables."""
    return save_analyses(
        schema,
        build_dashboard_summaries(
            schema.read(SALES.name), schema.read(MEMBERS.name), period
        ),
    )


def run_deep_dive(schema: Schema, period: ReportPeriod) -> dict[str, DataFrame]:
    """Rebuild the nineteen ``deep_dive_`` tables from the schema's base tables."""
    analyses = build_deep_dive_analyses(
        schema.read(SALES.name), schema.read(MEMBERS.name), period
    )
    return save_analyses(schema, analyses, DEEP_DIVE_PREFIX)
