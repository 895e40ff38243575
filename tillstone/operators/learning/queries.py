"""Model training and scoring queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import DEFAULT_PERIOD, ReportPeriod, month_start
from tillstone.operators.learning import churn, factor_fit, forecast, segments
from tillstone.sources.tables import MEMBERS, RECEIPT_LINES, SALES


def churn_risk_model(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Predict each member's 90-day churn probability, holding out 20% of members for evaluation."""
    return churn.churn_scores(
        MEMBERS.read(spark, folder), RECEIPT_LINES.read(spark, folder), period.as_of
    )


def member_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster members into five segments by spend mix rather than total spend."""
    return segments.member_spend_segments(MEMBERS.read(spark, folder))


def revenue_forecast(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Backtest the revenue forecast on the last three months of the report period, per store and category."""
    return forecast.revenue_forecast(
        SALES.read(spark, folder), month_start(period.as_of, -2)
    )


def revenue_factor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual revenue per store, month and category with that expected from store size and seasonality."""
    return factor_fit.revenue_factor_fit(SALES.read(spark, folder))
