"""Prompt generation and insight log queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.insights import log, prompts
from tillstone.sources.tables import INSIGHT_LOG, MEMBERS, SALES, STORES


def latest_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest commentary to display on the store and chain web pages."""
    return log.latest_insights(
        INSIGHT_LOG.read(spark, folder), STORES.read(spark, folder)
    )


def chart_commentary(spark: SparkSession, folder: str) -> DataFrame:
    """Extract per-chart comments from each log entry for use as captions."""
    return log.chart_commentary(INSIGHT_LOG.read(spark, folder))


def insight_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct revenue and at-risk member history from the metrics stored with past log entries."""
    return log.insight_kpi_history(INSIGHT_LOG.read(spark, folder))


def store_insight_prompts(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return one LLM prompt per store, along with the store's KPIs."""
    return prompts.store_insight_prompts(
        STORES.read(spark, folder),
        SALES.read(spark, folder),
        MEMBERS.read(spark, folder),
        period.as_of,
    )
