"""Dashboard queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.dashboard import charts, headlines
from tillstone.sources.tables import MEMBERS, SALES


def executive_summary(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the eight chain-level KPIs as a single row, without writing any output."""
    return headlines.executive_summary(
        SALES.read(spark, folder), MEMBERS.read(spark, folder), period
    )


def kpi_cards(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the report's seven headline KPIs as numeric values and display strings."""
    return headlines.kpi_cards(executive_summary(spark, folder, period), period.year)


def extra_chart_data(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Return the data for the long report's quarterly, yearly growth, tenure and category growth charts."""
    return charts.extra_chart_data(
        SALES.read(spark, folder), MEMBERS.read(spark, folder), period
    )
