"""Entry points that run the data quality checks and profiling on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.operators.frames import union_all
from tillstone.operators.quality import profiles, rules
from tillstone.sources.tables import MEMBERS, SALES, STORES


def data_quality_rules(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Count base table violations of 11 rules covering missing values, duplicates, invalid values and unknown stores."""
    return rules.data_quality_rules(
        SALES.read(spark, folder),
        MEMBERS.read(spark, folder),
        STORES.read(spark, folder),
        period.as_of,
    )


def column_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each category, store, tier and home club to expose misspelt and missing labels."""
    sales_counts = profiles.value_counts(
        SALES.read(spark, folder), ["category", "store_id"]
    )
    return sales_counts.unionByName(
        profiles.value_counts(
            MEMBERS.read(spark, folder), ["membership_tier", "home_club_id"]
        )
    )


def base_table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """List every base table column with its data type and null count, to show which fields a feed leaves empty."""
    return union_all(
        profiles.column_null_counts(table.read(spark, folder)).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in (SALES, MEMBERS)
    )
