"""Queries over the append-only insight log. Entries with a null ``store_id`` apply to the whole chain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import CHART_SECTION, REPORT_CHARTS
from tillstone.functions.binding import let
from tillstone.functions.json_fields import json_integer, json_number, parse_object
from tillstone.functions.text import line_feeds_to_html, trim_ascii
from tillstone.operators.joins import null_safe_join
from tillstone.operators.ordering import (
    latest_per_key,
    previous_row,
    with_window_measures,
)

ENTRY_ORDER = ("generated_at", "insight_id")

# Placeholders displayed when the log has no entry for a page.
NO_MODEL = "N/A"
NO_INSIGHTS = "No AI insights available."

# Matches a chart comment from its bold label up to the next bold word or the end of the text.
COMMENT_PATTERN = r"(?is)\*\*{keyword}[^:]*:\*\*\s*(.+?)(?=\*\*[A-Z]|\z)"


def get_latest_entries(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest entry for each store and for the chain."""
    return latest_per_key(log, ["store_id"], ENTRY_ORDER, columns)


def default_if_no_entry(value: Column, default: str) -> Column:
    """Return ``default`` for rows with no matching log entry; otherwise return ``value``, even if it is null."""
    return F.when(F.isnull("insight_id"), default).otherwise(value)


def latest_insights(log: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the latest entry, or a placeholder, for each known store and the chain. Line feeds become ``<br>``."""
    chain_row = stores.sparkSession.sql("SELECT bigint(NULL) AS store_id")
    latest = get_latest_entries(
        log, ["insight_id", "model_used", "generated_at", "insights"]
    )
    return null_safe_join(
        stores.select("store_id").union(chain_row), latest, ["store_id"], "left"
    ).select(
        "store_id",
        "insight_id",
        default_if_no_entry(F.col("model_used"), NO_MODEL).alias("model_used"),
        "generated_at",
        default_if_no_entry(line_feeds_to_html("insights"), NO_INSIGHTS).alias(
            "insights_html"
        ),
    )


def extract_chart_comments(insights_col: str) -> Column:
    """Extract an array with a single-line comment for each report chart, or null for charts without one."""
    patterns = [
        COMMENT_PATTERN.format(keyword=chart.keyword) for chart in REPORT_CHARTS
    ]
    chart_section = F.get(F.split(insights_col, CHART_SECTION, 2), 1)
    matches = let(
        chart_section,
        lambda text: F.array(
            *(F.regexp_extract(text, pattern, 1) for pattern in patterns)
        ),
    )
    return F.transform(
        matches,
        lambda text: F.when(text != "", F.regexp_replace(trim_ascii(text), "\n+", " ")),
    )


def chart_commentary(log: DataFrame) -> DataFrame:
    """Return one row per log entry and commented chart. Deduplication shuffles only the extracted comments."""
    comments = log.select(
        "insight_id", extract_chart_comments("insights").alias("comments")
    ).distinct()
    exploded = comments.select(
        "insight_id", F.posexplode_outer("comments").alias("index", "commentary")
    )
    return exploded.filter("commentary IS NOT NULL").selectExpr(
        "insight_id", "index + 1 AS chart_no", "commentary"
    )


def insight_kpi_history(log: DataFrame) -> DataFrame:
    """Return each entry's stored revenue and at-risk member count, and the count's change since the previous entry.

    A KPI is null if the JSON is malformed or does not contain a number of the expected type.
    """
    parsed = parse_object(
        "analysis_data_json",
        "executive_summary struct<total_revenue variant, at_risk_customers variant>",
    )
    kpis = log.withColumn("summary", parsed["executive_summary"]).select(
        "store_id",
        *ENTRY_ORDER,
        json_number(F.col("summary.total_revenue")).alias("total_revenue"),
        json_integer(F.col("summary.at_risk_customers")).alias("at_risk_customers"),
    )
    previous_entry = previous_row("insight_id", "at_risk_customers")
    history = with_window_measures(
        kpis.distinct(), ENTRY_ORDER, by=["store_id"], like=log, before=previous_entry
    )
    return history.selectExpr(
        "insight_id",
        "store_id",
        "total_revenue",
        "at_risk_customers",
        "before.insight_id AS previous_insight_id",
        "try_subtract(at_risk_customers, before.at_risk_customers) AS at_risk_change",
    )
