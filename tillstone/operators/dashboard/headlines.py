"""Chain-level and store-level executive summaries and their KPI cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import ACTIVE_DAYS, AT_RISK_DAYS, PREMIUM_TIER, ReportPeriod
from tillstone.functions.dates import in_years, older_than
from tillstone.functions.money import (
    MILLION,
    THOUSAND,
    growth_pct,
    mean,
    percent,
    total,
)
from tillstone.operators.frames import attach_scalar_columns


def _revenue_aggregates(period: ReportPeriod) -> list[Column]:
    years = (period.year, period.year - 1)
    yearly_totals = [
        total("revenue", in_years("month", year)).alias(f"revenue_{year}")
        for year in years
    ]
    return [total("revenue").alias("total_revenue"), *yearly_totals]


def _membership_aggregates(period: ReportPeriod) -> list[Column]:
    """Build the membership aggregates. Members with no last visit date count as neither active nor at risk."""
    inactive, at_risk = (
        older_than("last_visit_date", days, period.as_of)
        for days in (ACTIVE_DAYS, AT_RISK_DAYS)
    )
    premium_spend = total("lifetime_spend", f"membership_tier = '{PREMIUM_TIER}'")
    return [
        F.count("*").alias("total_customers"),
        mean("lifetime_spend").alias("avg_ltv"),
        percent(premium_spend, total("lifetime_spend")).alias(
            "inner_circle_revenue_pct"
        ),
        F.expr(f"count_if(NOT {inactive}) AS active_customers"),
        F.expr(f"count_if({at_risk}) AS at_risk_customers"),
    ]


def executive_summary(
    sales: DataFrame, members: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Return one row with total, report-year and prior-year revenue, plus membership size, value and activity."""
    return attach_scalar_columns(
        sales.agg(*_revenue_aggregates(period)),
        members.agg(*_membership_aggregates(period)),
    )


def store_summaries(
    stores: DataFrame, sales: DataFrame, members: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Compute an executive summary for each store in ``stores`` from its sales and registered members."""
    members_by_store = members.groupBy(F.col("home_club_id").alias("store_id"))
    return (
        stores.select("store_id", "store_name")
        .join(
            sales.groupBy("store_id").agg(*_revenue_aggregates(period)),
            "store_id",
            "left",
        )
        .join(members_by_store.agg(*_membership_aggregates(period)), "store_id", "left")
        .fillna(0, ["total_customers", "active_customers", "at_risk_customers"])
    )


def cards(year: int) -> Column:
    """Build an array of seven (label, value, display) structs from summary columns; null values get a null display."""

    def build_card(
        label: str, value: Column, display_format: str, unit: int = 1
    ) -> Column:
        display = F.when(
            value.isNotNull(),
            F.format_string(display_format, value if unit == 1 else value / unit),
        )
        return F.struct(
            F.lit(label).alias("label"),
            value.cast("double").alias("value"),
            display.alias("display"),
        )

    return F.array(
        build_card("Total Revenue", F.col("total_revenue"), "$%.1fM", MILLION),
        build_card(
            "YoY Growth",
            growth_pct(f"revenue_{year - 1}", f"revenue_{year}"),
            "%+.1f%%",
        ),
        build_card("Total Customers", F.col("total_customers"), "%,d"),
        build_card("Avg Lifetime Value", F.col("avg_ltv"), "$%.1fK", THOUSAND),
        build_card(
            "Inner Circle Revenue %", F.col("inner_circle_revenue_pct"), "%.1f%%"
        ),
        build_card("Active Customers (30d)", F.col("active_customers"), "%,d"),
        build_card("At-Risk Customers", F.col("at_risk_customers"), "%,d"),
    )


def kpi_cards(summary: DataFrame, year: int) -> DataFrame:
    """Explode the ``cards`` of an executive summary into seven rows."""
    return summary.select(F.inline(cards(year)))
