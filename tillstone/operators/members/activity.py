"""Member visit recency and outreach lists for members at risk of churning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.business import (
    ACTIVE_DAYS,
    AT_RISK_DAYS,
    CHURNED_DAYS,
    HIGH_VALUE_SPEND,
    LAPSING_DAYS,
    SPEND_COLUMNS,
)
from tillstone.functions.bands import Bands
from tillstone.functions.dates import days_since, older_than
from tillstone.functions.money import mean, percent, total
from tillstone.operators.ordering import top_rows

# Bands of days since the last visit, with the labels used by the dashboard and the detailed report.
RECENCY_BANDS = Bands(
    (ACTIVE_DAYS, LAPSING_DAYS, AT_RISK_DAYS),
    (
        "1-Active (0-30 days)",
        "2-Recent (31-60 days)",
        "3-At Risk (61-90 days)",
        "4-Churning (90+ days)",
    ),
)
DETAILED_RECENCY_BANDS = Bands(
    (ACTIVE_DAYS, LAPSING_DAYS, AT_RISK_DAYS, CHURNED_DAYS),
    (
        "Active (0-30 days)",
        "Recent (31-60 days)",
        "At Risk (61-90 days)",
        "Churning (91-180 days)",
        "Churned (180+ days)",
    ),
)


def recency_bands(members: DataFrame, as_of: date, bands: Bands) -> DataFrame:
    """Aggregate members and spend per non-empty band. Future visit dates fall in the first band, nulls in the last."""
    with_recency = members.withColumn("days", days_since("last_visit_date", as_of))
    band_stats = with_recency.groupBy(bands.number("days").alias("band")).agg(
        F.min("days").alias("min_days"),
        F.count("*").alias("customers"),
        mean("lifetime_spend").alias("avg_ltv"),
        total("lifetime_spend").alias("spend"),
    )
    total_customers = F.sum("customers").over(Window.partitionBy())
    return band_stats.withColumns(
        {
            "activity_status": bands.label("band"),
            "pct": percent("customers", total_customers),
        }
    )


def activity_status(members: DataFrame, as_of: date) -> DataFrame:
    """Return member count and lifetime value for the dashboard's four recency bands."""
    return recency_bands(members, as_of, RECENCY_BANDS).selectExpr(
        "activity_status", "customers", "pct", "avg_ltv", "spend AS total_value_at_risk"
    )


def activity_status_detailed(members: DataFrame, as_of: date) -> DataFrame:
    """Return member count and lifetime value for five recency bands, with ``min_days`` as a sort key."""
    return recency_bands(members, as_of, DETAILED_RECENCY_BANDS).selectExpr(
        "activity_status",
        "min_days",
        "customers",
        "pct",
        "avg_ltv",
        "spend AS total_at_risk_value",
    )


def _filter_high_value_lapsing(
    members: DataFrame, as_of: date, days: int, spend: float
) -> DataFrame:
    lapsing = members.filter(older_than("last_visit_date", days, as_of)).filter(
        f"lifetime_spend > {spend}"
    )
    return lapsing.withColumn("days_since_visit", days_since("last_visit_date", as_of))


def high_value_at_risk(
    members: DataFrame,
    as_of: date,
    count: int = 20,
    days: int = LAPSING_DAYS,
    spend: float = HIGH_VALUE_SPEND,
) -> DataFrame:
    """Return the top spenders with lifetime spend above ``spend`` who have been inactive for more than ``days``."""
    candidates = _filter_high_value_lapsing(members, as_of, days, spend).select(
        "customer_id",
        "first_name",
        "last_name",
        "membership_tier",
        "lifetime_spend",
        "last_visit_date",
        "days_since_visit",
    )
    return top_rows(candidates, [F.desc("lifetime_spend"), "customer_id"], count)


def store_at_risk_lists(
    members: DataFrame, stores: DataFrame, as_of: date, count: int = 10
) -> DataFrame:
    """Return each known store's highest-value lapsing members, with each member's top spend category.

    Spark applies the limit in every task before the shuffle, so a hot store key does not cause skew.
    """
    category_cases = " ".join(
        f"WHEN {name} THEN '{name.removeprefix('spend_')}'" for name in SPEND_COLUMNS
    )
    candidates = (
        _filter_high_value_lapsing(members, as_of, LAPSING_DAYS, HIGH_VALUE_SPEND)
        .withColumn("top_spend", F.greatest(*SPEND_COLUMNS))
        .withColumns(
            {
                "store_id": F.col("home_club_id"),
                "top_category": F.expr(f"CASE top_spend {category_cases} END"),
            }
        )
    )
    store_window = Window.partitionBy("store_id").orderBy(
        F.desc("lifetime_spend"), "customer_id"
    )
    top_per_store = candidates.withColumn(
        "position", F.row_number().over(store_window)
    ).filter(F.col("position") <= count)
    return top_per_store.join(stores, "store_id").select(
        "store_id",
        "position",
        "store_name",
        "customer_id",
        "email",
        "lifetime_spend",
        "days_since_visit",
        "top_category",
    )
