"""Member lifetime value: overall and by tier, tenure and home club."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import AT_RISK_DAYS
from tillstone.functions.bands import Bands
from tillstone.functions.dates import days_since, older_than
from tillstone.functions.money import cents, mean, total
from tillstone.operators.frames import with_percent_of_total
from tillstone.operators.ordering import top_rows

# Tenure limits in days: under 1, 3, 5 and 10 years, assuming 365-day years.
TENURE_BANDS = Bands(
    (364, 1094, 1824, 3649),
    ("< 1 year", "1-3 years", "3-5 years", "5-10 years", "10+ years"),
)

# Categories compared across tiers, matching the suffixes of the member table's spend columns.
KEY_CATEGORIES = ("grocery", "meat_seafood", "electronics", "household", "beverages")


def _shopping_behaviour_aggregates() -> list[Column]:
    """Return aggregates for mean member spend, visits and basket size. Basket size is not weighted by visits."""
    return [
        mean("lifetime_spend").alias("avg_lifetime_spend"),
        F.avg("total_visits").alias("avg_visits"),
        F.avg("avg_basket_size").alias("avg_basket"),
    ]


def customer_overview(members: DataFrame) -> DataFrame:
    """Return one row with the member count, total spend, and mean spend, visits and basket size."""
    return members.agg(
        F.count("*").alias("total_customers"),
        total("lifetime_spend").alias("total_lifetime_spend"),
        *_shopping_behaviour_aggregates(),
    )


def tier_analysis(members: DataFrame) -> DataFrame:
    """Return each tier's member count, spend, share of both totals and shopping behaviour."""
    tier_stats = members.groupBy("membership_tier").agg(
        F.count("*").alias("customer_count"),
        total("lifetime_spend").alias("total_spend"),
        *_shopping_behaviour_aggregates(),
    )
    return with_percent_of_total(
        tier_stats, pct_of_customers="customer_count", pct_of_revenue="total_spend"
    ).select(
        "membership_tier",
        "customer_count",
        "pct_of_customers",
        "total_spend",
        "pct_of_revenue",
        "avg_lifetime_spend",
        "avg_visits",
        "avg_basket",
    )


def category_spend_by_tier(members: DataFrame) -> DataFrame:
    """Return mean lifetime spend per tier, for each key category (rounded to the cent) and overall."""
    return members.groupBy("membership_tier").agg(
        *(
            (F.round(F.avg(cents(f"spend_{category}"))) / 100).alias(category)
            for category in KEY_CATEGORIES
        ),
        mean("lifetime_spend").alias("avg_lifetime_spend"),
    )


def tenure_analysis(
    members: DataFrame, as_of: date, bands: Bands = TENURE_BANDS
) -> DataFrame:
    """Return member count, mean spend and mean visits per tenure band. Null ``member_since`` falls in the last band."""
    with_tenure = members.withColumn("days", days_since("member_since", as_of))
    band_stats = with_tenure.groupBy(bands.number("days").alias("bucket_order")).agg(
        F.count("*").alias("customers"),
        mean("lifetime_spend").alias("avg_ltv"),
        F.avg("total_visits").alias("avg_visits"),
    )
    return band_stats.select(bands.label("bucket_order").alias("tenure_bucket"), "*")


def top_customers(members: DataFrame, count: int = 20) -> DataFrame:
    """Return the top members by lifetime spend, breaking ties by lowest customer id."""
    profiles = members.select(
        "customer_id",
        "first_name",
        "last_name",
        "membership_tier",
        "home_club_id",
        "lifetime_spend",
        "total_visits",
        "avg_basket_size",
    )
    return top_rows(profiles, [F.desc("lifetime_spend"), "customer_id"], count)


def top_stores_by_member_value(members: DataFrame, count: int = 10) -> DataFrame:
    """Return the top home clubs by total member spend. Members without a club are ranked as one group."""
    club_stats = members.groupBy(F.col("home_club_id").alias("store_id")).agg(
        F.count("*").alias("customer_count"),
        mean("lifetime_spend").alias("avg_customer_ltv"),
        total("lifetime_spend").alias("total_customer_value"),
    )
    return top_rows(
        club_stats,
        [F.desc("total_customer_value"), F.asc_nulls_last("store_id")],
        count,
    )


def members_per_store(members: DataFrame, as_of: date) -> DataFrame:
    """Return member count and lifetime spend per home club, for all members and for those at risk."""
    at_risk = older_than("last_visit_date", AT_RISK_DAYS, as_of)
    return members.groupBy(F.col("home_club_id").alias("store_id")).agg(
        F.count("*").alias("members"),
        total("lifetime_spend").alias("member_value"),
        F.count_if(F.expr(at_risk)).alias("at_risk_members"),
        total("lifetime_spend", at_risk).alias("value_at_risk"),
    )
