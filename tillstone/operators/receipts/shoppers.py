"""Member behaviour analyses: home stores, changes in activity and store revenue concentration."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.business import ReportPeriod
from tillstone.functions.dates import days_since, truncate_to_month
from tillstone.functions.money import cents, percent, sum_or_zero
from tillstone.operators.members.activity import RECENCY_BANDS
from tillstone.operators.ordering import (
    group_size,
    position,
    running_sum,
    with_window_measures,
    group_aggregate,
)
from tillstone.operators.receipts.lines import HAS_CARD
from tillstone.operators.receipts.marts import deduplicate_card_lines
from tillstone.sources.scratch import materialize

STATUSES = RECENCY_BANDS.labelled("Active", "Recent", "At Risk", "Churning")

# Each HyperLogLog sketch has 2**13 registers, giving a 1.15% standard error in at most 8 KB per group.
SKETCH_BITS = 13


def member_home_store(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each member's top store by receipt count with their home club. The lowest store ID breaks ties."""
    visits = (
        lines.filter(HAS_CARD)
        .groupBy("customer_id", "store_id")
        .agg(F.count_distinct("receipt_id").alias("visits"))
    )
    top_stores = visits.groupBy("customer_id").agg(
        F.expr("min(struct(-visits AS minus_visits, store_id)) AS home"),
        F.count("*").alias("stores_visited"),
    )
    return top_stores.join(members, "customer_id").selectExpr(
        "customer_id",
        "home.store_id AS home_store_id",
        "-home.minus_visits AS home_visits",
        "stores_visited",
        "home_club_id",
        "NOT (home_club_id <=> home.store_id) AS differs",
    )


def activity_migration(
    lines: DataFrame, members: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Aggregate member count and spend per recency band transition from the reporting date to the review date."""
    latest_purchases = (
        lines.filter(
            f"sold_at < TIMESTAMP_NTZ '{period.review_date + timedelta(days=1)}'"
        )
        .groupBy("customer_id")
        .agg(F.expr("date(max(sold_at)) AS sold_on"))
    )
    recency_days = {
        "at_report": days_since("last_visit_date", period.as_of),
        "at_review": days_since(
            "greatest(last_visit_date, sold_on)", period.review_date
        ),
    }
    transitions = (
        members.join(latest_purchases, "customer_id", "left")
        .withColumns(recency_days)
        .groupBy(
            STATUSES.number("at_report").alias("from_band"),
            STATUSES.number("at_review").alias("to_band"),
        )
        .agg(
            F.count("*").alias("customers"),
            sum_or_zero("lifetime_spend").alias("lifetime_spend"),
        )
    )
    return transitions.select(
        STATUSES.label("from_band").alias("from_status"),
        STATUSES.label("to_band").alias("to_status"),
        "customers",
        "lifetime_spend",
        percent(
            "customers", F.sum("customers").over(Window.partitionBy("from_band"))
        ).alias("pct_of_from"),
    )


def store_revenue_concentration(lines: DataFrame) -> DataFrame:
    """Return each store's revenue share from its top customer and top 20%, and how many customers make up 80%.

    Only cards with positive net spend are included. Hot stores are ranked in slices to limit skew.
    """
    customer_spend = (
        deduplicate_card_lines(lines, "store_id")
        .groupBy("store_id", "customer_id")
        .agg(F.sum(cents("amount")).alias("cents"))
        .filter("cents > 0")
    )
    ranked = with_window_measures(
        materialize(customer_spend),
        [F.expr("-cents"), "customer_id"],
        by=["store_id"],
        place=position(),
        cents_so_far=running_sum("cents"),
        store_cents=group_aggregate(F.sum, "cents"),
        store_customers=group_size(),
    )
    return ranked.groupBy("store_id").agg(
        F.count("*").alias("customers"),
        (F.sum("cents") / 100).alias("revenue"),
        percent(F.max("cents"), F.sum("cents")).alias("top_customer_pct"),
        percent(
            F.expr("sum(IF(5 * place <= store_customers, cents, 0))"), F.sum("cents")
        ).alias("top_20_pct"),
        F.expr(
            "1 + count_if(5 * cents_so_far < 4 * store_cents) AS customers_for_80_pct"
        ),
    )


def approx_active_members(lines: DataFrame) -> DataFrame:
    """Estimate distinct cards per store and month. A null store or month marks a total over that dimension.

    HyperLogLog sketches are built once at the finest grain, then merged to compute the totals.
    """
    sketches = (
        lines.filter(HAS_CARD)
        .groupBy("store_id", truncate_to_month("sold_at").alias("month"))
        .agg(F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("cards"))
    )
    return sketches.cube("store_id", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("active_members")
    )
