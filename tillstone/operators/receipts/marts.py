"""Monthly sales and member data marts built from receipt lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import CATEGORIES, SPEND_COLUMNS, spend_column
from tillstone.functions.dates import days_since
from tillstone.functions.money import add_amounts, sum_or_zero
from tillstone.operators.receipts.lines import (
    HAS_CARD,
    deduplicate_and_flag_lines,
    deduplicate_lines,
    with_sale_dates,
)
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import MEMBERS, SALES

DAYS_PER_YEAR = 365


def monthly_sales_measures() -> list[Column]:
    """Return the monthly sales aggregates for ``deduplicate_lines`` output. Sums are 0 when returns exceed sales."""
    return [
        F.greatest(sum_or_zero("amount"), F.lit(0.0)).alias("revenue"),
        F.expr("count_if(opens_receipt) AS transaction_count"),
        F.expr("greatest(sum(quantity), 0) AS units_sold"),
    ]


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, receipt count and units by store, month of sale and category."""
    deduplicated = deduplicate_lines(
        with_sale_dates(lines), SALES.key, ["quantity", "amount"]
    )
    return deduplicated.groupBy(*SALES.key).agg(*monthly_sales_measures())


def deduplicate_card_lines(
    lines: DataFrame, *detail_cols: str, like: DataFrame | None = None
) -> DataFrame:
    """Run ``deduplicate_lines`` on lines with a membership card, keeping customer ID, amount and ``detail_cols``."""
    card_lines = with_sale_dates(lines).filter(HAS_CARD)
    return deduplicate_lines(
        card_lines,
        ["customer_id"],
        ["amount", *detail_cols],
        like=lines if like is None else like,
    )


def category_spend_aggregates() -> list[Column]:
    """Return one spend aggregate per standard category, aliased to match the member table's spend columns."""
    return [
        sum_or_zero("amount", f"category = '{name}'").alias(spend_column(name))
        for name in CATEGORIES
    ]


def card_totals(deduplicated_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate spend, visits, and first and last visit dates per card.

    Aggregating before the join to members avoids skew from hot cards.
    """
    return deduplicated_lines.groupBy("customer_id").agg(
        sum_or_zero("amount").alias("total_spend"),
        F.count_if("opens_receipt").alias("total_visits"),
        F.min("sold_on").alias("first_visit_date"),
        F.max("sold_on").alias("last_visit_date"),
        *extra_aggs,
    )


def member_profiles(lines: DataFrame, members: DataFrame, as_of: date) -> DataFrame:
    """Return spend, visits, basket size, first and last visit, and tenure for each known member with receipt lines."""
    totals = card_totals(deduplicate_card_lines(lines, "sold_on"))
    return totals.join(
        members.select("customer_id", "membership_tier", "member_since"), "customer_id"
    ).select(
        "customer_id",
        "membership_tier",
        "total_spend",
        "total_visits",
        F.expr("total_spend / total_visits AS avg_basket_size"),
        "first_visit_date",
        "last_visit_date",
        (days_since("member_since", as_of) / DAYS_PER_YEAR).alias("tenure_years"),
    )


def member_category_spend(lines: DataFrame) -> DataFrame:
    """Return each card's spend per standard category, in other or null categories, and in total."""
    return (
        deduplicate_card_lines(lines, "category")
        .groupBy("customer_id")
        .agg(
            *category_spend_aggregates(),
            sum_or_zero("amount", f"(category IN {CATEGORIES}) IS NOT TRUE").alias(
                "spend_other"
            ),
            sum_or_zero("amount").alias("total_spend"),
        )
    )


def build_sales_and_members(
    lines: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build ``monthly_sales`` and the member table, computing all measures from the receipt lines.

    Members without lines are excluded. The lines are sampled, read and shuffled once for both outputs.
    """
    flag_groups = {"opens_receipt": SALES.key, "opens_visit": ["customer_id"]}
    deduplicated = deduplicate_and_flag_lines(
        with_sale_dates(lines), flag_groups, ["quantity", "amount", "sold_on"]
    )
    totals = materialize(
        deduplicated.groupingSets(
            list(flag_groups.values()), *SALES.key, "customer_id"
        ).agg(
            *monthly_sales_measures(),
            sum_or_zero("amount").alias("lifetime_spend"),
            F.count_if("opens_visit").alias("total_visits"),
            F.max("sold_on").alias("last_visit_date"),
            *category_spend_aggregates(),
        )
    )
    measures = totals.drop(*SALES.columns).withColumn(
        "avg_basket_size", F.expr("lifetime_spend / total_visits")
    )
    member_attributes = members.drop(*measures.columns[1:])
    sales = totals.filter("store_id IS NOT NULL").select(*SALES.columns)
    return sales, member_attributes.join(
        measures.filter(HAS_CARD), "customer_id"
    ).selectExpr(*MEMBERS.columns)


def apply_new_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Incrementally update members with the ``card_totals`` of new lines, including category spend.

    Members without purchases are left unchanged, including any null values.
    """
    spend = add_amounts("lifetime_spend", "bought.total_spend")
    visits = F.expr("coalesce(total_visits, 0) + bought.total_visits")
    updates = {
        "lifetime_spend": spend,
        "total_visits": visits,
        "avg_basket_size": spend / F.greatest(visits, F.lit(1)),
        "last_visit_date": F.greatest("last_visit_date", "bought.last_visit_date"),
        **{name: add_amounts(name, f"bought.{name}") for name in SPEND_COLUMNS},
    }
    has_purchases = F.isnotnull("bought")
    return (
        members.join(
            purchases.selectExpr("customer_id", "struct(*) AS bought"),
            "customer_id",
            "left",
        )
        .withColumns(
            {
                name: F.when(has_purchases, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        .drop("bought")
    )
