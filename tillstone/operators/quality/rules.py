"""Data quality rules for the base tables, with a count of failing rows per rule."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import TIERS
from tillstone.sources.tables import SALES

SALES_MEASURES = ("revenue", "transaction_count", "units_sold")
REQUIRED_MEMBER_COLUMNS = (
    "home_club_id",
    "membership_tier",
    "member_since",
    "lifetime_spend",
    "total_visits",
    "last_visit_date",
)


def data_quality_rules(
    sales: DataFrame, members: DataFrame, stores: DataFrame, as_of: date
) -> DataFrame:
    """Return the checked and failed row counts for each rule. Null values fail only the null checks.

    Each table is scanned once and pre-aggregated by store, so only the counts are joined to ``stores``.
    """
    sales_violations = {
        "sales_null_category": F.isnull("category"),
        "sales_null_measure": _any_null(SALES_MEASURES),
        "sales_negative_measure": F.least(*SALES_MEASURES) < 0,
    }
    member_violations = {
        "member_null_field": _any_null(REQUIRED_MEMBER_COLUMNS),
        "member_unknown_tier": ~F.col("membership_tier").isin(*TIERS),
        "member_negative_spend": F.col("lifetime_spend") < 0,
        "member_no_visits": F.col("total_visits") < 1,
        "member_bad_last_visit": F.expr("last_visit_date < member_since")
        | (F.col("last_visit_date") > as_of),
    }
    sales_per_key = sales.groupBy(*SALES.key).agg(
        *_violation_count_aggregates(sales_violations)
    )
    sales_per_store = sales_per_key.groupBy("store_id").agg(
        *(F.sum(name).alias(name) for name in ("checked_rows", *sales_violations)),
        F.expr("sum(IF(checked_rows > 1, checked_rows, 0)) AS sales_repeated_key"),
    )
    members_per_store = members.groupBy(F.col("home_club_id").alias("store_id")).agg(
        *_violation_count_aggregates(member_violations)
    )
    return _summarise_rule_results(
        sales_per_store, stores, "sales_unknown_store"
    ).unionByName(
        _summarise_rule_results(members_per_store, stores, "member_unknown_store")
    )


def _any_null(columns: tuple[str, ...]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def _violation_count_aggregates(violations: Mapping[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("checked_rows"),
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items()),
    ]


def _summarise_rule_results(
    store_counts: DataFrame, stores: DataFrame, unknown_store_rule: str
) -> DataFrame:
    """Add the unknown-store check to the per-store counts, sum them, and unpivot to one row per rule."""
    joined = store_counts.join(
        stores.selectExpr("store_id AS known_id"), F.expr("store_id = known_id"), "left"
    )
    counts = joined.withColumn(
        unknown_store_rule,
        F.expr("IF(store_id IS NOT NULL AND known_id IS NULL, checked_rows, 0)"),
    ).drop("store_id", "known_id")
    totals = counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
    )
    return totals.unpivot("checked_rows", None, "rule", "failed_rows").selectExpr(
        "rule", "checked_rows", "failed_rows", "failed_rows = 0 AS passed"
    )
