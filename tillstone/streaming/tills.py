"""Tables updated incrementally from the stream of point-of-sale receipt lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstone.business import HIGH_VALUE_SPEND, LAPSING_DAYS
from tillstone.functions.dates import older_than
from tillstone.functions.money import sum_or_zero
from tillstone.operators.joins import (
    build_bloom_filter,
    apply_bloom_filter,
    prefilter_by_bloom,
)
from tillstone.operators.receipts.lines import HAS_CARD, with_sale_dates
from tillstone.plans.ledger import LineLedger
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import SALES
from tillstone.streaming.runner import start_stream
from tillstone.streaming.totals import RunningTotals

IS_LATE = "received_at - sold_at > INTERVAL 24 HOURS"

MEMBER_BUCKETS = 32


def _build_sales_aggregates() -> list[Column]:
    """Build the sales aggregates, retaining net ``amount`` and ``quantity`` since only final totals are clamped to 0."""
    return [
        F.greatest(sum_or_zero("amount"), F.lit(0.0)).alias("revenue"),
        F.sum("transaction_count").alias("transaction_count"),
        F.expr("greatest(sum(quantity), 0) AS units_sold"),
        F.sum("late_lines").alias("late_lines"),
        sum_or_zero("amount").alias("amount"),
        F.sum("quantity").alias("quantity"),
    ]


def _build_card_aggregates() -> list[Column]:
    return [
        F.min("first_line").alias("first_line"),
        F.sum("visits").alias("visits"),
        sum_or_zero("spend").alias("spend"),
    ]


def _build_member_aggregates() -> list[Column]:
    return [
        F.expr("date(min(first_line).sold_at) AS returned_on"),
        F.expr("min(first_line).store_id AS store_id"),
        F.expr(
            "datediff(date(min(first_line).sold_at), max(last_visit_date)) AS days_away"
        ),
        *_build_card_aggregates(),
        *(F.max(name).alias(name) for name in ("high_value", "last_visit_date")),
    ]


MONTHLY_SALES = RunningTotals(
    "live_monthly_sales", SALES.key, _build_sales_aggregates, part="month"
)
SALES_LEDGER = LineLedger(MONTHLY_SALES.table, group=SALES.key)

RETURNING_MEMBERS = RunningTotals(
    "returning_members",
    ["customer_id"],
    _build_member_aggregates,
    part=f"pmod(hash(customer_id), {MEMBER_BUCKETS})",
)
RETURNS_LEDGER = LineLedger(RETURNING_MEMBERS.table, group=["customer_id"])


def keep_monthly_sales(
    lines: DataFrame, schema: Schema, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals of revenue, receipts, units and late lines per store, sale month and category."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_columns = {
            "transaction_count": F.expr("IF(opens_receipt, 1, 0)"),
            "late_lines": F.expr("IF(is_late, 1, 0)"),
        }
        MONTHLY_SALES.add(
            schema,
            SALES_LEDGER.admit(schema, batch_df, batch_id).fresh.withColumns(
                count_columns
            ),
            batch_id,
        )

    select_exprs = (
        *SALES_LEDGER.key,
        *SALES.key,
        "amount",
        "quantity",
        f"{IS_LATE} AS is_late",
    )
    return start_stream(
        with_sale_dates(lines).selectExpr(*select_exprs),
        process_batch,
        schema,
        MONTHLY_SALES.table,
        every,
    )


def watch_returning_members(
    lines: DataFrame,
    members: DataFrame,
    as_of: date,
    schema: Schema,
    every: str | None = None,
) -> StreamingQuery:
    """Track the reactivation date, store and spend of each member who had lapsed by ``as_of`` and purchased again.

    A Bloom filter drops most other members' lines before the shuffle. The exact join to lapsed members
    runs after aggregation, when even a hot ``customer_id`` has been reduced to one row.
    """
    inactive_members = members.filter(
        older_than("last_visit_date", LAPSING_DAYS, as_of)
    )
    high_value_expr = f"(lifetime_spend > {HIGH_VALUE_SPEND}) IS TRUE AS high_value"
    lapsed_members = schema.stage(
        "lapsed_members",
        inactive_members.selectExpr("customer_id", "last_visit_date", high_value_expr),
    )
    lapsed_bloom_filter = schema.stage(
        "lapsed_cards", build_bloom_filter(lapsed_members, "customer_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = RETURNS_LEDGER.admit(schema, batch_df, batch_id).fresh.selectExpr(
            "customer_id",
            "IF(line_no IS NULL, NULL, struct(sold_at, receipt_id, line_no, store_id)) AS first_line",
            "IF(opens_receipt, 1, 0) AS visits",
            "amount AS spend",
        )
        member_totals = new_lines.groupBy("customer_id").agg(*_build_card_aggregates())
        RETURNING_MEMBERS.add(
            schema,
            member_totals.join(
                prefilter_by_bloom(lapsed_members, new_lines, "customer_id"),
                "customer_id",
            ),
            batch_id,
        )

    member_lines = lines.filter(HAS_CARD).select(
        *RETURNS_LEDGER.key, "customer_id", "amount", "sold_at", "store_id"
    )
    return start_stream(
        apply_bloom_filter(member_lines, lapsed_bloom_filter, "customer_id"),
        process_batch,
        schema,
        RETURNING_MEMBERS.table,
        every,
    )
