"""Tests for error-prone business rules, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_dataframe
from tillstone.business import DEFAULT_PERIOD
from tillstone.operators.agents import policies, sessions
from tillstone.operators.dashboard import bundle, headlines
from tillstone.operators.members import activity, concentration, value
from tillstone.operators.sales import categories, grid, stores, trends
from tillstone.sources.tables import (
    AGENT_MESSAGES,
    AGENT_REQUESTS,
    HOOK_EVENTS,
    MEMBERS,
    SALES,
    STORES,
)

TODAY = DEFAULT_PERIOD.as_of
NOON = datetime(2026, 1, 5, 12)
APRIL, MAY, JUNE = (date(2025, month, 1) for month in (4, 5, 6))


def make_members_df(spark, column: str, values):
    return make_dataframe(
        spark,
        MEMBERS,
        [{"customer_id": f"M-{n:03d}", column: val} for n, val in enumerate(values)],
    )


def test_category_growth_assigns_split_month_to_later_period(spark):
    sales = make_dataframe(
        spark,
        SALES,
        [
            (1, APRIL, "Bakery", 10.0),
            (1, MAY, "Bakery", 15.0),
            (1, MAY, "Optical", 9.0),
        ],
    )
    assert_same_rows(
        categories.category_growth(sales, MAY), [("Bakery", 10.0, 15.0, 50.0)]
    )


def test_yoy_comparison_excludes_months_missing_from_either_year(spark):
    sales = make_dataframe(
        spark,
        SALES,
        [(1, date(2024, 4, 1), None, 8.0), (1, APRIL, None, 10.0), (1, MAY, None, 7.0)],
    )
    assert_same_rows(trends.yoy_comparison(sales, 2025), [(4, 8.0, 10.0, 25.0)])


def test_totals_equal_to_the_cent_share_a_rank(spark):
    revenues = [(1, 0.1), (1, 0.2), (2, 0.3), (3, -1.0), (4, None)]
    sales = make_dataframe(
        spark,
        SALES,
        [(store_id, MAY, None, revenue, 0) for store_id, revenue in revenues],
    )
    ranked_df = stores.store_performance(sales).select(
        "store_id", "revenue_rank", "avg_basket"
    )
    assert_same_rows(
        ranked_df, [(1, 1, None), (2, 1, None), (3, 3, None), (4, 4, None)]
    )


def test_revenue_share_is_null_when_total_nets_to_zero(spark):
    sales = make_dataframe(
        spark, SALES, [(1, MAY, "a", 0.1), (1, MAY, "b", 0.2), (1, MAY, "c", -0.3)]
    )
    assert_same_rows(
        categories.category_performance(sales).select("revenue_share_pct"),
        [(None,)] * 3,
    )


@pytest.mark.parametrize("categories_per_list", [1, 2, 100])
def test_dense_grid_fills_missing_stores_months_and_categories(
    spark, categories_per_list
):
    revenue_by_key = {(1, APRIL, "a"): 1.0, (1, JUNE, "b"): 2.0, (9, JUNE, "c"): 3.0}
    sales = make_dataframe(
        spark,
        SALES,
        [
            *((*key, revenue) for key, revenue in revenue_by_key.items()),
            (5, date(2020, 1, 1), None, 4.0),
        ],
    )
    dense_df = grid.dense_sales_grid(
        sales, make_dataframe(spark, STORES, [(2, "Club 2")]), categories_per_list
    )
    keys = [
        (store_id, month, category)
        for store_id in (1, 2, 9)
        for month in (APRIL, MAY, JUNE)
        for category in "abc"
    ]
    assert_same_rows(
        dense_df.select(*SALES.key, "revenue"),
        [(*key, revenue_by_key.get(key, 0.0)) for key in keys],
    )


def test_recency_buckets_change_after_30_60_90_and_180_days(spark):
    visit_dates = [
        TODAY - timedelta(days) for days in (-1, 30, 31, 60, 61, 90, 91, 180, 181)
    ]
    buckets = activity.activity_status_detailed(
        make_members_df(spark, "last_visit_date", [*visit_dates, None]), TODAY
    )
    assert_same_rows(
        buckets.select("min_days", "customers"),
        [(-1, 2), (31, 2), (61, 2), (91, 2), (181, 2)],
    )


def test_tenure_bucket_boundaries_use_365_day_years(spark):
    signup_dates = [
        TODAY - timedelta(days)
        for days in (364, 365, 1094, 1095, 1824, 1825, 3649, 3650)
    ]
    buckets = value.tenure_analysis(
        make_members_df(spark, "member_since", signup_dates), TODAY
    )
    assert_same_rows(
        buckets.select("bucket_order", "customers"),
        [(1, 1), (2, 2), (3, 2), (4, 2), (5, 1)],
    )


def test_concentration_segments_do_not_overlap(spark):
    segments = concentration.revenue_concentration(
        make_members_df(spark, "lifetime_spend", map(float, range(1, 101)))
    )
    assert_same_rows(
        segments.drop("pct_of_total"),
        [
            ("Top 1%", 1, 100.0),
            ("Top 5%", 4, 390.0),
            ("Top 10%", 5, 465.0),
            ("Top 20%", 10, 855.0),
        ]
        + [("Bottom 80%", 80, 3240.0)],
    )


def test_pareto_curve_accumulates_ties_per_row_and_flags_first_row_past_each_threshold(
    spark,
):
    curve = concentration.pareto_curve(
        make_members_df(spark, "lifetime_spend", [5.0] * 20)
    ).filter("is_key_point")
    assert_same_rows(
        curve.select("customer_id", "cumulative_pct"),
        [("M-001", 10.0), ("M-002", 15.0), ("M-004", 25.0)],
    )


def test_kpi_cards_are_formatted_for_display(spark):
    sales = make_dataframe(
        spark, SALES, [(1, date(2024, 4, 1), None, 600e6), (1, APRIL, None, 634.54e6)]
    )
    members = make_members_df(spark, "lifetime_spend", [5_640.0] * 1_234)
    summary = headlines.executive_summary(sales, members, DEFAULT_PERIOD)
    display_values = [
        card.display for card in headlines.kpi_cards(summary, 2025).collect()
    ]
    assert display_values == ["$1234.5M", "+5.8%", "1,234", "$5.6K", None, "0", "0"]


def test_bundle_does_not_truncate_categories(spark):
    df = spark.range(100_001).selectExpr(
        "string(id) category", "-double(id) total_revenue", "0 revenue_share_pct"
    )
    section = bundle.SECTIONS["categories"]
    assert section.numbered(df).filter("position = 1 - value").count() == 100_001
    assert spark.range(1).select(F.size(section.entries(df))).first()[0] == 100_001


def test_transcript_skips_blank_questions_and_keeps_unanswered_ones(spark):
    requests = make_dataframe(
        spark,
        AGENT_REQUESTS,
        [(n, 1, NOON, None, text) for n, text in enumerate([" Hi\n", "\t", "Bye"])],
    )
    chunks = [(1, "there"), (0, "Hello "), (0, "Hello ")]
    rows = [
        (0, seq, NOON, "AssistantMessage", [{"block_type": "TextBlock", "text": text}])
        for seq, text in chunks
    ]
    transcripts = sessions.session_transcripts(
        requests, make_dataframe(spark, AGENT_MESSAGES, rows)
    )
    assert_same_rows(
        transcripts, [(1, 2, "You: Hi\nAssistant: Hello there\nYou: Bye\nAssistant: ")]
    )


def test_blocked_command_reports_first_match_in_denylist_order(spark):
    inputs = [
        '{"command": "mkfs; sudo"}',
        '{"command": "ls", "note": "sudo"}',
        '{"command": "ls", "command": "mkfs"}',
    ]
    events = [
        (n, 1, NOON, "PreToolUse", None, "Bash", text) for n, text in enumerate(inputs)
    ]
    reasons = policies.blocked_commands(
        make_dataframe(spark, HOOK_EVENTS, events)
    ).select("event_id", "reason")
    assert_same_rows(
        reasons, [(0, "Dangerous: sudo"), (1, None), (2, "Dangerous: mkfs")]
    )
