"""Check the physical plan properties that the queries rely on at scale."""

import re

import pytest

from tillstone.registry import get_named_queries
from tillstone.session import overridden

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, sample_folder, capsys):
    """Return a helper that captures a query's executed plan with automatic broadcast joins disabled."""

    def get_executed_plan(name: str) -> str:
        with overridden(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": -1,
                "spark.sql.maxMetadataStringLength": 999,
            },
        ):
            result = QUERIES[name](spark, sample_folder)
            result.collect()
            result.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def extract_final_plan(plan: str) -> str:
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("yoy_comparison", "GreaterThanOrEqual(month,2024-01-01)"),
        ("high_value_at_risk", "LessThan(last_visit_date,2025-12-02)"),
        ("activity_migration", "LessThan(sold_at,2026-08-01T00:00)"),
        ("blocked_commands", "EqualTo(tool_name,Bash)"),
        ("agent_responses", "GreaterThan(seq,1023)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("revenue_concentration", "customer_id"),
        ("session_turns", "tool_input"),
        ("message_and_block_counts", "text"),
        ("member_profiles_from_receipts", "category"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    [
        "category_performance",
        "tier_analysis",
        "top_bottom_stores",
        "column_value_counts",
    ],
)
def test_shared_aggregate_reuses_exchange(plan_of, name):
    assert "ReusedExchange" in plan_of(name)


@pytest.mark.parametrize(
    "name", ["monthly_sales_from_receipts", "member_category_spend"]
)
def test_receipt_lines_are_shuffled_once_before_aggregation(plan_of, name):
    assert extract_final_plan(plan_of(name)).count("Exchange (") == 2


def test_at_risk_lists_apply_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("store_at_risk_lists")


@pytest.mark.parametrize(
    "name",
    [
        "dense_sales_grid",
        "assign_home_clubs",
        "kpi_cards",
        "pareto_curve",
        "store_report_sections",
        "new_member_ids",
    ],
)
def test_plan_has_no_keyless_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))
