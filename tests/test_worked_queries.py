"""End-to-end query tests for boundary values, ties and nulls, using synthetic inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, write_tables
from tillstone.business import DEFAULT_PERIOD
from tillstone.registry import get_named_queries
from tillstone.sources.tables import (
    AGENT_MESSAGES,
    AGENT_REQUESTS,
    HOOK_EVENTS,
    MEMBERS,
    RECEIPT_LINES,
    SALES,
    STORES,
)

NOON = datetime(2026, 1, 5, 12)
PRE, POST = "PreToolUse", "PostToolUse"
FILES = "mcp__secure_tools__file_manager"
NOTIFY = "mcp__secure_tools__send_notification"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, tables: get_named_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def make_sale(
    store_id: int,
    month: str,
    revenue: float | None,
    category: str | None = "Bakery",
    *counts: int,
) -> tuple:
    return store_id, date.fromisoformat(f"{month}-01"), category, revenue, *counts


def make_member(
    customer_id: str, days_away: int | None, spend: float | None = None, **fields
) -> dict:
    last_visit = (
        None if days_away is None else DEFAULT_PERIOD.as_of - timedelta(days_away)
    )
    return {
        "customer_id": customer_id,
        "last_visit_date": last_visit,
        "lifetime_spend": spend,
        **fields,
    }


def line(
    receipt_id: int,
    store_id: int,
    customer_id: str | None,
    amount: float | None,
    sold_at: datetime = NOON,
) -> tuple:
    return receipt_id, 1, store_id, customer_id, sold_at, sold_at, None, 1, amount


def event(
    event_id: int,
    event_name: str,
    tool_use_id: str | None,
    tool: str | None,
    offset_ms=0.0,
    request=1,
    **fields,
) -> dict:
    base_values = (
        event_id,
        request,
        NOON + timedelta(milliseconds=offset_ms),
        event_name,
        tool_use_id,
        tool,
    )
    return dict(zip(HOOK_EVENTS.columns, base_values)) | fields


def test_seasonality_index_weights_each_year_month_equally(run):
    sales = [make_sale(1, "2024-01", 5.0)] * 2
    sales += [
        make_sale(2, "2025-01", 30.0),
        make_sale(1, "2025-02", 80.0),
        make_sale(1, "2025-03", None),
    ]
    assert_same_rows(
        run("seasonality_index", {SALES: sales}),
        [(1, 20.0, 50.0), (2, 80.0, 200.0), (3, None, None)],
    )


def test_scorecard_ranks_ties_equally_and_counts_members_at_risk_after_90_days(run):
    store_specs = [(1, "N", 5), (2, "N", 0), (3, "N", 9), (4, None, 9)]
    stores = [
        (store_id, "", None, None, region, None, square_feet)
        for store_id, region, square_feet in store_specs
    ]
    sales = [
        make_sale(1, "2025-01", 0.1),
        make_sale(1, "2025-02", 0.2),
        make_sale(2, "2025-01", 0.3),
        make_sale(9, "2025-01", 99.0),
    ]
    spend_by_recency = {90: 1.0, 91: 2.0, 92: None, None: 4.0}
    members = [
        make_member(str(days), days, spend, home_club_id=1)
        for days, spend in spend_by_recency.items()
    ]
    assert_same_rows(
        run("store_scorecard", {STORES: stores, SALES: sales, MEMBERS: members}),
        [
            (1, "N", 0.3, 2, 0.03, 1, 4, 7.0, 2, 2.0),
            (2, "N", 0.3, 1, None, 1, 0, 0.0, 0, 0.0),
            (3, "N", 0.0, 0, None, 3, 0, 0.0, 0, 0.0),
            (4, None, 0.0, 0, None, 1, 0, 0.0, 0, 0.0),
        ],
    )


def test_same_store_growth_compares_only_months_with_sales_in_both_years(run):
    sales = [
        *(
            make_sale(1, "2024-08", 10.0),
            make_sale(1, "2025-08", 6.0),
            make_sale(1, "2025-08", 6.0),
            make_sale(1, "2025-10", 50.0),
        ),
        *(make_sale(1, "2024-09", revenue) for revenue in (0.1, 0.2, -0.3)),
        *(
            make_sale(1, "2025-09", 7.0),
            make_sale(1, "2024-08", 1.0, None),
            make_sale(1, "2025-08", 1.0, None),
        ),
    ]
    assert_same_rows(
        run("same_store_growth", {SALES: sales}), [(1, "Bakery", 1, 10.0, 12.0, 20.0)]
    )


def test_concentration_counts_customers_needed_to_reach_exactly_80_percent(run):
    purchases = [
        ("a", 50.0),
        ("a", -10.0),
        ("b", 40.0),
        ("c", 10.0),
        ("d", 5.0),
        ("e", 5.0),
        ("f", 0.0),
        (None, 9.0),
    ]
    lines = [
        line(receipt_id, 1, *purchase) for receipt_id, purchase in enumerate(purchases)
    ]
    lines += [line(20, 2, "a", 3.0), line(20, 2, "a", 3.0), line(21, 3, "a", None)]
    result = run("store_revenue_concentration", {RECEIPT_LINES: lines})
    assert_same_rows(result, [(1, 5, 100.0, 40.0, 40.0, 2), (2, 1, 3.0, 100.0, 0.0, 1)])


def test_activity_migration_uses_last_visit_as_of_review_date(run):
    members = [
        make_member("a", 30, 1.0),
        make_member("b", -5, 2.0),
        make_member("c", 31),
        make_member("d", None, 4.0),
    ]
    months_and_days = {"a": (7, 1), "b": (6, 30), "c": (8, 1), "d": (5, 2)}
    visits = {
        customer_id: datetime(2026, month, day, 23)
        for customer_id, (month, day) in months_and_days.items()
    }
    lines = [
        line(n, 1, customer_id, None, sold_at)
        for n, (customer_id, sold_at) in enumerate(visits.items())
    ]
    assert_same_rows(
        run("activity_migration", {MEMBERS: members, RECEIPT_LINES: lines}),
        [
            ("Active", "Active", 1, 1.0, 50.0),
            ("Active", "Recent", 1, 2.0, 50.0),
            ("Recent", "Churning", 1, 0.0, 100.0),
            ("Churning", "At Risk", 1, 4.0, 100.0),
        ],
    )


def test_null_values_fail_only_null_checks(run):
    valid_fields = {
        "home_club_id": 1,
        "membership_tier": "Club",
        "member_since": DEFAULT_PERIOD.as_of,
        "total_visits": 1,
    }
    invalid_fields = {
        **valid_fields,
        "home_club_id": 9,
        "membership_tier": "club",
        "total_visits": 0,
    }
    tables = {
        STORES: [(1, "")],
        SALES: [
            make_sale(1, "2025-01", 0.0, "Bakery", 0, 0),
            *[make_sale(1, "2025-01", None, None)] * 2,
            make_sale(9, "2025-01", 1.0, "", 1, -1),
        ],
        MEMBERS: [
            make_member("sound", 0, 0.0, **valid_fields),
            make_member("blank", None),
            make_member("wrong", -1, -0.01, **invalid_fields),
            make_member("seen before joining", 1, 0.0, **valid_fields),
        ],
    }
    rules_failing_twice = (
        "sales_null_category",
        "sales_null_measure",
        "sales_repeated_key",
        "member_bad_last_visit",
    )
    rules = run("data_quality_rules", tables).collect()
    assert len(rules) == 11
    assert_same_rows(
        rules,
        [
            (row.rule, 4, 2 if row.rule in rules_failing_twice else 1, False)
            for row in rules
        ],
    )


def test_request_failure_takes_precedence_over_error_result(run):
    failures = {
        1: {"kind": "ProcessError", "exit_code": 2},
        2: {"kind": None},
        3: None,
        4: None,
    }
    content = [
        {"block_type": "TextBlock", "text": "So "},
        {"block_type": "ThinkingBlock", "text": "hm"},
    ]
    results = [(1, 0, 5, True), (3, 2, 6, True), (3, 3, 7, False), (4, 0, 8, None)]
    tables = {
        AGENT_REQUESTS: [
            (request_id, 1, NOON, None, None, failure)
            for request_id, failure in failures.items()
        ],
        AGENT_MESSAGES: [
            *((3, seq, NOON, "AssistantMessage", content) for seq in (0, 1, 1)),
            (2, 0, NOON, "AssistantMessage"),
            *(
                (
                    request_id,
                    seq,
                    NOON,
                    "ResultMessage",
                    None,
                    duration_ms,
                    None,
                    is_error,
                )
                for request_id, seq, duration_ms, is_error in results
            ),
        ],
    }
    assert_same_rows(
        run("request_errors", tables),
        [
            (1, "ProcessError", "Exit code 2: None", None, 5),
            (2, None, None, "", None),
            (3, "ResultError", "Error in result", "So So ", 7),
        ],
    )


def test_tool_call_duration_uses_first_start_and_first_end_events(run):
    events = [
        *(event(1, PRE, "a", None), event(2, PRE, "a", "Bash", 1)),
        *(event(3, POST, "a", "Read", 2.5), event(4, POST, "a", None, 9)),
        *(
            event(5, PRE, "b", "Read"),
            event(6, POST, "c", "Read"),
            event(7, PRE, None, "Read"),
        ),
        event(8, PRE, "a", None, request=2),
    ]
    result = run(
        "tool_call_outcomes",
        {HOOK_EVENTS: events * 2, AGENT_REQUESTS: [(1, 1, NOON, "wren")]},
    )
    assert_same_rows(
        result,
        [
            ("wren", "Read", 3, 1, 1, 1, 2.5, 2.5),
            (None, "unknown", 1, 0, 1, 0, None, None),
        ],
    )


def test_required_approval_depends_on_risk_level(run):
    cases = {
        ("Grep", "no"): ("internal", "auto_approve", "allow", None),
        (FILES, "\t YeS\n"): ("medium", "needs_approval", "allow", None),
        (FILES, "CONFIRM"): (
            "medium",
            "needs_approval",
            "block",
            "User denied medium-risk tool",
        ),
        (NOTIFY, " CONFIRM "): ("high", "needs_confirm", "allow", None),
        (NOTIFY, "confirm"): (
            "high",
            "needs_confirm",
            "block",
            "User did not confirm high-risk operation",
        ),
        ("read", None): (
            "unknown",
            "needs_approval",
            "block",
            "User denied unknown tool",
        ),
        (None, "y"): ("unknown", "needs_approval", "allow", None),
    }
    events = [
        event(n, PRE, None, tool, user_reply=reply)
        for n, (tool, reply) in enumerate(cases)
    ]
    result = run(
        "risk_policy_decisions",
        {HOOK_EVENTS: [*events, *events, event(99, POST, None, "Grep")]},
    )
    assert_same_rows(
        result,
        [
            (n, tool or "unknown", *expected)
            for n, ((tool, _), expected) in enumerate(cases.items())
        ],
    )


def test_allow_list_decisions_include_command_or_file_path(run):
    cases = {
        ("Glob", None, '{"command": "ls"}'): ("safe", "allow", None, None),
        ("Bash", " Y ", '{"command": "a\\tb"}'): ("prompt", "allow", None, "a\tb"),
        ("Edit", "yep", '{"file_path": "/a"}'): (
            "prompt",
            "block",
            "User denied permission",
            "/a",
        ),
        ("Write", None, '{"file_path": "/a"'): (
            "prompt",
            "block",
            "User denied permission",
            "",
        ),
        ("Grep", "n", None): ("unknown", "block", "User denied unknown tool", None),
    }
    events = [
        event(n, PRE, None, case[0], user_reply=case[1], tool_input=case[2])
        for n, case in enumerate(cases)
    ]
    result = run("allow_list_decisions", {HOOK_EVENTS: events * 2})
    assert_same_rows(
        result,
        [(n, case[0], *expected) for n, (case, expected) in enumerate(cases.items())],
    )


def test_tool_call_counts_as_refused_only_if_all_attempts_were_denied(run):
    events = [
        *(
            event(1, PRE, "ran", FILES),
            event(2, POST, "ran", FILES, 1_000),
            event(3, PRE, "stopped", FILES),
        ),
        *(
            event(4, PRE, "retried", FILES),
            event(5, PRE, "retried", FILES, 1, user_reply="y"),
        ),
        event(6, POST, "retried", FILES, 2),
    ]
    expected = (
        1,
        "ran",
        FILES,
        "User denied medium-risk tool",
        NOON,
        NOON + timedelta(seconds=1),
    )
    assert_same_rows(run("refused_calls_that_ran", {HOOK_EVENTS: events}), [expected])


def test_stream_joins_tool_call_events_within_ten_minutes_inclusive(run):
    end_events = {
        2: (0, None),
        3: (1.9, "x" * 80),
        4: (600_000, "x" * 81),
        5: (600_000.001, ""),
        6: (-0.001, ""),
    }
    events = [
        event(event_id, POST, "a", "Read", offset_ms, tool_result=text)
        for event_id, (offset_ms, text) in end_events.items()
    ]
    events += [event(1, PRE, "a", None), event(7, POST, "a", None, request=2)]
    events += [event(8, PRE, None, None), event(9, POST, None, None)]
    assert_same_rows(
        run("stream_tool_calls", {HOOK_EVENTS: events * 2}),
        [
            (1, 2, 1, "unknown", 0, ""),
            (1, 3, 1, "unknown", 1, "x" * 80),
            (1, 4, 1, "unknown", 600_000, "x" * 80 + "..."),
        ],
    )


def test_audit_compares_first_tool_request_with_earliest_pre_hook_event(run):
    tool_requests = [
        ("same", "Read", None),
        ("same", "Bash", "{}"),
        ("alone",),
        ("tool", None, "a"),
        ("input", "Read", ""),
    ]
    content = [
        dict(
            zip(["tool_use_id", "tool_name", "tool_input"], tool_request),
            block_type="ToolUseBlock",
        )
        for tool_request in tool_requests
    ]
    events = [
        *(
            event(1, PRE, "same", "Bash", 1),
            event(2, PRE, "same", "Read"),
            event(3, POST, "alone", "Read"),
        ),
        *(event(4, PRE, "tool", "Glob"), event(5, PRE, "input", "Read")),
        *(event(6, PRE, "new", "Edit"), event(7, POST, "late", None)),
    ]
    assert_same_rows(
        run(
            "tool_audit_gaps",
            {
                HOOK_EVENTS: events,
                AGENT_MESSAGES: [(1, 3, NOON, "AssistantMessage", content)] * 2,
            },
        ),
        [
            (1, "alone", "not_checked", 3, None, "unknown", True),
            (1, "tool", "tool_differs", 3, 4, "Glob", False),
            (1, "input", "input_differs", 3, 5, "Read", False),
            (1, "new", "not_asked", None, 6, "Edit", False),
        ],
    )
