"""Replay permission policies over recorded tool calls to determine which calls each would have allowed.

A policy is a small set of constants, so it is compiled into column expressions and needs no join.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.json_fields import parse_object
from tillstone.functions.text import lower_ascii, fill_null, trim_ascii
from tillstone.operators.agents.tools import (
    IS_POST_TOOL_USE,
    IS_PRE_TOOL_USE,
    coalesce_tool_name,
)

# User reply required to allow a call: none, 'y' or 'yes' (case-insensitive), or 'CONFIRM' (case-sensitive).
AUTO_APPROVE = "auto_approve"
NEEDS_APPROVAL = "needs_approval"
NEEDS_CONFIRM = "needs_confirm"


@dataclass(frozen=True)
class ToolClass:
    """A group of tools that share an approval requirement and a denial reason."""

    name: str
    tools: tuple[str, ...]
    action: str
    refusal: str = ""


UNKNOWN_TOOL_CLASS = ToolClass(
    "unknown", (), NEEDS_APPROVAL, "User denied unknown tool"
)

# The agent's tools grouped by risk level.
RISK_POLICY = (
    ToolClass("internal", ("MCPSearch", "Read", "Glob", "Grep"), AUTO_APPROVE),
    ToolClass("low", ("mcp__secure_tools__database_query",), AUTO_APPROVE),
    ToolClass(
        "medium",
        ("mcp__secure_tools__file_manager",),
        NEEDS_APPROVAL,
        "User denied medium-risk tool",
    ),
    ToolClass(
        "high",
        ("mcp__secure_tools__send_notification",),
        NEEDS_CONFIRM,
        "User did not confirm high-risk operation",
    ),
)

# The listed read-only tools are auto-approved; all others require user approval.
ALLOW_LIST_POLICY = (
    ToolClass("safe", ("Read", "Glob"), AUTO_APPROVE),
    ToolClass(
        "prompt", ("Bash", "Write", "Edit"), NEEDS_APPROVAL, "User denied permission"
    ),
)

# The argument shown to the user in each tool's approval prompt.
DISPLAY_ARGUMENTS = {"Bash": "command", "Write": "file_path", "Edit": "file_path"}

# Substrings that block a shell command. The first match in this order is reported.
DANGEROUS_PATTERNS = ("rm -rf", "sudo", "> /dev/", "mkfs")


def apply_policy(events: DataFrame, policy: Sequence[ToolClass]) -> DataFrame:
    """Add ``tool``, its ``tool_class`` and ``action``, and the ``decision`` and ``reason`` given the user's reply."""

    def build_rule(tool_class: ToolClass) -> Column:
        return F.struct(
            *(
                F.lit(getattr(tool_class, field)).alias(field)
                for field in ("name", "action", "refusal")
            )
        )

    rule_cases = [
        F.when(F.col("tool_name").isin(*tool_class.tools), build_rule(tool_class))
        for tool_class in policy
    ]
    reply = trim_ascii("user_reply")
    action = F.col("rule.action")
    is_allowed = (
        F.when(action == NEEDS_APPROVAL, lower_ascii(reply).isin("y", "yes"))
        .when(action == NEEDS_CONFIRM, reply == "CONFIRM")
        .otherwise(action == AUTO_APPROVE)
    )
    events_with_rule = events.withColumn(
        "rule", F.coalesce(*rule_cases, build_rule(UNKNOWN_TOOL_CLASS))
    )
    return events_with_rule.withColumn(
        "decision", F.when(is_allowed, "allow").otherwise("block")
    ).select(
        *events.columns,
        coalesce_tool_name("tool_name"),
        F.col("rule.name").alias("tool_class"),
        "rule.action",
        "decision",
        F.expr("IF(decision = 'block', rule.refusal, NULL) AS reason"),
    )


def risk_policy_decisions(events: DataFrame) -> DataFrame:
    """Return each call's risk level, required approval and the decision based on the user's reply."""
    decisions = apply_policy(events.filter(IS_PRE_TOOL_USE), RISK_POLICY)
    return decisions.selectExpr(
        "event_id", "tool", "tool_class AS risk_level", "action", "decision", "reason"
    ).distinct()


def allow_list_decisions(events: DataFrame) -> DataFrame:
    """Return each call's tool class and allow-list decision, with the command or file path shown to the user."""
    detail_cases = [
        F.when(F.col("tool") == tool, _extract_argument(name))
        for tool, name in DISPLAY_ARGUMENTS.items()
    ]
    return (
        apply_policy(events.filter(IS_PRE_TOOL_USE), ALLOW_LIST_POLICY)
        .select(
            "event_id",
            "tool",
            "tool_class",
            "decision",
            "reason",
            F.coalesce(*detail_cases).alias("detail"),
        )
        .distinct()
    )


def refused_calls_that_ran(
    events: DataFrame, policy: Sequence[ToolClass] = RISK_POLICY
) -> DataFrame:
    """Return calls that the policy blocked at every PreToolUse event but that still have a PostToolUse event."""
    return (
        apply_policy(events.filter("tool_use_id IS NOT NULL"), policy)
        .groupBy("request_id", "tool_use_id")
        .agg(
            F.expr(
                f"min(struct(fired_at, event_id, tool, reason)) FILTER (WHERE {IS_PRE_TOOL_USE}) AS refusal"
            ),
            F.expr(
                f"every(decision = 'block') FILTER (WHERE {IS_PRE_TOOL_USE}) AS always_refused"
            ),
            F.expr(f"min(fired_at) FILTER (WHERE {IS_POST_TOOL_USE}) AS ran_at"),
        )
        .filter("always_refused AND ran_at IS NOT NULL")
        .selectExpr(
            "request_id",
            "tool_use_id",
            "refusal.tool",
            "refusal.reason",
            "refusal.fired_at AS refused_at",
            "ran_at",
        )
    )


def blocked_commands(
    events: DataFrame, patterns: Sequence[str] = DANGEROUS_PATTERNS
) -> DataFrame:
    """Return an allow/block decision per Bash command, reporting the first of ``patterns`` found as a substring."""
    commands = events.filter(f"{IS_PRE_TOOL_USE} AND tool_name = 'Bash'").select(
        "event_id", "request_id", _extract_argument("command").alias("command")
    )
    reason_cases = [
        F.when(F.col("command").contains(pattern), f"Dangerous: {pattern}")
        for pattern in patterns
    ]
    checked_commands = commands.distinct().withColumn(
        "reason", F.coalesce(*reason_cases)
    )
    return checked_commands.selectExpr(
        *commands.columns, "IF(reason IS NULL, 'allow', 'block') AS decision", "reason"
    )


def find_dangerous_pattern(
    tool_input: str | None, patterns: Sequence[str] = DANGEROUS_PATTERNS
) -> str | None:
    """Apply the ``blocked_commands`` rule to one live call and return the first matching pattern, or None."""
    try:
        # Python's JSON parser accepts NaN and Infinity by default; ``parse_constant=int`` rejects them.
        command = json.loads(tool_input, parse_constant=int)["command"]
    except (ValueError, TypeError, KeyError):
        return None
    command_text = command if isinstance(command, str) else json.dumps(command)
    return next((pattern for pattern in patterns if pattern in command_text), None)


def _extract_argument(name: str) -> Column:
    """Extract a top-level tool argument, or an empty string if it is missing or the input is invalid JSON."""
    return fill_null(parse_object("tool_input", f"{name} string")[name], "")
