"""Audit logs and metrics for agent tool calls, based on PreToolUse and PostToolUse hook events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.dates import microseconds_between
from tillstone.functions.text import truncate_text
from tillstone.operators.agents.messages import IS_ASSISTANT
from tillstone.operators.ordering import position, with_window_measures

IS_PRE_TOOL_USE = "hook_event_name = 'PreToolUse'"
IS_POST_TOOL_USE = "hook_event_name = 'PostToolUse'"
EVENT_ORDER = ("fired_at", "event_id")

AUDIT_PREVIEW_LENGTH = 100


def coalesce_tool_name(*columns: str) -> Column:
    """Return the first non-null tool name in ``columns``, or 'unknown'."""
    return F.coalesce(*columns, F.lit("unknown")).alias("tool")


def tool_audit_log(events: DataFrame) -> DataFrame:
    """Return tool events numbered per request, with inputs for PreToolUse and result previews for PostToolUse."""
    tool_events = events.filter(f"{IS_PRE_TOOL_USE} OR {IS_POST_TOOL_USE}")
    entries = tool_events.select(
        "request_id",
        *EVENT_ORDER,
        F.expr(f"IF({IS_PRE_TOOL_USE}, 'pre_tool_use', 'post_tool_use') AS event"),
        coalesce_tool_name("tool_name"),
        F.expr(
            f"IF({IS_PRE_TOOL_USE}, coalesce(tool_input, '{{}}'), NULL) AS tool_input"
        ),
        F.when(
            F.expr(IS_POST_TOOL_USE), truncate_text("tool_result", AUDIT_PREVIEW_LENGTH)
        ).alias("result_preview"),
    ).distinct()
    numbered = with_window_measures(
        entries, EVENT_ORDER, by=["request_id"], like=tool_events, position=position()
    )
    return numbered.selectExpr(
        "event_id",
        "request_id",
        "int(position) AS position",
        "event",
        "tool",
        "tool_input",
        "result_preview",
    )


def tool_audit_gaps(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile requested tool calls with hook events, returning unmatched calls and tool or input mismatches.

    A call's first ToolUseBlock is compared with its earliest PreToolUse event. The sources are unioned
    instead of joined, so partial aggregation reduces a heavily reused ID to a few rows before the shuffle.
    """
    blocks = messages.filter(IS_ASSISTANT).selectExpr(
        "request_id", "seq", "posexplode(content) AS (place, block)"
    )
    requested_calls = blocks.filter("block.block_type = 'ToolUseBlock'").selectExpr(
        "request_id",
        "block.tool_use_id",
        "struct(seq, place, block.tool_name, block.tool_input) AS ask",
    )
    hook_events = events.filter(f"{IS_PRE_TOOL_USE} OR {IS_POST_TOOL_USE}").selectExpr(
        "request_id",
        "tool_use_id",
        f"IF({IS_PRE_TOOL_USE}, struct({', '.join(EVENT_ORDER)}, tool_name, tool_input), NULL) AS hook",
        f"{IS_POST_TOOL_USE} AS ran",
    )
    calls = (
        requested_calls.unionByName(hook_events, allowMissingColumns=True)
        .filter("tool_use_id IS NOT NULL")
        .groupBy("request_id", "tool_use_id")
        .agg(
            F.min("ask").alias("ask"),
            F.min("hook").alias("hook"),
            F.expr("max(ran) IS TRUE AS ran"),
        )
        .filter("ask IS NOT NULL OR hook IS NOT NULL")
    )
    finding = """CASE WHEN hook IS NULL THEN 'not_checked'
                      WHEN ask IS NULL THEN 'not_asked'
                      WHEN NOT ask.tool_name <=> hook.tool_name THEN 'tool_differs'
                      WHEN NOT ask.tool_input <=> hook.tool_input THEN 'input_differs' END AS finding"""
    tool = coalesce_tool_name("ask.tool_name", "hook.tool_name")
    reconciled = calls.select(
        "request_id",
        "tool_use_id",
        F.expr(finding),
        "ask.seq",
        "hook.event_id",
        tool,
        "ran",
    )
    return reconciled.filter("finding IS NOT NULL")


def tool_call_outcomes(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return durations and counts of finished, unfinished and unannounced (no PreToolUse) calls per model and tool.

    Duration runs from a call's earliest PreToolUse event to its earliest PostToolUse event. Calls are
    pre-aggregated by request and tool, so a skewed request contributes only a few rows to the join.
    """

    def get_earliest_event(condition: str) -> Column:
        return F.min(F.when(F.expr(condition), F.struct(*EVENT_ORDER, "tool_name")))

    calls = (
        events.filter(
            f"tool_use_id IS NOT NULL AND ({IS_PRE_TOOL_USE} OR {IS_POST_TOOL_USE})"
        )
        .groupBy("request_id", "tool_use_id")
        .agg(
            get_earliest_event(IS_PRE_TOOL_USE).alias("start"),
            get_earliest_event(IS_POST_TOOL_USE).alias("finish"),
        )
        .withColumn(
            "micros",
            microseconds_between("start.fired_at", "finish.fired_at").cast("double"),
        )
    )
    count_exprs = {
        "calls": F.count("*"),
        "finished": F.count("micros"),
        "unfinished": F.count_if(F.isnull("finish")),
        "unannounced": F.count_if(F.isnull("start")),
    }
    per_request = calls.groupBy(
        "request_id", coalesce_tool_name("start.tool_name", "finish.tool_name")
    ).agg(
        *(count_expr.alias(name) for name, count_expr in count_exprs.items()),
        F.sum("micros").alias("all_micros"),
        F.max("micros").alias("most_micros"),
    )
    return (
        per_request.join(requests, "request_id", "left")
        .groupBy("model", "tool")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.expr("try_divide(sum(all_micros), sum(finished)) / 1000 AS avg_ms"),
            F.expr("max(most_micros) / 1000 AS max_ms"),
        )
    )
