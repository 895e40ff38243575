"""A streaming audit trail of tool calls, built from hook events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstone.functions.dates import microseconds_between
from tillstone.functions.text import truncate_text
from tillstone.operators.agents.tools import (
    IS_POST_TOOL_USE,
    IS_PRE_TOOL_USE,
    coalesce_tool_name,
)
from tillstone.plans.ledger import Ledger
from tillstone.sources.catalog import Schema
from tillstone.streaming.runner import start_stream

MATCHED_CALLS = "matched_tool_calls"
TOOL_CALLS_LEDGER = Ledger(MATCHED_CALLS, ["request_id", "event_id"])

MAX_CALL_DURATION_MICROS = 10 * 60 * 1_000_000
LIVE_PREVIEW_LENGTH = 80


def emit_matched_calls(
    events: DataFrame, schema: Schema, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each matching pair of pre- and post-tool-use events exactly once.

    A pre-tool-use event matches every post-tool-use event of the same call fired up to ten minutes later.
    """
    tool_events = events.filter(
        f"tool_use_id IS NOT NULL AND ({IS_PRE_TOOL_USE} OR {IS_POST_TOOL_USE})"
    ).select(
        *TOOL_CALLS_LEDGER.key,
        "tool_use_id",
        F.expr(f"{IS_PRE_TOOL_USE} AS is_before"),
        microseconds_between("TIMESTAMP_NTZ '0001-01-01'", "fired_at").alias("micros"),
        coalesce_tool_name("tool_name"),
        truncate_text("tool_result", LIVE_PREVIEW_LENGTH).alias("result_preview"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped = TOOL_CALLS_LEDGER.admit(schema, batch_df, batch_id)
        new_pre_matches = _join_call_events(
            deduped.fresh, deduped.fresh.unionByName(deduped.earlier)
        )
        schema.append_batch(
            MATCHED_CALLS,
            new_pre_matches.union(_join_call_events(deduped.earlier, deduped.fresh)),
            batch_id,
        )

    return start_stream(tool_events, write_batch, schema, MATCHED_CALLS, every)


def _join_call_events(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join pre-tool-use events in ``left_df`` to their matching post-tool-use events in ``right_df``.

    The join key includes a ten-minute time bucket. This reduces skew by spreading a frequently reused ID
    across many tasks, and limits comparisons to events that are close in time.
    """
    bucket_expr = f"micros DIV {MAX_CALL_DURATION_MICROS}"
    call_keys = ["request_id", "tool_use_id"]
    pre_events = left_df.filter("is_before").selectExpr(
        *call_keys,
        "event_id AS pre_event_id",
        "micros AS started",
        "tool",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS slot",
    )
    post_events = right_df.filter("NOT is_before").selectExpr(
        *call_keys,
        "event_id AS post_event_id",
        "micros AS ended",
        "result_preview",
        f"{bucket_expr} AS slot",
    )
    pairs = pre_events.join(post_events, [*call_keys, "slot"]).filter(
        f"ended - started BETWEEN 0 AND {MAX_CALL_DURATION_MICROS}"
    )
    elapsed = F.expr("(ended - started) DIV 1000 AS elapsed_ms")
    return pairs.select(
        "pre_event_id", "post_event_id", "request_id", "tool", elapsed, "result_preview"
    )
