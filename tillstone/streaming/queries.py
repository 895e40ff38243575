"""Run each stream over all available input in a folder and return its output table without internal columns."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstone.business import DEFAULT_PERIOD, ReportPeriod
from tillstone.sources.catalog import BATCH_COLUMN, Schema
from tillstone.sources.tables import (
    AGENT_MESSAGES,
    AGENT_REQUESTS,
    HOOK_EVENTS,
    MEMBERS,
    RECEIPT_LINES,
)
from tillstone.streaming import agent_answers, agent_counts, tills, tool_calls
from tillstone.streaming.totals import LAST_BATCH, PART


def _run_stream_and_read(
    spark: SparkSession, start_query: Callable[[Schema], StreamingQuery], table: str
) -> DataFrame:
    schema = Schema.scratch(spark, "stream")
    start_query(schema).awaitTermination()
    return schema.read(table).drop(BATCH_COLUMN, LAST_BATCH, PART)


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed receipt lines into monthly sales, counting late lines and assigning them to their sale month."""
    start_query = partial(
        tills.keep_monthly_sales, RECEIPT_LINES.read_stream(spark, folder)
    )
    return _run_stream_and_read(spark, start_query, tills.MONTHLY_SALES.table).drop(
        "amount", "quantity"
    )


def stream_returning_members(
    spark: SparkSession, folder: str, period: ReportPeriod = DEFAULT_PERIOD
) -> DataFrame:
    """Identify lapsed members who have purchased again, so they get a welcome instead of win-back outreach."""
    lines = RECEIPT_LINES.read_stream(spark, folder)
    members = MEMBERS.read(spark, folder)
    start_query = partial(tills.watch_returning_members, lines, members, period.as_of)
    return _run_stream_and_read(spark, start_query, tills.RETURNING_MEMBERS.table).drop(
        "first_line", "last_visit_date"
    )


def stream_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed agent messages and content blocks by type for traffic monitoring."""
    messages = AGENT_MESSAGES.read_stream(spark, folder)
    return _run_stream_and_read(
        spark,
        partial(agent_counts.keep_message_counts, messages),
        agent_counts.MESSAGE_COUNTS,
    )


def stream_hourly_model_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cost, duration and errors per hour and model to detect overspending in near real time."""
    messages = AGENT_MESSAGES.read_stream(spark, folder)
    requests = AGENT_REQUESTS.read(spark, folder)
    start_query = partial(agent_counts.keep_hourly_model_costs, messages, requests)
    return _run_stream_and_read(spark, start_query, agent_counts.HOURLY_COSTS.table)


def stream_agent_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each complete answer to downstream consumers exactly once, when its last missing message arrives."""
    start_query = partial(
        agent_answers.emit_finished_answers, AGENT_MESSAGES.read_stream(spark, folder)
    )
    return _run_stream_and_read(spark, start_query, agent_answers.FINISHED_ANSWERS)


def stream_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Match tool calls to their results as hook events arrive, and compute each call's duration."""
    start_query = partial(
        tool_calls.emit_matched_calls, HOOK_EVENTS.read_stream(spark, folder)
    )
    return _run_stream_and_read(spark, start_query, tool_calls.MATCHED_CALLS)
