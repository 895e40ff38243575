"""Query entry points that read the agent log tables from a folder and run each analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.agents import policies, requests, sessions, tools
from tillstone.sources.tables import AGENT_MESSAGES, AGENT_REQUESTS, HOOK_EVENTS


def _read_requests_and_messages(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return AGENT_REQUESTS.read(spark, folder), AGENT_MESSAGES.read(spark, folder)


def agent_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's response, last tool call, duration and cost."""
    return requests.agent_responses(*_read_requests_and_messages(spark, folder))


def message_and_block_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each request's messages and assistant content blocks by type."""
    return requests.message_and_block_counts(
        *_read_requests_and_messages(spark, folder)
    )


def request_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each failed request with its error and any partial response, for triage."""
    return requests.request_errors(*_read_requests_and_messages(spark, folder))


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate median and tail latency percentiles per model."""
    return requests.approx_latency_percentiles(
        *_read_requests_and_messages(spark, folder)
    )


def session_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session turn with its prompt, response and follow-up prompt."""
    return sessions.session_turns(*_read_requests_and_messages(spark, folder))


def session_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's full transcript as a single string."""
    return sessions.session_transcripts(*_read_requests_and_messages(spark, folder))


def session_transcript_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return transcripts in pages of 20 turns, for sessions too long to fit in a single string."""
    return sessions.session_transcript_pages(
        *_read_requests_and_messages(spark, folder)
    )


def session_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost, duration and error rate of each session."""
    return sessions.session_costs(*_read_requests_and_messages(spark, folder))


def tool_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return an ordered audit log of each request's tool inputs and results."""
    return tools.tool_audit_log(HOOK_EVENTS.read(spark, folder))


def tool_call_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return call completion counts and durations per model and tool."""
    return tools.tool_call_outcomes(
        HOOK_EVENTS.read(spark, folder), AGENT_REQUESTS.read(spark, folder)
    )


def blocked_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Return every shell command and whether a dangerous pattern would block it."""
    return policies.blocked_commands(HOOK_EVENTS.read(spark, folder))


def risk_policy_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk policy's decision for each call, given the user's reply."""
    return policies.risk_policy_decisions(HOOK_EVENTS.read(spark, folder))


def allow_list_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow-list policy's decision for each call, given the user's reply."""
    return policies.allow_list_decisions(HOOK_EVENTS.read(spark, folder))


def refused_calls_that_ran(spark: SparkSession, folder: str) -> DataFrame:
    """Return tool calls that ran even though the risk policy blocks them, for security review."""
    return policies.refused_calls_that_ran(HOOK_EVENTS.read(spark, folder))


def tool_audit_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return tool calls that were never checked, never requested, or checked with a different tool or input."""
    return tools.tool_audit_gaps(
        AGENT_MESSAGES.read(spark, folder), HOOK_EVENTS.read(spark, folder)
    )
