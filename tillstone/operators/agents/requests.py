"""Request outcomes and metrics. Messages are aggregated to one row per request before joining to requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.percentiles import percentile_map
from tillstone.operators.agents.messages import (
    IS_RESULT,
    answers,
    get_latest_results,
    type_count_aggregates,
    type_count_columns,
)
from tillstone.operators.joins import prefilter_by_bloom

LATENCY_PERCENTILES = (50, 90, 95, 99)


def agent_responses(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each request's response (empty if none), last tool call, and latest result's duration and cost."""
    return requests.join(answers(messages), "request_id", "left").selectExpr(
        "request_id",
        "coalesce(text, '') AS response",
        "tool.tool_name AS tool_used",
        "tool.tool_input",
        "result.duration_ms",
        "result.total_cost_usd AS cost_usd",
    )


def message_and_block_counts(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each request's messages and assistant content blocks by type."""
    per_message = messages.select("request_id", "seq", *type_count_columns()).distinct()
    per_request = per_message.groupBy("request_id").agg(*type_count_aggregates())
    return (
        requests.select("request_id").join(per_request, "request_id", "left").fillna(0)
    )


def request_errors(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return requests with a client failure or an error result. The client failure takes precedence.

    Most requests succeed, so their messages are filtered out before any text is shuffled.
    """
    client_failure_ids = requests.filter("failure IS NOT NULL").select("request_id")
    failed_ids = client_failure_ids.union(
        messages.filter(f"{IS_RESULT} AND is_error").select("request_id")
    )
    error_expr = """
        CASE WHEN failure IS NULL THEN 'Error in result'
             WHEN failure.kind = 'ProcessError' THEN concat(
                 'Exit code ', coalesce(string(failure.exit_code), 'None'), ': ', coalesce(failure.stderr, 'None'))
             ELSE failure.message END
    """
    return (
        requests.join(
            answers(prefilter_by_bloom(messages, failed_ids, "request_id")),
            "request_id",
            "left",
        )
        .filter("failure IS NOT NULL OR any_error")
        .selectExpr(
            "request_id",
            "IF(failure IS NULL, 'ResultError', failure.kind) AS error_type",
            f"{error_expr} AS error",
            "text AS response",
            "result.duration_ms",
        )
    )


def approx_latency_percentiles(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return approximate latency percentiles per model, using the duration of each request's latest result."""
    per_model = (
        requests.join(
            get_latest_results(messages).filter("duration_ms IS NOT NULL"), "request_id"
        )
        .groupBy("model")
        .agg(
            F.count("*").alias("requests"),
            percentile_map("duration_ms", LATENCY_PERCENTILES).alias("durations"),
        )
    )
    exploded = per_model.select(
        "*", F.explode("durations").alias("percentile", "duration_ms")
    )
    return exploded.select("model", "percentile", "requests", "duration_ms")
