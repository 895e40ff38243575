"""Running totals over the agent message stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstone.functions.dates import truncate_to_hour
from tillstone.operators.agents.messages import (
    BLOCK_TYPES,
    IS_RESULT,
    MESSAGE_TYPES,
    type_count_aggregates,
    type_count_columns,
)
from tillstone.operators.joins import prefilter_by_key_ranges
from tillstone.plans.ledger import Ledger
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import AGENT_MESSAGES
from tillstone.streaming.runner import start_stream
from tillstone.streaming.totals import RunningTotals

MESSAGE_COUNTS = "live_message_counts"


def _build_result_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("results", "errors", "cost_usd", "total_duration_ms")
    ]


HOURLY_COSTS = RunningTotals(
    "hourly_model_costs",
    ["hour_start", "model"],
    _build_result_aggregates,
    "trunc(hour_start, 'week')",
)
_TYPE_TOTALS = RunningTotals(
    MESSAGE_COUNTS, ["kind", "type_name"], lambda: [F.sum("total").alias("total")]
)


def keep_message_counts(
    messages: DataFrame, schema: Schema, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts by message type and by assistant content block type (eight rows in total)."""
    ledger = Ledger(MESSAGE_COUNTS, AGENT_MESSAGES.key)
    stack_rows = [
        f"'{kind}', '{type_name}', zeroifnull({column})"
        for kind, types in (("message", MESSAGE_TYPES), ("block", BLOCK_TYPES))
        for type_name, column in types.items()
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = ledger.admit(schema, batch_df, batch_id).fresh.agg(
            *type_count_aggregates()
        )
        counts = totals.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (kind, type_name, total)"
        )
        _TYPE_TOTALS.add(schema, counts, batch_id)

    return start_stream(
        messages.select(*ledger.key, *type_count_columns()),
        process_batch,
        schema,
        MESSAGE_COUNTS,
        every,
    )


def keep_hourly_model_costs(
    messages: DataFrame, requests: DataFrame, schema: Schema, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals of results, errors, cost and duration per hour and model.

    Each micro-batch is pre-aggregated by request and hour before the join, which reduces a hot key to a few rows.
    ``requests`` is prefiltered to the batch's key ranges to reduce shuffle volume.
    """
    ledger = Ledger(HOURLY_COSTS.table, AGENT_MESSAGES.key)
    results = messages.filter(IS_RESULT).withColumn(
        "hour_start", truncate_to_hour("emitted_at")
    )
    metrics = results.selectExpr(
        *ledger.key,
        "hour_start",
        "1 AS results",
        "IF(is_error, 1, 0) AS errors",
        "total_cost_usd AS cost_usd",
        "duration_ms AS total_duration_ms",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_results = ledger.admit(schema, batch_df, batch_id).fresh
        model_lookup = prefilter_by_key_ranges(
            requests.select("request_id", "model"), new_results, "request_id"
        )
        request_totals = new_results.groupBy("request_id", "hour_start").agg(
            *_build_result_aggregates()
        )
        HOURLY_COSTS.add(
            schema, request_totals.join(model_lookup, "request_id", "left"), batch_id
        )

    return start_stream(metrics, process_batch, schema, HOURLY_COSTS.table, every)
