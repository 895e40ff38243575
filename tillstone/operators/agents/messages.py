"""Extract fields from agent messages and aggregate the messages to one row per request."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Message and block types to count, mapped to their output column names.
MESSAGE_TYPES = {
    "UserMessage": "user_messages",
    "AssistantMessage": "assistant_messages",
    "SystemMessage": "system_messages",
    "ResultMessage": "result_messages",
}
BLOCK_TYPES = {
    "TextBlock": "text_blocks",
    "ThinkingBlock": "thinking_blocks",
    "ToolUseBlock": "tool_use_blocks",
    "ToolResultBlock": "tool_result_blocks",
}

IS_ASSISTANT = "message_type = 'AssistantMessage'"
IS_RESULT = "message_type = 'ResultMessage'"

MESSAGES_PER_PAGE = 1_024


def assistant_text() -> Column:
    """Concatenate an assistant message's text blocks; empty if it has none, null for other message types."""
    texts_expr = "zip_with(content.block_type, content.text, (kind, text) -> IF(kind = 'TextBlock', text, NULL))"
    return F.expr(f"IF({IS_ASSISTANT}, concat_ws('', {texts_expr}), NULL)")


def type_count_columns() -> list[Column]:
    """Return per-message count columns for each type. Blocks are counted only in assistant messages."""
    message_exprs = [
        f"IF(message_type = '{message_type}', 1, 0) AS {name}"
        for message_type, name in MESSAGE_TYPES.items()
    ]
    block_exprs = [
        f"IF({IS_ASSISTANT}, zeroifnull(array_size(filter(content.block_type, kind -> kind = '{block_type}'))), 0) AS {name}"
        for block_type, name in BLOCK_TYPES.items()
    ]
    return [F.expr(count_expr) for count_expr in (*message_exprs, *block_exprs)]


def type_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the columns from ``type_count_columns``."""
    return [
        F.sum(name).alias(name)
        for name in (*MESSAGE_TYPES.values(), *BLOCK_TYPES.values())
    ]


def reduce_by_request(
    df: DataFrame, agg_fn: Callable[[GroupedData], DataFrame]
) -> DataFrame:
    """Reduce to one row per request. ``agg_fn`` must aggregate each group into a row with the same columns.

    A request's first page of messages is aggregated directly. Later pages are pre-aggregated per page
    to spread a skewed request across many tasks. Scanning for later pages is nearly free when there
    are none, because file statistics on ``seq`` allow data skipping.
    """
    is_first_page = F.col("seq").between(0, MESSAGES_PER_PAGE - 1)
    page = F.floor(F.col("seq") / MESSAGES_PER_PAGE)
    later_pages = agg_fn(df.filter(~is_first_page).groupBy("request_id", page)).select(
        *df.columns
    )
    return agg_fn(
        df.filter(is_first_page).unionByName(later_pages).groupBy("request_id")
    )


def answers(messages: DataFrame) -> DataFrame:
    """Return each request's ordered assistant ``text``, last ``tool`` call, last ``result`` and ``any_error`` flag.

    The text is null if there is no assistant message. Spark prunes any columns the caller does not use.
    """
    last_call_expr = "try_element_at(filter(content, block -> block.block_type = 'ToolUseBlock'), -1)"
    message_fields = (
        messages.filter(f"{IS_ASSISTANT} OR {IS_RESULT}")
        .withColumn("last_call", F.expr(f"IF({IS_ASSISTANT}, {last_call_expr}, NULL)"))
        .select(
            "request_id",
            "seq",
            assistant_text().alias("text"),
            F.expr(
                "IF(last_call IS NULL, NULL, struct(seq, last_call.tool_name, last_call.tool_input)) AS tool"
            ),
            F.expr(
                f"IF({IS_RESULT}, struct(seq, duration_ms, total_cost_usd), NULL) AS result"
            ),
            F.expr(f"{IS_RESULT} AND is_error AS any_error"),
        )
    )

    def aggregate_messages(grouped: GroupedData) -> DataFrame:
        return grouped.agg(
            F.min("seq").alias("seq"),
            F.expr(
                "IF(count(text) > 0, concat_ws('', sort_array(collect_set(struct(seq, text))).text), NULL) AS text"
            ),
            *(F.max(name).alias(name) for name in ("tool", "result", "any_error")),
        )

    return reduce_by_request(message_fields, aggregate_messages).drop("seq")


def get_latest_results(messages: DataFrame) -> DataFrame:
    """Return the duration, cost and error flag of each request's latest result message, preserving nulls."""
    return (
        messages.filter(IS_RESULT)
        .groupBy("request_id")
        .agg(
            *(
                F.max_by(name, "seq").alias(name)
                for name in ("duration_ms", "total_cost_usd", "is_error")
            )
        )
    )
