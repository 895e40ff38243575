"""Run multi-turn model conversations on the executors, passing earlier turns as context."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.insights.model_calls import RetryPolicy, ask, map_with_model
from tillstone.sources.models import ChatRequest, ChatModel, Message

_TURN_SCHEMA = (
    "session_id bigint, turn bigint, request_id bigint, history_turns bigint, response string, error_type string, "
    "prompt string"
)


def run_conversation_turns(
    requests: DataFrame,
    history: DataFrame | None,
    model: ChatModel,
    system_prompt: str,
    num_partitions: int,
    retry: RetryPolicy,
) -> DataFrame:
    """Send each session's prompts to the model in ``requested_at``, ``request_id`` order and return the new turns.

    Sessions resume from ``history``, the earlier output of this function. A failed turn has an
    ``error_type`` and is excluded from later context. Each turn depends on the previous response, so a
    session runs in a single task, which keeps only its active sessions in memory.
    """
    turns = requests.selectExpr(
        "session_id", "request_id", "prompt", "requested_at", "bigint(NULL) AS turn"
    )
    turns = (
        turns
        if history is None
        else turns.unionByName(history, allowMissingColumns=True)
    )

    def run_session(session_rows: Sequence[dict]) -> Iterator[dict]:
        context = [Message("system", system_prompt)]
        for turn, row in enumerate(session_rows, 1):
            user_message = Message("user", row["prompt"])
            if row["turn"] is None:
                answer = ask(model, ChatRequest([*context, user_message]), retry)
                row = {
                    **row,
                    **answer._asdict(),
                    "turn": turn,
                    "history_turns": len(context) // 2,
                }
                yield row
            if row["error_type"] is None:
                context += [user_message, Message("assistant", row["response"])]

    sort_keys = ("session_id", F.asc_nulls_last("turn"), "requested_at", "request_id")
    sorted_turns = turns.repartition(num_partitions, "session_id").sortWithinPartitions(
        *sort_keys
    )
    return map_with_model(sorted_turns, "session_id", run_session, model, _TURN_SCHEMA)
