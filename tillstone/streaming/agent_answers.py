"""Assemble agent answers from out-of-order messages and emit each one as soon as it is complete."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstone.operators.agents.messages import (
    IS_RESULT,
    assistant_text,
    reduce_by_request,
)
from tillstone.plans.ledger import Ledger
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import AGENT_MESSAGES
from tillstone.streaming.runner import start_stream

FINISHED_ANSWERS = "finished_answers"
ANSWERS_LEDGER = Ledger(FINISHED_ANSWERS, AGENT_MESSAGES.key)


def assemble_complete_answers(chunks: DataFrame) -> DataFrame:
    """Concatenate each request's text from ``seq`` 0 through its first result, skipping incomplete requests."""

    def merge_chunks(grouped: GroupedData) -> DataFrame:
        aggregated = grouped.agg(
            F.min("seq").alias("seq"),
            F.min("result").alias("result"),
            F.expr("sort_array(collect_list(struct(seq, messages, text))) AS run"),
        )
        chunks_through_result = F.expr(
            "filter(run, piece -> result IS NULL OR piece.seq <= result.seq)"
        )
        return aggregated.withColumn("run", chunks_through_result).selectExpr(
            "request_id",
            "seq",
            "aggregate(run.messages, 0, (sum, messages) -> sum + messages) AS messages",
            "concat_ws('', run.text) AS text",
            "result",
        )

    completed = reduce_by_request(chunks, merge_chunks).filter(
        "messages - 1 = result.seq"
    )
    return completed.selectExpr(
        "request_id",
        "messages",
        "text AS response",
        "result.duration_ms",
        "result.is_error",
    )


def emit_finished_answers(
    messages: DataFrame, schema: Schema, every: str | None = None
) -> StreamingQuery:
    """Append each answer to the output table exactly once, in the micro-batch that completes it.

    Only requests with new chunks are aggregated, together with their earlier chunks from the ledger. An
    answer was completed by the current batch if any chunk up to and including its result is new.
    """
    chunks = messages.filter("seq >= 0").select(
        *AGENT_MESSAGES.key,
        F.lit(1).alias("messages"),
        assistant_text().alias("text"),
        F.expr(f"IF({IS_RESULT}, struct(seq, duration_ms, is_error), NULL) AS result"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_result = ANSWERS_LEDGER.admit(schema, batch_df, batch_id)
        updated_requests = dedup_result.fresh.groupBy("request_id").agg(
            F.min("seq").alias("first_new")
        )
        completed = assemble_complete_answers(
            dedup_result.fresh.unionByName(dedup_result.earlier)
        ).join(updated_requests, "request_id")
        schema.append_batch(
            FINISHED_ANSWERS,
            completed.filter("first_new < messages").drop("first_new"),
            batch_id,
        )

    return start_stream(chunks, process_batch, schema, FINISHED_ANSWERS, every)
