"""Resumable batch inference for prompts, conversations and agent runs.

Each batch is saved before the next starts, so a restart skips saved requests instead of paying for them again.
"""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.agents.conversations import run_conversation_turns
from tillstone.operators.agents.runs import Agent, build_audit_log
from tillstone.operators.insights.model_calls import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    call_model,
)
from tillstone.operators.ordering import position, with_window_measures
from tillstone.sources.catalog import Schema
from tillstone.sources.models import DEFAULT_SYSTEM_PROMPT, ChatModel, Model

# Limits the batch size: an interrupted job repeats the model calls of one batch on restart.
WAVE_TASKS_PER_CORE = 8


def answer_prompts(
    schema: Schema,
    table: str,
    prompts: DataFrame,
    key: str,
    model: Model,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Append the answer or error for each ``prompt`` whose unique ``key`` is not yet saved, and return the table."""
    for batch_df, num_tasks in _iter_batches(
        schema, table, _filter_unprocessed(schema, table, prompts, key), key, model
    ):
        schema.append(
            table, call_model(batch_df.repartition(num_tasks, key), model, retry_policy)
        )
    return schema.read(table)


def run_conversations(
    schema: Schema,
    table: str,
    requests: DataFrame,
    model: ChatModel,
    system_prompt: str = DEFAULT_SYSTEM_PROMPT,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Append a turn for each unprocessed request, continuing its session's saved history, and return the table.

    Long conversations run in chunks of up to ``model.prompts_per_task`` turns, each saved before the next starts.
    """
    unprocessed = _filter_unprocessed(
        schema,
        table,
        requests.select("session_id", "request_id", "requested_at", "prompt"),
    )
    queued = with_window_measures(
        unprocessed,
        ["requested_at", "request_id"],
        ["session_id"],
        like=requests,
        place=position(),
    )
    chunk_id_col = F.ceil(F.col("place") / model.prompts_per_task)
    queued = schema.stage(f"{table}.queued", queued.withColumn("stretch", chunk_id_col))
    for chunk_id in range(1, (queued.agg(F.max("stretch")).first()[0] or 1) + 1):
        for batch_df, num_tasks in _iter_batches(
            schema,
            table,
            queued.filter(F.col("stretch") == chunk_id),
            "session_id",
            model,
        ):
            history = (
                schema.read(table).join(batch_df, "session_id", "left_semi")
                if schema.has(table)
                else None
            )
            schema.append(
                table,
                run_conversation_turns(
                    batch_df, history, model, system_prompt, num_tasks, retry_policy
                ),
            )
    return schema.read(table)


def run_agents(
    schema: Schema, table: str, requests: DataFrame, agent: Agent
) -> DataFrame:
    """Append an agent run for each unprocessed ``request_id``, save ``<table>_audit_log``, and return the table."""
    for batch_df, num_tasks in _iter_batches(
        schema,
        table,
        _filter_unprocessed(schema, table, requests),
        "request_id",
        agent.model,
    ):
        schema.append(
            table, agent.run_all(batch_df.repartition(num_tasks, "request_id"))
        )
    schema.replace(f"{table}_audit_log", build_audit_log(schema.read(table)))
    return schema.read(table)


def _filter_unprocessed(
    schema: Schema, table: str, rows: DataFrame, key: str = "request_id"
) -> DataFrame:
    return (
        rows.join(schema.read(table), key, "left_anti") if schema.has(table) else rows
    )


def _iter_batches(
    schema: Schema, table: str, rows: DataFrame, key: str, model: Model
) -> Iterator[tuple[DataFrame, int]]:
    """Hash-partition the rows by ``key`` into one or more batches, and yield each batch with its task count."""
    num_tasks = max(1, ceil(rows.count() / model.prompts_per_task))
    num_batches = ceil(
        num_tasks / (WAVE_TASKS_PER_CORE * schema.spark.sparkContext.defaultParallelism)
    )
    batched = rows.withColumn("wave", F.pmod(F.xxhash64(key), F.lit(num_batches)))
    if num_batches > 1:
        batched = schema.stage(table, batched.repartitionByRange("wave", key))
    for batch_id in range(num_batches):
        yield batched.filter(F.col("wave") == batch_id).drop("wave"), ceil(
            num_tasks / num_batches
        )
