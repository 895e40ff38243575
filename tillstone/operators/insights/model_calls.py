"""Asking a model about every row of a frame, from the executors."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone.session import register_pickle_by_value
from tillstone.sources.models import ChatRequest, Model, ChatResponse, ToolCall

# A task takes on this many conversations or runs for each call that it makes at once.
GROUPS_PER_CALL = 64


@dataclass(frozen=True)
class RetryPolicy:
    """How often to try a call that hits connection errors, and the first wait, which doubles each time."""

    attempts: int = 3
    wait_seconds: float = 1.0


DEFAULT_RETRY_POLICY = RetryPolicy()


class Answer(NamedTuple):
    """The outcome of one prompt. Of an error only the type is kept, since its text could quote a credential."""

    response: str | None
    cost_usd: float | None
    error_type: str | None
    attempts: int
    duration_ms: int
    tool_calls: Sequence[ToolCall] = ()


ANSWER_SCHEMA = "response string, cost_usd double, error_type string, attempts int, duration_ms bigint"
_ANSWER_TYPES = (pa.string(), pa.float64(), pa.string(), pa.int32(), pa.int64())


def ask(
    model: Model,
    prompt: str | ChatRequest | None,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> Answer:
    """Put one prompt or chat to a model, trying again after connection errors. Any failure ends up in the answer."""
    started = time.monotonic()

    def answer(
        reply: ChatResponse, response: str | None, error_type: str | None
    ) -> Answer:
        duration_ms = int((time.monotonic() - started) * 1000)
        return Answer(
            response, reply.cost_usd, error_type, attempt, duration_ms, reply.tool_calls
        )

    attempt = 1
    while True:
        try:
            reply = model(prompt, attempt)
            return answer(reply, "".join(reply.pieces), None)
        except Exception as error:
            if attempt >= retry.attempts or not isinstance(error, ConnectionError):
                return answer(ChatResponse([]), None, type(error).__name__)
        if retry.wait_seconds:
            time.sleep(retry.wait_seconds * 2 ** (attempt - 1))
        attempt += 1


def call_model(
    prompts: DataFrame, model: Model, retry: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Replace the column ``prompt`` by the columns of its ``Answer``.

    Calls cost money and a lost task repeats its own, so write the result once and read that.
    """
    carried = prompts.drop("prompt").schema

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(model.calls_at_once) as pool:
            each = pool.map if model.calls_at_once > 1 else map
            for batch in batches:
                answers = each(
                    lambda prompt: ask(model, prompt, retry),
                    batch.column("prompt").to_pylist(),
                )
                added = [
                    pa.array(values, kind)
                    for values, kind in zip(zip(*answers), _ANSWER_TYPES)
                ]
                names = [*carried.names, *Answer._fields[: len(added)]]
                yield pa.record_batch(
                    [*batch.select(carried.names).columns, *added], names
                )

    register_pickle_by_value()
    return prompts.mapInArrow(
        answer_batches, f"{carried.toNullable().toDDL()}, {ANSWER_SCHEMA}"
    )


def map_with_model(
    rows: DataFrame,
    key: str,
    work: Callable[[Sequence[dict]], Iterable[dict]],
    model: Model,
    columns: str,
) -> DataFrame:
    """Turn each run of rows with one ``key`` into rows of ``columns``, as many runs at once as the model allows."""
    struct = StructType.fromDDL(columns)
    schema = to_arrow_schema(struct)

    def work_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        groups = (list(group) for _, group in groupby(records, itemgetter(key)))
        with ThreadPoolExecutor(model.calls_at_once) as pool:
            while taken := list(islice(groups, GROUPS_PER_CALL * model.calls_at_once)):
                results = pool.map(lambda group: list(work(group)), taken)
                yield pa.RecordBatch.from_pylist(
                    [row for result in results for row in result], schema
                )

    register_pickle_by_value()
    return rows.mapInArrow(work_batches, struct)
