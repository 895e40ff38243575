"""A ledger admits each row once, and a batch costs what it holds however long the past."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_same_rows, make_dataframe
from tillstone.plans import ledger
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import (
    AGENT_MESSAGES,
    AGENT_REQUESTS,
    HOOK_EVENTS,
    RECEIPT_LINES,
)
from tillstone.streaming import agent_answers, agent_counts, tills, tool_calls

NOON = datetime(2026, 2, 5, 12)
LONG_HISTORY_SIZE = 20_000


def keep_costs(messages, schema):
    requests = make_dataframe(
        schema.spark,
        AGENT_REQUESTS,
        [(number, 1, NOON, "wren") for number in range(LONG_HISTORY_SIZE)],
    )
    return agent_counts.keep_hourly_model_costs(
        messages, requests.hint("merge"), schema
    )


# Per stream, its feed and what follows the number in a row. None of the answers or calls ever finishes.
FEEDS = {
    tills.keep_monthly_sales: (RECEIPT_LINES, lambda number: (1, 7, None, NOON, NOON)),
    agent_answers.emit_finished_answers: (
        AGENT_MESSAGES,
        lambda number: (1, NOON, "ResultMessage"),
    ),
    keep_costs: (AGENT_MESSAGES, lambda number: (1, NOON, "ResultMessage")),
    tool_calls.emit_matched_calls: (
        HOOK_EVENTS,
        lambda number: (number, NOON, "PreToolUse", "call"),
    ),
}


@contextmanager
def counting_rows(spark, folder: Path) -> Iterator[Counter]:
    """Count the rows that the block's tasks shuffle and write, from an event log of just those tasks."""
    folder.mkdir()
    jvm = spark._jvm
    context = spark._jsc.sc()
    rows = Counter()
    plain = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), plain
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield rows
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for metrics in filter(
        None, (json.loads(line).get("Task Metrics") for line in (folder / "log").open())
    ):
        rows["shuffled"] += metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        rows["written"] += metrics["Output Metrics"]["Records Written"]


def test_rows_are_admitted_once_across_merges_and_repeated_loads(
    spark, schema, monkeypatch
):
    monkeypatch.setattr(ledger, "FOLDERS_PER_MERGE", 2)
    numbers = ledger.Ledger("numbers", ["id"])
    for load in range(5):
        if load % 2:
            numbers.admit(schema, spark.range(100), load)
        admitted = numbers.admit(schema, spark.range(10 * load + 10), load)
        assert_same_rows(admitted.fresh, spark.range(10 * load, 10 * load + 10))
    everything = numbers.read(schema, spark.range(0).schema, 5)
    assert_same_rows(everything, spark.range(50))
    assert len({file.rpartition("/")[0] for file in everything.inputFiles()}) == 2


@pytest.mark.parametrize("start", FEEDS, ids=lambda start: start.__name__)
def test_a_small_batch_stays_small_after_a_long_history(spark, tmp_path, start):
    (feed, rest), schema = FEEDS[start], Schema.scratch(spark, "test")
    arrivals = Path(feed.path(str(tmp_path)))
    arrivals.mkdir()

    def deliver(name: str, numbers) -> Counter:
        pq.write_table(
            make_arrow_table(feed, [(number, *rest(number)) for number in numbers]),
            arrivals / f"{name}.parquet",
        )
        with counting_rows(spark, tmp_path / name) as rows:
            start(feed.read_stream(spark, str(tmp_path)), schema).awaitTermination()
        return rows

    deliver("short", range(20))
    after_short = deliver("small", [3, *range(20, 30)])
    assert (
        deliver("long", range(30, LONG_HISTORY_SIZE - 10))["written"]
        > LONG_HISTORY_SIZE / 2
    )
    after_long = deliver(
        "small again", [3, *range(LONG_HISTORY_SIZE - 10, LONG_HISTORY_SIZE)]
    )
    assert all(
        0 < after_long[kind] <= 1.2 * after_short[kind] < 200
        for kind in ("shuffled", "written")
    )
