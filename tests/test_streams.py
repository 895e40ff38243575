"""Tests that streaming results are independent of arrival order, micro-batch boundaries, restarts and replays."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, make_dataframe
from tillstone.business import DEFAULT_PERIOD
from tillstone.sources.catalog import Schema
from tillstone.sources.tables import (
    AGENT_MESSAGES,
    AGENT_REQUESTS,
    HOOK_EVENTS,
    MEMBERS,
    RECEIPT_LINES,
)
from tillstone.streaming import agent_answers, agent_counts, queries, tills, tool_calls

# Maps each query to (streaming source, start function, static input tables, output table).
STREAMS = {
    queries.stream_monthly_sales: (
        RECEIPT_LINES,
        tills.keep_monthly_sales,
        [],
        tills.MONTHLY_SALES.table,
    ),
    queries.stream_returning_members: (
        RECEIPT_LINES,
        partial(tills.watch_returning_members, as_of=DEFAULT_PERIOD.as_of),
        [MEMBERS],
        tills.RETURNING_MEMBERS.table,
    ),
    queries.stream_message_counts: (
        AGENT_MESSAGES,
        agent_counts.keep_message_counts,
        [],
        agent_counts.MESSAGE_COUNTS,
    ),
    queries.stream_hourly_model_costs: (
        AGENT_MESSAGES,
        agent_counts.keep_hourly_model_costs,
        [AGENT_REQUESTS],
        agent_counts.HOURLY_COSTS.table,
    ),
    queries.stream_agent_responses: (
        AGENT_MESSAGES,
        agent_answers.emit_finished_answers,
        [],
        agent_answers.FINISHED_ANSWERS,
    ),
    queries.stream_tool_calls: (
        HOOK_EVENTS,
        tool_calls.emit_matched_calls,
        [],
        tool_calls.MATCHED_CALLS,
    ),
}


def test_running_stream_rewrites_only_changed_month_partitions(
    spark, schema, tmp_path: Path
):
    source_dir = Path(RECEIPT_LINES.path(str(tmp_path)))
    source_dir.mkdir()
    stream = tills.keep_monthly_sales(
        RECEIPT_LINES.read_stream(spark, str(tmp_path)),
        schema,
        every="100 milliseconds",
    )

    def process_batch(*lines: tuple[int, int, int, float]) -> DataFrame:
        rows = [
            (
                receipt_id,
                line_no,
                7,
                None,
                datetime(2026, month, 1),
                datetime(2026, 3, 1),
                None,
                1,
                amount,
            )
            for receipt_id, line_no, month, amount in lines
        ]
        make_dataframe(spark, RECEIPT_LINES, rows).coalesce(1).write.parquet(
            str(source_dir), mode="append"
        )
        stream.processAllAvailable()
        return schema.read(tills.MONTHLY_SALES.table).selectExpr(
            "month(month)", "revenue", "transaction_count"
        )

    try:
        before_df = process_batch((1, 1, 2, 5.0), (2, 1, 3, -4.0))
        assert_same_rows(before_df, [(2, 5.0, 1), (3, 0.0, 1)])
        process_batch((1, 1, 2, 5.0))
        process_batch()
        after_df = process_batch((1, 1, 2, 5.0), (2, 2, 3, 10.0))
    finally:
        stream.stop()
    assert_same_rows(after_df, [(2, 5.0, 1), (3, 6.0, 1)])
    assert [
        file.split("/")[-2]
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == ["month=2026-02-01"]
