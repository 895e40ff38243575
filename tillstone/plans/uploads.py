"""Ingest uploaded CSV lines into the base tables, by full overwrite or by upsert."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstone.operators.joins import null_safe_join
from tillstone.operators.ordering import latest_per_key
from tillstone.operators.uploads.records import (
    LOADED,
    UploadLayout,
    join_on_key,
    parse_uploads,
    get_latest_valid_records,
)
from tillstone.session import run_concurrently
from tillstone.sources.catalog import BATCH_COLUMN, Schema
from tillstone.sources.files import write_and_read
from tillstone.sources.tables import Table

log = logging.getLogger(__name__)

RAW_DATA_FOLDER = "raw_data"
SAMPLE_ROWS = 3
MERGE_LOG_TABLE = "upload_merges"


@dataclass(frozen=True)
class LoadReport:
    """The loaded table's ``row_count``, a ``sample`` of its rows, and all ``lines`` with status and typed columns."""

    row_count: int
    sample: list[Row]
    lines: DataFrame


def quarantine_table_name(layout: UploadLayout) -> str:
    """Return the name of the table that holds a feed's rejected lines."""
    return f"{layout.feed.name}_quarantine"


def load_uploads(
    schema: Schema, uploads: DataFrame, layout: UploadLayout
) -> LoadReport:
    """Land the lines in the schema's raw-data folder, overwrite the table with the valid ones, and quarantine the rest.

    Each line is parsed once. Only the sample's keys are logged, because member rows contain personal data.
    """
    table = layout.table
    raw_lines = write_and_read(
        uploads.select(*layout.feed.columns),
        layout.feed.path(schema.folder.path(RAW_DATA_FOLDER)),
    )
    parsed = schema.stage(layout.feed.name, parse_uploads(raw_lines, layout))
    is_loaded = F.col("status") == LOADED

    def load_valid_rows() -> tuple[int, list[Row]]:
        schema.replace(
            table.name,
            parsed.filter(is_loaded).selectExpr(*table.columns),
            table.partition_by,
        )
        saved_df = schema.read(table.name)
        return saved_df.count(), saved_df.take(SAMPLE_ROWS)

    def quarantine_rejected_rows() -> None:
        schema.replace(
            quarantine_table_name(layout),
            parsed.filter(~is_loaded).select(*layout.feed.columns, "status"),
        )

    row_count, sample = run_concurrently(
        schema.spark, {"load": load_valid_rows, "quarantine": quarantine_rejected_rows}
    )["load"]
    log.info(
        "%s has %d rows, such as %s",
        table.name,
        row_count,
        [[row[name] for name in table.key] for row in sample],
    )
    return LoadReport(row_count, sample, parsed.drop("uploaded_at", "csv_line"))


def merge_uploads(
    schema: Schema, uploads: DataFrame, layout: UploadLayout
) -> DataFrame:
    """Upsert each key's latest valid record into the target table, and return the table with each row's ``origin``.

    A merge log tracks the arrival of every applied record, and only a later arrival can overwrite it. Replaying
    the same uploads therefore never reverts an intervening refresh, and an old file never overwrites a newer one.
    The table's merge count is committed atomically with its rows and determines which log batches are valid.
    The origin is 'updated' or 'inserted' according to the last record applied to the key, or 'kept' if there is none.
    """
    table = layout.table
    merge_log = f"{layout.feed.name}_applied"
    schema.settle(table.name)
    merge_count = schema.properties(table.name).get(MERGE_LOG_TABLE, 0)

    def read_latest_applied(num_batches: int) -> DataFrame:
        log_entries = (
            schema.read(merge_log)
            .filter(F.col(BATCH_COLUMN) < num_batches)
            .withColumnRenamed("arrival", "latest")
        )
        return latest_per_key(log_entries, table.key, ["latest"], ["latest", "origin"])

    upserts = get_latest_valid_records(uploads, layout)
    if merge_count:
        joined = null_safe_join(
            upserts, read_latest_applied(merge_count), table.key, "left"
        )
        upserts = joined.filter("latest IS NULL OR arrival > latest").select(
            *upserts.columns
        )
    upserts = schema.stage(f"{layout.feed.name}_winners", upserts)

    partition_filter = _build_partition_filter(upserts, table)
    existing_keys = (
        schema.read(table.name)
        .filter(partition_filter)
        .selectExpr(*table.key, "'updated' AS origin")
        .distinct()
    )
    origins = null_safe_join(
        upserts.select(*table.key, "arrival"), existing_keys, table.key, "left"
    )
    schema.append_batch(merge_log, origins.fillna({"origin": "inserted"}), merge_count)

    def apply_upserts(target_df: DataFrame) -> DataFrame:
        unchanged = join_on_key(
            target_df.select(*table.columns),
            upserts.select(*table.key),
            table,
            "left_anti",
        )
        return unchanged.unionByName(upserts.drop("arrival"))

    properties = {**schema.properties(table.name), MERGE_LOG_TABLE: merge_count + 1}
    if table.partition_by and schema.partition_column(table.name) == table.partition_by:
        schema.replace_partitions(
            table.name,
            lambda target_df: apply_upserts(target_df.filter(partition_filter)),
            properties,
        )
    else:
        schema.replace(
            table.name,
            apply_upserts(schema.read(table.name)),
            table.partition_by,
            properties,
        )
    result = join_on_key(
        schema.read(table.name),
        read_latest_applied(merge_count + 1).drop("latest"),
        table,
        "left",
    )
    return result.fillna({"origin": "kept"})


def _build_partition_filter(records: DataFrame, table: Table) -> Column:
    """Build a predicate matching the table partitions (e.g. months) that ``records`` belong to."""
    if table.partition_by is None:
        return F.lit(True)
    return F.col(table.partition_by).isin(
        [row[0] for row in records.select(table.partition_by).distinct().collect()]
    )
