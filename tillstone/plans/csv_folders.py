"""Load folders of CSV files into the base tables and report per-file load statistics."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.frames import union_all
from tillstone.operators.uploads.records import (
    BAD_VALUE,
    LOADED,
    MALFORMED,
    MEMBER_LAYOUT,
    SALES_LAYOUT,
    parse_files,
)
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Schema
from tillstone.sources.files import list_files, read_lines

# Per feed: its layout, and the amount and date columns summarized so that a sender can identify a file.
FEED_CONFIGS = {
    "sales": (SALES_LAYOUT, "revenue", "month"),
    "members": (MEMBER_LAYOUT, "lifetime_spend", "last_visit_date"),
}


class LoadMismatchError(RuntimeError):
    """Raised when a table's row count differs from the number of records loaded."""


def file_quarantine_table_name(kind: str) -> str:
    """Return the name of the table holding a feed's rejected records with their path, line number, text and status."""
    return f"{kind}_file_quarantine"


def load_csv_folders(schema: Schema, folders: Mapping[str, str]) -> DataFrame:
    """Overwrite each given feed's table (see ``FEED_CONFIGS``) with the valid records in its folder, read recursively.

    Returns one row per file, including empty files: ``kind``, ``path``, the number of ``records`` in total
    and by status, and the ``amount`` and ``latest_date`` of the loaded records. Files may be compressed
    and may have any name that Spark does not treat as hidden.
    """
    load_jobs = {
        kind: partial(_load_folder, schema, kind, folder)
        for kind, folder in folders.items()
    }
    return union_all(run_concurrently(schema.spark, load_jobs).values())


def _load_folder(schema: Schema, kind: str, folder: str) -> DataFrame:
    layout, amount_col, date_col = FEED_CONFIGS[kind]
    table = layout.table
    is_loaded = F.col("status") == LOADED
    records = schema.stage(
        f"{kind}_files", parse_files(read_lines(schema.spark, folder), layout)
    )
    schema.replace(
        table.name, records.filter(is_loaded).select(*table.columns), table.partition_by
    )
    schema.replace(
        file_quarantine_table_name(kind),
        records.filter(~is_loaded).select("path", "line_no", "text", "status"),
    )
    if (expected_count := records.filter(is_loaded).count()) != (
        actual_count := schema.read(table.name).count()
    ):
        raise LoadMismatchError(
            f"{expected_count} records were loaded from {folder}, but {table.name} has {actual_count} rows"
        )

    records_and_files = records.unionByName(
        list_files(schema.spark, folder), allowMissingColumns=True
    )
    return records_and_files.groupBy(F.lit(kind).alias("kind"), "path").agg(
        F.count("status").alias("records"),
        *(
            F.count_if(F.col("status") == status).alias(status)
            for status in (LOADED, MALFORMED, BAD_VALUE)
        ),
        F.sum(amount_col).alias("amount"),
        F.max(date_col).alias("latest_date"),
    )
