"""Reporting stage 1: load the sales and member base tables. Also exports and profiles them."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillstone.operators.frames import row_counts
from tillstone.operators.quality.profiles import base_table_profile, load_validation
from tillstone.operators.receipts.marts import build_sales_and_members
from tillstone.session import run_concurrently
from tillstone.sources.catalog import Schema
from tillstone.sources.files import read_csv, write_csv
from tillstone.sources.tables import MEMBERS, SALES, Field

log = logging.getLogger(__name__)

BASE_TABLES = (SALES, MEMBERS)


class ExportMismatchError(RuntimeError):
    """Raised when the row count read back from an export differs from the source table's."""


def load_base_tables(schema: Schema, sales: DataFrame, members: DataFrame) -> DataFrame:
    """Overwrite both base tables, including their schemas, and return control totals from the saved tables."""
    run_concurrently(
        schema.spark,
        {
            table.name: partial(schema.replace, table.name, df, table.partition_by)
            for table, df in zip(BASE_TABLES, (sales, members))
        },
    )
    return load_validation(schema.read(SALES.name), schema.read(MEMBERS.name))


def build_base_tables(
    schema: Schema, receipt_lines: DataFrame, members: DataFrame
) -> DataFrame:
    """Load both base tables with metrics from receipt lines; ``members`` supplies only member attributes."""
    return load_base_tables(schema, *build_sales_and_members(receipt_lines, members))


def export_base_tables(schema: Schema, folder: str) -> dict[str, DataFrame]:
    """Export each base table to a CSV folder named after it, verify row counts, and return the reloaded exports."""

    def export_table(table_name: str) -> DataFrame:
        df = schema.read(table_name)
        path = f"{folder}/{table_name}.csv"
        write_csv(df, path)
        reloaded = read_csv(schema.spark, path, df.schema)
        if (expected_count := df.count()) != (actual_count := reloaded.count()):
            raise ExportMismatchError(
                f"{table_name} has {expected_count} rows, but {actual_count} load back from {path}"
            )
        return reloaded

    return run_concurrently(
        schema.spark,
        {table.name: partial(export_table, table.name) for table in BASE_TABLES},
    )


@dataclass(frozen=True)
class SchemaDescription:
    """The ``row_counts`` and ``columns`` of every table, and the one-row ``profile`` of the base tables."""

    row_counts: dict[str, int]
    columns: dict[str, list[Field]]
    profile: DataFrame


def describe_schema(schema: Schema) -> SchemaDescription:
    """Log each table's row count and columns, and return them with the base table profile."""
    tables = {name: schema.read(name) for name in schema.tables()}
    description = SchemaDescription(
        row_counts={row.name: row.row_count for row in row_counts(tables).collect()},
        columns={name: _fields(df) for name, df in tables.items()},
        profile=base_table_profile(tables[SALES.name], tables[MEMBERS.name]),
    )
    for name, columns in description.columns.items():
        column_listing = "".join(
            f"\n  {column.name} {column.type}: {column.comment}" for column in columns
        )
        log.info("%s has %d rows%s", name, description.row_counts[name], column_listing)
    return description


def _fields(rows: DataFrame) -> list[Field]:
    return [
        Field(
            field.name, field.dataType.simpleString(), field.metadata.get("comment", "")
        )
        for field in rows.schema
    ]
