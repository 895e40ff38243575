"""Parse uploaded lines into typed records. Invalid lines are flagged and never fail a job or affect other lines."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.csv_fields import (
    ANY_FIELD_PATTERN,
    field_pattern,
    line_pattern,
    split_raw_fields,
    split_fields,
)
from tillstone.operators.frames import with_column_evaluated_once
from tillstone.operators.joins import salted_join
from tillstone.operators.ordering import latest_per_key
from tillstone.sources.tables import MEMBER_UPLOAD, MEMBERS, SALES, SALES_UPLOAD, Table

# Sort order for deduplication: the last line for each key is kept.
ARRIVAL_ORDER = ("uploaded_at", "upload_id", "line_no")

IS_NOT_HEADER = "line_no <> 1"
LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

# Types for which a correctly formatted value can still fail to cast, such as 2147483648 or 2025-02-30.
BOUNDED_TYPES = ("int", "bigint", "date")


@dataclass(frozen=True)
class UploadLayout:
    """CSV layout of ``feed``: the columns of ``table`` in order. ``formats`` overrides the format implied by a type."""

    feed: Table
    table: Table
    required: tuple[str, ...] = ()
    formats: Mapping[str, str] = field(default_factory=dict)

    def has_all_fields(self) -> Column:
        """Check that a line has exactly one field per column, regardless of content."""
        return F.col("csv_line").rlike(
            line_pattern([ANY_FIELD_PATTERN] * len(self.table.fields))
        )

    def is_well_written(self) -> Column:
        """Check that every field in a line matches its column's format."""
        field_patterns = [
            field_pattern(
                self.formats.get(column.name, column.type), column.name in self.required
            )
            for column in self.table.fields
        ]
        return F.col("csv_line").rlike(line_pattern(field_patterns))


SALES_LAYOUT = UploadLayout(
    SALES_UPLOAD, SALES, required=("store_id", "month"), formats={"month": "month"}
)
MEMBER_LAYOUT = UploadLayout(MEMBER_UPLOAD, MEMBERS)


def parse_uploads(uploads: DataFrame, layout: UploadLayout) -> DataFrame:
    """Return each non-header line with its ``status`` and, if that is 'loaded', its typed columns.

    The status is 'malformed' if the field count is wrong, or 'bad_value' if a required field is empty
    or a non-empty field is misformatted, out of range or an invalid date. Whitespace is not trimmed.
    """
    cast_exprs = []
    validity_checks = ["fields IS NOT NULL"]
    for index, column in enumerate(layout.table.fields):
        cast_exprs.append(
            f"try_cast(get(fields, {index}) AS {column.type}) AS {column.name}"
        )
        if column.type in BOUNDED_TYPES:
            validity_checks.append(
                f"isnull(get(fields, {index})) = isnull(try_cast(get(fields, {index}) AS {column.type}))"
            )

    fields = F.when(layout.is_well_written(), split_fields("csv_line"))
    lines = with_column_evaluated_once(uploads.filter(IS_NOT_HEADER), "fields", fields)
    validated = with_column_evaluated_once(
        lines, "fields", F.expr(f"IF({' AND '.join(validity_checks)}, fields, NULL)")
    )
    status = (
        F.when(F.isnotnull("fields"), LOADED)
        .when(layout.has_all_fields(), BAD_VALUE)
        .otherwise(MALFORMED)
    )
    return validated.withColumn("status", status).selectExpr(
        *uploads.columns, "status", *cast_exprs
    )


def parse_files(lines: DataFrame, layout: UploadLayout) -> DataFrame:
    """Apply ``parse_uploads`` to file lines (``path``, ``line_no``, ``text``), mapping fields by each file's header.

    If a header does not list exactly the table's columns, every record in that file is malformed.
    """
    column_names = layout.table.columns
    headers = (
        lines.filter("line_no = 1")
        .withColumn("csv_line", F.col("text"))
        .filter(layout.has_all_fields())
    )
    field_positions = F.transform(
        F.lit(column_names), lambda name: F.array_position("named", name).cast("int")
    ).alias("places")
    header_mappings = (
        headers.withColumn("named", split_fields("csv_line"))
        .select("path", field_positions)
        .filter("array_min(places) > 0")
    )

    mapped_lines = salted_join(
        lines, header_mappings, "path", ["line_no"], "left"
    ).withColumn("csv_line", F.col("text"))
    split_lines = with_column_evaluated_once(
        mapped_lines,
        "raw",
        F.when(layout.has_all_fields(), split_raw_fields("csv_line")),
    )
    reordered_line = F.expr(
        "IF(raw IS NULL, NULL, array_join(transform(places, place -> element_at(raw, place)), ','))"
    )
    return parse_uploads(
        split_lines.select(*lines.columns, reordered_line.alias("csv_line")), layout
    ).drop("csv_line")


def get_latest_valid_records(uploads: DataFrame, layout: UploadLayout) -> DataFrame:
    """Return the latest valid record per table key with its ``arrival``, excluding records without an ID."""
    table = layout.table
    records = parse_uploads(uploads, layout).filter(f"{table.key[0]} IS NOT NULL")
    value_cols = [*(name for name in table.columns if name not in table.key), "arrival"]
    return latest_per_key(
        records.withColumn("arrival", F.struct(*ARRIVAL_ORDER)),
        table.key,
        ARRIVAL_ORDER,
        value_cols,
    )


def join_on_key(
    existing: DataFrame, records: DataFrame, table: Table, how: str
) -> DataFrame:
    """Join an existing table to ``records``, which must be unique by key. The join is null-safe and salts hot keys."""
    left, right = (
        df.withColumn("_key", F.struct(*table.key)) for df in (existing, records)
    )
    return salted_join(
        left, right.drop(*table.key), "_key", [F.monotonically_increasing_id()], how
    ).drop("_key")
