"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstone.sources.tables import ALL_TABLES, Table

_TEXT = pa.string()
_BLOCK = pa.struct(
    dict.fromkeys(
        ["block_type", "text", "tool_use_id", "tool_name", "tool_input"], _TEXT
    )
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": _TEXT,
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct": pa.struct(
        {"kind": _TEXT, "message": _TEXT, "exit_code": pa.int32(), "stderr": _TEXT}
    ),
    "array": pa.list_(_BLOCK),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

Rows = Iterable[Mapping | Sequence]


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from mappings or positional rows, filling omitted columns with nulls."""
    schema = pa.schema(
        {
            field.name: _ARROW_TYPES[field.type.partition("<")[0]]
            for field in table.fields
        }
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, rows_by_table: Mapping[Table, Rows]) -> str:
    """Write every table to Parquet, leaving it empty if no rows are provided."""
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table.path(str(folder)),
        )
    return str(folder)


def read_rows(table: Table, folder: str) -> list[dict]:
    return pq.read_table(table.path(folder)).to_pylist()


def run_sql(sql: str, folder: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the folder's tables as views."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection.sql(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return (
                non_floats,
                [value is None for value in row],
                [value for value in row if isinstance(value, float)],
            )

        return sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=sort_key,
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result in DuckDB."""
    relation = run_sql(sql, folder)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert df.dtypes == list(
        zip(relation.columns, types)
    ), f"{df.dtypes} against {relation.columns} {types}"
    assert_same_rows(df, relation.fetchall())
