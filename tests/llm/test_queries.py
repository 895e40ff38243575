"""Queries match their equivalent SQL and handle empty tables."""

import inspect

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_matches_sql
from tillstone.llm import queries
from tillstone.llm.__main__ import main
from tillstone.llm.tables import CORPUS_TABLES
from tillstone.registry import equivalent_sql

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]


@pytest.mark.parametrize("query", list(filter(equivalent_sql, QUERIES)))
def test_query_matches_equivalent_sql(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder), equivalent_sql(query), sample_folder
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    for table in CORPUS_TABLES:
        pq.write_table(make_arrow_table(table, []), table.path(str(tmp_path)))
    main(
        [
            query.__name__,
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "result")).isEmpty()
