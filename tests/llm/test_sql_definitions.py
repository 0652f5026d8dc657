"""Test that each corpus query with a SQL definition returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from salesmart.definitions import load_definitions
from salesmart.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", sorted(vars(queries).keys() & load_definitions().keys())
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(load_definitions()[name]).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)
