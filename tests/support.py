"""Test helpers for comparing results and querying Parquet tables with DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.definitions import load_definitions, build_standalone_sql

RAW_TABLES = ("orders_raw", "customers_raw", "products_raw", "order_corrections")
ARCHIVE_TABLES = ("order_files", "product_files", "customer_workbooks")


class Stopped(Exception):
    """Raised to simulate a job crash."""


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (*RAW_TABLES, *ARCHIVE_TABLES):
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def sql_result(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query that may reference any of the library's SQL definitions."""
    statement = build_standalone_sql("asked", {**load_definitions(), "asked": query})
    return connect_duckdb(data_dir).sql(statement).to_arrow_table()


def sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    return list(
        zip(*[column.to_pylist() for column in sql_result(data_dir, query).columns])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats get a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if actual.columns == expected.columns:
        return
    for got, want in zip(actual.to_pylist(), expected.to_pylist()):
        assert got == want or all(
            map(_is_close, got.values(), want.values())
        ), f"{got}\n!= {want}"


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    )


def collect_by_key(rows: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = rows.select(key_col, value_col).collect()
    assert len(pairs) == len(dict(pairs)), f"{key_col} repeats"
    return dict(pairs)


def get_final_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_selected(request, compute: Callable[[str], object]) -> dict[str, Future]:
    """Run ``compute`` concurrently on the ``name`` of each selected test using the calling fixture.

    Small queries spend most of their time in planning, so running them serially leaves cores idle.
    """
    fixture_param = getattr(request, "param", None)
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and request.fixturename in item.fixturenames
        and item.callspec.params.get(request.fixturename) == fixture_param
    }
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compute, name) for name in sorted(names)}


def with_failing_task(rows: DataFrame) -> DataFrame:
    """Append a partition whose task fails with 'disk full'."""
    column, data_type = rows.dtypes[0]
    error_expr = (
        f"CAST(IF(id = 0, raise_error('disk full'), NULL) AS {data_type}) AS `{column}`"
    )
    failing_df = rows.sparkSession.range(0, 1, 1, 1).selectExpr(error_expr)
    return rows.unionByName(failing_df, allowMissingColumns=True)
