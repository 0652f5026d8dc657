"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

from __future__ import annotations

import pytest

from salesmart.queries import QUERIES
from tests.support import sql_rows


@pytest.fixture(params=["sf0.1", "awkward_dir", "empty_dir"])
def folder(request, data_root) -> str:
    if request.param.endswith("_dir"):
        return request.getfixturevalue(request.param)
    return str(data_root / request.param)


def test_approx_hot_keys_finds_all_frequent_keys_and_no_rare_keys(spark, folder):
    estimates = QUERIES["approx_hot_keys"](spark, folder).collect()
    for column in ("customer_id", "product_id", "row_id"):
        key_expr = f"coalesce(upper(trim({column}::VARCHAR, ' ')), '')"
        counts = dict(
            sql_rows(
                folder, f"SELECT {key_expr}, count(*) FROM orders_raw GROUP BY ALL"
            )
        )
        tolerance = 0.0025 * sum(counts.values())
        approx_counts = {
            row.key_value: row.approx_rows
            for row in estimates
            if row.key_name == column
        }
        assert {
            key for key, count in counts.items() if count >= 2 * tolerance
        } <= approx_counts.keys()
        assert all(
            counts[key] >= tolerance >= abs(counts[key] - approx_counts[key])
            for key in approx_counts
        )
