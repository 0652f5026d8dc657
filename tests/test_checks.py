"""Tests for column, key and reconciliation checks, in both their reporting and raising forms."""

from __future__ import annotations

import pytest
from pyspark.sql.observation import Observation

from salesmart.operators import checks
from salesmart.operators.checks import CheckFailed
from salesmart.quality.audits import reconcile_stages, require_reconciled
from salesmart.sales.data import SalesData
from salesmart.storage.scratch import materialize
from tests.support import bag


def capture_check_failure(check, *args) -> CheckFailed:
    with pytest.raises(CheckFailed) as exc_info:
        check(*args)
    return exc_info.value


def test_error_lists_all_missing_columns_sorted(values):
    df = values("(1)", "id")
    checks.require_columns(df, ["id"])
    error = capture_check_failure(checks.require_columns, df, ["zone", "id", "area"])
    assert isinstance(error, ValueError)
    assert (error.code, str(error)) == (
        "MISSING_COLUMNS",
        "Missing required columns: area, zone",
    )


def test_null_key_is_reported_before_duplicate_key(values):
    checks.require_unique_key(values("(1), (2)", "id"), "id")
    null_error = capture_check_failure(
        checks.require_unique_key, values("(1), (1), (NULL)", "id"), "id"
    )
    duplicate_error = capture_check_failure(
        checks.require_unique_key, values("(1), (1)", "count"), "count"
    )
    assert (null_error.code, duplicate_error.code) == ("NULL_KEY", "DUPLICATE_KEY")
    assert "(id)" in str(null_error) and "(count)" in str(duplicate_error)


def test_composite_key_is_null_if_any_column_is_null(values):
    df = values(
        "(1, 'a'), (1, 'b'), (1, 'b'), (2, NULL), (2, NULL), (3, '')", "n, letter"
    )
    assert bag(checks.key_report(df, ["n", "letter"])) == {(6, 2, 1, 2, "NULL_KEY"): 1}
    assert set(bag(checks.find_key_violations(df, ["n", "letter"]))) == {
        (1, "b", 2, "DUPLICATE_KEY"),
        (2, None, 2, "NULL_KEY"),
    }


def test_empty_table_passes_key_check(values):
    assert bag(checks.key_report(values("(1)", "id").limit(0), "id")) == {
        (0, 0, 0, 0, "PASSED"): 1
    }


def test_row_count_mismatch_reports_both_counts(spark):
    checks.reconcile_counts(spark.range(3), spark.range(3))
    error = capture_check_failure(
        checks.reconcile_counts, spark.range(3), spark.range(4)
    )
    assert error.code == "ROW_COUNT" and "source=3, target=4" in str(error)


def test_profit_must_reconcile_to_the_cent(values):
    lines_df = values("(0.10), (0.20)", "profit")
    checks.reconcile_profit(lines_df, values("(0.30)", "total_profit"))
    checks.reconcile_profit(
        lines_df.limit(0), values("(0.00)", "net"), target_amount="net"
    )
    error = capture_check_failure(
        checks.reconcile_profit, lines_df, values("(0.31)", "total_profit")
    )
    assert error.code == "PROFIT_TOTAL" and "source=0.30, target=0.31" in str(error)


@pytest.mark.parametrize(
    ("derive", "code"),
    [
        (lambda df: df.filter("profit > 1"), "ROW_COUNT"),
        (lambda df: df.filter("false"), "ROW_COUNT"),
        (lambda df: df.selectExpr("explode(array(profit, 0)) AS profit"), "ROW_COUNT"),
        (lambda df: df.selectExpr("-profit AS profit"), "PROFIT_TOTAL"),
    ],
    ids=["loses_a_line", "loses_all", "adds_lines", "changes_profit"],
)
def test_derive_reconciled_raises_on_count_or_profit_mismatch(values, derive, code):
    lines_df = values("(1.00), (2.00)", "profit")
    assert (
        capture_check_failure(checks.derive_reconciled, lines_df, derive).code == code
    )


def test_reconciliation_tolerates_double_counting_from_stage_retry(values, monkeypatch):
    monkeypatch.setattr(Observation, "get", {"row_count": 4, "total_profit": 6})
    lines_df = values("(1.00), (2.00)", "profit")
    assert checks.derive_reconciled(lines_df, lambda df: df).count() == 2


def test_quarantined_rows_fail_only_end_to_end_reconciliation(spark, awkward_dir):
    reconciliation_df = materialize(
        reconcile_stages(SalesData.in_folder(spark, awkward_dir))
    )
    require_reconciled(reconciliation_df, ("enrich", "aggregate"))
    error = capture_check_failure(
        require_reconciled, reconciliation_df, ("end_to_end",)
    )
    assert error.code == "ROW_COUNT" and "source=1540 lines" in str(error)
