"""Tests for type casting and validation of order lines and corrections."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from salesmart import CheckFailed, SalesData, check_orders, split_valid
from salesmart.quality.quarantine import recover_dates
from salesmart.sources.specs import ORDERS
from tests.support import bag, collect_by_key

# Field overrides applied to a valid order line, and the expected rejection reasons.
VALIDATION_CASES = [
    ({}, ""),
    ({"profit": "-3.10"}, ""),
    ({"price": "0", "discount": "0", "quantity": 1}, ""),
    ({"discount": "1", "ship_date": " 05/03/2024 "}, ""),
    ({"customer_id": "\t"}, ""),
    ({"row_id": None}, "MISSING_ROW_ID"),
    ({"row_id": None, "order_id": "WB-8"}, "MISSING_ROW_ID"),
    ({"row_id": -5}, "DUPLICATE_ROW_ID"),
    ({"row_id": -5, "profit": None}, "DUPLICATE_ROW_ID|MISSING_PROFIT"),
    ({"order_id": None}, "MISSING_ORDER_ID"),
    ({"order_id": "  "}, "MISSING_ORDER_ID"),
    ({"order_date": "29/2/2023"}, "INVALID_ORDER_DATE"),
    ({"order_date": "5/3/24"}, "INVALID_ORDER_DATE"),
    ({"ship_date": "3/14/2024"}, "INVALID_SHIP_DATE"),
    ({"ship_date": "4/3/2024"}, "SHIP_DATE_BEFORE_ORDER_DATE"),
    ({"ship_mode": None}, "MISSING_SHIP_MODE"),
    ({"customer_id": None}, "MISSING_CUSTOMER_ID"),
    ({"product_id": ""}, "MISSING_PRODUCT_ID"),
    ({"quantity": 0}, "INVALID_QUANTITY"),
    ({"quantity": None}, "INVALID_QUANTITY"),
    ({"price": "-0.01"}, "INVALID_PRICE"),
    ({"price": None}, "INVALID_PRICE"),
    ({"discount": "1.01"}, "INVALID_DISCOUNT"),
    ({"discount": "-0.01"}, "INVALID_DISCOUNT"),
    ({"discount": None}, "INVALID_DISCOUNT"),
    ({"profit": None}, "MISSING_PROFIT"),
    ({"profit": "1e14"}, "MISSING_PROFIT"),
    (
        {"discount": "25", "ship_mode": "", "quantity": -2},
        "MISSING_SHIP_MODE|INVALID_QUANTITY|INVALID_DISCOUNT",
    ),
]


@pytest.fixture(scope="module")
def data(make) -> SalesData:
    raw_df = make.orders(
        *[{**line, "run_id": str(line)} for line, _ in VALIDATION_CASES]
    )
    return SalesData({"orders_raw": raw_df}.get)


@pytest.fixture(scope="module")
def verdicts(data) -> dict:
    return collect_by_key(data.checked_lines("run_id"), "run_id", "dq_error_reason")


@pytest.mark.parametrize(("line", "reason"), VALIDATION_CASES, ids=str)
def test_reports_all_rejection_reasons_in_rule_order(verdicts, line, reason):
    assert verdicts[str(line)] == reason


def test_split_valid_preserves_all_lines_and_matches_direct_filters(data):
    clean, rejected = map(bag, split_valid(data.checked_lines()))
    assert clean.total() + rejected.total() == len(VALIDATION_CASES)
    assert (clean, rejected) == (bag(data.clean_lines()), bag(data.rejected_lines()))


def test_values_are_standardised(make):
    raw_df = make.orders(
        {"order_id": " wb-7 ", "customer_id": " c1 ", "product_id": "p1 "}
    )
    line = check_orders(raw_df).first()
    assert (line.order_id, line.customer_id, line.product_id) == ("wb-7", "C1", "P1")
    assert (line.order_date, line.order_year, line.is_valid) == (
        date(2024, 3, 5),
        2024,
        True,
    )


def test_accepts_string_columns_with_source_headers(spark):
    valid_fields = ("WB-7", "5/3/2024", "9/3/2024", "Ground", "C1", "P1")
    rows = [
        ("1", *valid_fields, " 4", "80", "0.25", "-7.125"),
        ("2", *valid_fields, "4", "80", "0.25", "0.00495"),
        ("x", *valid_fields, "2.5", "$80", "1000", "n/a"),
    ]
    checked_df = check_orders(spark.createDataFrame(rows, ORDERS.headings))
    cast_errors = (
        "MISSING_ROW_ID|INVALID_QUANTITY|INVALID_PRICE|INVALID_DISCOUNT|MISSING_PROFIT"
    )
    assert set(bag(checked_df, "profit", "dq_error_reason")) == {
        (Decimal("-7.13"), ""),
        (Decimal("0.01"), ""),
        (None, cast_errors),
    }


def test_error_lists_all_missing_columns(make):
    with pytest.raises(
        CheckFailed, match="Missing required columns: discount, profit$"
    ):
        check_orders(make.orders({}).drop("profit", "discount"))


def test_date_recovery_skips_lines_with_other_errors(make):
    raw_df = make.orders(
        {"order_date": "2023-12-30"},
        {"order_date": "2024-04-01"},
        {"order_date": "2023-12-30", "quantity": 0},
        {"order_date": "2023-12-30", "row_id": 5},
        {},
        {},
    )
    recovered_df = recover_dates(SalesData({"orders_raw": raw_df}.get))
    actual = bag(recovered_df, "row_id", "order_year", "written_order_date")
    assert actual == {(1, 2023, "2023-12-30"): 1}
