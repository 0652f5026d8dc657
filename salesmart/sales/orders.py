"""Parse and validate order lines, then split them into clean and quarantined rows.

Duplicate row ids are found by aggregating ``row_id`` alone and joining the result back. Unlike a
window count, this avoids shuffling full rows as long as the duplicate ids fit in a broadcast, and
it avoids the skew of sending all null or duplicate ids to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import DAY_MONTH_YEAR
from salesmart.functions.numbers import FINE_MONEY, MONEY, to_number
from salesmart.functions.text import normalize_business_key, trim_spaces
from salesmart.operators.calendars import with_parsed_dates
from salesmart.operators.dedup import find_duplicate_integer_keys
from salesmart.operators.rules import (
    IS_VALID_COLUMN,
    Rule,
    apply_rules,
    passes_rules,
    with_non_inlined_columns,
)
from salesmart.operators.salting import CountedLookup
from salesmart.sources.specs import ORDERS

LINE_COLUMNS = (*ORDERS.columns, "order_year")
DATES = ("order_date", "ship_date")
DUPLICATE_ROW_ID = "DUPLICATE_ROW_ID"

# Validation rules, in the order their reason codes are reported. Negative profit is valid.
ORDER_RULES = (
    Rule("MISSING_ROW_ID", "row_id IS NOT NULL"),
    Rule(DUPLICATE_ROW_ID, "_repeated IS NULL"),
    Rule("MISSING_ORDER_ID", "order_id <> ''"),
    Rule("INVALID_ORDER_DATE", "order_date IS NOT NULL"),
    Rule("INVALID_SHIP_DATE", "ship_date IS NOT NULL"),
    Rule("SHIP_DATE_BEFORE_ORDER_DATE", "(ship_date >= order_date) IS NOT FALSE"),
    Rule("MISSING_SHIP_MODE", "ship_mode <> ''"),
    Rule("MISSING_CUSTOMER_ID", "customer_id <> ''"),
    Rule("MISSING_PRODUCT_ID", "product_id <> ''"),
    Rule("INVALID_QUANTITY", "quantity >= 1"),
    Rule("INVALID_PRICE", "price >= 0"),
    Rule("INVALID_DISCOUNT", "discount BETWEEN 0 AND 1"),
    Rule("MISSING_PROFIT", "profit IS NOT NULL"),
)
# Row-level rules that do not depend on other lines.
LINE_RULES = tuple(rule for rule in ORDER_RULES if rule.code != DUPLICATE_ROW_ID)

# Profit is rounded to four decimal places first and then to cents, so 0.00495 becomes 0.01.
_NUMBER_TYPES = {**ORDERS.number_types, "profit": FINE_MONEY}


def parse_order_lines(
    raw: DataFrame,
    keep: Sequence[str] = (),
    date_formats: Sequence[str] = (DAY_MONTH_YEAR,),
) -> DataFrame:
    """Standardise raw lines. Numeric columns may be strings; unparseable values become null."""
    raw = ORDERS.conform(raw).withColumns({name: trim_spaces(name) for name in DATES})
    column_exprs = {
        **_text_ids(),
        "ship_mode": trim_spaces("ship_mode"),
        **{name: F.col(name) for name in DATES},
    }
    for name, target_type in _NUMBER_TYPES.items():
        if (source_type := raw.schema[name].dataType) != target_type:
            column_exprs[name] = to_number(name, source_type, target_type)
    column_exprs["profit"] = column_exprs.get("profit", F.col("profit")).cast(MONEY)
    parsed_lines = with_non_inlined_columns(
        with_parsed_dates(raw, DATES, date_formats), column_exprs
    )
    return parsed_lines.withColumn("order_year", F.year("order_date")).select(
        *LINE_COLUMNS, *keep
    )


def select_line_keys(raw: DataFrame) -> DataFrame:
    """Select the four id columns, standardised as in ``parse_order_lines``.

    Each is computed independently, so unused columns can be pruned.
    """
    raw = ORDERS.conform(raw)
    row_id = to_number("row_id", raw.schema["row_id"].dataType, _NUMBER_TYPES["row_id"])
    return raw.select(
        row_id.alias("row_id"),
        *[expr.alias(name) for name, expr in _text_ids().items()],
    )


def _text_ids() -> dict[str, Column]:
    return {
        "order_id": trim_spaces("order_id"),
        "customer_id": normalize_business_key("customer_id"),
        "product_id": normalize_business_key("product_id"),
    }


def repeated_row_ids(raw: DataFrame) -> CountedLookup:
    """Build a lookup of duplicate row ids to join back to the order lines."""
    return CountedLookup(
        find_duplicate_integer_keys(select_line_keys(raw), "row_id"), "row_id"
    )


def validate_lines(lines: DataFrame, duplicate_ids: CountedLookup) -> DataFrame:
    """Add ``dq_error_reason`` and ``is_valid`` to parsed lines, given the duplicate row ids."""
    return apply_rules(duplicate_ids.join(lines, flag="_repeated"), ORDER_RULES).drop(
        "_repeated"
    )


def filter_valid_lines(lines: DataFrame, duplicate_ids: CountedLookup) -> DataFrame:
    """Return parsed lines that pass all rules, without building error reason strings."""
    return duplicate_ids.join(lines.filter(passes_rules(LINE_RULES)), "left_anti")


def rejected_lines(lines: DataFrame, duplicate_ids: CountedLookup) -> DataFrame:
    """Return invalid lines with ``dq_error_reason``. All lines that share a row id are rejected."""
    invalid_lines = duplicate_ids.join(lines, flag="_repeated").filter(
        ~passes_rules(ORDER_RULES).eqNullSafe(True)
    )
    return apply_rules(invalid_lines, ORDER_RULES).drop("_repeated", IS_VALID_COLUMN)


def to_quarantine_rows(rejected: DataFrame, rejected_at: datetime) -> DataFrame:
    """Add ``rejected_timestamp`` so rejected lines match the quarantine table schema."""
    return rejected.withColumn("rejected_timestamp", F.lit(rejected_at))


def check_orders(
    raw: DataFrame, date_formats: Sequence[str] = (DAY_MONTH_YEAR,)
) -> DataFrame:
    """Parse and validate raw lines, annotating each with all the rules it fails."""
    return validate_lines(
        parse_order_lines(raw, date_formats=date_formats), repeated_row_ids(raw)
    )
