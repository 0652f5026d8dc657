"""Numeric parsing and aggregation expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from salesmart.functions.text import as_column, matches_fully

MONEY = DecimalType(18, 2)
FINE_MONEY = DecimalType(18, 4)
FRACTION = DecimalType(5, 2)
MONEY_TOTAL = DecimalType(28, 2)

# Accepted number formats: ASCII digits only, no currency symbols or thousands separators.
_INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"
_DECIMAL_PATTERN = r"\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*"


def parse_number(text: Column | str, target_type: DataType) -> Column:
    """Parse an integer or decimal (HALF_UP rounding); return null on invalid input or overflow."""
    text = as_column(text)
    if isinstance(target_type, IntegralType):
        return F.when(matches_fully(text, _INTEGER_PATTERN), text.try_cast(target_type))
    # Even try_cast raises on extreme exponents, so skip it for values far outside decimal range.
    magnitude = F.abs(text.try_cast("double"))
    value = F.when(magnitude < 1e-40, F.lit(0).cast(target_type)).when(
        magnitude < 1e40, text.try_cast(target_type)
    )
    return F.when(matches_fully(text, _DECIMAL_PATTERN), value)


def to_number(
    value: Column | str, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to the numeric ``target_type``; return null on invalid input or overflow."""
    value = as_column(value)
    if source_type == target_type:
        return value
    both_decimal = isinstance(source_type, DecimalType) and isinstance(
        target_type, DecimalType
    )
    if both_decimal or isinstance(source_type, IntegralType):
        return value.try_cast(target_type)
    return parse_number(value.cast("string"), target_type)


def money_sum(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of amounts in rows matching ``condition``, or 0.00 if there are none."""
    amount = (
        as_column(amount) if condition is None else F.when(condition, as_column(amount))
    )
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def count_sum(count: Column | str, condition: Column | None = None) -> Column:
    """Return the sum of counts in rows matching ``condition``, or 0 if there are none."""
    count = (
        as_column(count) if condition is None else F.when(condition, as_column(count))
    )
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
