"""Expressions that standardise keys, names and contact details."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Regex character classes for the letters allowed in names.
ASCII_LETTERS = "A-Za-z"
ALL_LETTERS = r"\p{L}\p{M}"

# Regex for basic email address validation.
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trim_spaces(value: Column | str) -> Column:
    """Cast to string and trim leading and trailing spaces, preserving tabs and other whitespace."""
    return F.trim(as_column(value).cast("string"))


def normalize_business_key(value: Column | str) -> Column:
    """Trim and uppercase a business key for comparison."""
    return F.upper(trim_spaces(value))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. The result is never null."""
    return F.coalesce(as_column(text) != "", F.lit(False))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Check for a full regex match. Unlike with ``$``, a trailing newline is not ignored."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with 'Unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def null_if_in(text: Column | str, placeholders: Iterable[str]) -> Column:
    """Replace missing-value placeholders with null."""
    text = as_column(text)
    return F.when(~text.isin(*placeholders), text)


def clean_name(name: Column | str, allowed_letters: str = ASCII_LETTERS) -> Column:
    """Keep letters, apostrophes and hyphens; replace each run of other characters with a space."""
    cleaned = F.regexp_replace(name, f"[^{allowed_letters}'-]+", " ")
    return F.trim(F.regexp_replace(cleaned, " ?- ?", "-"))


def normalize_numeric_code(
    code: Column | str, width: int, pad_condition: Column | None = None
) -> Column:
    """Fix spreadsheet-formatted numeric codes: strip a trailing '.0' and restore leading zeros."""
    code = F.regexp_replace(code, r"\.0\z", "")
    should_pad = matches_fully(code, f"[0-9]{{1,{width}}}")
    if pad_condition is not None:
        should_pad &= pad_condition
    return F.when(should_pad, F.lpad(code, width, "0")).otherwise(code)


def count_non_empty(column_names: Iterable[str]) -> Column:
    """Count how many of the given string columns are neither null nor empty in each row."""
    return F.expr(" + ".join(f"IF(`{name}` <> '', 1, 0)" for name in column_names))


def decode_utf8(content: Column | str) -> Column:
    """Decode UTF-8 bytes to a string and strip any leading byte order mark (BOM)."""
    return F.ltrim(as_column(content).cast("string"), F.lit("\N{BYTE ORDER MARK}"))
