"""Date parsing, formatting and UTC conversion expressions, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.text import as_column, matches_fully, trim_spaces

DAY_MONTH_YEAR = "d/M/yyyy"

# Regex for each date format field. Year 0000 is rejected because the calendar has no year 0.
_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "MM": "[0-9]{2}",
    "yyyy": "(?!0000)[0-9]{4}",
}
_SECONDS_PER_DAY = 86_400


def parse_date(
    text: Column | str, formats: Sequence[str] = (DAY_MONTH_YEAR,)
) -> Column:
    """Parse a date using the first numeric format that matches exactly, or return null.

    Fields are rearranged into ISO order and cast. Spark's own format parser is slower, depends on
    the session's parser policy, and would also accept '001/2/+12017'.
    """
    return F.coalesce(
        *[_parse_with_format(as_column(text), date_format) for date_format in formats]
    )


def format_date_variants(date: Column | str, date_format: str) -> Column:
    """Return an array of all strings that ``parse_date`` parses to ``date`` with this format."""
    separator, fields = _split_date_format(date_format)
    field_variants = []
    for field in fields:
        digits = {"d": F.day, "M": F.month, "y": F.year}[field[0]](date).cast("string")
        padded = F.lpad(digits, max(len(field), 2), "0")
        field_variants.append((digits, padded) if len(field) == 1 else (padded,))
    return F.array_distinct(
        F.array(*[F.concat_ws(separator, *parts) for parts in product(*field_variants)])
    )


def _split_date_format(date_format: str) -> tuple[str, list[str]]:
    separator = date_format.lstrip("dMy")[:1]
    fields = date_format.split(separator or None)
    if set(fields) - set(_FIELD_PATTERNS) or sorted(field[0] for field in fields) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(
            f"A date format takes d or dd, M or MM, yyyy and one separator, unlike {date_format!r}"
        )
    return separator, fields


def _parse_with_format(text: Column, date_format: str) -> Column:
    separator, fields = _split_date_format(date_format)
    first = F.substring_index(text, separator, 1)
    last = F.substring_index(text, separator, -1)
    middle = F.substring_index(F.substring_index(text, separator, 2), separator, -1)
    date_parts = {field[0]: part for field, part in zip(fields, (first, middle, last))}
    pattern = re.escape(separator).join(_FIELD_PATTERNS[field] for field in fields)
    iso_date = F.concat_ws("-", date_parts["y"], date_parts["M"], date_parts["d"])
    return F.when(matches_fully(text, pattern), iso_date.try_cast("date"))


def parse_date_lenient(text: Column | str, month_first: bool = False) -> Column:
    """Parse a day-first, ISO or month-first date, allowing a time suffix or a two-digit year.

    Ambiguous dates are parsed day first unless ``month_first`` is set. Two-digit years are
    interpreted as 20xx.
    """
    without_time = F.regexp_replace(
        trim_spaces(text), r"[ T][0-9]{1,2}(?::[0-9]{2}){1,2}\z", ""
    )
    with_full_year = F.regexp_replace(without_time, r"/([0-9]{2})\z", "/20$1")
    formats = (DAY_MONTH_YEAR, "yyyy-M-d", "M/d/yyyy")
    return parse_date(with_full_year, formats[::-1] if month_first else formats)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
