"""Tests for column expressions against pure Python references. Malformed inputs are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from salesmart.functions import dates, numbers, text
from salesmart.session import settings
from tests.plain_readers import reference_parse_decimal
from tests.rows import timestamp_at_day


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def evaluate(request, spark):
    """Yield a function that evaluates an expression on column ``x`` for each input string."""

    def evaluate_expression(expression, inputs):
        df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("x"))
        return dict(df.select("x", expression).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def fuzz_strings(seeds: list[str], alphabet: str, count: int = 250) -> set[str]:
    """Return the seed strings plus mutations with one character inserted, replaced or deleted."""
    rng, variants = random.Random(3), set(seeds)
    for _ in range(count):
        base = rng.choice(seeds)
        pos = rng.randrange(len(base) + 1)
        variants.add(
            base[:pos] + rng.choice(["", *alphabet]) + base[pos + rng.randrange(2) :]
        )
    return variants


def reference_parse_date(date_str: str) -> date | None:
    try:
        day, month, year = re.fullmatch(
            r"(\d\d?)/(\d\d?)/(\d{4})", date_str, re.ASCII
        ).groups()
        return date(int(year), int(month), int(day))
    except (AttributeError, ValueError):
        return None


def test_parse_date_accepts_only_valid_day_month_year(evaluate):
    inputs = fuzz_strings(
        ["29/2/2024", "01/12/1999", "31/4/2023", "7/7/0001"], "0139/-+ T\n٣"
    )
    assert evaluate(dates.parse_date("x"), inputs) == {
        value: reference_parse_date(value) for value in inputs
    }


def test_parse_date_uses_first_matching_format(evaluate):
    actual = evaluate(
        dates.parse_date("x", ["d.M.yyyy", "M.d.yyyy"]), ["2.3.2024", "2.13.2024"]
    )
    assert actual == {"2.3.2024": date(2024, 3, 2), "2.13.2024": date(2024, 2, 13)}


@pytest.mark.parametrize(
    "date_format", ["d/M/yy", "d MMM yyyy", "ddMMyyyy", "d/d/yyyy"]
)
def test_parse_date_rejects_unsupported_formats(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        dates.parse_date("x", [date_format])


def test_parse_date_lenient_accepts_alternative_formats(evaluate):
    expected = {
        " 2024-03-05 ": date(2024, 3, 5),
        "2024-03-05T08:15:00": date(2024, 3, 5),
        "5/3/24 8:15": date(2024, 3, 5),
        "3/25/2024": date(2024, 3, 25),
        "30/2/2024": None,
        "soon": None,
    }
    assert evaluate(dates.parse_date_lenient("x"), expected) == expected


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        timestamp_at_day(0),
        timestamp_at_day(-1e-9),
        timestamp_at_day(-20_000.5),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        actual = (
            spark.range(1)
            .select([dates.utc_date(F.lit(ts)) for ts in timestamps])
            .first()
        )
    assert list(actual) == [ts.date() for ts in timestamps]


@pytest.mark.parametrize(
    "kind", [numbers.MONEY, numbers.FRACTION], ids=["money", "fraction"]
)
def test_decimals_round_half_away_from_zero_or_become_null(evaluate, kind):
    inputs = fuzz_strings(
        ["-7.125", "999.995", ".5", "12e-1", " +3. "], "059.,-+e \t$d٣"
    )
    inputs |= {
        "NaN",
        "Infinity",
        "1e-999999999",
        "1e999999999",
        "9" * 50,
        "0." + "4" * 60,
        "0e99",
    }
    inputs |= {"1e2147483647", "-1e2147483648", "1e-2147483647", "0e2147483647"}
    expected = {value: reference_parse_decimal(value, kind) for value in inputs}
    assert evaluate(numbers.parse_number("x", kind), inputs) == expected


def test_integer_parsing_accepts_only_digits_and_sign(evaluate):
    valid_cases = {"7": 7, "\t-007 ": -7, "+2147483647": 2**31 - 1}
    invalid_cases = dict.fromkeys(["2147483648", "2.0", "2.5", "1e1", "", "1 1", "٣"])
    expected = {**valid_cases, **invalid_cases}
    assert evaluate(numbers.parse_number("x", IntegerType()), expected) == expected


def test_clean_name_keeps_letters_apostrophes_and_hyphens(evaluate):
    expected = {
        "Mira42 Talven": "Mira Talven",
        "  Jo \t N 5150orren ": "Jo N orren",
        "Ida Ber77-;.glund": "Ida Ber-glund",
        "Ana - - Roe": "Ana--Roe",
        "Finn O'Dara": "Finn O'Dara",
        "Zoë": "Zo",
        "404": "",
    }
    assert evaluate(text.clean_name("x"), expected) == expected


def test_normalize_business_key_uppercases_and_trims_only_spaces(evaluate):
    expected = {" ç-1 ": "Ç-1", "c 1\t": "C 1\t", "  ": "", "straße": "STRASSE"}
    assert evaluate(text.normalize_business_key("x"), expected) == expected


def test_normalize_numeric_code_restores_leading_zeros_and_strips_float_suffix(
    evaluate,
):
    changed = {"441": "00441", "4410.0": "04410", "1.0.0": "1.0", "123456.0": "123456"}
    unchanged = {code: code for code in ("", "K2-9", "04410-22", "441\n", "441.00")}
    expected = {**changed, **unchanged}
    assert evaluate(text.normalize_numeric_code("x", 5), expected) == expected
