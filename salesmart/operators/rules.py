"""Row-level validation: declare named rules and report every rule that a row fails."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_REASON_COLUMN = "dq_error_reason"
IS_VALID_COLUMN = "is_valid"


class Rule(NamedTuple):
    """A row fails with ``code`` if the SQL condition ``expects`` evaluates to false or null."""

    code: str
    expects: str


def with_non_inlined_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression once, however many rules reference it.

    Spark would inline a column's expression into every filter on it. Filters on generator output
    are not pushed down, so the values are produced by exploding a single-element array.
    """
    exploded_struct = F.explode(
        F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.withColumn("_settled", exploded_struct).selectExpr(
        *passthrough_cols, "_settled.*"
    )


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a filter for rows that pass all rules, in a form that allows predicate pushdown."""
    return F.expr(" AND ".join(f"({rule.expects})" for rule in rules))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``dq_error_reason`` (failing codes in rule order, joined by '|') and ``is_valid``."""
    error_codes_sql = ", ".join(
        f"IF({rule.expects}, NULL, '{rule.code}')" for rule in rules
    )
    validated_df = df.withColumn(
        ERROR_REASON_COLUMN, F.expr(f"concat_ws('|', {error_codes_sql})")
    )
    return validated_df.withColumn(IS_VALID_COLUMN, F.col(ERROR_REASON_COLUMN) == "")


def reason_codes() -> Column:
    """Return the codes in ``dq_error_reason`` as an array, which is empty for a valid row."""
    return F.array_remove(F.split(ERROR_REASON_COLUMN, r"\|"), "")


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into valid and rejected rows. Rejected rows keep their error reasons."""
    return (
        validated_df.filter(IS_VALID_COLUMN).drop(IS_VALID_COLUMN, ERROR_REASON_COLUMN),
        validated_df.filter(f"NOT {IS_VALID_COLUMN}").drop(IS_VALID_COLUMN),
    )
