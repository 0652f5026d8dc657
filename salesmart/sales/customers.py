"""Clean customer records and deduplicate them by id."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import text
from salesmart.operators.dedup import deduplicate_by_key
from salesmart.sources.specs import CUSTOMERS

# Value columns and data quality flags of a cleaned record.
DETAIL_COLUMNS = (
    "phone",
    "address",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
)
VALUE_COLUMNS = ("customer_name_raw", "customer_name", "email", *DETAIL_COLUMNS)
QUALITY_FLAG_COLUMNS = (
    "customer_name_quality_flag",
    "email_quality_flag",
    "phone_quality_flag",
)

# Columns counted in the completeness score, and the sort order used to break ties.
COMPLETENESS_COLUMNS = (
    "email",
    "phone",
    "address",
    "country",
    "city",
    "state",
    "postal_code",
)
TIE_BREAKERS = ("customer_name", "email", "customer_name_raw", *DETAIL_COLUMNS)


@dataclass(frozen=True)
class CustomerPolicy:
    """Business-specific options for cleaning customer records.

    name_letters: letters allowed in names; ``text.ALL_LETTERS`` keeps accents and other scripts.
    phone_placeholders: phone values to treat as null.
    postal_width, postal_countries: short numeric codes are zero-padded to this width in these
        countries, or in all countries if none are specified.
    prefer_named: whether a name other than 'Unknown' counts towards the completeness score.
    null_ids: whether a build quarantines records with a null id, drops them, or fails.
    """

    name_letters: str = text.ASCII_LETTERS
    phone_placeholders: tuple[str, ...] = ("", "#ERROR!")
    postal_width: int = 5
    postal_countries: tuple[str, ...] = ()
    prefer_named: bool = False
    null_ids: Literal["set_aside", "drop", "fail"] = "set_aside"


DEFAULT_POLICY = CustomerPolicy()


def clean_customer_records(
    raw: DataFrame, policy: CustomerPolicy = DEFAULT_POLICY, keep: Sequence[str] = ()
) -> DataFrame:
    """Standardise records and add quality flags. Columns in ``keep`` pass through unchanged."""
    records = CUSTOMERS.conform(raw).select(
        *[text.trim_spaces(name).alias(name) for name in CUSTOMERS.columns], *keep
    )
    cleaned_name = text.clean_name("customer_name", policy.name_letters)
    pad_condition = (
        F.col("country").isin(*policy.postal_countries)
        if policy.postal_countries
        else None
    )
    cleaned = records.withColumns(
        {
            "customer_id": F.upper("customer_id"),
            "customer_name_raw": F.col("customer_name"),
            "customer_name": text.fill_unknown(F.nullif(cleaned_name, F.lit(""))),
            "email": F.lower("email"),
            "phone": text.null_if_in("phone", policy.phone_placeholders),
            "postal_code": text.normalize_numeric_code(
                "postal_code", policy.postal_width, pad_condition
            ),
        }
    )
    name_flag = (
        F.when(F.col("customer_name") == F.col("customer_name_raw"), "VALID")
        .when(text.is_non_empty("customer_name_raw"), "CLEANED")
        .otherwise("MISSING")
    )
    return cleaned.select(
        "customer_id",
        *VALUE_COLUMNS,
        name_flag.alias("customer_name_quality_flag"),
        _quality_flag(text.matches_fully("email", text.EMAIL_PATTERN)).alias(
            "email_quality_flag"
        ),
        _quality_flag(F.col("phone").isNotNull()).alias("phone_quality_flag"),
        *keep,
    )


def _quality_flag(is_valid: Column) -> Column:
    return F.when(is_valid, "VALID").otherwise("INVALID")


def get_records_without_id(records: DataFrame) -> DataFrame:
    """Return cleaned records with a null id, which lookups exclude. Empty-string ids are valid."""
    return records.filter("customer_id IS NULL")


def deduplicate_customer_records(
    records: DataFrame,
    policy: CustomerPolicy = DEFAULT_POLICY,
    key: Sequence[str] = ("customer_id",),
    copies: str | None = None,
) -> DataFrame:
    """Keep the most complete cleaned record for each key and add ``source_record_count``.

    ``copies`` names a column holding the number of source records that each row represents.
    """
    ranked = _rank_by_completeness(records, policy)
    order_by = ("_rank", *TIE_BREAKERS)
    return deduplicate_by_key(
        ranked, key, order_by, count_as="source_record_count", copies=copies
    ).drop("_rank")


def _rank_by_completeness(records: DataFrame, policy: CustomerPolicy) -> DataFrame:
    """Drop records with a null id and add ``_rank``, where lower means more complete."""
    completeness = text.count_non_empty(COMPLETENESS_COLUMNS)
    if policy.prefer_named:
        completeness += (F.col("customer_name") != text.UNKNOWN).cast("int")
    return records.filter("customer_id IS NOT NULL").withColumn("_rank", -completeness)


def customer_lookup(
    raw: DataFrame, policy: CustomerPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a lookup with one row per customer id from raw records."""
    return deduplicate_customer_records(clean_customer_records(raw, policy), policy)


def customer_names(
    raw: DataFrame, policy: CustomerPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the customer lookup with only ids and names.

    The name is the first tie-breaker, so the other attributes do not need to be shuffled.
    """
    order_by = ("_rank", "customer_name")
    ranked = _rank_by_completeness(clean_customer_records(raw, policy), policy).select(
        "customer_id", *order_by
    )
    return deduplicate_by_key(ranked, ["customer_id"], order_by).drop("_rank")
