"""Consolidate product records into a lookup with one row per id, and diff two lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import FINE_MONEY, to_number
from salesmart.functions.text import normalize_business_key, trim_spaces
from salesmart.operators.dedup import consolidate_records
from salesmart.sources.specs import PRODUCTS

# Attributes that should be consistent across all records of a product.
CONFLICT_COLUMNS = ("product_name", "category", "sub_category")
# Lookup columns compared to detect changes between two extracts.
DIFF_COLUMNS = (
    "category",
    "sub_category",
    "canonical_product_name",
    "min_unit_price",
    "max_unit_price",
)


def clean_product_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standardise product records. Columns in ``keep`` pass through unchanged."""
    records = PRODUCTS.conform(raw)
    price_type = records.schema["price_per_product"].dataType
    return records.select(
        normalize_business_key("product_id").alias("product_id"),
        *[trim_spaces(name).alias(name) for name in (*CONFLICT_COLUMNS, "state")],
        to_number("price_per_product", price_type, FINE_MONEY).alias("unit_price"),
        *keep,
    )


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Return cleaned records with a non-null, non-empty product id."""
    return records.filter("product_id <> ''")


def consolidate_products(records: DataFrame, copies: str | None = None) -> DataFrame:
    """Consolidate cleaned records into one row per product id.

    ``copies`` names a column holding the number of source records that each row represents.
    """
    return consolidate_records(
        filter_records_with_id(records),
        ["product_id"],
        least={
            "category": "category",
            "sub_category": "sub_category",
            "canonical_product_name": "product_name",
        },
        varieties=(*CONFLICT_COLUMNS, "state"),
        ranges=["unit_price"],
        conflicts=CONFLICT_COLUMNS,
        copies=copies,
    )


def product_lookup(raw: DataFrame) -> DataFrame:
    """Build one row per product id from raw records, with its price range and conflict flags."""
    return consolidate_products(clean_product_records(raw))


def diff_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between two lookups."""
    before = old.select("product_id", F.struct(*DIFF_COLUMNS).alias("old"))
    after = new.select("product_id", F.struct(*DIFF_COLUMNS).alias("new"))
    change_type = (
        F.when(F.col("old").isNull(), "ADDED")
        .when(F.col("new").isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    diff_exprs = [
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in DIFF_COLUMNS
    ]
    changed_columns = F.when(
        change_type == "CHANGED", F.concat_ws("|", *diff_exprs)
    ).otherwise("")
    return (
        before.join(after, "product_id", "full")
        .filter(~F.equal_null("old", "new"))
        .select(
            "product_id",
            change_type.alias("change_type"),
            changed_columns.alias("changed_columns"),
            *[
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in ("category", "min_unit_price")
                for side in ("old", "new")
            ],
        )
    )
