"""Data stewardship reports for customer and product master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_date
from salesmart.functions.numbers import safe_divide
from salesmart.functions.text import UNKNOWN, is_non_empty, null_if_in, fill_unknown
from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.joins import lookup_join
from salesmart.operators.salting import CountedLookup
from salesmart.sales.customers import DETAIL_COLUMNS
from salesmart.sales.enrichment import with_customer, with_product
from salesmart.sales.products import CONFLICT_COLUMNS, filter_records_with_id


def find_unresolved_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find customer and product ids that enrichment cannot resolve and summarise their orders."""
    lookup_failures = F.expr("""stack(2,
            'customer', customer_id, IF(customer_is_listed, NULL, 'UNLISTED'),
            'product', product_id, CASE WHEN NOT product_is_listed THEN 'UNLISTED'
                                        WHEN NOT product_has_category THEN 'NO_CATEGORY' END
        ) AS (lookup, lookup_key, cause)""")
    return (
        with_product(with_customer(lines, customers), products)
        .select("order_id", "order_date", "profit", lookup_failures)
        .filter("cause IS NOT NULL")
        .groupBy("lookup", "lookup_key", "cause")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("profit").alias("total_profit"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def find_late_product_lines(lines: DataFrame, product_records: DataFrame) -> DataFrame:
    """Return lines ingested before their product's first record, with the attributes to backfill.

    Both inputs must include ``ingested_at``. A single aggregation computes each product's
    attributes and first load date.
    """
    products = product_records.groupBy("product_id").agg(
        F.min("category").alias("product_category"),
        fill_unknown(F.min("sub_category")).alias("product_sub_category"),
        utc_date(F.min("ingested_at")).alias("first_load"),
    )
    categorised_products = sized_lookup(products.filter("product_category IS NOT NULL"))
    joined = lookup_join(lines, categorised_products, "product_id", "inner")
    return joined.select(
        "row_id",
        "product_id",
        "order_year",
        "product_category",
        "product_sub_category",
        "profit",
        F.datediff("first_load", utc_date("ingested_at")).alias("wait_days"),
    ).filter("wait_days > 0")


def find_conflicting_product_values(records: DataFrame) -> DataFrame:
    """List conflicting attribute values per product, given cleaned records with ``ingested_at``."""
    value_counts = (
        filter_records_with_id(records)
        .unpivot(
            ["product_id", "ingested_at"],
            list(CONFLICT_COLUMNS),
            "attribute",
            "attribute_value",
        )
        .filter("attribute_value IS NOT NULL")
        .groupBy("product_id", "attribute", "attribute_value")
        .agg(
            F.count("*").alias("record_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    conflicts = (
        value_counts.groupBy("product_id", "attribute")
        .agg(
            F.min("attribute_value").alias("chosen"),
            F.max("attribute_value").alias("greatest"),
        )
        .filter("chosen < greatest")
    )
    conflicting_values = lookup_join(
        value_counts, conflicts, ["product_id", "attribute"], "inner"
    )
    return conflicting_values.selectExpr(
        *value_counts.columns, "attribute_value = chosen AS is_chosen"
    )


def find_discarded_customer_values(
    records: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarise usable values discarded during deduplication, per customer and attribute."""
    attributes = ("customer_name", "email", *DETAIL_COLUMNS)
    with_duplicates = customers.filter("source_record_count > 1")
    retained_records = with_duplicates.select(
        "customer_id", "source_record_count", F.struct(*attributes)
    )
    stack_args = ", ".join(f"'{name}', kept.{name}, {name}" for name in attributes)
    discarded_values = (
        CountedLookup(
            retained_records.toDF("customer_id", "copies", "kept"), "customer_id"
        )
        .join(records.filter("customer_id IS NOT NULL"), "inner")
        .selectExpr(
            "customer_id",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, kept_value, value)",
        )
        .filter(_is_usable("value") & ~F.equal_null("value", "kept_value"))
    )
    return (
        discarded_values.groupBy("customer_id", "attribute", "kept_value")
        .agg(
            F.min("value").alias("other_value"),
            F.count_distinct("value").alias("other_value_count"),
        )
        .withColumn(
            "kind", F.when(_is_usable("kept_value"), "OVERRULED").otherwise("LOST")
        )
    )


def _is_usable(value_col: str) -> Column:
    return is_non_empty(value_col) & (
        (F.col("attribute") != "customer_name") | (F.col(value_col) != UNKNOWN)
    )


def build_contact_scorecard(customers: DataFrame) -> DataFrame:
    """Count customers with name or contact data quality issues by country and segment."""
    name_flag = F.col("customer_name_quality_flag")
    invalid_email = F.col("email_quality_flag") == "INVALID"
    invalid_phone = F.col("phone_quality_flag") == "INVALID"
    issue_conditions = {
        "missing_names": name_flag == "MISSING",
        "cleaned_names": name_flag == "CLEANED",
        "invalid_emails": invalid_email,
        "invalid_phones": invalid_phone,
        "unreachable": invalid_email & invalid_phone,
        "repeated": F.col("source_record_count") > 1,
    }
    valid_count = F.count_if((name_flag == "VALID") & ~invalid_email & ~invalid_phone)
    group_keys = [
        fill_unknown(null_if_in(key, [""])).alias(key) for key in ("country", "segment")
    ]
    return customers.groupBy(*group_keys).agg(
        F.count("*").alias("customer_count"),
        *[
            F.count_if(condition).alias(issue)
            for issue, condition in issue_conditions.items()
        ],
        safe_divide(valid_count, F.count("*")).alias("valid_share"),
    )
