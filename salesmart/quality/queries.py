"""Data quality reports that run against a directory of raw Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.checks import labelled_union
from salesmart.quality import anomalies, audits, profiles, quarantine, stewardship
from salesmart.sales.data import SalesData
from salesmart.sales.products import clean_product_records
from salesmart.session import run_concurrently
from salesmart.sources.specs import SOURCES


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check single and composite keys for nulls and duplicates, before and after consolidation."""
    return audits.audit_keys(SalesData.in_folder(spark, data_dir))


def key_violation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate ids in the raw tables to help debug a failed key check."""
    return audits.key_violations(SalesData.in_folder(spark, data_dir))


def resent_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived files that were redelivered under a new name, duplicating their records."""
    data = SalesData.in_folder(spark, data_dir)
    checks = [
        partial(audits.resent_files, data.table(spec.archive_table)) for spec in SOURCES
    ]
    source_names = [spec.name for spec in SOURCES]
    return labelled_union(
        "source", dict(zip(source_names, run_concurrently(spark, *checks)))
    )


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts and exact profit across stages, from raw lines to the aggregate."""
    return audits.reconcile_stages(SalesData.in_folder(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out and profit inflation that unconsolidated lookups would cause."""
    data = SalesData.in_folder(spark, data_dir)
    product_records = clean_product_records(data.products_raw)
    return audits.measure_fanout(
        data.clean_lines(), data.customer_records(), product_records
    )


def customer_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known data quality issues in the customer extract."""
    return profiles.profile_customers(
        SalesData.in_folder(spark, data_dir).customers_raw
    )


def product_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate product ids and report which attributes conflict."""
    return profiles.profile_products(SalesData.in_folder(spark, data_dir).products_raw)


def order_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the order extract's keys, ranges, years, profit and lookup coverage."""
    return profiles.profile_orders(SalesData.in_folder(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and length for every source column."""
    data = SalesData.in_folder(spark, data_dir)
    table_profiles = {}
    for spec in SOURCES:
        records = spec.conform(data.table(spec.raw_table))
        table_profiles[spec.raw_table] = profiles.profile_columns(records, spec.columns)
    return labelled_union("table_name", table_profiles)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the order extract, including missing keys."""
    raw_lines = SalesData.in_folder(spark, data_dir).orders_raw
    return profiles.find_hot_keys(raw_lines, ["customer_id", "product_id", "row_id"])


def missing_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids that enrichment cannot resolve."""
    data = SalesData.in_folder(spark, data_dir)
    return stewardship.find_unresolved_keys(
        data.clean_lines(), data.customer_names, data.products
    )


def late_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backfill values for lines enriched as 'Unknown' due to a late-arriving product."""
    data = SalesData.in_folder(spark, data_dir)
    product_records = clean_product_records(data.products_raw, keep=["ingested_at"])
    return stewardship.find_late_product_lines(
        data.clean_lines("ingested_at"), product_records
    )


def customer_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer contact data quality by country and segment."""
    return stewardship.build_contact_scorecard(
        SalesData.in_folder(spark, data_dir).customers
    )


def product_conflict_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attribute values that triggered each product conflict flag."""
    raw = SalesData.in_folder(spark, data_dir).products_raw
    return stewardship.find_conflicting_product_values(
        clean_product_records(raw, keep=["ingested_at"])
    )


def customer_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values overridden or lost during customer deduplication."""
    data = SalesData.in_folder(spark, data_dir)
    return stewardship.find_discarded_customer_values(
        data.customer_records(), data.customers
    )


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quarantined lines and their profit by load month and rejection reason."""
    validated_lines = SalesData.in_folder(spark, data_dir).checked_lines("ingested_at")
    return quarantine.summarise_reasons(validated_lines)


def duplicate_row_id_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting lines that share a row id."""
    data = SalesData.in_folder(spark, data_dir)
    lines = data.typed_lines("ingested_at", "run_id")
    return quarantine.classify_duplicates(lines, data.repeated_row_ids)


def load_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load dates whose reject rate spikes above the trailing baseline."""
    validated_lines = SalesData.in_folder(spark, data_dir).checked_lines("ingested_at")
    return quarantine.flag_bad_loads(validated_lines)


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample up to 50 rejected lines per rule, reproducibly for a given seed."""
    rejected_lines = SalesData.in_folder(spark, data_dir).rejected_lines()
    return quarantine.sample_by_reason(rejected_lines, seed=seed)


def quarantine_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lines rejected only because a date uses another recognised format."""
    return quarantine.recover_dates(SalesData.in_folder(spark, data_dir))


def order_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose clean lines conflict on customer, order date or ship mode."""
    return anomalies.find_conflicting_orders(
        SalesData.in_folder(spark, data_dir).clean_lines()
    )


def price_outside_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced outside their product's catalog price range."""
    data = SalesData.in_folder(spark, data_dir)
    return anomalies.find_mispriced_lines(data.clean_lines(), data.products)


def profit_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean lines whose margin is an outlier within their sub-category."""
    return anomalies.find_margin_outliers(
        SalesData.in_folder(spark, data_dir).categorised_lines()
    )
