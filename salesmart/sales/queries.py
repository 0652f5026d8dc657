"""Queries that build each stage of the sales model from a folder of raw Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.broadcasts import LookupSize
from salesmart.operators.checks import derive_reconciled
from salesmart.runs import Run
from salesmart.sales import profit
from salesmart.sales.customers import get_records_without_id
from salesmart.sales.data import SalesData
from salesmart.sales.enrichment import Lookups
from salesmart.sales.history import build_customer_history, join_customer_as_of
from salesmart.sales.orders import to_quarantine_rows
from salesmart.session import run_concurrently
from salesmart.storage.catalog import Schema
from salesmart.storage.release import overwrite


def customer_records_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all standardised customer records with quality flags and the raw name."""
    return SalesData.in_folder(spark, data_dir).customer_records("ingested_at")


def customers_enriched(
    spark: SparkSession, data_dir: str, target: Schema | None = None
) -> DataFrame:
    """Return the most complete record per customer and quarantine records without an ID."""
    data = SalesData.in_folder(spark, data_dir)
    _write(
        spark,
        target,
        "customers_set_aside",
        get_records_without_id(data.customer_records()),
    )
    return data.customers


def products_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its price range and flags for conflicting records."""
    return SalesData.in_folder(spark, data_dir).products


def orders_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with typed columns and their failed validation rules."""
    return SalesData.in_folder(spark, data_dir).checked_lines()


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that pass all validation rules."""
    return SalesData.in_folder(spark, data_dir).clean_lines()


def orders_quarantine(
    spark: SparkSession, data_dir: str, target: Schema | None = None
) -> DataFrame:
    """Write rejected lines with their reasons and rejection timestamp, and return the table."""
    rejected = SalesData.in_folder(spark, data_dir).rejected_lines()
    return _write(
        spark,
        target,
        "orders_quarantine",
        to_quarantine_rows(rejected, Run().started_at),
    )


def order_enriched(
    spark: SparkSession, data_dir: str, lookup_size: LookupSize = "auto"
) -> DataFrame:
    """Enrich clean order lines with customer and product details.

    Join keys are validated before the joins, and row counts are reconciled afterwards.
    """
    data = SalesData.in_folder(spark, data_dir)
    build_lookups = partial(Lookups.checked, data.customers, data.products, lookup_size)
    lookups, lines_df = run_concurrently(spark, build_lookups, data.clean_lines)
    return derive_reconciled(lines_df, lookups.enrich)


def profit_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit by year, category, sub-category and customer.

    The result is reconciled against the clean order lines.
    """
    data = SalesData.in_folder(spark, data_dir)
    lookups, lines_df = run_concurrently(
        spark, partial(Lookups, data.customer_names, data.products), data.clean_lines
    )
    aggregate = partial(profit.aggregate_lines, lookups=lookups)
    return derive_reconciled(
        lines_df, aggregate, "total_profit", weight="order_line_count"
    )


def profit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per year."""
    return _build_report(spark, data_dir, profit.BY_YEAR)


def profit_by_year_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per year and product category."""
    return _build_report(spark, data_dir, profit.BY_YEAR_CATEGORY)


def profit_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per customer, highest first."""
    return _build_report(spark, data_dir, profit.BY_CUSTOMER)


def profit_by_customer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total profit per customer and year."""
    return _build_report(spark, data_dir, profit.BY_CUSTOMER_YEAR)


def customer_history(
    spark: SparkSession, data_dir: str, target: Schema | None = None
) -> DataFrame:
    """Write each customer's segment and location history, and return the table."""
    records_df = SalesData.in_folder(spark, data_dir).customer_records("ingested_at")
    return _write(spark, target, "customer_history", build_customer_history(records_df))


def orders_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean line to the customer's segment and location as of the order date."""
    data = SalesData.in_folder(spark, data_dir)
    history_df = build_customer_history(data.customer_records("ingested_at"))
    return join_customer_as_of(data.clean_lines(), history_df)


def _build_report(
    spark: SparkSession, data_dir: str, report: profit.Report
) -> DataFrame:
    return report.sort(SalesData.in_folder(spark, data_dir).report_totals(report))


def _write(
    spark: SparkSession, target: Schema | None, table: str, rows: DataFrame
) -> DataFrame:
    if target:
        return overwrite(target, table, rows)
    scratch_schema = Schema.scratch(spark, "sales")
    scratch_schema.create()
    return scratch_schema.write_unpublished(table, rows)
