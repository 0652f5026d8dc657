"""Single entry point to the raw tables and all downstream pipeline stages."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import DAY_MONTH_YEAR
from salesmart.operators.checks import CheckFailed
from salesmart.operators.salting import CountedLookup
from salesmart.sales import orders
from salesmart.sales.customers import (
    DEFAULT_POLICY,
    CustomerPolicy,
    clean_customer_records,
    customer_lookup,
    customer_names,
)
from salesmart.sales.enrichment import Lookups, with_customer, with_product
from salesmart.sales.products import product_lookup
from salesmart.sales.profit import Report, aggregate_lines
from salesmart.sources.specs import SOURCES
from salesmart.storage.catalog import Schema


@dataclass(frozen=True)
class SalesData:
    """Lazy DataFrames over the raw tables, which ``table`` reads by name on first access.

    Methods that take ``keep`` pass those raw columns, such as ``ingested_at``, through unchanged.
    """

    table: Callable[[str], DataFrame]
    customer_policy: CustomerPolicy = DEFAULT_POLICY
    date_formats: tuple[str, ...] = (DAY_MONTH_YEAR,)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str, **options) -> SalesData:
        """Read raw tables from ``<data_dir>/<table>.parquet``."""
        return cls(
            lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"), **options
        )

    @classmethod
    def in_schema(cls, schema: Schema, **options) -> SalesData:
        """Read raw tables from a catalog schema."""
        return cls(schema.read, **options)

    def loaded_before(self, cutoff: datetime) -> SalesData:
        """Return a point-in-time view containing only rows ingested before ``cutoff``."""
        before_cutoff = F.col("ingested_at") < F.lit(cutoff)
        return replace(self, table=lambda name: self.table(name).filter(before_cutoff))

    def require_columns(self) -> None:
        """Raise a single error listing any required columns missing from the raw tables."""
        tables = zip(SOURCES, (self.customers_raw, self.products_raw, self.orders_raw))
        errors = [
            f"{', '.join(missing)} in {spec.raw_table}"
            for spec, records in tables
            if (missing := spec.missing_from(records))
        ]
        if errors:
            raise CheckFailed(
                "MISSING_COLUMNS", f"Missing required columns: {'; '.join(errors)}"
            )

    @cached_property
    def orders_raw(self) -> DataFrame:
        return self.table("orders_raw")

    @cached_property
    def customers_raw(self) -> DataFrame:
        return self.table("customers_raw")

    @cached_property
    def products_raw(self) -> DataFrame:
        return self.table("products_raw")

    @cached_property
    def order_corrections(self) -> DataFrame:
        return self.table("order_corrections")

    @cached_property
    def customers(self) -> DataFrame:
        """The customer lookup."""
        return customer_lookup(self.customers_raw, self.customer_policy)

    @cached_property
    def customer_names(self) -> DataFrame:
        """Customer ids and names for reports, much cheaper to compute than the full lookup."""
        return customer_names(self.customers_raw, self.customer_policy)

    @cached_property
    def products(self) -> DataFrame:
        """The product lookup."""
        return product_lookup(self.products_raw)

    @cached_property
    def repeated_row_ids(self) -> CountedLookup:
        """The lookup of duplicate row ids."""
        return orders.repeated_row_ids(self.orders_raw)

    def customer_records(self, *keep: str) -> DataFrame:
        """Return all cleaned customer records with their quality flags."""
        return clean_customer_records(self.customers_raw, self.customer_policy, keep)

    def typed_lines(self, *keep: str) -> DataFrame:
        """Return all order lines, parsed but not validated."""
        return orders.parse_order_lines(self.orders_raw, keep, self.date_formats)

    def checked_lines(self, *keep: str) -> DataFrame:
        """Return all order lines with their validation results."""
        return orders.validate_lines(self.typed_lines(*keep), self.repeated_row_ids)

    def clean_lines(self, *keep: str) -> DataFrame:
        """Return the lines that pass all validation rules."""
        return orders.filter_valid_lines(self.typed_lines(*keep), self.repeated_row_ids)

    def rejected_lines(self, *keep: str) -> DataFrame:
        """Return the lines that fail validation, with their rejection reasons."""
        return orders.rejected_lines(self.typed_lines(*keep), self.repeated_row_ids)

    def categorised_lines(self, *keep: str) -> DataFrame:
        """Return clean lines with product attributes, for reports that need no customer data."""
        return with_product(self.clean_lines(*keep), self.products)

    def enriched_lines(self, *keep: str) -> DataFrame:
        """Return clean lines with customer and product attributes."""
        return Lookups(self.customers, self.products).enrich(
            self.clean_lines(*keep), keep=keep
        )

    def aggregate(self) -> DataFrame:
        """Aggregate profit by year, category, sub-category and customer."""
        return aggregate_lines(
            self.clean_lines(), Lookups(self.customer_names, self.products)
        )

    def report_totals(self, report: Report) -> DataFrame:
        """Compute a standard report's unsorted totals, pre-aggregating before the lookup joins."""
        profits = self.clean_lines().withColumnRenamed("profit", "total_profit")
        if "product_category" in report.keys:
            line_keys = [key for key in report.keys if key in profits.columns]
            product_totals = replace(report, keys=(*line_keys, "product_id")).totals(
                profits
            )
            profits = with_product(product_totals, self.products)
        report_by_id = replace(
            report, keys=tuple(key for key in report.keys if key != "customer_name")
        )
        totals = report_by_id.totals(profits)
        if "customer_name" in report.keys:
            totals = with_customer(totals, self.customer_names)
        return totals.select(*report.keys, "total_profit")
