"""Customer identity queries over a folder of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.identity import resolution
from salesmart.identity.names import repair_names
from salesmart.sales.data import SalesData


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer ids to identities by transitively matching shared emails and phones."""
    return resolution.build_identity_clusters(
        SalesData.in_folder(spark, data_dir).customer_records()
    )


def profit_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate profit per identity, so that a customer with several ids counts once."""
    data = SalesData.in_folder(spark, data_dir)
    links = resolution.build_identity_links(data.customer_records())
    return resolution.compute_identity_profit(
        data.clean_lines(), links, data.customer_names
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: id pairs with the same postal code and similar names."""
    return resolution.find_fuzzy_customer_matches(
        SalesData.in_folder(spark, data_dir).customers
    )


def customer_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repaired name and the evidence for it."""
    data = SalesData.in_folder(spark, data_dir)
    return repair_names(data.customers, data.customer_records())
