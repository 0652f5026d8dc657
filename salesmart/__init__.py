"""Clean, validate, enrich and report on sales orders with Spark.

This module exports the core DataFrame transformations. End-to-end jobs are in ``salesmart.plans``
and ``salesmart.streaming``.
"""

from salesmart.operators.checks import (
    CheckFailed,
    reconcile_counts,
    reconcile_profit,
    require_columns,
    require_unique_key,
)
from salesmart.operators.rules import split_valid
from salesmart.sales.customers import CustomerPolicy, customer_lookup
from salesmart.sales.data import SalesData
from salesmart.sales.enrichment import Lookups, enrich_lines
from salesmart.sales.orders import check_orders
from salesmart.sales.products import product_lookup
from salesmart.sales.profit import aggregate_enriched
from salesmart.storage.catalog import Schema

__all__ = [
    "CheckFailed",
    "CustomerPolicy",
    "Lookups",
    "SalesData",
    "Schema",
    "aggregate_enriched",
    "check_orders",
    "customer_lookup",
    "enrich_lines",
    "product_lookup",
    "reconcile_counts",
    "reconcile_profit",
    "require_columns",
    "require_unique_key",
    "split_valid",
]
