"""Enrich order lines with customer and product attributes without dropping or duplicating rows."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import fill_unknown
from salesmart.operators.broadcasts import (
    LookupSize,
    prepare_batch_lookup,
    sized_lookup,
)
from salesmart.operators.checks import require_unique_key
from salesmart.operators.joins import lookup_join
from salesmart.session import run_concurrently
from salesmart.storage.scratch import materialize

ENRICHED_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "order_year",
    "ship_mode",
    "customer_id",
    "customer_name",
    "customer_country",
    "product_id",
    "product_category",
    "product_sub_category",
    "quantity",
    "price",
    "discount",
    "profit",
    "customer_lookup_status",
    "product_lookup_status",
)
# Columns that enrichment reads from each lookup.
CUSTOMER_NAME_COLUMNS = ("customer_id", "customer_name")
PRODUCT_DETAIL_COLUMNS = ("product_id", "category", "sub_category")


def require_lookup_keys(customers: DataFrame, products: DataFrame) -> None:
    """Raise unless both lookups have unique join keys. Customer violations are reported first."""
    run_concurrently(
        customers.sparkSession,
        lambda: require_unique_key(customers, "customer_id", "CUSTOMER_KEY"),
        lambda: require_unique_key(products, "product_id", "PRODUCT_KEY"),
    )


class Lookups:
    """Customer and product lookups, sized once by ``sized_lookup`` and reused across joins.

    Only ``enrich`` requires the customer ``country`` column; other joins need just the id and name.
    """

    def __init__(
        self,
        customers: DataFrame,
        products: DataFrame,
        size: LookupSize = "auto",
        stored: bool = False,
    ):
        columns = (
            [*CUSTOMER_NAME_COLUMNS, "country"]
            if "country" in customers.columns
            else CUSTOMER_NAME_COLUMNS
        )
        self._details = _listed(customers, columns), _listed(
            products, PRODUCT_DETAIL_COLUMNS
        )
        self._stored = stored
        self._customers, self._products = run_concurrently(
            customers.sparkSession,
            *[partial(sized_lookup, lookup, size, stored) for lookup in self._details],
        )

    @classmethod
    def checked(
        cls, customers: DataFrame, products: DataFrame, size: LookupSize = "auto"
    ) -> Lookups:
        """Materialize each lookup once and raise unless its join key is unique."""
        materialized = run_concurrently(
            customers.sparkSession,
            partial(
                materialize,
                customers.select(*CUSTOMER_NAME_COLUMNS, "country"),
                "customers",
            ),
            partial(materialize, products.select(*PRODUCT_DETAIL_COLUMNS), "products"),
        )
        _, lookups = run_concurrently(
            customers.sparkSession,
            partial(require_lookup_keys, *materialized),
            partial(cls, *materialized, size, stored=True),
        )
        return lookups

    def for_corrections(self) -> Lookups:
        """Return a copy that uses ``prepare_batch_lookup``, for small batches of corrections."""
        batch_lookups = copy(self)
        batch_lookups._customers, batch_lookups._products = (
            prepare_batch_lookup(lookup, self._stored) for lookup in self._details
        )
        return batch_lookups

    def with_customer(self, df: DataFrame) -> DataFrame:
        return _join_customer(df, self._customers)

    def with_product(self, df: DataFrame) -> DataFrame:
        return _join_product(df, self._products)

    def enrich(
        self,
        lines: DataFrame,
        *,
        match_needs_category: bool = True,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return one enriched row per clean line, filling missing lookup values with 'Unknown'.

        A matched product with no category is marked MISSING, since reports cannot categorise it,
        unless ``match_needs_category`` is false. Columns in ``keep`` pass through unchanged.
        """
        product_match_col = (
            "product_has_category" if match_needs_category else "product_is_listed"
        )
        derived_columns = {
            "customer_country": fill_unknown("country"),
            "customer_lookup_status": _match_status("customer_is_listed"),
            "product_lookup_status": _match_status(product_match_col),
        }
        joined = self.with_product(self.with_customer(lines))
        return joined.withColumns(derived_columns).select(*ENRICHED_COLUMNS, *keep)


def enrich_lines(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    lookup_size: LookupSize = "auto",
) -> DataFrame:
    """Enrich lines via ``Lookups.enrich`` when the lookups do not need to be reused."""
    return Lookups(customers, products, lookup_size).enrich(lines)


def with_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_name`` and ``customer_is_listed``."""
    return _join_customer(df, sized_lookup(_listed(customers, CUSTOMER_NAME_COLUMNS)))


def with_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add product category, sub-category, ``product_is_listed`` and ``product_has_category``."""
    return _join_product(df, sized_lookup(_listed(products, PRODUCT_DETAIL_COLUMNS)))


def _listed(lookup: DataFrame, details: Sequence[str]) -> DataFrame:
    return lookup.selectExpr(*details, "true AS _listed")


def _join_customer(df: DataFrame, details: DataFrame) -> DataFrame:
    derived_columns = {
        "customer_name": fill_unknown("customer_name"),
        "customer_is_listed": F.col("_listed").isNotNull(),
    }
    return (
        lookup_join(df, details, "customer_id")
        .withColumns(derived_columns)
        .drop("_listed")
    )


def _join_product(df: DataFrame, details: DataFrame) -> DataFrame:
    derived_columns = {
        "product_category": fill_unknown("category"),
        "product_sub_category": fill_unknown("sub_category"),
        "product_is_listed": F.col("_listed").isNotNull(),
        "product_has_category": F.col("category").isNotNull(),
    }
    joined = lookup_join(df, details, "product_id")
    return joined.withColumns(derived_columns).drop(
        "category", "sub_category", "_listed"
    )


def _match_status(match_col: str) -> Column:
    return F.when(F.col(match_col), "MATCHED").otherwise("MISSING")
