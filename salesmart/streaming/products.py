"""Streaming job for product records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sales.products import (
    clean_product_records,
    consolidate_products,
    filter_records_with_id,
)
from salesmart.storage.catalog import Schema
from salesmart.storage.keyed import Batch, KeyedTable
from salesmart.storage.scratch import materialize
from salesmart.streaming.job import StreamJob, create_upsert_job

LOOKUP = KeyedTable.by_hash("products_enriched", "product_id")
VARIANTS = KeyedTable.by_hash("product_variants", "product_id")


def keep_product_lookup(raw_records: DataFrame, target: Schema) -> StreamJob:
    """Maintain the product lookup table, recomputing only the products in each micro-batch.

    Exact distinct counts need every value ever seen. These are stored as one row per variant with
    a count, rather than a growing array per product, to avoid skew on products with many records.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        counts_df = batch_df.withColumn("copies", F.lit(1))
        if batch.has(VARIANTS):
            counts_df = counts_df.unionByName(batch.matching(VARIANTS, batch_df))
        variants_df = materialize(
            counts_df.groupBy(*batch_df.columns).agg(F.sum("copies").alias("copies"))
        )
        batch.append(VARIANTS, variants_df, removing=variants_df)
        batch.upsert(LOOKUP, consolidate_products(variants_df, copies="copies"))

    return create_upsert_job(
        filter_records_with_id(clean_product_records(raw_records)),
        target,
        "products",
        process_batch,
    )
