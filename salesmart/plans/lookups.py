"""Update the stored lookup tables from new customer and product extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.checks import require_unique_key
from salesmart.plans.build import publish_enriched
from salesmart.plans.ingestion import ingest_source, stage_source
from salesmart.sales import customers
from salesmart.sales.products import diff_products, product_lookup
from salesmart.sales.profit import diff_aggregates
from salesmart.session import SMALL_FILE_SETTINGS, run_concurrently, settings
from salesmart.sources.extracts import Extract, read_landed_files
from salesmart.sources.specs import CUSTOMERS, PRODUCTS
from salesmart.storage.catalog import Schema
from salesmart.storage.keyed import Batch, KeyedTable
from salesmart.storage.release import Release, overwrite
from salesmart.storage.scratch import materialize, scratch_scope

LOOKUP = KeyedTable.by_hash("customers_enriched", "customer_id")
QUARANTINE = KeyedTable.by_hash("customers_set_aside", "customer_id")
RECEIPTS = KeyedTable.by_hash("customers_receipts", "source_file", "content_sha256")


def store_customers(target: Schema, lookup: DataFrame) -> None:
    """Initialise the customer lookup table."""
    batch = Batch(target)
    batch.replace(LOOKUP, lookup.withColumn("merge_action", F.lit("UNCHANGED")))
    batch.publish()


@scratch_scope()
def merge_customer_workbooks(
    target: Schema,
    source_folder: str,
    policy: customers.CustomerPolicy = customers.DEFAULT_POLICY,
) -> DataFrame:
    """Upsert workbooks into the customer lookup, keeping the most complete record per id.

    Receipts are published together with the lookup. Previously accepted files, identified by name
    and content hash, are skipped to avoid double counting; a known name with new content is treated
    as a new file. ``merge_action`` records the outcome of the latest merge that included each id.
    Returns the lookup after validating key uniqueness.
    """
    batch = Batch(target)
    file_key_cols = list(RECEIPTS.key)
    files = read_landed_files(target.spark, source_folder, CUSTOMERS)
    files = files.withColumn("content_sha256", F.sha2("content", 256))
    if batch.has(RECEIPTS):
        accepted_files = target.read(RECEIPTS.name).filter("refusal IS NULL")
        files = files.join(accepted_files, file_key_cols, "left_anti")
    with settings(target.spark, SMALL_FILE_SETTINGS):
        files = materialize(files, "workbooks")
    with Extract.parse(files, CUSTOMERS).parsed_once() as extract:
        records = customers.clean_customer_records(
            extract.records, policy, keep=["source_file"]
        )
        incoming = materialize(
            customers.deduplicate_customer_records(records.drop("source_file"), policy)
        )
        batch.upsert(
            LOOKUP,
            _merge_customer_records(batch.matching(LOOKUP, incoming), incoming, policy),
        )
        batch.append(QUARANTINE, customers.get_records_without_id(records))
        batch.upsert(
            RECEIPTS, extract.receipts.join(files.select(file_key_cols), "source_file")
        )
        require_unique_key(batch.stage()[LOOKUP].after, "customer_id", "CUSTOMER_KEY")
    batch.publish()
    return target.read(LOOKUP.name)


def _merge_customer_records(
    existing: DataFrame, incoming: DataFrame, policy: customers.CustomerPolicy
) -> DataFrame:
    """Return the merged record and ``merge_action`` for each incoming customer id.

    Each input already holds its best record per id, so deduplicating their union is equivalent to
    deduplicating all source records.
    """
    existing = existing.drop("merge_action")
    merged = customers.deduplicate_customer_records(
        existing.unionByName(incoming), policy, copies="source_record_count"
    )
    record = F.struct(*customers.VALUE_COLUMNS, *customers.QUALITY_FLAG_COLUMNS)
    action = (
        F.when(F.col("before").isNull(), "INSERTED")
        .when(F.col("before") == record, "UNCHANGED")
        .otherwise("UPDATED")
    )
    previous = existing.select("customer_id", record.alias("before"))
    joined = merged.join(previous, "customer_id", "left")
    return joined.withColumn("merge_action", action).drop("before")


def replace_products(
    source_folder: str, raw: Schema, sales: Schema, table_name: str
) -> DataFrame:
    """Overwrite a product table's data and schema with a lookup built from a full extract."""
    return overwrite(
        sales, table_name, product_lookup(ingest_source(source_folder, PRODUCTS, raw))
    )


def refresh_lookups(
    source_folder: str,
    raw: Schema,
    sales: Schema,
    policy: customers.CustomerPolicy = customers.DEFAULT_POLICY,
) -> DataFrame:
    """Rebuild both lookups from full extracts and recompute the enriched lines and aggregate.

    All four tables are published together, and only if the key and control total checks pass.
    Returns the aggregate groups that changed.
    """
    raw_release = Release(raw)
    with settings(raw.spark, SMALL_FILE_SETTINGS):
        customer_records, product_records = run_concurrently(
            raw.spark,
            partial(stage_source, source_folder, CUSTOMERS, raw_release),
            partial(stage_source, source_folder, PRODUCTS, raw_release),
        )
    raw_release.publish()

    sales_release = Release(sales)
    previous_aggregate = sales.read("profit_aggregate")
    cleaned = customers.clean_customer_records(customer_records, policy)
    new_customers, new_products, _ = run_concurrently(
        sales.spark,
        partial(
            sales_release.stage,
            LOOKUP.name,
            customers.customer_lookup(customer_records, policy),
        ),
        partial(
            sales_release.stage, "products_enriched", product_lookup(product_records)
        ),
        partial(
            sales_release.stage,
            QUARANTINE.name,
            customers.get_records_without_id(cleaned),
        ),
    )
    with scratch_scope():
        publish_enriched(
            sales.read("orders_clean"), new_customers, new_products, sales_release
        )
    return diff_aggregates(previous_aggregate, sales.read("profit_aggregate"))


def preview_products(
    source_folder: str, staging: Schema, current: DataFrame
) -> DataFrame:
    """Load a full product extract into ``staging`` and diff it against the current lookup."""
    return diff_products(
        current, product_lookup(ingest_source(source_folder, PRODUCTS, staging))
    )
