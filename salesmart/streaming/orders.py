"""Streaming jobs for order files and order lines.

A duplicate row id can arrive arbitrarily late, so no watermark could safely evict state. These jobs
keep their state in the output tables instead of Spark's state store: each batch reads only the
partitions for its own ids, and duplicates are counted before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import safe_divide
from salesmart.operators.checks import labelled_union
from salesmart.operators.dedup import find_duplicate_integer_keys
from salesmart.operators.rules import ERROR_REASON_COLUMN, passes_rules, reason_codes
from salesmart.operators.salting import CountedLookup
from salesmart.plans.aggregate_upkeep import AGGREGATE, move_lines
from salesmart.plans.corrections import CLEAN
from salesmart.runs import Run
from salesmart.sales import orders
from salesmart.sales.enrichment import Lookups
from salesmart.sources.extracts import IS_RECEIPT, IS_RECORD, RECEIPT_COLUMNS, Extract
from salesmart.sources.specs import ORDERS, SourceSpec
from salesmart.storage.catalog import Schema
from salesmart.storage.keyed import Batch, KeyedTable
from salesmart.storage.scratch import materialize
from salesmart.streaming.job import StreamJob, create_append_job, create_upsert_job

QUARANTINE = KeyedTable.by_serial("orders_quarantine", "row_id")
DELIVERIES = KeyedTable.by_serial("first_deliveries", "row_id")
_HUNDRED_DAY_BLOCK_EXPR = "unix_seconds(window_start) DIV (100 * 86400)"
REJECT_RATES = KeyedTable("reject_rates", ("window_start",), _HUNDRED_DAY_BLOCK_EXPR)


def ingest_files(
    files_df: DataFrame, target: Schema, spec: SourceSpec = ORDERS
) -> StreamJob:
    """Append each incoming file's records to the raw table and its receipt to the receipts table.

    Both are views of one table, so each file is parsed once and appears in both atomically.
    """
    audit_columns = {"ingested_at": F.current_timestamp(), "run_id": F.lit(Run().id)}
    table = f"{spec.name}_parsed"
    job = create_append_job(
        Extract.parse(files_df, spec).rows.withColumns(audit_columns), target, table
    )
    for view, columns, predicate in (
        (spec.raw_table, (*spec.columns, "source_file"), IS_RECORD),
        (spec.receipts_table, RECEIPT_COLUMNS, IS_RECEIPT),
    ):
        select_list = ", ".join([*columns, *audit_columns])
        target.define_view(
            view,
            f"SELECT {select_list} FROM {target.sql_name(table)} WHERE {predicate}",
        )
    return job


def split_by_quality(
    raw_lines: DataFrame, target: Schema, lookups: Lookups | None = None
) -> StreamJob:
    """Maintain the clean and quarantine tables, and also the aggregate if ``lookups`` is given.

    When a duplicate row id arrives, the earlier line is quarantined in the same commit.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        if batch.has(CLEAN) and batch.has(AGGREGATE) != bool(lookups):
            raise ValueError(
                f"The stream in {target.name} must keep its aggregate always or never"
            )
        stored_df = _read_stored_lines(batch, batch_df)
        duplicate_ids = _find_duplicate_row_ids(batch_df, stored_df)
        previously_unique_df = stored_df.filter(
            ~F.array_contains(reason_codes(), orders.DUPLICATE_ROW_ID)
        )
        newly_duplicated_df = duplicate_ids.join(previously_unique_df, "left_semi")
        if batch.has(CLEAN):
            newly_duplicated_df = materialize(newly_duplicated_df, "reopened")
        valid_df = orders.filter_valid_lines(batch_df, duplicate_ids)
        rejected_df = orders.rejected_lines(
            batch_df.unionByName(newly_duplicated_df.drop(ERROR_REASON_COLUMN)),
            duplicate_ids,
        )
        rejected_df = orders.to_quarantine_rows(
            rejected_df, batch.release.run.started_at
        )
        batch.append(CLEAN, valid_df, removing=newly_duplicated_df)
        batch.append(QUARANTINE, rejected_df, removing=newly_duplicated_df)
        if lookups:
            move_lines(
                batch,
                lookups,
                valid_df,
                newly_duplicated_df.filter(F.col(ERROR_REASON_COLUMN) == ""),
            )

    return create_upsert_job(
        orders.parse_order_lines(raw_lines), target, "quality", process_batch
    )


def _read_stored_lines(batch: Batch, batch_df: DataFrame) -> DataFrame:
    """Read clean and quarantined lines, with error reasons, from the batch's partitions."""
    if not batch.has(CLEAN):
        return batch_df.limit(0).withColumn(ERROR_REASON_COLUMN, F.lit(""))
    clean_df = batch.near(CLEAN, batch_df).withColumn(ERROR_REASON_COLUMN, F.lit(""))
    return clean_df.unionByName(
        batch.near(QUARANTINE, batch_df).drop("rejected_timestamp")
    )


def _find_duplicate_row_ids(batch_df: DataFrame, stored: DataFrame) -> CountedLookup:
    """Find duplicate row ids in the union of new and stored lines, without shuffling full rows."""
    ids_df = batch_df.select("row_id").union(stored.select("row_id"))
    counts_df = materialize(find_duplicate_integer_keys(ids_df, "row_id"), "recurring")
    return CountedLookup(counts_df, "row_id", stored=True)


def drop_redeliveries(raw_lines: DataFrame, target: Schema) -> StreamJob:
    """Deduplicate raw lines, keeping the first delivery. Lines with a null row id are all kept.

    Only lines with a repeated row id can be duplicates, so only those are compared on all columns.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        stored_df = (
            batch.near(DELIVERIES, batch_df)
            if batch.has(DELIVERIES)
            else batch_df.limit(0)
        )
        duplicate_ids = _find_duplicate_row_ids(batch_df, stored_df)
        combined_df = labelled_union("origin", {"batch": batch_df, "stored": stored_df})
        deduplicated_df = (
            duplicate_ids.join(combined_df, "left_semi")
            .groupBy(*ORDERS.columns)
            .agg(
                F.min("ingested_at").alias("ingested_at"),
                F.every(F.col("origin") == "batch").alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )
        batch.append(
            DELIVERIES,
            duplicate_ids.join(batch_df, "left_anti").unionByName(deduplicated_df),
        )

    stream_df = ORDERS.conform(raw_lines).select(*ORDERS.columns, "ingested_at")
    return create_upsert_job(stream_df, target, "redeliveries", process_batch)


def watch_reject_rate(
    raw_lines: DataFrame, target: Schema, span: str = "7 days"
) -> StreamJob:
    """Track the fraction of invalid lines over sliding windows that start daily at midnight UTC.

    State is only one row per day, so by default it is never evicted and no late data is dropped.
    """
    lines_df = orders.parse_order_lines(raw_lines, keep=["ingested_at"])
    is_invalid = ~passes_rules(orders.LINE_RULES).eqNullSafe(True)
    reject_rates_df = (
        lines_df.select("ingested_at", is_invalid.alias("faulty"))
        .groupBy(F.window("ingested_at", span, "1 day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("faulty").alias("rejected_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "row_count",
            "rejected_count",
            safe_divide("rejected_count", "row_count").alias("reject_rate"),
        )
    )

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch.upsert(REJECT_RATES, batch_df)

    return create_upsert_job(
        reject_rates_df, target, "reject_rate", process_batch, "update"
    )
