"""Load landed files into the raw tables. A failed load leaves the tables unchanged."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import MONEY_TOTAL, count_sum, money_sum
from salesmart.operators.checks import labelled_union
from salesmart.runs import Run
from salesmart.session import SMALL_FILE_SETTINGS, run_concurrently, settings
from salesmart.sources.bulk import read_bulk
from salesmart.sources.extracts import read_extract
from salesmart.sources.specs import SOURCES, SourceSpec
from salesmart.storage.catalog import Schema
from salesmart.storage.release import Release, overwrite

log = logging.getLogger(__name__)


def stage_source(source_folder: str, spec: SourceSpec, release: Release) -> DataFrame:
    """Stage a raw table from a source's files and return the staged records.

    The source's receipts table lists each file with its record count or rejection reason.
    """
    with read_extract(
        release.schema.spark, source_folder, spec
    ).parsed_once() as extract:
        receipts = release.stage(
            spec.receipts_table, release.run.stamp(extract.receipts)
        )
        records = release.stage(spec.raw_table, release.run.stamp(extract.records))
    if rejected_count := receipts.filter("refusal IS NOT NULL").count():
        log.warning(
            "Refused %d files; see %s for why", rejected_count, spec.receipts_table
        )
    return records


def ingest_source(source_folder: str, spec: SourceSpec, raw: Schema) -> DataFrame:
    """Overwrite a raw table and its receipts, and return the published raw table."""
    release = Release(raw)
    stage_source(source_folder, spec, release)
    release.publish()
    return raw.read(spec.raw_table)


def ingest_bulk(path: str, spec: SourceSpec, raw: Schema, **options: bool) -> DataFrame:
    """Overwrite a raw table from files too large for a single task, and return the table.

    ``options`` are passed to ``read_bulk``.
    """
    return overwrite(
        raw, spec.raw_table, Run().stamp(read_bulk(raw.spark, path, spec, **options))
    )


def ingest_sources(source_folder: str, release: Release) -> DataFrame:
    """Overwrite all three raw tables in one release and return a summary row per table."""
    raw = release.schema
    staging_jobs = [
        partial(stage_source, source_folder, spec, release) for spec in SOURCES
    ]
    with settings(raw.spark, SMALL_FILE_SETTINGS):
        run_concurrently(raw.spark, *staging_jobs)
    release.publish()
    summaries = {spec.raw_table: _summarise_ingestion(raw, spec) for spec in SOURCES}
    return labelled_union("table_name", summaries).withColumn(
        "run_id", F.lit(release.run.id)
    )


def _summarise_ingestion(raw: Schema, spec: SourceSpec) -> DataFrame:
    row_count_df = raw.read(spec.raw_table).agg(F.count("*").alias("stored_rows"))
    return (
        raw.read(spec.receipts_table)
        .unionByName(row_count_df, allowMissingColumns=True)
        .agg(
            F.count("source_file").alias("file_count"),
            F.count("refusal").alias("refused_file_count"),
            count_sum("stored_rows").alias("row_count"),
        )
    )


def describe_raw_tables(raw: Schema) -> DataFrame:
    """Return each raw table's row count, file count, total profit (if applicable) and run id."""

    def describe_table(spec: SourceSpec) -> DataFrame:
        profit = (
            money_sum("profit")
            if "profit" in spec.columns
            else F.lit(None).cast(MONEY_TOTAL)
        )
        return raw.read(spec.raw_table).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("source_file_count"),
            profit.alias("total_profit"),
            F.max("run_id").alias("run_id"),
        )

    return labelled_union(
        "table_name", {spec.raw_table: describe_table(spec) for spec in SOURCES}
    )


def get_rejected_files(raw: Schema) -> DataFrame:
    """Return the files rejected by the latest ingestion, with their rejection reasons."""
    receipts = {spec.name: raw.read(spec.receipts_table) for spec in SOURCES}
    rejected = labelled_union("source", receipts).filter("refusal IS NOT NULL")
    return rejected.select("source", "source_file", "refusal")
