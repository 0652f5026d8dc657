"""End-to-end nightly pipeline, from landed files to reports."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.build import build_sales
from salesmart.plans.ingestion import ingest_sources
from salesmart.plans.reports import serve_reports
from salesmart.runs import Run
from salesmart.sales.data import SalesData
from salesmart.storage.catalog import Schema
from salesmart.storage.release import Release, overwrite

log = logging.getLogger(__name__)


class NightlyResult(NamedTuple):
    row_counts: dict[str, int]
    reports: DataFrame


def create_schemas(raw: Schema, sales: Schema) -> None:
    """Create the raw and sales schemas if they do not exist."""
    raw.create()
    sales.create()


def run_nightly_pipeline(
    source_folder: str, raw: Schema, sales: Schema, **options
) -> NightlyResult:
    """Create missing schemas, then ingest, build, validate, publish and report in a single run.

    Row counts for all nine tables are written to ``run_summary``. ``options`` are passed to
    ``build_sales``.
    """
    create_schemas(raw, sales)
    run = Run()
    ingestion_summary = ingest_sources(source_folder, Release(raw, run))
    build_summary = build_sales(
        SalesData.in_schema(raw), Release(sales, run), **options
    )
    summary = ingestion_summary.unionByName(build_summary, allowMissingColumns=True)
    summary = summary.select("table_name", "row_count", F.lit(run.id).alias("run_id"))
    row_counts = dict(overwrite(sales, "run_summary", summary).drop("run_id").collect())
    log.info("Run %s stored %s", run.id, row_counts)
    return NightlyResult(row_counts, serve_reports(sales))
