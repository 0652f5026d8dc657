"""The command line: ``python -m salesmart <job> ...``, also under ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.checks import CheckFailed
from salesmart.plans import corrections, lookups
from salesmart.plans.aggregate_upkeep import pinned_lookups
from salesmart.plans.build import build_sales
from salesmart.plans.ingestion import ingest_bulk, ingest_sources, get_rejected_files
from salesmart.plans.nightly import run_nightly_pipeline, create_schemas
from salesmart.plans.replay import replay_quarantine
from salesmart.plans.reports import serve_reports
from salesmart.queries import QUERIES
from salesmart.sales.corrections import judge_corrections
from salesmart.sales.data import SalesData
from salesmart.sales.profit import REPORTS
from salesmart.session import start_session
from salesmart.sources.extracts import stream_landed_files, require_file_columns
from salesmart.sources.specs import ORDERS, PRODUCTS
from salesmart.storage.catalog import Schema
from salesmart.storage.release import Release
from salesmart.streaming import orders
from salesmart.streaming.corrections import (
    keep_latest_corrections,
    match_corrections_to_lines,
)
from salesmart.streaming.job import StreamJob
from salesmart.streaming.products import keep_product_lookup

log = logging.getLogger(__name__)

_BULK_SOURCES = {spec.name: spec for spec in (ORDERS, PRODUCTS)}
_ROW_STREAMS = {
    "quality": orders.split_by_quality,
    "profit": orders.split_by_quality,
    "redeliveries": orders.drop_redeliveries,
    "reject-rate": orders.watch_reject_rate,
    "products": keep_product_lookup,
    "corrections": keep_latest_corrections,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. The exit status is 1 if a check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    try:
        args.job(Jobs(spark or start_session(), args))
    except CheckFailed as failure:
        log.error("%s: %s", failure.code, failure)
        return 1
    return 0


class Jobs:
    """One method per sub-command; its docstring is the sub-command's help."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args
        self.raw, self.sales = self._schema(args.raw_schema), self._schema(
            args.sales_schema
        )

    def setup(self) -> None:
        """Create the raw and the sales schema unless they exist."""
        create_schemas(self.raw, self.sales)

    def check_files(self) -> None:
        """Fail if a landed file lacks a required column."""
        require_file_columns(self.spark, self.args.source_folder)

    def ingest(self) -> None:
        """Load landed files into the three raw tables."""
        self._show(ingest_sources(self.args.source_folder, Release(self.raw)))
        self._show(get_rejected_files(self.raw))

    def ingest_bulk(self) -> None:
        """Load one raw table from files of any size."""
        spec = _BULK_SOURCES[self.args.source]
        options = {"strict": self.args.strict, "multi_line": self.args.multi_line}
        self._show(ingest_bulk(self.args.source_folder, spec, self.raw, **options))

    def build(self) -> None:
        """Build, check and publish the sales tables."""
        release = (
            Release.resume(self.sales) if self.args.resume else Release(self.sales)
        )
        self._show(
            build_sales(SalesData.in_schema(self.raw), release, **self._build_options())
        )

    def report(self) -> None:
        """Define and print the four profit reports."""
        serve_reports(self.sales)
        for report in REPORTS:
            self._show(self.sales.read(report.view))

    def nightly(self) -> None:
        """Ingest, build and report in one run."""
        run_nightly_pipeline(
            self.args.source_folder, self.raw, self.sales, **self._build_options()
        )
        self._show(get_rejected_files(self.raw))
        self.report()

    def merge_corrections(self) -> None:
        """Apply Parquet corrections to the published lines and aggregate, and so to the reports."""
        feed = self.spark.read.parquet(self.args.source_folder)
        corrections.correct_published(self.sales, feed, self.args.batches)

    def merge_customers(self) -> None:
        """Merge landed workbooks into a working copy of the customer lookup."""
        if not self._target().has(lookups.LOOKUP.name):
            lookups.store_customers(
                self._target(), self.sales.read("customers_enriched")
            )
        merged = lookups.merge_customer_workbooks(
            self._target(), self.args.source_folder
        )
        self._show(merged.groupBy("merge_action").count())

    def replay_quarantine(self) -> None:
        """Release the quarantined lines that were corrected or merely delivered twice."""
        feed = judge_corrections(self.spark.read.parquet(self.args.source_folder))
        resolved = replay_quarantine(
            self._target(), self.sales.read("orders_quarantine"), feed
        )
        self._show(resolved.groupBy("resolution").count())

    def preview_products(self) -> None:
        """Show what a full product extract would change in the published lookup."""
        staging = Schema.scratch(self.spark, "staging")
        current = self.sales.read("products_enriched")
        self._show(lookups.preview_products(self.args.source_folder, staging, current))

    def refresh_lookups(self) -> None:
        """Replace both lookups by full extracts, restate the sales tables and show what changed."""
        self._show(
            lookups.refresh_lookups(self.args.source_folder, self.raw, self.sales)
        )

    def stream_files(self) -> None:
        """Append order files to a raw table as they land."""
        files = stream_landed_files(self.spark, self.args.source_folder, ORDERS)
        self._run(orders.ingest_files(files, self._target()))

    def stream_rows(self) -> None:
        """Keep tables current from a folder in which raw Parquet rows arrive."""
        rows = self._arriving(self.args.source_folder)
        options = {}
        if self.args.stream == "profit":
            published = map(
                self.sales.read, ("customers_enriched", "products_enriched")
            )
            options["lookups"] = pinned_lookups(self._target(), *published)
        self._run(_ROW_STREAMS[self.args.stream](rows, self._target(), **options))

    def stream_matches(self) -> None:
        """Match arriving corrections to the loads of their lines."""
        lines, feed = map(
            self._arriving, (self.args.lines_folder, self.args.corrections_folder)
        )
        self._run(match_corrections_to_lines(lines, feed, self._target()))

    def query(self) -> None:
        """Run an analysis, audit or model on a folder of raw Parquet tables."""
        result = QUERIES[self.args.name](self.spark, self.args.source_folder)
        if self.args.output:
            result.write.format(self.args.format).save(self.args.output)
        else:
            self._show(result)

    def _build_options(self) -> dict:
        return {
            name: getattr(self.args, name)
            for name in ("lookup_size", "partition_by_year")
        }

    def _schema(self, name: str) -> Schema:
        location = self.args.location and f"{self.args.location}/{name}"
        return Schema(self.spark, name, location, self.args.format)

    def _target(self) -> Schema:
        return self._schema(self.args.target_schema)

    def _arriving(self, folder: str) -> DataFrame:
        return self.spark.readStream.schema(
            self.spark.read.parquet(folder).schema
        ).parquet(folder)

    def _run(self, job: StreamJob) -> None:
        if self.args.every:
            job.keep_running(self.args.every)
        else:
            job.catch_up()

    def _show(self, rows: DataFrame) -> None:
        rows.show(self.args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="salesmart", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job: Callable[[Jobs], None], *positional: str) -> ArgumentParser:
        added = commands.add_parser(job.__name__.replace("_", "-"), help=job.__doc__)
        added.set_defaults(job=job)
        for name in positional:
            added.add_argument(name)
        added.add_argument(
            "--raw-schema", default="raw", help="schema or catalog.schema"
        )
        added.add_argument(
            "--sales-schema", default="sales", help="schema or catalog.schema"
        )
        added.add_argument("--location", help="folder for schemas that don't exist yet")
        added.add_argument(
            "--format", default="parquet", help="any table format that is installed"
        )
        added.add_argument(
            "--show", type=int, default=20, help="rows to print of each result"
        )
        return added

    command(Jobs.setup)
    command(Jobs.check_files, "source_folder")
    command(Jobs.ingest, "source_folder")
    bulk = command(Jobs.ingest_bulk, "source_folder")
    bulk.add_argument("source", choices=_BULK_SOURCES)
    bulk.add_argument(
        "--strict", action="store_true", help="fail on an unreadable record"
    )
    bulk.add_argument(
        "--multi-line", action="store_true", help="records span lines, as in arrays"
    )

    build = command(Jobs.build)
    nightly = command(Jobs.nightly, "source_folder")
    build.add_argument(
        "--resume", action="store_true", help="finish a build that was stopped"
    )
    for building in (build, nightly):
        building.add_argument(
            "--lookup-size", choices=("auto", "small", "large"), default="auto"
        )
        building.add_argument("--partition-by-year", action="store_true")
    command(Jobs.report)

    merge = command(Jobs.merge_corrections, "source_folder")
    merge.add_argument(
        "--batches", type=int, default=1, help="steps to cut a backlog into"
    )
    command(Jobs.merge_customers, "source_folder", "target_schema")
    command(Jobs.replay_quarantine, "source_folder", "target_schema")
    command(Jobs.preview_products, "source_folder")
    command(Jobs.refresh_lookups, "source_folder")

    files = command(Jobs.stream_files, "source_folder", "target_schema")
    rows = command(Jobs.stream_rows, "source_folder", "target_schema")
    rows.add_argument("stream", choices=_ROW_STREAMS)
    matches = command(
        Jobs.stream_matches, "lines_folder", "corrections_folder", "target_schema"
    )
    for streaming in (files, rows, matches):
        streaming.add_argument(
            "--every", help="keep running, such as '5 minutes'; else catch up"
        )

    query = command(Jobs.query, "source_folder")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument(
        "--output", help="new folder to write the result to instead of printing it"
    )
    return parser
