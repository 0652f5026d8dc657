"""Read a folder of landed files, validating each file independently.

A file that is corrupt or has an unexpected header yields a rejection reason and no records, without
affecting other files. None of the three formats is splittable, so files are the unit of
parallelism and parsing needs no shuffle. Feeds too large for this should use line-delimited files
and ``sources.bulk``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from salesmart.functions.numbers import parse_number
from salesmart.operators.checks import CheckFailed, labelled_union
from salesmart.session import SMALL_FILE_SETTINGS, settings
from salesmart.sources import csv_files, json_arrays, workbooks
from salesmart.sources.specs import SOURCES, SourceSpec
from salesmart.storage.folders import Folder, list_scan_files

# Each parser module provides ``HAS_HEADER``, ``unpack`` for files and ``cell_text`` for records.
_FORMATS = {"xlsx": workbooks, "csv": csv_files, "json": json_arrays}
_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"

# Predicates that select an ``Extract``'s data records and its receipts (one audit row per file).
IS_RECORD = "position IS NOT NULL"
IS_RECEIPT = "coalesce(position, 0) = 0"
RECEIPT_COLUMNS = ("source_file", "record_count", "refusal")


def read_landed_files(spark: SparkSession, folder: str, spec: SourceSpec) -> DataFrame:
    """Read a source's files into ``source_file`` and ``content`` columns.

    Reads all files in the subfolder named after the source. If that subfolder does not exist,
    reads the files in ``folder`` that have the source's extension.
    """
    files_df = _load_files(spark.read, *_resolve_source_location(spark, folder, spec))
    # Spark skips zero-byte files, but a failed upload still needs an audit row.
    paths_df = list_scan_files(files_df)
    if files_df.count() < paths_df.count():
        names_df = paths_df.select(
            _url_decode(F.substring_index("address", "/", -1)).alias("name")
        )
        skipped_df = names_df.join(files_df.select("name"), "name", "left_anti")
        files_df = files_df.union(skipped_df.withColumn("content", F.lit(b"")))
    return _with_source_file(files_df)


def stream_landed_files(
    spark: SparkSession,
    folder: str,
    spec: SourceSpec,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream each non-empty file once, regardless of age. See ``read_landed_files``."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return _with_source_file(
        _load_files(reader, *_resolve_source_location(spark, folder, spec))
    )


def _resolve_source_location(
    spark: SparkSession, folder: str, spec: SourceSpec
) -> tuple[str, str]:
    if Folder(spark, f"{folder}/{spec.name}").exists():
        return f"{folder}/{spec.name}", "*"
    return folder, f"*.{spec.file_type}"


def _load_files(
    reader: DataFrameReader | DataStreamReader, path: str, pattern: str
) -> DataFrame:
    files_df = reader.load(path, "binaryFile", _FILE_COLUMNS, pathGlobFilter=pattern)
    return files_df.select(F.substring_index("path", "/", -1).alias("name"), "content")


def _with_source_file(files_df: DataFrame) -> DataFrame:
    """Decode file names into ``source_file``.

    Names that the file system would hide or reject are percent-encoded on landing.
    """
    return files_df.select(_url_decode(F.col("name")).alias("source_file"), "content")


def _url_decode(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


@dataclass(frozen=True)
class Extract:
    """Parsed source files: one row per record, plus a placeholder for each file without records."""

    spec: SourceSpec
    rows: DataFrame

    @classmethod
    def parse(cls, files_df: DataFrame, spec: SourceSpec) -> Extract:
        parser = _FORMATS[spec.file_type]
        error = F.col("damage")
        if parser.HAS_HEADER:
            message = F.concat(
                F.lit("UNEXPECTED_HEADER: "), F.array_join("headings", ", ", "")
            )
            error = F.coalesce(
                error, F.when(F.col("headings") != F.lit(spec.headings), message)
            )
        accepted = F.when(F.col("refusal").isNull(), F.col("records"))
        records_df = (
            parser.unpack(files_df, spec)
            .withColumn("refusal", error)
            .withColumn(
                "record_count",
                F.coalesce(F.array_size(accepted), F.lit(0)).cast("long"),
            )
            .select("*", F.posexplode_outer(accepted).alias("position", "record"))
        )
        data_cols = [
            parser.cell_text(F.col("record"), position, field).alias(field.name)
            for position, field in enumerate(spec.fields)
        ]
        metadata_cols = ("source_file", "refusal", "record_count", "position")
        casts = {
            name: parse_number(name, dtype) for name, dtype in spec.number_types.items()
        }
        return cls(
            spec, records_df.select(*data_cols, *metadata_cols).withColumns(casts)
        )

    @property
    def records(self) -> DataFrame:
        """Records from accepted files, with the declared columns and ``source_file``."""
        return self.rows.filter(IS_RECORD).select(*self.spec.columns, "source_file")

    @property
    def receipts(self) -> DataFrame:
        """One audit row per file with its ``record_count`` and ``refusal`` (null if accepted)."""
        return self.rows.filter(IS_RECEIPT).select(*RECEIPT_COLUMNS)

    @contextmanager
    def parsed_once(self) -> Iterator[Extract]:
        """Cache the parsed rows so that writing records and receipts parses each file only once."""
        with settings(self.rows.sparkSession, SMALL_FILE_SETTINGS):
            self.rows.persist()
            try:
                yield self
            finally:
                self.rows.unpersist()


def read_extract(spark: SparkSession, folder: str, spec: SourceSpec) -> Extract:
    """Parse a source's landed files using its declared schema."""
    return Extract.parse(read_landed_files(spark, folder, spec), spec)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each landed file is readable and which required columns are missing."""
    reports = {}
    for spec in SOURCES:
        files_df = _FORMATS[spec.file_type].unpack(
            read_landed_files(spark, folder, spec), spec
        )
        is_readable = F.col("damage").isNull()
        missing_cols = F.array_except(F.lit(sorted(spec.required_headings)), "headings")
        missing_text = F.when(is_readable, F.array_join(missing_cols, ", ")).otherwise(
            ""
        )
        status = (
            F.when(~is_readable, "UNREADABLE")
            .when(F.col("missing_columns") != "", "MISSING_COLUMNS")
            .otherwise("OK")
        )
        reports[spec.name] = files_df.withColumn(
            "missing_columns", missing_text
        ).select(
            F.col("source_file").alias("file_name"),
            status.alias("status"),
            "missing_columns",
        )
    return labelled_union("source", reports)


def require_file_columns(spark: SparkSession, folder: str) -> None:
    """Raise ``CheckFailed`` if any landed file is missing required columns, listing them all."""
    missing_df = (
        check_required_columns(spark, folder)
        .select(
            "source",
            "file_name",
            F.explode(F.split("missing_columns", ", ")).alias("heading"),
        )
        .filter("heading <> ''")
        .groupBy("source", "heading")
        .agg(F.count("*").alias("files"), F.min("file_name").alias("example"))
    )
    errors = [
        f"{row.heading} ({row.files} {row.source} files, such as {row.example})"
        for row in sorted(missing_df.collect())
    ]
    if errors:
        raise CheckFailed(
            "MISSING_COLUMNS", f"Missing required columns: {', '.join(errors)}"
        )
