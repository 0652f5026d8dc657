"""Read very large CSV and JSON files with Spark's built-in readers and an explicit schema.

Line-delimited files of any size can be split across tasks. The trade-off is that errors are
handled per record instead of per file: a malformed record is kept with its raw text in
``corrupt_record``, or fails the job if ``strict`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.specs import SourceSpec

CORRUPT_RECORD = "corrupt_record"

# Fail on a CSV header that does not match the schema instead of mapping columns by position.
_FORMAT_OPTIONS = {
    "csv": {"header": True, "enforceSchema": False, "escape": '"'},
    "json": {},
}


def read_bulk(
    spark: SparkSession,
    path: str,
    spec: SourceSpec,
    *,
    multi_line: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read source records using table column names, adding ``corrupt_record`` and ``source_file``.

    ``multi_line`` allows line breaks in CSV fields and one JSON array per file, but makes files
    non-splittable.
    """
    if spec.file_type not in _FORMAT_OPTIONS:
        raise ValueError(f"Files of type {spec.file_type} cannot be read line by line")
    records_df = spark.read.load(
        path,
        format=spec.file_type,
        schema=spec.file_schema().add(CORRUPT_RECORD, "string"),
        multiLine=multi_line,
        mode="FAILFAST" if strict else "PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD,
        **_FORMAT_OPTIONS[spec.file_type],
    )
    return spec.conform(
        records_df.withColumn("source_file", F.col("_metadata.file_name"))
    )
