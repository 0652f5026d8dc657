"""Parse CSV files with a header row in the JVM.

Spark's CSV reader can only reject a mismatched header by failing the whole job, and it rewrites
line breaks inside quoted fields. This module instead uses regular expressions to split each file
into records and fields, regardless of their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import decode_utf8
from salesmart.sources.specs import Field, SourceSpec

HAS_HEADER = True

# A field is an optional quoted section followed by any text up to the next comma or line ending.
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_QUOTED_AND_REST = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def unpack(files_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Parse each file into one row with ``damage`` (always null), ``headings`` and ``records``."""
    lines = F.array_remove(
        F.regexp_extract_all(decode_utf8("content"), F.lit(_RECORD)), ""
    )
    records = F.transform(F.slice("lines", 2, F.array_size("lines")), _fields)
    header = F.coalesce(F.get("lines", 0), F.lit(""))
    return files_df.withColumn("lines", lines).select(
        "source_file",
        F.lit(None).cast("string").alias("damage"),
        F.transform(_fields(header), _unquote_field).alias("headings"),
        records.alias("records"),
    )


def cell_text(record: Column, position: int, field: Field) -> Column:
    """Return the unquoted field value, or null if it is empty or the record is too short."""
    return _unquote_field(F.get(record, position))


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"))


def _unquote_field(written: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(written, _QUOTED_AND_REST, group) for group in (1, 2)
    )
    return (
        F.when(written.isin("", '"', '""'), None)
        .when(
            written.startswith('"'),
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
        )
        .otherwise(written)
    )
