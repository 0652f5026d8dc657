"""Read xlsx workbooks. Spark distributes the files across tasks; only parsing runs in Python."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

from salesmart.sources import xlsx
from salesmart.sources.specs import Field, SourceSpec

HAS_HEADER = True

_PARSED_WORKBOOK_SCHEMA = "source_file string, damage string, headings array<string>, records array<array<string>>"

# Pickle the xlsx module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def unpack(files_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Parse each file into one row with ``damage``, ``headings`` and ``records``."""
    read_sheet = xlsx.read_sheet
    sheet = spec.sheet
    width = len(spec.fields)
    row_type = pa.list_(pa.string())
    arrow_schema = pa.schema(
        {
            "source_file": "string",
            "damage": "string",
            "headings": row_type,
            "records": pa.list_(row_type),
        }
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["source_file"], batch["content"]):
                parsed = {
                    "source_file": name.as_py(),
                    **read_sheet(content.as_py(), sheet, width),
                }
                yield pa.RecordBatch.from_pylist([parsed], arrow_schema)

    return files_df.select("source_file", "content").mapInArrow(
        parse, _PARSED_WORKBOOK_SCHEMA
    )


def cell_text(record: Column, position: int, field: Field) -> Column:
    """Return the raw cell value at ``position``."""
    return record[position]
