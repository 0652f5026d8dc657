"""Parse files containing a single JSON array of objects in the JVM.

Spark's parser rounds numbers to doubles and fails on very long ones. To preserve the original
digits, each number is prefixed with a random marker and quoted before parsing.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from salesmart.functions.text import decode_utf8
from salesmart.sources.specs import Field, SourceSpec

HAS_HEADER = False

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Randomised to avoid collisions with file content.
_MARKER = f"m{uuid4().hex[:12]}"
# Captures the text before the next number outside a string, then the number itself.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def unpack(files_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Parse each file into one row with ``damage``, ``headings`` and ``records``.

    Spark's parser stops after the first value and accepts a single object as an array. To catch
    both cases, the content is wrapped in an outer document and is valid only if a sentinel array
    is parsed directly after it.
    """
    record_ddl = ", ".join(f"`{heading}`: string" for heading in spec.headings)
    marked = F.regexp_replace("text", _NEXT_NUMBER, f'$1"{_MARKER}$2"')
    sentinel = json.dumps([{spec.headings[0]: _MARKER}])
    wrapped = F.concat(F.lit(f'{{"{_MARKER}": ['), marked, F.lit(f", {sentinel}]}}"))
    schema = f"{_MARKER} array<array<struct<{record_ddl}>>>, broken string"
    document = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    parsed_df = files_df.withColumn("text", decode_utf8("content")).withColumn(
        "document", document
    )

    arrays = F.col("document")[_MARKER]
    records = F.get(arrays, 0)
    is_valid = (
        F.col("document.broken").isNull()
        & (F.get(F.get(arrays, 1), 0)[spec.headings[0]] == _MARKER)
        & F.forall(records, lambda element: element.isNotNull())
    )
    keys = F.transform(
        F.from_json(marked, "array<map<string, string>>"), lambda o: F.map_keys(o)
    )
    # Treat an empty array as having all expected columns.
    headings = F.when(F.array_size(records) == 0, F.lit(spec.headings)).otherwise(
        F.array_distinct(F.flatten(keys))
    )
    return parsed_df.select(
        "source_file",
        F.when(is_valid, None).otherwise("NOT_A_JSON_ARRAY_OF_OBJECTS").alias("damage"),
        headings.alias("headings"),
        records.alias("records"),
    )


def cell_text(record: Column, position: int, field: Field) -> Column:
    """Return the field value as text. Valid integers must be unquoted and have no fraction."""
    value = record[field.heading]
    is_number = value.startswith(_MARKER)
    digits = F.substr(value, F.lit(len(_MARKER) + 1))
    if isinstance(field.type, IntegralType):
        return F.when(is_number, digits)
    unmarked = F.regexp_replace(value, f'"{_MARKER}([^"]*)"', "$1")
    return (
        F.when(is_number, digits)
        .when(value.contains(_MARKER), unmarked)
        .otherwise(value)
    )
