"""Shared helpers for corpus operators: document keys, Arrow-based transforms and checkpointing."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.operators.joins import lookup_join
from salesmart.session import settings
from salesmart.storage.folders import TemporaryFolder
from salesmart.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)

T = TypeVar("T")

KEY_COLUMNS = ("doc_id", "variant")
SPANS_TYPE = "array<struct<start: long, end: long>>"

_MAX_DOC_ID = 2**63 - 1
# Small enough for vectorized operations on a batch of text to stay within the CPU cache.
_BATCH_BYTES = 2**19
_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_ship_lock = Lock()


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def key_expressions() -> dict[str, Column]:
    """Return the non-null document key expressions. ``variant`` distinguishes texts sharing an id."""
    return {
        "doc_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)),
        "variant": F.xxhash64(text_or_empty()),
    }


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the documents' ``KEY_COLUMNS`` and the given columns."""
    return docs.select(
        *[expr.alias(name) for name, expr in key_expressions().items()], *columns
    )


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, on: dict[str, Column] | None = None
) -> DataFrame:
    """Left-join the non-key columns of ``annotations_df``, which must be unique on the join key.

    The key defaults to ``KEY_COLUMNS``. ``on`` overrides it, mapping key columns in
    ``annotations_df`` to expressions over ``docs``.
    """
    on = on or key_expressions()
    temp_names = {name: temp_column_name() for name in on}
    added_columns = [name for name in annotations_df.columns if name not in on]
    left = docs.withColumns({temp_names[name]: expr for name, expr in on.items()}).drop(
        *added_columns
    )
    joined = lookup_join(
        left, annotations_df.withColumnsRenamed(temp_names), list(temp_names.values())
    )
    return joined.drop(*temp_names.values())


def iter_batches(
    items: Iterable[T], size_fn: Callable[[T], int], limit: int = _BATCH_BYTES
) -> Iterator[list[T]]:
    """Yield batches of consecutive items, ending each once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def annotate(
    df: DataFrame,
    annotator: Callable[..., Iterable[tuple]],
    schema: str,
    *extra_columns: Column | str,
) -> DataFrame:
    """Add the columns of ``schema``, computed from each row's text without a shuffle.

    ``annotator`` receives a list of UTF-8 texts, plus a list for each of ``extra_columns``. It
    returns one tuple per text.
    """
    ship_package(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(struct_type))

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        lengths = pc.binary_length(columns[0]).to_pylist()
        chunks = [pa.array([], arrow_type)]
        for indices in iter_batches(range(len(lengths)), lengths.__getitem__):
            values = [
                column.slice(indices[0], len(indices)).to_pylist() for column in columns
            ]
            chunks.append(pa.array(list(annotator(*values)), arrow_type))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and run it twice.
    annotate_udf = F.arrow_udf(annotate_batch, struct_type).asNondeterministic()
    result_column = temp_column_name()
    return (
        df.withColumn(result_column, annotate_udf(text_bytes(), *extra_columns))
        .withColumns({name: F.col(result_column)[name] for name in struct_type.names})
        .drop(result_column)
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, buffering one output batch at a time.

    Intended for rows that are each expensive to process, such as a text or a packed array.
    """
    ship_package(df.sparkSession)
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_rows = (row for batch in batches for row in zip(*batch.columns))
        rows = (tuple(scalar.as_py() for scalar in row) for row in arrow_rows)
        for output_rows in iter_batches(transform(rows), row_bytes):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return df.mapInArrow(transform_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    transform: Callable[[Any, list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``transform`` with each ``key`` value and its rows. The caller must bound group sizes."""
    value_columns = [name for name in df.columns if name != key]

    def transform_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key_value, group in groupby(rows, itemgetter(0)):
            yield from transform(key_value, [row[1:] for row in group])

    grouped = df.select(key, *value_columns).repartition(key).sortWithinPartitions(key)
    return map_rows(grouped, transform_groups, schema)


def row_bytes(row: tuple) -> int:
    return sum(len(value) + 8 if isinstance(value, bytes) else 8 for value in row)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def span_pairs(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Convert a ``SPANS_TYPE`` value to (start, end) tuples."""
    return [(span["start"], span["end"]) for span in spans or ()]


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove byte spans from the text. The spans must be sorted and disjoint."""
    boundaries = [0, *[offset for span in spans for offset in span], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def checkpoint_rows(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and read it back."""
    return build_and_checkpoint(df.sparkSession, lambda: df, label)


def build_and_checkpoint(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint the result of ``build``, then clean up its shuffle files and intermediate tables."""
    location = f"{create_scratch_folder(spark, label)}/data"
    with scratch_scope(), settings(spark, _CHECKPOINT_SETTINGS):
        df = build()
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is not installed."""
    with _ship_lock:
        _ship_once(spark)


@cache
def _ship_once(spark: SparkSession) -> None:
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for source in package.rglob("*.py"):
            zip_file.write(source, source.relative_to(package.parent))
    folder = TemporaryFolder(spark, get_shared_folder(spark), "code")
    name = f"{package.name}-{uuid4().hex}.zip"
    folder.write_bytes(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{name}")
