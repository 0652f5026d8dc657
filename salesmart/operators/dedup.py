"""Deduplicate rows by key.

These operators deliberately use aggregates rather than windows: with partial aggregation before the
shuffle, a hot key holding a third of the table shuffles one row per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer keys are counted in blocks of 2^3 consecutive values.
_BLOCK_BITS = 3


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once. Only that column is read."""
    counts_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_copies"))
    )
    return counts_df.filter("_copies > 1").select(key)


def find_duplicate_integer_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate values of an integer ``key``, including null, with their count in ``copies``.

    Grouping by a nearly unique key shuffles one row per input row. Here consecutive values share
    one row of counters, which is several times cheaper for sequential IDs and exact for any integers.
    """
    block_size = 2**_BLOCK_BITS
    block_sql = f"`{key}` >> {_BLOCK_BITS}"
    slot_sql = f"coalesce(`{key}` & {block_size - 1}, 0)"
    counters_sql = ", ".join(
        f"sum(IF(slot = {slot}, 1, 0))" for slot in range(block_size)
    )
    return (
        df.selectExpr(f"{block_sql} AS block", f"{slot_sql} AS slot")
        .groupBy("block")
        .agg(F.expr(f"array({counters_sql}) AS counters"))
        .selectExpr("block", "posexplode(counters) AS (slot, copies)")
        .filter("copies > 1")
        .selectExpr(f"(block << {_BLOCK_BITS}) + slot AS `{key}`", "copies")
    )


def deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    count_as: str | None = None,
    greatest: bool = False,
    copies: str | None = None,
) -> DataFrame:
    """Keep the first row per key (the last if ``greatest``), sorting by ``order_cols``, nulls first.

    Ties are broken by the remaining columns, so the result is independent of input order.
    ``count_as`` adds a column with the row count per key, or the sum of the ``copies`` column.
    """
    output_cols = [name for name in df.columns if name != copies]
    sort_struct = F.struct(
        *order_cols,
        *[name for name in output_cols if name not in (*key_cols, *order_cols)],
    )
    count_cols = [count_as] if count_as else []
    deduplicated_df = df.groupBy(*key_cols).agg(
        (F.max(sort_struct) if greatest else F.min(sort_struct)).alias("_kept"),
        *[_record_count(copies).alias(name) for name in count_cols],
    )
    return deduplicated_df.select(*key_cols, "_kept.*", *count_cols).select(
        *output_cols, *count_cols
    )


def consolidate_records(
    df: DataFrame,
    key_cols: Sequence[str],
    *,
    least: Mapping[str, str],
    varieties: Sequence[str],
    ranges: Sequence[str],
    conflicts: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """Consolidate records into one row per key using per-column aggregates.

    ``least`` maps output names to the source columns whose minimum they take. Each column in
    ``varieties`` produces ``<name>_count`` (distinct values), each in ``ranges`` produces
    ``min_<name>`` and ``max_<name>``, and each in ``conflicts`` produces ``<name>_conflict_flag``.
    ``copies`` is the column holding the number of source records per row.

    Distinct counts expand every row once per column, so they use a separate aggregation, which
    stays hash-based and which Spark prunes from the plan when those columns are unused.
    """
    leading_aggs = [F.min(source_col).alias(name) for name, source_col in least.items()]
    leading_aggs.append(_record_count(copies).alias("source_record_count"))
    trailing_aggs = {}
    for name in ranges:
        trailing_aggs.update({f"min_{name}": F.min(name), f"max_{name}": F.max(name)})
    for name in conflicts:
        trailing_aggs[f"{name}_conflict_flag"] = ~F.min(name).eqNullSafe(F.max(name))
    grouped = df.groupBy(*key_cols)
    summary_df = grouped.agg(
        *leading_aggs, *[expr.alias(name) for name, expr in trailing_aggs.items()]
    )
    distinct_counts_df = grouped.agg(
        *[F.count_distinct(name).alias(f"{name}_count") for name in varieties]
    )
    joined_df = summary_df.join(distinct_counts_df, list(key_cols), "left")
    return joined_df.select(*joined_df.drop(*trailing_aggs).columns, *trailing_aggs)


def _record_count(copies: str | None) -> Column:
    return F.sum(copies) if copies else F.count("*")
