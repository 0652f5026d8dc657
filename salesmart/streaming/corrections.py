"""Streaming jobs for order line corrections.

Corrections and their duplicates can arrive arbitrarily late and out of order, so these jobs use no
watermark. They keep their state in keyed tables and never drop late data.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.dedup import deduplicate_by_key
from salesmart.operators.joins import lookup_join
from salesmart.operators.rules import split_valid
from salesmart.plans.corrections import REJECTED
from salesmart.sales.corrections import PRECEDENCE, judge_corrections
from salesmart.storage.catalog import Schema
from salesmart.storage.keyed import Batch, KeyedTable
from salesmart.storage.scratch import materialize
from salesmart.streaming.job import StreamJob, create_upsert_job

LATEST_CORRECTIONS = KeyedTable.by_serial("latest_corrections", "row_id")
MATCHES = KeyedTable.by_serial("matches", "correction_id")
_SEEN_IDS = KeyedTable.by_serial("seen_correction_ids", "correction_id")
_SEEN_LOADS = KeyedTable.by_serial("seen_line_loads", "row_id")
_SEEN_CORRECTIONS = KeyedTable.by_serial("seen_line_corrections", "row_id")

_OUTPUT_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "profit",
)


def keep_latest_corrections(feed: DataFrame, target: Schema) -> StreamJob:
    """Maintain the latest state of each corrected line, and quarantine invalid corrections."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        valid_df, rejected_df = split_valid(
            _deduplicate_across_batches(batch, _SEEN_IDS, batch_df, ["correction_id"])
        )
        states_df = valid_df.select(
            "row_id",
            F.lit(1).cast("long").alias("correction_count"),
            "correction_id",
            "changed_at",
            "is_cancelled",
            *[
                F.when(~F.col("is_cancelled"), F.col(name)).alias(name)
                for name in _OUTPUT_COLUMNS
            ],
        )
        if batch.has(LATEST_CORRECTIONS):
            states_df = states_df.unionByName(
                batch.matching(LATEST_CORRECTIONS, valid_df)
            )
        latest_df = deduplicate_by_key(
            states_df,
            ["row_id"],
            PRECEDENCE,
            greatest=True,
            count_as="correction_count",
            copies="correction_count",
        )
        batch.upsert(LATEST_CORRECTIONS, latest_df.select(*states_df.columns))
        batch.append(REJECTED, rejected_df)

    return create_upsert_job(
        judge_corrections(feed), target, "corrections", process_batch
    )


def match_corrections_to_lines(
    raw_lines: DataFrame,
    feed: DataFrame,
    target: Schema,
    before: timedelta = timedelta(hours=24),
    after: timedelta = timedelta(days=14),
) -> StreamJob:
    """Match each line loaded at time ``t`` to its corrections in ``[t - before, t + after]``.

    A match is written by the micro-batch in which the second of its two rows arrives.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        loads_df = batch_df.filter("correction_id IS NULL").select(
            "row_id", "ingested_at"
        )
        corrections_df = batch_df.filter("correction_id IS NOT NULL")
        loads_df = _deduplicate_across_batches(
            batch, _SEEN_LOADS, loads_df, loads_df.columns
        )
        corrections_df = _deduplicate_across_batches(
            batch, _SEEN_CORRECTIONS, corrections_df, corrections_df.columns
        )
        join_inputs = [(loads_df, corrections_df)]
        if batch.has(MATCHES):
            join_inputs.append((loads_df, batch.near(_SEEN_CORRECTIONS, loads_df)))
            join_inputs.append(
                (batch.near(_SEEN_LOADS, corrections_df), corrections_df)
            )
        match_dfs = [
            join_corrections_in_window(*sides, before, after) for sides in join_inputs
        ]
        batch.append(
            MATCHES, materialize(reduce(DataFrame.union, match_dfs), "matches")
        )

    correction_events_df = feed.select(
        "row_id", "ingested_at", "correction_id", "is_cancelled"
    ).dropna()
    load_events_df = raw_lines.select("row_id", "ingested_at").dropna()
    events_df = correction_events_df.unionByName(
        load_events_df, allowMissingColumns=True
    )
    return create_upsert_job(events_df, target, "matching", process_batch)


def join_corrections_in_window(
    loads_df: DataFrame, corrections_df: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Range-join each line loaded at time ``t`` to its corrections in ``[t - before, t + after]``.

    The join key includes a time bucket, and a correction can match in at most two buckets, so rows
    that are far apart in time are never compared. Adaptive query execution splits the corrections
    for any skewed row id across tasks.
    """
    before_us, after_us = (
        duration // timedelta(microseconds=1) for duration in (before, after)
    )

    def to_time_bucket(microseconds: Column) -> Column:
        return F.floor(microseconds / (before_us + after_us + 1))

    line_ts, correction_ts = map(
        F.unix_micros, ("line_ingested_at", "correction_ingested_at")
    )
    earliest = correction_ts - after_us
    latest = correction_ts + before_us
    loads_df = loads_df.withColumnRenamed("ingested_at", "line_ingested_at")
    corrections_df = corrections_df.withColumnRenamed(
        "ingested_at", "correction_ingested_at"
    )
    candidates_df = lookup_join(
        corrections_df.withColumn(
            "period",
            F.explode(F.sequence(to_time_bucket(earliest), to_time_bucket(latest))),
        ),
        sized_lookup(
            loads_df.withColumn("period", to_time_bucket(line_ts)), stored=True
        ),
        ["row_id", "period"],
        "inner",
    )
    return candidates_df.filter(line_ts.between(earliest, latest)).select(
        "correction_id",
        "line_ingested_at",
        "row_id",
        "is_cancelled",
        "correction_ingested_at",
    )


def _deduplicate_across_batches(
    batch: Batch, state_table: KeyedTable, df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return distinct rows not seen in earlier batches, and add their keys to ``state_table``."""
    new_df = df.distinct()
    if batch.has(state_table):
        new_df = lookup_join(
            new_df, batch.near(state_table, df), key_columns, "left_anti"
        )
    new_df = materialize(new_df, "first_sightings")
    batch.append(state_table, new_df.select(*key_columns))
    return new_df
