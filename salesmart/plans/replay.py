"""Release quarantined lines that have been corrected or were rejected only as exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.rules import ERROR_REASON_COLUMN
from salesmart.operators.salting import CountedLookup
from salesmart.sales.corrections import deciding_corrections
from salesmart.sales.orders import DUPLICATE_ROW_ID, LINE_COLUMNS
from salesmart.storage.catalog import Schema
from salesmart.storage.keyed import Batch, KeyedTable
from salesmart.storage.scratch import materialize

RELEASED = KeyedTable.by_serial("released_lines", "row_id")
REMAINING = KeyedTable.by_serial("remaining_quarantine", "row_id")


def replay_quarantine(
    target: Schema, quarantine: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Write the released and still-quarantined lines, and return the resolution for each row id.

    Released lines are upserted by row id, so replays are idempotent.
    """
    resolutions = materialize(
        _apply_corrections(quarantine, corrections), "resolutions"
    )
    resolution_lookup = resolutions.selectExpr(
        "row_id", "rejected_rows AS copies", "resolution"
    )
    joined = CountedLookup(resolution_lookup, "row_id", stored=True).join(
        quarantine, "inner"
    )
    unresolved = joined.filter("resolution = 'OPEN'").drop("resolution")
    remaining = unresolved.unionByName(quarantine.filter("row_id IS NULL"))
    batch = Batch(target)
    batch.upsert(RELEASED, resolutions.filter("line IS NOT NULL").select("line.*"))
    batch.replace(REMAINING, remaining)
    batch.publish()
    output_fields = ("order_id", "order_date", "customer_id", "product_id", "profit")
    released_cols = [f"line.{name}" for name in output_fields]
    return resolutions.select("row_id", "rejected_rows", "resolution", *released_cols)


def _apply_corrections(quarantine: DataFrame, corrections: DataFrame) -> DataFrame:
    line = F.struct(*LINE_COLUMNS)
    is_exact_duplicate = F.bool_and(F.col(ERROR_REASON_COLUMN) == DUPLICATE_ROW_ID) & (
        F.min(line) == F.max(line)
    )
    rejected = (
        quarantine.filter("row_id IS NOT NULL")
        .groupBy("row_id")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.when(is_exact_duplicate, F.min(line)).alias("copy"),
        )
    )
    latest_corrections = deciding_corrections(corrections).select(
        "row_id", "is_cancelled", line.alias("fix")
    )
    is_cancelled = F.col("is_cancelled").eqNullSafe(True)
    resolution = (
        F.when(is_cancelled, "CANCELLED")
        .when(F.col("fix").isNotNull(), "CORRECTED")
        .when(F.col("copy").isNotNull(), "DEDUPLICATED")
        .otherwise("OPEN")
    )
    return rejected.join(latest_corrections, "row_id", "left").select(
        "row_id",
        "rejected_rows",
        resolution.alias("resolution"),
        F.when(~is_cancelled, F.coalesce("fix", "copy")).alias("line"),
    )
