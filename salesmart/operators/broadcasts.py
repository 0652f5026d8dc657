"""Choose between broadcast and sort-merge joins based on a lookup table's measured size."""

from __future__ import annotations

import logging
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from salesmart.storage.scratch import materialize

log = logging.getLogger(__name__)

LookupSize = Literal["auto", "small", "large"]

LIMIT_SETTING = "spark.salesmart.broadcastLimitBytes"
_DEFAULT_LIMIT = 128 * 2**20
# Below this estimated size, measuring is not worth an extra job, provided auto-broadcast is enabled.
_TRIVIAL_SIZE_BYTES = 4 * 2**20
_BYTES_PER_VALUE = 16
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def sized_lookup(
    lookup: DataFrame, size: LookupSize = "auto", stored: bool = False
) -> DataFrame:
    """Choose a strategy for joining a lookup to a much larger table. The result is unaffected.

    Spark can only estimate a consolidated lookup's size from its raw records, and has already
    shuffled the large side by the time runtime statistics are available. So 'auto' measures any
    non-trivial lookup and broadcasts it if it is within the limit. 'small' also measures trivial
    lookups, and 'large' disables broadcasting without measuring. Unless already ``stored``, the
    lookup is materialized before measuring, so the join does not recompute it.
    """
    if size not in get_args(LookupSize):
        raise ValueError(f"Lookup size must be auto, small or large, not {size!r}")
    if size == "large":
        return lookup.hint("merge")
    if size == "auto" and is_trivially_small(lookup):
        return lookup
    if not stored:
        lookup = materialize(lookup, "lookup")
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("merge")


def prepare_batch_lookup(lookup: DataFrame, stored: bool = False) -> DataFrame:
    """Prepare a lookup for joins with an incremental batch, using sort-merge unless it is trivial.

    Broadcasting would send the whole lookup through the driver for every join of every batch, and
    would only save shuffling the batch.
    """
    if is_trivially_small(lookup):
        return lookup
    return (lookup if stored else materialize(lookup, "lookup")).hint("merge")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup's measured size is within the broadcast limit."""
    size_bytes = _measure_size_bytes(lookup)
    within_limit = size_bytes <= int(
        lookup.sparkSession.conf.get(LIMIT_SETTING, str(_DEFAULT_LIMIT))
    )
    if not within_limit:
        log.info(
            "The lookup of %s holds %d bytes and is shuffled",
            lookup.columns[0],
            size_bytes,
        )
    return within_limit


def is_trivially_small(df: DataFrame) -> bool:
    """Return whether auto-broadcast is on and Spark's size estimate is too small to warrant tuning."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _TRIVIAL_SIZE_BYTES


def _measure_size_bytes(df: DataFrame) -> int:
    """Compute size as a fixed cost per value plus the string byte length of variable-width values."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    concatenated = F.concat_ws(
        "", *[F.col(name).cast("string") for name in variable_width_cols]
    )
    row_bytes = F.octet_length(concatenated) + _BYTES_PER_VALUE * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0
