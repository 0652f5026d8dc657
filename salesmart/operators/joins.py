"""Many-to-one joins from facts to lookup tables that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.broadcasts import sized_lookup

# Date bucket width for as-of joins, which also caps the number of versions compared per fact.
_PERIOD_DAYS = 32


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup grouped by the join key breaks the first
    condition and a downstream aggregation breaks the second, both silently. Hiding the key's
    partitioning before and after the join restores them, and lets Spark use the lookup's final
    size when it considers a broadcast.
    """
    key = [key] if isinstance(key, str) else list(key)
    return _hide_partitioning(
        facts.join(_hide_partitioning(lookup, key), key, how), key
    )


def _hide_partitioning(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Wrap the key columns in an identity expression that is opaque to the optimizer."""
    return df.withColumns(
        {name: F.expr(f"greatest(`{name}`, `{name}`)") for name in key}
    )


def as_of_join(
    facts: DataFrame, versions_df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Join each fact to the value effective for its key on its date, and to the key's earliest value.

    ``versions_df`` has the columns ``key``, ``date_col`` (effective date) and ``value_col``, a struct
    that orders a key's versions. The result adds ``as_of`` (null before the first version) and
    ``earliest``. Facts are scanned once and never joined to a key's full history: the earliest and
    latest values share one row, and closed validity intervals are joined by key and date bucket.
    """
    version_window = Window.partitionBy(key).orderBy("_from")
    intervals_df = (
        versions_df.groupBy(key, F.col(date_col).alias("_from"))
        .agg(F.min(value_col).alias("_opening"), F.max(value_col).alias("_closing"))
        .withColumn("_until", F.lead("_from").over(version_window) - 1)
        .withColumn("earliest", F.first("_opening").over(version_window))
    )
    boundary_versions_df = intervals_df.filter("_until IS NULL").selectExpr(
        f"`{key}`", "earliest", "_from AS _latest_from", "_closing AS _latest"
    )
    closed_intervals_df = intervals_df.filter("_until IS NOT NULL").select(
        F.col(key).alias("_key"),
        F.explode(F.sequence(_date_bucket("_from"), _date_bucket("_until"))).alias(
            "_period"
        ),
        "_from",
        "_until",
        "_closing",
    )
    join_conditions = [
        F.col(key) == F.col("_key"),
        _date_bucket(date_col) == F.col("_period"),
        F.col(date_col).between(F.col("_from"), F.col("_until")),
    ]
    as_of = F.when(F.col(date_col) >= F.col("_latest_from"), F.col("_latest"))
    return (
        lookup_join(facts, sized_lookup(boundary_versions_df), key)
        .join(sized_lookup(closed_intervals_df, "small"), join_conditions, "left")
        .select(
            *facts.columns,
            as_of.otherwise(F.col("_closing")).alias("as_of"),
            "earliest",
        )
    )


def _date_bucket(date_col: str) -> Column:
    return F.floor(F.unix_date(date_col) / _PERIOD_DAYS)
