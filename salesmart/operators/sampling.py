"""Deterministic fixed-size random sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement and add the group's ``population``.

    Each row gets an exponentially distributed arrival time derived from a hash of its content and
    the seed. The earliest arrivals are selected, so partitioning and retries do not affect the
    sample. Duplicate rows would hash to the same value, so they are counted and their earliest
    arrival times are generated as order statistics. This gives each duplicate the same selection
    probability as any other row.
    """
    columns = df.columns
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    population = row_counts.groupBy(group_col).agg(F.sum("_copies").alias("population"))

    def compute_next_arrival(acc: Column, nth: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64("_content", nth, F.lit(seed)), 12)
        return acc - F.ln((bits + 0.5) / 2**52) / (F.col("_copies") - nth + 1)

    arrival_window = Window.partitionBy(group_col).orderBy("_arrival", "_content")
    sampled = (
        row_counts.withColumn(
            "_content", F.to_json(F.struct(*columns), {"timeZone": "UTC"})
        )
        .withColumn(
            "_nth", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(size))))
        )
        .withColumn(
            "_arrival",
            F.aggregate(F.sequence(F.lit(1), "_nth"), F.lit(0.0), compute_next_arrival),
        )
        .withColumn("_rank", F.row_number().over(arrival_window))
        .filter(F.col("_rank") <= size)
    )
    other_cols = [name for name in columns if name != group_col]
    return sampled.join(population, group_col).select(
        group_col, "population", *other_cols
    )
