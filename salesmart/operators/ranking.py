"""Running totals and exact quantiles over groups far too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize

_BINS_PER_UNIT = 1024


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum and a group total (``<name>_overall``) for each entry in ``totals``.

    ``order`` must have no ties; ``group`` may be empty. Rows are range-partitioned and summed in
    parallel, then each partition is offset by the total of the preceding ones. The only window
    that spans a whole group holds one row per partition.
    """
    partitioned_df = df.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned_df = materialize(partitioned_df, "ranges")

    group_window = Window.partitionBy(*group).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*group, "_range")
        .agg(*[F.sum(expr).alias(name) for name, expr in totals.items()])
        .select(
            *group,
            "_range",
            F.struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in totals]
            ).alias("_start"),
            *[
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in totals
            ],
        )
    )
    partition_window = (
        Window.partitionBy(*group, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        name: F.zeroifnull(F.col("_start")[name]) + F.sum(expr).over(partition_window)
        for name, expr in totals.items()
    }
    return (
        partitioned_df.join(offsets_df, [*group, "_range"])
        .withColumns(cumulative_sums)
        .drop("_range", "_start")
    )


def quantile_position(count_col: str, quantile: Fraction) -> Column:
    """Return the 1-based position of a quantile, ceil(quantile * count), using integer arithmetic."""
    numerator, denominator = quantile.as_integer_ratio()
    return F.expr(
        f"greatest(({numerator} * {count_col} + {denominator - 1}) div {denominator}, 1)"
    )


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with the value at position ceil(q * n) for each named quantile q.

    Avoids a full sort. A log-scale histogram, which has a bounded number of bins for any input,
    locates the bin containing each quantile; only the values in that bin are then ranked.
    Groups and values must not be null.
    """
    signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
    binned_df = df.select(
        *group, value_col, F.floor(signed_log * _BINS_PER_UNIT).alias("_bin")
    )
    group_window = Window.partitionBy(*group)
    histogram_df = (
        binned_df.groupBy(*group, "_bin")
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_bin")) - F.col("_rows"),
        )
        .withColumn("_all", F.sum("_rows").over(group_window))
    )
    positions = [
        (quantile_position("_all", quantile) - F.col("_before")).alias(name)
        for name, quantile in quantiles.items()
    ]
    target_bins_df = histogram_df.filter(
        F.exists(
            F.array(*positions), lambda position: position.between(1, F.col("_rows"))
        )
    ).select(*group, "_bin", F.struct(*positions).alias("_wanted"))

    value_counts_df = (
        lookup_join(binned_df, sized_lookup(target_bins_df), [*group, "_bin"], "inner")
        .groupBy(*group, "_bin", "_wanted", value_col)
        .agg(F.count("*").alias("_rows"))
    )
    ranked_df = running_totals(
        value_counts_df, [*group, "_bin"], [F.asc(value_col)], {"_last": F.col("_rows")}
    )
    first_rank = F.col("_last") - F.col("_rows") + 1
    last_rank = F.col("_last")
    quantile_exprs = [
        F.max(
            F.when(
                F.col("_wanted")[name].between(first_rank, last_rank), F.col(value_col)
            )
        ).alias(name)
        for name in quantiles
    ]
    return ranked_df.groupBy(*group).agg(*quantile_exprs)
