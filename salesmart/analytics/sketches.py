"""Approximate dashboard metrics from fixed-size sketches, using one scan and minimal shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_REGISTER_BITS = 15
# Limits the quantile rank error to 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000

_DISTINCT_COUNT_COLUMNS = {
    "approx_customers": "customer_id",
    "approx_orders": "order_id",
    "approx_products": "product_id",
}
_QUANTILES = {"profit_p05": 0.05, "profit_p50": 0.5, "profit_p95": 0.95}


def estimate_distinct_counts(categorised_df: DataFrame) -> DataFrame:
    """Estimate distinct customer, order and product counts by year and category.

    Yearly totals are computed by merging the per-category HyperLogLog sketches.
    """
    sketches_df = categorised_df.groupBy("order_year", "product_category").agg(
        F.count("*").alias("lines"),
        *[
            F.hll_sketch_agg(key, _REGISTER_BITS).alias(name)
            for name, key in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )
    stack_expr = F.expr(
        "stack(2, 'category', product_category, 'year', 'ALL') AS (scope, product_category)"
    )
    return (
        sketches_df.select("order_year", "lines", *_DISTINCT_COUNT_COLUMNS, stack_expr)
        .groupBy("scope", "order_year", "product_category")
        .agg(
            F.sum("lines").alias("line_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ],
        )
    )


def estimate_profit_quantiles(categorised_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of line profit by year and sub-category."""
    quantiles = F.percentile_approx(
        "profit", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return categorised_df.groupBy("order_year", "product_sub_category").agg(
        F.count("*").alias("line_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
