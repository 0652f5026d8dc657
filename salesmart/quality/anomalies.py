"""Detect lines that pass row validation but are anomalous for their order, product or peers."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import money_sum, safe_divide
from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.dedup import find_duplicate_keys
from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import exact_quantiles
from salesmart.storage.scratch import materialize

_QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}


def find_conflicting_orders(lines: DataFrame) -> DataFrame:
    """Return orders whose lines have conflicting customers, order dates or ship modes.

    The three distinct counts run only on the few orders with more than one header.
    """
    headers = lines.groupBy("order_id", "customer_id", "order_date", "ship_mode").agg(
        F.count("*").alias("lines"), F.sum("profit").alias("profit")
    )
    headers = materialize(headers, "order_headers")
    conflicting_ids = sized_lookup(find_duplicate_keys(headers, "order_id"))
    return (
        lookup_join(headers, conflicting_ids, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("order_date").alias("order_date_count"),
            F.count_distinct("ship_mode").alias("ship_mode_count"),
            money_sum("profit").alias("total_profit"),
        )
    )


def find_mispriced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines priced more than a cent outside their unit price range scaled by quantity."""
    price_range_cols = ("min_unit_price", "max_unit_price")
    direction = F.expr(
        """CASE WHEN price + 0.01 < quantity * min_unit_price THEN 'BELOW'
                WHEN price - 0.01 > quantity * max_unit_price THEN 'ABOVE' END"""
    )
    prices = sized_lookup(products.select("product_id", *price_range_cols))
    return (
        lookup_join(lines, prices, "product_id", "inner")
        .select("row_id", "product_id", "quantity", "price", *price_range_cols)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def find_margin_outliers(lines: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return lines whose margin is an outlier within their product sub-category.

    Outliers lie more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3.
    """
    group_col = "product_sub_category"
    # Whole cents are exact as doubles, so equal ratios always give equal margins.
    margin = safe_divide(F.col("profit") * 100, F.col("price") * 100)
    priced_lines = lines.filter("price > 0").select(
        "row_id", group_col, "price", "profit"
    )
    margins = materialize(priced_lines.withColumn("margin", margin), "margins")
    quartiles = sized_lookup(
        exact_quantiles(margins, [group_col], "margin", _QUARTILES)
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    deviation = F.greatest(q1 - F.col("margin"), F.col("margin") - q3)
    return (
        lookup_join(margins, quartiles, group_col, "inner")
        .filter(deviation > iqr_multiplier * (q3 - q1))
        .select(*margins.columns, *_QUARTILES)
    )
