"""Profit by product and category, and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import money_sum, safe_divide
from salesmart.operators.baskets import find_frequent_pairs
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize

_ROLLUP_COLUMNS = ("order_year", "product_category", "product_sub_category")


def rollup_profit(categorised_df: DataFrame) -> DataFrame:
    """Compute totals at every rollup level, from sub-category to grand total.

    Lines are first rebalanced by customer into partitions of bounded size, splitting skewed
    customers across partitions. Each customer is then counted once per subtotal, in their first
    group within it. This makes all measures additive, so the rollup only has to expand the
    pre-aggregated group totals for each level.
    """
    lines_df = categorised_df.select(*_ROLLUP_COLUMNS, "customer_id", "price", "profit")
    # Rebalance on a hash of the key: Spark won't split skewed partitions if the aggregation
    # depends on that partitioning.
    lines_df = lines_df.withColumn("part", F.xxhash64("customer_id")).hint(
        "rebalance", "part"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("price", "profit")]
    customer_totals_df = lines_df.groupBy(*_ROLLUP_COLUMNS, "customer_id").agg(
        F.count("*").alias("lines"), *sum_exprs
    )
    customer_window = Window.partitionBy("customer_id").orderBy(*_ROLLUP_COLUMNS)
    first_row_flags = [F.lag("customer_id").over(customer_window).isNull()]
    for name in _ROLLUP_COLUMNS:
        first_row_flags.append(
            first_row_flags[-1]
            | ~F.lag(name).over(customer_window).eqNullSafe(F.col(name))
        )
    first_seen_columns = {
        f"customers_{depth}": F.when(is_first, F.col("customer_id"))
        for depth, is_first in enumerate(first_row_flags)
    }
    count_exprs = [F.count(name).alias(name) for name in first_seen_columns]
    group_totals_df = (
        customer_totals_df.withColumns(first_seen_columns)
        .groupBy(*_ROLLUP_COLUMNS)
        .agg(F.sum("lines").alias("lines"), *sum_exprs, *count_exprs)
    )
    depth = len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())
    rollup_df = group_totals_df.rollup(*_ROLLUP_COLUMNS).agg(
        depth.alias("depth"),
        F.sum("lines").alias("line_count"),
        F.get(F.array(*map(F.sum, first_seen_columns)), depth).alias("customer_count"),
        money_sum("price").alias("total_price"),
        money_sum("profit").alias("total_profit"),
    )
    return rollup_df.select("depth", *rollup_df.drop("depth").columns)


def compute_product_profit(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute profit per product, including unsold products and those missing from the lookup."""
    sales_df = lines_df.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("profit") < 0).alias("loss_line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("price").alias("total_price"),
        F.sum("profit").alias("total_profit"),
        F.max("order_date").alias("last_order_date"),
    )
    attribute_columns = ("canonical_product_name", "category")
    listed_df = products_df.select(
        "product_id", *attribute_columns, F.lit(True).alias("listed")
    )
    status = (
        F.when(F.col("line_count").isNull(), "UNSOLD")
        .when(F.col("listed").isNull(), "UNLISTED")
        .otherwise("SOLD")
    )
    joined_df = listed_df.join(sales_df, "product_id", "full")
    return joined_df.select(
        "product_id", status.alias("status"), *attribute_columns, *sales_df.columns[1:]
    ).fillna(0)


def compute_losses_by_discount(categorised_df: DataFrame) -> DataFrame:
    """Compute profit, losses and margin by sub-category and discount."""
    is_loss = F.col("profit") < 0
    return (
        categorised_df.groupBy("product_category", "product_sub_category", "discount")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_loss).alias("loss_line_count"),
            F.sum("price").alias("total_price"),
            F.sum("profit").alias("total_profit"),
            money_sum("profit", is_loss).alias("total_loss"),
        )
        .withColumn("margin", safe_divide("total_profit", "total_price"))
    )


def find_product_pairs(lines_df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items_df = lines_df.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    basket_items_df = materialize(basket_items_df.distinct(), "order_contents")
    order_count = basket_items_df.select("basket").distinct().count()
    frequent_items_df = (
        basket_items_df.groupBy("item").count().filter(F.col("count") >= min_orders)
    )
    pairs_df = find_frequent_pairs(basket_items_df, min_orders).toDF(
        "product_id_a", "product_id_b", "pair_orders"
    )
    for suffix in "ab":
        join_key = f"product_id_{suffix}"
        pairs_df = lookup_join(
            pairs_df,
            frequent_items_df.toDF(join_key, f"orders_{suffix}"),
            join_key,
            "inner",
        )
    lift = safe_divide(
        F.col("pair_orders") * float(order_count), F.expr("double(orders_a) * orders_b")
    )
    return pairs_df.select(
        "product_id_a",
        "product_id_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )
