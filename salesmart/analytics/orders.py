"""Order totals, shipping delays and profit restatements caused by late-arriving data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_date
from salesmart.functions.numbers import MONEY_TOTAL, money_sum, safe_divide
from salesmart.operators.ranking import quantile_position


def roll_up_orders(lines_df: DataFrame) -> DataFrame:
    """Aggregate to one row per order, taking the customer and order date from its first line."""
    first_line = F.min(F.struct("row_id", "customer_id", "order_date"))
    return lines_df.groupBy("order_id").agg(
        first_line["customer_id"].alias("customer_id"),
        first_line["order_date"].alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.count("*").alias("line_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("price").alias("total_price"),
        F.sum(F.expr("price * (1 - discount)")).cast(MONEY_TOTAL).alias("net_amount"),
        F.sum("profit").alias("total_profit"),
    )


def compute_shipping_delay_percentiles(lines_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of days to shipment from a histogram with one row per delay."""
    group_columns = ("order_year", "ship_mode")
    group_window = Window.partitionBy(*group_columns)
    histogram_df = (
        lines_df.groupBy(
            *group_columns, F.datediff("ship_date", "order_date").alias("days")
        )
        .agg(F.count("*").alias("lines"))
        .withColumn("up_to", F.sum("lines").over(group_window.orderBy("days")))
        .withColumn("all_lines", F.sum("lines").over(group_window))
    )

    def get_delay_quantile(quantile: Fraction) -> Column:
        return F.min(
            F.when(
                F.col("up_to") >= quantile_position("all_lines", quantile),
                F.col("days"),
            )
        )

    return histogram_df.groupBy(*group_columns).agg(
        F.sum("lines").alias("line_count"),
        safe_divide(F.sum(F.col("days") * F.col("lines")), F.sum("lines")).alias(
            "mean_days"
        ),
        get_delay_quantile(Fraction(1, 2)).alias("median_days"),
        get_delay_quantile(Fraction(95, 100)).alias("p95_days"),
        F.max("days").alias("max_days"),
    )


def compute_restatements(lines_df: DataFrame, closing_day: int = 16) -> DataFrame:
    """Split monthly profit into profit at close and late-arriving profit.

    A month closes at the start of ``closing_day`` (UTC) in the following month.
    """
    month = F.trunc("order_date", "month")
    is_late = utc_date("ingested_at") >= F.date_add(
        F.add_months(month, 1), closing_day - 1
    )
    return lines_df.groupBy(month.alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.count_if(is_late).alias("late_line_count"),
        money_sum("profit", ~is_late).alias("profit_at_close"),
        money_sum("profit", is_late).alias("late_profit"),
        money_sum("profit").alias("final_profit"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
