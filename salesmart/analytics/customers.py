"""Customer profit analytics.

To limit skew, order lines are aggregated by customer and period before any window function runs.
A window then has one row per day, month or year, even for a customer with a third of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import MONEY_TOTAL, money_sum, safe_divide
from salesmart.functions.text import fill_unknown
from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import running_totals
from salesmart.sales.enrichment import with_customer

_YEAR_CATEGORY_COLUMNS = ("order_year", "product_category")
_TERRITORY_COLUMNS = ("country", "region", "state", "segment")


def _sum_profit_by_year_category_customer(categorised_df: DataFrame) -> DataFrame:
    grouped = categorised_df.groupBy(*_YEAR_CATEGORY_COLUMNS, "customer_id")
    return grouped.agg(F.sum("profit").alias("total_profit"))


def get_top_and_bottom_customers(
    categorised_df: DataFrame, customers_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return the ``n`` most and ``n`` least profitable customers per year and category.

    Filtering on rank lets each task keep only its local top ``n`` rows before the shuffle.
    """
    exploded_df = _sum_profit_by_year_category_customer(categorised_df).withColumn(
        "side", F.explode(F.lit(["TOP", "BOTTOM"]))
    )
    rank_window = Window.partitionBy(*_YEAR_CATEGORY_COLUMNS, "side").orderBy(
        F.expr("IF(side = 'TOP', -total_profit, total_profit)"), "customer_id"
    )
    ranked_df = exploded_df.withColumn("profit_rank", F.row_number().over(rank_window))
    top_bottom_df = with_customer(
        ranked_df.filter(F.col("profit_rank") <= n), customers_df
    )
    return top_bottom_df.select(
        *_YEAR_CATEGORY_COLUMNS,
        "side",
        "profit_rank",
        "customer_id",
        "customer_name",
        "total_profit",
    )


def decompose_yoy_change(categorised_df: DataFrame) -> DataFrame:
    """Split each category's year-over-year profit change by gained, lost and retained customers."""
    stack_expr = F.expr(
        "stack(2, order_year, total_profit, NULL, order_year + 1, NULL, total_profit) "
        "AS (order_year, now, before)"
    )
    customer_yoy_df = (
        _sum_profit_by_year_category_customer(categorised_df)
        .select("product_category", "customer_id", stack_expr)
        .groupBy(*_YEAR_CATEGORY_COLUMNS, "customer_id")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    current_profit = F.col("now")
    previous_profit = F.col("before")
    return (
        customer_yoy_df.groupBy(*_YEAR_CATEGORY_COLUMNS)
        .agg(
            F.sum(current_profit).cast(MONEY_TOTAL).alias("total_profit"),
            money_sum(previous_profit).alias("previous_profit"),
            money_sum(current_profit, previous_profit.isNull()).alias("gained_profit"),
            money_sum(previous_profit, current_profit.isNull()).alias("lost_profit"),
            money_sum(current_profit - previous_profit).alias("kept_change"),
        )
        .filter("total_profit IS NOT NULL")
    )


def compute_profit_concentration(customer_totals_df: DataFrame) -> DataFrame:
    """Rank all customers by profit and add cumulative profit and its share of the total."""
    ranked_df = running_totals(
        customer_totals_df,
        group=[],
        order=[F.desc("total_profit"), F.asc("customer_id")],
        totals={"profit_rank": F.lit(1), "cumulative": F.col("total_profit")},
    )
    share = F.when(
        F.col("cumulative_overall") > 0, safe_divide("cumulative", "cumulative_overall")
    )
    return ranked_df.select(
        *customer_totals_df.columns,
        "profit_rank",
        F.col("cumulative").cast("decimal(29,2)").alias("cumulative_profit"),
        share.alias("cumulative_share"),
    )


def compute_territory_profit(lines_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute sales totals and margin by year, country, region, state and segment."""
    territory_lookup = sized_lookup(
        customers_df.select("customer_id", *_TERRITORY_COLUMNS)
    )
    enriched_df = lookup_join(lines_df, territory_lookup, "customer_id")
    return (
        enriched_df.groupBy(
            "order_year",
            *[fill_unknown(name).alias(name) for name in _TERRITORY_COLUMNS],
        )
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.count("*").alias("line_count"),
            money_sum("price").alias("total_price"),
            money_sum("profit").alias("total_profit"),
        )
        .withColumn("margin", safe_divide("total_profit", "total_price"))
    )


def compute_running_profit(lines_df: DataFrame) -> DataFrame:
    """Compute daily, year-to-date and trailing 90-day profit per customer and order date."""
    daily_df = lines_df.groupBy("customer_id", "order_date").agg(
        F.sum("profit").alias("day_profit")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("order_date")
    )
    ytd_window = Window.partitionBy("customer_id", F.year("order_date")).orderBy(
        "order_date"
    )
    profit_sum = F.sum("day_profit")
    return daily_df.withColumns(
        {
            "year_to_date_profit": profit_sum.over(ytd_window).cast(MONEY_TOTAL),
            "trailing_90_day_profit": profit_sum.over(
                customer_window.rangeBetween(-89, 0)
            ).cast(MONEY_TOTAL),
            "days_since_previous": F.datediff(
                "order_date", F.lag("order_date").over(customer_window)
            ),
        }
    )


def compute_cohort_profit(lines_df: DataFrame) -> DataFrame:
    """Compute monthly retention and profit for customer cohorts defined by first order month."""
    monthly_df = lines_df.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.sum("profit").alias("profit"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    cohort_df = (
        monthly_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("profit").alias("total_profit"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohort_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "total_profit",
        F.sum("total_profit")
        .over(cohort_window)
        .cast(MONEY_TOTAL)
        .alias("cumulative_profit"),
    )
