"""Analytics query entry points. Each reads from a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import customers, orders, products, sketches
from salesmart.sales.data import SalesData
from salesmart.sales.profit import BY_CUSTOMER


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit with subtotals by year, category and sub-category."""
    return products.rollup_profit(
        SalesData.in_folder(spark, data_dir).categorised_lines()
    )


def top_and_bottom_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least profitable customers per year and category."""
    data = SalesData.in_folder(spark, data_dir)
    return customers.get_top_and_bottom_customers(
        data.categorised_lines(), data.customer_names
    )


def profit_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's year-over-year profit change by gained, lost and retained customers."""
    return customers.decompose_yoy_change(
        SalesData.in_folder(spark, data_dir).categorised_lines()
    )


def customer_profit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers ranked by profit, with their cumulative share of the total."""
    customer_totals_df = SalesData.in_folder(spark, data_dir).report_totals(BY_CUSTOMER)
    return customers.compute_profit_concentration(customer_totals_df)


def profit_by_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and margin by year, country, region, state and customer segment."""
    data = SalesData.in_folder(spark, data_dir)
    return customers.compute_territory_profit(data.clean_lines(), data.customers)


def customer_running_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, year-to-date and trailing 90-day profit per customer."""
    return customers.compute_running_profit(
        SalesData.in_folder(spark, data_dir).clean_lines()
    )


def customer_cohort_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and profit for customer cohorts defined by first order month."""
    return customers.compute_cohort_profit(
        SalesData.in_folder(spark, data_dir).clean_lines()
    )


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per product, including unsold and unlisted products."""
    data = SalesData.in_folder(spark, data_dir)
    return products.compute_product_profit(data.clean_lines(), data.products)


def discount_loss_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, losses and margin by sub-category and discount."""
    return products.compute_losses_by_discount(
        SalesData.in_folder(spark, data_dir).categorised_lines()
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders."""
    return products.find_product_pairs(
        SalesData.in_folder(spark, data_dir).clean_lines()
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned order lines to one row per order."""
    return orders.roll_up_orders(SalesData.in_folder(spark, data_dir).clean_lines())


def shipping_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of days from order to shipment by year and ship mode."""
    return orders.compute_shipping_delay_percentiles(
        SalesData.in_folder(spark, data_dir).clean_lines()
    )


def late_profit_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each month's profit from lines ingested after the monthly close."""
    return orders.compute_restatements(
        SalesData.in_folder(spark, data_dir).clean_lines("ingested_at")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, order and product counts by year and category."""
    return sketches.estimate_distinct_counts(
        SalesData.in_folder(spark, data_dir).categorised_lines()
    )


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of order line profit by year and sub-category."""
    return sketches.estimate_profit_quantiles(
        SalesData.in_folder(spark, data_dir).categorised_lines()
    )
