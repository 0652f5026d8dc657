"""Entry points that train and score each model on a directory of raw Parquet tables.

Predictive models write their holdout metrics to a small table in the ``target`` schema.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.models.categories import suggest_categories
from salesmart.models.forecast import forecast_profit
from salesmart.models.margins import estimate_profit, score_loss_risk
from salesmart.models.segments import segment_customers
from salesmart.operators.rules import ERROR_REASON_COLUMN
from salesmart.sales.data import SalesData
from salesmart.sales.enrichment import with_product
from salesmart.storage.catalog import Schema

# Train/test split: models are trained on lines ordered before this date and evaluated on the rest.
CUTOFF = date(2024, 1, 1)


def loss_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    target: Schema | None = None,
) -> DataFrame:
    """Predict the loss probability of each line from ``cutoff`` on, training on earlier lines."""
    lines_df = SalesData.in_folder(spark, data_dir).categorised_lines()
    return score_loss_risk(lines_df, cutoff).reported("loss_risk", target)


def missing_profit_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    target: Schema | None = None,
) -> DataFrame:
    """Estimate profit for lines quarantined only for missing profit, and for the test set."""
    sales_data = SalesData.in_folder(spark, data_dir)
    lines_df = sales_data.checked_lines().filter(
        F.col(ERROR_REASON_COLUMN).isin("", "MISSING_PROFIT")
    )
    result = estimate_profit(with_product(lines_df, sales_data.products), cutoff)
    return result.reported("profit_estimate", target)


def product_category_inference(
    spark: SparkSession, data_dir: str, target: Schema | None = None
) -> DataFrame:
    """Suggest categories for unlabelled products, holding out IDs ending in 0 or 5 for testing."""
    products_df = SalesData.in_folder(spark, data_dir).products
    is_holdout = F.right("product_id", F.lit(1)).isin("0", "5")
    return suggest_categories(products_df, is_holdout).reported(
        "category_inference", target
    )


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(SalesData.in_folder(spark, data_dir).clean_lines())


def monthly_profit_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = CUTOFF.year,
    target: Schema | None = None,
) -> DataFrame:
    """Forecast monthly profit per category for ``year`` from earlier years, alongside actuals."""
    lines_df = SalesData.in_folder(spark, data_dir).categorised_lines()
    return forecast_profit(lines_df, year).reported("profit_forecast", target)
