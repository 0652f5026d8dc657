"""Batch job dry runs that read raw Parquet, return a result and write only to scratch space."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numbers import money_sum
from salesmart.operators.checks import CheckFailed, labelled_union
from salesmart.plans.partitions import refresh_years, store_by_year
from salesmart.plans.replay import replay_quarantine
from salesmart.sales.data import SalesData
from salesmart.sales.products import clean_product_records
from salesmart.sales.profit import compare_reports
from salesmart.session import run_concurrently
from salesmart.storage.catalog import Schema
from salesmart.storage.release import Release, overwrite
from salesmart.storage.scratch import materialize, create_scratch_folder

# Cutoff timestamps that the dry runs use to split the history into existing and new data.
EARLIER_RUN_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
LAST_REFRESH_AT = datetime(2024, 2, 1, tzinfo=timezone.utc)


def year_partition_refresh(
    spark: SparkSession, data_dir: str, last_refresh_at: datetime = LAST_REFRESH_AT
) -> DataFrame:
    """Write older lines partitioned by year, upsert newer lines, and summarise each partition."""
    lines = SalesData.in_folder(spark, data_dir).enriched_lines("ingested_at")
    is_new = F.col("ingested_at") >= F.lit(last_refresh_at)
    location = f"{create_scratch_folder(spark, 'by_year')}/order_enriched"
    new_lines, _ = run_concurrently(
        spark,
        partial(materialize, lines.filter(is_new).drop("ingested_at"), "new_lines"),
        partial(store_by_year, lines.filter(~is_new).drop("ingested_at"), location),
    )
    rewritten_years = refresh_years(new_lines, location)
    new_line_counts = new_lines.groupBy("order_year").agg(
        F.count("*").alias("new_line_count")
    )
    return (
        spark.read.schema(new_lines.schema)
        .parquet(location)
        .groupBy("order_year")
        .agg(
            F.count("*").alias("line_count"), money_sum("profit").alias("total_profit")
        )
        .join(new_line_counts, "order_year", "left")
        .fillna({"new_line_count": 0})
        .withColumn("rewritten", F.col("order_year").isin(rewritten_years))
    )
