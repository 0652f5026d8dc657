"""Reports for monitoring and triaging quarantined order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date_lenient, utc_date
from salesmart.functions.numbers import count_sum, money_sum, safe_divide
from salesmart.operators.rules import (
    IS_VALID_COLUMN,
    ERROR_REASON_COLUMN,
    reason_codes,
    with_non_inlined_columns,
)
from salesmart.operators.salting import CountedLookup
from salesmart.operators.sampling import sample_per_group
from salesmart.sales import orders
from salesmart.sales.data import SalesData
from salesmart.sources.specs import ORDERS


def summarise_reasons(validated_lines: DataFrame) -> DataFrame:
    """Aggregate rejected row count, profit and share of loaded rows by load month and reason."""
    load_month = F.trunc(utc_date("ingested_at"), "month").alias("load_month")
    monthly_totals = (
        validated_lines.groupBy(load_month, ERROR_REASON_COLUMN)
        .agg(F.count("*").alias("rows"), F.sum("profit").alias("profit"))
        .withColumn("loaded", F.sum("rows").over(Window.partitionBy("load_month")))
    )
    return (
        monthly_totals.withColumn("reason_code", F.explode(reason_codes()))
        .groupBy("load_month", "reason_code")
        .agg(
            F.sum("rows").alias("row_count"),
            count_sum("rows", F.col(ERROR_REASON_COLUMN) == F.col("reason_code")).alias(
                "sole_reason_count"
            ),
            money_sum("profit").alias("held_profit"),
            safe_divide(F.sum("rows"), F.max("loaded")).alias("share_of_load"),
        )
    )


def classify_duplicates(
    parsed_lines: DataFrame, duplicate_ids: CountedLookup
) -> DataFrame:
    """Classify each duplicate row id as a conflict, a redelivery or a duplicate within one load."""
    duplicate_lines = duplicate_ids.join(parsed_lines, "left_semi")
    duplicate_type = (
        F.when(F.col("variant_count") > 1, "CONFLICT")
        .when(F.col("run_count") > 1, "REDELIVERED")
        .otherwise("REPEATED_IN_LOAD")
    )
    return (
        duplicate_lines.groupBy("row_id")
        .agg(
            F.count("*").alias("copy_count"),
            F.count_distinct(F.struct(*ORDERS.columns)).alias("variant_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .withColumn("kind", duplicate_type)
    )


def flag_bad_loads(
    validated_lines: DataFrame,
    baseline_days: int = 28,
    min_rejected: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Compute daily reject rates and flag those above ``factor`` times the trailing baseline."""
    daily_counts = validated_lines.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(~F.col(IS_VALID_COLUMN)).alias("rejected"),
    )
    # Each day contributes to its own counts at age 0 and to later days' baselines at age > 0.
    is_same_day = F.col("age") == 0
    with_baseline = (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("day", "age").alias("load_date"))
        .agg(
            count_sum("rows", is_same_day).alias("row_count"),
            count_sum("rejected", is_same_day).alias("rejected_count"),
            count_sum("rows", ~is_same_day).cast("decimal(18,0)").alias("recent_rows"),
            count_sum("rejected", ~is_same_day)
            .cast("decimal(18,0)")
            .alias("recent_rejected"),
        )
        .filter("row_count > 0")
    )
    exceeds_threshold = F.expr(
        f"rejected_count * recent_rows > {factor} * recent_rejected * row_count"
    )
    return with_baseline.select(
        "load_date",
        "row_count",
        "rejected_count",
        safe_divide("rejected_count", "row_count").alias("reject_rate"),
        safe_divide("recent_rejected", "recent_rows").alias("baseline_rate"),
        (exceeds_threshold & (F.col("rejected_count") >= min_rejected)).alias(
            "is_alert"
        ),
    )


def sample_by_reason(
    rejected_lines: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejected lines for each reason code."""
    output_columns = (
        "row_id",
        "order_id",
        "customer_id",
        "product_id",
        "profit",
        ERROR_REASON_COLUMN,
    )
    exploded = rejected_lines.select(
        F.explode(reason_codes()).alias("reason_code"), *output_columns
    )
    return sample_per_group(exploded, "reason_code", sample_size, seed)


def recover_dates(data: SalesData) -> DataFrame:
    """Return rejected lines that pass validation after lenient date parsing.

    The output has the clean table's columns plus the raw date strings for manual review.
    ``is_ambiguous`` flags lines where one date can only be parsed month-first, while the other
    was parsed day-first but would give a different date if parsed month-first.
    """
    raw_date_columns = {f"written_{name}": F.col(name) for name in orders.DATES}
    raw = ORDERS.conform(data.orders_raw).withColumns(raw_date_columns)
    parsed_lines = orders.parse_order_lines(
        raw, list(raw_date_columns), data.date_formats
    )
    null_date_lines = parsed_lines.filter("order_date IS NULL OR ship_date IS NULL")
    lenient_dates = {
        name: F.coalesce(name, parse_date_lenient(f"written_{name}"))
        for name in orders.DATES
    }
    reparsed = with_non_inlined_columns(null_date_lines, lenient_dates).withColumn(
        "order_year", F.year("order_date")
    )
    recovered = orders.filter_valid_lines(reparsed, data.repeated_row_ids)
    is_ambiguous = _has_mixed_date_formats(*orders.DATES) | _has_mixed_date_formats(
        *reversed(orders.DATES)
    )
    return recovered.select(
        *orders.LINE_COLUMNS, *raw_date_columns, is_ambiguous.alias("is_ambiguous")
    )


def _has_mixed_date_formats(date_col: str, other_col: str) -> Column:
    leading_number = F.substring_index(f"written_{date_col}", "/", 1).try_cast("int")
    is_month_first = (leading_number != F.day(date_col)).eqNullSafe(True)
    return is_month_first & (
        parse_date_lenient(f"written_{other_col}", month_first=True) != F.col(other_col)
    )
