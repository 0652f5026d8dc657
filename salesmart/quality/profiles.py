"""Profile the raw tables to identify data quality issues before downstream processing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import text
from salesmart.functions.numbers import count_sum, money_sum
from salesmart.sales.data import SalesData
from salesmart.sales.orders import select_line_keys
from salesmart.sales.products import clean_product_records
from salesmart.sources.specs import CUSTOMERS


def profile_customers(raw_df: DataFrame) -> DataFrame:
    """Return a single row of counts for known data quality issues in the customer extract."""
    records = CUSTOMERS.conform(raw_df).select(
        [text.trim_spaces(c).alias(c) for c in CUSTOMERS.columns]
    )
    issue_conditions = {
        "missing_ids": ~text.is_non_empty("customer_id"),
        "missing_names": ~text.is_non_empty("customer_name"),
        "names_with_digits": F.col("customer_name").rlike("[0-9]"),
        "error_phones": F.col("phone") == "#ERROR!",
        "short_postal_codes": text.matches_fully("postal_code", r"[0-9]{1,4}(\.0)?"),
        "malformed_emails": text.is_non_empty("email")
        & ~text.matches_fully("email", text.EMAIL_PATTERN),
    }
    return records.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(text.null_if_in(F.upper("customer_id"), [""])).alias(
            "distinct_ids"
        ),
        *[
            F.count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
    )


def profile_products(raw_df: DataFrame) -> DataFrame:
    """Return a single-row profile of duplicate product ids and their conflicting attributes."""
    attributes = {
        "name_conflicts": "product_name",
        "category_conflicts": "category",
        "sub_category_conflicts": "sub_category",
        "state_conflicts": "state",
        "price_conflicts": "unit_price",
    }
    conflict_flags = [
        (F.min(c) < F.max(c)).alias(name) for name, c in attributes.items()
    ]
    stats_by_id = (
        clean_product_records(raw_df)
        .groupBy("product_id")
        .agg(F.count("*").alias("records"), *conflict_flags)
    )
    has_id = text.is_non_empty("product_id")
    record_count = F.col("records")
    return stats_by_id.agg(
        count_sum(record_count).alias("row_count"),
        count_sum(record_count, ~has_id).alias("missing_ids"),
        F.count_if(has_id).alias("distinct_ids"),
        F.count_if(has_id & (record_count > 1)).alias("repeated_ids"),
        count_sum(record_count - 1, has_id).alias("surplus_records"),
        *[F.count_if(has_id & F.col(name)).alias(name) for name in attributes],
    )


def profile_orders(data: SalesData) -> DataFrame:
    """Return a single-row profile of order keys, value ranges, profit and lookup coverage.

    Includes all typed lines, valid or not. Each key is counted from its own column, and only
    distinct ids are joined to the lookups.
    """
    keys = select_line_keys(data.orders_raw)
    key_counts = [
        keys.selectExpr(
            "count(*) AS row_count", "count(DISTINCT row_id) AS distinct_row_ids"
        ),
        keys.selectExpr("count(DISTINCT nullif(order_id, '')) AS distinct_order_ids"),
    ]
    value_metrics = data.typed_lines().agg(
        F.count_if(F.col("price") < 0).alias("negative_prices"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_quantities"),
        F.count_if(~F.col("discount").between(0, 1)).alias("discounts_out_of_range"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias(
            "shipped_before_ordered"
        ),
        F.min("order_year").alias("first_year"),
        F.max("order_year").alias("last_year"),
        money_sum("profit").alias("total_profit"),
    )
    product_metrics = _count_unmatched_keys(keys, data.products, "product")
    return _combine_metrics(
        [
            *key_counts,
            value_metrics,
            product_metrics,
            _count_unmatched_keys(keys, data.customers, "customer"),
        ]
    )


def _count_unmatched_keys(keys: DataFrame, lookup: DataFrame, entity: str) -> DataFrame:
    join_key = f"{entity}_id"
    line_counts = keys.groupBy(join_key).agg(F.count("*").alias("lines"))
    return line_counts.join(lookup, join_key, "left_anti").agg(
        F.count_if(text.is_non_empty(join_key)).alias(f"unlisted_{entity}_ids"),
        count_sum("lines", text.is_non_empty(join_key)).alias(
            f"unlisted_{entity}_lines"
        ),
    )


def _combine_metrics(metric_dfs: Sequence[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames into one row containing all their columns."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and exact cardinality.

    String columns also get blank count, padded count and maximum length. The table is scanned once.
    Grouping by (column, value) first distributes the counting, so no single task processes a whole
    column or all rows of a frequent value.
    """
    string_df = df.select([F.col(name).cast("string") for name in columns])
    value_counts = (
        string_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    # Emit a row for every column even when the table is empty.
    names_df = df.sparkSession.range(0, 1, 1, 1).select(F.explode(F.lit(list(columns))))
    value_counts = value_counts.unionByName(
        names_df.toDF("column_name"), allowMissingColumns=True
    )

    value, trimmed = F.col("value"), F.trim("value")
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return value_counts.groupBy("column_name").agg(
        count_sum("rows").alias("row_count"),
        count_sum("rows", value.isNull()).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.when(is_string, count_sum("rows", trimmed == "")).alias("blank_count"),
        F.when(
            is_string, count_sum("rows", (trimmed != "") & (trimmed != value))
        ).alias("padded_count"),
        F.when(is_string, F.zeroifnull(F.max(F.length(value)))).alias("max_length"),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return all key values with at least ``min_share`` of the rows, and none with under half that.

    Builds one frequent-items sketch per column in a single scan. A sketch with m counters has a
    maximum error of 3.5 / m of the rows. It is sized to keep the error below 25% of ``min_share``,
    and the reporting threshold is 75% of ``min_share``. Nulls are counted as the empty string.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = []
    for name in columns:
        value = F.coalesce(text.normalize_business_key(name), F.lit(""))
        sketch = F.call_function(
            "approx_top_k", value, F.lit(top_k), F.lit(num_counters)
        )
        sketches.append(sketch.alias(name))
    return (
        df.agg(F.count("*").alias("all_rows"), *sketches)
        .unpivot("all_rows", list(columns), "key_name", "leaders")
        .select(
            "all_rows",
            "key_name",
            F.inline("leaders").alias("key_value", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("all_rows"))
        .drop("all_rows")
    )
