"""Profit aggregation and the four standard reports derived from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import MONEY
from salesmart.sales.enrichment import Lookups

AGGREGATE_KEY = (
    "order_year",
    "product_category",
    "product_sub_category",
    "customer_id",
)
AGGREGATE_COLUMNS = (
    *AGGREGATE_KEY,
    "customer_name",
    "total_profit",
    "order_line_count",
)

_REPORT_TOTAL = "CAST(sum(total_profit) AS DECIMAL(29, 2)) AS total_profit"
_REPORT_COLUMNS = ("order_year", "product_category", "customer_id", "customer_name")


def aggregate_enriched(enriched_df: DataFrame) -> DataFrame:
    """Aggregate profit and line count by year, category, sub-category and customer."""
    return enriched_df.groupBy(*AGGREGATE_KEY, "customer_name").agg(*_measures())


def aggregate_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the profit aggregate directly from clean order lines.

    Customer names are joined after grouping, so a high-volume customer's lines are partially
    aggregated within each partition and cannot skew the join.
    """
    aggregate_df = lookups.with_product(lines).groupBy(*AGGREGATE_KEY).agg(*_measures())
    return lookups.with_customer(aggregate_df).select(*AGGREGATE_COLUMNS)


def _measures() -> list[Column]:
    total = F.sum("profit").cast(MONEY)
    return [total.alias("total_profit"), F.count("*").alias("order_line_count")]


def diff_aggregates(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ADDED, REMOVED and CHANGED groups with old and new customer names and measures."""
    value_cols = AGGREGATE_COLUMNS[len(AGGREGATE_KEY) :]
    old_df, new_df = (
        df.select(*AGGREGATE_KEY, F.struct(*value_cols).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    change = "CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
    exprs = [
        f"{side}.{name} AS {side}_{name}"
        for name in value_cols
        for side in ("old", "new")
    ]
    diff_df = old_df.join(new_df, list(AGGREGATE_KEY), "full").filter(
        "old IS DISTINCT FROM new"
    )
    return diff_df.selectExpr(*AGGREGATE_KEY, f"{change} AS change_type", *exprs)


@dataclass(frozen=True)
class Report:
    """Total profit by ``keys``, sorted by key or, if ``highest_first``, by descending profit."""

    name: str
    keys: tuple[str, ...]
    highest_first: bool = False

    @property
    def view(self) -> str:
        return f"profit_by_{self.name}"

    def totals(self, profit_df: DataFrame) -> DataFrame:
        """Compute unsorted totals from any DataFrame with the report keys and ``total_profit``."""
        return profit_df.groupBy(*self.keys).agg(F.expr(_REPORT_TOTAL))

    def sort(self, totals_df: DataFrame) -> DataFrame:
        profit_order = [F.desc("total_profit")] if self.highest_first else []
        return totals_df.orderBy(*profit_order, *self.keys)

    def sql(self, table: str) -> str:
        """Build the SQL query that computes the sorted report from an aggregate table."""
        keys = ", ".join(self.keys)
        order_by = f"total_profit DESC, {keys}" if self.highest_first else keys
        return f"SELECT {keys}, {_REPORT_TOTAL} FROM {table} GROUP BY {keys} ORDER BY {order_by}"


BY_YEAR = Report("year", ("order_year",))
BY_YEAR_CATEGORY = Report("year_category", ("order_year", "product_category"))
BY_CUSTOMER = Report("customer", ("customer_id", "customer_name"), highest_first=True)
BY_CUSTOMER_YEAR = Report(
    "customer_year", ("customer_id", "customer_name", "order_year")
)
REPORTS = (BY_YEAR, BY_YEAR_CATEGORY, BY_CUSTOMER, BY_CUSTOMER_YEAR)


def build_all_reports(aggregate_df: DataFrame) -> DataFrame:
    """Compute all four reports in one scan. Columns that a report does not use are null."""
    name_exprs = []
    for report in REPORTS:
        grouping_bits = "".join(
            "0" if name in report.keys else "1" for name in _REPORT_COLUMNS
        )
        name_exprs.append(F.when(F.grouping_id() == int(grouping_bits, 2), report.name))
    grouped = aggregate_df.groupingSets(
        [report.keys for report in REPORTS], *_REPORT_COLUMNS
    )
    totals_df = grouped.agg(
        F.coalesce(*name_exprs).alias("report"), F.expr(_REPORT_TOTAL)
    )
    return totals_df.select("report", *_REPORT_COLUMNS, "total_profit")


def compare_reports(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``build_all_reports`` results. Profit is null where a group has no lines."""
    before_df = before_df.withColumnRenamed("total_profit", "profit_before")
    after_df = after_df.withColumnRenamed("total_profit", "profit_after")
    agg_exprs = [F.max(name).alias(name) for name in ("profit_before", "profit_after")]
    combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
    return combined_df.groupBy("report", *_REPORT_COLUMNS).agg(*agg_exprs)
