"""Cross-table audits: key integrity, stage reconciliation and join fan-out from raw lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import count_sum, money_sum
from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.checks import (
    CheckFailed,
    control_totals,
    key_report,
    labelled_union,
    find_key_violations,
)
from salesmart.operators.joins import lookup_join
from salesmart.operators.rules import split_valid
from salesmart.sales.data import SalesData
from salesmart.sales.enrichment import Lookups
from salesmart.sales.orders import select_line_keys
from salesmart.sales.products import clean_product_records
from salesmart.sales.profit import AGGREGATE_KEY, aggregate_enriched
from salesmart.session import run_concurrently
from salesmart.sources.specs import ORDERS
from salesmart.storage.scratch import materialize

# Maps each comparison to its source stage and the stages summed to form its target.
_COMPARISONS = {
    "split": ("raw", ("clean", "quarantine")),
    "enrich": ("clean", ("enriched",)),
    "aggregate": ("enriched", ("aggregate",)),
    "end_to_end": ("raw", ("aggregate",)),
}


def audit_keys(data: SalesData) -> DataFrame:
    """Report null and duplicate keys for each table, before and after deduplication."""
    lines = select_line_keys(data.orders_raw)
    key_checks = [
        ("customers_raw", data.customer_records(), ["customer_id"]),
        ("products_raw", clean_product_records(data.products_raw), ["product_id"]),
        ("orders_raw", lines, ["row_id"]),
        ("orders_raw", lines, ["order_id", "product_id"]),
        ("customers_enriched", data.customers, ["customer_id"]),
        ("products_enriched", data.products, ["product_id"]),
    ]
    reports = {
        f"{name}.{'+'.join(key)}": key_report(df, key) for name, df, key in key_checks
    }
    return labelled_union("key_name", reports)


def key_violations(data: SalesData) -> DataFrame:
    """Return the ids that violate each raw table's key constraint, with their row counts."""
    tables = {
        "customers_raw": (data.customer_records(), "customer_id"),
        "products_raw": (clean_product_records(data.products_raw), "product_id"),
        "orders_raw": (select_line_keys(data.orders_raw), "row_id"),
    }
    violations = {
        f"{name}.{key}": find_key_violations(df, key).select(
            F.col(key).cast("string").alias("key_value"), "row_count", "fault"
        )
        for name, (df, key) in tables.items()
    }
    return labelled_union("key_name", violations)


def resent_files(files: DataFrame) -> DataFrame:
    """Return duplicate files that landed under a different name, each paired with its original.

    ``files`` must have ``file_name``, ``landed_at`` and ``content``. Content is hashed first to
    avoid shuffling it.
    """
    digest = F.sha2(F.col("content").cast("binary"), 256).alias("digest")
    digests = materialize(files.select("file_name", "landed_at", digest), "digests")
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("landed_at", "file_name")).alias("first"),
            F.count("*").alias("files"),
        )
        .filter("files > 1")
    )
    return (
        lookup_join(digests, originals, "digest", "inner")
        .filter("file_name <> first.file_name")
        .selectExpr(
            "file_name",
            "landed_at",
            "first.file_name AS first_file_name",
            "first.landed_at AS first_landed_at",
        )
    )


def reconcile_stages(data: SalesData) -> DataFrame:
    """Reconcile line counts and profit between stages, measuring each stage independently."""
    required_cols = ("order_year", "customer_id", "product_id", "profit", "is_valid")
    validated, lookups = run_concurrently(
        data.orders_raw.sparkSession,
        lambda: materialize(data.checked_lines().select(*required_cols), "checked"),
        lambda: Lookups(data.customer_names, data.products),
    )
    clean, quarantine = split_valid(validated)
    enriched = lookups.with_product(lookups.with_customer(clean))
    enriched = materialize(
        enriched.select(*AGGREGATE_KEY, "customer_name", "profit"), "enriched"
    )
    aggregate = aggregate_enriched(enriched)
    stage_totals = {
        "raw": control_totals(ORDERS.conform(data.orders_raw), "profit"),
        "clean": control_totals(clean, "profit"),
        "quarantine": control_totals(quarantine, "profit"),
        "enriched": control_totals(enriched, "profit"),
        "aggregate": control_totals(
            aggregate, "total_profit", weight="order_line_count"
        ),
    }
    comparison_structs = [
        f"struct('{comparison}' AS comparison, '{stage}' AS member, {stage == source} AS is_source)"
        for comparison, (source, targets) in _COMPARISONS.items()
        for stage in (source, *targets)
    ]
    is_source = F.col("is_source")
    return (
        labelled_union("stage", stage_totals)
        .selectExpr("*", f"inline(array({', '.join(comparison_structs)}))")
        .filter("member = stage")
        .groupBy("comparison")
        .agg(
            count_sum("row_count", is_source).alias("source_lines"),
            count_sum("row_count", ~is_source).alias("target_lines"),
            money_sum("total_profit", is_source).alias("source_profit"),
            money_sum("total_profit", ~is_source).alias("target_profit"),
        )
        .selectExpr(
            "*",
            "source_lines = target_lines AS lines_match",
            "source_profit = target_profit AS profit_match",
        )
    )


def require_reconciled(
    reconciliation: DataFrame,
    comparisons: tuple[str, ...] = ("split", "enrich", "aggregate"),
) -> None:
    """Raise ``CheckFailed`` with the source and target totals if any of ``comparisons`` fails."""
    for row in reconciliation.filter(F.col("comparison").isin(*comparisons)).collect():
        if not (row.lines_match and row.profit_match):
            raise CheckFailed(
                "PROFIT_TOTAL" if row.lines_match else "ROW_COUNT",
                f"Stage '{row.comparison}' does not reconcile: "
                f"source={row.source_lines} lines with profit {row.source_profit}, "
                f"target={row.target_lines} lines with profit {row.target_profit}",
            )


def measure_fanout(
    lines: DataFrame, customer_records: DataFrame, product_records: DataFrame
) -> DataFrame:
    """Measure how join fan-out would inflate line counts and profit, without the full join."""
    for key, records in (
        ("customer_id", customer_records),
        ("product_id", product_records),
    ):
        key_counts = records.groupBy(key).agg(F.count("*").alias(f"{key}_rows"))
        lines = lookup_join(lines, sized_lookup(key_counts), key)
    totals_by_fanout = lines.groupBy(
        F.coalesce("customer_id_rows", F.lit(1)).alias("customers"),
        F.coalesce("product_id_rows", F.lit(1)).alias("products"),
    ).agg(F.count("*").alias("lines"), F.sum("profit").alias("profit"))
    metrics = [
        F.struct(
            F.lit(lookup_name).alias("lookup"),
            count_sum("lines").alias("line_count"),
            money_sum("profit").alias("true_profit"),
            count_sum("lines", factor > 1).alias("multiplied_lines"),
            F.zeroifnull(F.max(factor)).alias("max_factor"),
            count_sum(F.col("lines") * factor).alias("joined_rows"),
            money_sum(F.col("profit") * factor).alias("joined_profit"),
        )
        for lookup_name, factor in (
            ("customers", F.col("customers")),
            ("products", F.col("products")),
            ("both", F.col("customers") * F.col("products")),
        )
    ]
    return totals_by_fanout.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
