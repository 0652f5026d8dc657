"""Tests for query plan scalability: pruning, broadcast size limits and skew handling."""

from __future__ import annotations

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart import SalesData, enrich_lines
from salesmart.analytics.products import rollup_profit
from salesmart.operators.broadcasts import LIMIT_SETTING, sized_lookup
from salesmart.operators.dedup import find_duplicate_integer_keys
from salesmart.operators.joins import lookup_join
from salesmart.operators.salting import CountedLookup
from salesmart.operators.screening import KeyBloomFilter
from salesmart.plans.partitions import refresh_years, store_by_year
from salesmart.quality import audits
from salesmart.queries import QUERIES
from salesmart.session import settings
from salesmart.storage.keyed import Batch, KeyedTable
from salesmart.storage.scratch import materialize
from salesmart.streaming.corrections import join_corrections_in_window
from tests.support import bag, get_final_plan

# Thresholds scaled to the test data so that lookups are shuffled and AQE detects skew.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.fixture
def hot_lines(spark):
    """Return skewed clean lines: one customer has a third of the rows, one product another third."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS row_id",
        "md5(string(id)) AS order_id",
        "current_date() AS order_date",
        "current_date() AS ship_date",
        "'Ground' AS ship_mode",
        "concat('C', IF(id % 3 = 0, 1, id)) AS customer_id",
        "concat('P', IF(id % 3 = 1, 1, id)) AS product_id",
        *[
            f"1 AS {name}"
            for name in ("quantity", "price", "discount", "profit", "order_year")
        ],
    )


def scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_enrichment_uses_skew_joins_for_hot_customers_and_products(
    spark, sample_dir, hot_lines
):
    data = SalesData.in_folder(spark, sample_dir)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        enriched_df = enrich_lines(hot_lines, data.customers, data.products, "large")
        assert get_final_plan(enriched_df).count("SortMergeJoin(skew=true)") == 2


def test_lookup_join_handles_skew_when_plain_join_does_not(spark, hot_lines):
    lookup_df = hot_lines.groupBy("customer_id").agg(F.max("row_id").alias("latest"))

    def get_aggregate_plan(joined_df) -> str:
        return get_final_plan(
            joined_df.groupBy("customer_id").agg(F.max("latest"), F.max("order_id"))
        )

    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert "skew=true" not in get_aggregate_plan(
            hot_lines.join(lookup_df, "customer_id", "left")
        )
        assert "skew=true" in get_aggregate_plan(
            lookup_join(hot_lines, lookup_df, "customer_id")
        )


@pytest.mark.parametrize(
    ("how", "rows", "matches"), [("left", 90_000, 30_002), ("inner", 30_002, 30_002)]
)
def test_salted_join_distributes_duplicate_rows_and_null_keys_without_aqe(
    spark, how, rows, matches
):
    ids_df = spark.range(0, 90_000, 1, 20).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN greatest(id, 4) END AS id"
    )
    no_aqe_settings = {
        **CLUSTER_LIKE_SETTINGS,
        LIMIT_SETTING: "0",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_settings):
        joined_df = CountedLookup(find_duplicate_integer_keys(ids_df, "id"), "id").join(
            ids_df, how, flag="repeated"
        )
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count("repeated")
        )
        _, row_counts, match_counts = zip(*partition_counts_df.collect())
    assert (sum(row_counts), sum(match_counts)) == (rows, matches)
    assert max(row_counts) < 10_000


def test_salted_join_returns_same_rows_after_shuffle_file_loss(spark):
    df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id AS line", "IF(id % 2 = 0, -1, id) AS id"
    )
    with settings(spark, {**CLUSTER_LIKE_SETTINGS, LIMIT_SETTING: "0"}):
        joined_df = CountedLookup(find_duplicate_integer_keys(df, "id"), "id").join(
            df, flag="repeated"
        )
        expected = sorted(joined_df.collect())
        env = spark.sparkContext._jsc.sc().env()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        assert sorted(joined_df.collect()) == expected and len(expected) == 30_000


@pytest.mark.parametrize(
    "payload", ["repeat('x', 1000)", "struct(array(repeat('x', 1000)))"]
)
@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("200000", True), ("50000", False)]
)
def test_broadcast_limit_applies_to_lookup_declared_small(
    spark, payload, limit, is_broadcast
):
    lookup_df = spark.range(100).selectExpr("id", f"{payload} AS payload")
    with settings(spark, {LIMIT_SETTING: limit}):
        joined_df = lookup_join(
            spark.range(1000), sized_lookup(lookup_df, "small"), "id"
        )
    assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast


def test_duplicate_detection_scans_and_shuffles_only_row_id(spark, sample_dir):
    plan = get_final_plan(QUERIES["orders_clean"](spark, sample_dir))
    assert min(scanned_columns(plan), key=len) == {"row_id"}
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(quantity,1\)", plan)


def test_report_prunes_unused_lookup_columns(spark, sample_dir):
    plan = get_final_plan(QUERIES["profit_by_year_category"](spark, sample_dir))
    assert {"product_id", "category"} in scanned_columns(plan)
    assert "customers_raw" not in plan and "Expand" not in plan


def test_order_profile_scans_each_key_column_separately(spark, sample_dir):
    scans = scanned_columns(
        get_final_plan(QUERIES["order_source_profile"](spark, sample_dir))
    )
    assert [len(columns) for columns in scans].count(1) == len(scans) - 1


def test_top_customers_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_final_plan(QUERIES["top_and_bottom_customers"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("history", [1_000, 10_000])
def test_batch_reads_and_rewrites_only_affected_partitions(spark, tables, history):
    def list_data_files() -> set[Path]:
        return set(Path(tables.location).glob("t__blue/*/*.parquet"))

    table = KeyedTable.by_serial("t", "id")
    initial_batch = Batch(tables)
    initial_batch.replace(table, spark.range(history))
    initial_batch.publish()
    files_before = list_data_files()
    batch = Batch(tables)
    min_max_keys_df = spark.range(0, history, history - 1)
    pruned_df = batch.near(table, min_max_keys_df)
    assert pruned_df.count() == 400 and re.search(
        r"PartitionFilters: \[key_block", get_final_plan(pruned_df)
    )
    batch.upsert(table, min_max_keys_df)
    batch.publish()
    assert len({path.parent for path in files_before ^ list_data_files()}) == 2
    assert tables.read("t").count() == history


@pytest.fixture
def no_broadcasts(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", LIMIT_SETTING: "0"}
    ):
        yield


def test_category_report_aggregates_before_product_join(
    spark, sample_dir, no_broadcasts
):
    plan = get_final_plan(QUERIES["profit_by_year_category"](spark, sample_dir))
    join_subplan = plan.partition("SortMergeJoin [product_id")[2]
    assert re.search(
        r"\[order_year#\d+, product_id#\d+\], functions=\[partial_sum", join_subplan
    )


def test_stage_audit_joins_products_once(spark, sample_dir, no_broadcasts, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(get_final_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(audits, "materialize", capture_plan_and_materialize)
    plans.append(get_final_plan(QUERIES["stage_reconciliation"](spark, sample_dir)))
    assert "".join(plans).count("Join [product_id") == 1


def test_bloom_filter_is_applied_before_row_id_join(spark, sample_dir, no_broadcasts):
    plan = get_final_plan(QUERIES["orders_clean"](spark, sample_dir))
    assert re.search(
        r"(?s)Union.*MergeJoin \[row_id.*partitioning\(row_id.*Filter.*_bits", plan
    )
    bloom_filter = KeyBloomFilter(spark.range(0, 50_000, 50), "id", 1000)
    candidates_df, unmatched_df = bloom_filter.split(spark.range(50_000))
    assert unmatched_df.filter("id % 50 = 0").isEmpty()
    assert 50_000 - unmatched_df.count() == candidates_df.count() < 2000


@pytest.mark.parametrize("hot_id", [3, 1700])
def test_corrections_join_handles_skew_on_any_row_id(spark, hot_id):
    ingested_at_expr = "timestamp_seconds(id * 7) AS ingested_at"
    loads_df = spark.range(2000).selectExpr("id AS row_id", ingested_at_expr)
    corrections_df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS row_id",
        ingested_at_expr,
        "id AS correction_id",
        "false AS is_cancelled",
    )
    with settings(spark, {**CLUSTER_LIKE_SETTINGS, LIMIT_SETTING: "0"}):
        assert "skew=true" in get_final_plan(
            join_corrections_in_window(
                loads_df, corrections_df, timedelta(1), timedelta(14)
            )
        )


def test_rollup_handles_skew_without_expanding_customers_per_level(spark):
    levels = ("order_year", "product_category", "product_sub_category")
    lines_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "int(id % 2) AS order_year",
        "string(id % 5) AS product_category",
        "string(id % 7) AS product_sub_category",
        "string(IF(id % 3 = 0, 1, id DIV 11)) AS customer_id",
        "decimal(id) AS price",
        "decimal(-id) AS profit",
    )
    measures = (
        F.count("*"),
        F.count_distinct("customer_id"),
        F.sum("price"),
        F.sum("profit"),
    )
    expected = bag(lines_df.rollup(*levels).agg(*measures))
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        rollup_df = rollup_profit(lines_df).drop("depth")
        plan = get_final_plan(rollup_df)
        assert bag(rollup_df) == expected
    assert "skewed" in plan and not re.search("Expand .*customer_id", plan)


def test_year_partitioned_writes_distribute_input_split_across_tasks(spark, tmp_path):
    def get_max_rows_per_file() -> int:
        rows_per_file_df = (
            spark.read.parquet(table_path).groupBy(F.input_file_name()).count()
        )
        return rows_per_file_df.agg(F.max("count")).first()[0]

    table_path = str(tmp_path / "by_year")
    lines_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS row_id", "2024 AS order_year"
    )
    small_partition_settings = {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(spark, small_partition_settings):
        store_by_year(lines_df.filter("row_id < 10000"), table_path)
        assert get_max_rows_per_file() < 2500
        refresh_years(lines_df.filter("row_id >= 10000"), table_path)
        assert get_max_rows_per_file() < 2500
    assert spark.read.parquet(table_path).count() == 20_000
