"""Tests for incremental updates to stored tables. All customers and files are synthetic."""

from __future__ import annotations

import pytest

from salesmart import customer_lookup
from salesmart.plans import lookups
from salesmart.plans.partitions import refresh_years, store_by_year
from salesmart.sales import enrichment
from salesmart.sales.orders import LINE_COLUMNS, parse_order_lines
from salesmart.session import settings
from salesmart.sources.specs import CUSTOMERS
from salesmart.storage.release import Release, overwrite
from tests.files import make_customer_file, land_files
from tests.support import bag, collect_by_key


def test_workbook_merge_is_idempotent_and_keeps_most_complete_record(
    make, tables, tmp_path
):
    existing_df = make.customers(
        {}, {"customer_id": "THIN", "phone": None}, {"customer_id": "ABSENT"}
    )
    lookups.store_customers(tables, customer_lookup(existing_df))
    extract = make_customer_file(
        ["c1", "Aa"], ["THIN", *["full"] * 10], ["NEW"], [None, "No Id"]
    )
    landing_dir = land_files(
        tmp_path / "landed", CUSTOMERS, {"a.xlsx": extract, "b.xlsx": extract[:50]}
    )
    for _ in range(2):
        merged_df = lookups.merge_customer_workbooks(tables, landing_dir)
        columns = (
            "customer_id",
            "customer_name",
            "source_record_count",
            "merge_action",
        )
        assert set(bag(merged_df, *columns)) == {
            ("C1", "Mira Talven", 2, "UNCHANGED"),
            ("THIN", "full", 2, "UPDATED"),
            ("NEW", "Unknown", 1, "INSERTED"),
            ("ABSENT", "Mira Talven", 1, "UNCHANGED"),
        }
    assert bag(tables.read(lookups.QUARANTINE.name), "customer_name") == {("No Id",): 1}
    rejection_reasons = collect_by_key(
        tables.read(lookups.RECEIPTS.name), "source_file", "refusal"
    )
    assert rejection_reasons == {"a.xlsx": None, "b.xlsx": "DAMAGED_WORKBOOK"}


def test_merges_new_content_with_reused_file_name(make, tables, tmp_path):
    lookups.store_customers(tables, customer_lookup(make.customers({})))
    for customer_id in ("C2", "C3"):
        landing_dir = land_files(
            tmp_path, CUSTOMERS, {"Customer.xlsx": make_customer_file([customer_id])}
        )
        lookups.merge_customer_workbooks(tables, landing_dir)
    rerun_df = lookups.merge_customer_workbooks(tables, landing_dir)
    assert collect_by_key(rerun_df, "customer_id", "source_record_count") == {
        "C1": 1,
        "C2": 1,
        "C3": 1,
    }


def test_refresh_years_does_not_rewrite_other_partitions(spark, make, tmp_path):
    def make_lines(year_by_row_id: dict[int, int]):
        rows = [
            {"row_id": n, "order_date": f"1/1/{year}"}
            for n, year in year_by_row_id.items()
        ]
        return parse_order_lines(make.orders(*rows))

    def get_partition_mtimes(year: int) -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in table_path.glob(f"order_year={year}/*")
        }

    table_path = tmp_path / "by_year"
    store_by_year(make_lines({1: 2021, 2: 2022}), str(table_path))
    original_mtimes = get_partition_mtimes(2021)
    for _ in range(2):
        assert refresh_years(make_lines({3: 2022, 4: 2024}), str(table_path)) == [
            2022,
            2024,
        ]
        stored_years = collect_by_key(
            spark.read.parquet(str(table_path)), "row_id", "order_year"
        )
        assert stored_years == {1: 2021, 2: 2022, 3: 2022, 4: 2024}
    assert refresh_years(make_lines({}), str(table_path)) == []
    assert original_mtimes and get_partition_mtimes(2021) == original_mtimes


@pytest.fixture
def lookup_joins(spark, monkeypatch):
    """Capture the physical plan of each lookup join, with automatic broadcasting disabled."""
    plans = []

    def join_and_record_plan(df, lookup, key, original_join=enrichment.lookup_join):
        joined_df = original_join(df, lookup, key)
        plans.append(joined_df._jdf.queryExecution().sparkPlan().toString())
        return joined_df

    monkeypatch.setattr(enrichment, "lookup_join", join_and_record_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def test_from_one_run_is_false_for_missing_or_overwritten_table(spark, tables):
    release = Release(tables)
    release.stage("lines", spark.range(1))
    release.stage("lookup", spark.range(1))
    release.publish()
    assert Release(tables).from_one_run("lines", "lookup")
    assert not Release(tables).from_one_run("lines", "absent")
    overwrite(tables, "lookup", spark.range(2))
    assert not Release(tables).from_one_run("lines", "lookup")
