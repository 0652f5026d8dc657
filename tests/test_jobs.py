"""Tests for the ingestion, build and publish jobs. All files and customers are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from salesmart import CustomerPolicy, SalesData
from salesmart.plans import lookups
from salesmart.plans.ingestion import (
    describe_raw_tables,
    ingest_sources,
    get_rejected_files,
)
from salesmart.plans.nightly import run_nightly_pipeline
from salesmart.sources.specs import CUSTOMERS, ORDERS, PRODUCTS
from salesmart.storage.release import Release, overwrite
from tests.files import (
    make_customer_file,
    land_files,
    make_order_file,
    make_product_file,
)
from tests.support import bag, collect_by_key, with_failing_task


@pytest.fixture
def source_folder(tmp_path) -> str:
    landing_dir = tmp_path / "landed"
    land_files(
        landing_dir,
        CUSTOMERS,
        {"a.xlsx": make_customer_file([" c1", "Mira Talven"]), "b.xlsx": b""},
    )
    invalid_file = make_product_file(["P2", "Tools"], header=["Product ID", "Category"])
    land_files(
        landing_dir,
        PRODUCTS,
        {"a.csv": make_product_file(["P1", "Garden"]), "b.csv": invalid_file},
    )
    resent_file = make_order_file({"row_id": 3})
    first_file = make_order_file({}, {"row_id": 2, "product_id": "P2", "profit": -2})
    return land_files(
        landing_dir,
        ORDERS,
        {
            "a.json": first_file,
            "b.json": resent_file,
            "c.json": resent_file,
            "d": b"[]",
        },
    )


def test_ingestion_preserves_source_values_and_is_rerunnable(new_schema, source_folder):
    raw = new_schema("raw")
    summaries = (ingest_sources(source_folder, Release(raw)) for _ in range(2))
    first_run, second_run = [sorted(summary.collect()) for summary in summaries]
    expected_counts = [
        ("customers_raw", 2, 1, 1),
        ("orders_raw", 4, 0, 4),
        ("products_raw", 2, 1, 1),
    ]
    assert (
        [row[:4] for row in first_run]
        == [row[:4] for row in second_run]
        == expected_counts
    )
    assert len({row.run_id for row in first_run + second_run}) == 2
    stored_rows = bag(raw.read("customers_raw"), "customer_id", "source_file", "run_id")
    assert stored_rows == {(" c1", "a.xlsx", second_run[0].run_id): 1}
    rejected_files = collect_by_key(get_rejected_files(raw), "source", "source_file")
    assert rejected_files == {"customers": "b.xlsx", "products": "b.csv"}


def inject_write_failure(table: str, monkeypatch) -> None:
    original_stage = Release.stage

    def stage_or_fail(release, name, df, *layout):
        return original_stage(
            release, name, with_failing_task(df) if name == table else df, *layout
        )

    monkeypatch.setattr(Release, "stage", stage_or_fail)


def test_failed_reload_leaves_all_raw_tables_unchanged(
    new_schema, source_folder, monkeypatch
):
    raw = new_schema("raw")
    ingest_sources(source_folder, Release(raw))
    summary_before = bag(describe_raw_tables(raw))
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        inject_write_failure("orders_raw", patched)
        ingest_sources(source_folder, Release(raw))
    assert bag(describe_raw_tables(raw)) == summary_before
    run_id = ingest_sources(source_folder, Release(raw)).first().run_id
    assert bag(describe_raw_tables(raw), "run_id") == {(run_id,): 3}


def test_failed_full_extract_preserves_existing_table(
    make, new_schema, source_folder, monkeypatch
):
    sales = new_schema()
    overwrite(
        sales, "products", make.products({"product_id": "OLD"}).select("product_id")
    )
    inject_write_failure("products", monkeypatch)
    with pytest.raises(Exception, match="disk full"):
        lookups.replace_products(source_folder, new_schema("raw"), sales, "products")
    assert bag(sales.read("products")) == {("OLD",): 1}


def test_nightly_pipeline_builds_reports_from_source_files(new_schema, source_folder):
    raw = new_schema("raw")
    sales = new_schema(table_format="orc")
    result = run_nightly_pipeline(source_folder, raw, sales, partition_by_year=True)
    assert len(result.row_counts) == 9
    assert (
        collect_by_key(sales.read("run_summary"), "table_name", "row_count")
        == result.row_counts
    )
    assert (
        result.row_counts["orders_clean"],
        result.row_counts["orders_quarantine"],
    ) == (2, 2)
    total_profit = Decimal("10.50")
    assert set(bag(result.reports)) == {
        ("year", 2024, None, None, None, total_profit),
        ("year_category", 2024, "Garden", None, None, Decimal("12.50")),
        ("year_category", 2024, "Unknown", None, None, -2),
        ("customer", None, None, "C1", "Mira Talven", total_profit),
        ("customer_year", 2024, None, "C1", "Mira Talven", total_profit),
    }
    assert bag(sales.read("profit_by_year")) == {(2024, total_profit): 1}


def make_sales_data(make, **options) -> SalesData:
    tables = {
        "orders_raw": make.orders({}, {}),
        "customers_raw": make.customers({}, {"customer_id": None}),
        "products_raw": make.products({}),
    }
    return SalesData(tables.get, **options)


def test_full_extract_overwrites_existing_table(make, new_schema, source_folder):
    raw, sales = new_schema("raw"), new_schema()
    overwrite(
        sales, "products", make.products({"product_id": "GONE"}).select("product_id")
    )
    for _ in range(2):
        stored_df = lookups.replace_products(source_folder, raw, sales, "products")
        assert bag(stored_df, "product_id", "source_record_count") == {("P1", 1): 1}


def test_extract_without_files_writes_empty_table(new_schema, tmp_path):
    landing_dir = land_files(tmp_path / "landed", PRODUCTS, {})
    stored_df = lookups.replace_products(
        landing_dir, new_schema("raw"), new_schema(), "products"
    )
    assert stored_df.isEmpty() and "category_conflict_flag" in stored_df.columns
