"""CLI tests that run jobs in sequence against shared schemas. The input files are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from salesmart.cli import main
from salesmart.sources.specs import CUSTOMERS, ORDERS, PRODUCTS
from tests.files import (
    make_customer_file,
    land_files,
    make_order_file,
    make_product_file,
)
from tests.rows import table
from tests.support import bag


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landed")
    land_files(
        landing_dir, CUSTOMERS, {"a.xlsx": make_customer_file(["C1", "Mira Talven"])}
    )
    land_files(landing_dir, PRODUCTS, {"a.csv": make_product_file(["P1", "Garden"])})
    invalid_line = {"row_id": 3, "quantity": 0}
    return land_files(
        landing_dir,
        ORDERS,
        {"a.json": make_order_file({}, {"row_id": 2}, invalid_line)},
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory, landed):
    """Ingest the landed files, build the tables and return a function that runs a CLI job."""
    location = tmp_path_factory.mktemp("schemas")
    common_args = (
        "--raw-schema",
        "cli_raw",
        "--sales-schema",
        "spark_catalog.cli",
        "--location",
    )

    def run_job(*args) -> int:
        return main([str(arg) for arg in (*args, *common_args, location)], spark)

    assert run_job("ingest", landed) == run_job("build", "--lookup-size", "small") == 0
    return run_job


def test_nightly_prints_reports(run, landed, capsys):
    assert run("nightly", landed) == 0
    assert "|C1         |Mira Talven  |25.00" in capsys.readouterr().out


def test_failed_check_returns_exit_code_one(run, landed, tmp_path, caplog):
    assert run("check-files", landed) == 0
    land_files(
        tmp_path, PRODUCTS, {"short.csv": make_product_file(header=["Product ID"])}
    )
    assert run("check-files", tmp_path) == 1
    assert "Sub-Category" in caplog.text


def test_setup_is_idempotent(spark, tmp_path):
    options = [
        "--raw-schema=new_raw",
        "--sales-schema=new_sales",
        f"--location={tmp_path}",
    ]
    assert main(["setup", *options], spark) == main(["setup", *options], spark) == 0
    assert spark.catalog.databaseExists("new_raw") and spark.catalog.databaseExists(
        "new_sales"
    )


def test_merge_corrections_updates_reports(spark, run, tmp_path, capsys):
    pq.write_table(table("order_corrections", [{"profit": "1"}]), tmp_path / "feed")
    assert run("merge-corrections", tmp_path / "feed") == run("report") == 0
    assert bag(spark.table("cli.profit_aggregate"), "total_profit") == {
        (Decimal("13.50"),): 1
    }
    assert "|C1         |Mira Talven  |13.50" in capsys.readouterr().out
    assert run("build") == 0


def test_merge_customers_inserts_new_customer_into_lookup(run, tmp_path, capsys):
    land_files(
        tmp_path / "new", CUSTOMERS, {"b.xlsx": make_customer_file(["C2", "Ana Roe"])}
    )
    assert run("merge-customers", tmp_path / "new", "cli_customers") == 0
    assert "INSERTED" in capsys.readouterr().out


def test_replay_quarantine_releases_corrected_line(spark, run, tmp_path):
    pq.write_table(table("order_corrections", [{"row_id": 3}]), tmp_path / "feed")
    assert run("replay-quarantine", tmp_path / "feed", "cli_replay") == 0
    assert bag(spark.table("cli_replay.released_lines"), "row_id", "quantity") == {
        (3, 4): 1
    }
    assert spark.table("cli_replay.remaining_quarantine").isEmpty()


def test_preview_products_does_not_modify_table(spark, run, tmp_path, capsys):
    land_files(tmp_path, PRODUCTS, {"b.csv": make_product_file(["P1", "Tools"])})
    assert run("preview-products", tmp_path) == 0
    assert "CHANGED" in capsys.readouterr().out
    assert bag(spark.table("cli.products_enriched"), "category") == {("Garden",): 1}


def test_stream_matches_joins_orders_and_corrections(spark, run, tmp_path):
    source_dirs = [tmp_path / name for name in ("orders_raw", "order_corrections")]
    for source_dir in source_dirs:
        pq.write_to_dataset(table(source_dir.name, [{}]), source_dir)
    assert run("stream-matches", *source_dirs, "cli_matching") == 0
    assert spark.table("cli_matching.matches").count() == 1


def test_streams_process_available_data_and_stop(spark, run, landed, tmp_path):
    assert run("stream-files", landed, "cli_arrived") == 0
    spark.table("cli_arrived.orders_raw").write.parquet(f"{tmp_path}/inbox")
    assert run("stream-rows", tmp_path / "inbox", "cli_live", "profit") == 0
    aggregate_df = spark.table("cli_live.profit_aggregate")
    assert bag(aggregate_df) == bag(spark.table("cli.profit_aggregate"))


def test_ingest_bulk_overwrites_raw_table(spark, run, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        make_product_file(["P7", "Tools", "Saws", "Saw", "Sura", "9"])
    )
    assert run("ingest-bulk", tmp_path, "products", "--strict") == 0
    assert bag(spark.table("cli_raw.products_raw"), "product_id") == {("P7",): 1}


def test_ingest_bulk_reads_multiline_json_array_only_with_flag(spark, run, tmp_path):
    (tmp_path / "feed.json").write_bytes(make_order_file({"row_id": 8}, {"row_id": 9}))
    assert run("ingest-bulk", tmp_path, "orders", "--strict", "--multi-line") == 0
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        run("ingest-bulk", tmp_path, "orders", "--strict")
    assert bag(spark.table("cli_raw.orders_raw"), "row_id") == {(8,): 1, (9,): 1}


def test_refresh_lookups_restates_published_tables(spark, run, tmp_path, capsys):
    land_files(tmp_path, CUSTOMERS, {"a.xlsx": make_customer_file(["C1", "Mira Roe"])})
    land_files(tmp_path, PRODUCTS, {"a.csv": make_product_file(["P1", "Garden"])})
    assert run("refresh-lookups", tmp_path) == 0
    assert "CHANGED" in capsys.readouterr().out
    assert bag(spark.table("cli.order_enriched"), "customer_name") == {("Mira Roe",): 2}


def test_query_writes_parquet_output(run, sample_dir, tmp_path):
    assert run("query", sample_dir, "profit_by_year", "--output", tmp_path / "out") == 0
    assert pq.read_table(tmp_path / "out").column_names == [
        "order_year",
        "total_profit",
    ]
