"""Tests that streaming jobs match their batch equivalents across failures and restarts."""

from __future__ import annotations
from itertools import count, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from salesmart.sales.orders import parse_order_lines
from salesmart.session import ROCKSDB_STATE_SETTINGS, settings
from salesmart.sources.extracts import stream_landed_files
from salesmart.sources.specs import ORDERS
from salesmart.storage.catalog import Schema
from salesmart.storage.keyed import Batch, KeyedTable
from salesmart.streaming import corrections, orders, products
from tests.files import land_files, make_order_file
from tests.rows import timestamp_at_day, make_edge_case_tables, table
from tests.support import Stopped, assert_same_rows, bag, collect_by_key, sql_result


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a runner that fails a stream just before or after its next micro-batch commit."""
    commit = Batch.publish

    def run(writer, after: bool) -> None:
        def failing_commit(*args, **kwargs):
            if after:
                commit(*args, **kwargs)
            raise Stopped

        with monkeypatch.context() as patched:
            patched.setattr(Batch, "publish", failing_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                writer.catch_up()

    return run


@pytest.fixture
def deliver(spark, tables, tmp_path, stop_at_commit):
    """Return a runner that feeds ``job(*streams, target)`` batch by batch, failing the first two runs."""

    def run(job, *feeds: list[pa.Table]) -> Schema:
        input_dirs = [tmp_path / f"inbox{index}" for index in range(len(feeds))]
        for batch_index, batch_inputs in zip(count(), zip(*feeds)):
            for input_dir, rows in zip(input_dirs, batch_inputs):
                input_dir.mkdir(exist_ok=True)
                pq.write_table(rows, input_dir / f"{batch_index}.parquet")
            streams = [
                spark.readStream.schema(spark.read.parquet(input_dir).schema).parquet(
                    input_dir
                )
                for input_dir in map(str, input_dirs)
            ]
            writer = job(*streams, tables)
            if batch_index < 2:
                stop_at_commit(writer, after=batch_index == 0)
            else:
                writer.catch_up()
        return tables

    return run


def split_into_batches(name: str) -> list[pa.Table]:
    """Split an edge-case table into three batches whose boundaries fall mid-load."""
    rows = make_edge_case_tables()[name].sort_by("ingested_at")
    boundaries = [len(rows) * sevenths // 7 for sevenths in (0, 2, 5, 7)]
    return [rows[start:end] for start, end in pairwise(boundaries)]


def assert_table_matches_query(
    tables: Schema, keyed_table: KeyedTable, folder: str, query: str
) -> None:
    stored_df = tables.read(keyed_table.name).drop("rejected_timestamp")
    assert_same_rows(stored_df.toArrow(), sql_result(folder, query))


def test_keeps_latest_correction_across_batches(deliver, awkward_dir):
    tables = deliver(
        corrections.keep_latest_corrections, split_into_batches("order_corrections")
    )
    latest_df = tables.read(corrections.LATEST_CORRECTIONS.name)
    latest_query = """
        SELECT row_id, correction_count, correction_id, if(is_cancelled, NULL, profit) AS profit
        FROM deciding_corrections
    """
    expected = sql_result(awkward_dir, latest_query)
    assert_same_rows(latest_df.select(*expected.column_names).toArrow(), expected)
    invalid_query = (
        "SELECT * EXCLUDE (is_valid) FROM corrections_checked WHERE NOT is_valid"
    )
    assert_table_matches_query(tables, corrections.REJECTED, awkward_dir, invalid_query)


def test_late_and_duplicate_corrections_are_counted_once(deliver):
    def make_corrections(*days: int) -> pa.Table:
        rows = [
            {"correction_id": day, "ingested_at": timestamp_at_day(day)} for day in days
        ]
        return table("order_corrections", rows)

    batches = [
        make_corrections(50),
        make_corrections(51),
        make_corrections(40),
        make_corrections(52, 40),
    ]
    tables = deliver(corrections.keep_latest_corrections, batches)
    latest_df = tables.read(corrections.LATEST_CORRECTIONS.name)
    assert bag(latest_df, "correction_count", "correction_id") == {(4, 52): 1}


def test_drops_only_exact_duplicates_with_non_null_row_id(deliver):
    def make_load(day: int, *lines: dict) -> list[dict]:
        return [
            {"profit": None, **line, "ingested_at": timestamp_at_day(day)}
            for line in lines
        ]

    batches = [
        make_load(0, {}, {"row_id": None}, {"row_id": None})
        + make_load(1, {}, {"row_id": 2}),
        make_load(2, {"order_id": "wb-7"}, {"row_id": None}),
        make_load(900, {}, {"order_id": "wb-7"}, {"row_id": 2}, {"row_id": 3}),
    ]
    tables = deliver(
        orders.drop_redeliveries, [table("orders_raw", rows) for rows in batches]
    )
    deduplicated_df = tables.read(orders.DELIVERIES.name).selectExpr(
        "row_id", "order_id", "datediff(ingested_at, '2024-01-01')"
    )
    assert bag(deduplicated_df) == {
        (1, "WB-7", 0): 1,
        (None, "WB-7", 0): 2,
        (2, "WB-7", 1): 1,
        (1, "wb-7", 2): 1,
        (None, "WB-7", 2): 1,
        (3, "WB-7", 900): 1,
    }


def test_each_line_is_counted_in_seven_sliding_windows(spark, deliver):
    batches = [
        [{"ingested_at": timestamp_at_day(0)}, {"ingested_at": timestamp_at_day(0.5)}],
        [{"ingested_at": timestamp_at_day(0.9), "quantity": None}],
        [{"ingested_at": timestamp_at_day(6), "price": "-1"}],
    ]
    with settings(spark, ROCKSDB_STATE_SETTINGS):
        tables = deliver(
            orders.watch_reject_rate, [table("orders_raw", rows) for rows in batches]
        )
    windows = (
        tables.read(orders.REJECT_RATES.name)
        .toArrow()
        .sort_by("window_start")
        .to_pydict()
    )
    assert windows["window_start"] == [timestamp_at_day(day) for day in range(-6, 7)]
    assert windows["row_count"] == [3] * 6 + [4] + [1] * 6
    assert windows["reject_rate"] == [1 / 3] * 6 + [0.5] + [1.0] * 6


def test_stream_join_is_independent_of_arrival_order_and_lateness(deliver):
    def make_lines(*days: float) -> pa.Table:
        rows = [
            {"row_id": n, "ingested_at": timestamp_at_day(day)}
            for day in days
            for n in (1, 1, 2, None)
        ]
        return table("orders_raw", rows)

    def make_corrections(*days: float) -> pa.Table:
        rows = [
            {"correction_id": round(day * 100), "ingested_at": timestamp_at_day(day)}
            for day in days
        ]
        return table("order_corrections", rows * 2)

    tables = deliver(
        corrections.match_corrections_to_lines,
        [make_lines(10, 12, 100), make_lines(100), make_lines(300, -5.005)],
        [
            make_corrections(8.99, 9),
            make_corrections(9, 24, 26.01, 301, 500),
            make_corrections(9.5),
        ],
    )
    matches_df = tables.read(corrections.MATCHES.name).selectExpr(
        "correction_id", "datediff(line_ingested_at, '2024-01-01')"
    )
    on_time = [(900, 10), (2400, 10), (2400, 12), (30100, 300)]
    late = [(950, 10), (899, -6)]
    assert bag(matches_df) == dict.fromkeys(on_time + late, 1)


def test_each_file_is_ingested_exactly_once(spark, tmp_path, tables):
    def run_ingestion(files: dict[str, bytes], failing_file: str = "") -> None:
        file_stream = stream_landed_files(
            spark, land_files(tmp_path / "inbox", ORDERS, files), ORDERS
        )
        content_expr = f"IF(source_file = '{failing_file}', raise_error('disk full'), content) AS content"
        orders.ingest_files(
            file_stream.selectExpr("source_file", content_expr), tables
        ).catch_up()

    # The truncated file is synthetic test data.
    run_ingestion({"a": make_order_file({}, {}), "cut": b"[{"})
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_ingestion(
            {"a again": make_order_file({}, {}), "b": make_order_file({})},
            failing_file="b",
        )
    assert tables.read("orders_raw").count() == 2
    for _ in range(2):
        run_ingestion({})
    assert bag(tables.read("orders_raw"), "source_file") == {
        ("a",): 2,
        ("a again",): 2,
        ("b",): 1,
    }
    receipts = tables.read("orders_receipts").selectExpr(
        "source_file", "refusal IS NULL AS taken"
    )
    accepted_by_file = collect_by_key(receipts, "source_file", "taken")
    assert accepted_by_file == {"a": True, "cut": False, "a again": True, "b": True}


def test_streaming_date_parsing_uses_broadcast_join_and_matches_batch(spark, tmp_path):
    input_dir, output_dir, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "typed", "checkpoint")
    )
    pq.write_to_dataset(make_edge_case_tables()["orders_raw"], input_dir)
    raw_df = spark.read.parquet(input_dir)
    lines = parse_order_lines(spark.readStream.schema(raw_df.schema).parquet(input_dir))
    query = lines.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint
    )
    query.awaitTermination()
    assert "BroadcastHashJoin [order_date" in query._jsq.explainInternal(False)
    assert bag(spark.read.parquet(output_dir)) == bag(parse_order_lines(raw_df))
