"""Tests for scratch storage, catalog tables, releases and keyed tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from salesmart.session import run_concurrently, settings
from salesmart.storage.catalog import Schema
from salesmart.storage.folders import Folder
from salesmart.storage.keyed import IDS_PER_BLOCK_SETTING, Batch, KeyedTable
from salesmart.storage.release import Release, overwrite
from salesmart.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.support import Stopped, bag, collect_by_key, with_failing_task

T = KeyedTable.by_serial("t", "id")
U = KeyedTable.by_hash("u", "id")


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(mock_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_materialize_truncates_lineage_via_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner = [create_scratch_folder(spark, "inner")]
        inner += run_concurrently(
            spark, lambda: create_scratch_folder(spark, "in_thread")
        )
    assert [Folder(spark, path).exists() for path in (outer, *inner)] == [
        True,
        False,
        False,
    ]


def test_overwrite_replaces_rows_and_columns(new_schema, values):
    schema = new_schema()
    overwrite(schema, "t", values("(1, 'old'), (2, 'old')"))
    stored_df = overwrite(
        schema, "t", values("(3, true, 'new')", "id, flag, v"), partition_by=["v"]
    )
    assert stored_df.columns == ["id", "flag", "v"] and bag(stored_df) == {
        (3, True, "new"): 1
    }


def test_failed_overwrite_leaves_table_unchanged(new_schema, values):
    schema = new_schema()
    overwrite(schema, "t", values("(1, 'old')"))
    with pytest.raises(Exception, match="disk full"):
        overwrite(schema, "t", with_failing_task(values("(2, 'new')")))
    assert bag(schema.read("t")) == {(1, "old"): 1}
    assert bag(overwrite(schema, "t", values("(2, 'new')"))) == {(2, "new"): 1}


def publish_run(release: Release, run_id: int) -> None:
    release.stage("whole", release.schema.spark.range(1).selectExpr(f"{run_id} AS run"))
    release.stage_part("part", "whole", ["run"], "true")
    release.publish()


def read_visible_runs(schema: Schema) -> list[int]:
    return [
        row.run for row in schema.read("whole").union(schema.read("part")).collect()
    ]


def test_release_is_atomic_at_each_failure_point(new_schema, monkeypatch):
    schema = new_schema()
    define_view = Schema.define_view
    publish_run(Release(schema), 0)
    for run_id in count(1):
        call_counter = count(1)

        def define_view_or_fail(*args):
            if next(call_counter) >= run_id:
                raise Stopped
            define_view(*args)

        with monkeypatch.context() as patched:
            patched.setattr(Schema, "define_view", define_view_or_fail)
            try:
                publish_run(Release(schema), run_id)
                break
            except Stopped:
                assert read_visible_runs(schema) in ([run_id - 1] * 2, [run_id] * 2)
        publish_run(Release.resume(schema), run_id)
        assert read_visible_runs(schema) == [run_id] * 2
    assert run_id > 5


def test_resumed_release_reuses_staged_tables(new_schema, values):
    schema = new_schema()
    Release(schema).stage("t", values("(1, 'first attempt')"))
    assert not schema.has("t")
    assert (
        Release.resume(schema).stage("t", values("(1, 'again')")).first().v
        == "first attempt"
    )
    assert Release(schema).stage("t", values("(1, 'afresh')")).first().v == "afresh"


def test_release_supports_schema_changes(new_schema, values):
    schema = new_schema()
    for df in (
        values("(1, 'a')"),
        values("('x', 2.5, true)", "id, w, flag"),
        values("(3)", "n"),
    ):
        release = Release(schema)
        release.stage("t", df)
        release.publish()
        assert (schema.read("t").dtypes, bag(schema.read("t"))) == (df.dtypes, bag(df))


@contextmanager
def published(schema: Schema) -> Iterator[Batch]:
    batch = Batch(schema)
    yield batch
    batch.publish()


def test_upsert_inserts_updates_and_deletes(spark, tables, values):
    with published(tables) as batch:
        batch.replace(T, values("(1, 'a'), (2, 'a'), (300, 'a')"))
    changes_df = values(
        "(2, 'b', false), (300, NULL, true), (900, 'b', false)", "id, v, gone"
    )
    with settings(spark, {IDS_PER_BLOCK_SETTING: "7"}), published(tables) as batch:
        batch.upsert(T, changes_df, delete_flag="gone")
    expected = {1: "a", 2: "b", 900: "b"}
    assert dict(spark.table(f"{tables.name}.t").collect()) == expected
    assert (
        collect_by_key(spark.read.parquet(f"{tables.location}/t__blue"), "id", "v")
        == expected
    )
    matched_df = Batch(tables).matching(T, values("(1), (900), (900), (9)", "id"))
    assert collect_by_key(matched_df, "id", "v") == {1: "a", 900: "b"}


def test_append_deletes_only_preexisting_rows(tables, values):
    with published(tables) as batch:
        batch.append(T, values("(1, 'a'), (1, 'a'), (NULL, 'a')"))
    with published(tables) as batch:
        batch.append(
            T, values("(1, 'b'), (1, 'b')"), removing=values("(1), (NULL)", "id")
        )
    assert bag(tables.read("t")) == {(1, "b"): 2, (None, "a"): 1}


def test_failed_batch_leaves_all_tables_unchanged(tables, values):
    with published(tables) as batch:
        batch.replace(T, values("(1, 'a')"))
    with pytest.raises(Exception, match="disk full"), published(tables) as batch:
        batch.append(T, values("(2, 'b')"))
        batch.append(U, with_failing_task(values("(2, 'b')")))
    assert bag(tables.read("t")) == {(1, "a"): 1} and not tables.has("u")


def test_concurrent_writer_is_rejected(tables, values):
    concurrent_batch = Batch(tables)
    with published(tables) as batch:
        batch.replace(T, values("(1, 'a')"))
    concurrent_batch.replace(T, values("(1, 'b')"))
    with pytest.raises(RuntimeError, match="Another run"):
        concurrent_batch.publish()
    assert bag(tables.read("t")) == {(1, "a"): 1}


def test_batch_is_atomic_at_each_failure_point(spark, tables, values, monkeypatch):
    def upsert_both(run_id: int) -> None:
        with published(tables) as batch:
            for table in (T, U):
                batch.upsert(table, values(f"(1, {run_id})"))

    def read_visible_values() -> list[int]:
        return [
            row.v
            for row in tables.read("t")
            .union(tables.read("u"))
            .filter("id = 1")
            .collect()
        ]

    def fail(*args, **kwargs):
        raise Stopped

    def inject_failure(name_fragment: str, original):
        return lambda self, name, *args: (fail if name_fragment in name else original)(
            self, name, *args
        )

    upsert_both(0)
    failure_points = [
        (Schema, "define_view", "current_release", [0, 0]),
        (DataFrameWriter, "insertInto", "t__blue", [2, 2]),
        (Release, "_detach_view", "u", [3, 3]),
    ]
    for run_id, (target_class, method, name_fragment, expected) in enumerate(
        failure_points, 1
    ):
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            patched.setattr(
                target_class,
                method,
                inject_failure(name_fragment, getattr(target_class, method)),
            )
            upsert_both(run_id)
        assert read_visible_values() == expected
        overwrite(tables, "unrelated", spark.range(1))
        assert read_visible_values() == expected
