"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from salesmart.storage.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, create one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the ``scratch_scope`` or application ends."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(folder.discard)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so that streams do not accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


class IterativeMaterializer:
    """Materializes each iteration of a loop, then deletes the previous iteration's files."""

    def __init__(self, spark: SparkSession, label: str):
        self._home = create_scratch_folder(spark, label)
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        previous, self._latest = self._latest, TemporaryFolder(
            rows.sparkSession, self._home, "pass"
        )
        materialized_df = _write_and_read(rows, self._latest.location)
        if previous:
            previous.discard()
        return materialized_df


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")
