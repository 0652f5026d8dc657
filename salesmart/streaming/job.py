"""Write a stream to the tables of a schema, with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from salesmart.storage.catalog import Schema
from salesmart.storage.folders import Folder
from salesmart.storage.keyed import Batch
from salesmart.storage.scratch import create_scratch_folder, scratch_scope


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and its sink, checkpointed by job name in the target schema's directory."""

    name: str
    target: Schema
    writer: DataStreamWriter

    def catch_up(self) -> None:
        """Process all available data, then stop. The next call resumes from the checkpoint."""
        self._run(availableNow=True)

    def keep_running(self, interval: str) -> None:
        """Run until stopped, with a trigger interval such as '5 minutes'."""
        self._run(processingTime=interval)

    def _run(self, **trigger: str | bool) -> None:
        checkpoint_dir = f"{self.target.folder()}/_checkpoints/{self.name}"
        query = self.writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
        try:
            query.awaitTermination()
        finally:
            query.stop()
            if self.target.has(self.name):
                self.target.spark.catalog.refreshTable(self.target.sql_name(self.name))


def create_append_job(stream_df: DataFrame, target: Schema, table: str) -> StreamJob:
    """Create a job that appends the stream to a table using Spark's built-in file sink."""
    target.create()
    folder = Folder(target.spark, f"{target.folder()}/{table}")
    if not target.has(table):
        folder.create()
        target.spark.catalog.createTable(
            target.sql_name(table),
            folder.location,
            target.table_format,
            stream_df.schema.toNullable(),
        )
    writer = stream_df.writeStream.format(target.table_format).option(
        "path", folder.location
    )
    return StreamJob(table, target, writer)


def create_upsert_job(
    stream_df: DataFrame,
    target: Schema,
    name: str,
    process_batch: Callable[[Batch, DataFrame], None],
    output_mode: str = "append",
) -> StreamJob:
    """Create a job that applies each micro-batch to keyed tables via ``process_batch(batch, df)``.

    The batch id is committed with the changes, which makes writes idempotent: if Spark replays an
    already committed batch after a restart, it is not applied again.
    """

    @scratch_scope()
    def write_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch once for all tables. Stateful operators need this even on a replay.
        batch_path = f"{create_scratch_folder(target.spark, 'arrived')}/data"
        batch_df.write.parquet(batch_path)
        batch = Batch(target)
        last_batch_id = batch.release.stream_batches.get(name, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise ValueError(
                f"The tables in {target.name} do not fit the checkpoint of {name}"
            )
        if batch_id > last_batch_id:
            process_batch(
                batch, target.spark.read.schema(batch_df.schema).parquet(batch_path)
            )
            batch.release.stream_batches[name] = batch_id
        batch.publish()

    target.create()
    return StreamJob(
        name,
        target,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(write_micro_batch),
    )
