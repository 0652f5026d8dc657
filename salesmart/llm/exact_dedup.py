"""Incremental exact deduplication of documents, using built-in stateful streaming operators.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space; null is treated as empty. The stream keeps one state entry per SHA-256 digest in RocksDB.
There is no watermark, so state never expires. An entry holds the id and locator (file and row) of
the retained document, the locator of the first-seen document, and a count, but no text. Every later
document with that digest is compared byte for byte with the first, which is fetched by its locator.

Among duplicates, the row with the smallest id is retained regardless of arrival order. Null ids
sort last, and only one copy of a repeated row is retained. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.operators.joins import lookup_join
from salesmart.session import ROCKSDB_STATE_SETTINGS, settings
from salesmart.storage.folders import Folder
from salesmart.storage.scratch import materialize, scratch_scope

_STREAM_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise RocksDB preallocates megabytes of disk per partition, even for nearly empty ones.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_LOCATOR_TYPE = "struct<file: string, row: long>"
_DOC_REF_TYPE = f"struct<unnamed: boolean, doc_id: long, locator: {_LOCATOR_TYPE}>"
_LOG_SCHEMAS = {
    "entries": f"digest string, keeper {_DOC_REF_TYPE}, group_size long",
    "arrivals": f"digest string, holder {_DOC_REF_TYPE}, other_text string",
}
# Maximum number of paths in the file filter when fetching texts; above this, all files are scanned.
_NAMED_FILES = 10_000


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet file or directory ``source``, whose files must be immutable.

    ``folder`` is a shared directory for the state and results. Each run resumes from the checkpoint
    there, whether the previous run completed or was interrupted.
    """

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int = 1000
    digest: Callable[[Column], Column] = _sha256

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run."""
        reader = self.spark.readStream.schema(
            self.spark.read.parquet(self.source).schema
        )
        # Convert the path to a glob so that the source can also be a single file.
        source_glob = re.sub(r"(\w)/*$", r"[\1]", self.source)
        stream = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = stream.option("maxFileAge", "36500d").parquet(source_glob)
        with settings(self.spark, _STREAM_SETTINGS):
            query = (
                self._state_updates(stream)
                .writeStream.outputMode("update")
                .foreachBatch(self._record_batch)
                .option("checkpointLocation", f"{self.folder}/state")
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def verdicts(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest and locator for each processed row."""
        arrivals = self._log("arrivals").distinct()
        latest_aggs = [
            F.min("keeper").alias("keeper"),
            F.max("group_size").alias("group_size"),
        ]
        entries = self._log("entries").groupBy("digest").agg(*latest_aggs)

        # If the byte comparison found a hash collision, split that digest's group by text.
        collisions = (
            arrivals.filter("other_text IS NOT NULL").select("digest").distinct()
        )
        if collisions.isEmpty():
            resolved = lookup_join(arrivals, entries, "digest", "inner")
        else:
            join_keys = ["digest", "other_text"]
            arrivals = arrivals.withColumn("other_text", F.array("other_text"))
            split_groups = (
                lookup_join(arrivals, collisions, "digest", "left_semi")
                .groupBy(*join_keys)
                .agg(F.min("holder").alias("keeper"), F.count("*").alias("group_size"))
            )
            intact_groups = entries.join(collisions, "digest", "left_anti")
            intact_groups = intact_groups.withColumn(
                "other_text", F.array(F.lit(None).cast("string"))
            )
            resolved = lookup_join(
                arrivals, intact_groups.unionByName(split_groups), join_keys, "inner"
            )
        return resolved.select(
            "holder.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("holder.locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "holder.locator",
        )

    def _state_updates(self, stream: DataFrame) -> DataFrame:
        """Aggregate state per digest, and per file so that each batch can find its input files."""
        keys_expr = (
            "stack(2, digest, NULL, NULL, holder.locator.file) AS (digest, file)"
        )
        first_seen = F.struct(F.col("seen_at"), F.col("holder.locator"))
        return (
            self._described(stream)
            .selectExpr(keys_expr, "holder", "current_timestamp() AS seen_at")
            .groupBy("digest", "file")
            .agg(
                F.min("holder").alias("keeper"),
                F.min(first_seen)["locator"].alias("witness"),
                F.count("*").alias("group_size"),
            )
        )

    def _record_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Log updated entries and verified documents. A replayed batch only adds duplicate rows."""
        with scratch_scope():
            updates = materialize(updates, "state_updates")
            entries = updates.filter("digest IS NOT NULL")
            documents = self._read_files(
                updates.filter("file IS NOT NULL").select("file")
            )
            doc_refs = documents.select("digest", "holder", "holder.locator")
            arrivals = lookup_join(
                doc_refs, entries.select("digest", "witness"), "digest"
            )
            arrivals = materialize(arrivals, "arrivals")
            verified = arrivals.join(
                self._mismatches(arrivals, documents), "locator", "left"
            )
            for name, df in (("entries", entries), ("arrivals", verified)):
                log_rows = df.select(self._log(name).columns)
                log_rows.write.parquet(f"{self.folder}/{name}", mode="append")

    def _mismatches(self, arrivals: DataFrame, documents: DataFrame) -> DataFrame:
        """Find hash collisions: rows whose normalized text differs from their digest's first."""
        hash_matches = arrivals.filter("locator <> witness").select(
            "locator", "witness"
        )
        references = self._read_files(
            hash_matches.select("witness.file").distinct()
        ).selectExpr("holder.locator AS witness", "text AS witness_text")
        text, reference_text = map(
            corpus.single_spaced, (F.col("text"), F.col("witness_text"))
        )
        with_reference = corpus.checkpoint_rows(
            lookup_join(hash_matches, references, "witness", "inner"), "hits"
        )
        return (
            with_reference.join(documents.select("holder.locator", "text"), "locator")
            .filter((F.col("text") != F.col("witness_text")) & (text != reference_text))
            .select("locator", text.alias("other_text"))
        )

    def _read_files(self, files: DataFrame) -> DataFrame:
        source_df = files.sparkSession.read.parquet(self.source)
        paths = [row.file for row in files.take(_NAMED_FILES + 1)]
        if len(paths) <= _NAMED_FILES:
            return self._described(
                source_df.filter(F.col("_metadata.file_path").isin(paths))
            )
        documents = self._described(source_df).withColumn(
            "file", F.col("holder.locator.file")
        )
        return lookup_join(documents, files, "file", "left_semi")

    def _described(self, source_df: DataFrame) -> DataFrame:
        doc_id = F.col("doc_id").cast("long")
        locator = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        )
        doc_ref = F.struct(
            doc_id.isNull().alias("unnamed"),
            doc_id.alias("doc_id"),
            locator.alias("locator"),
        )
        text = corpus.text_or_empty()
        digest = self.digest(corpus.single_spaced(text))
        return source_df.select(
            digest.alias("digest"), doc_ref.alias("holder"), text.alias("text")
        )

    def _log(self, name: str) -> DataFrame:
        Folder(self.spark, f"{self.folder}/{name}").create()
        return self.spark.read.schema(_LOG_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}"
        )
