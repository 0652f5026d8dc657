"""Run each corpus operator with production settings on a folder of Parquet tables.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Results contain counts
and digests instead of full text, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.exact_dedup import ExactDeduplicator
from salesmart.llm.line_dedup import remove_repeated_lines
from salesmart.llm.near_dedup import SimilarityConfig, group_near_duplicates
from salesmart.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from salesmart.llm.pii import detect_pii
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.suffix_dedup import remove_repeated_bytes
from salesmart.llm.toxicity import fit_toxicity
from salesmart.llm.url_filter import Rule, classify_pages
from salesmart.storage.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.3
EOS_TOKEN_ID = 2
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
_COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_pieces(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of up to 1024 byte-level BPE tokens, each with a checksum."""
    tokenizer_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )
    chunks_df = tokenize_and_chunk(docs_df, tokenizer_path, EOS_TOKEN_ID)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    packed_df = assign_chunks_to_sequences(
        token_pieces(read_table(spark, folder, "documents")).drop("ids")
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether each page is allowed using URL rules, falling back to host reputation."""
    classified_df = classify_pages(read_table(spark, folder, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing word 13-grams found in an earlier document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=13
    )
    normalized_text = F.trim(corpus.single_spaced(F.col("kept_text")))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the most common types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in _COUNTED_PII_TYPES
        ],
        _sha256(format_spans(filter_spans(*_COUNTED_PII_TYPES))).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their word bigrams."""
    docs_df = read_table(spark, folder, "documents")
    grouped_df = group_near_duplicates(docs_df, SimilarityConfig(shingle_words=2))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model with 25% of the labels held out, then score every document."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored_df = fit_toxicity(docs_df, labels_df.filter(~is_held_out)).score(docs_df)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with previously seen three-line spans removed."""
    deduped_df = remove_repeated_lines(read_table(spark, folder, "documents"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduped_df.select("doc_id", "n_lines", n_removed, "kept_text")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the table and map each document to the first one with identical text."""
    deduplicator = ExactDeduplicator(
        spark, f"{folder}/documents.parquet", create_scratch_folder(spark, "dedup")
    )
    deduplicator.catch_up()
    results_df = deduplicator.verdicts().withColumnRenamed("digest", "text_sha256")
    return results_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
