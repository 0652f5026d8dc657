"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of name. Null and empty texts pass every filter, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.line_dedup import remove_repeated_lines
from salesmart.llm.near_dedup import find_components
from salesmart.llm.packing import assign_chunks_to_sequences
from salesmart.llm.queries import TOXICITY_THRESHOLD, read_table, token_pieces
from salesmart.llm.toxicity import fit_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop all documents it scores as toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    is_non_toxic = (F.col("score") < TOXICITY_THRESHOLD) | (
        corpus.text_or_empty() == ""
    )
    return model.score(_wrap_row_in_struct(docs)).filter(is_non_toxic).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop any documents left blank as a result."""
    row = F.col("row").withField("text", F.col("kept_text"))
    has_removed_lines = F.size("removed_lines") > 0
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(has_removed_lines, length).otherwise(F.col("row.n_chars"))
        )
    deduped_df = remove_repeated_lines(_wrap_row_in_struct(docs)).filter(
        ~has_removed_lines | F.col("kept_text").rlike(r"\S")
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows by key and keep the first document in each near-duplicate cluster."""
    key_columns = list(corpus.KEY_COLUMNS)
    near_duplicates_df = find_components(docs).filter("component_id <> doc_id")
    deduped_df = corpus.select_with_key(
        _wrap_row_in_struct(docs), "row"
    ).dropDuplicates(key_columns)
    return deduped_df.join(near_duplicates_df, key_columns, "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with the benchmark."""
    contamination_df = find_contamination(
        _wrap_row_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 1024-token sequence."""
    return assign_chunks_to_sequences(token_pieces(docs))


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so operator outputs cannot overwrite the original columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return corpus.build_and_checkpoint(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
