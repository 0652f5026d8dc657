"""Tokenize documents and pack them into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Packing is global, but is planned using only the
histogram of chunk lengths; each chunk is then assigned by its rank among chunks of the same length.

A null or empty text yields only the end token. All rows are packed, even duplicates and null ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.llm.packing_plan import Placement, plan_packing
from salesmart.llm.tokens import TOKEN_ID_DTYPE, Encoder
from salesmart.storage.catalog import quoted


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 1024,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``capacity`` tokens.

    The first chunk may be shorter. Each chunk has a ``doc_id``, an index ``piece``, a ``start`` and
    ``length`` in tokens, and its token ``ids`` as little-endian unsigned 32-bit integers. With
    ``specials_as_text``, special token strings in the input are encoded as ordinary text.
    """
    encoder = Encoder(Path(tokenizer_file).read_text("utf-8"), specials_as_text)
    return corpus.map_rows(
        docs.select(F.col("doc_id").cast("long"), corpus.text_bytes().alias("text")),
        partial(
            _iter_token_chunks,
            docs.sparkSession.sparkContext.broadcast(encoder),
            end_id,
            capacity,
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _iter_token_chunks(
    encoder: Broadcast, end_id: int, capacity: int, docs: Iterator[tuple]
) -> Iterator[tuple]:
    for doc_id, text in docs:
        token_ids = np.append(
            encoder.value.encode(text.decode(errors="replace")), end_id
        ).astype(TOKEN_ID_DTYPE)
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = 1024,
    n_groups: int = 2048,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``; chunks are contiguous from offset 0.

    ``n_groups`` and ``small_fraction`` are passed to ``plan_packing``. All columns are checkpointed
    and shuffled once, so drop ``ids`` first if only the layout is needed.
    """
    input_columns = chunks.drop("sequence_id", "offset").columns
    partition_col, rank_col, plan_col = (corpus.temp_column_name() for _ in range(3))
    chunks = corpus.checkpoint_rows(
        chunks.withColumn(partition_col, F.spark_partition_id()), "pieces"
    )
    counts = corpus.checkpoint_rows(
        chunks.groupBy("length", partition_col).count(), "piece_counts"
    )
    histogram = dict(counts.groupBy("length").sum("count").take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens")

    # Rank equal-length chunks within their input partition, offset by earlier partitions' counts.
    running_count = F.sum("count").over(
        Window.partitionBy("length").orderBy(partition_col)
    )
    partition_offsets = counts.select(
        "length", partition_col, (running_count - F.col("count")).alias(rank_col)
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", partition_col).orderBy("doc_id", "piece")
    )
    ranked = chunks.join(partition_offsets, ["length", partition_col]).withColumn(
        rank_col, F.col(rank_col) + local_rank - 1
    )

    # The plan is safe to broadcast: it has a few rows per length, regardless of the chunk count.
    plan_rows = np.array(
        plan_packing(histogram, capacity, n_groups, small_fraction), np.int64
    )
    plan_table = pa.table(
        dict(zip(Placement._fields, plan_rows.reshape(-1, len(Placement._fields)).T))
    )
    placements = chunks.sparkSession.createDataFrame(plan_table).select(
        F.struct("*").alias(plan_col)
    )
    placement = F.col(plan_col)
    relative_rank = F.col(rank_col) - placement["first_rank"]
    per_sequence = placement["per_sequence"]
    join_condition = (
        (F.col("length") == placement["length"])
        & (relative_rank >= 0)
        & (relative_rank < placement["count"])
    )
    return ranked.join(F.broadcast(placements), join_condition).select(
        *map(quoted, input_columns),
        (
            placement["first_sequence"]
            + F.call_function("div", relative_rank, per_sequence)
        ).alias("sequence_id"),
        (
            placement["first_offset"] + relative_rank % per_sequence * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with token ``ids`` and chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
