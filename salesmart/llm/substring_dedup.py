"""Remove passages that appear in an earlier document, using relative Lempel-Ziv parsing.

Each document is split into overlapping blocks of words, and each block is a reference for all
documents with a greater id. An inverted index from window fingerprints to blocks identifies the
references that can share a long enough factor with a block; any other would yield only literals.
The block is parsed greedily against each candidate, comparing the actual words, and its long
factors are the duplicate spans. The parsing follows Kuruppu, Puglisi and Zobel, "Relative
Lempel-Ziv Compression of Genomes for Large-Scale Storage and Retrieval" (2010).

Words are split on ASCII whitespace and compared exactly. Repeats within a document, or across rows
with the same id, are kept. Matches are found in the original input, not the deduplicated output.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.llm.parcels import Exchange, find_equal_runs
from salesmart.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    mix64,
    make_translation_table,
)
from salesmart.operators.joins import lookup_join

_TRANSLATION_TABLE = make_translation_table(WHITE_SPACE, lower=False)
# Blocks are keyed by document id and checksum. A key collision only causes redundant parsing.
_BLOCK = ["doc_id", "tag"]
_REFERENCE = ["source_id", "source_tag"]
# Bytes of text per indexing batch in a task, and per index bucket.
_INDEXED_BYTES = 4 * 2**20


def remove_repeated_passages(
    docs_df: DataFrame, min_words: int = 50, block_windows: int = 256
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also appear in an earlier document.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word offsets) and ``kept_text``.
    """
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))

    def find_duplicate_spans() -> DataFrame:
        factors_df = find_long_factors(docs_df, min_words, block_windows)
        return factors_df.groupBy(*corpus.KEY_COLUMNS).agg(
            F.collect_set(span).alias("removed_spans")
        )

    annotated_df = corpus.join_annotations(
        docs_df,
        corpus.build_and_checkpoint(
            docs_df.sparkSession, find_duplicate_spans, "passages"
        ),
    )
    schema = f"n_words long, n_removed long, removed_spans {corpus.SPANS_TYPE}, kept_text binary"
    deduped_df = corpus.annotate(annotated_df, _cut, schema, "removed_spans")
    return deduped_df.withColumn(
        "kept_text", F.coalesce(F.col("kept_text").cast("string"), "text")
    )


def find_long_factors(
    docs_df: DataFrame, min_words: int = 50, block_windows: int = 256
) -> DataFrame:
    """Return the Lempel-Ziv factors of at least ``min_words`` words. Factors may overlap.

    Each row has the document key, the factor's ``start`` and ``length``, and the ``source_id`` and
    ``source_start`` of its match. A block contains ``block_windows`` consecutive windows.
    """
    spark = docs_df.sparkSession
    texts_df = corpus.select_with_key(docs_df, corpus.text_bytes().alias("text"))
    split_into_blocks = partial(_blocks, min_words, block_windows)
    pairs_df = corpus.build_and_checkpoint(
        spark,
        partial(_find_candidate_block_pairs, texts_df, split_into_blocks, min_words),
        "block_pairs",
    )

    schema = "doc_id long, tag long, variant long, at long, words binary"
    blocks_df = corpus.map_rows(texts_df, split_into_blocks, schema)
    paired_keys_df = (
        pairs_df.select(_BLOCK).union(pairs_df.select(_REFERENCE)).distinct()
    )
    blocks_df = corpus.checkpoint_rows(
        lookup_join(blocks_df, paired_keys_df, _BLOCK, "left_semi").distinct(), "blocks"
    )
    references_df = blocks_df.drop("variant").toDF(
        *_REFERENCE, "source_at", "source_words"
    )
    candidates_df = lookup_join(
        lookup_join(pairs_df, references_df, _REFERENCE, "inner"),
        blocks_df,
        _BLOCK,
        "inner",
    )
    return corpus.map_rows(
        candidates_df.select(
            *corpus.KEY_COLUMNS, "at", "words", "source_id", "source_at", "source_words"
        ),
        partial(_factorize_block_pairs, min_words),
        "doc_id long, variant long, start long, length long, source_id long, source_start long",
    )


def _blocks(
    min_words: int, block_windows: int, texts: Iterable[tuple]
) -> Iterator[tuple]:
    """Split documents into overlapping blocks, with each window fully contained in exactly one."""
    for doc_id, variant, text in texts:
        words = text.split()
        for offset in range(0, len(words) - min_words + 1, block_windows):
            block = b" ".join(words[offset : offset + block_windows + min_words - 1])
            yield doc_id, zlib.crc32(
                block, (variant + offset) % 2**32
            ), variant, offset, block


def _find_candidate_block_pairs(
    texts: DataFrame, cut: partial, min_words: int
) -> DataFrame:
    """Pair each block with a block from an earlier document for every window it duplicates."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    n_buckets = math.ceil(total_bytes / _INDEXED_BYTES)
    window_exchange = Exchange(n_buckets, _find_first_occurrences)
    pair_exchange = Exchange(n_buckets, _deduplicate_pairs, _hash_pairs)
    entries_df = corpus.map_rows(
        texts,
        lambda rows: _emit_index_entries(cut(rows), min_words, window_exchange),
        Exchange.SENT,
    )
    pairs_df = window_exchange.deliver(
        entries_df, lambda _, pairs: pair_exchange.send(pairs), Exchange.SENT
    )
    schema = "tag long, doc_id long, source_tag long, source_id long"
    return pair_exchange.deliver(
        pairs_df, lambda pairs, _: zip(*pairs.tolist()), schema
    )


def _emit_index_entries(
    blocks: Iterator[tuple], min_words: int, exchange: Exchange
) -> Iterator[tuple]:
    def build_entries(sub_batch: list[tuple]) -> np.ndarray:
        words = TokenizedTexts([block[-1] for block in sub_batch], _TRANSLATION_TABLE)
        block_keys = np.array([block[:2] for block in sub_batch]).T.repeat(
            words.counts - min_words + 1, 1
        )
        return np.vstack([words.windows(min_words)[1].view(np.int64), block_keys])

    for batch in corpus.iter_batches(blocks, corpus.row_bytes, _INDEXED_BYTES):
        yield from exchange.send(
            np.hstack(
                [*map(build_entries, corpus.iter_batches(batch, corpus.row_bytes))]
            )
        )


def _find_first_occurrences(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce (fingerprint, id, tag) records to first occurrences and block pairs for later ones.

    The earliest document keeps a record for every block containing the window: the next shuffle
    stage may find an even earlier document, and each of those blocks would then need its own pair.
    """
    entries = entries.take(np.argsort(entries[0]), 1)
    fingerprints, ids, tags = entries
    starts, sizes = find_equal_runs(fingerprints)
    first_ids = np.minimum.reduceat(ids, starts)
    group_idx = np.repeat(np.arange(len(starts)), sizes)
    is_duplicate = ids > first_ids[group_idx]
    first_tags = np.maximum.reduceat(np.where(is_duplicate, 0, tags), starts)
    pairs = np.vstack(
        [
            tags[is_duplicate],
            ids[is_duplicate],
            first_tags[group_idx[is_duplicate]],
            first_ids[group_idx[is_duplicate]],
        ]
    )
    first_entries = np.vstack([fingerprints[starts], first_ids, first_tags])
    if (in_other_block := ~is_duplicate & (tags != first_tags[group_idx])).any():
        first_entries = np.hstack(
            [first_entries, np.unique(entries.compress(in_other_block, 1), axis=1)]
        )
    return first_entries, _deduplicate_pairs(pairs)[0]


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return a 31-bit hash per pair. Ids are included because identical texts share their tags."""
    tags, ids, source_tags, source_ids = pairs.view(np.uint64)
    hashes = mix64(mix64(mix64(tags << 32 | source_tags) + ids) + source_ids)
    return (hashes >> 33).view(np.int64)


def _deduplicate_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated pairs and an empty results array. Hash collisions may leave duplicates."""
    pairs = pairs.take(np.argsort(pairs[0] << 31 | _hash_pairs(pairs)), 1)
    is_new = np.ones(pairs.shape[1], bool)
    is_new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)
    return pairs.compress(is_new, 1), pairs[:, :0]


def _factorize_block_pairs(min_words: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, variant, offset, words, source_id, source_offset, source_words in rows:
        for start, length, source_start in find_greedy_factors(
            words.split(), source_words.split(), min_words
        ):
            yield doc_id, variant, offset + start, length, source_id, source_offset + source_start


def find_greedy_factors(
    words: list[bytes], reference: list[bytes], min_words: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, reference start) for each factor of at least ``min_words`` words.

    A plain greedy parse can split a long match into two factors that are both too short. To avoid
    this, parsing resumes at the first window that extends past the end of the previous factor.
    """
    # Encode each word as one character so that matching can use string search and comparison.
    word_to_char = defaultdict(lambda: chr(len(word_to_char)))
    source, target = (
        "".join(map(word_to_char.__getitem__, tokens)) for tokens in (reference, words)
    )
    start = 0
    while start + min_words <= len(target):
        end, source_start = start + min_words - 1, -1
        while end < len(target):
            match_pos = source.find(target[start : end + 1], source_start + 1)
            if match_pos < 0:
                break
            source_start = match_pos
            max_end = min(len(target), start + len(source) - match_pos)
            while end < max_end and target[end] == source[source_start + end - start]:
                end += 1
        if source_start >= 0:
            yield start, end - start, source_start
            start = end - min_words + 1
        else:
            # If the window's suffix is not in the reference, skip all windows that contain it.
            suffix_start = max(end - 1, start)
            start = (
                start + 1
                if target[suffix_start : end + 1] in source
                else suffix_start + 1
            )


def _cut(texts: list[bytes], spans: list) -> Iterator[tuple]:
    words = TokenizedTexts(texts, _TRANSLATION_TABLE)
    for text_idx, text in enumerate(texts):
        merged_spans = corpus.merge_spans(corpus.span_pairs(spans[text_idx]))
        kept_text = (
            corpus.remove_spans(text, words.byte_spans(text_idx, merged_spans))
            if merged_spans
            else None
        )
        yield words.counts[text_idx], sum(
            end - start for start, end in merged_spans
        ), merged_spans, kept_text
