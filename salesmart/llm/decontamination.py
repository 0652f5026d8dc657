"""Detect benchmark text in training documents using a broadcast hash set of its word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every n-gram
of a document is hashed and looked up, and each hit is verified against the benchmark's words to
rule out hash collisions. The corpus is scanned once and not shuffled.

An item shorter than the window is a single n-gram, and an item without words matches nothing. Items
that share an id are listed once. An item with a null id produces hits but is not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.llm.words import (
    NOT_ALPHANUMERIC,
    HashIndex,
    TokenizedTexts,
    make_translation_table,
)

_TRANSLATION_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower=True)
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hit_spans {corpus.SPANS_TYPE}, item_ids array<string>, clean_text binary"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark's ``item_id`` and ``text`` rows.

    Adds ``n_words``, ``n_hit`` (words inside a matching n-gram), their ``hit_spans``, the matching
    ``item_ids`` as sorted strings, and ``clean_text``, the text without those spans.

    The benchmark size is computed first. If it exceeds ``broadcast_bytes``, it is hash-partitioned
    into chunks of about that size, which are broadcast and matched in turn. The result is the same.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), corpus.text_bytes().alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + F.zeroifnull(F.octet_length("item_id")))
    ).first()[0]
    num_chunks = max(math.ceil((total_bytes or 0) / broadcast_bytes), 1)

    def broadcast_chunk(chunk_id: int) -> Broadcast:
        chunk = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        ).toArrow()
        ngrams = _NGramSet(
            chunk["item_id"].to_pylist(), chunk["text"].to_pylist(), window
        )
        return docs.sparkSession.sparkContext.broadcast(ngrams)

    initial_docs = docs.withColumns(
        {
            "hit_spans": F.array().cast(corpus.SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    if num_chunks == 1:
        return _match_ngrams(initial_docs, broadcast_chunk(0))

    hits = []
    for chunk_id in range(1, num_chunks):
        ngrams = broadcast_chunk(chunk_id)
        chunk_hits = corpus.select_with_key(
            _match_ngrams(initial_docs, ngrams).filter("n_hit > 0"),
            "hit_spans",
            "item_ids",
        )
        hits.append(corpus.checkpoint_rows(chunk_hits, "benchmark_hits"))
        ngrams.destroy()
    aggregations = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    merged_hits = (
        reduce(DataFrame.union, hits).groupBy(*corpus.KEY_COLUMNS).agg(*aggregations)
    )
    return _match_ngrams(corpus.join_annotations(docs, merged_hits), broadcast_chunk(0))


def _match_ngrams(docs: DataFrame, ngrams: Broadcast) -> DataFrame:
    """Merge the hits of one n-gram set into the existing ``hit_spans`` and ``item_ids``."""
    annotated = corpus.annotate(
        docs,
        partial(_summarize_contamination, ngrams),
        _CONTAMINATION_SCHEMA,
        "hit_spans",
        "item_ids",
    )
    return annotated.withColumn(
        "clean_text", F.coalesce(F.col("clean_text").cast("string"), "text")
    )


def _summarize_contamination(
    ngrams: Broadcast, texts: list[bytes], spans: list, items: list
) -> Iterator[tuple]:
    words = TokenizedTexts(texts, _TRANSLATION_TABLE)
    spans, items = list(map(corpus.span_pairs, spans)), [
        set(existing_ids or ()) for existing_ids in items
    ]
    for word_index, width, item_ids in ngrams.value.hits(words):
        text = words.text_of[word_index]
        start = word_index - int(words.first[text])
        spans[text].append((start, start + width))
        items[text] |= item_ids
    for i, text in enumerate(texts):
        merged_spans = corpus.merge_spans(spans[i])
        clean_text = (
            corpus.remove_spans(text, words.byte_spans(i, merged_spans))
            if merged_spans
            else None
        )
        n_hit = sum(end - start for start, end in merged_spans)
        yield words.counts[i], n_hit, merged_spans, sorted(
            items[i] - {None}
        ), clean_text


class _NGramSet:
    """Hash index of benchmark n-grams, with the original words for verifying hits."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        self._item_ids = item_ids
        self._words = TokenizedTexts(texts, _TRANSLATION_TABLE)
        self._by_width: dict[int, tuple[HashIndex, np.ndarray]] = {}
        widths = np.minimum(self._words.counts, window)
        for width in np.unique(widths[widths > 0]).tolist():
            starts, hashes = self._words.windows(width)
            selected = np.flatnonzero(widths[self._words.text_of[starts]] == width)
            selected = selected[np.argsort(hashes[selected])]
            self._by_width[width] = HashIndex(hashes[selected]), starts[selected]

    def hits(self, words: TokenizedTexts) -> Iterator[tuple[int, int, set[str | None]]]:
        """Yield the start word index, width and item ids of every benchmark n-gram in ``words``."""
        lookup_item_ids = cache(self._items_with)
        for width, (index, _) in self._by_width.items():
            starts, hashes = words.windows(width)
            matches, hash_positions = index.find(hashes)
            for start, hash_position in zip(
                starts[matches].tolist(), hash_positions.tolist()
            ):
                if item_ids := lookup_item_ids(
                    words.phrase(start, width), width, hash_position
                ):
                    yield start, width, item_ids

    def _items_with(
        self, phrase: bytes, width: int, hash_position: int
    ) -> set[str | None]:
        index, starts = self._by_width[width]
        hash_end = index.hashes.searchsorted(index.hashes[hash_position], "right")
        return {
            self._item_ids[self._words.text_of[start]]
            for start in starts[hash_position:hash_end]
            if self._words.phrase(start, width) == phrase
        }
