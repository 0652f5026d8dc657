"""Remove long duplicate substrings using a distributed suffix array.

Implements the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022). Suffixes are sorted by ``difference_cover``, and a substring is a
duplicate if it is a common prefix of adjacent suffixes. Two steps reduce the input to the sort
without missing any duplicate: identical texts are collapsed into one, and segments are skipped if
every substring in them contains an anchor that is unique in the corpus.

Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences are
removed, including the first, whether they are in different documents or overlap within one.
Document ids are ignored, so a duplicate row counts as a second occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import corpus, parcels
from salesmart.llm.difference_cover import compute_suffix_ranks
from salesmart.llm.parcels import Exchange
from salesmart.llm.words import GOLDEN_RATIO_64, sliding_uint64_view, mix64
from salesmart.operators.joins import lookup_join

_SUPPORTED_LENGTHS = range(16, 2**16)
# Texts are processed in chunks so that a long text cannot overload a task.
_CHUNK_BYTES = 2**16
# Amount of text per anchor batch and per anchor bucket, in multiples of the substring length.
_ANCHORED_STRINGS = 40_000
# An offset within a small batch of chunks is packed with a short hash into one 32-bit integer.
_POSITION_MASK = np.uint32(2**18 - 1)
# Duplicates with the same offset modulo this value have identical triples on the first levels.
_ALIGNMENT = 27


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 2**18,
    volume_suffixes: int = 2**33,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and ``kept_bytes``. A span may
    split a multi-byte character, so ``kept_bytes`` is binary.

    Each task sorts about ``shard_bytes`` suffixes at a time. If the total exceeds
    ``volume_suffixes``, substrings are partitioned by anchor into several suffix arrays (volumes),
    built sequentially. Equal substrings share a volume, so neither setting affects the result.
    """
    if length not in _SUPPORTED_LENGTHS:
        raise ValueError(
            f"Repeats must be {_SUPPORTED_LENGTHS[0]} to {_SUPPORTED_LENGTHS[-1]} bytes long"
        )
    digest = F.unhex(F.sha2(corpus.text_bytes(), 256)).alias("digest")
    texts = corpus.select_with_key(docs, digest, corpus.text_bytes().alias("text"))
    texts = texts.filter(F.length("text") >= length)

    def build_document_spans() -> DataFrame:
        """Key spans by document rather than digest, so duplicate texts do not skew the join."""
        spans_by_digest = _find_duplicate_spans(
            texts, length, shard_bytes, volume_suffixes
        )
        doc_digests = texts.drop("text").distinct()
        return lookup_join(doc_digests, spans_by_digest, "digest", "inner").drop(
            "digest"
        )

    spans = corpus.build_and_checkpoint(
        docs.sparkSession, build_document_spans, "repeated_bytes"
    )
    schema = f"n_bytes long, n_removed long, removed_spans {corpus.SPANS_TYPE}, kept_bytes binary"
    deduplicated = corpus.annotate(
        corpus.join_annotations(docs, spans),
        _remove_duplicate_spans,
        schema,
        "removed_spans",
    )
    return deduplicated.withColumn(
        "kept_bytes", F.coalesce("kept_bytes", corpus.text_bytes())
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, shard_bytes: int, volume_suffixes: int
) -> DataFrame:
    """Return the ``removed_spans`` for each ``digest`` whose text has duplicate substrings."""
    spark = texts.sparkSession
    find_segments = partial(_find_candidate_segments, texts, length, volume_suffixes)
    segments = corpus.build_and_checkpoint(spark, find_segments, "stretches")
    span_dfs = [segments.filter("volume IS NULL").select("digest", "start", "end")]
    last_volume = segments.agg(F.max("volume")).first()[0]
    if last_volume:
        by_volume = segments.repartitionByRange(
            "volume", "digest"
        ).sortWithinPartitions("volume")
        segments = corpus.checkpoint_rows(by_volume, "volumes")
    for volume in range(0 if last_volume is None else last_volume + 1):
        volume_segments = segments.filter(F.col("volume") == volume)
        find_duplicates = partial(
            _find_duplicates_by_suffix_array, volume_segments, length, shard_bytes
        )
        span_dfs.append(
            corpus.build_and_checkpoint(spark, find_duplicates, "volume_repeats")
        )
    spans = F.collect_list(F.struct("start", "end")).alias("removed_spans")
    return reduce(DataFrame.union, span_dfs).groupBy("digest").agg(spans)


def _find_candidate_segments(
    texts: DataFrame, length: int, volume_suffixes: int
) -> DataFrame:
    """Return candidate segments by ``volume``, plus fully duplicated texts with a null volume."""
    dedup_aggs = F.first("text").alias("text"), F.count("*").alias("copies")
    distinct = texts.groupBy("digest").agg(*dedup_aggs)
    distinct = distinct.withColumn("number", F.monotonically_increasing_id())
    distinct = corpus.checkpoint_rows(distinct, "distinct_texts")
    total_bytes = distinct.agg(F.sum(F.length("text"))).first()[0] or 1
    exchange = Exchange(
        math.ceil(total_bytes / (_ANCHORED_STRINGS * length)),
        _find_duplicate_fingerprints,
    )
    anchors = corpus.map_rows(
        distinct.select("number", F.lit(0), "text"),
        partial(_send_anchors, length, exchange),
        Exchange.SENT,
    )
    schema = "fingerprint long, number long, start long, strings long"
    candidates = exchange.deliver(
        anchors, lambda _, duplicates: zip(*duplicates.tolist()), schema
    )
    candidates = corpus.checkpoint_rows(candidates, "suspects")

    num_volumes = math.ceil(
        (candidates.agg(F.sum("strings")).first()[0] or 1) / volume_suffixes
    )
    candidate = F.array(F.pmod("fingerprint", F.lit(num_volumes)), "start", "strings")
    candidates_by_text = candidates.groupBy("number").agg(
        F.collect_list(candidate).alias("suspects")
    )
    segments = corpus.map_rows(
        distinct.join(candidates_by_text, "number").select(
            "digest", "text", "suspects"
        ),
        partial(_merge_candidate_segments, length),
        "digest binary, start long, end long, volume long, family long, content binary",
    )
    exact_duplicates = distinct.filter("copies > 1").selectExpr(
        "digest", "0 AS start", "length(text) AS end"
    )
    return segments.unionByName(exact_duplicates, allowMissingColumns=True)


def _split_into_chunks(
    texts: Iterable[tuple], length: int, stride: int
) -> Iterator[tuple]:
    """Split (id, start, bytes) rows so each ``length``-byte substring is in exactly one chunk."""
    for text_id, start, text in texts:
        for offset in range(0, len(text) - length + 1, stride):
            yield text_id, start + offset, text[offset : offset + stride + length - 1]


def _chunk_size(piece: tuple) -> int:
    return len(piece[-1])


def _send_anchors(
    length: int, exchange: Exchange, texts: Iterator[tuple]
) -> Iterator[tuple]:
    chunks = _split_into_chunks(texts, length, _CHUNK_BYTES)
    for batch in corpus.iter_batches(chunks, _chunk_size, _ANCHORED_STRINGS * length):
        sub_batches = corpus.iter_batches(batch, _chunk_size, _CHUNK_BYTES)
        yield from exchange.send(
            np.hstack(
                [_compute_anchor_runs(sub_batch, length) for sub_batch in sub_batches]
            )
        )


def _compute_anchor_runs(chunks: list[tuple], length: int) -> np.ndarray:
    """Return (fingerprint, text id, start, count) for each run of substrings sharing an anchor.

    As in winnowing, a substring's anchor is the window, two thirds of its length, whose leading
    bytes have the lowest hash. It depends only on the substring, so duplicates have equal anchors.
    """
    anchor_bytes = length * 2 // 3 // 8 * 8
    num_windows = length - anchor_bytes + 1
    text = b"".join([*[chunk[-1] for chunk in chunks], bytes(num_windows + 6)])
    min_hashes = (sliding_uint64_view(text) * GOLDEN_RATIO_64).view("<u4")[
        1::2
    ] & ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint32)
    covered = 1
    while covered < num_windows:
        step = min(covered, num_windows - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    anchors = (min_hashes & _POSITION_MASK).view(np.int32)

    boundaries = np.cumsum([0, *map(_chunk_size, chunks)])
    for end in boundaries[1:]:
        anchors[end - length + 1 : end] = -1
    starts, counts = parcels.find_equal_runs(anchors)
    starts, counts = starts[anchors[starts] >= 0], counts[anchors[starts] >= 0]
    windows = sliding_window_view(np.frombuffer(text, np.uint8), anchor_bytes)[
        anchors[starts]
    ]
    salts = np.arange(anchor_bytes // 8, dtype=np.uint64) * GOLDEN_RATIO_64
    fingerprints = mix64(windows.view("<u8") + salts).sum(axis=1)

    chunk_indices = np.searchsorted(boundaries, starts, "right") - 1
    text_ids, offsets = np.array([chunk[:2] for chunk in chunks]).T[:, chunk_indices]
    starts += offsets - boundaries[chunk_indices]
    return np.vstack([fingerprints.view(np.int64), text_ids, starts, counts])


def _find_duplicate_fingerprints(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one run per fingerprint, and all runs whose fingerprint occurs more than once."""
    runs = runs.take(np.argsort(runs[0]), 1)
    starts, sizes = parcels.find_equal_runs(runs[0])
    return runs.take(starts, 1), runs.compress(np.repeat(sizes > 1, sizes), 1)


def _merge_candidate_segments(length: int, texts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each text's consecutive candidate runs into segments.

    Within a volume, no substring occurrence is fully contained in more than one segment.
    """
    for digest, text, candidates in texts:
        by_volume: dict[int, list[tuple[int, int]]] = {}
        for volume, start, count in candidates:
            by_volume.setdefault(volume, []).append((start, start + count))
        for volume, start_ranges in by_volume.items():
            for start, end in corpus.merge_spans(start_ranges):
                content = text[start : end + length - 1]
                yield digest, start, start + len(content), volume, _find_minimizer(
                    content
                )[0], content


def _find_minimizer(content: bytes) -> tuple[int, int]:
    """Return the lowest 16-byte window hash, usually shared by near-duplicates, and its offset."""
    view = sliding_uint64_view(content)
    hashes = ((view[:-8] * GOLDEN_RATIO_64 ^ view[8:]) * GOLDEN_RATIO_64).view(np.int64)
    return int(hashes.min()), int(hashes.argmin())


def _find_duplicates_by_suffix_array(
    stretches: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Find the duplicate spans in one volume's segments.

    Segments with the same minimizer (``family``) are co-located in a shard, so their common
    suffixes are shuffled only once.
    """
    sort_keys = ("family", "digest", "start")
    sorted_segments = stretches.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    shards = corpus.map_rows(
        sorted_segments.select("digest", "start", "content"),
        partial(_build_shards, length, shard_bytes),
        "values binary, digests array<binary>, starts array<long>, borders array<long>",
    )
    shards = corpus.checkpoint_rows(
        shards.withColumn("shard", F.monotonically_increasing_id()), "shards"
    )
    num_symbols = shards.agg(F.sum(F.element_at("borders", -1))).first()[0] or 0
    ranks = compute_suffix_ranks(
        shards.select("shard", "values"), length, num_symbols, 9, 2 * shard_bytes
    )
    return corpus.map_rows(
        ranks.join(shards.drop("values"), "shard").drop("shard"),
        partial(_extract_duplicate_spans, length),
        "digest binary, start long, end long",
    )


def _build_shards(
    length: int, shard_bytes: int, stretches: Iterator[tuple]
) -> Iterator[tuple]:
    """Concatenate segments into shards, adding 1 to each byte to reserve 0 as a separator."""
    chunks = _split_into_chunks(stretches, length, min(_CHUNK_BYTES, shard_bytes))
    for batch in corpus.iter_batches(chunks, _chunk_size, shard_bytes):
        digests, starts, contents = zip(*batch)
        values = np.zeros(
            sum(len(content) + _ALIGNMENT for content in contents), np.int64
        )
        boundaries, end = [], 0
        for content in contents:
            boundaries.append(
                end + _ALIGNMENT - (end + _find_minimizer(content)[1]) % _ALIGNMENT
            )
            end = boundaries[-1] + len(content)
            values[boundaries[-1] : end] = np.frombuffer(content, np.uint8) + np.int16(
                1
            )
        yield parcels.pack(values), digests, starts, [*boundaries, end]


def _extract_duplicate_spans(length: int, shards: Iterator[tuple]) -> Iterator[tuple]:
    for ranks, digests, starts, boundaries in shards:
        is_duplicate = parcels.unpack(ranks)[0] % 2
        run_starts, counts = parcels.find_equal_runs(is_duplicate)
        run_starts, counts = (
            run_starts[is_duplicate[run_starts] == 1],
            counts[is_duplicate[run_starts] == 1],
        )
        chunk_indices = np.searchsorted(boundaries, run_starts, "right") - 1
        for run_start, count, chunk_index in zip(
            run_starts.tolist(), counts.tolist(), chunk_indices.tolist()
        ):
            start = starts[chunk_index] + run_start - boundaries[chunk_index]
            yield digests[chunk_index], start, start + count + length - 1


def _remove_duplicate_spans(texts: list[bytes], spans: list) -> Iterator[tuple]:
    for text, text_spans in zip(texts, spans):
        merged_spans = corpus.merge_spans(corpus.span_pairs(text_spans))
        kept_bytes = corpus.remove_spans(text, merged_spans) if merged_spans else None
        yield len(text), sum(
            end - start for start, end in merged_spans
        ), merged_spans, kept_bytes
