"""Group near-duplicate documents using HyperMinHash sketches of their word shingles.

Documents whose sketches match in an LSH band are candidates. A candidate pair's similarity is
estimated from the sketches, then verified on the full shingle sets if it may reach the threshold.
The groups are the connected components of the verified edges. Pairs are never materialized:

1. Documents with identical word sequences are represented by the one with the smallest key.
2. Each document is compared with the few pivots with which it shares the most bands. This connects
   large components in linear time.
3. In buckets that still span several components, members outside the largest component are compared
   with all others, in tiles of bounded size. No candidate edge that could change a group is missed.
4. A bucket with many unconnected documents, e.g. from a shared template, is first split by their
   rarest shingles (prefix filtering), which never separates a similar pair.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms one
shingle. Texts without words and rows with a null id never match anything. Rows that share an id
form a single node, so their edges are combined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import corpus, hyperminhash
from salesmart.llm.words import WHITE_SPACE, TokenizedTexts, make_translation_table
from salesmart.operators.components import find_component_roots
from salesmart.operators.joins import lookup_join

_Counts = int | np.ndarray | Column

_TRANSLATION_TABLE = make_translation_table(WHITE_SPACE, lower=True)
_KEY_COLUMNS = list(corpus.KEY_COLUMNS)
_PIVOTS = 3
# Target text size per block (one side of a tile). A per-document overhead bounds the row count.
_SIDE_BYTES, _BYTES_PER_MEMBER = 2 * 2**20, 4096
# A bucket is oversized if the members outside its largest component fill more blocks than this.
_CROWD_SIDES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their shingles of ``shingle_words`` words reach the Jaccard ``threshold``.

    A pair exactly at the threshold shares no band with probability below ``miss_rate``. This false
    negative rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    miss_rate: float = 1e-5

    def hashed_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts(texts, _TRANSLATION_TABLE)
        window_starts, hashes = words.windows(self.shingle_words)
        shingle_sets = []
        for text, n_words, (start, end) in zip(
            texts, words.counts, pairwise(np.searchsorted(window_starts, words.first))
        ):
            if 0 < n_words < self.shingle_words:
                shingle_sets.append(
                    TokenizedTexts([text], _TRANSLATION_TABLE).windows(n_words)[1]
                )
            else:
                doc_hashes = np.sort(hashes[start:end])
                shingle_sets.append(
                    np.concatenate(
                        [
                            doc_hashes[:1],
                            doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]],
                        ]
                    )
                )
        return shingle_sets

    def is_reached(self, overlap: _Counts, total_size: _Counts) -> _Counts:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def links(self, text: bytes, other_text: bytes) -> bool:
        """Return whether two texts reach the threshold, using exact (unhashed) shingles."""
        left = self._shingles(text)
        right = self._shingles(other_text)
        return self.is_reached(len(left & right), len(left) + len(right))

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` (has that id)."""
    grouped = corpus.join_annotations(docs, find_components(docs, similarity))
    return grouped.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def find_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document key, with its ``n_shingles`` and ``component_id``."""
    build_components = partial(_components, docs, similarity)
    return corpus.build_and_checkpoint(
        docs.sparkSession, build_components, "near_duplicates"
    )


def _components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    texts = corpus.select_with_key(
        docs, "text", F.col("doc_id").isNotNull().alias("named")
    )
    schema = "digest binary, n_shingles long, weight long, registers binary"
    sketches = corpus.annotate(
        texts, partial(_compute_sketches, similarity), schema
    ).drop("text")
    sketches = corpus.checkpoint_rows(sketches, "sketches")

    eligible = sketches.filter("named AND n_shingles > 0")
    representative = F.min(
        F.struct(*_KEY_COLUMNS, "n_shingles", "weight", "registers")
    ).alias("first")
    originals = (
        eligible.groupBy("digest").agg(representative).select("digest", "first.*")
    )
    originals = corpus.checkpoint_rows(originals, "originals")
    build_buckets = partial(_find_candidate_buckets, originals, similarity)
    buckets = corpus.build_and_checkpoint(spark, build_buckets, "buckets")
    candidates = originals.join(
        buckets.select(_KEY_COLUMNS).distinct(), _KEY_COLUMNS, "left_semi"
    )
    candidates = lookup_join(texts, candidates, _KEY_COLUMNS, "inner").dropDuplicates(
        _KEY_COLUMNS
    )
    candidates = corpus.checkpoint_rows(candidates, "candidates")

    groups = corpus.checkpoint_rows(_build_pivot_groups(buckets), "meetings")
    roots = find_component_roots(
        _verify_candidate_pairs(groups, candidates, similarity)
    )
    groups = _build_cross_component_groups(
        buckets.withColumn("leads", F.lit(True)), roots
    )
    groups = _split_oversized_groups(groups, candidates, roots, similarity)
    remaining_edges = _verify_candidate_pairs(groups, candidates, similarity)
    duplicates = lookup_join(
        eligible, originals.selectExpr("digest", "doc_id AS original"), "digest"
    )
    roots = find_component_roots(
        roots.union(remaining_edges).union(duplicates.select("doc_id", "original"))
    )

    shingle_counts = sketches.select(*_KEY_COLUMNS, "named", "n_shingles").distinct()
    component_id = F.when(F.col("named"), F.coalesce("root", "doc_id")).alias(
        "component_id"
    )
    return _with_root(shingle_counts, roots).select(
        *_KEY_COLUMNS, "n_shingles", component_id
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots.withColumnRenamed("node", "doc_id"), "doc_id")


def _compute_sketches(
    similarity: SimilarityConfig, texts: list[bytes]
) -> Iterator[tuple]:
    for text, hashes in zip(texts, similarity.hashed_sets(texts)):
        digest = hashlib.blake2b(
            b" ".join(text.lower().split()), digest_size=20
        ).digest()
        registers = hyperminhash.build_sketch(hashes).tobytes()
        yield digest, len(hashes), len(text) + _BYTES_PER_MEMBER, registers


def _registers(serialized: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(serialized), "<u2").reshape(-1, hyperminhash.BUCKETS)


def _find_candidate_buckets(
    originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each ``bucket`` (LSH band key) that holds more than one document."""
    band_width = hyperminhash.choose_band_width(
        float(similarity.threshold), similarity.miss_rate
    )

    def iter_band_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in corpus.iter_batches(rows, lambda row: len(row[-1])):
            keys = hyperminhash.compute_band_keys(
                _registers([row[-1] for row in batch]), band_width
            )
            yield from ((*row[:-1], row_keys) for row, row_keys in zip(batch, keys))

    bands = corpus.map_rows(
        originals.select(*_KEY_COLUMNS, "weight", "registers"),
        iter_band_keys,
        "doc_id long, variant long, weight long, bands array<long>",
    )
    members = (
        corpus.checkpoint_rows(bands, "bands")
        .withColumn("bucket", F.explode("bands"))
        .drop("bands")
    )
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return lookup_join(members, shared_buckets, "bucket", "left_semi")


def _build_pivot_groups(buckets: DataFrame) -> DataFrame:
    """Group each document with its most frequent pivots (each bucket's minimum-key member)."""
    pivots = buckets.groupBy("bucket").agg(
        F.min(F.struct(*_KEY_COLUMNS, "weight")).alias("pivot")
    )
    pivot_rank_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(
        F.desc("count"), "pivot"
    )
    assignments = (
        lookup_join(buckets, pivots, "bucket", "inner")
        .filter("doc_id <> pivot.doc_id")
        .groupBy(*_KEY_COLUMNS, "weight", "pivot")
        .count()
        .withColumn("choice", F.row_number().over(pivot_rank_window))
        .filter(F.col("choice") <= _PIVOTS)
    )
    candidate = F.struct(
        F.struct(*_KEY_COLUMNS, "weight").alias("member"), F.lit(False).alias("probes")
    )
    pivot = F.struct(F.col("pivot").alias("member"), F.lit(True).alias("probes"))
    return (
        assignments.select(
            F.xxhash64("pivot").alias("meeting"), F.inline(F.array(candidate, pivot))
        )
        .distinct()
        .select(
            "meeting", "member.*", "probes", F.col("member.doc_id").alias("component")
        )
    )


def _build_cross_component_groups(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Build comparison groups from multi-component buckets, deduplicated by member list.

    A pair needs to be compared only if at least one member has ``leads`` set in that bucket.
    """
    members = _with_root(buckets, roots).withColumn(
        "component", F.coalesce("root", "doc_id")
    )
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or("leads").alias("leads"),
            F.bit_xor(F.xxhash64(*_KEY_COLUMNS, "leads")).alias("member_list"),
        )
        .groupBy("bucket")
        .agg(
            ((F.count("*") > 1) & F.bool_or("leads")).alias("is_open"),
            F.bit_xor("member_list").alias("member_list"),
            F.max(F.struct("weight", "component", "leads")).alias("largest"),
        )
        .filter("is_open")
        .groupBy("member_list", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    probes_expr = (
        "component <> largest.component AND (leads OR largest.leads) AS probes"
    )
    groups = lookup_join(members, unresolved_buckets, "bucket", "inner").selectExpr(
        "bucket AS meeting", *_KEY_COLUMNS, "weight", probes_expr, "component"
    )
    return corpus.checkpoint_rows(groups, "meetings")


def _split_oversized_groups(
    groups: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    probe_weights = (
        groups.filter("probes").groupBy("meeting").agg(F.sum("weight").alias("weight"))
    )
    oversized = probe_weights.filter(
        F.col("weight") > _CROWD_SIDES * _SIDE_BYTES
    ).select("meeting")
    if oversized.isEmpty():
        return groups
    member_keys = (
        lookup_join(groups, oversized, "meeting", "left_semi")
        .select(_KEY_COLUMNS)
        .distinct()
    )
    build_buckets = partial(
        _rare_shingle_buckets,
        candidates.join(member_keys, _KEY_COLUMNS, "left_semi"),
        similarity,
    )
    subgroups = _build_cross_component_groups(
        corpus.build_and_checkpoint(groups.sparkSession, build_buckets, "buckets"),
        roots,
    )
    return lookup_join(groups, oversized, "meeting", "left_anti").unionByName(subgroups)


def _rare_shingle_buckets(crowd: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket documents by each shingle that could be the rarest one they share with a match.

    A shingle qualifies if enough more frequent shingles remain to reach the required overlap. The
    smaller document of a pair must meet a stricter bound, flagged by ``leads``. These are the prefix
    filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """

    def hash_shingles(texts: list[bytes]) -> Iterator[tuple]:
        return ((hashes.view(np.int64),) for hashes in similarity.hashed_sets(texts))

    shingle_sets = corpus.annotate(crowd, hash_shingles, "shingles array<long>")
    members = corpus.checkpoint_rows(
        shingle_sets.select(*_KEY_COLUMNS, "weight", "n_shingles", "shingles"),
        "shingles",
    )
    members = members.withColumn("bucket", F.explode("shingles")).drop("shingles")
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy(*_KEY_COLUMNS).orderBy(
        F.desc("count"), "bucket"
    )
    max_overlap = F.col("most_overlap")
    size = F.col("n_shingles")
    return (
        lookup_join(members, shared_buckets, "bucket", "inner")
        .withColumn("most_overlap", F.row_number().over(frequency_window).cast("long"))
        .filter(similarity.is_reached(max_overlap, size + max_overlap))
        .select(
            *_KEY_COLUMNS,
            "weight",
            "bucket",
            similarity.is_reached(max_overlap, 2 * size).alias("leads"),
        )
    )


def _verify_candidate_pairs(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing each ``probes`` member with the rest of its group.

    A large group (``meeting``) is hash-partitioned into blocks (``side``), with the probe blocks
    numbered first. A tile is a pair of blocks, at least one of which is a probe block.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / _SIDE_BYTES
        )

    is_probe = F.col("probes")
    n_probe_blocks = F.col("probing")
    n_passive_blocks = F.col("passive")
    count_aggs = count_blocks(is_probe).alias("probing"), count_blocks(~is_probe).alias(
        "passive"
    )
    block_counts = members.groupBy("meeting").agg(*count_aggs)
    key_hash = F.xxhash64(*_KEY_COLUMNS)
    block_id = F.when(is_probe, F.pmod(key_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + F.pmod(key_hash, n_passive_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_probe, n_probe_blocks + n_passive_blocks).otherwise(n_probe_blocks)
        - 1,
    )
    tile = F.array(
        "meeting", F.least("side", "opposite"), F.greatest("side", "opposite")
    )
    assignments = (
        lookup_join(members, block_counts, "meeting", "inner")
        .withColumn("side", block_id)
        .withColumn("opposite", F.explode(paired_blocks))
    )
    tile_docs = lookup_join(
        assignments, candidates.drop("weight"), _KEY_COLUMNS, "inner"
    )
    tile_docs = tile_docs.withColumns({"tile": tile, "text": corpus.text_bytes()})
    return corpus.map_groups(
        tile_docs.select(
            "tile", "side", "component", "n_shingles", "registers", "text"
        ),
        "tile",
        lambda tile, rows: _ComparisonTile(similarity, rows).links(*tile[1:]),
        "node long, root long",
    )


class _ComparisonTile:
    """Compares documents across two blocks, or within a single block."""

    def __init__(self, similarity: SimilarityConfig, rows: list[tuple]):
        block_ids, components, sizes, registers, self._texts = zip(*rows)
        self._similarity = similarity
        self._sides, self._components, self._sizes = map(
            np.array, (block_ids, components, sizes)
        )
        self._registers = _registers(registers)
        self._odds = hyperminhash.leading_zero_probabilities(self._sizes)

    def links(self, left_block: int, right_block: int) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest over matching components, with fewer edges than documents."""
        components = self._components
        is_pending = self._sides == right_block
        for probe in np.flatnonzero(self._sides == left_block):
            is_pending[probe] = False
            candidates = np.flatnonzero(is_pending & (components != components[probe]))
            for other in self._likely(probe, candidates):
                low, high = sorted((components[probe], components[other]))
                if low != high and self._similarity.links(
                    self._texts[probe], self._texts[other]
                ):
                    components[components == high] = low
                    yield low, high

    def _likely(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by their sketch estimates, then by their hashed shingle overlap."""
        estimates = hyperminhash.estimate_jaccard(
            self._registers[probe],
            self._odds[probe],
            self._registers[candidates],
            self._odds[candidates],
        )
        candidates = candidates[
            estimates
            >= hyperminhash.estimate_lower_bound(float(self._similarity.threshold))
        ]
        if not len(candidates):
            return candidates
        shingle_ids = self._numbered_sets
        sizes = self._sizes[candidates]
        in_probe = np.zeros(self._sizes.sum(), bool)
        in_probe[shingle_ids[probe]] = True
        is_shared = in_probe[
            np.concatenate([shingle_ids[other] for other in candidates])
        ]
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            self._similarity.is_reached(overlap, sizes + self._sizes[probe])
        ]

    @cached_property
    def _numbered_sets(self) -> list[np.ndarray]:
        hashes = np.concatenate(self._similarity.hashed_sets(self._texts))
        return np.split(
            np.unique(hashes, return_inverse=True)[1], np.cumsum(self._sizes)
        )
