"""Find all text pairs within edit distance 2 using an equi-join instead of a cross join.

The shorter text of a pair is split into segments. Two edits affect at most two segments, so the
rest also appear in the longer text, at offsets bounded by the edits. Each text is therefore hashed
for every choice of two excluded segments, and only texts that share a signature are compared.
There are no false negatives, and the number of signatures is independent of text length.
This generalises the partitioning in Li et al., "Pass-Join" (2011), to any number of segments.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize

MAX_EDITS = 2

# Length changes that two edits can make to two segments without shortening the text overall.
_LENGTH_DELTAS = ((0, 0), (1, 0), (2, 0), (0, 1), (0, 2), (1, 1), (1, -1), (-1, 1))
# (Minimum block size, segment count). With more segments, each signature covers more of the text,
# which limits false positive candidates in large blocks.
_SEGMENTS_BY_BLOCK_SIZE = ((100_000, 8), (500, 5), (0, 3))
_IDS_PER_LANE = 1024

_SIGNATURE = """xxhash64(
    block, base, i, j,
    substr(text, 1, i * base div parts),
    substr(
        text, (i + 1) * base div parts + grow_i + 1, j * base div parts - (i + 1) * base div parts
    ),
    substr(text, (j + 1) * base div parts + grow_i + grow_j + 1)
)"""


def find_similar_pairs(df: DataFrame) -> DataFrame:
    """Find similar pairs within each block, given columns ``id``, ``block`` and ``text``.

    Returns ``id_a`` < ``id_b``, ``block`` and ``distance``. Texts are deduplicated before matching
    and then joined back to their ids. That join is salted to spread frequent texts across tasks.
    """
    df = materialize(df.select("id", "block", "text"), "texts")
    text_counts = df.groupBy("block", "text").agg(F.count("*").alias("ids"))
    exact_matches = text_counts.filter("ids > 1").select(
        "block", "text", F.col("text").alias("other"), F.lit(0)
    )
    pairs = _find_similar_texts(text_counts.drop("ids")).union(exact_matches)

    salt_counts = text_counts.select(
        "block", "text", F.ceil(F.col("ids") / _IDS_PER_LANE).alias("lanes")
    )
    salted_ids = lookup_join(df, salt_counts, ["block", "text"], "inner").select(
        "block",
        F.col("text").alias("other"),
        F.pmod(F.xxhash64("id"), "lanes").alias("lane"),
        F.col("id").alias("other_id"),
    )
    pairs = pairs.join(
        salt_counts.withColumnRenamed("text", "other"), ["block", "other"]
    )
    replicated_pairs = lookup_join(df, pairs, ["block", "text"], "inner").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return (
        replicated_pairs.join(salted_ids.hint("merge"), ["block", "other", "lane"])
        .filter("distance > 0 OR id < other_id")
        .select(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
            "block",
            "distance",
        )
    )


def _find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return unique pairs of similar but non-identical texts.

    The output columns are ``block``, ``text``, ``other`` and ``distance``.
    """
    block_sizes = texts.groupBy("block").agg(F.count("*").alias("block_size"))
    with_block_size = lookup_join(texts, block_sizes, "block", "inner")
    longer = _generate_signatures(with_block_size, _LENGTH_DELTAS)
    shorter = _generate_signatures(
        with_block_size, _LENGTH_DELTAS[:1]
    ).withColumnRenamed("text", "other")
    # Force a sort-merge join: size estimates ignore the signature fan-out, so broadcast is unsafe.
    return (
        longer.join(shorter.hint("merge"), ["signature", "block"])
        .filter("length(text) > length(other) OR text > other")
        .select("block", "text", "other")
        .withColumn("distance", F.levenshtein("text", "other", MAX_EDITS))
        .filter("distance > 0")
        .distinct()
    )


def _generate_signatures(
    texts: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    layout_cases = [
        F.when(
            F.col("block_size") >= min_size,
            _segment_layouts(num_segments, length_deltas),
        )
        for min_size, num_segments in _SEGMENTS_BY_BLOCK_SIZE
    ]
    return (
        texts.select("block", "text", F.inline(F.coalesce(*layout_cases)))
        .withColumn("base", F.expr("length(text) - grow_i - grow_j"))
        .select("block", "text", F.expr(_SIGNATURE).alias("signature"))
    )


def _segment_layouts(
    num_segments: int, length_deltas: tuple[tuple[int, int], ...]
) -> Column:
    """Build an array of all combinations of two excluded segments and their length deltas.

    For adjacent segments, only the sum of the deltas matters.
    """
    layouts = [
        f"struct({num_segments} AS parts, {i} AS i, {j} AS j, {delta_i} AS grow_i, {delta_j} AS grow_j)"
        for i, j in combinations(range(num_segments), 2)
        for delta_i, delta_j in length_deltas
        if j > i + 1 or delta_j == 0
    ]
    return F.expr(f"array({', '.join(layouts)})")
