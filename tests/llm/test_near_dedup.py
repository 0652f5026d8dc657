"""Test HyperMinHash sketches, and check near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from salesmart.llm import corpus, hyperminhash, near_dedup, queries
from salesmart.llm.near_dedup import SimilarityConfig, group_near_duplicates
from tests.llm.texts import (
    Document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    windows,
    split_words,
)
from tests.support import bag

OUTPUT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_near_dedup(rows: list[Document], shingle_size: int) -> Counter:
    shingle_sets = []
    for doc_id, text in rows:
        words = [word.lower() for word in split_words(text)]
        shingle_sets.append(
            (doc_id, set(windows(words, min(shingle_size, len(words)) or 1)))
        )
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        intersection_size = len(left & right)
        if 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (n, len(shingles), min(groups[n]), n == min(groups[n]))
        for n, shingles in shingle_sets
    )


def make_sketch_pair(seed: int, n_shared: int, n_exclusive: int) -> np.ndarray:
    hashes = np.random.default_rng(seed).integers(
        2**64, size=n_shared + 2 * n_exclusive, dtype=np.uint64
    )
    return np.array(
        [
            hyperminhash.build_sketch(np.sort(subset))
            for subset in (hashes[n_exclusive:], hashes[:-n_exclusive])
        ]
    )


@pytest.mark.parametrize(
    "common, own, bias", [(8, 1, 0.01), (800, 100, 0.01), (0, 3000, 1e-4)]
)
def test_jaccard_estimates_are_unbiased(common, own, bias):
    probs = hyperminhash.leading_zero_probabilities([common + own])
    estimates = []
    for seed in range(1000):
        pair = make_sketch_pair(seed, common, own)
        estimates.append(
            hyperminhash.estimate_jaccard(pair[0], probs[0], pair[1:], probs)
        )
    similarity = common / (common + 2 * own)
    assert np.mean(estimates) == pytest.approx(similarity, abs=bias)
    assert np.min(estimates) >= hyperminhash.estimate_lower_bound(similarity)


@pytest.mark.parametrize("own", [1, 10, 300])
def test_band_collision_rate_matches_theory_across_set_sizes(own):
    pairs = [make_sketch_pair(seed, 8 * own, own) for seed in range(500)]
    band_keys = np.array([hyperminhash.compute_band_keys(pair, 6) for pair in pairs])
    collisions = band_keys[:, 0] == band_keys[:, 1]
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.8**6, abs=0.02
    )


def test_handles_edge_cases_and_column_name_collisions(documents):
    rows = [
        *make_edge_case_documents(),
        (1, "One\ttwo"),
        (2, "one TWO "),
        (3, "one"),
        (4, "É"),
        (5, "é"),
    ]
    rows += [
        (6, generate_text(6, 104)),
        (7, generate_text(6, 84)),
        (8, generate_text(8, 104)),
        (9, generate_text(8, 83)),
    ]
    rows.append((10, replace_random_words(dict(rows)[905], 0, 500)))
    result_df = group_near_duplicates(documents(rows, "digest", "kept"))
    assert bag(result_df, *OUTPUT_COLUMNS) == reference_near_dedup(rows, 5)
    assert bag(result_df, "digest") == {("mine",): len(rows)}


@pytest.mark.parametrize("sides", [1000, 0], ids=["in_tiles", "by_rare_shingles"])
def test_finds_all_near_threshold_and_transitive_matches(documents, monkeypatch, sides):
    monkeypatch.setattr(near_dedup, "_SIDE_BYTES", 50_000)
    monkeypatch.setattr(near_dedup, "_CROWD_SIDES", sides)
    rows = [
        (n, replace_random_words(generate_text(0, 100 - n % 7), n, 3 + n % 3))
        for n in range(150)
    ]
    chain_words = generate_text(1, 600).split()
    rows += [
        (1000 + step * 7 % 50, " ".join(chain_words[step * 10 :][:100]))
        for step in range(50)
    ]
    expected = reference_near_dedup(rows, 2)
    assert 10 < sum(row[-1] for row in expected) < 140
    assert (
        bag(
            group_near_duplicates(documents(rows), SimilarityConfig(2)), *OUTPUT_COLUMNS
        )
        == expected
    )


def test_shared_boilerplate_alone_produces_no_candidate_pairs(documents):
    rows = [(n, f"{generate_text(0, 85)} {generate_text(n, 15)}") for n in range(1, 60)]
    rows.append((60, f"{generate_text(0, 85)} {generate_text(1, 14)} last"))
    docs_df = corpus.select_with_key(documents(rows), "text").selectExpr(
        "*", "1 AS weight", "99 AS n_shingles"
    )
    buckets_df = near_dedup._rare_shingle_buckets(docs_df, SimilarityConfig(2))
    assert set(bag(buckets_df.filter("leads"), "doc_id")) == {(1,), (60,)}


def test_handles_empty_input(documents):
    assert group_near_duplicates(documents([])).collect() == []


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_documents):
    assert bag(
        queries.near_duplicate_groups(spark, corpus_dir)
    ) == reference_near_dedup(sample_documents, 2)
