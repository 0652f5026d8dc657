"""Test relative Lempel-Ziv factors and substring deduplication against brute-force references."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm import queries, substring_dedup
from salesmart.llm.substring_dedup import (
    find_greedy_factors,
    find_long_factors,
    remove_repeated_passages,
)
from tests.llm.texts import (
    Document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    sha256,
    windows,
    split_words,
)
from tests.support import bag

_WORDS = st.lists(st.sampled_from([b"a", b"b"]), max_size=30)


def reference_substring_dedup(rows: list[Document], width: int) -> Counter:
    sorted_rows = sorted(rows, key=lambda row: math.inf if row[0] is None else row[0])
    first_id_by_window, results = {}, Counter()
    for doc_id, text in sorted_rows:
        words, removed = split_words(text), set()
        for start, window in enumerate(windows(words, width)):
            if first_id_by_window.setdefault(window, doc_id) != doc_id:
                removed.update(range(start, start + width))
        kept_text = b" ".join(word for i, word in enumerate(words) if i not in removed)
        results[doc_id, len(words), len(removed), sha256(kept_text)] += 1
    return results


def summarise_result(result_df) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            sha256(b" ".join(split_words(row.kept_text))),
        )
        for row in result_df.collect()
    )


@settings(deadline=None, database=None)
@given(_WORDS, _WORDS, st.integers(1, 5))
def test_factors_are_longest_matches_that_cover_every_shared_window(
    words, reference, width
):
    covered = set()
    for start, length, source_start in find_greedy_factors(words, reference, width):
        assert (
            words[start : start + length]
            == reference[source_start : source_start + length]
        )
        assert tuple(words[start : start + length + 1]) not in windows(
            reference, length + 1
        )
        covered.update(range(start, start + length - width + 1))
    reference_windows = set(windows(reference, width))
    assert covered == {
        i
        for i, window in enumerate(windows(words, width))
        if window in reference_windows
    }


def test_handles_edge_cases_and_column_name_collisions_with_multi_hop_shuffle(
    documents, monkeypatch
):
    monkeypatch.setattr("salesmart.llm.parcels._FAN_OUT", 3)
    monkeypatch.setattr("salesmart.llm.substring_dedup._INDEXED_BYTES", 50_000)
    passage = generate_text(1, 200)
    rows = [
        *make_edge_case_documents(),
        *[
            (n, f"{generate_text(n, n)}\n{replace_random_words(passage, n, 9)}")
            for n in range(10, 40)
        ],
        *[(n, generate_text(n, 300, vocabulary=3)) for n in range(40, 50)],
        (1, "again " * 500),
        (2, "again " * 7),
        (3, "again " * 6),
        (4, "Again " * 7),
    ]
    result_df = remove_repeated_passages(
        documents(rows, "variant", "n_words"), 7, block_windows=16
    )
    assert summarise_result(result_df) == reference_substring_dedup(rows, 7)
    assert bag(result_df, "variant") == {("mine",): len(rows)}


@pytest.mark.parametrize("tag_bits", [32, 1], ids=["own_tags", "clashing_tags"])
def test_removes_passages_copied_from_multiple_sources(
    documents, monkeypatch, tag_bits
):
    def blocks_with_truncated_tags(*args):
        return (
            (n, tag % 2**tag_bits, *rest) for n, tag, *rest in original_blocks(*args)
        )

    original_blocks = substring_dedup._blocks
    monkeypatch.setattr(substring_dedup, "_blocks", blocks_with_truncated_tags)
    sentences = [f"{generate_text(n, 3 + n % 9)} é{n}." for n in range(40)]
    rows = [
        (n, " ".join(random.Random(n).sample(sentences, 1 + n % 12))) for n in range(60)
    ]
    result_df = remove_repeated_passages(documents(rows), 7, block_windows=32)
    assert summarise_result(result_df) == reference_substring_dedup(rows, 7)


@pytest.mark.parametrize("fan_out", [2, 512], ids=["several_hops", "one_hop"])
def test_removes_passage_from_every_block_of_later_documents(
    documents, monkeypatch, fan_out
):
    monkeypatch.setattr("salesmart.llm.parcels._FAN_OUT", fan_out)
    monkeypatch.setattr("salesmart.llm.substring_dedup._INDEXED_BYTES", 10_000)
    passage = generate_text(0, 13)
    later_rows = [
        (n, " ".join(f"{generate_text(n + k, 300)} {passage}" for k in range(8)))
        for n in (10, 20)
    ]
    docs_df = documents([(1, passage)]).union(documents(later_rows))
    result_df = remove_repeated_passages(docs_df, 13)
    assert summarise_result(result_df) == reference_substring_dedup(
        [(1, passage), *later_rows], 13
    )


def test_each_duplicate_document_yields_one_factor(documents):
    factors_df = find_long_factors(
        documents([(n, generate_text(1, 200)) for n in range(300)]), 13
    )
    assert bag(factors_df, "doc_id", "length") == {(n, 200): 1 for n in range(1, 300)}


def test_duplicate_pairs_hash_evenly_across_buckets():
    pairs = np.full((4, 6400), 7)
    pairs[1] = np.arange(6400) * 64
    bucket_sizes = np.bincount(substring_dedup._hash_pairs(pairs) % 64, minlength=64)
    assert 50 < bucket_sizes.min() and bucket_sizes.max() < 150


def test_factor_records_source_and_kept_text_preserves_whitespace(documents):
    docs_df = documents([(1, "x a b c d y"), (2, "one\n\ntwo a b\tc d three\nfour")])
    columns = ("doc_id", "start", "length", "source_id", "source_start")
    assert bag(find_long_factors(docs_df, 3), *columns) == {(2, 2, 4, 1, 1): 1}
    assert ("one\n\ntwo three\nfour",) in bag(
        remove_repeated_passages(docs_df, 3), "kept_text"
    )


def test_handles_empty_input(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_documents):
    assert bag(
        queries.repeated_passages(spark, corpus_dir)
    ) == reference_substring_dedup(sample_documents, 13)
