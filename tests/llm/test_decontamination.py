"""Test benchmark decontamination against a brute-force reference. All test data is synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from salesmart.llm import decontamination, queries
from salesmart.llm.decontamination import find_contamination
from salesmart.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, make_translation_table
from tests.llm.texts import (
    Document,
    make_edge_case_documents,
    generate_text,
    sha256,
    windows,
)
from tests.support import bag


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_decontamination(rows: list[Document], items: list[Document]) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for ngram in windows(words, min(len(words), 10) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    results = Counter()
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = reference_words(text)
        hit_positions = set()
        matched_ids = set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(windows(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        results[
            doc_id,
            len(words),
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        ] += 1
    return results


def summarise_result(result_df) -> Counter:
    item_exprs = ("size(item_ids)", "sha2(array_join(item_ids, ','), 256)")
    return bag(
        result_df.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "n_hit > 0")
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 3000], ids=["whole", "in_parts"])
def test_handles_edge_cases_and_column_name_collisions(documents, broadcast_bytes):
    question = generate_text(1, 25)
    items = [
        *[(item_id, question) for item_id in (9, 9, 10)],
        (2, "Ünï, 文字!"),
        (3, None),
        (4, "?!"),
        (5, "x" * 5000),
        (None, generate_text(901, 12)),
    ]
    rows = [
        *make_edge_case_documents(),
        (1, f"Before: {question.upper().replace(' ', '_-')}... after"),
        (2, " ".join(question.split()[3:12])),
        (3, " ".join(question.split()[3:13])),
        (4, "ünï 文字"),
    ]
    docs_df = documents(rows, "variant", "hit_spans")
    benchmark_df = documents(items).toDF("item_id", "text")
    result_df = find_contamination(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert summarise_result(result_df) == reference_decontamination(rows, items)
    assert bag(result_df, "variant") == {("mine",): len(rows)}


def test_removes_matched_spans_from_clean_text(documents):
    benchmark_df = documents([(1, "two plus two")]).toDF("item_id", "text")
    result_df = find_contamination(
        documents([(1, "Say:\nTwo, plus TWO? Four."), (2, None)]), benchmark_df
    )
    assert bag(result_df, "clean_text") == {("Say:\nFour.",): 1, (None,): 1}


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", property(lambda self: np.ones(len(self.starts), "u8"))
    )
    ngrams = decontamination._NGramSet(["a", "b"], [b"one two", b"three four"], 2)
    tokenized = TokenizedTexts(
        [b"zero three four"], make_translation_table(NOT_ALPHANUMERIC, lower=True)
    )
    assert list(ngrams.hits(tokenized)) == [(1, 2, {"b"})]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_input(documents, rows, items):
    result_df = find_contamination(
        documents(rows), documents(items).toDF("item_id", "text")
    )
    assert summarise_result(result_df) == reference_decontamination(rows, items)


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_documents):
    items = list(
        zip(*pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pydict().values())
    )
    assert bag(
        queries.benchmark_overlap(spark, corpus_dir)
    ) == reference_decontamination(sample_documents, items)
