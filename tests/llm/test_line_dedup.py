"""Test deduplication of repeated line sequences against a brute-force reference."""

from __future__ import annotations

import math
import random
from collections import Counter

from salesmart.llm import queries
from salesmart.llm.line_dedup import remove_repeated_lines
from tests.llm.texts import Document, make_edge_case_documents, windows
from tests.support import bag, collect_by_key


def reference_line_dedup(rows: list[Document]) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines, removed = text.split("\n") if text else [], set()
        stripped = [line.encode().strip() for line in lines]
        non_blank_lines = [(i, line) for i, line in enumerate(stripped) if line]
        for window in windows(non_blank_lines, 3):
            line_numbers, content = zip(*window)
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        kept_text = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
            if removed
            else text
        )
        results[doc_id, text] = doc_id, len(lines), len(removed), kept_text
    return Counter(results[row] for row in rows)


def test_removes_later_occurrences_and_merges_overlaps(documents):
    rows = [(2, "x\n a \n\nb\r\nc\nd\ny"), (1, "a\nb\nc\nd"), (3, "a\nb\nz\nc\nd")]
    kept_text_by_id = collect_by_key(
        remove_repeated_lines(documents(rows)), "doc_id", "kept_text"
    )
    assert kept_text_by_id == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb\nz\nc\nd"}


def test_handles_edge_cases_and_column_name_collisions(documents):
    rng = random.Random(0)
    lines = [*"abcdefg", "", " ", " a", "é"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(20)))) for n in range(80)]
    rows += [*make_edge_case_documents(), *rows[:9], (None, rows[0][1])]
    rows.append((-1, "\n".join(str(n % 30_000) for n in range(50_000))))
    result_df = remove_repeated_lines(documents(rows, "lines", "kept_text"))
    summary_df = result_df.selectExpr(
        "doc_id", "n_lines", "size(removed_lines)", "kept_text"
    )
    assert bag(summary_df) == reference_line_dedup(rows)
    assert bag(result_df, "lines") == {("mine",): len(rows)}


def test_handles_empty_input(documents):
    assert remove_repeated_lines(documents([])).collect() == []


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_documents):
    assert bag(queries.repeated_lines(spark, corpus_dir)) == reference_line_dedup(
        sample_documents
    )
