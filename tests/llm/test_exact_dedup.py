"""Test streaming deduplication against a reference, including restarts and digest collisions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import ExactDeduplicator
from tests.llm.texts import Document, make_edge_case_documents
from tests.support import Stopped, bag


def reference_exact_dedup(rows: list[Document]) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids)
    )


def summarise_result(deduplicator: ExactDeduplicator) -> Counter:
    return bag(deduplicator.verdicts(), "doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def deliver(spark, documents, tmp_path):
    """Provide a helper that adds a file to the source directory and returns a new deduplicator."""

    def append_batch(rows: list[Document], **options) -> ExactDeduplicator:
        source_dir = f"{tmp_path}/in box"
        documents(rows, "digest", "holder").coalesce(1).write.parquet(
            source_dir, mode="append"
        )
        return ExactDeduplicator(spark, source_dir, f"{tmp_path}/out", **options)

    return append_batch


def test_state_persists_across_restarts_and_late_smaller_id_is_kept(
    spark, deliver, monkeypatch
):
    first_batch = [
        *make_edge_case_documents(),
        (5, "a \n b"),
        (6, " a b"),
        (7, "a\u00a0b"),
    ]
    second_batch = [(4, "a\tb"), (8, "a b"), (9, "\r\na  b"), (10, None)]
    deliver(first_batch).catch_up()
    deduplicator = deliver(second_batch)
    original_record_batch = ExactDeduplicator._record_batch

    def record_batch_then_fail(*args):
        original_record_batch(*args)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(ExactDeduplicator, "_record_batch", record_batch_then_fail)
        deduplicator.catch_up()
    deduplicator.catch_up()
    assert summarise_result(deduplicator) == reference_exact_dedup(
        first_batch + second_batch
    )


def test_digest_collisions_are_resolved_by_comparing_bytes(deliver, monkeypatch):
    monkeypatch.setattr("salesmart.llm.exact_dedup._NAMED_FILES", 0)
    batches = [
        [(5, "a a"), (6, "b b"), (7, "long")],
        [(1, "b  b"), (2, "c c"), (8, "a\na")],
    ]
    for rows in batches:
        deduplicator = deliver(rows, digest=lambda text: F.length(text).cast("string"))
        deduplicator.catch_up()
    assert summarise_result(deduplicator) == reference_exact_dedup(
        [row for rows in batches for row in rows]
    )


def test_handles_empty_input(deliver):
    deduplicator = deliver([])
    deduplicator.catch_up()
    assert not summarise_result(deduplicator)
