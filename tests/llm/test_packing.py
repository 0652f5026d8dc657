"""Test that token ids match the tokenizer and that packing is valid, efficient and reversible."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import queries
from salesmart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from salesmart.llm.packing_plan import Placement, plan_packing
from salesmart.llm.tokens import Encoder
from tests.llm.texts import make_edge_case_documents


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Path:
    return tokenizer_dir / "byte_bpe_50k.json"


def reference_chunks(tokenizer_path: Path, rows: list, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = list(range(len(ids) % capacity or capacity, len(ids), capacity))
        for index, (start, chunk) in enumerate(
            zip([0, *boundaries], np.split(ids, boundaries))
        ):
            chunks.append((doc_id, index, start, len(chunk), chunk.tobytes()))
    return chunks


def validate_and_count_sequences(
    assignments: list[tuple[int, int, int]], capacity: int
) -> int:
    """Count sequences in (sequence, offset, length) assignments, asserting no gaps or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(assignments):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def count_planned_sequences(plan: list[Placement]) -> int:
    return max(p.first_sequence + p.count // p.per_sequence for p in plan)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 9),
    st.sampled_from([1, 50]),
)
def test_plan_assigns_each_item_exactly_once(counts, groups, scale):
    histogram = {length * scale: count for length, count in counts.items()}
    ranks, assignments = [], []
    for placement in plan_packing(histogram, 60 * scale, groups, small_share=0.1):
        for i in range(placement.count):
            sequence_index, slot = divmod(i, placement.per_sequence)
            ranks.append((placement.length, placement.first_rank + i))
            offset = placement.first_offset + slot * placement.length
            assignments.append(
                (placement.first_sequence + sequence_index, offset, placement.length)
            )
    assert sorted(ranks) == sorted(
        (n, rank) for n in histogram for rank in range(histogram[n])
    )
    validate_and_count_sequences(assignments, 60 * scale)


def test_configuration_packing_is_optimal_on_best_fit_worst_case():
    scale = 10**9
    histogram = {516: 6 * scale, 264: 6 * scale, 260: 6 * scale, 248: 12 * scale}
    assert (
        count_planned_sequences(plan_packing(histogram, 1024, small_share=0.5))
        == 11 * scale
    )
    assert (
        count_planned_sequences(
            plan_packing(histogram, 1024, groups=5, small_share=0.2)
        )
        == 9 * scale
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name, specials_as_text):
    tokenizer_json = (tokenizer_dir / name).read_text("utf-8")
    encoder = Encoder(tokenizer_json, specials_as_text)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = specials_as_text
    fragments = [*" \n\t\x1c\x85\xa0'.9é文😀", "'s", "'ll", "the", "  ", "ing"]
    texts = [
        "".join(sample)
        for sample in np.random.default_rng(0).choice(fragments, (500, 20))
    ]
    for text in [*texts, "", "a <|endoftext|> b", " " * 10_000 + "x" * 10_000]:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_edge_case_documents_round_trip_through_packing(documents, vocabulary):
    rows = make_edge_case_documents()
    assigned_df = assign_chunks_to_sequences(
        tokenize_and_chunk(documents(rows, "ids", "length"), vocabulary, 2, 64), 64
    )
    actual = Counter()
    for sequence in assemble_sequences(assigned_df).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual.update(zip(sequence.doc_ids, map(np.ndarray.tobytes, chunks)))
        assert len(sequence.ids) <= 64 * 4
    assert actual == Counter(
        (chunk[0], chunk[-1]) for chunk in reference_chunks(vocabulary, rows, 64)
    )


def test_handles_empty_input(documents, vocabulary):
    assert (
        assign_chunks_to_sequences(queries.token_pieces(documents([]))).collect() == []
    )


def test_sample_corpus_is_packed_efficiently(
    spark, corpus_dir, sample_documents, vocabulary
):
    layout = queries.packed_sequences(spark, corpus_dir).collect()
    expected = reference_chunks(vocabulary, sample_documents, 1024)
    assert sorted(row[:5] for row in layout) == sorted(
        (*c[:4], zlib.crc32(c[4])) for c in expected
    )
    n_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in layout], 1024
    )
    assert n_sequences <= 1.02 * sum(row.length for row in layout) / 1024
