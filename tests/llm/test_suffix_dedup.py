"""Test distributed suffix sorting and byte-level deduplication against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import difference_cover, parcels, queries
from salesmart.llm.difference_cover import compute_suffix_ranks
from salesmart.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import (
    Document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    sha256,
    windows,
)
from tests.support import bag


def reference_suffix_dedup(rows: list[Document], min_length: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        substring for _, text in texts for substring in windows(text, min_length)
    )
    results = Counter()
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start, substring in enumerate(windows(text, min_length)):
            if counts[substring] > 1:
                removed_mask[start : start + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results[
            doc_id,
            len(text),
            sum(removed_mask),
            len(re.findall(b"\1+", removed_mask)),
            sha256(kept_bytes),
        ] += 1
    return results


def summarise_result(result_df) -> Counter:
    summary_exprs = (
        "n_bytes",
        "n_removed",
        "size(removed_spans)",
        "sha2(kept_bytes, 256)",
    )
    return bag(result_df.selectExpr("doc_id", *summary_exprs))


@pytest.mark.parametrize(("depth", "fan_out"), [(9, 2), (28, 3), (80, 512)])
def test_ranks_order_suffixes_across_shards(spark, monkeypatch, depth, fan_out):
    monkeypatch.setattr(parcels, "_FAN_OUT", fan_out)
    rng = np.random.default_rng(depth)
    periodic = np.tile([1, 2, 1, 1, 2], 200)
    periodic[rng.integers(1000, size=12)] = rng.integers(3, size=12)
    texts = [
        periodic,
        periodic[7:500],
        rng.integers(1, 3, 700),
        np.ones(100, int),
        [1],
        [],
    ]
    shards = [
        (shard_id, parcels.pack(np.array(text))) for shard_id, text in enumerate(texts)
    ]
    shards = spark.createDataFrame(shards, "shard long, values binary")
    ranks_by_shard = dict(
        compute_suffix_ranks(shards, depth, 2300, 21, range_records=300).collect()
    )

    prefix_ranks = []
    for shard_id, text in enumerate(texts):
        for start, rank in enumerate(parcels.unpack(ranks_by_shard[shard_id])[0]):
            prefix = tuple(text[start : start + depth])
            assert (rank > 0) == (len(prefix) == depth and 0 not in prefix)
            prefix_ranks += [(prefix, rank)] if rank else []
    counts = Counter(prefix_ranks)
    ranks = [rank for _, rank in sorted(counts)]
    assert ranks == sorted(set(ranks)) and len(ranks) == len(dict(prefix_ranks))
    assert all(rank % 2 == (count > 1) for (_, rank), count in counts.items())


def test_handles_edge_cases_and_column_name_collisions(documents):
    passage = generate_text(1, 100)
    rows = [
        *make_edge_case_documents(),
        *[
            (n, f"{generate_text(n, n)} {replace_random_words(passage, n, 2)}")
            for n in range(10, 40)
        ],
        (1, "a" * 40),
        (2, "b" * 41),
        (3, passage[:39]),
        (4, passage[39:78]),
    ]
    result_df = remove_repeated_bytes(
        documents(rows, "digest", "n_removed"), 40, shard_bytes=2000
    )
    assert summarise_result(result_df) == reference_suffix_dedup(rows, 40)
    assert bag(result_df, "digest") == {("mine",): len(rows)}


def test_matches_reference_with_multiple_volumes_and_multi_hop_shuffle(
    documents, monkeypatch
):
    monkeypatch.setattr(parcels, "_FAN_OUT", 3)
    monkeypatch.setattr("salesmart.llm.suffix_dedup._ANCHORED_STRINGS", 20)
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("aé", [9, 1], k=rng.randrange(200)))) for n in range(30)
    ]
    result_df = remove_repeated_bytes(documents(rows), 24, volume_suffixes=1500)
    assert summarise_result(result_df) == reference_suffix_dedup(rows, 24)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 100))]], ids=["empty", "no_repeats"]
)
def test_handles_empty_or_duplicate_free_input(documents, rows):
    assert summarise_result(
        remove_repeated_bytes(documents(rows))
    ) == reference_suffix_dedup(rows, 200)


def test_sample_corpus_matches_reference(spark, corpus_dir, sample_documents):
    assert bag(queries.repeated_bytes(spark, corpus_dir)) == reference_suffix_dedup(
        sample_documents, 200
    )


@pytest.mark.parametrize("widths", [(9, 9), (27, 27, 27), (63, 1, 63), (0, 40, 0, 54)])
def test_ranks_tuples_of_any_bit_width_without_argsort(monkeypatch, widths):
    rng = np.random.default_rng(0)
    fields = [rng.choice(rng.integers(2**width, size=9), 500) for width in widths]
    fields[0] ^= rng.integers(2, size=500) * bool(widths[0])
    records = list(zip(*fields))
    ranks = {record: rank for rank, record in enumerate(sorted(set(records)))}
    monkeypatch.delattr(np, "argsort")
    assert difference_cover._rank_tuples(fields).tolist() == [
        ranks[record] for record in records
    ]
