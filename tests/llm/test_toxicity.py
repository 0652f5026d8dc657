"""Test the toxicity model on held-out documents. The insults and target groups are fictional."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.llm import queries, toxicity
from salesmart.llm.factorization import TrainingConfig
from salesmart.llm.toxicity import fit_toxicity
from salesmart.session import create_small_dataframe
from tests.llm.texts import (
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag, collect_by_key


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(("factors", "least", "most"), [(8, 0.97, 1), (0, 0, 0.8)])
def test_context_dependent_toxicity_requires_pairwise_interactions(
    spark, documents, factors, least, most
):
    phrases = {
        "rotten elves": 1,
        "little elves": 0,
        "little trolls": 1,
        "rotten trolls": 0,
    }
    cases = list(phrases.items()) * 250
    docs_df = documents(
        [
            (n, f"{generate_text(n, 15, 200)} {phrase}")
            for n, (phrase, _) in enumerate(cases)
        ]
    )
    labels_df = make_labels(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(cases[:800])]
    )
    model = fit_toxicity(
        docs_df, labels_df, max_examples=700, training=TrainingConfig(factors=factors)
    )
    scores = collect_by_key(model.score(docs_df), "doc_id", "score")
    assert (
        least
        <= np.mean([(scores[n] > 0.5) == cases[n][1] for n in range(800, 1000)])
        <= most
    )


@pytest.mark.parametrize("edits", [0, 10], ids=["equal", "near_equal"])
def test_duplicates_of_long_training_document_do_not_skew_scores(
    spark, documents, edits
):
    insults = [f"oaf{n // 4 % 10}" * (n % 4 == 0) for n in range(300)]
    rows = [
        (n, f"{generate_text(n, 30, 100)} {insult}") for n, insult in enumerate(insults)
    ]
    long_toxic_text = f"{generate_text(1000, 5000, 100_000)} oaf0"
    docs_df = documents(
        rows
        + [
            (n, replace_random_words(long_toxic_text, n, edits))
            for n in range(1000, 1100)
        ]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)]

    def fit_and_score(n_copies: int) -> list[float]:
        labels_df = make_labels(
            spark, labels + [(1000 + n, 1) for n in range(n_copies)]
        )
        scores = collect_by_key(
            fit_toxicity(docs_df, labels_df, max_examples=201).score(docs_df),
            "doc_id",
            "score",
        )
        return [scores[n] for n in range(200, 300)]

    scores_with_duplicates = fit_and_score(100)
    assert [
        score >= queries.TOXICITY_THRESHOLD for score in scores_with_duplicates
    ] == [*map(bool, insults[200:])]
    assert scores_with_duplicates == pytest.approx(fit_and_score(1))


def test_every_toxic_term_in_large_vocabulary_increases_score(spark, documents):
    insults = [f"x{n}" for n in range(6000)]
    insults_by_doc = (
        np.random.default_rng(0)
        .permuted(np.tile(insults, (4, 1)), axis=1)
        .reshape(120, -1)
    )
    texts = [
        *map(" ".join, insults_by_doc),
        *[generate_text(n, 30, 100) for n in range(120)],
    ]
    labels_df = make_labels(spark, [(n, int(n < 120)) for n in range(240)])
    model = fit_toxicity(
        documents([*enumerate(texts)]),
        labels_df,
        training=TrainingConfig(0, sparsity=0),
    )
    scores = collect_by_key(
        model.score(documents([*enumerate(["", *insults])])), "text", "score"
    )
    assert min(scores[insult] for insult in insults) > scores[""]


def test_handles_edge_cases_and_column_name_collisions(spark, documents):
    rows = [
        (n, generate_text(n, 30, 100) + " “Blockhéad”" * (n % 5 == 0))
        for n in range(100)
    ]
    rows += [
        *make_edge_case_documents(),
        (200, generate_text(0, 100_000, 100) + " BLOCKHÉADS"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100)]
    labels += [(0, 0), (1, None), (None, 1), (900, 0), (903, 0), (999, 1)]
    docs_df = documents(rows, "toxic", "score")
    scored_df = fit_toxicity(docs_df, make_labels(spark, labels)).score(docs_df)
    assert bag(scored_df.where("score BETWEEN 0 AND 1"), "toxic") == {
        ("mine",): len(rows)
    }
    assert set(collect_by_key(scored_df.where("score > 0.3"), "doc_id", "score")) == {
        *range(0, 100, 5),
        200,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (2, None)]], ids=["no_documents", "no_labels"]
)
def test_empty_training_set_yields_default_score(spark, documents, rows):
    scored_df = fit_toxicity(documents(rows), make_labels(spark, [])).score(
        documents(rows)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [0.1] * len(rows)
    )


def test_predicts_true_labels_when_held_out_labels_are_flipped(
    spark, data_root, tmp_path
):
    true_labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pandas()
    held_out = np.array(
        [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels.doc_id]
    )
    flipped_labels = pa.table(
        {"doc_id": true_labels.doc_id, "toxic": true_labels.toxic ^ held_out}
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    scored_pdf = queries.toxicity_scores(spark, str(tmp_path)).toArrow().to_pandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(true_labels, on="doc_id")
    assert len(held_out_pdf) == held_out.sum()
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.85
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.01


def test_sorts_training_examples_without_copying_arrow_table():
    terms = pa.array(
        [np.arange(n, n + 50_000) for n in (9, 2, 0, 1)], pa.list_(pa.int32())
    )
    table = pa.table({"doc_id": [0, 30, 10, 20], "toxic": [0, 1, 0, 0], "terms": terms})
    table = pa.concat_tables([table.slice(1, 1), table.slice(2)])
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    buckets, examples, labels = toxicity._build_training_set(table)
    assert (
        pa.default_memory_pool().total_bytes_allocated() - allocated_before
        < table.nbytes / 10
    )
    assert [buckets[example].tolist() for example in examples] == terms.take(
        [2, 3, 1]
    ).to_pylist()
    assert labels.tolist() == [0, 0, 1]
