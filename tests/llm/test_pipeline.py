"""Test each corpus pipeline stage. The documents, toxic term and benchmark are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.session import create_small_dataframe
from salesmart.storage.scratch import materialize
from tests.llm.texts import (
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag


@pytest.fixture
def folder_with(spark, documents, tmp_path, tokenizer_dir):
    """Provide an input table writer. Extra document columns collide with the operators' columns."""

    def write_tables(rows: list, labels: list, items: list) -> str:
        docs_df = documents(rows, "score", "kept", "row", "n_hit")
        tables = {
            "documents": docs_df.withColumn("n_chars", F.length("text")),
            "labels": create_small_dataframe(spark, labels, "doc_id long, toxic int"),
            "benchmark": documents(items).toDF("item_id", "text"),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, folder_with):
    footer = "all\nrights\nreserved"
    essay = generate_text(501, 300)
    question = generate_text(502, 12)
    rows = [
        (n, generate_text(n, 30, 100) + " blockhead" * (n % 5 == 0)) for n in range(50)
    ]
    rows += [(50, footer), (51, f"news\n{footer}"), (52, f"{footer}\n")]
    rows += [
        (53, essay),
        (54, replace_random_words(essay, 0, 3)),
        (55, f"see {question}"),
        *make_edge_case_documents(),
    ]
    input_dir = folder_with(
        rows, [(n, int(n % 5 == 0)) for n in range(40)], [(1, question)]
    )

    docs_df, removed_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids[name] = sorted(
            n
            for (n,) in (bag(docs_df, "doc_id") - bag(filtered_df, "doc_id")).elements()
        )
        docs_df = filtered_df
    assert removed_ids == {
        "toxicity": list(range(0, 50, 5)),
        "line_dedup": [52],
        "near_dedup": [54, 903, 903, 903],
        "decontamination": [55],
    }
    assert bag(docs_df.filter("doc_id = 51")) == {
        (51, "news", "mine", "mine", "mine", "mine", 4): 1
    }
    assert bag(
        packing_stage(spark, docs_df, input_dir).filter("piece = 0"), "doc_id"
    ) == bag(docs_df, "doc_id")


def test_handles_empty_input(spark, folder_with):
    assert bag(corpus_pipeline.run(spark, folder_with([], [], []))) == Counter()
