from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import Document


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for (doc_id, text) DataFrames, with any extra columns set to 'mine'."""

    def make_documents(rows: list[Document], *extra_columns: str):
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array(["mine"] * len(rows), pa.string())
                for name in extra_columns
            },
        }
        return spark.createDataFrame(pa.table(columns))

    return make_documents


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_documents(corpus_dir) -> list[Document]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
    return Path(os.environ["TOKENIZER_DIR"])
