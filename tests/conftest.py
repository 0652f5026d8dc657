from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from salesmart.session import start_local_session, settings
from salesmart.storage.catalog import Schema
from salesmart.storage.keyed import HASH_BLOCKS_SETTING, IDS_PER_BLOCK_SETTING
from salesmart.storage.scratch import CHECKPOINT_SETTING
from tests.rows import RawTableFactory, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    test_conf = {"spark.sql.shuffle.partitions": "3", "spark.driver.memory": "4g"}
    session = start_local_session(
        4, {**test_conf, "spark.sql.warehouse.dir": str(base_dir / "warehouse")}
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def make(spark) -> RawTableFactory:
    return RawTableFactory(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name, table in make_edge_case_tables().items():
        pq.write_table(table.slice(0, 0), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def new_schema(spark, tmp_path):
    """Return a factory for uniquely named schemas that don't exist in the catalog yet."""

    def make_schema(label: str = "sales", **options) -> Schema:
        name = f"{label}_{uuid4().hex[:8]}"
        return Schema(spark, name, str(tmp_path / name), **options)

    return make_schema


@pytest.fixture
def tables(spark, new_schema) -> Iterator[Schema]:
    """Yield a schema for keyed tables, with partitions small enough that test data spans several."""
    with settings(spark, {IDS_PER_BLOCK_SETTING: "200", HASH_BLOCKS_SETTING: "3"}):
        yield new_schema("keyed")


@pytest.fixture
def values(spark):
    """Return a factory that builds a DataFrame from a SQL VALUES list."""
    return lambda rows, columns="id, v": spark.sql(
        f"SELECT * FROM VALUES {rows} AS t({columns})"
    )
