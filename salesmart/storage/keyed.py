"""Partitioned catalog tables that jobs update by key, one batch at a time.

Each table is partitioned by a block id derived from its key. A batch reads and overwrites only the
partitions containing its keys, so its cost does not grow with the rest of the table. Data files
contain only current rows. A ``Release`` commits a batch atomically across all of its tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.joins import lookup_join
from salesmart.session import run_concurrently
from salesmart.storage.catalog import Schema
from salesmart.storage.release import BLOCK, Release
from salesmart.storage.scratch import materialize

# Both settings are read when a table is first written and stay fixed for that table afterwards.
IDS_PER_BLOCK_SETTING = "spark.salesmart.idsPerBlock"
HASH_BLOCKS_SETTING = "spark.salesmart.hashBlocks"
# Id ranges wrap around after this many blocks, so sparse ids cannot create one partition each.
_SERIAL_BLOCKS = 4096


@dataclass(frozen=True)
class KeyedTable:
    """A table's name, key columns (not necessarily unique) and partition expression template."""

    name: str
    key: tuple[str, ...]
    block_rule: str

    @classmethod
    def by_serial(cls, name: str, key: str) -> KeyedTable:
        """Range-partition on an increasing integer id, so that nearby ids share a partition."""
        return cls(name, (key,), f"pmod({key} DIV {{ids_per_block}}, {_SERIAL_BLOCKS})")

    @classmethod
    def by_hash(cls, name: str, *key_columns: str) -> KeyedTable:
        return cls(
            name, key_columns, f"pmod(xxhash64({key_columns[0]}), {{hash_blocks}})"
        )


class AffectedBlocks(NamedTuple):
    """The contents of the overwritten partitions, before and after a write."""

    before: DataFrame
    after: DataFrame


class Batch:
    """Pending writes to a schema, at most one per table. Reads see the pre-batch state."""

    def __init__(self, schema: Schema):
        self.schema = schema
        self.release = Release(schema)
        self._writes: dict[KeyedTable, Callable[[], AffectedBlocks]] = {}
        self._rules: dict[KeyedTable, str | None] = {}

    def has(self, table: KeyedTable) -> bool:
        """Return whether the table is published and partitioned by block."""
        return self._stored_rule(table) is not None

    def near(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Return all existing rows in the partitions that the given keys map to."""
        return self._read(
            table, self._blocks(table, keys_df.select(*table.key).dropna())
        ).drop(BLOCK)

    def matching(self, table: KeyedTable, keys_df: DataFrame) -> DataFrame:
        """Return the existing rows that match one of the given keys."""
        key_lookup = sized_lookup(keys_df.select(*table.key).distinct())
        return lookup_join(
            self.near(table, keys_df), key_lookup, table.key, "left_semi"
        )

    def replace(self, table: KeyedTable, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writes[table] = partial(self._write_whole, table, df)

    def append(
        self, table: KeyedTable, df: DataFrame, removing: DataFrame | None = None
    ) -> None:
        """Append ``df`` after deleting existing rows whose key appears in ``removing``."""
        if self.has(table):
            self._writes[table] = partial(self._write_blocks, table, df, removing)
        elif self.release.live_table(table.name):
            raise ValueError(f"{table.name} belongs to a job that replaces it whole")
        else:
            self.replace(table, df)

    def upsert(
        self, table: KeyedTable, df: DataFrame, delete_flag: str | None = None
    ) -> None:
        """Insert or replace by key. A row whose ``delete_flag`` column is true deletes its key."""
        df = materialize(df, "upserts") if self.has(table) else df
        upserts_df = (
            df.filter(~F.col(delete_flag)).drop(delete_flag) if delete_flag else df
        )
        self.append(table, upserts_df, removing=df)

    def rewrite(
        self,
        table: KeyedTable,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions for the given keys by applying ``transform`` to their rows.

        The table must exist, and any row that ``transform`` adds must have one of the keys.
        """
        self._writes[table] = partial(self._rewrite_blocks, table, keys_df, transform)

    def stage(self) -> dict[KeyedTable, AffectedBlocks]:
        """Write the pending changes without publishing them, so that they can be audited."""
        self.release.require_sole_writer()
        writes, self._writes = self._writes, {}
        return dict(zip(writes, run_concurrently(self.schema.spark, *writes.values())))

    def publish(self) -> None:
        """Commit the changes to all tables atomically."""
        self.stage()
        self.release.publish()

    def _write_whole(self, table: KeyedTable, df: DataFrame) -> AffectedBlocks:
        get_conf = self.schema.spark.conf.get
        block_expr = table.block_rule.format(
            ids_per_block=int(get_conf(IDS_PER_BLOCK_SETTING, str(2**17))),
            hash_blocks=int(get_conf(HASH_BLOCKS_SETTING, "8")),
        )
        partitioned_df = self._with_block(table, df, block_expr).hint(
            "rebalance", BLOCK
        )
        staged_df = self.release.stage(
            table.name, partitioned_df, [BLOCK], block_rule=block_expr
        )
        return AffectedBlocks(staged_df.limit(0), staged_df)

    def _write_blocks(
        self, table: KeyedTable, inserts_df: DataFrame, deletes_df: DataFrame | None
    ) -> AffectedBlocks:
        keys_df = inserts_df.select(*table.key)
        if deletes_df is not None:
            deletes_df = deletes_df.select(*table.key)
            keys_df = keys_df.union(deletes_df)
        block_ids = self._blocks(table, keys_df)
        before_df = retained_df = self._read(table, block_ids)
        if not block_ids:
            return AffectedBlocks(before_df, before_df)
        if deletes_df is not None:
            retained_df = lookup_join(
                before_df, sized_lookup(deletes_df), table.key, "left_anti"
            )
        after_df = retained_df.unionByName(
            self._with_block(table, inserts_df, self._stored_rule(table))
        )
        return self._stage_blocks(table, block_ids, before_df, after_df)

    def _rewrite_blocks(
        self,
        table: KeyedTable,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> AffectedBlocks:
        block_ids = self._blocks(table, keys_df)
        before_df = self._read(table, block_ids)
        if not block_ids:
            return AffectedBlocks(before_df, before_df)
        after_df = self._with_block(
            table, transform(before_df.drop(BLOCK)), self._stored_rule(table)
        )
        return self._stage_blocks(table, block_ids, before_df, after_df)

    def _stage_blocks(
        self,
        table: KeyedTable,
        block_ids: list[int],
        before_df: DataFrame,
        after_df: DataFrame,
    ) -> AffectedBlocks:
        after_df = after_df.select(before_df.columns).hint("rebalance", BLOCK)
        return AffectedBlocks(
            before_df, self.release.stage_blocks(table.name, after_df, block_ids)
        )

    def _stored_rule(self, table: KeyedTable) -> str | None:
        if table not in self._rules:
            live_table = self.release.live_table(table.name)
            self._rules[table] = live_table and self.schema.property_of(
                live_table, "block_rule"
            )
        return self._rules[table]

    def _with_block(
        self, table: KeyedTable, df: DataFrame, block_expr: str
    ) -> DataFrame:
        """Add the block id. Null keys are never looked up, so they get a negative id by run date."""
        null_key_expr = " OR ".join(f"{name} IS NULL" for name in table.key)
        run_day = self.release.run.started_at.toordinal()
        return df.withColumn(
            BLOCK,
            F.expr(f"CAST(IF({null_key_expr}, -{run_day}, {block_expr}) AS BIGINT)"),
        )

    def _blocks(self, table: KeyedTable, keys_df: DataFrame) -> list[int]:
        blocks_df = (
            self._with_block(table, keys_df, self._stored_rule(table))
            .select(BLOCK)
            .distinct()
        )
        return sorted(block_id for (block_id,) in blocks_df.collect())

    def _read(self, table: KeyedTable, block_ids: list[int]) -> DataFrame:
        predicate = (
            f"{BLOCK} IN ({', '.join(map(str, block_ids))})" if block_ids else "false"
        )
        return self.schema.read(self.release.live_table(table.name)).filter(predicate)
