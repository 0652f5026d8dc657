"""Atomically overwrite tables, or some of their partitions, using blue-green publishing.

Every published name is a view on one of two catalog tables, ``<name>__blue`` or ``<name>__green``.
A run writes and audits the inactive table. It then makes all its views depend on the one-row view
``current_release`` and redefines that view, so a single catalog operation switches every table.
After a failure at any point, readers see either the complete old state or the complete new one.

New partitions are staged in ``<name>__patch``, and the view reads them from there until they have
been copied into the live table. If a run is interrupted, the next run completes the copy first.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from salesmart.runs import Run
from salesmart.session import run_concurrently
from salesmart.storage.catalog import Schema, to_sql_literal, quoted

CURRENT = "current_release"
PENDING = "pending_release"
# Integer partition column of tables that support patching. Excluded from the published view.
BLOCK = "key_block"
_RUN_PROPERTY = "salesmart.run_id"


@dataclass(frozen=True)
class _ReleaseManifest:
    """Release metadata: live colour per table, patched partitions and last batch id per stream."""

    run_id: str = ""
    started_at: str = ""
    switch: str = field(default_factory=lambda: uuid4().hex)
    colours: dict[str, str] = field(default_factory=dict)
    patches: dict[str, list[int]] = field(default_factory=dict)
    stream_batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, schema: Schema, view: str) -> _ReleaseManifest | None:
        return (
            cls(**json.loads(schema.read(view).first().details))
            if schema.has(view)
            else None
        )

    def write(self, schema: Schema, view: str) -> None:
        record = {
            "run_id": self.run_id,
            "switch": self.switch,
            "details": json.dumps(asdict(self)),
        }
        columns = ", ".join(
            f"{to_sql_literal(value)} AS {name}" for name, value in record.items()
        )
        schema.define_view(view, f"SELECT {columns}")

    def table(self, name: str) -> str:
        return f"{name}__{self.colours[name]}"


class Release:
    """A set of tables staged by one run and published once. Allows one writer per schema at a time.

    ``stream_batches`` is committed with the tables, so a stream can record its progress.
    """

    def __init__(self, schema: Schema, run: Run | None = None):
        schema.create()
        self.schema = schema
        self.run = run or Run()
        self._live = _ReleaseManifest.read(schema, CURRENT) or _ReleaseManifest()
        if pending := _ReleaseManifest.read(schema, PENDING):
            recover = (
                self._settle
                if pending.switch == self._live.switch
                else self._detach_view
            )
            self._for_each(self._live.colours, recover)
        self.stream_batches = dict(self._live.stream_batches)
        self._next = _ReleaseManifest(
            self.run.id,
            self.run.started_at.isoformat(),
            colours=dict(self._live.colours),
            stream_batches=self.stream_batches,
        )
        self._staged: dict[str, DataFrame] = {}
        self._next.write(schema, PENDING)

    @classmethod
    def resume(cls, schema: Schema) -> Release:
        """Resume a run that was interrupted before publishing, or start a new one if there is none.

        Tables already staged by the interrupted run are reused, so its input must be unchanged.
        """
        pending = _ReleaseManifest.read(schema, PENDING)
        current = _ReleaseManifest.read(schema, CURRENT)
        if pending is None or (current and pending.switch == current.switch):
            return cls(schema)
        return cls(
            schema, Run(pending.run_id, datetime.fromisoformat(pending.started_at))
        )

    def live_table(self, name: str) -> str | None:
        """Return the backing table of a published view, or None if it is not published."""
        return self._live.table(name) if name in self._live.colours else None

    def from_one_run(self, *names: str) -> bool:
        """Return whether all names are published and one run wrote all the materialized ones."""
        tables = [self.live_table(name) for name in names]
        run_ids = {
            self.schema.property_of(table, _RUN_PROPERTY) for table in tables if table
        }
        return all(tables) and len(run_ids - {None}) == 1

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **properties: str,
    ) -> DataFrame:
        """Stage a table and read it back. Skip the write if this run has already staged it."""
        table = self._spare_table(name)
        if self.schema.property_of(table, _RUN_PROPERTY) != self.run.id:
            self.schema.write_unpublished(table, df, partition_by)
            self.schema.set_properties(
                table, {**properties, _RUN_PROPERTY: self.run.id}
            )
        return self._note_staged(name)

    def stage_part(
        self, name: str, source_name: str, columns: Sequence[str], predicate: str
    ) -> DataFrame:
        """Stage a filtered projection of another staged table as a view, without copying data."""
        view = self._spare_table(name)
        source = self.schema.sql_name(self._next.table(source_name))
        select_list = ", ".join(map(quoted, columns))
        self.schema.drop(view)
        self.schema.define_view(
            view, f"SELECT {select_list} FROM {source} WHERE {predicate}"
        )
        return self._note_staged(name)

    def stage_blocks(
        self, name: str, df: DataFrame, block_ids: Sequence[int]
    ) -> DataFrame:
        """Stage an overwrite of the given partitions of a published table and return the patch."""
        patch_df = self.schema.write_unpublished(f"{name}__patch", df)
        self._next.patches[name] = list(block_ids)
        self._note_staged(name)
        return patch_df

    def staged(self, name: str) -> DataFrame:
        """Return a staged table as it will appear once published."""
        return self._staged[name]

    def publish(self) -> None:
        """Publish all staged changes atomically."""
        self.require_sole_writer()
        # A full overwrite of a single table is already atomic, as only its own view changes.
        if len(self._staged) > 1 or self._next.patches:
            if not self._live.colours:
                self._live.write(self.schema, CURRENT)
            self._for_each(self._staged, self._attach_view)
        self._next.write(self.schema, CURRENT)
        self._live = self._next
        self._for_each(self._staged, self._settle)
        self.schema.drop(PENDING)

    def require_sole_writer(self) -> None:
        """Raise if another release has started in the schema since this one did."""
        pending = _ReleaseManifest.read(self.schema, PENDING)
        if pending is None or pending.switch != self._next.switch:
            raise RuntimeError(f"Another run has taken over {self.schema.name}")

    def _for_each(self, names: Iterable[str], func: Callable[[str], None]) -> None:
        run_concurrently(self.schema.spark, *[partial(func, name) for name in names])

    def _spare_table(self, name: str) -> str:
        self._next.colours[name] = (
            "green" if self._live.colours.get(name) == "blue" else "blue"
        )
        return self._next.table(name)

    def _note_staged(self, name: str) -> DataFrame:
        self._staged[name] = self.schema.spark.sql(self._new_rows(name)).drop(BLOCK)
        return self._staged[name]

    def _new_rows(self, name: str) -> str:
        query = f"SELECT * FROM {self.schema.sql_name(self._next.table(name))}"
        if name not in self._next.patches:
            return query
        block_ids = ", ".join(map(str, self._next.patches[name]))
        patch_table = self.schema.sql_name(f"{name}__patch")
        return (
            f"{query} WHERE {BLOCK} NOT IN ({block_ids}) UNION ALL TABLE {patch_table}"
        )

    def _attach_view(self, name: str) -> None:
        """Make the view select old or new rows based on ``current_release``, with the new schema."""
        is_published = f"(SELECT switch FROM {self.schema.sql_name(CURRENT)}) = '{self._next.switch}'"
        columns = ", ".join(map(quoted, self._staged[name].columns))
        query = f"SELECT {columns} FROM ({self._new_rows(name)}) WHERE {is_published}"
        if old_table := self.live_table(name):
            old_columns = self.schema.read(old_table).columns
            columns = ", ".join(
                f"TRY_CAST({quoted(column) if column in old_columns else 'NULL'} AS {dtype})"
                for column, dtype in self._staged[name].dtypes
            )
            old_query = f"SELECT {columns} FROM {self.schema.sql_name(old_table)}"
            query += f" UNION ALL {old_query} WHERE NOT {is_published}"
        self.schema.define_view(name, query)

    def _settle(self, name: str) -> None:
        """Copy any patched partitions into the live table. This is idempotent."""
        if block_ids := self._live.patches.get(name):
            table = self.schema.sql_name(self._live.table(name))
            partitions = ", ".join(
                f"PARTITION ({BLOCK} = {block_id})" for block_id in block_ids
            )
            self.schema.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partitions}")
            self.schema.read(f"{name}__patch").write.insertInto(table)
        self._detach_view(name)

    def _detach_view(self, name: str) -> None:
        """Point the view at its live table only, so the other backing tables can be overwritten."""
        table = self._live.table(name)
        columns = ", ".join(map(quoted, self.schema.read(table).drop(BLOCK).columns))
        self.schema.define_view(
            name, f"SELECT {columns} FROM {self.schema.sql_name(table)}"
        )


def overwrite(
    schema: Schema, name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table's data and schema, and read it back. A failed write changes nothing."""
    release = Release(schema)
    release.stage(name, df, partition_by)
    release.publish()
    return schema.read(name)
