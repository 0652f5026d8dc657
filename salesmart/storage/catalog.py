"""Manage a catalog schema and its tables and views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from salesmart.storage.folders import Folder
from salesmart.storage.scratch import create_scratch_folder


def quoted(identifier: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape a string as a SQL literal, for statements that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Schema:
    """A catalog schema whose ``name`` is 'schema' or 'catalog.schema'.

    If ``location`` is omitted, the catalog's default location is used.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    table_format: str = "parquet"

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Schema:
        """Return a uniquely named temporary schema without creating it in the catalog.

        Its files are deleted when the application exits.
        """
        return cls(
            spark, f"{prefix}_{uuid4().hex[:12]}", create_scratch_folder(spark, prefix)
        )

    def create(self) -> None:
        """Create the schema if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.sql_name()}"
        if self.location:
            # Qualify the path, as Spark resolves relative ones against the warehouse directory.
            statement += f" LOCATION {to_sql_literal(Folder(self.spark, self.location).location)}"
        self.spark.sql(statement)

    def sql_name(self, *table: str) -> str:
        """Return the quoted, qualified name of the schema or one of its tables."""
        return ".".join(quoted(part) for part in (*self.name.split("."), *table))

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.sql_name(table))

    def folder(self) -> str:
        """Return the schema's storage location from the catalog."""
        return unquote(self.spark.catalog.getDatabase(self.sql_name()).locationUri)

    def write_unpublished(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Drop and recreate a table from ``df``, then read it back.

        Use ``release.overwrite`` for tables that have readers. The table is created before the
        insert, so a failed write leaves no orphaned files.
        """
        df = df.select(*map(quoted, df.drop(*partition_by).columns), *partition_by)
        table_ddl = f"({df.schema.toNullable().toDDL()}) USING {self.table_format}"
        if partition_by:
            table_ddl += f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        self.drop(table)
        self.spark.sql(f"CREATE TABLE {self.sql_name(table)} {table_ddl}")
        df.write.insertInto(self.sql_name(table))
        return self.read(table)

    def drop(self, table: str) -> None:
        """Drop a table or view if it exists."""
        if self.has(table):
            is_view = (
                self.spark.catalog.getTable(self.sql_name(table)).tableType == "VIEW"
            )
            self.spark.sql(
                f"DROP {'VIEW' if is_view else 'TABLE'} {self.sql_name(table)}"
            )

    def property_of(self, table: str, key: str) -> str | None:
        if not self.has(table):
            return None
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.sql_name(table)}"
        ).collect()
        return dict(properties).get(key)

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        pairs = ", ".join(
            f"{to_sql_literal(key)} = {to_sql_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(table)} SET TBLPROPERTIES ({pairs})"
        )

    def define_view(self, view: str, query: str) -> None:
        """Create a view, or alter an existing one in place so it stays available to readers."""
        command = "ALTER" if self.has(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.sql_name(view)} AS {query}")
