"""Store enriched lines partitioned by order year, overwriting only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.joins import lookup_join


def store_by_year(lines: DataFrame, location: str) -> None:
    """Write a new table partitioned by year, spreading each year across tasks to avoid skew."""
    _partition_by_year(lines).parquet(location)


def refresh_years(new_lines: DataFrame, location: str) -> list[int]:
    """Upsert new lines into their year partitions and return the affected years.

    Existing lines in those partitions are replaced by row id, so the refresh is idempotent.
    Other partitions are neither read nor written.
    """
    years = sorted(
        year for (year,) in new_lines.select("order_year").distinct().collect()
    )
    if years:
        existing = new_lines.sparkSession.read.schema(new_lines.schema).parquet(
            location
        )
        affected = existing.filter(F.col("order_year").isin(years))
        unchanged = lookup_join(
            affected, sized_lookup(new_lines.select("row_id")), "row_id", "left_anti"
        )
        writer = _partition_by_year(unchanged.unionByName(new_lines))
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            location, mode="overwrite"
        )
    return years


def _partition_by_year(lines: DataFrame) -> DataFrameWriter:
    """Return a writer partitioned by year, rebalanced to bound the data each task must sort.

    Input splits are not a sufficient bound: they grow many times larger once decompressed and
    enriched.
    """
    return lines.hint("rebalance", "row_id").write.partitionBy("order_year")
