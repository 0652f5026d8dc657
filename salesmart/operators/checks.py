"""Table-level data quality checks. Each has a reporting variant and one that raises ``CheckFailed``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from salesmart.functions.numbers import MONEY_TOTAL, count_sum, money_sum
from salesmart.storage.scratch import materialize


class CheckFailed(ValueError):
    """Raised when a check fails, with a machine-readable ``code`` and a human-readable message."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


def labelled_union(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables, prepending a ``label_col`` column with each row's source table name."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def find_missing_columns(rows: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the sorted names of required columns missing from the schema. Reads no data."""
    existing_cols = rows.columns
    return sorted({name for name in required if name not in existing_cols})


def require_columns(rows: DataFrame, required: Iterable[str]) -> None:
    """Raise MISSING_COLUMNS if any required columns are missing, listing all of them."""
    if missing_cols := find_missing_columns(rows, required):
        raise CheckFailed(
            "MISSING_COLUMNS", f"Missing required columns: {', '.join(missing_cols)}"
        )


def _count_by_key(rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return each key value with its row count (``_copies``) and violation (``_fault``), if any."""
    key = [key] if isinstance(key, str) else key
    has_null = F.expr(" OR ".join(f"`{name}` IS NULL" for name in key))
    violation = F.when(has_null, "NULL_KEY").when(F.col("_copies") > 1, "DUPLICATE_KEY")
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_fault", violation)
    )


def find_key_violations(rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return null or duplicate key values, each with its ``row_count`` and ``fault``."""
    violations_df = _count_by_key(rows, key).filter("_fault IS NOT NULL")
    return violations_df.withColumnsRenamed({"_copies": "row_count", "_fault": "fault"})


def key_report(rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Return a one-row summary of null and duplicate keys. A key is null if any of its columns is."""
    is_duplicate = F.col("_fault") == "DUPLICATE_KEY"
    counts_df = _count_by_key(rows, key).agg(
        count_sum("_copies").alias("row_count"),
        count_sum("_copies", F.col("_fault") == "NULL_KEY").alias("null_key_rows"),
        F.count_if(is_duplicate).alias("duplicate_keys"),
        count_sum("_copies", is_duplicate).alias("duplicate_rows"),
    )
    outcome = (
        F.when(F.col("null_key_rows") > 0, "NULL_KEY")
        .when(F.col("duplicate_keys") > 0, "DUPLICATE_KEY")
        .otherwise("PASSED")
    )
    return counts_df.withColumn("outcome", outcome)


def require_unique_key(
    rows: DataFrame, key: str | Sequence[str], subject: str = "KEY"
) -> None:
    """Raise NULL_<subject> if any key is null, otherwise DUPLICATE_<subject> if any is duplicated."""
    report = key_report(rows, key).first()
    key_name = key if isinstance(key, str) else ", ".join(key)
    if report.null_key_rows:
        raise CheckFailed(
            f"NULL_{subject}", f"Null key ({key_name}) in {report.null_key_rows} rows"
        )
    if report.duplicate_keys:
        raise CheckFailed(
            f"DUPLICATE_{subject}",
            f"Duplicate key ({key_name}): {report.duplicate_keys} values in {report.duplicate_rows} rows",
        )


def control_totals(
    rows: DataFrame, amount: str | None = None, weight: str | None = None
) -> DataFrame:
    """Return one row with ``row_count`` and ``total_profit``, used to reconcile pipeline stages.

    ``amount`` is the optional monetary column to sum. For aggregated input, ``weight`` is the
    column holding the number of source lines per row.
    """
    return rows.agg(*_control_total_expressions(amount, weight))


def _control_total_expressions(
    amount: str | None, weight: str | None = None
) -> list[Column]:
    row_count = count_sum(weight) if weight else F.count("*")
    total = money_sum(amount) if amount else F.lit(None).cast(MONEY_TOTAL)
    return [row_count.alias("row_count"), total.alias("total_profit")]


def collect_control_totals(**totals: DataFrame) -> dict[str, Row]:
    """Compute several ``control_totals`` in one action."""
    return {row.stage: row for row in labelled_union("stage", totals).collect()}


def require_same_count(source: Row, target: Row) -> None:
    """Raise ROW_COUNT, reporting both counts, if the source and target row counts differ."""
    if source.row_count != target.row_count:
        details = f"source={source.row_count}, target={target.row_count}"
        raise CheckFailed("ROW_COUNT", f"Row counts differ: {details}")


def require_same_profit(source: Row, target: Row) -> None:
    """Raise PROFIT_TOTAL, reporting both totals, unless source and target profit match exactly."""
    if source.total_profit != target.total_profit:
        details = f"source={source.total_profit}, target={target.total_profit}"
        raise CheckFailed("PROFIT_TOTAL", f"Profit reconciliation failed: {details}")


def reconcile_counts(source: DataFrame, target: DataFrame) -> None:
    """Raise unless the two tables have the same row count."""
    require_same_count(
        **collect_control_totals(
            source=control_totals(source), target=control_totals(target)
        )
    )


def reconcile_profit(
    source: DataFrame,
    target: DataFrame,
    source_amount: str = "profit",
    target_amount: str = "total_profit",
) -> None:
    """Raise unless the two tables' amount columns have exactly the same sum."""
    totals = collect_control_totals(
        source=control_totals(source, source_amount),
        target=control_totals(target, target_amount),
    )
    require_same_profit(**totals)


def derive_reconciled(
    lines: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    amount: str = "profit",
    weight: str | None = None,
) -> DataFrame:
    """Materialize ``derive(lines)`` and return it only if its control totals match the input's.

    Input totals come from an ``Observation`` to avoid a second scan. A stage retried after executor
    loss is double-counted that way, so the totals are recomputed before the check can fail.
    """
    observation = Observation()
    result_df = materialize(
        derive(lines.observe(observation, *_control_total_expressions("profit"))),
        "reconciled",
    )
    actual = control_totals(result_df, amount, weight).first()
    if not actual.row_count or actual.asDict() != observation.get:
        expected = control_totals(lines, "profit").first()
        require_same_count(expected, actual)
        require_same_profit(expected, actual)
    return result_df
