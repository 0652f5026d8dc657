"""Deduplicate runs of lines using a sliding window over consecutive lines.

Lines are split on line feeds and trimmed before comparison. Blank lines are excluded from windows,
and are removed only if they fall inside a removed window. The first occurrence of a window, ordered
by document and then line, is kept; every line covered by a later occurrence is removed, even within
the same document. Duplicates are detected in the original input, not after removal. A text with
fewer lines than a window is never changed, and different texts that share an id are ordered by hash.

Duplicate detection shuffles 128-bit digests instead of text, after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.operators.joins import lookup_join

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Add ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``kept_text``."""
    windows = corpus.checkpoint_rows(
        _build_line_windows(docs, window_size), "line_windows"
    )
    position = F.struct(*corpus.KEY_COLUMNS, "first_line")
    duplicates = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("origin"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    covered_lines = F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    removals = (
        lookup_join(windows, duplicates, "digest", "inner")
        .filter(position != F.col("origin"))
        .groupBy(*corpus.KEY_COLUMNS)
        .agg(F.sort_array(F.array_distinct(covered_lines)).alias("removed_lines"))
    )
    lines = F.split("text", "\n")
    removed = F.col("removed_lines")
    return corpus.join_annotations(docs, removals).withColumns(
        {
            "n_lines": F.when(F.col("text") != "", F.size(lines))
            .otherwise(0)
            .cast("long"),
            "removed_lines": F.coalesce(removed, F.array()),
            "kept_text": F.when(removed.isNull(), F.col("text")).otherwise(
                _join_remaining_lines(lines, removed)
            ),
        }
    )


def _build_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its document key, first and last line numbers and digest."""
    numbered_lines = F.transform(
        F.split(corpus.text_or_empty(), "\n"),
        lambda line, index: F.struct(
            index.alias("number"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("line")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda entry: entry["line"] != "")
    n_windows = F.greatest(F.size("lines") - (window_size - 1), F.lit(0))
    line_columns = [f"line_{shift}" for shift in range(window_size)]
    shifted = [
        F.slice("lines", shift + 1, n_windows).alias(name)
        for shift, name in enumerate(line_columns)
    ]
    return (
        corpus.select_with_key(docs, non_blank_lines.alias("lines"))
        .select(*corpus.KEY_COLUMNS, F.inline(F.arrays_zip(*shifted)))
        .select(
            *corpus.KEY_COLUMNS,
            F.col(line_columns[0])["number"].alias("first_line"),
            F.col(line_columns[-1])["number"].alias("last_line"),
            F.unhex(
                F.md5(F.concat_ws("\n", *[f"{name}.line" for name in line_columns]))
            ).alias("digest"),
        )
    )


def _join_remaining_lines(lines: Column, removed: Column) -> Column:
    def join_lines(line_array: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), removed
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: line_array[index]), "\n"
        )

    # Bind the array to a lambda argument so the text is split once, not once per retained line.
    return F.transform(F.array(lines), join_lines)[0]
