"""Convert date strings using a lookup table, which is much faster than parsing every row.

Regardless of table size, nearly all rows contain one of a few thousand dates. These are resolved
from a fixed-size lookup and other strings fall back to parsing, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import parse_date, format_date_variants
from salesmart.operators.broadcasts import is_trivially_small

# Each date has at most four format variants, so the lookup stays under 60,000 rows.
_FIRST_DAY, _DAYS = "2000-01-01", 40 * 365


def with_parsed_dates(
    df: DataFrame, date_cols: Sequence[str], formats: Sequence[str]
) -> DataFrame:
    """Convert the string columns in ``date_cols`` to dates, with the same result as ``parse_date``.

    Streaming DataFrames always use the lookup, since micro-batches can be of any size.
    """
    parse_exprs = {name: parse_date(name, formats) for name in date_cols}
    if not df.isStreaming and is_trivially_small(df):
        return df.withColumns(parse_exprs)
    date_lookup_df = F.broadcast(_build_date_lookup(df.sparkSession, formats[0]))
    joined_df = df
    for name in date_cols:
        joined_df = joined_df.join(
            date_lookup_df.toDF(name, f"_known_{name}"), name, "left"
        )
    date_exprs = {
        name: F.coalesce(f"_known_{name}", parse_exprs[name]) for name in date_cols
    }
    return joined_df.withColumns(date_exprs).drop(
        *[f"_known_{name}" for name in date_cols]
    )


def _build_date_lookup(spark: SparkSession, date_format: str) -> DataFrame:
    dates_df = spark.range(0, _DAYS, 1, 1).selectExpr(
        f"DATE '{_FIRST_DAY}' + int(id) AS day"
    )
    return dates_df.select(F.explode(format_date_variants("day", date_format)), "day")
