"""SCD Type 2 history of customer segment and location, with an as-of join for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import utc_date
from salesmart.operators.joins import as_of_join
from salesmart.sales.customers import (
    DEFAULT_POLICY,
    CustomerPolicy,
    deduplicate_customer_records,
)

# A change in any of these columns starts a new version.
TRACKED_COLUMNS = ("segment", "country", "city", "state", "postal_code", "region")


def build_customer_history(
    records: DataFrame, policy: CustomerPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per customer version, with contiguous validity periods.

    Expects cleaned records with ``ingested_at``. These are first deduplicated to the most complete
    record per customer and load, which limits each window partition to one row per load.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("ingested_at")
    snapshots = deduplicate_customer_records(
        records, policy, key=("customer_id", "ingested_at")
    ).select("customer_id", "ingested_at", F.struct(*TRACKED_COLUMNS).alias("tracked"))
    changes = snapshots.withColumn(
        "previous", F.lag("tracked").over(customer_window)
    ).filter(~F.equal_null("tracked", "previous"))
    versions = changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version_number"),
        "tracked.*",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(customer_window).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def join_customer_as_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each line to its customer version as of the order date, falling back to the earliest."""
    version_struct = F.struct("version_number", "segment", "country", "state", "region")
    dated_versions = versions.select(
        "customer_id",
        utc_date("valid_from").alias("order_date"),
        version_struct.alias("version"),
    )
    columns = ("row_id", "customer_id", "order_date", "profit")
    joined = as_of_join(
        lines.select(*columns), dated_versions, "customer_id", "order_date", "version"
    )
    status = (
        F.when(F.col("as_of").isNotNull(), "AS_OF")
        .when(F.col("earliest").isNotNull(), "EARLIEST")
        .otherwise("MISSING")
    )
    with_version = joined.withColumn("version", F.coalesce("as_of", "earliest"))
    return with_version.select(*columns, status.alias("match_status"), "version.*")
