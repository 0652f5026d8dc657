"""Result type for model predictions and evaluation metrics."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from salesmart.session import create_small_dataframe
from salesmart.storage.catalog import Schema
from salesmart.storage.release import overwrite

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's predictions and holdout metrics. A metric is None if there is no data to compute it."""

    rows: DataFrame
    metrics: dict[str, float | None]

    def reported(self, model_name: str, target: Schema | None = None) -> DataFrame:
        """Write ``<model_name>_metrics``, to a scratch schema by default, and return the predictions."""
        spark = self.rows.sparkSession
        table_name = f"{model_name}_metrics"
        target = target or Schema.scratch(spark, "models")
        metrics_df = create_small_dataframe(
            spark, self.metrics.items(), "metric string, value double"
        )
        overwrite(target, table_name, metrics_df)
        log.info("%s.%s: %s", target.name, table_name, self.metrics)
        return self.rows
