"""Metadata that identifies a job run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """A run id and start timestamp, shared by all rows the run writes and stable across retries."""

    id: str = field(default_factory=lambda: str(uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def stamp(self, records: DataFrame) -> DataFrame:
        """Add the load metadata columns ``ingested_at`` and ``run_id``."""
        return records.withColumns(
            {"ingested_at": F.lit(self.started_at), "run_id": F.lit(self.id)}
        )
