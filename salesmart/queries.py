"""Registry of built-in queries. Each takes a SparkSession and a directory of raw Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import queries as analytics
from salesmart.identity import queries as identity
from salesmart.models import queries as models
from salesmart.plans import queries as plans
from salesmart.quality import queries as quality
from salesmart.sales import queries as sales

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sales, plans, analytics, quality, identity, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
