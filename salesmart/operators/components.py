"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
converges in about log n iterations and the number of edges never grows. Each step is a per-node
minimum plus a join, so the neighbours of a high-degree node are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import IterativeMaterializer


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its component.

    The minimum node is returned as ``root`` and has no row of its own.
    """
    endpoint_cols = edges_df.columns
    links_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    materializer = IterativeMaterializer(edges_df.sparkSession, "links")
    links_df = materializer.store(links_df.filter("node <> root").distinct())
    while not _has_converged(links_df):
        links_df = materializer.store(_small_star(_large_star(links_df)))
    return links_df


def _get_min_roots(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Repoint each link to the minimum root of its current root, if there is one."""
    next_roots_df = _get_min_roots(links_df).withColumnRenamed("node", "root")
    return lookup_join(links_df, next_roots_df, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's minimum root."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(links_df, _get_min_roots(links_df), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one link."""
    endpoints_df = links_df.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    node_status_df = endpoints_df.groupBy("id").agg(
        ((F.max("has_root") == 1) & (F.count("*") > 1)).alias("open")
    )
    return node_status_df.filter("open").isEmpty()
