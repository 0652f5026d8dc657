"""Count frequent item pairs exactly, without exploding very large baskets.

A pair that occurs in k baskets occurs in at least one outside the k - 1 largest of either item.
Candidate generation therefore skips each item's k - 1 largest baskets, which are later probed only
for pairs found elsewhere. As a result, a few very large baskets generate no pairs at all.
The remainder of each large basket is split into tiles, so that each pair of tiles is a bounded unit
of work that can run in any task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize


def find_frequent_pairs(
    items_df: DataFrame, min_baskets: int, tile_size: int = 256
) -> DataFrame:
    """Find pairs in at least ``min_baskets`` baskets, given distinct (``basket``, ``item``) rows.

    Returns ``item_a`` < ``item_b`` and the count ``baskets``. ``tile_size`` only affects performance.
    """
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets_df = materialize(
        sizes_df.filter(F.col("size") > tile_size), "large_baskets"
    )
    small_basket_items_df = lookup_join(
        items_df, large_baskets_df, "basket", "left_anti"
    )
    small_pairs_df = _generate_intra_tile_pairs(
        small_basket_items_df.groupBy("basket").agg(
            F.collect_list("item").alias("items")
        )
    )
    if large_baskets_df.isEmpty():
        return _count(small_pairs_df).filter(F.col("baskets") >= min_baskets)

    large_basket_items_df = lookup_join(items_df, large_baskets_df, "basket", "inner")
    large_basket_items_df = large_basket_items_df.select(
        "item", "basket", F.struct("size", "basket").alias("bulk")
    )
    size_desc_window = Window.partitionBy("item").orderBy(F.desc("bulk"))
    skipped_df = (
        large_basket_items_df.withColumn("rank", F.row_number().over(size_desc_window))
        .filter(F.col("rank") < min_baskets)
        .groupBy("item")
        .agg(
            F.struct(
                F.min("bulk").alias("from"), F.collect_list("basket").alias("baskets")
            )
        )
        .toDF("item", "skipped")
    )
    skipped_df = materialize(skipped_df, "skipped_baskets")
    remaining_df = lookup_join(large_basket_items_df, skipped_df, "item").filter(
        "(bulk >= skipped.from) IS NOT TRUE"
    )
    candidates_df = _count(
        small_pairs_df.union(
            _generate_tiled_pairs(remaining_df.select("basket", "item"), tile_size)
        )
    )
    return _add_skipped_counts(
        candidates_df, skipped_df, large_basket_items_df, min_baskets
    )


def _count(pairs_df: DataFrame) -> DataFrame:
    sorted_pair = F.least("one", "other").alias("item_a"), F.greatest(
        "one", "other"
    ).alias("item_b")
    return pairs_df.groupBy(*sorted_pair).agg(F.count("*").alias("baskets"))


def _generate_intra_tile_pairs(tiles_df: DataFrame) -> DataFrame:
    exploded_df = tiles_df.select(
        "items", F.posexplode("items").alias("position", "one")
    )
    return exploded_df.select(
        "one", F.explode(F.slice("items", 1, F.col("position"))).alias("other")
    )


def _generate_tiled_pairs(items_df: DataFrame, tile_size: int) -> DataFrame:
    tile_counts_df = items_df.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles_df = (
        lookup_join(items_df, tile_counts_df, "basket", "inner")
        .groupBy("basket", F.pmod(F.xxhash64("item"), "tiles").alias("tile"))
        .agg(F.collect_list("item").alias("items"))
    )
    preceding_tile = F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("tile")
    replicated_df = tiles_df.filter("tile > 0").select(
        "basket", preceding_tile, F.col("items").alias("visiting")
    )
    cross_tile_pairs_df = (
        replicated_df.join(tiles_df.hint("merge"), ["basket", "tile"])
        .select("items", F.explode("visiting").alias("one"))
        .select("one", F.explode("items").alias("other"))
    )
    return _generate_intra_tile_pairs(tiles_df).union(cross_tile_pairs_df)


def _add_skipped_counts(
    candidates_df: DataFrame,
    skipped_df: DataFrame,
    large_basket_items_df: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add skipped baskets to the pair counts and keep the pairs that reach ``min_baskets``.

    Within a pair, the item that skipped the smaller basket also skipped every uncounted basket.
    """
    for side in "ab":
        candidates_df = lookup_join(
            candidates_df,
            skipped_df.toDF(f"item_{side}", f"skipped_{side}"),
            f"item_{side}",
        )
    uncounted = F.least("skipped_a", "skipped_b")
    other_item = F.when(uncounted == F.col("skipped_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    count_upper_bound = F.col("baskets") + F.zeroifnull(
        F.array_size(uncounted["baskets"])
    )
    probes_df = candidates_df.filter(count_upper_bound >= min_baskets).select(
        "item_a",
        "item_b",
        "baskets",
        other_item.alias("item"),
        F.explode_outer(uncounted["baskets"]).alias("basket"),
    )
    return (
        lookup_join(probes_df, large_basket_items_df, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.max("baskets") + F.count("bulk")).alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
