"""Salted lookup joins that use per-key row counts to identify hot keys.

Adaptive query execution detects skew by compressed size. That works for many distinct rows sharing
a key, but misses large numbers of identical rows, which compress to almost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.broadcasts import fits_broadcast, is_trivially_small
from salesmart.operators.joins import lookup_join
from salesmart.operators.screening import MAX_KEYS, KeyBloomFilter
from salesmart.storage.scratch import materialize

# A key is salted if it has at least _HOT_ROWS rows and is among the _HOT_KEYS most frequent. Keys
# outside the most frequent each hold under 1% of the rows, and are joined without salting.
_HOT_ROWS, _HOT_KEYS = 10_000, 100


class CountedLookup:
    """A lookup built from a unique ``key``, its fact row count (``copies``) and any attributes."""

    def __init__(self, counts_df: DataFrame, key: str, stored: bool = False):
        self._key, self._hot, self._screen = key, [], None
        self._rows = counts_df.drop("copies")
        if is_trivially_small(self._rows):
            return
        counts_df = counts_df if stored else materialize(counts_df, "counted_keys")
        if fits_broadcast(counts_df.drop("copies")):
            self._rows = F.broadcast(counts_df.drop("copies"))
        else:
            self._rows = counts_df.drop("copies").hint("merge")
            hot_keys_df = counts_df.filter(F.col("copies") >= _HOT_ROWS).orderBy(
                F.desc("copies")
            )
            self._hot = [row[key] for row in hot_keys_df.select(key).take(_HOT_KEYS)]
            if (key_count := counts_df.count()) <= MAX_KEYS:
                self._screen = KeyBloomFilter(counts_df, key, key_count)

    def join(
        self, facts_df: DataFrame, how: str = "left", flag: str | None = None
    ) -> DataFrame:
        """Like ``lookup_join``, but salt hot keys by input partition to keep their rows distributed.

        ``flag`` names an added column that is true for a match and null otherwise. If the lookup is
        too large to broadcast and has a Bloom filter, only the facts that pass it are shuffled.
        """
        if self._screen is None:
            return self._join_exactly(facts_df, how, flag)
        candidates_df, unmatched_df = self._screen.split(facts_df)
        joined_df = self._join_exactly(candidates_df, how, flag)
        keeps_unmatched = how in ("left", "left_anti")
        return (
            joined_df.unionByName(unmatched_df, allowMissingColumns=True)
            if keeps_unmatched
            else joined_df
        )

    def _join_exactly(
        self, facts_df: DataFrame, how: str, flag: str | None
    ) -> DataFrame:
        lookup_df = self._rows.withColumn(flag, F.lit(True)) if flag else self._rows
        if not self._hot:
            return lookup_join(facts_df, lookup_df, self._key, how)
        join_key = F.col(self._key)
        num_partitions = int(
            facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = F.when(
            join_key.isNull() | join_key.isin(self._hot), num_partitions
        ).otherwise(1)
        # Salt with the partition ID, which, unlike a random number, is stable across task retries.
        salted_df = facts_df.withColumn("_lane", F.spark_partition_id() % num_salts)
        replicated_lookup_df = lookup_df.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return lookup_join(
            salted_df, replicated_lookup_df, [self._key, "_lane"], how
        ).drop("_lane")
