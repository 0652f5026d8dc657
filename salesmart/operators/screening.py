"""A DataFrame-backed Bloom filter for pre-filtering joins with a low match rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.storage.scratch import materialize

# The filter stores one row per 64-bit word. Cap the word count so it can always be broadcast.
_MAX_WORDS = 2**22
# These keys-per-word ratios give false positive rates of about 1% and 50%, respectively.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32
MAX_KEYS = _MAX_WORDS * _MOST_KEYS_PER_WORD


class KeyBloomFilter:
    """Bloom filter on the ``key`` column, sized for ``num_keys`` values.

    Above ``MAX_KEYS`` it still has no false negatives, but too many false positives to be useful.
    """

    def __init__(self, keys: DataFrame, key: str, num_keys: int):
        num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
        hash_expr = (
            f"xxhash64(CAST(`{key}` AS {keys.schema[key].dataType.simpleString()}))"
        )
        self._word = F.expr(f"pmod({hash_expr} >> 18, {num_words})").alias("_word")
        self._mask = F.expr(
            " | ".join(f"(1L << int(({hash_expr} >> {n}) & 63))" for n in (0, 6, 12))
        )
        bits = keys.groupBy(self._word).agg(F.bit_or(self._mask).alias("_bits"))
        self._bits = F.broadcast(materialize(bits, "screen"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        probed = df.select("*", self._word).join(self._bits, "_word", "left")
        might_match = F.col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        temp_cols = ("_word", "_bits")
        return probed.filter(might_match).drop(*temp_cols), probed.filter(
            ~might_match
        ).drop(*temp_cols)
