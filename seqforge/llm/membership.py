"""Bloom filter pre-check that flags rows a join cannot match, to avoid shuffling their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOOM_FILTER_WORDS = 1 << 20


def with_bloom_filter_match(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Add `maybe`: true for every row whose key is in `keys_df`, false or null for most others.

    The keys are broadcast as a Bloom filter of at most `MAX_BLOOM_FILTER_WORDS` rows, regardless
    of how many keys there are.
    """
    word_index = F.pmod(F.xxhash64(key_col), F.lit(MAX_BLOOM_FILTER_WORDS)).alias(
        "word"
    )
    bit_mask = F.expr(f"shiftleft(1L, hash({key_col}) & 63)")
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    joined_df = df.select("*", word_index).join(bloom_df, "word", "left")
    return joined_df.withColumn("maybe", F.col("bits").bitwiseAND(bit_mask) != 0).drop(
        "word", "bits"
    )
