"""Skew joins that salt each hot key in proportion to its row count."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.session import get_rows_per_salt, get_shuffle_partitions
from seqforge.sources.tables import create_local_dataframe


def find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salts.

    `counts` has `keys` and their `count`. The result is capped at one entry per shuffle partition,
    so any key dropped by the cap has fewer rows than an average partition.
    """
    spark = counts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    rows_per_salt = get_rows_per_salt(spark)
    frequent_keys = counts.filter(F.col("count") > rows_per_salt).select(
        F.xxhash64(*keys), "count"
    )
    top_keys = frequent_keys.orderBy(F.desc("count")).limit(num_partitions).collect()
    return {
        key_hash: min(num_partitions, math.ceil(count / rows_per_salt))
        for key_hash, count in top_keys
    }


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Inner or left join that salts the hot keys of `facts` and replicates only their `lookup` rows.

    `salt_by` names fact columns that vary within a key. `hot` is the result of `find_hot_keys`; if
    omitted, the keys are counted first, so `facts` should be cheap to read twice.
    """
    if hot is None:
        hot = find_hot_keys(facts.groupBy(*keys).count(), keys)
    if not hot:
        return facts.join(lookup, list(keys), how)

    salt_data = {"_key": list(hot), "_salts": list(hot.values())}
    salt_counts = F.broadcast(
        create_local_dataframe(facts.sparkSession, salt_data, "_key bigint, _salts int")
    )
    typed_keys = [F.col(key).cast(facts.schema[key].dataType) for key in keys]

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_key", F.xxhash64(*typed_keys)).join(
            salt_counts, "_key", "left"
        )
        return joined.fillna(1, "_salts").drop("_key")

    salted = with_salt_count(facts).withColumn(
        "_salt", F.pmod(F.hash(*salt_by), "_salts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    replicated = with_salt_count(lookup).withColumn("_salt", all_salts)
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
