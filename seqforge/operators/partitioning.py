"""Skew-tolerant joins, and helpers for repartitioning and blocking predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.operators.skew import skew_join, find_hot_keys
from seqforge.session import get_broadcast_limit, get_core_count
from seqforge.sources import files

SMALL_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024
NUM_SALTS = 8


def repartition_small_input(
    df: DataFrame, *keys: str, bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE
) -> DataFrame:
    """Repartition an input across all cores if it is too small to be scanned in parallel.

    Larger inputs are returned unchanged, so the extra shuffle never grows with the data.
    """
    if is_small_input(df, bytes_per_core):
        return df.repartition(get_core_count(df.sparkSession), *keys)
    return df


def is_small_input(
    df: DataFrame, bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE
) -> bool:
    """Return whether `df` reads fewer files than there are cores, and those files are small."""
    spark = df.sparkSession
    cores = get_core_count(spark)
    if not 0 < files.count_input_files(df) < cores:
        return False
    total_bytes = sum(
        files.get_file_size(spark, unquote(path)) for path in df.inputFiles()
    )
    return total_bytes <= cores * bytes_per_core


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking pushdown of downstream filters on them.

    Catalyst pushes a filter through a projection by inlining the projected expression, which
    would parse each line several times. It cannot push such a filter through a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join with every key salted, so a hot key is spread across multiple tasks.

    `salt_by` names fact columns that vary within a key. Each side gets its own shuffle, which also
    lets adaptive query execution split any remaining skew or broadcast a small `lookup`. Unlike
    `skew_join`, this reads `facts` only once, so it suits inputs that are expensive to compute.
    """
    salted = facts.withColumn("_salt", F.pmod(F.hash(*salt_by), F.lit(NUM_SALTS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int,
    salt_by: Sequence[str],
    how: str = "left",
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Broadcast `lookup` if its measured size is within the limit; otherwise use `skew_join`.

    In a chain of joins, pass `fact_keys` to count the join keys without running the earlier joins.
    """
    if lookup_bytes <= get_broadcast_limit(facts.sparkSession):
        return facts.join(F.broadcast(lookup), list(keys), how)
    hot_keys = find_hot_keys(
        (facts if fact_keys is None else fact_keys).groupBy(*keys).count(), keys
    )
    return skew_join(facts, lookup.hint("merge"), keys, salt_by, how, hot_keys)
