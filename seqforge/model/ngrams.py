"""Count-based n-gram next-token predictor, used as a baseline for the network's token accuracy.

All patterns that precede a token, or that end a context, share a suffix. Each row is therefore
shuffled only once, keyed by that suffix, and all pattern lengths are processed in the same task.
To limit skew, rows with a hot (frequent) suffix are keyed by a longer one, and the few hot patterns
are handled separately.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.session import (
    get_broadcast_limit,
    get_rows_per_salt,
    get_shuffle_partitions,
)
from seqforge.sources.workspace import materialize

# Size of one model entry in a hash table, excluding the token ids of its pattern.
_ENTRY_BYTES = 112
_ENTRY_COLUMNS = ("token", "matched", "support", "probability")
_ROWS_PER_PARTITION = 400_000
# A suffix is hot if fewer than this many groups of its size fit in a partition.
_SUFFIXES_PER_PARTITION = 4
# Per-length limit that caps the broadcast size. Any further suffixes are shuffled like rare ones.
_MAX_HOT_SUFFIXES = 10_000


@dataclass(frozen=True)
class NgramModel:
    """Materialized `entries`, one per pattern of up to `order` tokens seen with a next token.

    The pattern is stored in reverse in `_back_1`, `_back_2` and so on, padded with nulls. Each
    entry has the pattern length (`matched`), the most frequent next token (`token`, ties going to
    the smallest id), the total count of next tokens (`support`) and the token's `probability`.
    """

    entries: DataFrame
    order: int

    @classmethod
    def fit(cls, chunks_df: DataFrame, order: int) -> NgramModel:
        """Count n-grams in token chunks that have a lookahead of `order` tokens.

        Every token also counts towards the empty pattern.
        """
        materialized_df = materialize(
            chunks_df.select("own", F.col("tokens").cast("array<long>")), "chunks"
        )
        histories_df = _build_histories(materialized_df, order)
        num_rows = histories_df.count()
        num_partitions = _choose_num_partitions(histories_df, order * num_rows)
        hot_suffixes = _HotSuffixes.of(histories_df, order, num_rows / num_partitions)
        partition_key = hot_suffixes.group()
        is_hot = hot_suffixes.has_pattern()

        partitioned_df = histories_df.filter(partition_key.isNotNull()).repartition(
            num_partitions, partition_key
        )
        rare_df = _explode_patterns(
            partitioned_df.withColumn("_group", partition_key), order
        ).filter(~is_hot)
        # There are few hot patterns, so they are mostly aggregated map-side before the shuffle.
        hot_df = _explode_patterns(histories_df, order).filter(is_hot)
        entries_df = _aggregate_entries(rare_df, order, "_group").unionByName(
            _aggregate_entries(hot_df, order)
        )
        return cls(materialize(entries_df, "ngrams"), order)

    def predict(
        self, windows_df: DataFrame, key_cols: Sequence[str] = ("seq_id", "pos")
    ) -> DataFrame:
        """Add the entry for the longest matching suffix of each `context` of at least `order` tokens.

        Only the entries for hot suffixes are broadcast. The rest are matched to the windows in a
        single shuffle. `key_cols` uniquely identify a window. Suffixes are counted first, so
        `windows_df` should be cheap to recompute. A model fitted on no tokens returns no rows.
        """
        lag_cols = _lag_column_names(self.order)
        context = F.col("context").cast("array<long>")
        lag_exprs = [
            F.try_element_at(context, F.lit(-lag)).alias(name)
            for lag, name in enumerate(lag_cols, 1)
        ]
        # Flat columns take less shuffle space than arrays and structs.
        renamed_df = self.entries.withColumnsRenamed(
            {name: f"_{name}" for name in _ENTRY_COLUMNS}
        )
        combined_df = windows_df.select(*lag_exprs, "*").unionByName(
            renamed_df, allowMissingColumns=True
        )
        num_rows = combined_df.count()
        num_partitions = _choose_num_partitions(combined_df, num_rows)
        hot_suffixes = _HotSuffixes.of(
            combined_df, self.order, num_rows / num_partitions
        )

        # A window with only hot suffixes needs no co-located entries, so any partition will do.
        partition_key = F.coalesce(hot_suffixes.group(), F.xxhash64(*key_cols))
        matched_df = self._with_long_entries(combined_df, partition_key, num_partitions)
        hot_df = materialize(
            self.entries.filter(hot_suffixes.has_pattern()), "common-ngrams"
        )
        for length in hot_suffixes.lengths:
            pattern = F.struct(*lag_cols[:length]).alias("_pattern")
            entry_col = f"_entry_{length}"
            lookup_df = hot_df.filter(F.col("matched") == length).select(
                pattern, F.struct(*_ENTRY_COLUMNS).alias("_common")
            )
            matched_df = (
                matched_df.select("*", pattern)
                .join(F.broadcast(lookup_df), "_pattern", "left")
                .withColumn(entry_col, F.coalesce(entry_col, "_common"))
                .drop("_pattern", "_common")
            )
        unigram_entry = (
            hot_df.filter(F.col("matched") == 0)
            .select(F.struct(*_ENTRY_COLUMNS))
            .scalar()
        )
        longest_match = F.coalesce(
            *(f"_entry_{n}" for n in range(self.order, 0, -1)), unigram_entry
        )
        predictions_df = matched_df.withColumn("_best", longest_match).filter(
            unigram_entry.isNotNull()
        )
        return predictions_df.select(*windows_df.columns, "_best.*")

    def _with_long_entries(
        self, rows: DataFrame, partition_key: Column, num_partitions: int
    ) -> DataFrame:
        """Return the context windows in `rows` with an `_entry_<length>` column for each length.

        The column is null if no matching entry shares the row's `partition_key`. Contexts and
        patterns are sorted by their reversed tokens, so a pattern that is a suffix of a context is
        the last pattern of its length before that context's row.
        """
        lag_cols = _lag_column_names(self.order)
        lengths = range(1, self.order + 1)
        is_context_row = F.col("_matched").isNull()
        window_spec = (
            Window.partitionBy(partition_key)
            .orderBy(*lag_cols, is_context_row)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

        def forward_fill_entry(length: int) -> Column:
            fields = F.struct(*lag_cols[:length], "_token", "_support", "_probability")
            candidate = F.when(F.col("_matched") == length, fields)
            return (
                F.last(candidate, ignorenulls=True)
                .over(window_spec)
                .alias(f"_latest_{length}")
            )

        def match_entry(length: int) -> Column:
            latest = F.col(f"_latest_{length}")
            match_sql = " AND ".join(
                f"_latest_{length}.{name} <=> {name}" for name in lag_cols[:length]
            )
            values = (
                latest["_token"],
                F.lit(length),
                latest["_support"],
                latest["_probability"],
            )
            fields = F.struct(
                *(value.alias(name) for value, name in zip(values, _ENTRY_COLUMNS))
            )
            return F.when(F.expr(match_sql), fields).alias(f"_entry_{length}")

        filled_df = rows.repartition(num_partitions, partition_key).select(
            "*", *map(forward_fill_entry, lengths)
        )
        return filled_df.filter(is_context_row).select(
            *rows.columns, *map(match_entry, lengths)
        )


@dataclass(frozen=True)
class _HotSuffixes:
    """The `hashes` of suffixes frequent enough to cause skew, keyed by suffix length (from 1).

    The hashes only control how rows are routed, so a collision does not affect the results.
    """

    hashes: dict[int, list[int]]

    @classmethod
    def of(cls, rows: DataFrame, order: int, rows_per_partition: float) -> _HotSuffixes:
        """Find hot suffixes by increasing length, as a suffix is hot only if its shorter ones are."""
        spark = rows.sparkSession
        hashes = {length: [] for length in range(1, order + 1)}
        hot_threshold = max(
            get_rows_per_salt(spark), rows_per_partition / _SUFFIXES_PER_PARTITION
        )
        max_broadcast_entries = max(get_broadcast_limit(spark), 0) // (
            _ENTRY_BYTES + 16 * order
        )
        for length in hashes:
            counts_df = rows.groupBy(
                F.expr(_suffix_hash_sql(length)).alias("hash")
            ).count()
            hot_df = counts_df.filter(F.col("count") > hot_threshold).orderBy(
                F.desc("count")
            )
            hashes[length] = [
                row.hash
                for row in hot_df.take(min(max_broadcast_entries, _MAX_HOT_SUFFIXES))
            ]
            if not hashes[length]:
                break
            rows = rows.filter(_suffix_hash_in(length, hashes[length]))
        return cls(hashes)

    @property
    def lengths(self) -> list[int]:
        """The lengths that have at least one hot suffix."""
        return [length for length, hashes in self.hashes.items() if hashes]

    def has_pattern(self) -> Column:
        """Return a predicate for rows whose pattern is empty or a hot suffix."""
        all_hashes = [value for hashes in self.hashes.values() for value in hashes]
        return (F.col("matched") == 0) | _suffix_hash_in(len(self.hashes), all_hashes)

    def group(self) -> Column:
        """Return the partition key: the hash of the shortest non-hot suffix, or null if all are hot."""
        candidate_keys = [
            F.when(~_suffix_hash_in(length, hashes), F.expr(_suffix_hash_sql(length)))
            for length, hashes in self.hashes.items()
        ]
        return F.coalesce(*candidate_keys)


def _build_histories(chunks_df: DataFrame, order: int) -> DataFrame:
    """Return each `token` with the `order` tokens that precede it in its chunk.

    Patterns of length `shortest` to `longest` start in the chunk's own tokens, not its lookahead.
    """
    position = F.col("place")
    lag_exprs = [
        F.get("tokens", position - lag).alias(name)
        for lag, name in enumerate(_lag_column_names(order), 1)
    ]
    return (
        chunks_df.select("*", F.posexplode("tokens").alias("place", "token"))
        .select(
            F.greatest(position - F.col("own") + 1, F.lit(0)).alias("shortest"),
            F.least(position, F.lit(order)).alias("longest"),
            *lag_exprs,
            "token",
        )
        .filter("shortest <= longest")
    )


def _explode_patterns(histories_df: DataFrame, order: int) -> DataFrame:
    """Return one row per pattern that precedes a `token`, with the pattern length as `matched`."""
    masked_lags = {
        name: F.when(F.col("matched") >= lag, F.col(name))
        for lag, name in enumerate(_lag_column_names(order), 1)
    }
    lengths = F.explode(F.sequence("shortest", "longest"))
    return histories_df.withColumn("matched", lengths).withColumns(masked_lags)


def _aggregate_entries(
    patterns_df: DataFrame, order: int, *partition_cols: str
) -> DataFrame:
    """Aggregate patterns into model entries. Pass the input's `partition_cols` to avoid shuffles."""
    group_cols = [*partition_cols, *_lag_column_names(order), "matched"]
    token_counts_df = patterns_df.groupBy(*group_cols, "token").count()
    # This aggregation is sort-based. With a leading hash key, whole rows are compared only on ties.
    entries_df = token_counts_df.groupBy(
        F.expr(_suffix_hash_sql(min(order, 2))).alias("_hash"), *group_cols
    ).agg(
        F.min_by("token", F.struct(-F.col("count"), "token")).alias("token"),
        F.sum("count").alias("support"),
        (F.max("count") / F.sum("count")).alias("probability"),
    )
    return entries_df.drop("_hash", *partition_cols)


def _choose_num_partitions(rows: DataFrame, num_rows: int) -> int:
    return max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(num_rows / _ROWS_PER_PARTITION),
    )


def _lag_column_names(length: int) -> list[str]:
    return [f"_back_{lag}" for lag in range(1, length + 1)]


def _suffix_hash_sql(length: int) -> str:
    """Return SQL that hashes the last `length` tokens. Null padding does not change the hash."""
    return f"xxhash64({', '.join(_lag_column_names(length))})"


def _suffix_hash_in(length: int, hashes: Sequence[int]) -> Column:
    """Build an IN predicate on the suffix hash. Unlike `isin`, any list size takes one JVM call."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return (
        F.expr(f"{_suffix_hash_sql(length)} IN ({literals})")
        if hashes
        else F.lit(False)
    )
