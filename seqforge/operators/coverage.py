"""Dictionary coverage of a corpus, and example counts per window size.

These reports count windows without building them: within a chunk, every metric can be derived
from the indexes of the unknown tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.operators.dictionary import Dictionary
from seqforge.operators.skew import skew_join
from seqforge.operators.windows import (
    chunk_contiguous_tokens,
    chunk_tokens,
    window_count,
)
from seqforge.sources.workspace import materialize

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_file_coverage(
    files: DataFrame, tokens: DataFrame, status: DataFrame, size: int
) -> DataFrame:
    """Count unknown tokens and usable windows for every `file_id` in `files`.

    `tokens` has `file_id`, `pos` and `token`; `status` comes from `get_token_status`.
    """
    joined = skew_join(tokens, status, ["token"], ["file_id", "pos"], "left")
    # Mask known tokens with null, so the chunks contain only unknown ids, at their original indexes.
    masked = joined.withColumn(
        "token", F.when(~F.col("known").eqNullSafe(True), F.col("token"))
    )
    chunks = materialize(
        chunk_contiguous_tokens(masked, size, keys=["file_id"]).drop("positions"),
        "chunks",
    )
    unknown_counts = (
        chunks.select(
            "file_id", F.explode(F.slice("tokens", 1, F.col("own"))).alias("token")
        )
        .filter(F.col("token").isNotNull())
        .groupBy("file_id")
        .agg(
            F.count("*").alias("unknown_tokens"),
            F.count_distinct("token").alias("distinct_unknown"),
        )
    )
    metrics = _window_count_columns() | {"tokens": F.col("own")}
    window_counts = (
        chunks.withColumns(
            {"unknown": _places(F.isnotnull), "window_size": F.lit(size)}
        )
        .groupBy("file_id")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
    )
    return (
        files.join(window_counts, "file_id", "left")
        .join(unknown_counts, "file_id", "left")
        .fillna(0)
        .select(
            "file_id",
            "tokens",
            "unknown_tokens",
            "distinct_unknown",
            "examples",
            "unknown_targets",
            "clean_examples",
            (1 - F.try_divide("unknown_tokens", "tokens")).alias("coverage"),
        )
    )


def find_missing_tokens(tokens: DataFrame, status: DataFrame) -> DataFrame:
    """Return tokens without a valid vector, with their frequency, most common word and cause."""
    counts = materialize(
        tokens.groupBy("token", "file_id", "word").count(), "token-counts"
    )
    file_counts = counts.groupBy("token").agg(
        F.count_distinct("file_id").alias("files")
    )
    usage = (
        counts.groupBy("token", "word")
        .agg(F.sum("count").alias("count"))
        .groupBy("token")
        .agg(
            F.sum("count").alias("occurrences"),
            F.min_by("word", F.struct(-F.col("count"), "word")).alias("word"),
        )
    )
    return (
        usage.join(status, "token", "left")
        .filter(~F.col("known").eqNullSafe(True))
        .join(file_counts, "token")
        .select(
            "token",
            "occurrences",
            "files",
            "word",
            F.when(F.col("known").isNull(), "absent")
            .otherwise("unusable")
            .alias("cause"),
            (F.col("occurrences") / counts.select(F.sum("count")).scalar()).alias(
                "share"
            ),
        )
    )


def count_examples_by_window_size(
    tokens: DataFrame, dictionary: Dictionary, sizes: Sequence[int]
) -> DataFrame:
    """Count examples, sequences with examples, unknown targets and clean examples per window size."""
    # Replace each token with a flag for whether it is known before chunking.
    flagged = dictionary.attach(
        tokens, F.col("token"), "known", F.lit(True)
    ).withColumn(
        "token", F.when(F.col("token").isNotNull(), F.col("known").isNotNull())
    )
    metrics = _window_count_columns()
    per_sequence = (
        chunk_tokens(flagged, max(sizes))
        .withColumn("unknown", _places(lambda is_known: ~is_known))
        .withColumn("window_size", F.explode(F.lit(list(sizes))))
        .groupBy("seq_id", "window_size")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
    )
    # Add a row of zeros per size so that sizes with no examples still appear in the result.
    zero_rows = tokens.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(sizes))).alias("window_size"),
        *[F.lit(0).alias(name) for name in metrics],
    )
    return (
        per_sequence.drop("seq_id")
        .unionByName(zero_rows)
        .groupBy("window_size")
        .agg(
            F.sum("examples").alias("examples"),
            F.count_if(F.col("examples") > 0).alias("sequences"),
            F.sum("unknown_targets").alias("unknown_targets"),
            F.sum("clean_examples").alias("clean_examples"),
        )
    )


def estimate_distinct_windows(tokens: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the exact example count and approximate distinct counts per window size.

    Builds fixed-size HyperLogLog sketches in a single pass, so no windows are shuffled.
    """
    chunks = chunk_tokens(tokens, max(sizes))
    window_starts = chunks.selectExpr("tokens", "explode(sequence(1, own)) AS at")
    hash_exprs = [
        f"if(at + {size} <= size(tokens), xxhash64(slice(tokens, at, {length})), NULL) AS {name}"
        for size in sizes
        for name, length in ((f"context_{size}", size), (f"example_{size}", size + 1))
    ]

    def approx_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_PRECISION))

    summaries = [
        F.struct(
            F.lit(size).alias("window_size"),
            F.count(f"example_{size}").alias("examples"),
            approx_distinct(f"context_{size}").alias("distinct_contexts"),
            approx_distinct(f"example_{size}").alias("distinct_examples"),
        )
        for size in sizes
    ]
    estimates = window_starts.selectExpr(*hash_exprs).agg(
        F.array(*summaries).alias("sizes")
    )
    return estimates.select(F.inline("sizes"))


def _places(is_unknown: Callable[[Column], Column]) -> Column:
    """Return the indexes of a chunk's unknown tokens."""
    return F.array_compact(
        F.transform("tokens", lambda token, index: F.when(is_unknown(token), index))
    )


def _window_count_columns() -> dict[str, Column]:
    """Build a chunk's window count expressions from its `window_size` and `unknown` token indexes."""
    size = F.col("window_size")
    examples = window_count("window_size")
    # Between two unknown tokens, a clean window starts after the first and ends before the second.
    clean_counts = F.zip_with(
        F.concat(F.array(F.lit(-1)), "unknown"),
        F.concat("unknown", F.array(F.size("tokens"))),
        lambda left, right: F.greatest(
            F.least(right - size, examples) - left - 1, F.lit(0)
        ),
    )
    unknown_targets = F.filter(
        "unknown", lambda index: (index >= size) & (index < size + examples)
    )
    return {
        "examples": examples,
        "unknown_targets": F.size(unknown_targets),
        "clean_examples": F.aggregate(
            clean_counts, F.lit(0), lambda total, count: total + count
        ),
    }
