"""Tests for window and example generation across chunk and region boundaries."""

import math

import pytest
from hypothesis import given, settings, strategies
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from seqforge.errors import NoVectorsError
from seqforge.operators.coverage import (
    estimate_distinct_windows,
    count_examples_by_window_size,
)
from seqforge.operators.dictionary import Dictionary
from seqforge.operators.windows import (
    CHUNK_POSITIONS,
    explode_windows,
    chunk_token_runs,
    chunk_contiguous_tokens,
    build_sliding_windows,
    chunk_tokens,
)
from tests.brute_force import Corpus
from tests.support import collect_sorted_rows

TOKENS_SCHEMA = "seq_id bigint, pos bigint, token bigint"
EMBEDDINGS_SCHEMA = "token bigint, embedding array<double>"

sequences_strategy = strategies.lists(
    strategies.dictionaries(
        strategies.integers(-5, 120),
        strategies.none() | strategies.integers(0, 9),
        max_size=40,
    ),
    min_size=20,
    max_size=30,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    sequences_strategy,
    strategies.integers(1, 9),
    strategies.integers(1, 7),
    strategies.integers(1, 5),
)
def test_windows_are_independent_of_chunk_and_region_size(
    spark, sequences, window_size, chunk_positions, region_chunks
):
    rows = [
        (seq_id, pos, token)
        for seq_id, tokens in enumerate(sequences)
        for pos, token in tokens.items()
    ]
    expected = []
    for seq_id, tokens in enumerate(sequences):
        positions = sorted(pos for pos, token in tokens.items() if token is not None)
        ids = [tokens[pos] for pos in positions]
        expected += [
            (
                seq_id,
                positions[i],
                ids[i : i + window_size],
                ids[i + window_size],
                positions[i + window_size],
            )
            for i in range(len(ids) - window_size)
        ]
    tokens_df = spark.createDataFrame(rows + rows[::3], TOKENS_SCHEMA)
    chunks_df = chunk_tokens(
        tokens_df,
        window_size,
        chunk_positions=chunk_positions,
        region_chunks=region_chunks,
    )
    assert collect_sorted_rows(explode_windows(chunks_df, window_size)) == expected


@pytest.mark.parametrize(("lookahead", "chunk"), [(1, 1), (2, 5), (7, 3)])
def test_contiguous_and_run_chunking_match_general_chunking(spark, lookahead, chunk):
    rows = [
        (length, pos, pos * length) for length in range(18) for pos in range(length)
    ]
    tokens_df = spark.createDataFrame(rows, TOKENS_SCHEMA)
    expected = collect_sorted_rows(
        chunk_tokens(tokens_df, lookahead, chunk_positions=chunk)
    )
    assert (
        collect_sorted_rows(
            chunk_contiguous_tokens(tokens_df, lookahead, chunk_positions=chunk)
        )
        == expected
    )
    run_rows = [
        (
            length,
            first_pos,
            [pos * length for pos in range(first_pos, min(first_pos + 4, length))],
        )
        for length in range(18)
        for first_pos in range(0, length, 4)
    ]
    runs_df = spark.createDataFrame(
        run_rows, "seq_id bigint, first_pos bigint, ids array<bigint>"
    )
    chunks_df = chunk_token_runs(
        runs_df, lookahead, keys=["seq_id"], chunk_positions=chunk
    )
    assert collect_sorted_rows(chunks_df) == expected


def test_single_long_sequence_is_distributed_across_partitions(spark):
    num_tokens = 100 * CHUNK_POSITIONS
    tokens_df = spark.range(num_tokens).selectExpr(
        "0L AS seq_id", "id AS pos", "xxhash64(id) AS token"
    )
    partition_counts = (
        build_sliding_windows(tokens_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == num_tokens - 4
    assert max(row["count"] for row in partition_counts) < num_tokens / 2


def test_zero_window_size_raises(spark):
    with pytest.raises(ValueError, match="at least one"):
        build_sliding_windows(spark.createDataFrame([], TOKENS_SCHEMA), 0)


def test_dictionary_breaks_frequency_ties_by_smaller_embedding_width(spark):
    vectors = list(
        enumerate([[1.0] * 3, [1.0] * 3, [1.0] * 2, [math.nan] * 2, [], []], start=1)
    )
    dictionary = Dictionary.from_table(
        spark.createDataFrame(vectors, EMBEDDINGS_SCHEMA)
    )
    assert (dictionary.width, collect_sorted_rows(dictionary.entries, "token")) == (
        2,
        [(3,)],
    )


@pytest.mark.parametrize("vectors", [[], [(1, None), (2, [])], [(1, [math.inf])]])
def test_dictionary_without_valid_embeddings_raises(spark, vectors):
    with pytest.raises(NoVectorsError):
        Dictionary.from_table(spark.createDataFrame(vectors, EMBEDDINGS_SCHEMA))


def test_window_sizes_with_no_windows_report_zero_counts(spark):
    tokens_df = spark.createDataFrame([], TOKENS_SCHEMA)
    dictionary = Dictionary.from_table(
        spark.createDataFrame([(1, [1.0])], EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(
        count_examples_by_window_size(tokens_df, dictionary, [2])
    ) == [(2, 0, 0, 0, 0)]
    assert collect_sorted_rows(estimate_distinct_windows(tokens_df, [2])) == [
        (2, 0, 0, 0)
    ]
