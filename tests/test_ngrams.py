"""Test n-gram predictions against a serial reference, and skew handling, on synthetic tokens."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqforge.model.ngrams import NgramModel
from seqforge.operators.windows import build_sliding_windows, chunk_tokens
from seqforge.session import ROWS_PER_SALT_KEY
from seqforge.sources.workspace import materialize
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings

TOKEN_SCHEMA = "seq_id bigint, pos bigint, token bigint"
COUNT = 100_000
UNIFORM_TOKEN_EXPR = "pmod(xxhash64(id), 5000)"
# Every fifth token is preceded by the same bigram.
TWO_HOT_TOKENS_EXPR = f"if(id % 5 < 2, id % 5, {UNIFORM_TOKEN_EXPR})"
# Half of the windows have the same context.
PADDED_TOKEN_EXPR = f"if(id % 1000 < 500, 0, {UNIFORM_TOKEN_EXPR})"


def build_chunks_and_windows(spark, token_expr):
    columns = "id DIV 1000 AS seq_id", "id % 1000 AS pos", f"{token_expr} AS token"
    tokens = spark.range(COUNT).selectExpr(*columns)
    return materialize(chunk_tokens(tokens, 4), "chunks"), materialize(
        build_sliding_windows(tokens), "w"
    )


def generate_edge_case_sequences(seed):
    """Generate sequences with null tokens and extreme IDs, some empty or shorter than a window."""
    rng = np.random.default_rng(seed)
    ids = [0] * 8 + [None, -1, 2**62, 1, 2, 3, 10 + seed]
    return [
        [ids[n] for n in rng.integers(len(ids), size=size)]
        for size in (0, 1, 3, 90, 400)
    ]


def compute_reference_predictions(train_sequences, windows, order):
    next_token_counts = defaultdict(Counter)
    for sequence in train_sequences:
        ids = [token for token in sequence if token is not None]
        for index, token in enumerate(ids):
            for length in range(min(index, order) + 1):
                next_token_counts[tuple(ids[index - length : index])][token] += 1
    for seq_id, pos, context, target in windows:
        suffixes = (tuple(context[start:]) for start in range(len(context) + 1))
        longest_match = next(
            suffix for suffix in suffixes if suffix in next_token_counts
        )
        counts = next_token_counts[longest_match]
        token, support = (
            min(counts, key=lambda token: (-counts[token], token)),
            counts.total(),
        )
        yield seq_id, pos, context, target, token, len(longest_match), support, counts[
            token
        ] / support


@pytest.mark.parametrize(
    ("order", "plan"),
    [
        (4, {}),
        (4, {ROWS_PER_SALT_KEY: 1}),
        (3, NO_BROADCAST_CONF | {ROWS_PER_SALT_KEY: 1}),
        (1, {ROWS_PER_SALT_KEY: 1}),
    ],
)
def test_predictions_match_reference_with_nulls_and_duplicates(spark, order, plan):
    def make_tokens(sequences):
        rows = [
            (seq_id, *pair)
            for seq_id, ids in enumerate(sequences)
            for pair in enumerate(ids, 20)
        ]
        return spark.createDataFrame(rows + rows[::3], TOKEN_SCHEMA)

    train_sequences = generate_edge_case_sequences(1)
    windows = materialize(
        build_sliding_windows(make_tokens(generate_edge_case_sequences(2))), "windows"
    )
    windows = windows.union(windows.filter("pos % 7 = 0"))
    with settings(spark, plan):
        model = NgramModel.fit(
            chunk_tokens(make_tokens(train_sequences), order, chunk_positions=3), order
        )
        predictions = collect_sorted_rows(model.predict(windows))
    assert predictions == list(
        compute_reference_predictions(
            train_sequences, collect_sorted_rows(windows), order
        )
    )


@pytest.mark.parametrize("token", [TWO_HOT_TOKENS_EXPR, PADDED_TOKEN_EXPR])
def test_avoids_partition_skew_and_broadcasts_only_hot_suffix_entries(
    spark, monkeypatch, token
):
    def max_partition_fraction(df, partition_col):
        counts = [row["count"] for row in df.groupBy(partition_col).count().collect()]
        return max(counts) / sum(counts)

    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    chunks, windows = build_chunks_and_windows(spark, token)
    model = NgramModel.fit(chunks, 4)
    predictions = model.predict(windows)
    assert 0 < sum(df.count() for df in broadcast_dfs) < 20
    assert max_partition_fraction(model.entries, F.input_file_name()) < 0.18
    assert max_partition_fraction(predictions, F.spark_partition_id()) < 0.18
