"""Test the storage, shuffle and memory footprint of jobs on synthetic data."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from seqforge.model import scoring, training_set
from seqforge.model.candidates import ClusteredCandidateIndex, l2_normalize
from seqforge.model.example_set import BatchReader
from seqforge.model.network import NetworkShape
from seqforge.model.ngrams import NgramModel
from seqforge.operators.windows import build_sliding_windows, chunk_tokens
from seqforge.plans.catalog import QUERIES
from seqforge.session import BROADCAST_LIMIT_KEY, ROWS_PER_SALT_KEY, default_settings
from seqforge.sources.workspace import materialize
from seqforge.streaming import windows as stream_windows
from tests.odd_tables import START, write_tables
from tests.support import NO_BROADCAST_CONF, assert_same_rows, settings

TOKENS, COPIES, WIDTH = 600, 10, 32
VECTORS = np.random.default_rng(0).normal(size=(TOKENS, WIDTH)).tolist()
EMBEDDING_LINES = [
    f"{token},w,{','.join(map(str, row))}" for token, row in enumerate(VECTORS)
]
# Uncompressed size of one float64 vector per window.
SLOT_BYTES = COPIES * (TOKENS - 4) * WIDTH * 8


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Write tables with identical sequences and an embedding export that updates one vector."""
    token_rows = [
        (seq_id, pos, pos, "w", 1, START)
        for seq_id in range(COPIES)
        for pos in range(TOKENS)
    ]
    rows_by_table = {
        "sequence_tokens": token_rows,
        "token_vectors": [(token, "w", vector) for token, vector in enumerate(VECTORS)],
        "embedding_lines": [(1, 1, "7,w" + ",0.5" * WIDTH)],
        "model_weights": [
            (1, name, row, column, VECTORS[row][column], 0.0)
            for name, shape in NetworkShape(4, WIDTH).params.items()
            for row, column in np.ndindex(shape)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("passages"), rows_by_table)


def get_parquet_size(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def measure_written_size(df, output_dir):
    """Return the Parquet size in bytes without dictionary encoding, which overflows at scale."""
    df.write.option("parquet.enable.dictionary", "false").parquet(
        str(output_dir / "stored")
    )
    return get_parquet_size(output_dir / "stored")


def test_sorted_groups_can_span_batches():
    batches = (pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 5, 5], [6]))
    groups = [
        (key, rows["key"].to_pylist())
        for key, rows in training_set._iter_groups(batches, "key")
    ]
    assert groups == [(1, [1]), (2, [2, 2, 2]), (5, [5, 5]), (6, [6])]


def test_tile_emits_windows_in_bounded_chunks():
    state = SimpleNamespace(exists=False, update=lambda value: None)
    input_batches = [
        pd.DataFrame({"tokens": [np.tile(np.arange(1000), (3, 1)).tobytes()]})
    ]
    chunks = pd.concat(stream_windows._advance_tile(4, (0, 0), input_batches, state))[
        "windows"
    ]
    assert max(map(len, chunks)) <= 32 * 7
    expected = [[pos, *range(pos, pos + 5), pos + 4] for pos in range(996)]
    assert np.concatenate(chunks.tolist()).reshape(-1, 7).tolist() == expected


def test_tile_tokens_are_serialized_in_bounded_chunks():
    positions = np.arange(1000)
    fields = dict.fromkeys(["place", "token", "sent"], positions)
    batch = pa.record_batch({"band": positions % 3, "block": positions * 0, **fields})
    (serialized,) = stream_windows._serialize_tokens([batch])
    deserialize = stream_windows._deserialize_tokens
    chunks = [
        (row["band"], deserialize(row["tokens"])) for row in serialized.to_pylist()
    ]
    assert max(tokens.shape[1] for _, tokens in chunks) <= 32
    assert all((tokens % 3 == band).all() for band, tokens in chunks)
    assert (
        sorted(np.concatenate([tokens[0] for _, tokens in chunks]))
        == positions.tolist()
    )


def test_large_rows_are_unpacked_in_small_batches():
    packed_rows = np.arange(100 * 12_000.0).reshape(100, -1)
    record_batch = pa.record_batch({"window": [row.tobytes() for row in packed_rows]})
    batches = list(
        BatchReader(NetworkShape(1, 1), None, slice_size=None).batches(record_batch)
    )
    assert max(len(batch.row_ends) for batch in batches) <= 12
    assert (
        np.concatenate([batch.labels for batch in batches])[:, 0]
        == packed_rows.ravel()[1::2]
    ).all()


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.seqforge.madeUpSetting"
    first = default_settings(spark, {key: "1"})
    second = default_settings(spark, {key: "1"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "1"
    assert spark.conf.get(key, None) is None


@pytest.mark.parametrize("limit", [500, 5_000])
def test_long_ngrams_join_windows_in_one_shuffle(spark, capsys, limit):
    def make_tokens(seed):
        token_expr = f"if(pmod(hash(id, {seed}), 2) = 0, 0, pmod(xxhash64(id, {seed}), 20)) AS token"
        return spark.range(2_000).selectExpr(
            "id DIV 100 AS seq_id", "id % 100 AS pos", token_expr
        )

    model = NgramModel.fit(chunk_tokens(make_tokens(1), 4), 4)
    windows = materialize(build_sliding_windows(make_tokens(2)), "windows")
    expected = model.predict(windows).toArrow()
    with settings(spark, {BROADCAST_LIMIT_KEY: limit, ROWS_PER_SALT_KEY: 1}):
        predictions = model.predict(windows)
        predictions.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
        assert_same_rows(predictions, expected)


@pytest.mark.parametrize("spread", [1, 1e-7])
def test_ranks_are_exact_for_candidates_indistinguishable_in_float32(spread):
    rng = np.random.default_rng(2)
    vectors = np.repeat(VECTORS[:60], 10, axis=0) + spread * rng.normal(
        size=(TOKENS, WIDTH)
    )
    queries = l2_normalize(rng.normal(size=(TOKENS, WIDTH)))
    cosines = queries @ l2_normalize(vectors).T
    thresholds = np.r_[np.inf, cosines.diagonal()[1:] + 1e-9]
    counts = ClusteredCandidateIndex.of(np.arange(TOKENS), vectors).count_above(
        queries, thresholds
    )
    assert counts.tolist() == (cosines > thresholds[:, None]).sum(axis=1).tolist()


@pytest.mark.parametrize("plan", [{}, NO_BROADCAST_CONF])
def test_duplicate_predictions_compress_well(spark, tables, tmp_path, plan):
    with settings(spark, plan):
        assert (
            measure_written_size(QUERIES["mlp_predict"](spark, tables), tmp_path)
            < SLOT_BYTES / 3
        )


def test_duplicate_predictions_are_ordered_after_unique_predictions():
    values = [[value, 0.0] for value in (5.0, 5.0, 9.0, 1.0, 1.0, np.nan, 3.0)]
    reordered = scoring.repeats_last(
        pa.record_batch({"pos": range(7), "prediction": values})
    )
    assert reordered["pos"].to_pylist() == [2, 5, 6, 0, 1, 3, 4]
