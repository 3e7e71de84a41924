"""Test that streams match batch results regardless of row order, batching, duplicates or replay."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from seqforge.plans import streams
from seqforge.plans.catalog import QUERIES
from seqforge.plans.definitions import SQL_FOLDER, load_sql_definitions
from seqforge.sources import files
from seqforge.sources.tables import stream_table
from seqforge.streaming import windows as stream_windows
from seqforge.streaming.sinks import StreamRun, append_to_table
from seqforge.streaming.windows import stream_completed_windows
from tests import brute_force
from tests.odd_tables import (
    START,
    make_arrow_table,
    make_edge_case_tables,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, settings

SQL_DEFINITIONS = load_sql_definitions(SQL_FOLDER)
STREAM_SOURCE_TABLES = {
    "stream_token_ingest": "token_lines",
    "stream_embedding_upsert": "embedding_lines",
    "stream_sliding_windows": "sequence_tokens",
    "stream_scoring": "sequence_tokens",
    "stream_epoch_task_metrics": "task_ends",
    "stream_heap_pressure": "resource_samples",
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def write_incremental_batches(tables_dir, source_table, count=3):
    """Write the edge-case tables, adding one random batch of `source_table` per iteration."""
    tables = make_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(1).shuffle(rows)
    write_tables(tables_dir, tables)
    (tables_dir / f"{source_table}.parquet").mkdir()
    for batch_id in range(count):
        path = tables_dir / f"{source_table}.parquet" / f"{batch_id}.parquet"
        pq.write_table(make_arrow_table(source_table, rows[batch_id::count]), path)
        yield batch_id


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash between the write and the commit."""
    for filename in (str(batch_id), f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / filename).unlink()


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_restarts_and_replays_do_not_lose_or_duplicate_rows(spark, tmp_path, name):
    job_dir = tmp_path / "job"
    for batch_id in write_incremental_batches(tmp_path, STREAM_SOURCE_TABLES[name]):
        result = QUERIES[name](spark, str(tmp_path), str(job_dir))
        assert_same_rows(result, run_sql(SQL_DEFINITIONS[name], tmp_path))
        delete_checkpoint_commit(job_dir, batch_id)


def test_batch_failing_before_commit_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped")

    args = (spark, str(tmp_path), str(tmp_path / "job"))
    for _ in write_incremental_batches(tmp_path, "sequence_tokens", count=2):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(files, "publish_text", raise_interrupted)
            streams.stream_scoring(*args)
        result = streams.stream_scoring(*args)
    assert_same_rows(result, run_sql(SQL_DEFINITIONS["stream_scoring"], tmp_path))


def test_stream_training_processes_each_window_exactly_once(spark, tmp_path):
    job_dir = tmp_path / "job"
    for batch_id in write_incremental_batches(tmp_path, "sequence_tokens"):
        weight_rows = collect_sorted_rows(
            streams.stream_training(spark, str(tmp_path), str(job_dir))
        )
        window_count = run_sql(
            SQL_DEFINITIONS["stream_sliding_windows"], tmp_path
        ).num_rows
        assert {row[-1] for row in weight_rows} == {window_count}
        delete_checkpoint_commit(job_dir, batch_id)
    assert (
        collect_sorted_rows(streams.stream_training(spark, str(tmp_path), str(job_dir)))
        == weight_rows
    )


def test_single_pass_stream_training_beats_baseline(spark, medium_tables):
    corpus = brute_force.Corpus.load(medium_tables)
    model = corpus.layers(streams.stream_training(spark, medium_tables).toPandas())
    mse = brute_force.compute_losses(model, corpus.features, corpus.labels).mean()
    assert mse < 0.97 * corpus.baseline_mse


def test_long_sequence_is_split_across_state_keys(spark, tmp_path):
    rows = [(1, pos, pos % 7, None, None, START) for pos in range(1600)]
    tokens_df = stream_table(
        spark, write_tables(tmp_path, {"sequence_tokens": rows}), "sequence_tokens"
    )
    windows_df = stream_completed_windows(tokens_df, size=3, position_bits=4)
    query = append_to_table(
        windows_df, f"{tmp_path}/out", StreamRun(f"{tmp_path}/checkpoint")
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal >= 100
    output_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "pos", "target"
    )
    assert output_rows == [(pos, (pos + 3) % 7) for pos in range(1597)]


def test_scoring_sends_full_tile_to_worker_in_multiple_batches(
    spark, tmp_path, monkeypatch
):
    original_advance_tile = stream_windows._advance_tile
    batch_count = spark.sparkContext.accumulator(0)

    def advance_tile_spy(size, key, pdf_iter, state):
        pdfs = list(pdf_iter)
        batch_count.add(len(pdfs))
        return original_advance_tile(size, key, pdfs, state)

    monkeypatch.setattr(stream_windows, "_advance_tile", advance_tile_spy)
    token_rows = [
        (seq_id, pos, pos % 7, None, None, START)
        for seq_id in range(32)
        for pos in range(4, 4096)
    ]
    tables = write_tables(
        tmp_path, make_edge_case_tables() | {"sequence_tokens": token_rows}
    )
    assert collect_sorted_rows(streams.stream_scoring(spark, tables), "examples") == [
        (32 * 4088,)
    ]
    assert batch_count.value >= 2


def test_tile_without_new_windows_emits_placeholder_row_for_state_batch():
    state = SimpleNamespace(exists=False, update=lambda value: None)
    input_pdfs = [pd.DataFrame({"tokens": [np.tile(np.arange(3), (3, 1)).tobytes()]})]
    output_pdfs = stream_windows._advance_tile(4, (0, 0), input_pdfs, state)
    assert [len(payload) for pdf in output_pdfs for payload in pdf["windows"]] == [0]
