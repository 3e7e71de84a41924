"""Test I/O for text files, CSV reports, keyed tables, saved models and intermediate storage."""

import gzip
import math
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_equal
from pyspark.sql import functions as F

from seqforge.errors import ModelError, StorageError
from seqforge.model import store
from seqforge.model.network import Network, NetworkShape
from seqforge.operators.dictionary import Dictionary
from seqforge.sources import files, metrics_csv, workspace
from seqforge.sources.event_logs import read_event_logs
from seqforge.sources.lines import read_lines, with_line_numbers
from seqforge.sources.tables import load_table
from tests.support import collect_sorted_rows, settings


def read_numbered_lines(spark, path):
    return collect_sorted_rows(
        with_line_numbers(read_lines(spark, str(path))), "file_id", "line_no", "line"
    )


@pytest.mark.parametrize(("count", "split_bytes"), [(3000, 500), (200_000, 600_000)])
def test_line_order_is_preserved_across_splits_and_blocks(
    spark, tmp_path, count, split_bytes
):
    lines = [str(number) * (number % 3) for number in range(count)]
    (tmp_path / "part-r-00007").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert read_numbered_lines(spark, tmp_path) == [
            (7, *pair) for pair in enumerate(lines, 1)
        ]


def test_file_ids_follow_path_order_when_filename_numbers_are_not_unique(
    spark, tmp_path
):
    input_dir = tmp_path / "in put %é"
    input_dir.mkdir()
    (input_dir / "b 1.txt").write_bytes(b"second\r\n")
    (input_dir / "a1.txt.gz").write_bytes(gzip.compress(b"first"))
    (input_dir / "_SUCCESS").write_text("ignored")
    assert read_numbered_lines(spark, input_dir) == [(0, 1, "first"), (1, 1, "second")]


def test_rolling_event_log_files_are_read_as_one_log(spark, tmp_path):
    log_dir = tmp_path / "eventlog_v2_app"
    log_dir.mkdir()
    for file_index in (10, 2, 1):
        (log_dir / f"events_{file_index}_app").write_text(f"{file_index}\n")
    lines = read_event_logs(spark, str(tmp_path)).orderBy("block", "line_no").collect()
    assert [row.line for row in lines] == ["1", "2", "10"]
    assert len({row.run_id for row in lines}) == 1


def test_embedding_width_is_inferred_from_files(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(7, 100)) * 1e-4
    lines = [
        ",".join(map(str, [token, "word", *row])) for token, row in enumerate(vectors)
    ]
    (tmp_path / "embeddings.csv").write_text("\n".join(lines))
    dictionary = Dictionary.from_lines(read_lines(spark, str(tmp_path)))
    assert (dictionary.size, dictionary.width) == (7, 100)
    assert_equal(dictionary.shared_matrix.value["vectors"], vectors)


def make_metrics_row(epoch, loss):
    return (
        epoch,
        2**60,
        loss,
        1e-300,
        *[1] * 7,
        0.1 + 0.2,
        0,
        -100.0,
        math.inf,
        0.0,
        2e23,
    )


def test_append_metrics_raises_on_write_failure(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    metrics_df = spark.createDataFrame(
        [make_metrics_row(1, 0.5)], metrics_csv.METRIC_SCHEMA
    )
    with pytest.raises(Exception, match="file"):
        metrics_csv.append_metrics(metrics_df, str(tmp_path / "file" / "metrics"))


def test_run_summary_overwrites_only_its_own_run(spark, tmp_path):
    schema = "run_id bigint, Metric string, Value string"
    initial_rows = [(1, "a", ' x, "y"\\\nz '), (1, "b", ""), (2, "a", "old")]
    metrics_csv.write_run_summaries(
        spark.createDataFrame(initial_rows, schema), str(tmp_path)
    )
    metrics_csv.write_run_summaries(
        spark.createDataFrame([(2, "a", "new")], schema), str(tmp_path)
    )
    summaries_df = metrics_csv.read_run_summaries(spark, str(tmp_path))
    assert collect_sorted_rows(summaries_df) == [*initial_rows[:2], (2, "a", "new")]
    assert all(
        path.read_text().startswith("Metric,Value\n")
        for path in tmp_path.rglob("*.csv")
    )


def pairs(spark, values):
    return spark.createDataFrame(list(values.items()), "key int, value int")


def make_random_network(seed):
    shape = NetworkShape(2, 3)
    return Network(shape, *np.random.default_rng(seed).normal(size=(2, shape.size)))


@pytest.mark.parametrize("with_velocity", [True, False])
def test_save_network_overwrites_and_round_trips_exactly(
    spark, tmp_path, with_velocity
):
    network = make_random_network(1)
    store.save_network(spark, make_random_network(0), str(tmp_path))
    store.save_network(spark, network, str(tmp_path), {"note": 1}, with_velocity)
    restored = store.load_network(spark, str(tmp_path))
    assert restored.shape == network.shape
    assert_equal(restored.weights, network.weights)
    assert (restored.velocity == network.velocity * with_velocity).all()
    assert store.read_manifest(spark, str(tmp_path))["note"] == 1


def test_saved_snapshot_loads_as_same_network(spark, small_tables, tmp_path):
    weights_df = load_table(spark, small_tables, "model_weights")
    store.save_snapshots(weights_df.withColumn("weight", F.lit(1.0)), str(tmp_path))
    store.save_snapshots(weights_df, str(tmp_path))
    epoch, network = store.get_latest_snapshot(weights_df, NetworkShape(4, 32))
    restored = store.load_network(spark, store.epoch_path(str(tmp_path), epoch))
    assert_equal(
        [restored.weights, restored.velocity], [network.weights, network.velocity]
    )


@pytest.mark.parametrize("lost", ["_model.json", "*.parquet"])
def test_loading_missing_or_partially_written_model_raises(spark, tmp_path, lost):
    path = store.epoch_path(str(tmp_path), 1)
    with pytest.raises(ModelError, match="no model"):
        store.load_snapshots(spark, str(tmp_path))
    store.save_network(spark, make_random_network(0), path)
    next(tmp_path.rglob(lost)).unlink()
    with pytest.raises(ModelError):
        store.load_network(spark, path)
    with pytest.raises(ModelError):
        store.load_snapshots(spark, str(tmp_path))


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {workspace.CHECKPOINT_KEY: tmp_path}):
        materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_only_local_session_falls_back_to_temp_dir():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert workspace.get_shared_folder(make_fake_session("local[2]")).startswith(
        "file://"
    )
    with pytest.raises(StorageError, match=workspace.CHECKPOINT_KEY):
        workspace.get_shared_folder(make_fake_session("yarn"))
