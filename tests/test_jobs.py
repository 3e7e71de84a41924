"""End-to-end job tests, from text files to stored results, via the CLI and ML pipelines."""

import csv
import logging
import re
import shutil
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from seqforge import cli
from seqforge.jobs.evaluate import evaluate_on_files
from seqforge.ml import (
    NextTokenRegressor,
    SlidingWindows,
    ValidationSplit,
)
from seqforge.model.store import load_network
from seqforge.plans import inputs
from seqforge.plans.catalog import QUERIES
from seqforge.plans.definitions import SQL_FOLDER, load_sql_definitions
from seqforge.sources.metrics_csv import read_metrics
from seqforge.sources.tables import load_table, table_path
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, settings

STEPS = load_sql_definitions(SQL_FOLDER, SQL_FOLDER / "steps")


@pytest.fixture(scope="module")
def text_files(tmp_path_factory):
    """Write each edge-case line table as a directory of text files."""
    dirs_by_table = {}
    for name in ("embedding_lines", "token_lines", "event_log_lines", "stats_lines"):
        table_dir = tmp_path_factory.mktemp(name)
        text_by_file = defaultdict(str)
        for file_id, _, line in sorted(make_edge_case_tables()[name]):
            text_by_file[file_id] += line + "\n"
        for file_id, text in text_by_file.items():
            (table_dir / f"{file_id}.txt").write_text(text, encoding="utf-8")
        dirs_by_table[name] = str(table_dir)
    return dirs_by_table


@pytest.fixture
def raw_input(text_files):
    return text_files["embedding_lines"], text_files["token_lines"]


def run_cli(*args):
    return cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    ("command", "source", "definition"),
    [
        ("tokens", "token_lines", "file_tokens"),
        ("tasks", "event_log_lines", "logged_tasks"),
    ],
)
def test_file_ingestion_matches_reference_sql(
    spark, odd_tables, text_files, tmp_path, command, source, definition
):
    assert run_cli(command, text_files[source], tmp_path / "table") == 0
    result_df = spark.read.parquet(str(tmp_path / "table"))
    assert_same_rows(result_df, run_sql(STEPS[definition], odd_tables))


def test_dictionary_job_quarantines_invalid_vectors(
    spark, odd_tables, raw_input, tmp_path
):
    assert (
        run_cli("dictionary", raw_input[0], tmp_path / "table", tmp_path / "aside") == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "table"))
    assert_same_rows(result_df, run_sql(STEPS["embedding_dedup"], odd_tables))
    reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "aside")), "token", "reason"
        )
    )
    assert reasons == dict.fromkeys([2, 5, 6, 40], "ragged") | dict.fromkeys(
        [7, 8], "nonfinite"
    )


def test_quarantined_lines_include_line_numbers(spark, raw_input, tmp_path):
    assert run_cli("validate", *raw_input, tmp_path / "rejected") == 0
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).where("file_id = 0")
    assert collect_sorted_rows(rejected_df, "line_no", "reason")[:2] == [
        (6, "no_ids"),
        (8, "bad_frequency"),
    ]


def test_stored_examples_are_overwritten_and_match_evaluation(
    spark, odd_tables, raw_input, tmp_path
):
    assert (
        run_cli("examples", *raw_input, tmp_path / "examples", "--window-size", 2) == 0
    )
    assert run_cli("examples", *raw_input, tmp_path / "examples") == 0
    examples = spark.read.parquet(str(tmp_path / "examples")).toPandas()
    x = np.stack(examples.features)
    y = np.stack(examples.label)

    weights = load_table(spark, odd_tables, "model_weights")
    report = evaluate_on_files(weights, *raw_input, str(tmp_path / "report")).collect()
    corpus = brute_force.Corpus.load(odd_tables)
    assert [row.epoch for row in report] == corpus.epochs
    for row in report:
        validation_fraction = row.validation_examples / row.examples
        pooled_mse = (
            validation_fraction * row.validation_mse
            + (1 - validation_fraction) * row.training_mse
        )
        expected = brute_force.compute_losses(corpus.model(row.epoch), x, y).mean()
        assert (row.examples, row.accuracy) == (len(x), 0)
        assert [row.mse, pooled_mse] == pytest.approx([expected] * 2, rel=1e-12)
        assert abs(validation_fraction - 0.2) <= 2 / np.sqrt(row.examples)


def test_train_command_has_default_paths_and_hyperparameters():
    args = cli.build_parser().parse_args(["train"])
    assert (args.embeddings, args.tokens) == ("input/embeddings", "input/tokens")
    assert (args.model, args.statistics) == ("output/model", "output/statistics")
    assert (args.learning_rate, args.momentum, args.batch_size) == (0.01, 0.9, 32)


def test_training_from_files_can_be_rerun(spark, raw_input, tmp_path):
    model_dir, stats_dir, snapshots_dir = (
        tmp_path / name for name in ("model", "stats", "snapshots")
    )
    command = ["train", *raw_input, model_dir, stats_dir, "--epochs", 2]
    assert run_cli(*command, "--hold-out") == 0
    assert run_cli(*command, "--batch-size", 8, "--snapshots", snapshots_dir) == 0

    assert load_network(spark, str(model_dir)).velocity.any()
    assert collect_sorted_rows(read_metrics(spark, f"{stats_dir}/epochs"), "Epoch") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
    (summary_file,) = (stats_dir / "summary").glob("*.csv")
    summary = dict(csv.reader(summary_file.read_text().splitlines(keepends=True)))
    assert int(summary.pop("Total Training Time (ms)")) > 0
    assert summary.pop("RDD Storage Information").startswith("RDD Name: ")
    expected = {"Total Executors": "1", "Learning Rate": "0.01", "Batch Size": "8"}
    assert summary == {"Metric": "Value"} | expected

    assert run_cli("evaluate", *raw_input, snapshots_dir, tmp_path / "report") == 0
    assert spark.read.csv(str(tmp_path / "report"), header=True).count() == 2


@pytest.mark.parametrize(
    ("embeddings", "tokens", "message"),
    [
        ("no vector here", "a,[1 2 3 4 5],1", "no vector"),
        ("1,a,NaN", "a,[1 2 3 4 5],1", "no finite vector"),
        ("1,a,0.5", "a,[1 2 3 4],1", "No sequence has enough tokens"),
    ],
)
def test_invalid_input_fails_with_clear_error_message(
    spark, tmp_path, capsys, embeddings, tokens, message
):
    (tmp_path / "embeddings").write_text(embeddings)
    (tmp_path / "tokens").write_text(tokens)
    assert (
        run_cli(
            "train", *(tmp_path / name for name in ("embeddings", "tokens", "m", "s"))
        )
        == 1
    )
    assert message in capsys.readouterr().err


def test_command_cleans_up_intermediate_tables(spark, raw_input, tmp_path):
    with settings(spark, {"spark.checkpoint.dir": tmp_path / "shared"}):
        assert run_cli("tokens", raw_input[1], tmp_path / "table") == 0
    assert not list((tmp_path / "shared").rglob("*.parquet"))


def test_refuses_to_overwrite_directory_with_unrelated_files(
    spark, raw_input, tmp_path, capsys
):
    (tmp_path / "notes.txt").write_text("keep")
    assert run_cli("tokens", raw_input[1], tmp_path, "--mode", "overwrite") == 1
    assert "Not replacing" in capsys.readouterr().err
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(QUERIES)


def test_query_runs_from_cli(spark, odd_tables, tmp_path):
    assert (
        run_cli("query", "heap_growth", odd_tables, "--output", tmp_path / "result")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_ml_pipeline_fits_saves_and_loads(spark, small_tables, tmp_path):
    tokens = inputs.load_corpus_tokens(spark, small_tables)
    vectors_path = table_path(small_tables, "token_vectors")
    regressor = NextTokenRegressor(dictionaryPath=vectors_path, windowSize=2, epochs=3)
    stages = [SlidingWindows(windowSize=2), ValidationSplit(), regressor]
    pipeline_model = Pipeline(stages=stages).fit(tokens)
    pipeline_model.save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(tokens)
    assert_same_rows(scored_df, pipeline_model.transform(tokens).toArrow())
    validation_loss = (
        scored_df.where("split = 'validation'").agg(F.avg("loss")).first()[0]
    )
    assert validation_loss < 0.8 * brute_force.Corpus.load(small_tables).baseline_mse
