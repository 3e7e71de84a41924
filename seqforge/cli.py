"""Prepare next-token training data, train and evaluate models, and report on training runs."""

from __future__ import annotations

import argparse
import dataclasses
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from seqforge.errors import SeqforgeError
from seqforge.jobs import ingest
from seqforge.jobs.evaluate import evaluate_on_files
from seqforge.jobs.train import TrainingPaths, train_on_files
from seqforge.model.settings import TrainingSettings
from seqforge.model.store import load_snapshots
from seqforge.plans.catalog import QUERIES
from seqforge.session import build_session
from seqforge.sources.lines import read_lines, with_line_numbers
from seqforge.sources.tables import write_table
from seqforge.sources.workspace import job_workspace

Handler = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On invalid input, print a one-line error and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seqforge").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        # Queries keep their models and reports in the workspace; other commands clean up on exit.
        with nullcontext() if args.handler is _handle_query else job_workspace(spark):
            args.handler(spark, args)
    except SeqforgeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. `@file` reads additional arguments from a file, one per line."""
    parser = argparse.ArgumentParser(
        "seqforge", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Handler, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    train = add_command("train", _handle_train)
    for name, default in vars(TrainingPaths()).items():
        train.add_argument(
            name, nargs="?", default=default, help="default: %(default)s"
        )
    train.add_argument(
        "master", nargs="?", help="default: that of spark-submit, or local[*]"
    )
    train.add_argument(
        "--hold-out", action="store_true", help="do not fit the validation split"
    )
    train.add_argument("--snapshots", help="folder that receives every epoch's model")
    train.add_argument(
        "--resume", action="store_true", help="go on after the last saved epoch"
    )
    for field in dataclasses.fields(TrainingSettings):
        _add_setting_argument(train, field.name)

    examples = add_command(
        "examples", _handle_examples, "embeddings", "tokens", "table"
    )
    evaluate = add_command(
        "evaluate", _handle_evaluate, "embeddings", "tokens", "snapshots", "report"
    )
    _add_setting_argument(examples, "window_size")
    _add_setting_argument(evaluate, "window_size")
    _add_setting_argument(evaluate, "seed")

    query = add_command("query", _handle_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query.add_argument("tables", help="folder of the input tables")
    query.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )

    write_commands = [
        evaluate,
        query,
        add_command("tokens", _handle_tokens, "tokens", "table"),
        add_command("dictionary", _dictionary, "embeddings", "table", "quarantine"),
        add_command("validate", _handle_validate, "embeddings", "tokens", "quarantine"),
        add_command("tasks", _handle_tasks, "logs", "table"),
    ]
    for subparser in write_commands:
        subparser.add_argument(
            "--mode", choices=["error", "overwrite"], default="error"
        )
    for subparser in [examples, *write_commands]:
        subparser.add_argument("--master")
    return parser


def _handle_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on token and embedding files; save the model, its epoch metrics and a run summary."""
    paths = TrainingPaths(args.embeddings, args.tokens, args.model, args.statistics)
    history_df = train_on_files(
        spark, paths, _settings(args), not args.hold_out, args.snapshots, args.resume
    )
    history_df.show(args.epochs)


def _handle_examples(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or overwrite the training examples table from token and embedding files."""
    ingest.build_example_table(
        spark, args.embeddings, args.tokens, args.table, args.window_size
    )


def _handle_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate epoch snapshots on token and embedding files and write a CSV report."""
    weights_df = load_snapshots(spark, args.snapshots)
    input_paths = (args.embeddings, args.tokens)
    evaluate_on_files(
        weights_df, *input_paths, args.report, _settings(args), args.mode
    ).show()


def _handle_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load token files into a table with one row per id."""
    ingest.load_token_table(spark, args.tokens, args.table, args.mode)


def _dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the dictionary table from embedding files and quarantine invalid vectors."""
    lines_df = with_line_numbers(read_lines(spark, args.embeddings))
    ingest.build_dictionary_table(lines_df, args.table, args.quarantine, args.mode)


def _handle_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the lines of token and embedding files that the loaders reject."""
    line_dfs = [
        with_line_numbers(read_lines(spark, path))
        for path in (args.tokens, args.embeddings)
    ]
    rejected_df = ingest.quarantine_lines(*line_dfs, args.quarantine, args.mode)
    rejected_df.groupBy("source", "reason").count().orderBy("source", "reason").show()


def _handle_tasks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load Spark event logs into a table of finished tasks with their epoch and phase."""
    ingest.load_task_table(spark, args.logs, args.table, args.mode)


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        write_table(result_df, args.output, args.mode)
    else:
        result_df.show()


def _add_setting_argument(parser: argparse.ArgumentParser, name: str) -> None:
    default = getattr(TrainingSettings, name)
    flag = "--" + name.replace("_", "-")
    parser.add_argument(
        flag, type=type(default), default=default, help="default: %(default)s"
    )


def _settings(args: argparse.Namespace) -> TrainingSettings:
    field_names = [field.name for field in dataclasses.fields(TrainingSettings)]
    return TrainingSettings(
        **{name: getattr(args, name) for name in field_names if name in args}
    )
