"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.jobs.maintain import dictionary_table
from seqforge.model.network import NetworkShape
from seqforge.model.settings import TrainingSettings
from seqforge.model.store import get_earliest_snapshot, network_to_dataframe
from seqforge.operators.partitioning import is_small_input
from seqforge.plans import inputs
from seqforge.session import get_core_count
from seqforge.sources.keyed_table import KeyedTable
from seqforge.sources.tables import load_table, stream_table
from seqforge.sources.workspace import new_scratch_path
from seqforge.streaming.ingest import ingest_tokens, ingest_windows, maintain_dictionary
from seqforge.streaming.model import (
    load_latest_stream_model,
    track_hourly_loss,
    train_continuously,
)
from seqforge.streaming.sinks import StreamRun
from seqforge.streaming.telemetry import (
    EPISODE_KEY,
    track_heap_pressure,
    track_task_totals,
)
from seqforge.telemetry.tasks import EPOCH_KEY


def stream_token_ingest(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Load token lines into the token table as they arrive."""
    output_path, run = _resolve_stream_locations(spark, folder)
    ingest_tokens(
        _read_line_stream(spark, tables_dir, "token_lines"), output_path, run
    ).awaitTermination()
    return spark.read.parquet(output_path)


def stream_embedding_upsert(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert embedding lines into a copy of the stored dictionary as they arrive."""
    output_path, run = _resolve_stream_locations(spark, folder)
    lines = _read_line_stream(spark, tables_dir, "embedding_lines")
    stored_vectors = load_table(spark, tables_dir, "token_vectors")
    table = dictionary_table(spark, output_path)
    maintain_dictionary(lines, stored_vectors, table, run).awaitTermination()
    return table.read()


def stream_sliding_windows(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each window of the token feed once all its positions have arrived."""
    output_path, run = _resolve_stream_locations(spark, folder)
    token_stream = stream_table(spark, tables_dir, "sequence_tokens")
    ingest_windows(token_stream, output_path, run).awaitTermination()
    return spark.read.parquet(output_path)


def stream_scoring(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the token feed with the latest model, tracking loss and unknown targets by hour."""
    output_path, run = _resolve_stream_locations(spark, folder)
    token_stream = stream_table(spark, tables_dir, "sequence_tokens")
    table = KeyedTable(spark, output_path, ["hour_start"])
    track_hourly_loss(
        token_stream, *inputs.load_latest_model(spark, tables_dir), table, run
    ).awaitTermination()
    return table.read().drop("loss_sum")


def stream_training(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    settings: TrainingSettings = TrainingSettings(rounds_per_epoch=12),
) -> DataFrame:
    """Train incrementally on the token feed from the earliest snapshot and return the weights.

    Each window is seen only once, so the default splits a micro-batch into many averaging rounds.
    """
    output_path, run = _resolve_stream_locations(spark, folder)
    dictionary = inputs.load_stored_dictionary(spark, tables_dir)
    shape = NetworkShape(settings.window_size, dictionary.width)
    initial_snapshot = get_earliest_snapshot(
        inputs.load_stored_weights(spark, tables_dir), shape
    )
    token_stream = stream_table(spark, tables_dir, "sequence_tokens")
    train_continuously(
        token_stream, dictionary, initial_snapshot, settings, output_path, run
    ).awaitTermination()
    network, example_count = load_latest_stream_model(spark, output_path)
    weights = network_to_dataframe(spark, network).drop("velocity")
    return weights.withColumn("examples", F.lit(example_count).cast("long"))


def stream_epoch_task_metrics(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Update per-epoch task totals incrementally as task-end events arrive."""
    output_path, run = _resolve_stream_locations(spark, folder)
    table = KeyedTable(spark, output_path, EPOCH_KEY)
    track_task_totals(
        stream_table(spark, tables_dir, "task_ends"), table, run
    ).awaitTermination()
    return table.read()


def stream_heap_pressure(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of the episodes in which a run's heap was nearly full."""
    output_path, run = _resolve_stream_locations(spark, folder)
    samples = stream_table(spark, tables_dir, "resource_samples")
    table = KeyedTable(spark, output_path, EPISODE_KEY)
    track_heap_pressure(samples, table, run).awaitTermination()
    return table.read()


def _read_line_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a line table as a stream, repartitioning small inputs so parsing uses all cores."""
    lines = stream_table(spark, tables_dir, name)
    if is_small_input(load_table(spark, tables_dir, name)):
        return lines.repartition(get_core_count(spark), "line_no")
    return lines


def _resolve_stream_locations(
    spark: SparkSession, folder: str | None
) -> tuple[str, StreamRun]:
    """Return the output path and checkpoint. Reusing an earlier `folder` resumes that stream."""
    folder = folder or new_scratch_path(spark, "stream")
    return f"{folder}/output", StreamRun(f"{folder}/checkpoint")
