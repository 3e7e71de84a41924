"""Online scoring and training on a token stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqforge.errors import ModelError
from seqforge.model.example_set import ExampleSet
from seqforge.model.network import Network
from seqforge.model.scoring import score
from seqforge.model.settings import TrainingSettings
from seqforge.model.store import (
    epoch_path,
    is_saved,
    load_network,
    read_manifest,
    save_network,
    list_saved_epochs,
)
from seqforge.model.training import fit
from seqforge.model.training_set import training_set
from seqforge.operators.dictionary import Dictionary
from seqforge.sources.keyed_table import KeyedTable
from seqforge.sources.tables import write_table
from seqforge.sources.workspace import temporary_folder
from seqforge.streaming.sinks import StreamRun, commit_each_batch
from seqforge.streaming.windows import stream_completed_windows

_MICROS_PER_HOUR = 3_600_000_000
_HOURLY_SUMS = ("examples", "unknown_targets", "loss_sum")


def track_hourly_loss(
    tokens: DataFrame,
    dictionary: Dictionary,
    network: Network,
    table: KeyedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Score each completed window and upsert loss totals per UTC hour, including late data."""
    window_size = network.shape.window_size
    completed_micros = F.unix_micros("completed_at")
    hour_start = F.timestamp_micros(
        completed_micros - F.pmod(completed_micros, F.lit(_MICROS_PER_HOUR))
    )

    def commit_batch(batch_df: DataFrame, version: int) -> None:
        examples = ExampleSet.of(
            batch_df.withColumn("hour_start", hour_start), dictionary, window_size
        )
        hourly_df = (
            score(examples, network, ["hour_start"], ["target_known", "loss"])
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("examples"),
                F.count_if(~F.col("target_known")).alias("unknown_targets"),
                F.sum("loss").alias("loss_sum"),
            )
        )
        if table.version() is not None:
            existing_df = table.read().select(
                "hour_start", F.struct(*_HOURLY_SUMS).alias("so_far")
            )
            totals = {
                name: F.col(name) + F.zeroifnull(f"so_far.{name}")
                for name in _HOURLY_SUMS
            }
            hourly_df = (
                hourly_df.join(existing_df, "hour_start", "left")
                .withColumns(totals)
                .drop("so_far")
            )
        table.upsert(
            hourly_df.withColumn("mse", F.col("loss_sum") / F.col("examples")), version
        )

    return commit_each_batch(
        stream_completed_windows(tokens, window_size),
        commit_batch,
        table.has_version,
        run,
    )


def train_continuously(
    tokens: DataFrame,
    dictionary: Dictionary,
    initial_network: Network,
    settings: TrainingSettings,
    models_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Train once on every completed window, saving model and optimizer state after each batch.

    Batch n always resumes from saved model n - 1, so replaying a batch is idempotent.
    """
    spark = tokens.sparkSession
    batch_settings = replace(
        settings, epochs=1, window_size=initial_network.shape.window_size
    )

    def commit_batch(batch_df: DataFrame, version: int) -> None:
        network, examples_seen = (
            (initial_network, 0)
            if version == 1
            else _load_model_version(spark, models_path, version - 1)
        )
        with temporary_folder(spark, "feed") as folder:
            windows_df = write_table(batch_df.drop("completed_at"), f"{folder}/windows")
            window_count = windows_df.count()
            if window_count:
                with training_set(
                    windows_df, dictionary, batch_settings, count=window_count
                ) as dataset:
                    network, _ = fit(dataset, batch_settings, network)
        save_network(
            spark,
            network,
            epoch_path(models_path, version),
            {"examples": examples_seen + window_count},
        )

    def is_committed(version: int) -> bool:
        return is_saved(spark, epoch_path(models_path, version))

    windows_df = stream_completed_windows(tokens, batch_settings.window_size)
    return commit_each_batch(windows_df, commit_batch, is_committed, run)


def load_latest_stream_model(
    spark: SparkSession, models_path: str
) -> tuple[Network, int]:
    """Return the latest `train_continuously` model and the number of windows it was trained on."""
    versions = list_saved_epochs(spark, models_path)
    if not versions:
        raise ModelError(f"No batch has saved a model under {models_path} yet.")
    return _load_model_version(spark, models_path, versions[-1])


def _load_model_version(
    spark: SparkSession, models_path: str, version: int
) -> tuple[Network, int]:
    path = epoch_path(models_path, version)
    return load_network(spark, path), read_manifest(spark, path)["examples"]
