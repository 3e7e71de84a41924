"""Job that evaluates saved model snapshots on raw input files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seqforge.functions.sampling import is_held_out
from seqforge.jobs.ingest import file_windows, read_training_input
from seqforge.model.example_set import ExampleSet
from seqforge.model.scoring import evaluate_snapshots
from seqforge.model.settings import TrainingSettings
from seqforge.sources.files import check_safe_to_overwrite


def evaluate_on_files(
    weights_df: DataFrame,
    embedding_path: str,
    token_path: str,
    report_path: str,
    settings: TrainingSettings = TrainingSettings(),
    mode: str = "errorifexists",
) -> DataFrame:
    """Score all snapshots in `weights_df` in one pass, then write and return one CSV row per epoch.

    The train/validation split matches that of a training run with the same seed.
    """
    spark = weights_df.sparkSession
    window_size = settings.window_size
    if mode == "overwrite":
        check_safe_to_overwrite(spark, report_path)
    dictionary, lines_df = read_training_input(spark, embedding_path, token_path)
    windows_df = file_windows(lines_df, window_size).withColumn(
        "held_out", is_held_out("file_id", "pos", seed=settings.seed)
    )
    report_df = evaluate_snapshots(
        ExampleSet.of(windows_df, dictionary, window_size), weights_df
    )
    single_partition_df = report_df.repartition(1).sortWithinPartitions("epoch")
    single_partition_df.write.mode(mode).csv(report_path, header=True)
    return spark.read.csv(report_path, schema=report_df.schema, header=True)
