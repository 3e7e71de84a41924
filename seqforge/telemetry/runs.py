"""Training run reports: per-epoch metrics, run summaries and cross-run comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.functions.numbers import is_finite, plain_decimal
from seqforge.operators.ordering import compute_group_medians, compute_value_ranks
from seqforge.operators.partitioning import salted_join
from seqforge.operators.skew import skew_join
from seqforge.sources.metrics_csv import METRIC_COLUMNS
from seqforge.sources.workspace import materialize
from seqforge.telemetry.resources import compute_epoch_resources
from seqforge.telemetry.tasks import EPOCH_KEY, with_task_totals

SETTING_KEY = ["token_path", "learning_rate", "momentum", "batch_size", "window_size"]

# Maps each column of the metrics file to its source column.
_METRIC_SOURCE_COLUMNS = {
    "Epoch": "epoch",
    "Timestamp": "fit_ended_ms",
    "TrainingLoss": "training_loss",
    "LearningRate": "learning_rate",
    "UsedMemoryMB": "used_mb",
    "TotalMemoryMB": "total_mb",
    "MaxMemoryMB": "max_mb",
    "TotalShuffleReadBytes": "shuffle_read_bytes",
    "TotalShuffleWriteBytes": "shuffle_write_bytes",
    "MaxTaskDuration": "max_duration_ms",
    "MinTaskDuration": "min_duration_ms",
    "AvgTaskDuration": "avg_duration_ms",
    "FailedTaskCount": "failed_tasks",
    "ProcessCpuLoad": "process_cpu_pct",
    "SystemCpuLoad": "system_cpu_pct",
    "TrainingAccuracy": "training_accuracy",
    "ValidationAccuracy": "validation_accuracy",
}


def compute_epoch_metrics(
    epochs: DataFrame, runs: DataFrame, tasks: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return `run_id` and the 17 metric columns for each epoch."""
    learning_rates = runs.select("run_id", "learning_rate")
    enriched_epochs = salted_join(
        epochs, learning_rates, ["run_id"], ["epoch"], "left"
    ).withColumn("fit_ended_ms", F.unix_millis("fit_ended_at"))
    metric_columns = [
        F.col(_METRIC_SOURCE_COLUMNS[name]).cast(dtype).alias(name)
        for name, dtype in METRIC_COLUMNS.items()
    ]
    return (
        with_task_totals(enriched_epochs, tasks)
        .join(compute_epoch_resources(epochs, samples), EPOCH_KEY)
        .select("run_id", *metric_columns)
    )


def compute_run_summaries(
    runs: DataFrame, executors: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Return five `Metric`/`Value` rows per run, with missing values as empty strings.

    `executors` is the output of `count_active_executors` and `datasets` is the output of
    `find_cached_datasets`. The driver counts as one additional executor.
    """
    entries = F.sort_array(F.collect_list(F.struct("rdd_id", "entry"))).getField(
        "entry"
    )
    storage_info = datasets.groupBy("run_id").agg(
        F.array_join(entries, "; ").alias("storage")
    )
    # Keys are the metric names used in the summary file.
    summary_metrics = {
        "Total Training Time (ms)": F.unix_millis("ended_at")
        - F.unix_millis("started_at"),
        "Total Executors": F.coalesce("executors", F.lit(0)) + 1,
        "RDD Storage Information": F.col("storage"),
        "Learning Rate": plain_decimal(F.col("learning_rate")),
        "Batch Size": F.col("batch_size"),
    }
    value_columns = [
        F.coalesce(value.cast("string"), F.lit("")).alias(metric)
        for metric, value in summary_metrics.items()
    ]
    return (
        runs.join(executors, "run_id", "left")
        .join(storage_info, "run_id", "left")
        .select("run_id", *value_columns)
        .unpivot("run_id", None, "Metric", "Value")
    )


def rank_settings(runs: DataFrame, epochs: DataFrame) -> DataFrame:
    """Rank hyperparameter settings within each corpus by the median final loss of successful runs.

    A run is successful if it completed and its last epoch has a finite loss.
    """
    final_losses = epochs.groupBy("run_id").agg(
        F.max_by("training_loss", "epoch").alias("loss")
    )
    is_successful = F.col("ended_at").isNotNull() & is_finite(F.col("loss"))
    run_losses = runs.join(final_losses, "run_id", "left").select(
        *SETTING_KEY, "run_id", F.when(is_successful, F.col("loss")).alias("loss")
    )
    sort_key = F.when(F.col("loss").isNotNull(), F.struct("loss", "run_id"))
    setting_stats = run_losses.groupBy(*SETTING_KEY).agg(
        F.count("*").alias("runs"),
        F.count("loss").alias("good_runs"),
        F.min_by("run_id", sort_key).alias("best_run_id"),
    )
    medians = materialize(
        compute_group_medians(run_losses, SETTING_KEY, "loss", "median_loss"), "medians"
    )
    ranks = compute_value_ranks(medians, ["token_path"], "median_loss")
    ranked_settings = skew_join(
        medians, ranks, ["token_path", "median_loss"], SETTING_KEY
    )
    return setting_stats.join(ranked_settings, SETTING_KEY, "left").select(
        *SETTING_KEY,
        "runs",
        "good_runs",
        "median_loss",
        "best_run_id",
        (F.col("lower") + 1).cast("int").alias("rank"),
    )


def summarize_convergence(
    metrics: DataFrame, relative_tolerance: float = 0.05
) -> DataFrame:
    """Return each run's best epoch, convergence epoch and divergence flag.

    `metrics` is the output of `parse_appended_metrics`.
    """
    run_key = ["file_id", "run_no"]
    epoch = F.col("Epoch")
    loss = F.col("TrainingLoss")
    loss_history = materialize(
        metrics.select(*run_key, epoch, loss, "Timestamp"), "loss-history"
    )
    point = F.struct(
        epoch.cast("double").alias("epoch"), loss.alias("loss"), "Timestamp"
    )
    first, last = F.min(point), F.max(point)
    best = F.min(F.when(is_finite(loss), F.struct(loss, epoch)))
    elapsed_ms = last.Timestamp.cast("double") - first.Timestamp
    run_stats = loss_history.groupBy(*run_key).agg(
        F.count("*").alias("epochs"),
        best.Epoch.alias("best_epoch"),
        best.TrainingLoss.alias("best_loss"),
        (F.bool_or(~is_finite(loss)) | (last.loss > first.loss)).alias("diverged"),
        F.try_divide(elapsed_ms, last.epoch - first.epoch).alias("mean_epoch_ms"),
    )
    is_near_best = is_finite(loss) & (
        loss - F.col("best_loss") <= relative_tolerance * F.abs("best_loss")
    )
    return (
        skew_join(loss_history, run_stats, run_key, ["Epoch"])
        .groupBy(*run_stats.columns)
        .agg(F.min(F.when(is_near_best, epoch)).alias("settled_epoch"))
        .select(
            *run_key,
            "epochs",
            "best_epoch",
            "best_loss",
            "settled_epoch",
            "diverged",
            "mean_epoch_ms",
        )
    )
