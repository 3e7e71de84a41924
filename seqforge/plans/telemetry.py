"""Queries over telemetry from past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqforge.sources import metrics_csv
from seqforge.sources.lines import load_lines
from seqforge.sources.tables import load_table
from seqforge.sources.workspace import materialize, new_scratch_path
from seqforge.telemetry import postmortem, resources, runs, storage, tasks, workers


def epoch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 17 per-epoch metrics of each run and write them to one CSV file per run."""
    report = materialize(_load_epoch_metrics(spark, tables_dir), "epoch-report")
    metrics_csv.write_metrics_by_run(
        report, new_scratch_path(spark, "epoch-report-csv")
    )
    return report


def epoch_metrics_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a metrics directory from the archive, append the new epochs, and read it back."""
    output_dir = new_scratch_path(spark, "metrics")
    metrics_csv.append_metrics(_load_metric_history(spark, tables_dir), output_dir)
    metrics_csv.append_metrics(_load_epoch_metrics(spark, tables_dir), output_dir)
    return metrics_csv.read_metrics(spark, output_dir)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each run's closing statistics as a `Metric,Value` file, and return them as stored."""
    event_logs = _load_event_logs(spark, tables_dir)
    summaries = runs.compute_run_summaries(
        load_table(spark, tables_dir, "training_runs"),
        storage.count_active_executors(event_logs),
        storage.find_cached_datasets(event_logs),
    )
    output_dir = new_scratch_path(spark, "run-summaries")
    metrics_csv.write_run_summaries(summaries, output_dir)
    return metrics_csv.read_run_summaries(spark, output_dir)


def epoch_task_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate task count, failures, shuffle bytes and durations per epoch (zero if no tasks)."""
    epochs = load_table(spark, tables_dir, "run_epochs").select(*tasks.EPOCH_KEY)
    return tasks.with_task_totals(epochs, load_table(spark, tables_dir, "task_ends"))


def epoch_shuffle_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum shuffle bytes per epoch, including runs whose tasks appear only in event logs."""
    return _compute_epoch_task_totals(
        spark, tables_dir, "shuffle_read_bytes", "shuffle_write_bytes"
    )


def epoch_task_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute max, min and mean task duration per epoch from both listeners and event logs."""
    duration_cols = ("max_duration_ms", "min_duration_ms", "avg_duration_ms")
    return _compute_epoch_task_totals(spark, tables_dir, *duration_cols)


def epoch_failed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count task attempts and failures per epoch from both listeners and event logs."""
    return _compute_epoch_task_totals(spark, tables_dir, "tasks", "failed_tasks")


def epoch_resource_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each epoch's final heap and CPU usage and its peak heap usage."""
    epochs = load_table(spark, tables_dir, "run_epochs")
    return resources.compute_epoch_resources(
        epochs, load_table(spark, tables_dir, "resource_samples")
    )


def heap_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's peak heap usage and heap trend to detect memory leaks."""
    return resources.compute_heap_trend(
        load_table(spark, tables_dir, "resource_samples")
    )


def cache_storage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the datasets still cached at the end of each run."""
    return storage.find_cached_datasets(_load_event_logs(spark, tables_dir))


def epoch_phase_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each epoch's task time and shuffle volume into fit and evaluation phases."""
    return tasks.compute_phase_costs(
        tasks.attribute_tasks_to_epochs(_load_event_logs(spark, tables_dir))
    )


def stage_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report straggler tasks and shuffle data skew per stage."""
    return tasks.compute_stage_skew(load_table(spark, tables_dir, "task_ends"))


def executor_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report task failures and the time lost to them per executor."""
    return tasks.compute_executor_reliability(
        load_table(spark, tables_dir, "task_ends")
    )


def epoch_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute cluster utilization per epoch."""
    return tasks.compute_epoch_concurrency(load_table(spark, tables_dir, "task_ends"))


def approx_task_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate median and tail task durations per epoch."""
    return tasks.estimate_duration_quantiles(load_table(spark, tables_dir, "task_ends"))


def settings_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the hyperparameter settings tried on each corpus by the final loss of their runs."""
    epochs = load_table(spark, tables_dir, "run_epochs")
    return runs.rank_settings(load_table(spark, tables_dir, "training_runs"), epochs)


def convergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report convergence speed and divergence for each run in the archived metric files."""
    return runs.summarize_convergence(_load_metric_history(spark, tables_dir))


def run_postmortem(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the last healthy epoch, lost work and heap usage of each aborted or diverged run."""
    table_names = (
        "training_runs",
        "run_epochs",
        "worker_rounds",
        "task_ends",
        "resource_samples",
    )
    training_runs, epochs, worker_rounds, task_ends, samples = (
        load_table(spark, tables_dir, n) for n in table_names
    )
    attempts = tasks.merge_task_sources(task_ends, _load_event_logs(spark, tables_dir))
    return postmortem.find_failed_runs(
        training_runs, epochs, worker_rounds, attempts, samples
    )


def worker_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute training throughput (examples per second) by worker count to assess scaling."""
    table_names = ("worker_rounds", "run_epochs", "training_runs")
    return workers.compute_throughput_by_workers(
        *(load_table(spark, tables_dir, name) for name in table_names)
    )


def parameter_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average the model parameters and optimizer state across workers for each round."""
    return workers.average_models(load_table(spark, tables_dir, "worker_rounds"))


def worker_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each worker's distance from the averaged model and flag outliers."""
    return workers.compute_model_drift(load_table(spark, tables_dir, "worker_rounds"))


def loss_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each run's training loss across workers at every tenth step."""
    return workers.summarize_step_losses(load_table(spark, tables_dir, "worker_rounds"))


def _load_epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    table_names = ("run_epochs", "training_runs", "task_ends", "resource_samples")
    return runs.compute_epoch_metrics(
        *(load_table(spark, tables_dir, name) for name in table_names)
    )


def _compute_epoch_task_totals(
    spark: SparkSession, tables_dir: str, *measures: str
) -> DataFrame:
    epochs = load_table(spark, tables_dir, "run_epochs").select(*tasks.EPOCH_KEY)
    task_ends = load_table(spark, tables_dir, "task_ends")
    attempts = tasks.merge_task_sources(task_ends, _load_event_logs(spark, tables_dir))
    return tasks.with_task_totals(epochs, attempts).select(*tasks.EPOCH_KEY, *measures)


def _load_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_csv.parse_appended_metrics(
        load_lines(spark, tables_dir, "stats_lines")
    )


def _load_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_lines(spark, tables_dir, "event_log_lines")
