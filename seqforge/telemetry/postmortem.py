"""Failure analysis for interrupted or diverged runs: restart points and lost work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.functions.numbers import is_finite
from seqforge.operators.skew import skew_join
from seqforge.sources.workspace import materialize
from seqforge.telemetry.resources import heap_used
from seqforge.telemetry.tasks import compute_epoch_task_time


def find_failed_runs(
    runs: DataFrame,
    epochs: DataFrame,
    reports: DataFrame,
    tasks: DataFrame,
    samples: DataFrame,
) -> DataFrame:
    """Return one row per run that was interrupted (`broke_off`) or `diverged`.

    A run diverged if an epoch record or worker report has a NaN or infinite loss; nulls are
    ignored. `last_good_epoch` is the last completed epoch with a finite loss before any divergence.
    Tasks from all later epochs count as lost, even if the epoch is missing from `epochs`.
    `heap_share` is the ratio of used to maximum heap in the latest valid sample.
    """
    failed_runs = materialize(
        runs.select("run_id", F.col("ended_at").isNull().alias("broke_off"))
        .join(_find_first_non_finite_losses(epochs, reports), "run_id", "left")
        .withColumn("diverged", F.col("first_bad_epoch").isNotNull())
        .filter("broke_off OR diverged"),
        "failed-runs",
    )
    valid_epochs = epochs.filter(
        F.col("ended_at").isNotNull() & is_finite(F.col("training_loss"))
    )
    last_good_epochs = (
        skew_join(valid_epochs, failed_runs, ["run_id"], ["epoch"])
        .filter("NOT diverged OR epoch < first_bad_epoch")
        .groupBy("run_id")
        .agg(F.max("epoch").alias("last_good_epoch"))
    )
    restart_points = failed_runs.join(last_good_epochs, "run_id", "left")
    epoch_task_time = materialize(compute_epoch_task_time(tasks), "epoch-work")
    lost_work_columns = {
        "lost_tasks": "tasks",
        "failed_tasks": "failed_tasks",
        "lost_ms": "task_ms",
    }
    lost_work = (
        skew_join(epoch_task_time, restart_points, ["run_id"], ["epoch"])
        .filter("last_good_epoch IS NULL OR epoch > last_good_epoch")
        .groupBy("run_id")
        .agg(*(F.sum(source).alias(name) for name, source in lost_work_columns.items()))
    )
    return (
        restart_points.join(lost_work, "run_id", "left")
        .join(_get_latest_heap_ratios(samples), "run_id", "left")
        .fillna(0, list(lost_work_columns))
        .select(
            *("run_id", "broke_off", "diverged", "first_bad_step", "last_good_epoch"),
            *lost_work_columns,
            "heap_share",
        )
    )


def _is_non_finite(loss: Column) -> Column:
    return loss.isNotNull() & ~is_finite(loss)


def _find_first_non_finite_losses(epochs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each diverged run's `first_bad_epoch` and, if a worker reported it, `first_bad_step`."""
    position = F.array_position(F.transform("losses", _is_non_finite), True)
    step = (F.col("first_step") + position - 1).alias("step")
    diverged_epochs = epochs.filter(_is_non_finite(F.col("training_loss"))).select(
        "run_id", "epoch"
    )
    return (
        reports.filter(position > 0)
        .select("run_id", "epoch", step)
        .unionByName(diverged_epochs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.min("epoch").alias("first_bad_epoch"),
            F.min("step").alias("first_bad_step"),
        )
    )


def _get_latest_heap_ratios(samples: DataFrame) -> DataFrame:
    latest_ratio = F.max_by(
        heap_used() / F.col("heap_max"), F.struct("sampled_at", "sample_id")
    )
    valid_samples = samples.filter(heap_used().isNotNull() & (F.col("heap_max") > 0))
    return valid_samples.groupBy("run_id").agg(latest_ratio.alias("heap_share"))
