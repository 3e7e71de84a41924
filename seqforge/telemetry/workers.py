"""Analyze the models and minibatch losses that workers report in each averaging round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.functions.numbers import is_finite
from seqforge.functions.vectors import all_finite, euclidean_distance
from seqforge.operators.ordering import compute_group_medians
from seqforge.operators.skew import skew_join
from seqforge.sources.workspace import materialize
from seqforge.telemetry.tasks import EPOCH_KEY

ROUND_KEY = ["run_id", "round_no"]
REPORT_KEY = [*ROUND_KEY, "worker_id"]
# Runs with the same workload key do the same work per example, so their throughput is comparable.
WORKLOAD_KEY = ["token_path", "batch_size", "window_size"]

_DISTANCE_RESOLUTION = 1e-9


def average_models(reports: DataFrame) -> DataFrame:
    """Average the workers' weights and velocity per round, weighted by example count.

    Only valid models of the most common length are included; ties go to the longer length. The
    velocity is null unless every included model has a valid one. Aggregating per weight index
    avoids collecting many workers' reports or a large model in one task before they are reduced.
    """
    has_valid_velocity = (F.size("velocity") == F.col("length")) & all_finite(
        F.col("velocity")
    )
    exploded_weights = (
        _get_valid_reports(reports, "velocity")
        .withColumn("velocity", F.when(has_valid_velocity, F.col("velocity")))
        .select("*", F.posexplode("weights").alias("index", "weight"))
        .withColumn("speed", F.get("velocity", F.col("index")))
    )
    worker_count = F.count("*")

    def weighted_mean(column_name: str) -> Column:
        mean = F.sum(F.col(column_name) * F.col("examples")) / F.sum("examples")
        exact_mean = F.when(worker_count == 1, F.max(column_name)).otherwise(mean)
        return F.when(F.count(column_name) == worker_count, exact_mean).alias(
            column_name
        )

    sorted_params = F.sort_array(F.collect_list(F.struct("index", "weight", "speed")))
    averages_by_length = (
        exploded_weights.groupBy(*ROUND_KEY, "length", "index")
        .agg(
            worker_count.alias("workers"),
            F.sum("examples").alias("examples"),
            weighted_mean("weight"),
            weighted_mean("speed"),
        )
        .groupBy(*ROUND_KEY, "length", "workers", "examples")
        .agg(
            sorted_params.weight.alias("weights"),
            F.when(F.count("speed") > 0, sorted_params.speed).alias("velocity"),
        )
    )
    model = F.struct("workers", "examples", "weights", "velocity")
    return (
        averages_by_length.groupBy(*ROUND_KEY)
        .agg(F.max_by(model, F.struct("workers", "length")).alias("model"))
        .select(*ROUND_KEY, "model.*")
    )


def compute_model_drift(reports: DataFrame, outlier_factor: float = 3) -> DataFrame:
    """Compute each worker's Euclidean distance from the averaged model and flag outliers.

    An outlier's distance exceeds `outlier_factor` times the round's median distance.
    """
    averaged_models = (
        average_models(
            reports.withColumn("velocity", F.lit(None).cast("array<double>"))
        )
        .filter(F.col("workers") >= 2)
        .select(
            *ROUND_KEY,
            F.size("weights").alias("length"),
            F.col("weights").alias("average"),
        )
    )
    valid_models = materialize(_get_valid_reports(reports), "sound-models")
    distances = materialize(
        skew_join(
            valid_models, averaged_models, [*ROUND_KEY, "length"], ["worker_id"]
        ).select(
            *REPORT_KEY,
            euclidean_distance(F.col("weights"), F.col("average")).alias("distance"),
        ),
        "drift",
    )
    medians = compute_group_medians(distances, ROUND_KEY, "distance", "median_distance")
    excess_distance = F.col("distance") - outlier_factor * F.col("median_distance")
    return skew_join(distances, medians, ROUND_KEY, ["worker_id"]).withColumn(
        "is_outlier", excess_distance > _DISTANCE_RESOLUTION
    )


def summarize_step_losses(reports: DataFrame, step_interval: int = 10) -> DataFrame:
    """Summarize worker losses every `step_interval` steps; mean, min and max use finite losses."""
    step = F.col("first_step").cast("long") + F.col("offset")
    finite_loss = F.when(is_finite(F.col("loss")), F.col("loss"))
    return (
        reports.select(
            *REPORT_KEY, "first_step", F.posexplode("losses").alias("offset", "loss")
        )
        .select(*REPORT_KEY, step.alias("step"), "loss")
        .filter(F.col("loss").isNotNull() & (F.col("step") % step_interval == 0))
        .dropDuplicates([*REPORT_KEY, "step"])
        .groupBy("run_id", "step")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(finite_loss.isNull()).alias("nonfinite"),
            F.avg(finite_loss).alias("mean_loss"),
            F.min(finite_loss).alias("min_loss"),
            F.max(finite_loss).alias("max_loss"),
        )
    )


def compute_throughput_by_workers(
    reports: DataFrame, epochs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return examples per second, `speedup` and `efficiency` per workload and worker count.

    The baseline for both ratios is the workload's smallest worker count. Only workers that
    processed examples in an epoch are counted, and only epochs with a positive fit duration.
    """
    epoch_counts = (
        reports.filter(F.col("examples") > 0)
        .select(*REPORT_KEY, "epoch", "examples")
        .distinct()
        .groupBy(*EPOCH_KEY)
        .agg(
            F.count_distinct("worker_id").alias("workers"),
            F.sum("examples").alias("examples"),
        )
    )
    fit_ms = F.unix_millis("fit_ended_at") - F.unix_millis("started_at")
    fit_durations = epochs.filter(fit_ms > 0).select(*EPOCH_KEY, fit_ms.alias("fit_ms"))
    totals = (
        skew_join(
            fit_durations, runs.select("run_id", *WORKLOAD_KEY), ["run_id"], ["epoch"]
        )
        .join(epoch_counts, EPOCH_KEY)
        .groupBy(*WORKLOAD_KEY, "workers")
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.count("*").alias("epochs"),
            F.sum("examples").alias("examples"),
            F.sum("fit_ms").alias("fit_ms"),
        )
    )
    workload_window = Window.partitionBy(*WORKLOAD_KEY).orderBy("workers")
    throughput = 1000.0 * F.col("examples") / F.col("fit_ms")
    worker_count = F.col("workers")
    speedup = throughput / F.first(throughput).over(workload_window)
    efficiency = speedup * F.first(worker_count).over(workload_window) / worker_count
    return totals.withColumns(
        {
            "examples_per_second": throughput,
            "speedup": speedup,
            "efficiency": efficiency,
        }
    )


def _get_valid_reports(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated reports with a positive example count and non-empty, finite weights."""
    is_valid = (
        (F.col("examples") > 0) & (F.size("weights") > 0) & all_finite(F.col("weights"))
    )
    return (
        reports.filter(is_valid)
        .select(*REPORT_KEY, "examples", "weights", *extra_columns)
        .dropDuplicates(REPORT_KEY)
        .withColumn("length", F.size("weights"))
    )
