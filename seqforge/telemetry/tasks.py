"""Where the cluster's time went: task attempts by epoch, phase, stage and executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.functions.numbers import integer_divide
from seqforge.operators.ordering import compute_group_medians, with_prefix_sum
from seqforge.operators.partitioning import salted_join
from seqforge.operators.skew import skew_join
from seqforge.sources.event_logs import (
    JOB_GROUP_PROPERTY,
    parse_job_stage_events,
    parse_task_end_events,
)
from seqforge.sources.workspace import materialize

TASK_KEY = ["run_id", "task_id"]
EPOCH_KEY = ["run_id", "epoch"]
PHASE_PATTERN = r"\Aepoch-([0-9]{1,9}):(fit|evaluate)\z"

_TASK_METRIC_COLUMNS = (
    "duration_ms",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
    "failed",
)
_BLOCK_MS = 60_000


def attribute_tasks_to_epochs(
    log_lines: DataFrame, group_property: str = JOB_GROUP_PROPERTY
) -> DataFrame:
    """One row per finished task in event logs, with the `epoch` and `phase` that it worked for.

    A task's first event counts. Several jobs may list a stage; the first one ran it, and its
    `group_property` names the epoch and the phase.
    """
    details = F.struct("stage_id", "executor", *_TASK_METRIC_COLUMNS)
    tasks = (
        parse_task_end_events(log_lines)
        .groupBy(*TASK_KEY)
        .agg(F.min_by(details, "event_order").alias("first"))
        .select(*TASK_KEY, "first.*")
    )
    stages = (
        parse_job_stage_events(log_lines, group_property)
        .groupBy("run_id", "stage_id")
        .agg(F.min_by("job_group", "event_order").alias("job_group"))
        .filter(F.col("job_group").rlike(PHASE_PATTERN))
        .select(
            "run_id",
            "stage_id",
            F.regexp_extract("job_group", PHASE_PATTERN, 1).cast("int").alias("epoch"),
            F.regexp_extract("job_group", PHASE_PATTERN, 2).alias("phase"),
        )
    )
    return salted_join(
        tasks, stages, ["run_id", "stage_id"], ["task_id"], "left"
    ).select(*TASK_KEY, "stage_id", "executor", "epoch", "phase", *_TASK_METRIC_COLUMNS)


def merge_task_sources(reported: DataFrame, log_lines: DataFrame) -> DataFrame:
    """The tasks that listeners reported, plus those that only an event log knows."""
    only_logged = attribute_tasks_to_epochs(log_lines).join(
        _deduplicate_tasks(reported), TASK_KEY, "left_anti"
    )
    return reported.unionByName(only_logged, allowMissingColumns=True)


def compute_task_totals(tasks: DataFrame) -> DataFrame:
    """Counts, shuffle bytes and durations per epoch that has a task. Works on streams too."""
    return (
        tasks.filter(F.col("epoch").isNotNull())
        .select(*TASK_KEY, "epoch", *_TASK_METRIC_COLUMNS)
        .dropDuplicates(TASK_KEY)
        .groupBy(*EPOCH_KEY)
        .agg(
            *_attempt_counts(),
            _sum_or_zero("shuffle_read_bytes"),
            _sum_or_zero("shuffle_write_bytes"),
            F.max("duration_ms").alias("max_duration_ms"),
            F.min("duration_ms").alias("min_duration_ms"),
            F.avg("duration_ms").alias("avg_duration_ms"),
        )
    )


def with_task_totals(epochs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Add `task_totals` to each epoch; an epoch without tasks gets zeros."""
    totals = compute_task_totals(tasks)
    measures = [name for name in totals.columns if name not in EPOCH_KEY]
    return epochs.join(totals, EPOCH_KEY, "left").fillna(0, measures)


def compute_epoch_task_time(tasks: DataFrame) -> DataFrame:
    """Per epoch that has a task: its attempts, the failed ones, and their time as `task_ms`."""
    attempts = _deduplicate_tasks(
        tasks.filter(F.col("epoch").isNotNull()), "epoch", "duration_ms", "failed"
    )
    task_ms = _sum_or_zero("duration_ms").alias("task_ms")
    return attempts.groupBy(*EPOCH_KEY).agg(*_attempt_counts(), task_ms)


def compute_phase_costs(tasks: DataFrame) -> DataFrame:
    """From `attributed_tasks`: each phase's task time and shuffle, and its share of the epoch."""
    epoch_ms = F.sum("task_ms").over(Window.partitionBy(*EPOCH_KEY))
    return (
        tasks.filter(F.col("epoch").isNotNull())
        .groupBy(*EPOCH_KEY, "phase")
        .agg(
            *_attempt_counts(),
            _sum_or_zero("duration_ms").alias("task_ms"),
            _sum_or_zero("shuffle_read_bytes"),
            _sum_or_zero("shuffle_write_bytes"),
        )
        .withColumn("time_share", F.try_divide("task_ms", epoch_ms))
    )


def compute_stage_skew(tasks: DataFrame, straggler_factor: float = 3) -> DataFrame:
    """Per stage: exact median and longest duration, stragglers, and how uneven its shuffle is."""
    stage_key = ["run_id", "stage_id"]
    duration = F.col("duration_ms")
    moved = F.zeroifnull("shuffle_read_bytes").cast("double") + F.zeroifnull(
        "shuffle_write_bytes"
    )
    measured = tasks.filter(~F.col("failed")).withColumn("bytes", moved)
    succeeded = materialize(
        _deduplicate_tasks(measured, "stage_id", "duration_ms", "bytes"), "stage-tasks"
    )
    medians = compute_group_medians(succeeded, stage_key, "duration_ms", "median_ms")
    return (
        skew_join(succeeded, medians, stage_key, ["task_id"])
        .groupBy(*stage_key)
        .agg(
            F.count("*").alias("tasks"),
            F.max("median_ms").alias("median_ms"),
            F.max(duration).alias("max_ms"),
            F.count_if(duration > straggler_factor * F.col("median_ms")).alias(
                "stragglers"
            ),
            F.try_divide(F.max("bytes"), F.avg("bytes")).alias("shuffle_skew"),
        )
    )


def compute_executor_reliability(tasks: DataFrame) -> DataFrame:
    """Per executor of a run: failures, the time they cost, and the most failures in a row."""
    executor_key = ["run_id", "executor"]
    failed = F.col("failed")
    attempts = _deduplicate_tasks(
        tasks, "executor", "finished_at", "duration_ms", "failed"
    ).withColumn("minute", integer_divide(F.unix_millis("finished_at"), _BLOCK_MS))
    # Failures in a row are those with the same number of successes before them.
    numbered = with_prefix_sum(
        attempts,
        "successes",
        ~failed,
        keys=executor_key,
        blocks=["minute"],
        order=["finished_at", "task_id"],
    )
    return (
        numbered.groupBy(*executor_key, F.when(failed, F.col("successes")))
        .agg(
            *_attempt_counts(),
            F.sum(F.when(failed, F.col("duration_ms")).otherwise(0)).alias("lost_ms"),
        )
        .groupBy(*executor_key)
        .agg(
            _sum_or_zero("tasks"),
            _sum_or_zero("failed_tasks"),
            (F.sum("failed_tasks") / F.sum("tasks")).alias("failure_rate"),
            _sum_or_zero("lost_ms"),
            F.max("failed_tasks").alias("longest_streak"),
        )
    )


def compute_epoch_concurrency(tasks: DataFrame) -> DataFrame:
    """Per epoch: busy and idle time, and the peak and mean number of running tasks.

    Each task adds one at its start and takes one away at its end. The running total of those
    changes, netted per millisecond, is the number of running tasks.
    """
    end = F.unix_millis("finished_at")
    duration = F.col("duration_ms")
    timed = tasks.filter(F.col("epoch").isNotNull() & (duration > 0))
    edges = F.stack(
        F.lit(2), end - duration, F.lit(1), duration, end, F.lit(-1), F.lit(None)
    )
    changes = (
        _deduplicate_tasks(timed, "epoch", "finished_at", "duration_ms")
        .select(*EPOCH_KEY, edges.alias("at", "change", "task_ms"))
        .groupBy(*EPOCH_KEY, "at")
        .agg(_sum_or_zero("change"), _sum_or_zero("task_ms"))
        .withColumn("minute", integer_divide(F.col("at"), _BLOCK_MS))
    )
    levels = with_prefix_sum(
        changes,
        "before",
        F.col("change"),
        keys=EPOCH_KEY,
        blocks=["minute"],
        order=["at"],
    )
    after = F.col("before") + F.col("change")
    # Busy time is the sum of the moments when work stops minus those when it starts.
    stops_minus_starts = (after == 0).cast("int") - (F.col("before") == 0).cast("int")
    busy = F.sum((F.col("at") * stops_minus_starts).cast("decimal(20,0)")).cast("long")
    return levels.groupBy(*EPOCH_KEY).agg(
        busy.alias("busy_ms"),
        (F.max("at") - F.min("at") - busy).alias("idle_ms"),
        F.max(after).alias("peak_tasks"),
        (F.sum("task_ms") / busy).alias("mean_tasks"),
    )


def estimate_duration_quantiles(tasks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per epoch: median, 90th and 99th percentile duration, off by at most 1/accuracy in rank."""
    quantiles = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    named = [
        quantiles[i].alias(name)
        for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms"])
    ]
    return (
        _deduplicate_tasks(
            tasks.filter(F.col("epoch").isNotNull()), "epoch", "duration_ms"
        )
        .groupBy(*EPOCH_KEY)
        .agg(F.count("*").alias("tasks"), *named)
    )


def _deduplicate_tasks(tasks: DataFrame, *columns: str) -> DataFrame:
    """Some columns of each task, without the exact repeats that listeners send."""
    return tasks.select(*TASK_KEY, *columns).distinct()


def _attempt_counts() -> list[Column]:
    return [F.count("*").alias("tasks"), F.count_if("failed").alias("failed_tasks")]


def _sum_or_zero(name: str) -> Column:
    return F.sum(F.zeroifnull(name)).alias(name)
