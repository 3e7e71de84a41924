"""Streaming jobs that monitor active training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqforge.operators.ordering import cumulative_window
from seqforge.sources.keyed_table import KeyedTable
from seqforge.sources.tables import write_table
from seqforge.sources.workspace import temporary_folder
from seqforge.streaming.sinks import StreamRun, commit_each_batch
from seqforge.telemetry.resources import heap_used
from seqforge.telemetry.tasks import compute_task_totals

EPISODE_KEY = ["run_id", "first_at"]


def track_task_totals(
    tasks: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the task totals of each epoch updated by a batch. Duplicate tasks are counted once."""
    return commit_each_batch(
        compute_task_totals(tasks), table.upsert, table.has_version, run, "update"
    )


def track_heap_pressure(
    samples: DataFrame,
    table: KeyedTable,
    run: StreamRun,
    threshold_percent: int = 80,
    gap_seconds: int = 60,
) -> StreamingQuery:
    """Maintain a table of episodes in which a run's heap usage was at least `threshold_percent`.

    High-usage samples are sessionized: those at most `gap_seconds` apart form one episode. The
    table is the only state. Each batch is merged with the existing episodes of its runs, so a late
    sample can extend an episode or merge two. Only the table buckets for those runs are read.
    """
    gap_micros = gap_seconds * 1_000_000
    used_bytes = heap_used().cast("decimal(25,0)")
    max_bytes = F.col("heap_max").cast("decimal(25,0)")
    high_usage_df = samples.filter(
        (max_bytes > 0) & (used_bytes * 100 >= max_bytes * threshold_percent)
    )

    def commit_batch(batch_df: DataFrame, version: int) -> None:
        with temporary_folder(table.spark, "arrivals") as folder:
            merge_episodes(
                write_table(
                    _aggregate_time_buckets(batch_df, gap_micros), f"{folder}/stretches"
                ),
                version,
            )

    def merge_episodes(new_intervals_df: DataFrame, version: int) -> None:
        intervals_df = new_intervals_df.withColumn("is_new", F.lit(True))
        if table.version() is not None:
            existing_df = table.read(near=intervals_df).join(
                intervals_df, "run_id", "left_semi"
            )
            intervals_df = intervals_df.unionByName(
                existing_df.withColumn("is_new", F.lit(False))
            )
        sessionized_df = _with_episode_start(intervals_df, gap_micros)
        episodes_df = (
            sessionized_df.groupBy("run_id", F.col("episode_start").alias("first_at"))
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("samples").alias("samples"),
                F.max("peak_share").alias("peak_share"),
                F.bool_or("is_new").alias("changed"),
            )
            .filter("changed")
            .drop("changed")
        )
        superseded_df = sessionized_df.filter(
            ~F.col("is_new") & (F.col("first_at") > F.col("episode_start"))
        )
        table.upsert(episodes_df, version, deleted=superseded_df)

    return commit_each_batch(high_usage_df, commit_batch, table.has_version, run)


def _aggregate_time_buckets(samples: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate samples to one row per run and time bucket of length `gap_micros`.

    Samples in the same bucket always belong to the same episode. Downstream work then scales with
    a run's duration rather than its sample count.
    """
    sampled_micros = F.unix_micros("sampled_at")
    return (
        samples.groupBy(
            "run_id",
            (sampled_micros - F.pmod(sampled_micros, F.lit(gap_micros))).alias("slot"),
        )
        .agg(
            F.min("sampled_at").alias("first_at"),
            F.max("sampled_at").alias("last_at"),
            F.count("*").alias("samples"),
            F.max(heap_used() / F.col("heap_max")).alias("peak_share"),
        )
        .drop("slot")
    )


def _with_episode_start(intervals_df: DataFrame, gap_micros: int) -> DataFrame:
    run_window = Window.partitionBy("run_id").orderBy("first_at", "is_new")
    previous_end = F.max("last_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = previous_end.isNull() | (
        F.unix_micros("first_at") - F.unix_micros(previous_end) > gap_micros
    )
    return intervals_df.withColumn(
        "opened_at", F.when(is_episode_start, F.col("first_at"))
    ).withColumn(
        "episode_start", F.max("opened_at").over(cumulative_window(run_window))
    )
