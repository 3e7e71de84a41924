"""Cached RDDs and active executors at the end of each run, reconstructed from its event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.sources.event_logs import (
    parse_block_events,
    parse_executor_events,
    parse_job_dataset_events,
)

DATASET_BLOCK_PATTERN = r"\Ardd_([0-9]+)_[0-9]+\z"
# Format of a cached dataset's entry in the run summary.
ENTRY_FORMAT = (
    "RDD Name: %s, ID: %s, StorageLevel: %s, CachedPartitions: %s, TotalPartitions: %s, "
    "MemorySize: %s, DiskSize: %s"
)
# Maps storage level flags in the event log to the labels Spark prints for them.
STORAGE_FLAGS = {
    "Use Disk": "disk",
    "Use Memory": "memory",
    "Deserialized": "deserialized",
}
# The executor ID that Spark assigns to the driver.
DRIVER_EXECUTOR_ID = "driver"


def find_cached_datasets(log_lines: DataFrame) -> DataFrame:
    """Return one row per run and RDD that has a block still cached after its latest update."""
    dataset_key = ["run_id", "rdd_id"]
    rdd_id = F.regexp_extract("block_id", DATASET_BLOCK_PATTERN, 1).try_cast("long")
    latest_sizes = F.max_by(F.struct("memory_bytes", "disk_bytes"), "event_order")
    cache_usage = (
        parse_block_events(log_lines)
        .withColumn("rdd_id", rdd_id)
        .filter(F.col("rdd_id").isNotNull())
        .groupBy(*dataset_key, "block_id")
        .agg(latest_sizes.alias("last"))
        .filter(F.col("last.memory_bytes") + F.col("last.disk_bytes") > 0)
        .groupBy(*dataset_key)
        .agg(
            F.count("*").alias("cached_partitions"),
            F.sum("last.memory_bytes").alias("memory_bytes"),
            F.sum("last.disk_bytes").alias("disk_bytes"),
        )
    )
    dataset_metadata = (
        parse_job_dataset_events(log_lines)
        .groupBy(*dataset_key)
        .agg(
            F.min_by(
                F.struct("name", "total_partitions", "level"), "event_order"
            ).alias("first")
        )
        .select(*dataset_key, "first.*")
        .withColumn("storage_level", _format_storage_level(F.col("level")))
    )
    detail_columns = [
        "storage_level",
        "cached_partitions",
        "total_partitions",
        "memory_bytes",
        "disk_bytes",
    ]
    entry = F.format_string(ENTRY_FORMAT, "name", "rdd_id", *detail_columns)
    return cache_usage.join(dataset_metadata, dataset_key, "left").select(
        *dataset_key, "name", *detail_columns, entry.alias("entry")
    )


def count_active_executors(log_lines: DataFrame) -> DataFrame:
    """Count each run's `executors` that were added and not later removed, excluding the driver."""
    return (
        parse_executor_events(log_lines)
        .filter(F.col("executor") != DRIVER_EXECUTOR_ID)
        .groupBy("run_id", "executor")
        .agg(F.max_by("added", "event_order").alias("present"))
        .groupBy("run_id")
        .agg(F.count_if("present").alias("executors"))
    )


def _format_storage_level(level: Column) -> Column:
    flag_labels = [F.when(level[flag], label) for flag, label in STORAGE_FLAGS.items()]
    replicas = F.format_string("%s replicas", level["Replication"])
    formatted = F.format_string(
        "StorageLevel(%s)", F.concat_ws(", ", *flag_labels, replicas)
    )
    return F.when(level.isNotNull(), formatted)
