"""Parsers for Spark event logs: one JSON event per line, one log per training run.

Each parser reads one kind of event using a fixed schema that contains only the required fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.sources.lines import line_sort_key, read_lines

JOB_GROUP_PROPERTY = "spark.jobGroup.id"

TASK_END_FIELDS = """
    `Stage ID`: bigint,
    `Task Info`: struct<`Task ID`: bigint, `Executor ID`: string, `Launch Time`: bigint,
                        `Finish Time`: bigint, `Failed`: boolean>,
    `Task Metrics`: struct<
        `Shuffle Read Metrics`: struct<`Remote Bytes Read`: bigint, `Local Bytes Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>>
"""
JOB_DATASET_FIELDS = """
    `Stage Infos`: array<struct<`RDD Info`: array<struct<
        `RDD ID`: bigint, `Name`: string, `Number of Partitions`: bigint,
        `Storage Level`: struct<`Use Disk`: boolean, `Use Memory`: boolean,
                                `Deserialized`: boolean, `Replication`: bigint>>>>>
"""
BLOCK_FIELDS = "`Block Updated Info`: struct<`Block ID`: string, `Memory Size`: bigint, `Disk Size`: bigint>"
EXECUTOR_FIELDS = "`Executor ID`: string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ROLLING_LOG_PATTERN = r"^(.*/eventlog_v2_[^/]+)/events_(\d+)_[^/]*$"


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of logs as a line table. Each log is a file or a rolling log directory."""

    def parse_log_path(file_path: Column) -> tuple[Column, Column]:
        part_no = F.regexp_extract(file_path, _ROLLING_LOG_PATTERN, 2).try_cast("long")
        return F.regexp_replace(file_path, _ROLLING_LOG_PATTERN, "$1"), F.zeroifnull(
            part_no
        )

    return read_lines(spark, path, "run_id", parse_log_path)


def parse_task_end_events(lines: DataFrame) -> DataFrame:
    """Return one row per task-end event with a task ID. Missing byte counts default to 0."""
    task_info = F.col("`Task Info`")
    read_metrics = F.col("`Task Metrics`.`Shuffle Read Metrics`")
    write_metrics = F.col("`Task Metrics`.`Shuffle Write Metrics`")
    read_bytes = F.zeroifnull(read_metrics["Remote Bytes Read"]) + F.zeroifnull(
        read_metrics["Local Bytes Read"]
    )
    return (
        _parse_events(lines, ["TaskEnd"], TASK_END_FIELDS)
        .filter(task_info["Task ID"].isNotNull())
        .select(
            "run_id",
            "event_order",
            task_info["Task ID"].alias("task_id"),
            F.col("`Stage ID`").alias("stage_id"),
            task_info["Executor ID"].alias("executor"),
            F.try_subtract(task_info["Finish Time"], task_info["Launch Time"]).alias(
                "duration_ms"
            ),
            read_bytes.alias("shuffle_read_bytes"),
            F.zeroifnull(write_metrics["Shuffle Bytes Written"]).alias(
                "shuffle_write_bytes"
            ),
            F.coalesce(task_info["Failed"], F.lit(False)).alias("failed"),
        )
    )


def parse_job_stage_events(
    lines: DataFrame, group_property: str = JOB_GROUP_PROPERTY
) -> DataFrame:
    """Return one row per stage in each job-start event, with `group_property` as `job_group`."""
    fields_ddl = (
        f"`Stage IDs`: array<bigint>, Properties: struct<`{group_property}`: string>"
    )
    return _parse_events(lines, ["JobStart"], fields_ddl).select(
        "run_id",
        "event_order",
        F.explode("`Stage IDs`").alias("stage_id"),
        F.col("Properties")[group_property].alias("job_group"),
    )


def parse_job_dataset_events(lines: DataFrame) -> DataFrame:
    """Return one row per RDD in each job-start event. `event_order` sorts by line, then index."""
    dataset = F.col("dataset")
    return (
        _parse_events(lines, ["JobStart"], JOB_DATASET_FIELDS)
        .select("*", F.posexplode("`Stage Infos`").alias("stage_no", "stage"))
        .select("*", F.posexplode("stage.`RDD Info`").alias("dataset_no", "dataset"))
        .select(
            "run_id",
            F.struct("event_order", "stage_no", "dataset_no").alias("event_order"),
            dataset["RDD ID"].alias("rdd_id"),
            dataset["Name"].alias("name"),
            dataset["Number of Partitions"].alias("total_partitions"),
            dataset["Storage Level"].alias("level"),
        )
    )


def parse_block_events(lines: DataFrame) -> DataFrame:
    """Return one row per block-updated event. Missing sizes default to 0."""
    block_info = F.col("`Block Updated Info`")
    return _parse_events(lines, ["BlockUpdated"], BLOCK_FIELDS).select(
        "run_id",
        "event_order",
        block_info["Block ID"].alias("block_id"),
        F.zeroifnull(block_info["Memory Size"]).alias("memory_bytes"),
        F.zeroifnull(block_info["Disk Size"]).alias("disk_bytes"),
    )


def parse_executor_events(lines: DataFrame) -> DataFrame:
    """Return one row per executor-added or executor-removed event, distinguished by `added`."""
    return _parse_events(
        lines, ["ExecutorAdded", "ExecutorRemoved"], EXECUTOR_FIELDS
    ).select(
        "run_id",
        "event_order",
        F.col("`Executor ID`").alias("executor"),
        (F.col("Event") == "SparkListenerExecutorAdded").alias("added"),
    )


def _parse_events(
    lines: DataFrame, event_types: Sequence[str], fields_ddl: str
) -> DataFrame:
    """Parse events of the given types, skipping lines that are not one complete JSON object."""
    event_names = [f"SparkListener{event_type}" for event_type in event_types]
    line = F.col("line")
    # Prefilter by substring to avoid parsing most lines. A Unicode escape could hide the name.
    may_match = line.contains("\\u00")
    for name in event_names:
        may_match = line.contains(name) | may_match
    # `from_json` ignores content after the first value. Wrap the line in an array with a trailing
    # sentinel, hashed so the line cannot spoof it, and accept the line only if the sentinel parses.
    sentinel = F.xxhash64(line).cast("string")
    values = F.from_json(
        F.concat(F.lit("["), line, F.lit(',{"Event":"'), sentinel, F.lit('"}]')),
        f"array<struct<Event: string, {fields_ddl}>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed = lines.filter(may_match).select(
        "run_id",
        line_sort_key().alias("event_order"),
        sentinel.alias("seal"),
        F.explode(F.array(values)).alias("values"),
    )
    return (
        parsed.filter(
            (F.size("values") == 2) & (F.get("values", 1)["Event"] == F.col("seal"))
        )
        .select("run_id", "event_order", F.inline(F.slice("values", 1, 1)))
        .filter(F.col("Event").isin(event_names))
    )
