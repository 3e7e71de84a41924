"""Read and write a training run's CSV reports: per-epoch metrics and summary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.numbers import to_double, to_integer
from seqforge.operators.partitioning import with_pushdown_barrier
from seqforge.session import get_core_count, default_settings, get_shuffle_partitions
from seqforge.sources.files import check_safe_to_overwrite
from seqforge.sources.lines import line_sort_key, with_line_prefix_sum

# Column names and types of the per-epoch metrics file, in file order.
METRIC_COLUMNS = {
    "Epoch": "int",
    "Timestamp": "bigint",
    "TrainingLoss": "double",
    "LearningRate": "double",
    "UsedMemoryMB": "bigint",
    "TotalMemoryMB": "bigint",
    "MaxMemoryMB": "bigint",
    "TotalShuffleReadBytes": "bigint",
    "TotalShuffleWriteBytes": "bigint",
    "MaxTaskDuration": "bigint",
    "MinTaskDuration": "bigint",
    "AvgTaskDuration": "double",
    "FailedTaskCount": "int",
    "ProcessCpuLoad": "double",
    "SystemCpuLoad": "double",
    "TrainingAccuracy": "double",
    "ValidationAccuracy": "double",
}
METRIC_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in METRIC_COLUMNS.items())
HEADER_PREFIX = "Epoch,"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def append_metrics(metrics_df: DataFrame, path: str) -> None:
    """Append rows to a metrics folder, creating it if needed.

    Rows are written to new files, each with its own header, so existing files are never modified.
    A failed write raises and leaves the existing data intact.
    """
    metrics_df.select(*METRIC_COLUMNS).write.mode("append").csv(path, **_WRITE_OPTIONS)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `append_metrics`, failing on a header mismatch or a malformed row."""
    return spark.read.csv(path, schema=METRIC_SCHEMA, **_READ_OPTIONS)


def write_metrics_by_run(
    metrics_df: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write the 17 metric columns, partitioned by `run_id` and sorted by epoch."""
    _write_by_run(
        metrics_df.select("run_id", *METRIC_COLUMNS), F.col("Epoch"), path, mode
    )


def write_summary(summary_df: DataFrame, path: str) -> None:
    """Replace the folder `path` by one `Metric,Value` file with a single run's statistics."""
    check_safe_to_overwrite(summary_df.sparkSession, path)
    output_df = summary_df.select("Metric", "Value").repartition(1)
    output_df.write.mode("overwrite").csv(path, **_WRITE_OPTIONS)


def write_run_summaries(summaries_df: DataFrame, path: str) -> None:
    """Write one `Metric,Value` file per run, replacing that run's earlier one."""
    _write_by_run(
        summaries_df.select("run_id", "Metric", "Value"),
        F.col("Metric"),
        path,
        "overwrite",
    )


def read_run_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_run_summaries`."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_core_count(spark)
        )
    }
    with default_settings(spark, listing_conf):
        summaries_df = spark.read.csv(
            path,
            schema="Metric string, Value string, run_id bigint",
            multiLine=True,
            **_READ_OPTIONS,
        )
    return summaries_df.select(
        "run_id", "Metric", F.coalesce("Value", F.lit("")).alias("Value")
    )


def parse_appended_metrics(lines: DataFrame) -> DataFrame:
    """Parse metrics files in which each run appended its own header followed by its epoch rows.

    `run_no` is the number of headers preceding a line. Lines that do not match the 17-column
    schema are skipped. Duplicates of a run's epoch are resolved by keeping the last valid line.
    """
    fields = F.col("fields")
    typed_columns = [
        _cast_field(F.get(fields, index), dtype).alias(name)
        for index, (name, dtype) in enumerate(METRIC_COLUMNS.items())
    ]
    is_header = F.col("line").startswith(HEADER_PREFIX)
    candidates_df = (
        with_line_prefix_sum(lines, "run_no", is_header)
        .withColumn("fields", F.split("line", ","))
        .filter(F.size(fields) == len(METRIC_COLUMNS))
    )
    return (
        with_pushdown_barrier(candidates_df, metrics=F.struct(*typed_columns))
        .filter(" AND ".join(f"metrics.{name} IS NOT NULL" for name in METRIC_COLUMNS))
        .groupBy(
            "file_id", F.col("run_no").cast("int").alias("run_no"), "metrics.Epoch"
        )
        .agg(F.max_by("metrics", line_sort_key()).alias("metrics"))
        .select("file_id", "run_no", "metrics.*")
    )


def _cast_field(field: Column, dtype: str) -> Column:
    return to_double(field) if dtype == "double" else to_integer(field, dtype)


def _write_by_run(df: DataFrame, sort_key: Column, path: str, mode: str) -> None:
    (
        df.repartition(get_shuffle_partitions(df.sparkSession), "run_id")
        .sortWithinPartitions("run_id", sort_key)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .csv(path, **_WRITE_OPTIONS)
    )
