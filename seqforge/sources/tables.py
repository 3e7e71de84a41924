"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqforge.sources.files import check_safe_to_overwrite

LINE_SCHEMA = "file_id bigint, line_no bigint, line string"

# Explicit schemas are required for streaming reads and save batch reads a schema inference job.
SCHEMAS = {
    "token_lines": LINE_SCHEMA,
    "embedding_lines": LINE_SCHEMA,
    "stats_lines": LINE_SCHEMA,
    "event_log_lines": "run_id bigint, line_no bigint, line string",
    "sequence_tokens": (
        "seq_id bigint, pos bigint, token bigint, word string, frequency int, emitted_at timestamp"
    ),
    "token_vectors": "token bigint, word string, embedding array<double>",
    "model_weights": (
        "epoch int, param string, row_no int, col_no int, weight double, velocity double"
    ),
    "training_runs": (
        "run_id bigint, master string, token_path string, embedding_path string, "
        "learning_rate double, momentum double, batch_size int, window_size int, "
        "started_at timestamp, ended_at timestamp"
    ),
    "run_epochs": (
        "run_id bigint, epoch int, started_at timestamp, fit_ended_at timestamp, "
        "ended_at timestamp, training_loss double, training_accuracy double, "
        "validation_accuracy double"
    ),
    "worker_rounds": (
        "run_id bigint, round_no int, worker_id bigint, epoch int, examples int, first_step int, "
        "losses array<double>, weights array<double>, velocity array<double>"
    ),
    "task_ends": (
        "run_id bigint, task_id bigint, epoch int, stage_id bigint, executor string, "
        "finished_at timestamp, duration_ms bigint, shuffle_read_bytes bigint, "
        "shuffle_write_bytes bigint, failed boolean"
    ),
    "resource_samples": (
        "sample_id bigint, run_id bigint, sampled_at timestamp, heap_total bigint, "
        "heap_free bigint, heap_max bigint, process_cpu double, system_cpu double"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# The Parquet reader decodes thousands of rows per batch, but never more than one row group. Small
# row groups bound its memory use on tables with thousands of values per row.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 1024 * 1024}

# Vectors repeat, but their elements have too high a cardinality for Parquet dictionary encoding.
# These options write vector tables almost twice as fast as the defaults, at half the size.
_VECTOR_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{tables_dir}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, limiting the bytes read per micro-batch."""
    return (
        spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # The file source requires a folder or a glob. Braces form a glob that can match one file.
        .parquet(f"{tables_dir}/{{{name}.parquet}}")
    )


def write_table(
    rows: DataFrame, path: str, mode: str = "errorifexists", **options: str | int
) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame that reads the written table."""
    if mode == "overwrite":
        check_safe_to_overwrite(rows.sparkSession, path)
    _build_writer(rows).mode(mode).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, path: str, partition_column: str) -> None:
    """Write `rows` as a new Parquet table partitioned by `partition_column`."""
    # A task may have several files open and buffers one row group in memory for each.
    _build_writer(rows).option("parquet.block.size", 16 * 1024 * 1024).partitionBy(
        partition_column
    ).parquet(path)


def _build_writer(rows: DataFrame) -> DataFrameWriter:
    has_vectors = any(dtype == "array<double>" for _, dtype in rows.dtypes)
    return rows.write.options(**_VECTOR_WRITE_OPTIONS) if has_vectors else rows.write


def create_local_dataframe(
    spark: SparkSession,
    data: Mapping[str, Any] | Sequence[Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Create a small DataFrame from rows or columns on the driver, such as one row per epoch.

    The data is converted through Arrow, so reading it does not start a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    to_arrow_table = (
        pa.Table.from_pydict if isinstance(data, Mapping) else pa.Table.from_pylist
    )
    return spark.createDataFrame(
        to_arrow_table(data, schema=to_arrow_schema(spark_schema)), spark_schema
    )
