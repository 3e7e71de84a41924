"""Helpers for marker files and listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from seqforge.errors import StorageError

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|_SUCCESS|_temporary|_model\.json.*|\..*\.crc"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last glob match without fetching the others from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def count_input_files(rows: DataFrame) -> int:
    """Return `len(rows.inputFiles())` without fetching every file name from the JVM."""
    return len(rows._jdf.inputFiles())


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if `path` holds anything but Spark output, so a mistyped path cannot destroy data."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []:
        entry_path = status.getPath()
        if not _SPARK_OUTPUT_PATTERN.fullmatch(entry_path.getName()):
            raise StorageError(
                f"Not replacing {path}: it holds {entry_path.toString()}."
            )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and any missing parents, and return its fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise StorageError(f"Could not create {path}.")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
