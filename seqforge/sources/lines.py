"""Read text files into DataFrames that preserve line order.

A line table has a file id, `line_no` and `line`. Lines are ordered by `block`, then `line_no`,
where a block is a range of consecutive lines small enough for a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.numbers import integer_divide
from seqforge.operators.ordering import with_global_prefix_sum, with_prefix_sum
from seqforge.operators.partitioning import lookup_join, repartition_small_input
from seqforge.sources.tables import load_table
from seqforge.sources.workspace import materialize

BLOCK_LINES = 65536

_FILE_NUMBER_PATTERN = r"^(?:(-\d+)|\D*(\d+)\D*)$"
_MAX_FILE_PART_BYTES = 1 << 44
_MAX_TASK_LINES = 1 << 33
_LISTING_ROW_BYTES = 64


def read_lines(
    spark: SparkSession,
    path: str,
    id_column: str = "file_id",
    parse_file_part: Callable[[Column], tuple[Column, Column]] = lambda file_path: (
        file_path,
        F.lit(0),
    ),
) -> DataFrame:
    """Read a text file, folder or glob pattern as a line table. Large files are read in parallel.

    The file id is the number in the file name (7 for `part-r-00007`) if every file has a unique
    one, and the file's index in path order otherwise. For rolled files, `parse_file_part` maps a
    path to its logical file name and part number. `line_no` is only a sort key; use
    `with_line_numbers` for consecutive numbers. Empty files are ignored.
    """
    text_df = spark.read.option("recursiveFileLookup", "true").text(path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    file_path = F.col("_metadata.file_path")
    logical_file, part_no = parse_file_part(file_path)
    file_columns = (
        file_path.alias("path"),
        logical_file.alias("whole"),
        part_no.cast("long").alias("piece"),
    )
    listing_df, listing_bytes = _with_file_ids(files_df.select(*file_columns))
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    # The low bits of `line_no` are the row index within a task, so block ids never overlap with
    # those of the next input split.
    block_offset = integer_divide(F.col("line_no") % _MAX_TASK_LINES, BLOCK_LINES)
    return lookup_join(
        lines_df, listing_df, ["path"], listing_bytes, salt_by=["split_start"]
    ).select(
        F.coalesce(
            "id", F.raise_error(F.concat(F.lit("Unlisted file "), "path"))
        ).alias(id_column),
        (
            F.col("piece") * _MAX_FILE_PART_BYTES + F.col("split_start") + block_offset
        ).alias("block"),
        "line_no",
        "line",
    )


def load_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read text files that were archived as a table with one row per line."""
    return with_line_block(
        repartition_small_input(load_table(spark, tables_dir, name), "line_no")
    )


def with_line_block(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add a `block` column to lines that are numbered consecutively within each file."""
    return lines.withColumn("block", integer_divide(F.col("line_no"), block_lines))


def line_sort_key(*leading_columns: str) -> Column:
    """Return a struct that sorts by `leading_columns`, then by line order within the file."""
    return F.struct(*leading_columns, "block", "line_no")


def with_line_prefix_sum(
    lines: DataFrame, output_column: str, value: Column, across_files: bool = False
) -> DataFrame:
    """Add `output_column`, the sum of `value` over preceding lines, per file or across all files.

    This takes two passes, so the lines are materialized first. That avoids parsing them twice and
    ensures both passes see the same blocks, even if a cluster resize would change the input splits.
    """
    keys, blocks = (
        ([], ["file_id", "block"]) if across_files else (["file_id"], ["block"])
    )
    materialized_df = materialize(lines.withColumn("_count", value), "lines")
    return with_prefix_sum(
        materialized_df,
        output_column,
        F.col("_count"),
        keys=keys,
        blocks=blocks,
        order=["line_no"],
    ).drop("_count")


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace `line_no` with consecutive 1-based line numbers within each file."""
    numbered_df = with_line_prefix_sum(lines, "_lines_before", F.lit(1))
    return numbered_df.withColumn("line_no", F.col("_lines_before") + 1).drop(
        "_lines_before"
    )


def _with_file_ids(parts_df: DataFrame) -> tuple[DataFrame, int]:
    """Replace the logical file name (`whole`) with an `id`.

    Return the file listing and its estimated size in bytes.
    """
    file_name = F.regexp_replace(
        F.substring_index("whole", "/", -1), "%[0-9A-Fa-f]{2}", "_"
    )
    groups = (
        F.regexp_extract(F.substring_index(file_name, ".", 1), _FILE_NUMBER_PATTERN, n)
        for n in (1, 2)
    )
    listing_df = parts_df.withColumn("id", F.concat(*groups).try_cast("long"))
    is_ambiguous, listing_bytes = (
        listing_df.groupBy("id")
        .agg(
            (F.col("id").isNull() | (F.min("whole") != F.max("whole"))).alias(
                "ambiguous"
            ),
            F.sum(F.octet_length("path") + _LISTING_ROW_BYTES).alias("size"),
        )
        .agg(F.bool_or("ambiguous"), F.zeroifnull(F.sum("size")))
        .first()
    )
    if is_ambiguous:
        logical_files_df = parts_df.select("whole").distinct()
        file_ids_df = with_global_prefix_sum(
            logical_files_df, "id", F.lit(1), order=["whole"]
        )
        listing_df = parts_df.join(file_ids_df, "whole")
    return listing_df.drop("whole"), listing_bytes
