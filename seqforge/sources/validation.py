"""Data quality reports on the lines and cells that the token and embedding loaders reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.sources.embedding_files import parse_embedding_lines
from seqforge.sources.token_files import parse_token_lines

# Matches a token line in canonical form, where the line and all of its cells are always valid.
_CLEAN_TOKEN_LINE_PATTERN = r"\A[^,]*+,\[[0-9]{1,9}(?: [0-9]{1,9}){0,15}\],[0-9]{1,9}\z"


def parse_inputs(token_lines: DataFrame, embedding_lines: DataFrame) -> DataFrame:
    """Parse and union both inputs, tagging each row with its `source`."""
    common_columns = ["file_id", "line_no", "line", "reason", "cells", "values"]
    tokens_df = parse_token_lines(token_lines).select(
        F.lit("tokens").alias("source"), *common_columns
    )
    embeddings_df = parse_embedding_lines(embedding_lines).select(
        F.lit("embeddings").alias("source"), *common_columns
    )
    return tokens_df.unionByName(embeddings_df)


def find_rejected_lines(
    token_lines: DataFrame, embedding_lines: DataFrame
) -> DataFrame:
    """Return the rejected lines, each with the first validation rule it fails."""
    parsed_df = parse_inputs(_filter_suspect_lines(token_lines), embedding_lines)
    return parsed_df.filter(F.col("reason").isNotNull()).drop("cells", "values")


def find_rejected_cells(
    token_lines: DataFrame, embedding_lines: DataFrame
) -> DataFrame:
    """Return the cells that are silently dropped from otherwise valid lines."""
    parsed_df = parse_inputs(_filter_suspect_lines(token_lines), embedding_lines)
    null_indexes = F.transform(
        "values", lambda value, index: F.when(value.isNull(), index)
    )
    return (
        parsed_df.filter(F.col("reason").isNull() & F.exists("values", F.isnull))
        .withColumn("kept_cells", F.size(F.array_compact("values")))
        .withColumn("cell_no", F.explode(F.array_compact(null_indexes)))
        .withColumn("cell", F.get("cells", F.col("cell_no")))
        .select("source", "file_id", "line_no", "cell_no", "cell", "kept_cells")
    )


def summarize_file_quality(parsed_df: DataFrame) -> DataFrame:
    """Count the lines and cells that pass and fail validation in each input file."""
    is_valid = F.col("reason").isNull()
    valid_cell_count = F.when(is_valid, F.size(F.array_compact("values"))).otherwise(0)
    cell_count = F.when(is_valid, F.size("cells")).otherwise(0)
    return parsed_df.groupBy("source", "file_id").agg(
        F.count("*").alias("lines"),
        F.count_if(is_valid).alias("accepted_lines"),
        F.count_if(~is_valid).alias("rejected_lines"),
        F.sum(valid_cell_count).alias("kept_cells"),
        (F.sum(cell_count) - F.sum(valid_cell_count)).alias("dropped_cells"),
    )


def _filter_suspect_lines(token_lines: DataFrame) -> DataFrame:
    return token_lines.filter(~F.col("line").rlike(_CLEAN_TOKEN_LINE_PATTERN))
