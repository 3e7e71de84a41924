"""Queries that validate archived token and embedding files and build the dictionary from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.numbers import to_integer
from seqforge.jobs.ingest import build_dictionary_table, quarantine_lines
from seqforge.jobs.maintain import dictionary_table, upsert_vectors
from seqforge.operators.coverage import compute_file_coverage, find_missing_tokens
from seqforge.operators.dictionary import get_token_status, profile_vector_widths
from seqforge.operators.windows import DEFAULT_WINDOW_SIZE
from seqforge.session import run_concurrently
from seqforge.sources.embedding_files import (
    parse_embedding_entries,
    parse_embedding_lines,
)
from seqforge.sources.lines import load_lines
from seqforge.sources.tables import load_table
from seqforge.sources.token_files import (
    file_tokens,
    explode_line_tokens,
    parse_token_lines,
)
from seqforge.sources.validation import (
    find_rejected_cells,
    summarize_file_quality,
    parse_inputs,
)
from seqforge.sources.workspace import new_scratch_path


def valid_record_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the accepted and rejected lines and cells in each input file."""
    return summarize_file_quality(parse_inputs(*_load_input_lines(spark, tables_dir)))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine token and embedding lines that produce no rows, with the rejection reason."""
    return quarantine_lines(
        *_load_input_lines(spark, tables_dir), new_scratch_path(spark, "quarantine")
    )


def dropped_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the IDs and vector values that are silently dropped from otherwise valid lines."""
    return find_rejected_cells(*_load_input_lines(spark, tables_dir))


def token_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode valid token lines into one row per ID, keeping the source line key for lineage."""
    return explode_line_tokens(load_lines(spark, tables_dir, "token_lines"))


def clean_int_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each distinct raw ID string with its count and parsed integer (null if invalid)."""
    return (
        parse_token_lines(load_lines(spark, tables_dir, "token_lines"))
        .select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("token", to_integer(F.col("cell")))
    )


def clean_vector_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the value cell count and parsed numbers for every embedding line, valid or not."""
    return parse_embedding_lines(
        load_lines(spark, tables_dir, "embedding_lines")
    ).select(
        "file_id",
        "line_no",
        F.size("cells").alias("cells"),
        F.array_compact("values").alias("embedding"),
    )


def embedding_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile vector lengths in the embedding files. The most common is the dictionary width."""
    return profile_vector_widths(
        parse_embedding_entries(load_lines(spark, tables_dir, "embedding_lines"))
    )


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dictionary from the last valid line per ID, quarantining invalid vectors."""
    scratch_dir = new_scratch_path(spark, "dictionary")
    lines = load_lines(spark, tables_dir, "embedding_lines")
    return build_dictionary_table(
        lines, f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    )


def embedding_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert embeddings into a copy of the stored dictionary and report the action per token."""
    table = dictionary_table(spark, new_scratch_path(spark, "dictionary"))
    table.replace(load_table(spark, tables_dir, "token_vectors"))
    return upsert_vectors(table, load_lines(spark, tables_dir, "embedding_lines"))


def embedding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens and windows covered by the embedding files, per token file."""
    token_lines, embedding_lines = _load_input_lines(spark, tables_dir)
    file_ids = load_table(spark, tables_dir, "token_lines").select("file_id").distinct()
    tokens, token_status = run_concurrently(
        spark,
        lambda: file_tokens(token_lines),
        lambda: get_token_status(parse_embedding_entries(embedding_lines)),
    )
    return compute_file_coverage(file_ids, tokens, token_status, DEFAULT_WINDOW_SIZE)


def missing_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return token IDs that would train as zero vectors, with their frequency and the reason."""
    token_lines, embedding_lines = _load_input_lines(spark, tables_dir)
    token_status = get_token_status(parse_embedding_entries(embedding_lines))
    return find_missing_tokens(explode_line_tokens(token_lines), token_status)


def _load_input_lines(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        load_lines(spark, tables_dir, name)
        for name in ("token_lines", "embedding_lines")
    ]
