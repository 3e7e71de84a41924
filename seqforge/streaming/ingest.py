"""Streaming ingestion into the token, window and dictionary tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqforge.functions.vectors import is_valid_vector
from seqforge.operators.dictionary import Dictionary
from seqforge.operators.windows import DEFAULT_WINDOW_SIZE
from seqforge.sources.embedding_files import parse_embedding_entries
from seqforge.sources.keyed_table import KeyedTable
from seqforge.sources.tables import write_table
from seqforge.sources.token_files import explode_line_tokens
from seqforge.sources.workspace import temporary_folder
from seqforge.streaming.sinks import StreamRun, append_to_table, commit_each_batch
from seqforge.streaming.windows import stream_completed_windows


def ingest_tokens(lines: DataFrame, table_path: str, run: StreamRun) -> StreamingQuery:
    """Append the token ids from a stream of token lines to a table."""
    return append_to_table(explode_line_tokens(lines), table_path, run)


def ingest_windows(
    tokens: DataFrame, table_path: str, run: StreamRun, size: int = DEFAULT_WINDOW_SIZE
) -> StreamingQuery:
    """Append each context window of a token stream to a table as soon as it is complete."""
    return append_to_table(stream_completed_windows(tokens, size), table_path, run)


def maintain_dictionary(
    lines: DataFrame, initial_df: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert a stream of embedding lines into a dictionary table seeded from `initial_df`.

    The embedding dimension is taken from `initial_df`. Each row records its source file and line,
    so a late-arriving line never overwrites the vector from a later line.
    """
    embedding_dim = Dictionary.from_table(initial_df, allow_empty=True).width
    null_long = F.lit(None).cast("long")
    table.replace(
        initial_df.withColumns({"file_id": null_long, "line_no": null_long}), version=0
    )
    source_position = F.struct("file_id", "line_no")

    def commit_batch(batch_df: DataFrame, version: int) -> None:
        entry = F.struct("word", "embedding", "file_id", "line_no")
        latest_df = (
            parse_embedding_entries(batch_df)
            .filter(is_valid_vector(F.col("embedding"), embedding_dim))
            .groupBy(F.col("token").cast("long").alias("token"))
            .agg(F.max_by(entry, source_position).alias("entry"))
            .select("token", "entry.*")
        )
        with temporary_folder(table.spark, "arrivals") as folder:
            latest_df = write_table(latest_df, f"{folder}/newest")
            existing_df = table.read(near=latest_df).filter("file_id IS NOT NULL")
            joined_df = latest_df.join(
                existing_df.select("token", source_position.alias("current")),
                "token",
                "left",
            )
            is_newer = F.col("current").isNull() | (source_position > F.col("current"))
            table.upsert(joined_df.filter(is_newer).drop("current"), version)

    return commit_each_batch(lines, commit_batch, table.has_version, run)
