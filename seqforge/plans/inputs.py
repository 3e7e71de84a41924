"""Input loaders shared by multiple queries."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from seqforge.functions.sampling import is_held_out
from seqforge.model.example_set import ExampleSet
from seqforge.model.network import Network, NetworkShape
from seqforge.model.settings import TrainingSettings
from seqforge.model.store import get_latest_snapshot
from seqforge.model.training_set import TrainingSet, training_set
from seqforge.operators.dictionary import Dictionary
from seqforge.operators.partitioning import repartition_small_input
from seqforge.operators.windows import (
    DEFAULT_WINDOW_SIZE,
    explode_windows,
    cluster_by_context,
    sort_by_context,
    build_sliding_windows,
    chunk_tokens,
    count_windows,
)
from seqforge.session import run_concurrently
from seqforge.sources.tables import load_table
from seqforge.sources.workspace import materialize


def load_corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the `seq_id`, `pos` and `token` columns of the token feed."""
    return load_table(spark, tables_dir, "sequence_tokens").select(
        "seq_id", "pos", "token"
    )


def load_stored_dictionary(
    spark: SparkSession, tables_dir: str, allow_empty: bool = False
) -> Dictionary:
    """Load the known tokens from the stored dictionary."""
    return Dictionary.from_table(
        load_table(spark, tables_dir, "token_vectors"), allow_empty
    )


def load_stored_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the weights of all stored model snapshots."""
    return load_table(spark, tables_dir, "model_weights")


def load_latest_model(
    spark: SparkSession, tables_dir: str
) -> tuple[Dictionary, Network]:
    """Load the stored dictionary and the latest model snapshot."""
    dictionary = load_stored_dictionary(spark, tables_dir)
    shape = NetworkShape(DEFAULT_WINDOW_SIZE, dictionary.width)
    # Callers load the model for scoring, so prefetch the embedding matrix concurrently.
    (_, network), _ = run_concurrently(
        spark,
        lambda: get_latest_snapshot(load_stored_weights(spark, tables_dir), shape),
        lambda: dictionary.shared_matrix,
    )
    return dictionary, network


def load_windows_and_dictionary(
    spark: SparkSession, tables_dir: str, window_size: int = DEFAULT_WINDOW_SIZE
) -> tuple[DataFrame, Dictionary]:
    """Load all sliding windows of the token feed and the stored dictionary."""
    windows, dictionary = run_concurrently(
        spark,
        lambda: build_sliding_windows(
            load_corpus_tokens(spark, tables_dir), window_size
        ),
        lambda: load_stored_dictionary(spark, tables_dir),
    )
    return windows, dictionary


def load_sorted_windows_and_dictionary(
    spark: SparkSession, tables_dir: str, window_size: int = DEFAULT_WINDOW_SIZE
) -> tuple[DataFrame, Dictionary]:
    """Like `load_windows_and_dictionary`, but sort by context so the vectors compress well."""
    (windows, dictionary), token_count = run_concurrently(
        spark,
        lambda: load_windows_and_dictionary(spark, tables_dir, window_size),
        load_corpus_tokens(spark, tables_dir).count,
    )
    return (
        sort_by_context(windows, token_count, (window_size + 1) * dictionary.width),
        dictionary,
    )


def materialize_corpus_chunks(
    spark: SparkSession, tables_dir: str, window_size: int
) -> DataFrame:
    """Chunk and materialize the token feed once, for jobs that both count and read its windows."""
    chunks = materialize(
        chunk_tokens(load_corpus_tokens(spark, tables_dir), window_size), "chunks"
    )
    return repartition_small_input(chunks, "seq_id", "chunk")


def load_corpus_examples(spark: SparkSession, tables_dir: str) -> ExampleSet:
    """Load all windows of the token feed as examples for scoring."""
    return ExampleSet.of(
        *load_windows_and_dictionary(spark, tables_dir), DEFAULT_WINDOW_SIZE
    )


def load_examples_and_model(
    spark: SparkSession, tables_dir: str, by_context: bool = False
) -> tuple[ExampleSet, Network]:
    """Load the corpus examples and latest snapshot. `by_context` clusters identical contexts."""
    tokens = load_corpus_tokens(spark, tables_dir)
    windows, (dictionary, network) = run_concurrently(
        spark,
        lambda: build_sliding_windows(tokens),
        lambda: load_latest_model(spark, tables_dir),
    )
    if by_context:
        windows = cluster_by_context(
            windows, DEFAULT_WINDOW_SIZE, tokens.count(), dictionary.width
        )
    return ExampleSet.of(windows, dictionary, DEFAULT_WINDOW_SIZE), network


def open_corpus_training_set(
    spark: SparkSession, tables_dir: str, settings: TrainingSettings, hold_out: bool
) -> AbstractContextManager[TrainingSet]:
    """Open the token feed as a training set, with a validation split if `hold_out` is true."""
    window_size = settings.window_size
    chunks, dictionary = run_concurrently(
        spark,
        lambda: materialize_corpus_chunks(spark, tables_dir, window_size),
        lambda: load_stored_dictionary(spark, tables_dir),
    )
    return training_set(
        explode_windows(chunks, window_size),
        dictionary,
        settings,
        count=count_windows(chunks, window_size),
        held_out=is_held_out("seq_id", "pos", seed=settings.seed) if hold_out else None,
    )
