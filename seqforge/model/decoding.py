"""Decode predicted vectors to tokens.

A dictionary that fits in a broadcast is searched map-side, without a shuffle. A larger one is split
into broadcast-sized shards. Exact search then cogroups tiles of examples with each shard, and Spark
merges the few per-shard results for each example; approximate search is delegated to `routing`.
Pairwise similarities exist only as matrix tiles within a task and are never materialized as rows.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from seqforge.model.candidates import (
    SIMILARITY_RESOLUTION,
    CandidateIndex,
    ClusteredCandidateIndex,
    l2_normalize,
)
from seqforge.model.example_set import Batch, ExampleSet
from seqforge.model.network import Network
from seqforge.model.routing import search_nearest_clusters
from seqforge.operators.dictionary import Dictionary, build_vector_matrix
from seqforge.session import get_broadcast_limit, get_shuffle_partitions
from seqforge.sources.workspace import materialize

_QUERIES_PER_SLICE = 4096
_TILE_BYTES = 128 * 1024 * 1024

Index = TypeVar("Index", CandidateIndex, ClusteredCandidateIndex)


def suggest_tokens(
    contexts_df: DataFrame, dictionary: Dictionary, network: Network, k: int
) -> DataFrame:
    """Return the `k` tokens nearest to each `seq_id` and `context`'s prediction, with their `rank`."""

    def search_top_k(index: CandidateIndex, batch: Batch) -> list[np.ndarray]:
        top_indices, similarities = index.best(
            l2_normalize(network.predict(batch.features)), k
        )
        return [index.tokens[top_indices], similarities]

    examples = _build_context_examples(contexts_df, dictionary, network)
    results_df = _search_token_lists(examples, search_top_k, "rank")
    if dictionary.fits_broadcast:
        return results_df
    rounded_similarity = F.rint(F.col("similarity") / SIMILARITY_RESOLUTION)
    rank_window = Window.partitionBy("seq_id").orderBy(
        rounded_similarity.desc(), "token"
    )
    ranked_df = results_df.withColumn("rank", F.row_number().over(rank_window))
    return ranked_df.where(F.col("rank") <= k)


def generate_tokens(
    contexts_df: DataFrame, dictionary: Dictionary, network: Network, steps: int
) -> DataFrame:
    """Generate `steps` tokens for each `seq_id` and `context` using greedy decoding."""
    if not dictionary.fits_broadcast:
        return _generate_stepwise(contexts_df, dictionary, network, steps)
    width = network.shape.width

    def decode_greedily(index: CandidateIndex, batch: Batch) -> list[np.ndarray]:
        contexts = batch.contexts()
        tokens = []
        similarities = []
        for _ in range(steps):
            predictions = network.predict(contexts + batch.positions)
            top_indices, top_similarities = index.best(l2_normalize(predictions), 1)
            contexts = np.hstack(
                [contexts[:, width:], index.vectors[top_indices[:, 0]]]
            )
            tokens.append(index.tokens[top_indices])
            similarities.append(top_similarities)
        return [np.hstack(tokens), np.hstack(similarities)]

    return _search_token_lists(
        _build_context_examples(contexts_df, dictionary, network),
        decode_greedily,
        "step",
    )


def rank_targets(
    examples: ExampleSet, network: Network, key_cols: Sequence[str]
) -> DataFrame:
    """Return the `rank` of each example's target among all candidates; ties favour the target.

    Examples whose target is not a candidate are dropped. `key_cols` uniquely identify an example.
    """

    def count_closer(index: ClusteredCandidateIndex, batch: Batch) -> list[np.ndarray]:
        queries = l2_normalize(network.predict(batch.features))
        is_candidate = batch.labels.any(axis=1)
        target_similarities = np.einsum("ij,ij->i", queries, l2_normalize(batch.labels))
        thresholds = np.where(
            is_candidate, target_similarities + SIMILARITY_RESOLUTION, np.inf
        )
        return [is_candidate, index.count_above(queries, thresholds)]

    counts_df = _search(
        examples,
        ClusteredCandidateIndex,
        count_closer,
        "ranked boolean, closer bigint",
        key_cols,
    )
    counts_df = counts_df.where("ranked")
    if not examples.dictionary.fits_broadcast:
        counts_df = counts_df.groupBy(*key_cols).agg(F.sum("closer").alias("closer"))
    return counts_df.select(*key_cols, (F.col("closer") + 1).alias("rank"))


def decode_approximately(
    examples: ExampleSet, network: Network, key_cols: Sequence[str]
) -> DataFrame:
    """Return each example's approximate nearest `token` (nearly always exact) and `similarity`."""

    def search_nearest(
        index: ClusteredCandidateIndex, batch: Batch
    ) -> tuple[np.ndarray, np.ndarray]:
        return index.approximate_best(l2_normalize(network.predict(batch.features)))

    if examples.dictionary.fits_broadcast:
        schema = "token bigint, similarity double"
        return _search(
            examples, ClusteredCandidateIndex, search_nearest, schema, key_cols
        )
    results_df = search_nearest_clusters(examples, network, key_cols)
    return results_df.groupBy(*key_cols).agg(
        F.min_by("token", F.struct(-F.col("similarity"), "token")).alias("token"),
        F.max("similarity").alias("similarity"),
    )


def _build_context_examples(
    contexts_df: DataFrame, dictionary: Dictionary, network: Network
) -> ExampleSet:
    # Decoding ignores labels, so any token works as a placeholder target. Set the partition count
    # explicitly because the rows are few but expensive to process.
    windows_df = contexts_df.withColumn("target", F.get("context", 0)).repartition(
        get_shuffle_partitions(contexts_df.sparkSession), "seq_id", "target"
    )
    return ExampleSet.of(windows_df, dictionary, network.shape.window_size)


def _search_token_lists(
    examples: ExampleSet,
    search_fn: Callable[[CandidateIndex, Batch], list[np.ndarray]],
    position_col: str,
) -> DataFrame:
    """Run a search and explode each sequence's token list, with a 1-based `position_col`."""
    schema = "token array<bigint>, similarity array<double>"
    return (
        _search(examples, CandidateIndex, search_fn, schema, ["seq_id"])
        .select(
            "seq_id",
            F.posexplode(F.arrays_zip("token", "similarity")).alias("index", "found"),
        )
        .select("seq_id", (F.col("index") + 1).alias(position_col), "found.*")
    )


def _generate_stepwise(
    contexts_df: DataFrame, dictionary: Dictionary, network: Network, steps: int
) -> DataFrame:
    """Generate tokens from a sharded dictionary, with one search and materialized table per step."""
    next_context = F.concat(
        F.slice("context", 2, network.shape.window_size), F.array("token")
    )
    step_dfs = []
    for step in range(1, steps + 1):
        current_df = contexts_df.select("seq_id", "context")
        next_tokens_df = suggest_tokens(current_df, dictionary, network, 1).join(
            current_df, "seq_id"
        )
        contexts_df = materialize(
            next_tokens_df.withColumn("context", next_context), "generation"
        )
        step_dfs.append(
            contexts_df.select(
                "seq_id", F.lit(step).alias("step"), "token", "similarity"
            )
        )
    return functools.reduce(DataFrame.union, step_dfs)


def _search(
    examples: ExampleSet,
    index_type: type[Index],
    search_fn: Callable[[Index, Batch], Sequence[np.ndarray]],
    schema: str,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return one row per example and dictionary shard, or no rows if there are no candidates."""
    examples = examples.read_as(slice_size=_QUERIES_PER_SLICE)
    if not examples.dictionary.fits_broadcast:
        return _search_shards(examples, index_type, search_fn, schema, key_cols)
    spark = examples.rows.sparkSession
    matrix = examples.dictionary.shared_matrix.value
    if not matrix["vectors"].any():
        return spark.createDataFrame([], examples.output_schema(schema, key_cols))
    broadcast_index = spark.sparkContext.broadcast(vars(index_type.of(**matrix)))
    return examples.derive(
        lambda batch: search_fn(index_type(**broadcast_index.value), batch),
        schema,
        key_cols,
    )


def _search_shards(
    examples: ExampleSet,
    index_type: type[Index],
    search_fn: Callable[[Index, Batch], Sequence[np.ndarray]],
    schema: str,
    key_cols: Sequence[str],
) -> DataFrame:
    dictionary = examples.dictionary
    reader = examples.reader
    shape = examples.shape
    queries_df = materialize(examples.rows.select(*key_cols, "window"), "queries")
    query_bytes = queries_df.count() * 8 * (shape.inputs + shape.width)
    num_tiles = max(1, math.ceil(query_bytes / _TILE_BYTES))
    num_shards = math.ceil(
        dictionary.size_in_bytes / max(get_broadcast_limit(queries_df.sparkSession), 1)
    )
    num_shards = min(num_shards, dictionary.size)

    def hash_bucket(num_buckets: int, *columns: str) -> Column:
        return F.pmod(F.hash(*columns), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    output_schema = examples.output_schema(schema, key_cols)
    arrow_schema = to_arrow_schema(output_schema)

    def search_shard(tile: pa.Table, shard: pa.Table) -> pa.Table:
        if not tile.num_rows or not shard.num_rows:
            return arrow_schema.empty_table()
        batch_fn = functools.partial(
            search_fn, index_type.of(**build_vector_matrix(shard, shape.width))
        )
        results = [
            reader.apply(batch_fn, record_batch, arrow_schema, key_cols)
            for record_batch in tile.to_batches()
        ]
        return pa.Table.from_batches(results)

    tiled_df = queries_df.select(
        hash_bucket(num_tiles, *key_cols).alias("tile"),
        explode_buckets(num_shards).alias("shard"),
        "*",
    )
    sharded_df = dictionary.entries.where(
        F.exists("embedding", lambda value: value != 0)
    ).select(
        explode_buckets(num_tiles).alias("tile"),
        hash_bucket(num_shards, "token").alias("shard"),
        "token",
        "embedding",
    )
    cogrouped = tiled_df.groupBy("tile", "shard").cogroup(
        sharded_df.groupBy("tile", "shard")
    )
    return cogrouped.applyInArrow(search_shard, output_schema)
