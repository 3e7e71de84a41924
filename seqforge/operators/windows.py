"""Sliding context windows over token sequences of any length.

A sequence is never sorted as a whole. It is split by position into chunks of bounded size, and
each chunk is extended with a few lookahead tokens. Every window then fits in the chunk where it
starts, and a very long sequence is distributed across the cluster. Each token is shuffled once,
except the first few of a chunk, which are also copied to the preceding chunk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.functions.numbers import integer_divide
from seqforge.operators.ordering import with_prefix_sum
from seqforge.operators.partitioning import repartition_small_input
from seqforge.session import get_core_count, get_shuffle_partitions
from seqforge.sources.workspace import materialize

DEFAULT_WINDOW_SIZE = 4
CHUNK_POSITIONS = 4096
REGION_CHUNKS = 4096
# Target size of a partition of windows after their vectors are attached.
VECTOR_PARTITION_BYTES = 64 * 1024 * 1024

# Below this size Spark reads a Parquet file in a single task.
_SINGLE_SPLIT_BYTES = 4 * 1024 * 1024

# Use collect_set to deduplicate rows before the shuffle.
_ORDERED_TOKENS = "sort_array(collect_set(struct(pos, token)))"

# Finds the `count` tokens after each chunk, however sparse or distant the later chunks are.
# Only chunk heads (their first tokens) are used, and `count` heads suffice since none is empty.
# Heads are propagated backward within regions of adjacent chunks, and one head per region is
# propagated between regions, which keeps window partitions small. The first chunk is never needed
# as lookahead, so the scan can skip all short sequences, and the rank filter trims the heads
# map-side.
_LOOKAHEAD_TOKENS_SQL = """
    WITH ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY {keys}, chunk ORDER BY pos) AS place
        FROM {{tokens}} WHERE pos >= {chunk_positions}
    ), heads AS (
        SELECT {keys}, chunk, chunk DIV {region_chunks} AS region, {ordered_tokens} AS head
        FROM ranked WHERE place <= {count} GROUP BY {keys}, chunk
    ), region_heads AS (
        SELECT {keys}, min(chunk) AS chunk, region,
            slice(flatten(sort_array(collect_list(head))), 1, {count}) AS head
        FROM heads GROUP BY {keys}, region
    ), lent_by_regions AS (
        SELECT {keys}, chunk,
            if(region = 0, -1, lag(region, 1, 0) OVER (PARTITION BY {keys} ORDER BY region)),
            slice(flatten(collect_list(head) OVER (
                PARTITION BY {keys} ORDER BY region ROWS BETWEEN CURRENT ROW AND {count} FOLLOWING
            )), 1, {count})
        FROM region_heads
    )
    SELECT {keys},
        coalesce(
            lag(chunk) OVER (PARTITION BY {keys}, region ORDER BY chunk), if(region = 0, 0, NULL)
        ) AS chunk,
        slice(flatten(collect_list(head) OVER (
            PARTITION BY {keys}, region ORDER BY chunk
            ROWS BETWEEN CURRENT ROW AND {count} FOLLOWING
        )), 1, {count}) AS following
    FROM (SELECT * FROM heads UNION ALL SELECT * FROM lent_by_regions)
"""


def build_sliding_windows(
    tokens: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
    *,
    keys: Sequence[str] = ("seq_id",),
) -> DataFrame:
    """Return one row per `size + 1` consecutive tokens, with `keys`, `pos`, `context` and `target`.

    `tokens` needs `keys`, `pos` and `token`; keys and positions must not be null. Duplicate rows
    and null tokens are dropped, and gaps in `pos` are ignored. Windows are not padded and do not
    cross sequence boundaries.
    """
    return explode_windows(chunk_tokens(tokens, size, keys=keys), size).drop(
        "target_pos"
    )


def chunk_tokens(
    tokens: DataFrame,
    lookahead: int,
    *,
    keys: Sequence[str] = ("seq_id",),
    chunk_positions: int = CHUNK_POSITIONS,
    region_chunks: int = REGION_CHUNKS,
) -> DataFrame:
    """Split sequences into overlapping chunks, one row per chunk.

    The first `own` elements of the `positions` and `tokens` arrays belong to the chunk, followed
    by up to `lookahead` tokens from later chunks. `chunk` orders the chunks within a sequence.
    """
    _check_window_size(lookahead)
    non_null_tokens = tokens.filter("token IS NOT NULL").selectExpr(
        *_quote_identifiers(keys), "pos", "token"
    )
    chunked_tokens = with_chunk(non_null_tokens, chunk_positions)
    chunk_bodies = (
        repartition_small_input(
            chunked_tokens, *keys, "chunk", bytes_per_core=_SINGLE_SPLIT_BYTES
        )
        .groupBy(*keys, "chunk")
        .agg(F.expr(f"{_ORDERED_TOKENS} AS body"))
    )
    query = _LOOKAHEAD_TOKENS_SQL.format(
        keys=", ".join(_quote_identifiers(keys)),
        count=lookahead,
        ordered_tokens=_ORDERED_TOKENS,
        chunk_positions=chunk_positions,
        region_chunks=region_chunks,
    )
    lookahead_tokens = tokens.sparkSession.sql(query, tokens=chunked_tokens)
    return chunk_bodies.join(
        lookahead_tokens.hint("shuffle_hash"), [*keys, "chunk"], "left"
    ).selectExpr(
        *_quote_identifiers(keys),
        "chunk",
        "size(body) AS own",
        "coalesce(concat(body.pos, following.pos), body.pos) AS positions",
        "coalesce(concat(body.token, following.token), body.token) AS tokens",
    )


def find_affected_chunks(
    tokens: DataFrame, new_tokens: DataFrame, size: int
) -> DataFrame:
    """Materialize the `seq_id` and `chunk` of all tokens that share a window with `new_tokens`.

    Such a window can start in the chunks flagged `is_start`, and every window that starts in one
    of those ends in a returned chunk. Only non-empty chunks are counted, so gaps can be any size.
    """
    flagged = tokens.select(
        "seq_id", "pos", "token", F.lit(False).alias("is_new")
    ).union(new_tokens.select("seq_id", "pos", "token", F.lit(True)))
    grouped = with_chunk(flagged.filter("token IS NOT NULL")).groupBy("seq_id", "chunk")
    non_empty_chunks = materialize(
        grouped.agg(F.bool_or("is_new").alias("is_new")), "filled-chunks"
    )
    regions = non_empty_chunks.withColumn(
        "region", integer_divide(F.col("chunk"), REGION_CHUNKS)
    )
    numbered = with_prefix_sum(
        regions, "number", F.lit(1), keys=["seq_id"], blocks=["region"], order=["chunk"]
    )
    neighbors = (
        numbered.filter("is_new")
        .withColumn("step", F.explode(F.sequence(F.lit(-size), F.lit(size))))
        .groupBy("seq_id", (F.col("number") + F.col("step")).alias("number"))
        .agg(F.bool_or(F.col("step") <= 0).alias("is_start"))
    )
    affected = numbered.join(neighbors, ["seq_id", "number"]).select(
        "seq_id", "chunk", "is_start"
    )
    return materialize(affected, "near-chunks")


def with_chunk(df: DataFrame, chunk_positions: int = CHUNK_POSITIONS) -> DataFrame:
    """Add the index of the `chunk` that contains each `pos`."""
    return df.withColumn("chunk", F.expr(f"greatest(pos, 0) DIV {chunk_positions}"))


def chunk_contiguous_tokens(
    tokens: DataFrame,
    lookahead: int,
    *,
    keys: Sequence[str] = ("seq_id",),
    chunk_positions: int = CHUNK_POSITIONS,
) -> DataFrame:
    """Like `chunk_tokens`, for contiguous zero-based positions such as the loaders produce.

    A token's position then determines which chunks need it, so the input is read only once.
    """
    _check_window_size(lookahead)
    first_chunk = f"greatest(pos - {lookahead}, 0) DIV {chunk_positions}"
    chunk_expr = f"explode(sequence({first_chunk}, pos DIV {chunk_positions})) AS chunk"
    return (
        tokens.selectExpr(*_quote_identifiers(keys), "pos", "token", chunk_expr)
        .groupBy(*keys, "chunk")
        .agg(F.expr("sort_array(collect_list(struct(pos, token))) AS body"))
        .selectExpr(
            *_quote_identifiers(keys),
            "chunk",
            f"least(size(body), {chunk_positions}) AS own",
            "body.pos AS positions",
            "body.token AS tokens",
        )
    )


def chunk_token_runs(
    runs: DataFrame,
    lookahead: int,
    *,
    keys: Sequence[str],
    chunk_positions: int = CHUNK_POSITIONS,
) -> DataFrame:
    """Like `chunk_contiguous_tokens`, for rows with a run of token `ids` starting at `first_pos`."""
    _check_window_size(lookahead)
    return rechunk_runs(runs, chunk_positions, lookahead, keys=keys).selectExpr(
        *_quote_identifiers(keys),
        "chunk",
        f"least(size(tokens), {chunk_positions}) AS own",
        f"sequence(chunk * {chunk_positions}, chunk * {chunk_positions} + size(tokens) - 1)"
        " AS positions",
        "tokens",
    )


def rechunk_runs(
    runs: DataFrame, length: int, overlap: int = 0, *, keys: Sequence[str]
) -> DataFrame:
    """Regroup runs of `ids` starting at `first_pos` into `tokens` of `length`, indexed by `chunk`.

    Each chunk also includes the next `overlap` ids. The last chunk of a sequence may be shorter.
    """
    first_chunk = f"greatest(first_pos - {overlap}, 0) DIV {length}"
    last_chunk = f"(first_pos + size(ids) - 1) DIV {length}"
    start_pos = f"greatest(chunk * {length}, first_pos)"
    slice_length = f"(chunk + 1) * {length} + {overlap} - {start_pos}"
    return (
        runs.withColumn(
            "chunk", F.expr(f"explode(sequence({first_chunk}, {last_chunk}))")
        )
        .selectExpr(
            *_quote_identifiers(keys),
            "chunk",
            "first_pos",
            f"slice(ids, int({start_pos} - first_pos) + 1, int({slice_length})) AS ids",
        )
        .repartition(get_shuffle_partitions(runs.sparkSession), *keys, "chunk")
        .groupBy(*keys, "chunk")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(first_pos, ids))).ids) AS tokens"
            )
        )
    )


def count_windows(chunks: DataFrame, size: int) -> int:
    """Count the windows in materialized chunks."""
    return chunks.select(F.sum(window_count(size))).first()[0] or 0


def window_count(size: int | str) -> Column:
    """Return the number of windows that start in a chunk. `size` is an integer or a column name."""
    return F.expr(f"greatest(least(own, size(tokens) - {size}), 0)")


def explode_windows(chunks: DataFrame, size: int) -> DataFrame:
    """Explode each chunk into the windows that start in it. `size` must not exceed its lookahead."""
    keys = [
        name
        for name in chunks.columns
        if name not in ("chunk", "own", "positions", "tokens")
    ]
    window_starts = F.posexplode(F.slice("positions", 1, window_count(size))).alias(
        "start", "pos"
    )
    return chunks.select("*", window_starts).selectExpr(
        *_quote_identifiers(keys),
        "pos",
        f"slice(tokens, start + 1, {size}) AS context",
        f"tokens[start + {size}] AS target",
        f"positions[start + {size}] AS target_pos",
    )


def sort_by_context(
    windows: DataFrame, num_windows: int, values_per_row: int, *leading_cols: Column
) -> DataFrame:
    """Range-partition and sort windows by `context` before their vectors are attached.

    Partitions are sized for about `num_windows` rows of `values_per_row` values each.

    File formats compress only repeats that are close together. In this order, adjacent rows share
    most of their vectors and a partition has few distinct ones. The other columns break ties, so a
    frequent context is spread across many partitions. `leading_cols` come first in the sort order.
    """
    num_partitions = _estimate_vector_partitions(windows, num_windows, values_per_row)
    order = [
        *leading_cols,
        "context",
        "target",
        *windows.drop("context", "target").columns,
    ]
    return _sort_within_partitions(
        windows.repartitionByRange(num_partitions, *order), *order
    )


def cluster_by_context(
    windows: DataFrame, size: int, num_windows: int, values_per_row: int
) -> DataFrame:
    """Co-locate equal contexts, sizing partitions for about `num_windows * values_per_row` values.

    This is cheaper than `sort_by_context`, and sufficient for values that depend on the whole
    context. Adaptive query execution splits partitions skewed by a very frequent context.
    """
    # Scalar columns take less space in a shuffle than an array.
    slots = {f"_slot_{slot}": F.get("context", slot) for slot in range(size)}
    flattened = windows.withColumns(slots).drop("context")
    rebalanced = flattened.hint(
        "rebalance",
        _estimate_vector_partitions(windows, num_windows, values_per_row),
        *map(F.col, slots),
    )
    clustered = _sort_within_partitions(rebalanced, F.xxhash64(*slots))
    return clustered.withColumn("context", F.array(*slots)).select(
        *_quote_identifiers(windows.columns)
    )


def get_final_contexts(tokens: DataFrame, size: int = DEFAULT_WINDOW_SIZE) -> DataFrame:
    """Return the last `size` tokens of each `seq_id` as `context`, skipping shorter sequences."""
    # Spark applies the rank filter map-side first, so each task shuffles only the last few
    # positions it has seen of a sequence.
    rank_from_end = F.dense_rank().over(
        Window.partitionBy("seq_id").orderBy(F.desc("pos"))
    )
    return (
        tokens.filter("token IS NOT NULL")
        .withColumn("from_end", rank_from_end)
        .filter(F.col("from_end") <= size)
        .groupBy("seq_id")
        .agg(F.expr(f"{_ORDERED_TOKENS}.token AS context"))
        .filter(F.size("context") == size)
    )


def _estimate_vector_partitions(
    windows: DataFrame, num_windows: int, values_per_row: int
) -> int:
    required_partitions = math.ceil(
        8 * values_per_row * num_windows / VECTOR_PARTITION_BYTES
    )
    return max(get_core_count(windows.sparkSession), required_partitions)


def _sort_within_partitions(df: DataFrame, *order: str | Column) -> DataFrame:
    # Catalyst eliminates a sort that precedes a join, unless there is a generator between them.
    return df.sortWithinPartitions(*order).select(F.inline(F.array(F.struct("*"))))


def _check_window_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"A window needs at least one context token, not {size}.")


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return [f"`{name}`" for name in names]
