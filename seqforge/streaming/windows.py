"""Build context windows from a token stream, emitting each once when all its tokens arrive."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seqforge.functions.numbers import integer_divide
from seqforge.operators.windows import DEFAULT_WINDOW_SIZE

# A state key covers 2^12 positions of 2^5 consecutive sequence ids.
POSITION_BITS = 12
SEQUENCE_BITS = 5
# Maximum tokens or windows per payload. A stateful operator buffers thousands of input and output
# rows regardless of their size, so this limit bounds worker memory.
TOKENS_PER_PAYLOAD = 32


def stream_completed_windows(
    tokens: DataFrame,
    size: int = DEFAULT_WINDOW_SIZE,
    position_bits: int = POSITION_BITS,
) -> DataFrame:
    """Emit one window for every `size + 1` consecutive positions in a sequence.

    The output columns are `seq_id`, `pos`, `context`, `target` and `completed_at`. Windows never
    span a gap, since late tokens may still fill it, so emitted rows never need to be retracted.

    State is keyed by tile, a bounded range of sequence ids (`band`) and positions (`block`). A hot
    sequence is spread over many keys, while short sequences share a key and are addressed by a
    flattened offset (`place`). Each tile stores the offset ranges it has seen, for deduplication,
    and buffers only the tokens near range boundaries, which may still be part of a new window.
    """
    if size < 1:
        raise ValueError(f"A window needs at least one context token, not {size}.")
    # Replicate a block's first tokens to the previous block, whose last windows also need them.
    blocks = F.sequence(
        F.shiftright(F.col("pos") - size, position_bits),
        F.shiftright("pos", position_bits),
    )
    band = F.shiftright("seq_id", SEQUENCE_BITS)
    first_seq_id = F.shiftleft("band", SEQUENCE_BITS)
    first_pos = F.shiftleft("block", position_bits)
    # Pad each sequence with one unused offset so that windows cannot cross sequence boundaries.
    stride = (1 << position_bits) + size + 1
    tiled_df = (
        tokens.where(F.col("token").isNotNull())
        .select("*", band.cast("long").alias("band"), F.explode(blocks).alias("block"))
        .select(
            "band",
            F.col("block").cast("long"),
            (
                (F.col("seq_id") - first_seq_id) * stride + (F.col("pos") - first_pos)
            ).alias("place"),
            F.col("token").cast("long"),
            F.unix_micros("emitted_at").alias("sent"),
        )
    )
    # Stateful operators have high per-row overhead, so pack tokens and windows into payloads.
    payloads_df = (
        tiled_df.mapInArrow(
            _serialize_tokens, "band bigint, block bigint, tokens binary"
        )
        .groupBy("band", "block")
        .applyInPandasWithState(
            functools.partial(_advance_tile, size),
            "band bigint, block bigint, windows array<bigint>",
            "bounds binary, waiting binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    start_index = F.col("at")
    windows = F.col("windows")
    start_indexes = F.sequence(F.lit(0), F.size(windows) - 1, F.lit(size + 3))
    non_empty_df = payloads_df.where(F.size(windows) > 0)
    return non_empty_df.withColumn("at", F.explode(start_indexes)).select(
        (first_seq_id + integer_divide(windows[start_index], stride)).alias("seq_id"),
        (first_pos + windows[start_index] % stride).alias("pos"),
        F.slice(windows, start_index + 2, size).alias("context"),
        windows[start_index + size + 1].alias("target"),
        F.timestamp_micros(windows[start_index + size + 2]).alias("completed_at"),
    )


def _serialize_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each Arrow batch by tile and serialize each tile's tokens into binary payloads."""
    for batch in batches:
        sorted_batch = batch.sort_by([("band", "ascending"), ("block", "ascending")])
        band, block, *fields = (column.to_numpy() for column in sorted_batch.columns)
        is_start = np.r_[True, (band[1:] != band[:-1]) | (block[1:] != block[:-1])]
        is_start[::TOKENS_PER_PAYLOAD] = True
        start_indexes = np.flatnonzero(is_start)
        payloads = [
            chunk.tobytes()
            for chunk in np.split(np.stack(fields), start_indexes[1:], axis=1)
        ]
        yield pa.record_batch(
            {
                "band": band[start_indexes],
                "block": block[start_indexes],
                "tokens": payloads,
            }
        )


def _advance_tile(
    size: int, key: tuple[int, int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a tile's state with incoming tokens and emit the newly completed windows.

    Each window is encoded as its start offset, its token ids and its latest token timestamp.
    Spark only flushes state updates once enough output rows accumulate. An empty payload is
    therefore emitted when no window completes, to keep those updates from building up in memory.
    """
    serialized_state = state.get if state.exists else (b"", b"")
    bounds = np.frombuffer(serialized_state[0], np.int64)
    buffered = _deserialize_tokens(serialized_state[1])
    for pdf in arrivals:
        incoming = np.hstack(
            [_deserialize_tokens(payload) for payload in pdf["tokens"]]
        )
        bounds, buffered, (offsets, tokens, timestamps) = _update_window_state(
            size, bounds, buffered, incoming
        )
        windows = np.vstack([offsets[0], tokens, timestamps.max(axis=0)]).T.ravel()
        chunk_size = TOKENS_PER_PAYLOAD * (size + 3)
        payloads = [
            windows[start : start + chunk_size]
            for start in range(0, len(windows) or 1, chunk_size)
        ]
        yield pd.DataFrame({"band": key[0], "block": key[1], "windows": payloads})
    state.update((bounds.tobytes(), buffered.tobytes()))


def _deserialize_tokens(parcel: bytes) -> np.ndarray:
    return np.frombuffer(parcel, np.int64).reshape(3, -1)


def _update_window_state(
    size: int, bounds: np.ndarray, buffered: np.ndarray, incoming: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the updated bounds, the tokens to buffer and the newly completed windows.

    `bounds` alternates the start and exclusive end of each seen offset range. Token arrays have
    one column per token, holding its offset, id and timestamp. The windows array is indexed by
    (field, position in window, window).
    """
    offsets, first_indexes = np.unique(incoming[0], return_index=True)
    new_tokens = incoming[
        :, first_indexes[bounds.searchsorted(offsets, "right") % 2 == 0]
    ]
    new_bounds = np.setxor1d(new_tokens[0], new_tokens[0] + 1, assume_unique=True)
    bounds = np.setxor1d(bounds, new_bounds, assume_unique=True)

    candidates = np.hstack([new_tokens, buffered])
    sort_order = candidates[0].argsort(kind="stable")
    candidates = candidates[:, sort_order]
    is_new = sort_order < new_tokens.shape[1]
    offsets = candidates[0]
    window_indexes = (
        np.flatnonzero(offsets[size:] - offsets[:-size] == size)
        + np.arange(size + 1)[:, None]
    )
    new_window_indexes = window_indexes[:, is_new[window_indexes].any(axis=0)]

    end_indexes = bounds.searchsorted(offsets, "right")
    boundary_distance = np.minimum(
        offsets - bounds[end_indexes - 1], bounds[end_indexes] - 1 - offsets
    )
    return (
        bounds,
        candidates[:, boundary_distance < size],
        candidates[:, new_window_indexes],
    )
