"""NumPy views of Arrow text columns, for the vectorized kernels that run on executors."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_ids(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        values = np.fromiter(itertools.chain.from_iterable(rows), np.int32)
        return cls.from_sizes(values, [len(row) for row in rows])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        ]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the integer `weights` by row. `weights` has one entry per value."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.offsets]
        )

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return RaggedArray.from_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def regroup(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate rows `group_offsets[i]:group_offsets[i + 1]` into output row `i`."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def arrow_to_ragged_bytes(column: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of a string or binary column that has no nulls."""
    binary = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return RaggedArray(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_bytes_to_arrow(data: RaggedArray, arrow_type: pa.DataType) -> pa.Array:
    """Convert rows of bytes to an Arrow `large_string` or `large_binary` array."""
    buffers = [None, pa.py_buffer(data.offsets), pa.py_buffer(data.values)]
    return pa.Array.from_buffers(arrow_type, len(data.offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Split a column into slices of whole texts, about `slice_bytes` each, to bound kernel memory."""
    starts, counts = find_runs(arrow_to_ragged_bytes(texts).offsets[:-1] // slice_bytes)
    return map(slice, starts.tolist(), (starts + counts).tolist())


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash of each word in each text, splitting on ASCII whitespace."""
    data = arrow_to_ragged_bytes(texts)
    in_word = ~is_ascii_whitespace(data.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[data.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Read each word in 8-byte chunks; the left shift discards bytes past the end of the word.
    padded = np.concatenate([data.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(in_word), "<u8", padded, strides=(1,))
    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).astype(np.uint64)
    chunks = uint64_view[np.repeat(starts, n_chunks) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        mix64(chunks + GOLDEN_RATIO_64 * remaining), np.cumsum(n_chunks) - n_chunks
    )
    return RaggedArray(hashes, np.searchsorted(starts, data.offsets))
