"""Word shingle sets represented as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqforge.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    concat_ranges,
    hash_words,
)


@dataclass(frozen=True)
class ShingleSimilarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must lie in (0, 100]."
            )

    def reached(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether set pairs with this overlap and sum of sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingle hashes in ascending order, after ASCII lowercasing.

        A text shorter than `shingle_words` yields one shingle, and a text with no words yields none.
        """
        words = hash_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words.values) + padding * (len(texts) + 1), np.uint64)
        padded[concat_ranges(starts, words.sizes)] = words.values
        window_hashes = padded[: len(padded) - padding].copy()
        for offset in range(1, self.shingle_words):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[offset : offset + len(window_hashes)]

        counts = np.maximum(words.sizes - padding, words.sizes > 0)
        shingles = RaggedArray.from_sizes(
            mix64(window_hashes[concat_ranges(starts, counts)]), counts
        )
        for row in shingles.rows():
            row.sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        return RaggedArray.from_sizes(
            shingles.values[is_first[:-1]], shingles.sums(is_first[:-1])
        )
