"""Set-similarity join over shingle sets, using size-banded tiles and a bitmap filter.

Similar sets have similar sizes, so each neighbourhood is partitioned into size bands, and matches
can only occur in the same or adjacent bands. Large bands are split into slices of bounded size, and
a tile is a small group of slices compared by one task. Within a tile, each set is hashed to a
bitmap in which every shingle flips one bit. The Hamming distance between two bitmaps never exceeds
the size of the sets' symmetric difference, so a popcount gives an upper bound on the overlap
(Sandes et al., 2020). Only pairs that pass this filter have their sorted arrays intersected.

The `members_df` inputs have the columns `neighbourhood`, `doc_id`, `n_shingles` and `text`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.llm.arrays import iter_text_slices
from seqforge.llm.documents import SLICE_BYTES
from seqforge.llm.shingles import ShingleSimilarity
from seqforge.operators.skew import skew_join, find_hot_keys
from seqforge.sources.workspace import materialize

BITS_PER_SHINGLE = 4
# A set with at most this many shingles occupies one slot in a slice; larger sets occupy several.
SHINGLES_PER_SLOT = 512

_LINK_ARROW_SCHEMA = pa.schema(
    {"doc_a": pa.int64(), "doc_b": pa.int64(), "jaccard": pa.float64()}
)
_LINK_SCHEMA = "doc_a bigint, doc_b bigint, jaccard double"


@dataclass(frozen=True)
class Tiling:
    """Assigns documents to tiles and compares them, with about `slice_places` slots per slice."""

    similarity: ShingleSimilarity
    slice_places: int

    def cells(self, members_df: DataFrame) -> DataFrame:
        """Materialize one row per neighbourhood, `band` and `part`, with its number of `slices`."""
        grouped = self._banded(members_df).groupBy(
            "neighbourhood", "band", "part", "cell"
        )
        n_slices = F.ceil(F.sum(self._places()) / self.slice_places).alias("slices")
        return materialize(grouped.agg(n_slices, F.count("*").alias("count")), "cells")

    def first_links(self, members_df: DataFrame, cells_df: DataFrame) -> DataFrame:
        """Find initial links, using a number of tiles that is linear in the number of members.

        The slices of a band form a binary tree whose root is a child of the next lower band's root,
        and each tile contains a slice and its children. For single-slice bands this covers all
        pairs. In larger bands it connects most of each duplicate cluster, so `remaining_links` can
        skip those pairs.
        """
        prev_band = F.lag("band").over(
            Window.partitionBy("neighbourhood").orderBy("band")
        )
        layout_df = cells_df.select(
            "cell", "slices", (prev_band == F.col("band") - 1).alias("has_lower")
        )
        sliced_df = self._sliced(members_df, layout_df, cells_df)
        band, slice_idx = F.col("band"), F.col("slice")
        parent_tile = F.when(
            slice_idx > 0,
            F.xxhash64("neighbourhood", band, F.shiftright(slice_idx - 1, 1)),
        )
        parent_tile = parent_tile.when(
            F.col("has_lower"), F.xxhash64("neighbourhood", band - 1, slice_idx)
        )
        tile_keys = F.array(F.xxhash64("neighbourhood", band, slice_idx), parent_tile)
        tiled_df = sliced_df.select(
            F.explode(F.array_compact(tile_keys)).alias("tile"),
            F.lit(None).cast("long").alias("side"),
            F.col("doc_id").alias("component"),
            "doc_id",
            "n_shingles",
            "text",
        )
        return self._compare(tiled_df, spanning=True)

    def remaining_links(self, members_df: DataFrame) -> DataFrame:
        """Find the remaining links between components, given each member's current `component`.

        Large components get dedicated slices, which are never paired within the same component.
        """
        sizes_df = members_df.groupBy("component").agg(
            F.sum(self._places()).alias("count")
        )
        large_components_df = materialize(
            sizes_df.filter(2 * F.col("count") > self.slice_places), "large-groups"
        )
        parts_df = large_components_df.select(
            "component", F.col("component").alias("part")
        )
        hot_keys = find_hot_keys(large_components_df, ["component"])
        with_parts_df = skew_join(
            members_df, parts_df, ["component"], ["doc_id"], "left", hot_keys
        )
        return self._compare(self._all_tiles(with_parts_df), spanning=True)

    def all_links(self, members_df: DataFrame) -> DataFrame:
        """Return every similar pair exactly once."""
        singletons_df = members_df.withColumn("component", F.col("doc_id"))
        return self._compare(self._all_tiles(singletons_df), spanning=False)

    def _all_tiles(self, members_df: DataFrame) -> DataFrame:
        """Build a tile per slice pair in the same or adjacent bands, unless both share a `part`."""
        cells_df = self.cells(members_df)
        adjacent_cells_df = cells_df.select(
            "neighbourhood",
            F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"),
            *(
                F.col(name).alias(f"other_{name}")
                for name in ("part", "cell", "slices")
            ),
        )
        layout_df = (
            cells_df.join(adjacent_cells_df, ["neighbourhood", "band"])
            .filter(F.coalesce(F.col("part") != F.col("other_part"), F.lit(True)))
            .select("cell", "slices", "other_cell", "other_slices")
        )
        other_slices = F.sequence(F.lit(0).cast("long"), F.col("other_slices") - 1)
        sliced_df = self._sliced(members_df, layout_df, cells_df).withColumn(
            "other", F.explode(other_slices)
        )
        slice_key = F.xxhash64("cell", "slice")
        other_key = F.xxhash64("other_cell", "other")
        return sliced_df.select(
            F.struct(
                F.least(slice_key, other_key), F.greatest(slice_key, other_key)
            ).alias("tile"),
            F.when(slice_key != other_key, slice_key).alias("side"),
            "component",
            "doc_id",
            "n_shingles",
            "text",
        )

    def _banded(self, members_df: DataFrame) -> DataFrame:
        # Bands are slightly wider than needed, so rounding cannot put a pair two bands apart.
        band = F.floor(F.log(101 / self.similarity.percent, "n_shingles"))
        part = (
            F.col("part") if "part" in members_df.columns else F.lit(None).cast("long")
        )
        banded_df = members_df.withColumns({"band": band, "part": part})
        return banded_df.withColumn("cell", F.xxhash64("neighbourhood", "band", "part"))

    def _sliced(
        self, members_df: DataFrame, layout_df: DataFrame, cells_df: DataFrame
    ) -> DataFrame:
        hot_keys = find_hot_keys(cells_df, ["cell"])
        joined_df = skew_join(
            self._banded(members_df), layout_df, ["cell"], ["doc_id"], hot=hot_keys
        )
        return joined_df.withColumn(
            "slice", F.pmod(F.xxhash64("doc_id", "text"), "slices")
        )

    @staticmethod
    def _places() -> Column:
        return F.ceil(F.col("n_shingles") / SHINGLES_PER_SLOT)

    def _compare(self, tiled_df: DataFrame, spanning: bool) -> DataFrame:
        """Compare the rows within each `tile`, skipping pairs with the same non-null `side`."""
        similarity = self.similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
            texts = tile["text"].combine_chunks()
            doc_ids = tile["doc_id"].to_pylist()
            batches = (
                similarity.sets(texts[rows])
                for rows in iter_text_slices(texts, SLICE_BYTES)
            )
            shingle_sets = [row for batch in batches for row in batch.rows()]
            sides = (
                np.arange(len(tile))
                if tile["side"].null_count
                else tile["side"].to_numpy()
            )
            components = tile["component"].to_numpy().copy()
            links = [
                {
                    "doc_a": min(doc_ids[a], doc_ids[b]),
                    "doc_b": max(doc_ids[a], doc_ids[b]),
                    "jaccard": jaccard,
                }
                for a, b, jaccard in find_similar_pairs(
                    shingle_sets, sides, components, similarity, spanning
                )
            ]
            return pa.Table.from_pylist(links, _LINK_ARROW_SCHEMA)

        return tiled_df.groupBy("tile").applyInArrow(compare_tile, _LINK_SCHEMA)


def build_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words sized for the largest set."""
    n_bits = 64 * -(-BITS_PER_SHINGLE * max(map(len, shingle_sets)) // 64)
    flip_counts = (
        np.bincount((row % np.uint64(n_bits)).view(np.int64), minlength=n_bits)
        for row in shingle_sets
    )
    return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)


def find_similar_pairs(
    shingle_sets: list[np.ndarray],
    sides: np.ndarray,
    components: np.ndarray,
    similarity: ShingleSimilarity,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield `(i, j, jaccard)` for similar sets from different sides and components.

    `shingle_sets` must be sorted by ascending size. With `spanning`, each match merges its two
    `components` in place, so each duplicate costs only one intersection.
    """
    sizes = np.array([len(row) for row in shingle_sets])
    signatures = build_bitmaps(shingle_sets)
    first_candidate = np.searchsorted(100 * sizes, similarity.percent * sizes)
    for i, shingles in enumerate(shingle_sets):
        candidates = np.arange(first_candidate[i], i)
        candidates = candidates[
            (sides[candidates] != sides[i]) & (components[candidates] != components[i])
        ]
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[i]
        ).sum(1, dtype=np.int64)
        size_sums = sizes[candidates] + sizes[i]
        passes_filter = similarity.reached(
            (size_sums - hamming_distances) // 2, size_sums
        )
        candidates = candidates[passes_filter][
            np.argsort(hamming_distances[passes_filter], kind="stable")
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            nearest = shingles.take(
                np.searchsorted(shingles, shingle_sets[j]), mode="clip"
            )
            overlap = np.count_nonzero(nearest == shingle_sets[j])
            size_sum = sizes[i] + sizes[j]
            if similarity.reached(overlap, size_sum):
                yield i, j, overlap / (size_sum - overlap)
                if spanning:
                    components[components == components[i]] = components[j]
                    candidates = candidates[components[candidates] != components[i]]
