"""Partition a corpus into neighbourhoods (blocks) so that every similar pair falls in the same one.

Uses prefix filtering (Chaudhuri et al., 2006). Order all shingles by document frequency, rarest
first. If a set must share m shingles with any similar set, the two share a shingle followed by at
least m - 1 others in both, that is, a shingle in both prefixes. Every shared shingle has a leader,
a representative document that contains it, and each document is linked to the leaders of its prefix
shingles. Similar documents therefore link to the same leader, while documents with no shared prefix
shingle, which are the majority, need no comparison. Boilerplate sorts last and creates no links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqforge.llm.arrays import RaggedArray, mix64, find_runs, iter_text_slices
from seqforge.llm.components import connected_components, with_component_root
from seqforge.llm.documents import SLICE_BYTES
from seqforge.llm.shingles import ShingleSimilarity
from seqforge.session import get_core_count
from seqforge.sources.workspace import materialize

MAX_COMMON_SHINGLES = 1 << 16
COMMON_MIN_DOCS_PER_SLICE = 4
POSTINGS_PER_BUCKET = 1 << 20

# Number of a document's `shingles` with a given document frequency (`holders`) and `leader`.
SHINGLE_COUNTS_TYPE = "struct<holders: bigint, leader: bigint, shingles: bigint>"
_POSTING_DTYPES = {"key": np.uint32, "doc_id": np.int64}
_SHINGLE_COUNT_DTYPES = dict.fromkeys(
    ["doc_id", "holders", "leader", "shingles"], np.int64
)


@dataclass(frozen=True)
class CommonShingles:
    """A bounded lookup table of the most frequent shingles, used to avoid shuffling them.

    It only mitigates skew: the same documents end up linked whichever shingles it contains.
    """

    hashes: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray

    @classmethod
    def find(cls, texts_df: DataFrame, similarity: ShingleSimilarity) -> CommonShingles:
        """Count the shingles that recur within a slice of the corpus and keep the most frequent."""

        def count_frequent_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for hashes, doc_ids in _iter_postings(batches, similarity):
                order = np.argsort(hashes)
                starts, doc_freqs = find_runs(hashes[order])
                is_frequent = doc_freqs >= COMMON_MIN_DOCS_PER_SLICE
                shingles = hashes[order[starts[is_frequent]]].view(np.int64)
                leaders = np.minimum.reduceat(doc_ids[order], starts)[is_frequent]
                yield pa.record_batch(
                    [shingles, doc_freqs[is_frequent], leaders], ["hash", "n", "leader"]
                )

        top_shingles_df = (
            texts_df.mapInArrow(
                count_frequent_shingles, "hash bigint, n bigint, leader bigint"
            )
            .groupBy("hash")
            .agg(F.sum("n").alias("holders"), F.min("leader").alias("leader"))
            .orderBy(F.desc("holders"), "hash")
            .limit(MAX_COMMON_SHINGLES)
        )
        hashes, doc_freqs, leaders = (
            column.to_numpy() for column in top_shingles_df.toArrow().columns
        )
        order = np.argsort(hashes.view(np.uint64))
        return cls(hashes.view(np.uint64)[order], doc_freqs[order], leaders[order])

    def match(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` found in the lookup table, and their positions in it."""
        prefilter = np.zeros(1 << 20, bool)
        prefilter[self.hashes >> 44] = True
        candidates = np.flatnonzero(prefilter[hashes >> 44])
        positions = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]

    def tally(self, shingle_sets: RaggedArray) -> pa.ListArray:
        """Return each set's common shingle counts as a list of `SHINGLE_COUNTS_TYPE` structs."""
        match_indices, positions = self.match(shingle_sets.values)
        row_indices = (
            np.searchsorted(shingle_sets.offsets, match_indices, side="right") - 1
        )
        counts = _aggregate_shingle_counts(
            row_indices, self.holders[positions], self.leaders[positions]
        ).sort_by("doc_id")
        offsets = np.searchsorted(
            counts["doc_id"].to_numpy(), np.arange(len(shingle_sets.offsets))
        )
        fields = {
            name: counts[name].to_numpy() for name in ("holders", "leader", "shingles")
        }
        entries = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)


def find_neighbourhoods(
    texts_df: DataFrame,
    summaries_df: DataFrame,
    common_shingles_bc: Broadcast[CommonShingles],
    similarity: ShingleSimilarity,
) -> DataFrame:
    """Return `doc_id` and `neighbourhood` for the documents that may be part of a similar pair.

    `texts_df` must not contain nulls. For each of its rows, `summaries_df` holds the text's
    `digest`, `n_shingles`, and the counts of its `common` shingles.
    """
    total_shingles = summaries_df.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(
        get_core_count(texts_df.sparkSession),
        math.ceil(total_shingles / POSTINGS_PER_BUCKET),
    )
    counts_df = _count_shared_shingles(
        texts_df, common_shingles_bc, similarity, num_buckets
    ).unionByName(summaries_df.select("doc_id", F.inline("common")))
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    cumulative_df = counts_df.withColumn(
        "from_here_on", F.sum("shingles").over(suffix_window)
    )

    # Duplicate rows are counted once per copy, so the required overlap is summed over copies too.
    min_overlap = F.expr(f"(n_shingles * {similarity.percent} + 99) div 100")
    min_overlap_df = summaries_df.groupBy("doc_id", "digest").agg(
        F.sum(min_overlap).alias("needed")
    )
    prefixes_df = cumulative_df.join(min_overlap_df, "doc_id").filter(
        F.col("from_here_on") >= F.col("needed")
    )
    edges_df = materialize(
        prefixes_df.select("doc_id", "leader").distinct(), "prefix-leaders"
    )
    candidates_df = edges_df.select("doc_id").distinct()
    return with_component_root(
        candidates_df, connected_components(edges_df), "doc_id", "neighbourhood"
    )


def _count_shared_shingles(
    texts_df: DataFrame,
    common_shingles_bc: Broadcast[CommonShingles],
    similarity: ShingleSimilarity,
    num_buckets: int,
) -> DataFrame:
    """Count each document's shared, non-common shingles by document frequency and leader.

    Each shingle is shuffled as its bucket plus a 32-bit key. Collisions only inflate frequencies.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, doc_ids in _iter_postings(batches, similarity):
            common_indices, _ = common_shingles_bc.value.match(hashes)
            hashes = np.delete(hashes, common_indices)
            doc_ids = np.delete(doc_ids, common_indices)
            columns = {"key": hashes.astype(np.uint32), "doc_id": doc_ids}
            yield _pack_by_bucket(columns, hashes >> 32, num_buckets)

    def compute_partial_counts(packed: pa.Table) -> pa.Table:
        keys, doc_ids = _unpack(packed, _POSTING_DTYPES)
        order = np.argsort(keys)
        starts, doc_freqs = find_runs(keys[order])
        doc_ids = doc_ids[order]
        leaders = np.minimum.reduceat(doc_ids, starts)
        is_shared = doc_freqs > 1
        counts = _aggregate_shingle_counts(
            doc_ids[np.repeat(is_shared, doc_freqs)],
            np.repeat(doc_freqs[is_shared], doc_freqs[is_shared]),
            np.repeat(leaders[is_shared], doc_freqs[is_shared]),
        )
        columns = {name: counts[name].to_numpy() for name in _SHINGLE_COUNT_DTYPES}
        return pa.table(
            _pack_by_bucket(
                columns, mix64(columns["doc_id"].view(np.uint64)), num_buckets
            )
        )

    def merge_partial_counts(packed: pa.Table) -> pa.Table:
        return _aggregate_shingle_counts(*_unpack(packed, _SHINGLE_COUNT_DTYPES))

    return (
        texts_df.mapInArrow(emit_postings, _packed_bucket_schema(_POSTING_DTYPES))
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            compute_partial_counts, _packed_bucket_schema(_SHINGLE_COUNT_DTYPES)
        )
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            merge_partial_counts,
            ", ".join(f"{name} bigint" for name in _SHINGLE_COUNT_DTYPES),
        )
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of shingle hashes and document ids, one pair per text slice."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            shingle_sets = similarity.sets(batch["text"][row_slice])
            yield shingle_sets.values, np.repeat(
                batch["doc_id"][row_slice].to_numpy(), shingle_sets.sizes
            )


def _aggregate_shingle_counts(
    doc_ids: np.ndarray,
    doc_freqs: np.ndarray,
    leaders: np.ndarray,
    counts: np.ndarray | None = None,
) -> pa.Table:
    counts = np.ones(len(doc_ids), np.int64) if counts is None else counts
    *key_cols, count_col = _SHINGLE_COUNT_DTYPES
    grouped = pa.table(
        [doc_ids, doc_freqs, leaders, counts], list(_SHINGLE_COUNT_DTYPES)
    ).group_by(key_cols, False)
    summed = grouped.aggregate([(count_col, "sum")])
    return summed.select([*key_cols, f"{count_col}_sum"]).rename_columns(
        list(_SHINGLE_COUNT_DTYPES)
    )


def _packed_bucket_schema(dtypes: Mapping[str, type]) -> str:
    return "bucket int, " + ", ".join(f"{name} binary" for name in dtypes)


def _pack_by_bucket(
    columns: Mapping[str, np.ndarray], hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack columns into one compressed row per bucket, far cheaper to shuffle than single rows."""
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, sizes = find_runs(bucket_ids[order])
    packed = {"bucket": bucket_ids[order[starts]].astype(np.int32)}
    compress = zstandard.ZstdCompressor(level=1).compress
    for name, values in columns.items():
        chunks = RaggedArray.from_sizes(values[order], sizes).rows()
        packed[name] = pa.array(map(compress, chunks), pa.binary())
    return pa.record_batch(packed)


def _unpack(packed: pa.Table, dtypes: Mapping[str, type]) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        np.frombuffer(b"".join(map(decompress, packed[name].to_pylist())), dtype)
        for name, dtype in dtypes.items()
    ]
