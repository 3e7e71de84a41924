"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are grouped into an equivalence class, represented by its smallest id.
2. `neighbourhoods` prunes documents that cannot have a match and groups the remaining candidates.
3. `tiles` compares each group using size bands, bitmap signatures and sorted-array intersection.

No step samples or truncates the data. The only approximation is that shingles are compared by their
64-bit hashes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.components import connected_components, with_component_root
from seqforge.llm.documents import (
    select_id_and_text,
    broadcast_model,
    with_text_columns,
)
from seqforge.llm.membership import with_bloom_filter_match
from seqforge.llm.neighbourhoods import (
    SHINGLE_COUNTS_TYPE,
    CommonShingles,
    find_neighbourhoods,
)
from seqforge.llm.shingles import ShingleSimilarity
from seqforge.llm.tiles import Tiling
from seqforge.operators.skew import skew_join, find_hot_keys
from seqforge.sources.workspace import materialize


class JaccardJoin:
    """Prepares a similarity self-join of `docs` and exposes the results through its methods.

    The similarity threshold is inclusive. Rows with a null id never match, nor do null or blank
    texts, which have no shingles. Rows that share an id are compared separately, and the id gets
    the matches of all of them. Other columns are ignored, and empty input yields empty output.
    `slice_places` limits how many documents a task compares at once; it never affects the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: ShingleSimilarity = ShingleSimilarity(),
        slice_places: int = 1_024,
    ) -> None:
        texts = select_id_and_text(docs)
        texts_with_id = texts.filter(F.col("doc_id").isNotNull())
        common_shingles = broadcast_model(
            docs.sparkSession, CommonShingles.find(texts_with_id, similarity)
        )

        def summarize(batch: pa.Array) -> dict:
            shingle_sets = similarity.sets(batch)
            return {
                "n_shingles": shingle_sets.sizes,
                "common": common_shingles.value.tally(shingle_sets),
            }

        schema = f"n_shingles bigint, common array<{SHINGLE_COUNTS_TYPE}>"
        summaries = with_text_columns(
            texts.withColumn("digest", _text_digest()), schema, summarize
        )
        self._summaries = materialize(summaries.drop("text"), "shingle-summaries")
        self._linkable = self._summaries.filter("doc_id IS NOT NULL AND n_shingles > 0")
        classes = self._linkable.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("count")
        )
        self._classes = materialize(classes, "text-classes")
        neighbourhoods = find_neighbourhoods(
            texts_with_id, self._linkable, common_shingles, similarity
        )
        self._members = _members(texts_with_id, self._classes, neighbourhoods)
        self._tiling = Tiling(similarity, slice_places)

    def copies(self) -> DataFrame:
        """Return `doc_id` and `representative` for each exact duplicate of a smaller id's text."""
        duplicated = self._classes.filter(F.col("count") > 1)
        representatives = duplicated.select(
            "digest", F.col("doc_id").alias("representative")
        )
        doc_digests = self._linkable.select("doc_id", "digest")
        hot_keys = find_hot_keys(duplicated, ["digest"])
        joined = skew_join(
            doc_digests, representatives, ["digest"], ["doc_id"], hot=hot_keys
        )
        return joined.filter("doc_id != representative").select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return `doc_a`, `doc_b` (the larger id) and `jaccard` for all matching representatives.

        A cluster of near-duplicates has quadratically many pairs; `components` does not need to
        enumerate them all.
        """
        return self._tiling.all_links(self._members)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id) per row."""
        cells = self._tiling.cells(self._members)
        edges = self._tiling.first_links(self._members, cells).drop("jaccard")
        roots = connected_components(edges.union(self.copies()))

        split_groups = cells.filter(F.col("slices") > 1).select("neighbourhood")
        if not split_groups.isEmpty():
            split_members = self._members.join(
                split_groups, "neighbourhood", "left_semi"
            )
            split_members = materialize(
                with_component_root(split_members, roots, "doc_id", "component"),
                "crowded",
            )
            edges = self._tiling.remaining_links(split_members).drop("jaccard")
            roots = connected_components(roots.union(edges))
        shingle_counts = self._summaries.select("doc_id", "n_shingles")
        return with_component_root(shingle_counts, roots, "doc_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the rows with the smallest id in each connected component, preserving all columns.

    Rows with the same id and text are deduplicated. All other rows without a match are kept.
    """
    components = JaccardJoin(docs, similarity).components()
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16)


def _members(
    texts: DataFrame, classes: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return the representatives that share a neighbourhood with another, joined to their texts."""
    candidates = materialize(
        classes.drop("count").join(neighbourhoods, "doc_id"), "candidates"
    )
    join_keys = ["neighbourhood"]
    shared_groups = candidates.groupBy(*join_keys).count().filter(F.col("count") > 1)
    hot_keys = find_hot_keys(shared_groups, join_keys)
    member_keys = skew_join(
        candidates,
        shared_groups.select(*join_keys),
        join_keys,
        ["doc_id"],
        hot=hot_keys,
    )
    flagged = with_bloom_filter_match(texts, candidates, "doc_id")
    prefiltered = (
        flagged.filter("maybe").drop("maybe").withColumn("digest", _text_digest())
    )
    members = prefiltered.dropDuplicates(["doc_id", "digest"]).join(
        member_keys, ["doc_id", "digest"]
    )
    return materialize(members.drop("digest"), "members")
