"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions.

1. Compute a MinHash signature over each distinct line's character shingles and split it into LSH
   bands.
2. Bucket the lines that match in a band, and compare each with the bucket's pivot (its most
   frequent line) by exact Jaccard similarity. This connects nearly all variants of a line in time
   linear in their number.
3. Compare the lines that are still not connected to their pivot with the rest of the bucket, so
   every similar pair that shares a bucket ends up connected.
4. Find connected components with union-find and keep the first line of each component.

Lines are identified by the 64-bit hash of their trimmed text.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.components import connected_components, with_component_root
from seqforge.llm.documents import bind_once
from seqforge.llm.membership import with_bloom_filter_match
from seqforge.operators.skew import skew_join, find_hot_keys
from seqforge.session import default_settings
from seqforge.sources.workspace import materialize

# A fixed-width encoding gives random access to shingles without scanning from the line's start.
_ENCODING, _CHAR_BYTES = "UTF-32", 4
# Pre-aggregating the minimum over this many shingles per row saves most of the aggregation work.
# Must be a power of two, so that a shingle's offset can be added to the row's start by bitwise OR.
_SHINGLES_PER_ROW = 16
# Expected number of a line's hashes that fall below its ceiling, per seed.
_HASHES_BELOW_CEILING = 11
# Sentinel value. A collision with it is as unlikely as one between two given 64-bit shingle hashes.
_DIVIDER = 2**63 - 1
# Whole-stage codegen fuses set operations and a join into one large method that is slow to compile.
_NO_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}
_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_ADDED_COLUMNS = ["removed_lines", "n_removed", "n_kept"]


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are similar if their shingle sets have a Jaccard similarity of at least `percent`.

    A pair with similarity s matches in at least one of `bands` bands of `band_size` hashes with
    probability about 1 - (1 - s^band_size)^bands: by default, 98% at 0.8 and 99.9% at 0.9.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 8
    band_size: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and the percentage must lie in (0, 100]."
            )

    def reached(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their `overlap` and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def least_overlap(self, total_size: Column) -> Column:
        """Return the minimum overlap that meets the similarity threshold."""
        return F.ceil(self.percent * total_size / (100 + self.percent))


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove from `text` every line that is directly or transitively similar to an earlier line.

    Lines are split on line feeds and ordered by `doc_id` (nulls first), then by line number. Rows
    that share an id are ordered by a hash of their text; rows with the same id and text count as
    one document and get the same result. Leading and trailing whitespace is ignored, blank lines
    are always kept, and lines shorter than a shingle only match exact duplicates. A null text stays
    null and has no lines.

    All rows and columns are preserved. Adds or replaces `removed_lines` (zero-based line numbers),
    `n_removed` and `n_kept` (the number of remaining non-blank lines).
    """
    lines = _explode_lines(docs)
    signatures = _compute_minhash_signatures(lines, similarity, docs)
    members = _find_bucket_members(signatures)
    candidates = _find_candidate_lines(lines, signatures, members)
    texts = candidates.filter(F.col("line").isNotNull()).select("line_id", "line")
    texts = materialize(
        texts.dropDuplicates(["line_id"]), "line-texts", dictionaries=False
    )
    roots = _find_line_components(members, texts, similarity)

    occurrences = with_component_root(candidates.drop("line"), roots, "line_id", "root")
    first_occurrence = F.min(F.struct("doc_id", "doc_key", "line_no")).alias("first")
    kept_lines = (
        occurrences.groupBy("root")
        .agg(first_occurrence)
        .selectExpr("first.doc_key", "first.line_no AS kept")
    )
    line_numbers = candidates.select("doc_key", "line_no").unionByName(
        kept_lines, allowMissingColumns=True
    )
    removed_numbers = F.sort_array(
        F.array_except(F.collect_list("line_no"), F.collect_list("kept"))
    )
    removals = (
        line_numbers.repartition("doc_key")
        .groupBy("doc_key")
        .agg(removed_numbers.alias("gone"))
    )
    return _remove_lines(docs, removals)


def _doc_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `doc_key`, `line_no`, `line` and `line_id` for each non-blank line."""
    keyed = docs.select("doc_id", _doc_key(docs).alias("doc_key"), "text")
    exploded = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = keyed.select("doc_id", "doc_key", exploded)
    # rtrim scans the whole line, so apply it only to lines with trailing whitespace.
    line = F.col("line")
    whitespace = F.lit(_WHITESPACE_CHARS)
    has_trailing_space = functools.reduce(
        operator.or_, map(line.endswith, _WHITESPACE_CHARS)
    )
    trimmed_line = F.ltrim(
        F.when(has_trailing_space, F.rtrim(line, whitespace)).otherwise(line),
        whitespace,
    )
    trimmed = lines.withColumn("line", trimmed_line).filter(line != "")
    return trimmed.withColumn("line_id", F.xxhash64("line"))


def _compute_minhash_signatures(
    lines: DataFrame, similarity: LineSimilarity, docs: DataFrame | None = None
) -> DataFrame:
    """Return `count`, `first_doc` and the LSH `buckets` (one per band) for each `line_id`.

    Each MinHash value rehashes the shingles with its own seed, so bands match independently even
    when a line has few distinct shingles. Hashing costs far more than shuffling the text, so lines
    are deduplicated first.

    The first pass finds nearly all minima below a ceiling. The rest, mostly from repetitive lines,
    are recomputed without it, so the ceiling never affects a signature. If the source `docs` of
    `lines` are given, the second pass splits only the first document containing each such line.
    """
    distinct_lines = lines.groupBy("line_id").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("first_doc"),
        F.any_value("line").alias("line"),
    )
    first_pass = _compute_partial_signatures(distinct_lines, similarity)
    first_pass = materialize(first_pass, "line-signatures", dictionaries=False)
    complete = first_pass.filter("complete").drop("complete", "found")
    partial = materialize(
        first_pass.filter("NOT complete").drop("buckets"), "partial-signatures"
    )
    if partial.isEmpty():
        return complete
    if docs is not None:
        first_doc_ids = partial.select(F.col("first_doc").alias("doc_id"))
        flagged = with_bloom_filter_match(
            docs.select("doc_id", "text"), first_doc_ids, "doc_id"
        )
        lines = _explode_lines(flagged.filter("maybe"))
    prefiltered = (
        with_bloom_filter_match(lines, partial, "line_id")
        .filter("maybe")
        .select("line_id", "line")
    )
    second_pass = _complete_signatures(
        partial.join(prefiltered.dropDuplicates(["line_id"]), "line_id"), similarity
    )
    return complete.unionByName(
        materialize(second_pass, "late-signatures", dictionaries=False)
    )


def _compute_partial_signatures(
    distinct_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute signatures that are valid only if `complete`: every minimum is below the ceiling.

    A running minimum initialized to a low ceiling rarely updates, and each update is a branch
    misprediction that costs as much as several hashes. For incomplete lines, `found` holds the
    minima indexed by seed, with nulls for the missing ones.
    """
    width = _CHAR_BYTES * similarity.shingle_chars
    stride = _CHAR_BYTES * _SHINGLES_PER_ROW
    # Lines and ceilings are never null. Making them non-nullable removes inner-loop null checks.
    chars = F.coalesce(F.encode("line", _ENCODING), F.lit(b""))
    last_start = F.greatest(F.length("chars") - width + 1, F.lit(1))
    hash_fraction = _HASHES_BELOW_CEILING * _CHAR_BYTES / F.col("last")
    ceiling = F.coalesce(
        ((hash_fraction - 0.5) * 2**32).try_cast("int"), F.lit(2**31 - 1)
    )
    encoded = distinct_lines.withColumn("chars", chars).withColumn("last", last_start)
    chunks = encoded.withColumn("ceiling", ceiling).withColumn(
        "start", F.explode(F.sequence(F.lit(1), "last", F.lit(stride)))
    )
    shingle_cols = [f"shingle_{i}" for i in range(_SHINGLES_PER_ROW)]
    starts = (
        F.expr(f"least(start | {offset}, last)")
        for offset in range(0, stride, _CHAR_BYTES)
    )
    hashes = (F.hash(F.substring("chars", start, width)) for start in starts)
    hashed = chunks.withColumns(dict(zip(shingle_cols, hashes)))

    seeds = range(similarity.bands * similarity.band_size)
    hash_exprs = {
        seed: ", ".join(f"hash({seed}, {name})" for name in shingle_cols)
        for seed in seeds
    }
    min_hashes = hashed.groupBy("line_id").agg(
        *(F.min(name).alias(name) for name in ("count", "first_doc", "ceiling")),
        *(
            F.expr(f"min(least(ceiling, {hash_exprs[seed]})) AS minimum_{seed}")
            for seed in seeds
        ),
    )
    minima = [F.col(f"minimum_{seed}") for seed in seeds]
    is_complete = F.array_max(F.array(*minima)) < F.col("ceiling")
    found_minima = F.array(*(F.nullif(minimum, F.col("ceiling")) for minimum in minima))
    return min_hashes.select(
        "line_id",
        "count",
        "first_doc",
        _lsh_buckets(minima, similarity),
        is_complete.alias("complete"),
        F.when(~is_complete, found_minima).alias("found"),
    )


def _complete_signatures(partial: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Complete signatures by computing the minima missing from `found` over all line shingles."""

    def compute_min_hash(seed: int) -> Column:
        hashes = F.transform("shingles", lambda shingle: F.hash(F.lit(seed), shingle))
        return F.coalesce(F.col("found")[seed], F.array_min(hashes))

    shingled = partial.withColumn(
        "shingles", F.array_distinct(_hash_shingles("line", similarity, F.hash))
    )
    minima = [
        compute_min_hash(seed)
        for seed in range(similarity.bands * similarity.band_size)
    ]
    return shingled.select(
        "line_id", "count", "first_doc", _lsh_buckets(minima, similarity)
    )


def _lsh_buckets(minima: list[Column], similarity: LineSimilarity) -> Column:
    band_hashes = (
        F.xxhash64(F.lit(band), *minima[band :: similarity.bands])
        for band in range(similarity.bands)
    )
    return F.struct(*band_hashes).alias("buckets")


def _hash_shingles(
    text_col: str, similarity: LineSimilarity, hash_func: Callable[[Column], Column]
) -> Column:
    """Apply `hash_func` to every shingle of `text_col`, including duplicates."""
    width = _CHAR_BYTES * similarity.shingle_chars

    def compute_hashes(chars: Column) -> Column:
        last_start = F.greatest(F.length(chars) - width + 1, F.lit(1))
        starts = F.sequence(F.lit(1), last_start, F.lit(_CHAR_BYTES))
        return F.transform(
            starts, lambda start: hash_func(F.substring(chars, start, width))
        )

    return bind_once(F.encode(text_col, _ENCODING), compute_hashes)


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `line_id`, `first_doc`, `band` and `pivot` for lines in multi-line buckets."""
    entries = signatures.selectExpr(
        "posexplode(array(buckets.*)) AS (band, bucket)",
        "line_id",
        "count",
        "first_doc",
    )
    pivot_priority = F.shiftleft("count", 24) + F.pmod("line_id", F.lit(1 << 24))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.max_by("line_id", pivot_priority).alias("pivot")
    )
    shared_buckets = materialize(
        buckets.filter(F.col("count") > 1), "line-buckets", dictionaries=False
    )
    pivots = shared_buckets.drop("count").hint("shuffle_hash")
    hot_keys = find_hot_keys(shared_buckets, ["bucket"])
    prefiltered = (
        with_bloom_filter_match(entries, shared_buckets, "bucket")
        .filter("maybe")
        .drop("maybe", "count")
    )
    members = skew_join(prefiltered, pivots, ["bucket"], ["line_id"], hot=hot_keys)
    return materialize(members.drop("bucket"), "bucket-members", dictionaries=False)


def _find_candidate_lines(
    lines: DataFrame, signatures: DataFrame, members: DataFrame
) -> DataFrame:
    """Return all occurrences of lines that are exact duplicates or share a bucket.

    `line` is null except for lines that will be compared, and then only in their first document.
    """
    bucketed = members.selectExpr("line_id", "first_doc", "true AS compared")
    duplicated = signatures.filter("count > 1").selectExpr(
        "line_id", "first_doc", "false AS compared"
    )
    grouped = bucketed.union(duplicated).groupBy("line_id")
    candidate_ids = grouped.agg(
        *(F.max(name).alias(name) for name in ("compared", "first_doc"))
    )
    hot_keys = find_hot_keys(signatures, ["line_id"])
    flagged = with_bloom_filter_match(lines, members, "line_id")
    occurrences = flagged.withColumn(
        "line", F.when(F.col("maybe"), F.col("line"))
    ).drop("maybe")
    joined = skew_join(
        occurrences,
        candidate_ids.hint("shuffle_hash"),
        ["line_id"],
        ["doc_key", "line_no"],
        hot=hot_keys,
    )
    needs_text = F.col("compared") & F.col("doc_id").eqNullSafe(F.col("first_doc"))
    candidates = joined.withColumn("line", F.when(needs_text, F.col("line")))
    return materialize(
        candidates.drop("compared", "first_doc"), "suspect-lines", dictionaries=False
    )


def _find_line_components(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the connected component roots for the graph of similar lines that share a bucket.

    A pivot has one bucket per band, so one row per line and pivot suffices, with `bands` as a
    bitmask of the bands they share. Two lines with the same pivot share a bucket if their masks
    overlap. Bits are reused beyond 64 bands, which only adds comparisons.
    """
    pair_cols = ["line_id", "pivot"]
    grouped = members.filter(F.col("line_id") != F.col("pivot")).groupBy(*pair_cols)
    pairs = grouped.agg(F.expr("bit_or(shiftleft(1L, band))").alias("bands"))
    pivot_diffs = _compare_with_pivots(pairs, texts, similarity)
    roots = materialize(
        connected_components(pivot_diffs.filter("alike").select(*pair_cols)),
        "line-roots",
    )

    pivot_roots = roots.toDF("pivot", "pivot_root")
    pair_bands = pivot_diffs.select(*pair_cols, "bands")
    with_roots = skew_join(pair_bands, pivot_roots, ["pivot"], ["line_id"], "left")
    is_unmatched = (F.col("root") != F.coalesce("pivot_root", "pivot")).alias("astray")
    with_roots = with_component_root(with_roots, roots, "line_id", "root").select(
        *pair_cols, "bands", "root", is_unmatched
    )
    assignments = materialize(with_roots, "followers")
    extra_edges = _find_non_pivot_links(
        assignments, pivot_diffs.drop("alike", "bands"), similarity
    )
    return connected_components(roots.union(extra_edges))


def _compare_with_pivots(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return `alike`, the line's shingle count `size` and set differences per line and pivot.

    `added` holds the shingles found only in the line, in ascending order, and `lacking` holds those
    found only in the pivot.
    """
    pivots = texts.select(
        F.col("line_id").alias("pivot"), F.col("line").alias("pivot_line")
    )
    with_pivot_text = skew_join(
        materialize(pairs, "line-pairs"), pivots, ["pivot"], ["line_id"]
    )
    shingled = with_pivot_text.join(texts, "line_id").withColumns(
        {
            name: _hash_shingles(name, similarity, F.xxhash64)
            for name in ("line", "pivot_line")
        }
    )
    # A single union yields the line's distinct shingles, the sentinel, then pivot-only shingles.
    with_union = shingled.withColumn(
        "both", F.array_union(F.array_append("line", _DIVIDER), "pivot_line")
    )
    with_diffs = with_union.withColumn(
        "size", F.array_position("both", _DIVIDER) - 1
    ).withColumns(
        {
            "added": F.sort_array(F.array_except("line", "pivot_line")),
            "lacking": F.slice("both", F.col("size").cast("int") + 2, F.size("both")),
        }
    )
    overlap = F.col("size") - F.size("added")
    is_similar = similarity.reached(
        overlap, F.col("size") + overlap + F.size("lacking")
    )
    pivot_diffs = with_diffs.drop("line", "pivot_line", "both").withColumn(
        "alike", is_similar
    )
    return materialize(pivot_diffs, "pivot-distances", dictionaries=False)


def _find_non_pivot_links(
    assignments: DataFrame, pivot_diffs: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return edges between the roots of similar lines in a bucket, if either is unmatched.

    A line is unmatched (`astray`) if it is outside its pivot's component. Two lines differ in
    exactly the shingles where only one of them differs from the pivot, so their small pivot diffs
    give the exact overlap without rereading the text. Two cheaper filters prune most pairs first:
    a size filter (both `added` lists must be long enough) and a prefix filter (sorted lists that
    share n values must share one before their last n - 1).
    """
    pivots = assignments.groupBy("pivot").agg(
        F.count("*").alias("count"),
        F.bit_or(F.when(F.col("astray"), F.col("bands"))).alias("open"),
    )
    unresolved_pivots = materialize(
        pivots.filter("open != 0 AND count > 1"), "unsettled-pivots"
    )
    hot_keys = find_hot_keys(unresolved_pivots, ["pivot"])
    lines = skew_join(
        assignments,
        unresolved_pivots.drop("count"),
        ["pivot"],
        ["line_id"],
        hot=hot_keys,
    )
    prefiltered = (
        with_bloom_filter_match(pivot_diffs, unresolved_pivots, "pivot")
        .filter("maybe")
        .drop("maybe")
    )
    lines = lines.filter("(bands & open) != 0").drop("open").hint("shuffle_hash")
    lines = lines.join(prefiltered, ["line_id", "pivot"])
    lines = materialize(lines, "unsettled-lines", dictionaries=False)
    line_cols = ("line_id", "bands", "root", "size", "added", "lacking")
    unmatched = lines.filter("astray").select(
        "pivot", *(F.col(c).alias(f"stray_{c}") for c in line_cols)
    )

    total_size = F.col("size") + F.col("stray_size")
    added_cols = ("added", "stray_added")
    lacking_cols = ("lacking", "stray_lacking")
    # Lower bound on the overlap, reached when the diffs are disjoint. Each shared entry adds 1.
    base_overlap = F.col("size") - F.size("added") - F.size("stray_lacking")
    max_overlap_without_added = base_overlap + F.least(*map(F.size, lacking_cols))
    min_shared_added = (
        similarity.least_overlap(total_size) - max_overlap_without_added
    ).cast("int")
    prefixes = (
        F.slice(name, 1, F.size(name) - min_shared_added + 1) for name in added_cols
    )
    overlap = (
        base_overlap
        + F.size(F.array_intersect(*added_cols))
        + F.size(F.array_intersect(*lacking_cols))
    )
    is_candidate = (
        F.expr("(bands & stray_bands) != 0")
        & (F.col("root") != F.col("stray_root"))
        & (~F.col("astray") | (F.col("line_id") < F.col("stray_line_id")))
        & (min_shared_added <= F.least(*map(F.size, added_cols)))
    )
    passes_prefix_filter = (min_shared_added <= 0) | F.arrays_overlap(*prefixes)
    is_similar = F.when(passes_prefix_filter, similarity.reached(overlap, total_size))
    pairs = skew_join(lines, unmatched, ["pivot"], ["line_id"], hot=hot_keys)
    edges = (
        pairs.filter(F.when(is_candidate, is_similar))
        .select("root", "stray_root")
        .distinct()
    )
    with default_settings(edges.sparkSession, _NO_CODEGEN_CONF):
        return materialize(edges, "stray-links")


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the lines listed in the `gone` column of `removals` for each document's `doc_key`."""
    docs = docs.drop(*_ADDED_COLUMNS)
    # Temporary columns reuse the output names, which were just dropped and so cannot collide.
    removals = removals.toDF("n_removed", "removed_lines").hint("shuffle_hash")
    joined = docs.withColumn("n_removed", _doc_key(docs)).join(
        removals, "n_removed", "left"
    )
    with_lines = joined.drop("n_removed").withColumn("n_kept", F.split("text", "\n"))
    lines = F.col("n_kept")
    removed_numbers = F.coalesce("removed_lines", F.array().cast("array<int>"))
    kept_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_numbers
    )
    deduped_text = F.array_join(
        F.transform(kept_numbers, lambda line_no: F.get(lines, line_no)), "\n"
    )
    non_blank_count = F.array_size(
        F.filter(lines, lambda line: F.ltrim(line, F.lit(_WHITESPACE_CHARS)) != "")
    )
    return with_lines.withColumns(
        {
            "text": F.when(F.size(removed_numbers) > 0, deduped_text).otherwise(
                F.col("text")
            ),
            "removed_lines": removed_numbers,
            "n_kept": (
                F.coalesce(non_blank_count, F.lit(0)) - F.size(removed_numbers)
            ).cast("long"),
            "n_removed": F.size(removed_numbers).cast("long"),
        }
    )
