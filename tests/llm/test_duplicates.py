"""Test connected components, the Jaccard join and line deduplication against brute force."""

import itertools
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqforge.llm import line_dedup, queries
from seqforge.llm.components import connected_components
from seqforge.llm.jaccard_join import JaccardJoin
from seqforge.llm.line_dedup import LineSimilarity, dedup_lines
from seqforge.llm.shingles import ShingleSimilarity
from seqforge.llm.tiles import build_bitmaps
from tests.llm.corpora import (
    SALTED_JOIN_CONF,
    make_documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    normalize_row_order,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, settings


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def word_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def char_shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def find_similar_pairs(keyed_sets):
    for (a, x), (b, y) in itertools.combinations(keyed_sets, 2):
        if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)):
            overlap = len(x & y)
            if 5 * overlap >= 4 * (len(x) + len(y) - overlap):
                yield a, b, overlap / (len(x) + len(y) - overlap)


def removed_lines(rows):
    """Map each distinct `(doc_id, text)` to the line numbers removed by brute-force deduplication."""
    docs = sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is not None, doc[0] or 0)
    )
    occurrences = [
        (doc, line_no, line.strip(" \t\x0b\x0c\r"))
        for doc in docs
        for line_no, line in enumerate((doc[1] or "").split("\n"))
    ]
    shingle_sets = {line: char_shingles(line) for _, _, line in occurrences if line}
    roots = find_component_roots(
        shingle_sets, (pair[:2] for pair in find_similar_pairs(shingle_sets.items()))
    )
    removed, seen = {doc: [] for doc in docs}, set()
    for doc, line_no, line in occurrences:
        if line and roots[line] in seen:
            removed[doc].append(line_no)
        seen.add(roots.get(line))
    return removed


def make_near_duplicate_rows():
    """Return a large near-threshold cluster, a transitive chain, pairs at exactly 0.8 and shared boilerplate."""
    base = generate_text(150, "base")
    passage = generate_text(90, "passage")
    chain_words = generate_text(400, "chain").split()
    texts = [replace_random_words(base, 1 + n % 4, n) for n in range(60)] + [
        base.upper()
    ] * 12
    texts += [" ".join(chain_words[: round(60 * 1.2**step)]) for step in range(10)]
    texts += [f"{passage} {generate_text(2 * n, n)}" for n in range(25)]
    boundary_words = generate_text(54, "tie").split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("options", [{}, SALTED_JOIN_CONF], ids=["plain", "salted"])
def test_connected_components_on_path_star_and_self_loop(spark, options):
    path = random.Random(3).sample(range(1_000), 8 if options else 60)
    star = [(5_000, leaf) for leaf in range(2_000, 2_040)]
    edges = [*itertools.pairwise(path), *star, (7_000, 7_000)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    with settings(spark, options):
        edges_df = spark.createDataFrame(
            [*edges, *edges[:5], (1, None)], "a long, b long"
        )
        actual = connected_components(edges_df.coalesce(2)).collect()
    assert normalize_row_order(actual) == normalize_row_order(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@given(st.lists(st.text("aAbéÉ\x00 \n\x1c", max_size=40), min_size=2, max_size=2))
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    first, second = ShingleSimilarity().sets(pa.array(texts)).rows()
    x, y = map(word_shingles, texts)
    assert (len(first), len(second)) == (len(x), len(y))
    assert len(np.intersect1d(first, second)) == len(x & y)


@given(st.lists(st.sets(st.integers(0, 2_000), min_size=1), min_size=2, max_size=2))
def test_bitmap_hamming_distance_is_at_most_symmetric_difference(sets):
    first, second = build_bitmaps(
        [np.array(sorted(values), np.uint64) for values in sets]
    )
    assert np.bitwise_count(first ^ second).sum() <= len(sets[0] ^ sets[1])


@pytest.mark.parametrize(
    ("places", "options"), [(1_024, {}), (6, SALTED_JOIN_CONF)], ids=["whole", "sliced"]
)
def test_jaccard_join_matches_brute_force(spark, places, options):
    rows = make_near_duplicate_rows()
    shingle_sets = [(row[0], word_shingles(row[1])) for row in rows]
    keyed_sets = [entry for entry in shingle_sets if entry[0] is not None]
    roots = find_component_roots(
        dict(keyed_sets), (pair[:2] for pair in find_similar_pairs(keyed_sets))
    )
    min_id_by_text = {}
    for doc_id, text in sorted(
        row[:2] for row in rows if row[0] is not None and row[1]
    ):
        min_id_by_text.setdefault(text, doc_id)
    representatives = sorted(
        (doc_id, word_shingles(text)) for text, doc_id in min_id_by_text.items()
    )

    with settings(spark, options):
        docs_df = with_conflicting_columns(
            make_documents(spark, rows), "digest", "n_shingles", "component_id"
        )
        join = JaccardJoin(docs_df, slice_places=places)
        components = join.components().collect()
        pairs = join.pairs().collect()
    assert normalize_row_order(components) == normalize_row_order(
        (i, len(shingles), roots.get(i)) for i, shingles in shingle_sets
    )
    assert normalize_row_order(pairs) == normalize_row_order(
        find_similar_pairs(representatives)
    )
    assert any(pair.jaccard == 0.8 for pair in pairs)


def test_jaccard_components_query_matches_reference_sql(spark, medium_tables):
    expected = run_sql(queries.JACCARD_COMPONENTS_SQL, medium_tables)
    assert_same_rows(queries.jaccard_components(spark, medium_tables), expected)


def test_jaccard_join_handles_empty_input(spark):
    assert JaccardJoin(make_documents(spark, [])).components().collect() == []


def test_line_dedup_removes_exact_and_near_duplicates(spark):
    line = "The quick brown fox jumps over the lazy dog, and then it runs far away into the woods"
    rows = [
        (2, f"{line}!\n\nOwn line\n Own line\r\nshort"),
        (1, f"{line}.\n\nshort"),
        (3, "short\nshort"),
        (4, "shorts\n"),
        (5, None),
    ]
    result_df = dedup_lines(make_documents(spark, rows))
    assert normalize_row_order(
        result_df.select("doc_id", "text", "removed_lines", "n_kept").collect()
    ) == [
        (1, f"{line}.\n\nshort", [], 2),
        (2, "\nOwn line", [0, 3, 4], 1),
        (3, "", [0, 1], 0),
        (4, "shorts\n", [], 1),
        (5, None, [], 0),
    ]


def test_line_dedup_matches_brute_force_when_most_variants_are_far_from_pivot(spark):
    base = generate_text(45, "base")
    chain = list(
        itertools.accumulate(
            range(12), lambda text, n: replace_random_words(text, 1, n), initial=base
        )
    )
    variants = [
        *chain,
        *(replace_random_words(base, 1 + n % 4, -n) for n in range(40)),
        base,
        base,
    ]
    rows = [
        (n, f"Menu\n{line}\n{generate_text(9, n)}", "en")
        for n, line in enumerate(variants[::-1])
    ]
    rows += make_edge_case_rows()
    removed_by_doc = removed_lines(rows)

    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "line", "doc_key", "gone", "n_removed", "n_kept"
    )
    with settings(spark, SALTED_JOIN_CONF):
        result = dedup_lines(docs_df, LineSimilarity(bands=8, band_size=1)).collect()
    expected = []
    for doc_id, text, _ in rows:
        removed, lines = removed_by_doc[doc_id, text], enumerate(
            (text or "").split("\n")
        )
        deduped_text = "\n".join(
            line for line_no, line in lines if line_no not in removed
        )
        expected.append((doc_id, text and deduped_text, removed))
    assert normalize_row_order(
        (r.doc_id, r.text, r.removed_lines) for r in result
    ) == normalize_row_order(expected)
    assert {(row.line, row.doc_key, row["odd.name"]) for row in result} == {
        ("extra",) * 3
    }


def test_line_dedup_matches_brute_force_when_many_lines_share_only_a_prefix(spark):
    passage = generate_text(70, "passage")
    lines = [f"{passage} {generate_text(14 + n % 9, n)}" for n in range(150)]
    lines += [
        f"{line} {generate_text(6 + 2 * n, -n - 1)}"
        for n, line in enumerate(lines[:14])
    ]
    lines += [replace_random_words(line, 2, n) for n, line in enumerate(lines[20:26])]
    rows = list(enumerate(lines))
    expected = {
        doc_id for (doc_id, _), removed in removed_lines(rows).items() if removed
    }
    result_df = dedup_lines(
        make_documents(spark, rows), LineSimilarity(bands=8, band_size=1)
    )
    assert {
        row.doc_id for row in result_df.filter("n_removed > 0").collect()
    } == expected
    assert {150, 155, 164} <= expected and 163 not in expected


def test_default_lsh_bands_have_high_recall_just_above_threshold(spark):
    candidate_pairs = (
        (generate_text(30, n), replace_random_words(generate_text(30, n), 1 + n % 2, n))
        for n in range(1_500)
    )
    pairs = [
        pair
        for pair in candidate_pairs
        for _, _, jaccard in find_similar_pairs(enumerate(map(char_shingles, pair)))
        if jaccard < 0.85
    ]
    result_df = dedup_lines(
        make_documents(spark, list(enumerate(map("\n".join, pairs))))
    )
    assert result_df.filter("n_removed = 1").count() >= 0.97 * len(pairs) > 100


def make_pairs_with_few_shingles():
    """Yield 1,000 pairs of similar synthetic lines per category, built from random characters."""
    rng = random.Random(5)
    letters = string.ascii_letters
    emojis = [chr(code_point) for code_point in range(0x1F600, 0x1F640)]

    def random_string(length, alphabet=letters):
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(1_000):
        for length in (12, 17, 22, 27, 32, 35):
            line = random_string(length)
            yield f"{length} characters", line, line[: -((length - 7) // 5)]
        line = random_string(15)
        pattern = random_string(9)
        yield "wide characters", line, line + random_string(2, emojis)
        yield "repetitive", pattern * 30, pattern * 40


def test_default_lsh_bands_have_high_recall_on_short_or_repetitive_lines(spark):
    pairs = list(make_pairs_with_few_shingles())
    assert all(
        any(find_similar_pairs(enumerate(map(char_shingles, pair))))
        for _, *pair in pairs
    )
    rows = [(doc_id, "\n".join(pair)) for doc_id, (_, *pair) in enumerate(pairs)]
    result = dedup_lines(make_documents(spark, rows)).filter("n_removed = 1").collect()
    match_counts = Counter(pairs[row.doc_id][0] for row in result)
    assert min(match_counts[category] for category, *_ in pairs) >= 970, sorted(
        match_counts.items()
    )


def test_line_dedup_query_has_high_recall_and_no_false_positives(spark, small_tables):
    removed_by_doc = removed_lines(
        [(doc["doc_id"], doc["text"]) for doc in read_table_rows(small_tables)]
    )
    expected = {
        (doc[0], line_no)
        for doc, line_nos in removed_by_doc.items()
        for line_no in line_nos
    }
    result = queries.deduplicated_lines(spark, small_tables).collect()
    actual = {(row.doc_id, line_no) for row in result for line_no in row.removed_lines}
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_duplicate_lines_are_shingled_once(spark, monkeypatch):
    encode_calls = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counting_encode(line):
        encode_calls.add(1)
        return line.encode("utf-32-be")

    rows = [
        (doc_id, f"{generate_text(30, 'shared')}\n{generate_text(9, doc_id)}")
        for doc_id in range(3, 43)
    ]
    lines_df = line_dedup._explode_lines(make_documents(spark, rows))
    monkeypatch.setattr(F, "encode", lambda column, _: counting_encode(column))
    signatures = line_dedup._compute_minhash_signatures(
        lines_df, LineSimilarity()
    ).collect()
    actual = sorted((row["count"], row.first_doc) for row in signatures)
    assert actual == [*((1, doc_id) for doc_id in range(3, 43)), (40, 3)]
    assert encode_calls.value == 41


@pytest.mark.parametrize(
    "similarity", [LineSimilarity(), LineSimilarity(3, bands=1, band_size=1)]
)
def test_signatures_match_naive_minhash(spark, similarity):
    # Synthetic words, some repeated so often that their MinHash values exceed the hash cutoff.
    texts = [
        f"{generate_text(1 + n % 30, n, 'ru')} " * repeats
        for n in range(60)
        for repeats in (1, 4, 90)
    ]
    lines_df = line_dedup._explode_lines(
        make_documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    shingle_size = similarity.shingle_chars
    num_bands = similarity.bands
    shingles = {
        (row.line_id, row.line[start : start + shingle_size].encode("utf-32-be"))
        for row in lines_df.collect()
        for start in range(max(len(row.line) - shingle_size + 1, 1))
    }
    seeds = range(num_bands * similarity.band_size)
    minhashes = [F.min(F.hash(F.lit(seed), F.hash("shingle"))) for seed in seeds]
    buckets = F.struct(
        *(
            F.xxhash64(F.lit(band), *minhashes[band::num_bands])
            for band in range(num_bands)
        )
    )
    shingles_by_line = spark.createDataFrame(
        list(shingles), "line_id long, shingle binary"
    ).groupBy("line_id")
    counts_df = lines_df.groupBy("line_id").agg(F.count("*"), F.min("doc_id"))
    expected = counts_df.join(shingles_by_line.agg(buckets), "line_id").collect()
    assert sorted(
        line_dedup._compute_minhash_signatures(lines_df, similarity).collect()
    ) == sorted(expected)


def test_hash_cutoff_defers_only_repetitive_lines_to_second_pass(spark):
    rows = [(n, 1, n, generate_text(1 + n, n)) for n in range(100)] + [
        (100, 1, 100, "la li lu " * 500)
    ]
    distinct_lines_df = spark.createDataFrame(
        rows, "line_id long, count long, first_doc long, line string"
    )
    partial_signatures = line_dedup._compute_partial_signatures(
        distinct_lines_df, LineSimilarity()
    ).collect()
    assert [row.line_id for row in partial_signatures if not row.complete] == [100]
    assert all(
        row.found is None if row.complete else None in row.found
        for row in partial_signatures
    )


def test_second_pass_splits_only_first_document_containing_repetitive_line(
    spark, monkeypatch
):
    split_calls = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def counting_split(text):
        split_calls.add(1)
        return text.split("\n")

    rows = [(doc_id, generate_text(9, doc_id)) for doc_id in range(40)]
    rows += [
        (40, "la li lu " * 500),
        (41, "la li lu " * 500),
        (None, "do re mi " * 500),
    ]
    docs_df = make_documents(spark, rows)
    monkeypatch.setattr(F, "split", lambda column, _: counting_split(column))
    dedup_lines(docs_df)
    assert split_calls.value == 2 * len(rows) + 2


def test_line_dedup_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
