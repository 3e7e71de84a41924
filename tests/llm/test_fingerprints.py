"""Test scaled MinHash (FracMinHash) sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from seqforge.llm.fingerprints import Fingerprinter, sketch_to_hex, estimate_jaccard
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

SCALED = Fingerprinter()
COMPLETE = Fingerprinter(fraction=1)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def test_sketch_keeps_hashes_below_threshold(spark):
    docs_df = COMPLETE.fingerprint(
        with_conflicting_columns(
            make_documents(spark, make_edge_case_rows()), "sketch"
        ),
        name="all",
    )
    rows = (
        SCALED.fingerprint(docs_df)
        .withColumn("written", sketch_to_hex(F.col("sketch")))
        .collect()
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert len(row.all) == len(shingles(row.text))
        assert row.sketch == (
            [value for value in row.all if value < 2**60] or row.all[:1]
        )
        assert row.written == "".join(f"{value:016X}" for value in row.sketch)


def test_excerpt_of_long_text_has_high_containment_and_low_jaccard(spark):
    long_text = generate_text(30_000, "book")
    excerpt = " ".join(long_text.split()[5_000:5_600])
    cases = [
        (excerpt, long_text),
        (f"{excerpt} {generate_text(600, 'other')}", long_text),
        (None, ""),
        ("a", "b"),
    ]
    sketches = [SCALED.sketch(F.col(name)) for name in ("part", "whole")]
    pairs_df = spark.createDataFrame(cases, "part string, whole string")
    estimates_df = pairs_df.select(
        SCALED.containment(*sketches), estimate_jaccard(*sketches)
    )
    contained, half_contained, empty, disjoint = estimates_df.collect()
    assert contained[0] == 1 and contained[1] == pytest.approx(0.02, abs=0.01)
    assert half_contained[0] == pytest.approx(0.5, abs=0.12)
    assert tuple(empty) == (None, 1) and disjoint[1] == 0


def test_merged_sketch_covers_union_of_documents(spark):
    first = generate_text(800, 1)
    second = generate_text(800, 2)
    corpus_df = SCALED.fingerprint(
        make_documents(spark, [(1, first), (2, second), (2, None)])
    )
    query_rows = [
        (1, first),
        (2, f"{second} {first}"),
        (3, generate_text(800, 3)),
        (4, ""),
    ]
    query_df = SCALED.fingerprint(make_documents(spark, query_rows))
    containment = dict(
        SCALED.containment_in(query_df, SCALED.merge(corpus_df)).collect()
    )
    assert containment == {1: 1, 2: pytest.approx(1, abs=0.02), 3: 0}


def test_fingerprint_handles_empty_input_and_avoids_python_udfs_and_shuffles(
    spark, capsys
):
    sketches_df = SCALED.fingerprint(make_documents(spark, []))
    assert sketches_df.collect() == []
    SCALED.fingerprint(make_documents(spark, [(1, "text")])).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
