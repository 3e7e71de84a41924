"""Tests for base quality counts, tokenizer fertility metrics and per-language thresholds."""

import collections
import math

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from seqforge.llm import queries
from seqforge.llm.quality_rules import apply_quality_rules
from seqforge.llm.text_measures import TextProfiler
from seqforge.llm.vocabularies import Vocabulary, tokenizer_path
from tests.llm.corpora import (
    SALTED_JOIN_CONF,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql, settings

VOCABULARIES = [tokenizer_path(name) for name in queries.FERTILITY_VOCABULARIES]
METER = TextProfiler([Vocabulary.read(VOCABULARIES[0])])
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = collections.Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@given(st.lists(st.text("aé#  \n\r\x1c\xa0", max_size=60), min_size=1, max_size=4))
@examples(deadline=None)
def test_base_counts_match_reference_implementation(texts):
    metrics = METER.measure(pa.array(texts))
    assert [list(row) for row in zip(*map(metrics.get, COUNT_COLUMNS))] == list(
        map(base_counts, texts)
    )


def test_fertility_metrics_match_reference_implementation():
    tokenizer = SentencePieceProcessor(model_file=VOCABULARIES[0])
    text = f"{generate_text(150, 1)} 𓀀𓀁"
    token_ids = [token for word in text.split() for token in tokenizer.encode(word)]
    windows = [
        token_ids[start : start + 128] for start in range(0, len(token_ids), 128)
    ]
    total_entropy = sum(
        -math.log(window.count(token) / len(window))
        for window in windows
        for token in window
    )
    metrics = METER.measure(pa.array(["", text]))
    assert metrics["chars_per_token"] == pytest.approx(
        [0, len(text.replace(" ", "")) / len(token_ids)]
    )
    assert metrics["byte_fallback_share"] == pytest.approx([0, 8 / len(token_ids)])
    max_entropy = sum(len(window) * math.log(len(window)) for window in windows)
    assert metrics["token_entropy"] == pytest.approx([0, total_entropy / max_entropy])


@pytest.mark.parametrize("options", [{}, SALTED_JOIN_CONF], ids=["plain", "salted"])
def test_quality_rules_use_per_language_thresholds(spark, options):
    # The low-quality texts below are synthetic.
    words = generate_text(120, "junk").split()
    rejection_cases = {
        100: ("token_entropy", " | ".join(words)),
        101: (
            "chars_per_token",
            " ".join(f"{n * 7919:x}{n * 104729}q{n}z" for n in range(80)),
        ),
        102: (
            "byte_fallback_share",
            " ".join(f"people{chr(0x700 + n)}" for n in range(80)),
        ),
        103: ("base", " ".join(words[:49])),
        104: ("base", " ".join(words[:20] * 2 + words[20:59])),
    }
    valid_rows = [
        (n, generate_text(150, n, lang), lang)
        for n, lang in enumerate(["en"] * 12 + ["ru"] * 5)
    ]
    valid_rows += [(50, " ".join(words[:50]), "en")]
    valid_rows += [(51, " ".join(words[:20] + words[40:80] + words[:20]), None)]
    rows = (
        valid_rows
        + [(doc_id, text, "en") for doc_id, (_, text) in rejection_cases.items()]
        + make_edge_case_rows()
    )
    with settings(spark, options):
        docs_df = with_conflicting_columns(
            make_documents(spark, rows), "kept", "band", "usual", "count", "n_words"
        )
        result = apply_quality_rules(docs_df, VOCABULARIES).collect()

    assert len(result) == len(rows)
    assert all(
        [row[name] for name in COUNT_COLUMNS] == base_counts(row.text or "")
        for row in result
    )
    assert all(
        row.kept == (row.rejected_by is None) and row["count"] == "extra"
        for row in result
    )
    reasons = {row.doc_id: row.rejected_by for row in result}
    assert [reasons[row[0]] for row in valid_rows] == [None] * len(valid_rows)
    assert [reasons[doc_id] for doc_id in rejection_cases] == [
        reason for reason, _ in rejection_cases.values()
    ]


def test_quality_rules_query_matches_reference_sql_and_labels(spark, medium_tables):
    result_df = queries.quality_rules(spark, medium_tables)
    expected = run_sql(queries.BASE_QUALITY_COUNTS_SQL, medium_tables)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(medium_tables, "labels")
    }
    passed_rows = result_df.filter("NOT base_failed").collect()
    low_quality_kept, high_quality_kept = (
        [row.kept for row in passed_rows if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert all(high_quality_kept) and sum(low_quality_kept) <= 0.1 * len(
        low_quality_kept
    )


def test_quality_rules_handle_empty_input_without_lang_column(spark):
    assert (
        apply_quality_rules(
            make_documents(spark, []).drop("lang"), VOCABULARIES
        ).collect()
        == []
    )
