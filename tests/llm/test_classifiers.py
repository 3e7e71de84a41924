"""Tests for the quality classifier and language identification, evaluated on held-out rows."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from seqforge.llm import queries
from seqforge.llm.classifier import fit_classifier, fit_temperature, softmax
from seqforge.llm.language_id import (
    fit_language_model,
    compute_landmark_kernel,
    compute_ngram_bitmaps,
)
from seqforge.llm.quality_classifier import (
    fit_quality_model,
    fit_word_vectors,
    pool_word_vectors,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(logits)) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.1)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = fit_classifier(features[:2_000], labels[:2_000], 2, [32], seed=1)
    assert (
        model.probabilities(features[2_000:]).argmax(axis=1) == labels[2_000:]
    ).mean() > 0.95


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "a stone falls", "alone", None]
    vectors = fit_word_vectors(make_documents(spark, list(enumerate(texts))))
    cat, dog, stone, alone = pool_word_vectors(
        pa.array(["cat", "dog", "stone", "alone"]), vectors
    )
    assert (
        np.array_equal(cat, dog)
        and not np.allclose(cat, stone)
        and not alone[:-2].any()
    )


def test_quality_model_recall_on_held_out_labels(spark, medium_tables):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(medium_tables, "labels")
    }
    rows = queries.quality_scores(spark, medium_tables).collect()
    assert len(rows) == len(read_table_rows(medium_tables))
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_quality_scores_with_edge_cases_are_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(80, n) if n % 2 else f"{generate_text(1, n)} " * 80, "en")
        for n in range(60)
    ]
    label_rows = [(n, n % 2) for n in range(40)]
    label_rows += [(1, 1), (3, 0), (5, None), (None, 1), (7, 9), (99, 0)]
    labels_df = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    results = []
    for step, num_partitions in ((1, 1), (-1, 3)):
        docs_df = make_documents(
            spark, (rows + make_edge_case_rows())[::step], num_partitions
        )
        docs_df = with_conflicting_columns(docs_df, "score", "label", "features")
        scored = fit_quality_model(docs_df, labels_df).score(docs_df).collect()
        assert len(scored) == len(rows + make_edge_case_rows()) and all(
            0 <= r.score <= 1 for r in scored
        )
        results.append({(row.text or "", row.score) for row in scored})
    scores = dict(results[0])
    assert results[0] == results[1] and len(scores) == len(results[0])
    assert all((scores[text] > 0.5) == n % 2 for n, text, _ in rows[40:])


def test_quality_model_handles_empty_training_data(spark):
    model = fit_quality_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(make_documents(spark, [])).collect() == []
    assert model.score(make_documents(spark, [(1, "some text")])).first().score == 0.5


def test_landmark_kernel_matches_ngram_cosine_similarity():
    def char_ngrams(text):
        padded = f"   {text.lower()} "
        return {
            padded[end - n : end]
            for end in range(4, len(padded) + 1)
            for n in (1, 2, 3, 4)
        }

    texts = ["Banana band", "bandana", "Ёлка ban", "q"]
    ngram_sets = [char_ngrams(text) for text in texts]
    expected = [
        [len(x & y) / np.sqrt(len(x) * len(y)) for y in ngram_sets] for x in ngram_sets
    ]
    actual = compute_landmark_kernel(
        pa.array(texts), compute_ngram_bitmaps(pa.array(texts))
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_language_id_accuracy_on_held_out_documents(spark, medium_tables):
    true_langs = {row["doc_id"]: row["lang"] for row in read_table_rows(medium_tables)}
    rows = queries.language_predictions(spark, medium_tables).collect()
    assert len(rows) == len(true_langs)
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_language_id_learns_rare_language_from_small_sample_with_edge_cases(spark):
    langs = ["en"] * 200 + ["de"] * 40 + ["ru"] * 3
    rows = [
        (n, generate_text(40, n, lang), lang) for n, lang in enumerate(langs)
    ] + make_edge_case_rows()
    model = fit_language_model(
        with_conflicting_columns(make_documents(spark, rows), "label"), 45, landmarks=18
    )
    unseen_rows = [
        (n, generate_text(25, "unseen", lang), lang) for n, lang in enumerate(SYLLABLES)
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, unseen_rows + make_edge_case_rows()), "lang_pred", "score"
    )
    predictions = model.predict(docs_df).collect()
    assert [row.lang_pred for row in predictions[:3]] == list(SYLLABLES)
    assert len(predictions) == len(unseen_rows + make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_id_handles_empty_training_data(spark):
    model = fit_language_model(make_documents(spark, []))
    assert model.predict(make_documents(spark, [])).collect() == []
    assert (
        model.predict(make_documents(spark, [(1, "text")])).first().lang_pred == "und"
    )
