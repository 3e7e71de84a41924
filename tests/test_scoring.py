"""Test scoring and decoding against a serial NumPy reference implementation."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from seqforge.model.candidates import (
    CandidateIndex,
    ClusteredCandidateIndex,
    l2_normalize,
)
from seqforge.model.decoding import decode_approximately
from seqforge.model.example_set import ExampleSet
from seqforge.model.network import Network, NetworkShape
from seqforge.operators.dictionary import Dictionary
from seqforge.plans import scoring
from tests import brute_force
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import NO_BROADCAST_CONF, settings


def to_sorted_pandas(df, *sort_keys):
    return df.toPandas().sort_values(list(sort_keys), ignore_index=True)


def test_snapshot_comparison(spark, scenario):
    tables, corpus = scenario
    features, labels = corpus.features, corpus.labels
    models = map(corpus.model, corpus.epochs)
    losses = np.array(
        [brute_force.compute_losses(model, features, labels) for model in models]
    )
    result = to_sorted_pandas(scoring.snapshot_comparison(spark, tables), "epoch")
    assert list(result.epoch) == corpus.epochs
    assert_allclose(result.mse, losses.mean(axis=1), rtol=1e-11)
    assert_allclose(result.baseline_mse, corpus.baseline_mse, rtol=1e-11)
    assert_allclose(
        result.improved, [np.nan, *(np.diff(losses, axis=0) < -1e-9).sum(axis=1)]
    )
    assert_allclose(
        result.worsened, [np.nan, *(np.diff(losses, axis=0) > 1e-9).sum(axis=1)]
    )
    assert list(np.flatnonzero(result.is_best)) == [losses.mean(axis=1).argmin()]


def test_context_ablation(spark, scenario):
    tables, corpus = scenario
    variants = {"full": corpus.features}
    variants["no_positions"] = corpus.features - brute_force.positional_encoding(
        4, corpus.width
    )
    for slot in range(4):
        masked_contexts = [
            (*ids[:slot], None, *ids[slot + 1 :]) for ids in corpus.windows.context
        ]
        variants[f"slot_{slot}"] = corpus.encode(masked_contexts)
    model, labels = corpus.model(), corpus.labels
    expected = [
        brute_force.compute_losses(model, x, labels).mean() for x in variants.values()
    ]
    result = to_sorted_pandas(scoring.context_ablation(spark, tables), "variant")
    assert list(result.variant) == list(variants)
    assert_allclose(result.mse, expected, rtol=1e-11)
    assert_allclose(result.mse_ratio, np.array(expected) / expected[0], rtol=1e-11)


def test_gradient_stats(spark, scenario):
    tables, corpus = scenario
    model = corpus.model()
    gradients = np.array(
        [
            brute_force.flatten_params(
                brute_force.compute_gradient(model, features[None], label[None])
            )
            for features, label in zip(corpus.features, corpus.labels)
        ]
    )
    result = scoring.gradient_stats(spark, tables).toPandas()
    assert len(result) == gradients.shape[1]
    mean, rms = (
        brute_force.flatten_params(corpus.layers(result, name))
        for name in result.columns[-2:]
    )
    assert_allclose(mean, gradients.mean(axis=0), atol=1e-13)
    assert_allclose(rms, np.sqrt((gradients**2).mean(axis=0)), atol=1e-13)


def test_next_token_accuracy(spark, scenario):
    tables, corpus = scenario
    token_to_index = {token: index for index, token in enumerate(corpus.candidates)}
    is_candidate = corpus.windows.target.isin(token_to_index).to_numpy()
    cosines = corpus.similarities(
        brute_force.predict(corpus.model(), corpus.features[is_candidate])
    )
    target_cosines = cosines[
        np.arange(len(cosines)), corpus.windows.target[is_candidate].map(token_to_index)
    ]
    ranks = pd.Series(1 + (cosines > target_cosines[:, None] + 1e-9).sum(axis=1))
    by_sequence = ranks.groupby(corpus.windows.seq_id[is_candidate].to_numpy())
    result = to_sorted_pandas(scoring.next_token_accuracy(spark, tables), "seq_id")
    assert list(result.seq_id) == list(by_sequence.groups)
    assert list(result.examples) == list(by_sequence.size())
    assert list(result.top1) == list(by_sequence.agg(lambda rank: (rank == 1).sum()))
    assert list(result.top10) == list(by_sequence.agg(lambda rank: (rank <= 10).sum()))
    assert_allclose(
        result.mean_reciprocal_rank, by_sequence.agg(lambda rank: (1 / rank).mean())
    )


def test_greedy_generation(spark, scenario):
    tables, corpus = scenario
    model = corpus.model()
    candidates = np.array(corpus.candidates)
    contexts = list(corpus.endings.values())
    result = to_sorted_pandas(
        scoring.greedy_generation(spark, tables), "step", "seq_id"
    )
    assert len(result) == 8 * len(contexts)
    for _, step_rows in result.groupby("step"):
        cosines = corpus.similarities(
            brute_force.predict(model, corpus.encode(contexts))
        )
        tokens = candidates[cosines.round(9).argmax(axis=1)]
        assert list(step_rows.seq_id) == list(corpus.endings)
        assert list(step_rows.token) == list(tokens)
        assert_allclose(step_rows.similarity, cosines.max(axis=1), atol=1e-9)
        contexts = [[*context[1:], token] for context, token in zip(contexts, tokens)]


def test_approximate_decoding_has_high_nearest_token_recall(spark, scenario):
    tables, corpus = scenario
    cosines = corpus.similarities(brute_force.predict(corpus.model(), corpus.features))
    result = to_sorted_pandas(
        scoring.approx_next_token_decode(spark, tables), "seq_id", "pos"
    )
    assert list(result.target) == list(corpus.windows.target)
    decoded_cosines = cosines[
        np.arange(len(cosines)), np.searchsorted(corpus.candidates, result.token)
    ]
    assert_allclose(result.similarity, decoded_cosines, atol=1e-6)
    similarity_gap = cosines.max(axis=1) - decoded_cosines
    assert (similarity_gap <= 1e-6).mean() >= 0.97
    assert similarity_gap.mean() <= 0.001


def test_cluster_routing_searches_promising_clusters_beyond_initial_probes(
    spark, record_property
):
    # Random vectors cluster poorly, so the nearest neighbor is often outside the initial probes.
    rng = np.random.default_rng(0)
    shape = NetworkShape(2, 32)
    vectors = rng.normal(size=(10_000, shape.width))
    network = Network(shape, *rng.normal(size=(2, shape.size)))
    rows = [(token, "w", vector) for token, vector in enumerate(vectors.tolist())]
    entries_df = spark.createDataFrame(
        rows, "token bigint, word string, embedding array<double>"
    )
    windows_df = spark.range(1_000).selectExpr(
        "id", "array(id, id + 1000) AS context", "id AS target"
    )
    with settings(spark, NO_BROADCAST_CONF):
        examples = ExampleSet.of(
            windows_df, Dictionary(entries_df, shape.width, len(rows)), 2
        )
        decoded = to_sorted_pandas(
            decode_approximately(examples, network, ["id"]), "id"
        )
        predictions_df = examples.derive(
            lambda batch: [network.predict(batch.features)],
            "vector array<double>",
            ["id"],
        )
        queries = l2_normalize(np.stack(to_sorted_pandas(predictions_df, "id").vector))
    recall = (
        decoded.token == (queries @ l2_normalize(vectors).T).argmax(axis=1)
    ).mean()
    record_property("recall", recall)
    assert recall >= 0.99


def test_loss_quantiles_are_within_half_percent_rank_error(spark, scenario):
    tables, corpus = scenario
    losses = brute_force.compute_losses(corpus.model(), corpus.features, corpus.labels)
    target_known = corpus.windows.target.isin(corpus.vectors).to_numpy()
    rows = scoring.approx_loss_quantiles(spark, tables).collect()
    assert {row.target_known for row in rows} == set(target_known)
    for row in rows:
        group_losses = losses[target_known == row.target_known]
        assert row.examples == len(group_losses)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (group_losses < estimate - 1e-9).mean() <= quantile + 0.005
            assert (group_losses <= estimate + 1e-9).mean() >= quantile - 0.005


def test_sampled_loss_is_within_sampling_error(spark, scenario):
    tables, corpus = scenario
    features, labels = corpus.features, corpus.labels
    for fraction in (0.05, 1.0):
        result = to_sorted_pandas(
            scoring.sampled_snapshot_loss(spark, tables, fraction), "epoch"
        )
        assert list(result.epoch) == corpus.epochs
        for row in result.itertuples():
            losses = brute_force.compute_losses(
                corpus.model(row.epoch), features, labels
            )
            standard_error = losses.std(ddof=1) / np.sqrt(row.sampled)
            assert row.examples == len(losses)
            assert abs(row.sampled - fraction * row.examples) <= 1.1 * np.sqrt(
                row.examples
            )
            assert abs(row.mse_estimate - losses.mean()) <= (
                5 * standard_error if fraction < 1 else 1e-12
            )
            assert row.standard_error == pytest.approx(
                standard_error, rel=1 if fraction < 1 else 1e-9
            )


@pytest.fixture(scope="module")
def tables_without_windows(spark, tmp_path_factory):
    table_rows = make_edge_case_tables()
    table_rows["sequence_tokens"] = [
        row for row in table_rows["sequence_tokens"] if row[0] in (11, 12, 13)
    ]
    return write_tables(tmp_path_factory.mktemp("short"), table_rows)


@pytest.mark.parametrize(
    "query",
    [
        scoring.mse_loss,
        scoring.worst_predictions,
        scoring.context_ablation,
        scoring.gradient_stats,
        scoring.snapshot_comparison,
        scoring.greedy_generation,
        scoring.approx_next_token_decode,
    ],
)
def test_query_returns_no_rows_without_examples(spark, tables_without_windows, query):
    assert query(spark, tables_without_windows).collect() == []


def test_metrics_are_null_without_examples(spark, tables_without_windows):
    accuracy_rows = scoring.exact_match_accuracy(
        spark, tables_without_windows
    ).collect()
    assert [row[1:] for row in accuracy_rows] == [(0, 0, None)] * 3
    sampled_loss_rows = scoring.sampled_snapshot_loss(
        spark, tables_without_windows
    ).collect()
    assert [row[1:] for row in sampled_loss_rows] == [(0, 0, None, None)] * 3


def test_zero_vectors_are_known_tokens_but_not_candidates(spark, tmp_path):
    zero_model = [(1, "b2", 0, 0, 0.0, None)]
    table_rows = make_edge_case_tables() | {
        "token_vectors": [(7, "w", [0.0] * 3)],
        "model_weights": zero_model,
    }
    tables = write_tables(tmp_path, table_rows)
    assert {
        row.accuracy for row in scoring.exact_match_accuracy(spark, tables).collect()
    } == {1.0}
    assert scoring.next_token_decode(spark, tables).collect() == []
    assert scoring.next_token_accuracy(spark, tables).collect() == []


def test_zero_prediction_breaks_ties_by_lowest_token_id():
    candidates = CandidateIndex.of(
        np.arange(4), np.array([[0.0, 0], [1, 0], [0, 1], [-1, 0]])
    )
    top_indices, cosines = candidates.best(l2_normalize(np.zeros((1, 2))), 5)
    assert candidates.tokens[top_indices].tolist() == [[1, 2, 3]]
    assert not cosines.any()


@pytest.mark.parametrize("width", [1, 2, 8, 64])
@pytest.mark.parametrize("size", [1, 2, 3000])
def test_clustered_search_on_random_vectors(width, size):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(size, width))
    queries = l2_normalize(rng.normal(size=(500, width)))
    cosines = queries @ l2_normalize(vectors).T
    index = ClusteredCandidateIndex.of(np.arange(size), vectors)
    thresholds = rng.uniform(-1, 1, len(queries))
    expected = (cosines > thresholds[:, None]).sum(axis=1)
    assert index.count_above(queries, thresholds).tolist() == expected.tolist()
    _, best_cosines = index.approximate_best(queries)
    assert (cosines.max(axis=1) - best_cosines < 1e-6).mean() >= 0.95
