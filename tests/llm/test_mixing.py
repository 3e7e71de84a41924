"""Test domain sampling rates against hand-computed solutions and target token totals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqforge.llm import queries
from seqforge.llm.mixing import (
    MixtureConfig,
    fit_domain_model,
    fit_sampling_rates,
    mix_domains,
    materialize_mixture,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, domain string"


def fitted_rates(spark, rows, config):
    posteriors_df = spark.createDataFrame(
        rows, "n_tokens bigint, posterior array<double>"
    ).coalesce(1)
    rate_col = fit_sampling_rates(posteriors_df.cache(), ["a", "b"], config).rate(
        F.col("posterior")
    )
    return [row[0] for row in posteriors_df.unpersist().select(rate_col).collect()]


def test_rates_account_for_soft_domain_assignments(spark):
    # 100 (0.9 x + 0.2 y) = 69 and 100 (0.1 x + 0.8 y) = 31 give x = 0.7 and y = 0.3.
    rows = [(100, [0.9, 0.1]), (100, [0.2, 0.8])]
    rates = fitted_rates(spark, rows, MixtureConfig({"a": 69, "b": 31}, tolerance=1e-5))
    assert rates == pytest.approx([0.7, 0.3], abs=1e-3)


def test_rates_stay_within_bounds_when_target_is_infeasible(spark):
    rows = [(10, [1.0, 0.0]), (90, [0.0, 1.0])]
    assert fitted_rates(
        spark, rows, MixtureConfig({"a": 1, "absent": 5}, max_rate=2)
    ) == [2, 0]


def test_scarce_domain_reduces_total_token_budget(spark, caplog):
    rows = [(10, [1.0, 0.0]), (90, [0.0, 1.0])]
    rates = fitted_rates(spark, rows, MixtureConfig({"a": 1, "b": 1}))
    assert rates == pytest.approx([1, 1 / 9], abs=1e-3)
    assert "20 of 50 tokens" in caplog.text


def test_target_weights_are_met_when_scarce_domain_overlaps_other_documents(spark):
    rows = [(100, [0.9, 0.1]), (900, [0.05, 0.95])]
    x, y = fitted_rates(spark, rows, MixtureConfig({"a": 1, "b": 1}))
    assert x == pytest.approx(1, abs=0.01)
    assert (90 * x + 45 * y) / (100 * x + 900 * y) == pytest.approx(0.5, abs=0.01)


def test_token_budget_is_unchanged_when_reducing_it_cannot_meet_weights(spark):
    config = MixtureConfig({"a": 1, "b": 1})
    assert fitted_rates(spark, [(100, [0.7, 0.3])], config) == pytest.approx([0.5])
    assert config.targets(["a", "b"], np.array([0.0, 100.0])).tolist() == [0, 50]


def test_mix_domains_handles_edge_cases_and_upsamples_scarce_domain(spark):
    langs = ["en"] * 150 + ["ru"] * 30
    rows = [
        (n, generate_text(2_000, n, lang), lang) for n, lang in enumerate(langs)
    ] + make_edge_case_rows()
    label_rows = [*enumerate(langs)][::3] + [
        (None, "en"),
        (1, None),
        (0, "en"),
        (999_999, "fr"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "rate", "copies", "tokens", "label", "domain"
    )
    model = fit_domain_model(docs_df, spark.createDataFrame(label_rows, LABEL_SCHEMA))
    mixture_df = mix_domains(
        docs_df, model, MixtureConfig({"en": 1, "ru": 1}, token_share=1, max_rate=5)
    )
    result = mixture_df.collect()

    assert model.domains == ["en", "ru"] and len(result) == len(rows)
    assert all(row.n_tokens == len((row.text or "").encode().split()) for row in result)
    assert all(
        abs(row.copies - row.rate) < 1 and row.tokens == "extra" for row in result
    )
    target_tokens = sum(row.n_tokens for row in result) / 2
    for domain in model.domains:
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in result
        )
        sampled_tokens = sum(
            row.copies * row.n_tokens * row.posterior[domain] for row in result
        )
        assert expected_tokens == pytest.approx(
            target_tokens, rel=0.01
        ) and sampled_tokens == pytest.approx(target_tokens, rel=0.25)
    assert materialize_mixture(mixture_df).count() == sum(row.copies for row in result)


def test_sampling_rate_is_uniform_without_labels(spark):
    model = fit_domain_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        mix_domains(make_documents(spark, []), model, queries.MIXTURE).collect() == []
    )
    mixture_df = mix_domains(
        make_documents(spark, [(1, "one text"), (2, None)]), model, queries.MIXTURE
    )
    assert {(row.domain, row.rate) for row in mixture_df.collect()} == {
        ("unknown", 0.5)
    }


def test_domain_mixture_query_meets_target_weights(spark, medium_tables):
    rows = queries.domain_mixture(spark, medium_tables).collect()
    assert len(rows) == len(read_table_rows(medium_tables)) and all(
        0 <= r.rate <= 1 for r in rows
    )
    domain_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posterior) for row in rows
    )
    weights = [weight for _, weight in sorted(queries.MIXTURE.weights.items())]
    assert domain_tokens / (0.5 * sum(row.n_tokens for row in rows)) == pytest.approx(
        weights, abs=0.03
    )
