"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on a table of labels gives each document a posterior over the domains. If
document i has t_i tokens and sampling rate r_i, the expected token count of domain k is the sum of
r_i * t_i * p_ik. Projected gradient descent finds rates between 0 and a maximum that minimize the
squared error between these totals and the targets.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.functions.sampling import DEFAULT_SEED, uniform
from seqforge.llm.arrays import matrix_to_list_array, hash_words
from seqforge.llm.classifier import Classifier, fit_classifier
from seqforge.llm.documents import (
    collect_examples,
    sample_labelled_documents,
    broadcast_model,
    with_text_columns,
)
from seqforge.sources.workspace import materialize

UNKNOWN_DOMAIN = "unknown"
WORD_FEATURES = 1_024

_ADDED_COLUMNS = ["n_tokens", "domain", "posterior", "rate", "copies"]
# The weights are satisfied if no domain's share is below target by more than this fraction of it.
_SHARE_TOLERANCE = 0.02
# A smaller budget is accepted only if at most this fraction of the shortfall remains.
_REMAINING_SHORTFALL = 0.9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression from hashed word frequencies to `domains`."""

    domains: list[str]
    classifier: Classifier

    def describe(self, texts: pa.Array) -> dict:
        """Return each text's token count (in words), most likely domain and posterior."""
        features, n_tokens = _compute_word_features(texts)
        posterior = self.classifier.probabilities(features)
        domain = np.array(self.domains, object)[posterior.argmax(axis=1)]
        return {
            "n_tokens": n_tokens,
            "domain": domain,
            "posterior": matrix_to_list_array(posterior),
        }


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    seed: int = DEFAULT_SEED,
) -> DomainModel:
    """Train a domain classifier on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `domain`; rows with a null are ignored. If there are no labels, all
    documents are assigned to the domain `unknown`.
    """
    domain_labels = labels.select(
        "doc_id", F.col("domain").cast("string").alias("label")
    )
    sample_df = sample_labelled_documents(docs, domain_labels, max_examples, seed)
    examples = collect_examples(
        sample_df, lambda texts: _compute_word_features(texts)[0], WORD_FEATURES
    )
    domains = examples.labels or [UNKNOWN_DOMAIN]
    classifier = fit_classifier(
        examples.features, examples.classes, len(domains), [], seed
    )
    return DomainModel(domains, classifier)


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: `token_share` of the corpus's tokens, split across domains by `weights`.

    A rate above 1 oversamples documents. If a domain cannot fill its share at `max_rate`, the total
    budget is reduced to preserve the weights and a warning is logged. Gradient descent stops once a
    step changes no domain's total by more than `tolerance` times the total target, or after
    `max_steps`.
    """

    weights: Mapping[str, float]
    token_share: float = 0.5
    max_rate: float = 1.0
    tolerance: float = 5e-4
    max_steps: int = 100

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=-1) < 0
            or min(self.token_share, self.max_rate) <= 0
        ):
            raise ValueError(
                "A mixture needs weights of 0 or more and a positive size and rate."
            )

    def targets(
        self, domains: Sequence[str], available_tokens: np.ndarray
    ) -> np.ndarray:
        """Return each domain's target token count: its share of the largest feasible budget.

        Domains without a weight get no tokens, and the weight of an unknown or empty domain is
        redistributed to the others. If no domain has a weight, the existing proportions are kept.
        """
        weights = np.array([self.weights.get(domain, 0.0) for domain in domains]) * (
            available_tokens > 0
        )
        weights = weights if weights.any() else available_tokens
        shares = weights / (weights.sum() or 1)
        budget_limits = (
            self.max_rate * available_tokens[shares > 0] / shares[shares > 0]
        )
        return shares * budget_limits.min(
            initial=self.token_share * available_tokens.sum()
        )


@dataclass(frozen=True)
class GradientDescentState:
    """Gradient step history, from which any task can recompute any document's sampling rate.

    A document's gradient is the dot product of its posterior with one coefficient per domain.
    Storing only those coefficients avoids rewriting a table of rates at every step.
    """

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    @staticmethod
    def momentum(iteration: int) -> float:
        """Return the Nesterov momentum coefficient for this iteration."""
        return max(iteration - 1, 0) / (iteration + 2)

    def rate(self, posterior: Column) -> Column:
        """Return the current sampling rate of a document with this posterior."""

        @F.arrow_udf("double")
        def replay_steps(batch: pa.Array) -> pa.Array:
            posteriors = batch.flatten().to_numpy().reshape(len(batch), -1)
            rates = prev_rates = np.full(len(batch), self.start)
            for iteration, step in enumerate(self.steps):
                lookahead = rates + self.momentum(iteration) * (rates - prev_rates)
                prev_rates = rates
                rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
            return pa.array(rates.round(9))

        return replay_steps(posterior)


def fit_sampling_rates(
    memberships_df: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> GradientDescentState:
    """Fit sampling rates for rows with `n_tokens` and `posterior`, using one aggregation per step.

    Each domain's squared error is normalized by its available tokens, and each document's gradient
    by its token count. This bounds the curvature by 1 for any corpus, so a step size of 1 is safe.

    Some of a scarce domain's tokens are in documents of other domains and cannot be sampled
    separately. If the domain still misses its target, the budget is scaled down to the level it
    reached and the fit is retried for as long as the shortfall improves.
    """

    def compute_domain_totals(rate: Column) -> np.ndarray:
        weighted_df = memberships_df.select(
            "posterior", (rate * F.col("n_tokens")).alias("tokens")
        )
        sums = (
            F.sum(F.col("tokens") * F.col("posterior")[k]) for k in range(len(domains))
        )
        return np.array([total or 0.0 for total in weighted_df.agg(*sums).first()])

    def run_gradient_descent(
        targets: np.ndarray,
    ) -> tuple[GradientDescentState, np.ndarray]:
        state = GradientDescentState(
            min(config.token_share, config.max_rate), config.max_rate
        )
        totals = prev_totals = state.start * available_tokens
        for iteration in range(config.max_steps):
            lookahead = totals + GradientDescentState.momentum(iteration) * (
                totals - prev_totals
            )
            # Round away floating-point noise that depends on the order of the partial sums.
            step = ((lookahead - targets) / np.maximum(available_tokens, 1e-9)).round(9)
            state = GradientDescentState(
                state.start, state.max_rate, (*state.steps, step)
            )
            prev_totals = totals
            totals = compute_domain_totals(state.rate(F.col("posterior")))
            if np.abs(totals - prev_totals).max() <= config.tolerance * targets.sum():
                break
        return state, totals

    available_tokens = compute_domain_totals(F.lit(1.0))
    targets = config.targets(domains, available_tokens)
    state, totals = run_gradient_descent(targets)
    while (shortfall := _max_share_shortfall(totals, targets)) > _SHARE_TOLERANCE:
        reduced_targets = targets * (totals[targets > 0] / targets[targets > 0]).min()
        if not reduced_targets.any():
            break
        retry_state, retry_totals = run_gradient_descent(reduced_targets)
        if (
            _max_share_shortfall(retry_totals, reduced_targets)
            > _REMAINING_SHORTFALL * shortfall
        ):
            break
        state, totals, targets = retry_state, retry_totals, reduced_targets
    budget = config.token_share * available_tokens.sum()
    if targets.sum() < (1 - config.tolerance) * budget:
        _log.warning(
            "A scarce domain limits the mix to %.0f of %.0f tokens.",
            totals.sum(),
            budget,
        )
    return state


def mix_domains(
    docs: DataFrame,
    model: DomainModel,
    config: MixtureConfig,
    keep_text: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add or replace `n_tokens`, `domain`, `posterior` (a map), `rate` and `copies`.

    `copies` is the rate, stochastically rounded using a seeded draw on the id and text, so its
    expected value equals the rate. Rows are neither shuffled nor dropped; duplicate rows each count
    and get the same result. A null or blank text has no tokens and does not affect the totals. Ties
    for `domain` resolve to the first in sorted order. If `keep_text` is false, the text column is
    dropped before materialization.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    classified_df = with_text_columns(
        docs.drop(*_ADDED_COLUMNS),
        "n_tokens bigint, domain string, posterior array<double>",
        lambda texts: model_bc.value.describe(texts),
    )
    # Until the rates are fitted, `copies` holds the uniform draw used for stochastic rounding.
    with_draw_df = classified_df.withColumn(
        "copies", uniform("mix", seed, "doc_id", "text")
    )
    memberships_df = materialize(
        with_draw_df if keep_text else with_draw_df.drop("text"), "memberships"
    )
    state = fit_sampling_rates(memberships_df, model.domains, config)
    return memberships_df.withColumn(
        "rate", state.rate(F.col("posterior"))
    ).withColumns(
        {
            "copies": F.floor(F.col("rate") + F.col("copies")).cast("int"),
            "posterior": F.map_from_arrays(F.lit(model.domains), "posterior"),
        }
    )


def materialize_mixture(mixture_df: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_domains` output `copies` times and drop that column."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixture_df.withColumn("copies", repeats).drop("copies")


def _max_share_shortfall(totals: np.ndarray, targets: np.ndarray) -> float:
    """Return the largest relative shortfall in share among domains with a positive target."""
    totals = totals[targets > 0]
    targets = targets[targets > 0]
    return 1 - (totals / targets * targets.sum() / (totals.sum() or 1)).min(initial=1)


def _compute_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's square-rooted relative frequencies of hashed words, and its word count."""
    words = hash_words(texts)
    counts = np.zeros((len(texts), WORD_FEATURES), np.float32)
    flat_indices = words.owners() * WORD_FEATURES + (
        words.values % WORD_FEATURES
    ).astype(np.int64)
    np.add.at(counts.ravel(), flat_indices, np.float32(1))
    counts /= np.maximum(words.sizes, 1)[:, None]
    return np.sqrt(counts), words.sizes
