"""Ridge regression from context to next-token vector, used as a baseline for the network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from seqforge.functions.vectors import positional_encoding_matrix
from seqforge.model.example_set import Batch, ExampleSet


@dataclass(frozen=True)
class LinearModel:
    """A fitted model that predicts `features @ weights + bias`, with its training MSE."""

    weights: np.ndarray
    bias: np.ndarray
    mse: float


def fit_ridge(examples: ExampleSet, l2_penalty: float = 0.001) -> LinearModel | None:
    """Minimize the mean squared distance to the labels plus `l2_penalty` times the squared weights.

    A single pass sums the second moments of the contexts and labels. Their size depends only on the
    window size and vector width, and they yield both the closed-form solution and its error.
    Returns None if there are no examples.
    """

    def compute_second_moments(batch: Batch) -> np.ndarray:
        # The positional encoding is constant, so it is omitted here and folded into the bias.
        augmented = np.hstack(
            [np.ones((len(batch), 1)), batch.contexts(), batch.labels]
        )
        return (augmented.T @ augmented).ravel()

    moment_sums = examples.total(compute_second_moments)
    if moment_sums is None:
        return None
    shape = examples.shape
    moments = moment_sums.reshape(1 + shape.inputs + shape.width, -1) / moment_sums[0]
    mean = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(mean, mean)
    x = slice(0, shape.inputs)
    y = slice(shape.inputs, None)

    weights = np.linalg.solve(
        covariance[x, x] + l2_penalty * np.eye(shape.inputs), covariance[x, y]
    )
    mean_features = (
        mean[x] + positional_encoding_matrix(shape.window_size, shape.width).ravel()
    )
    residual_weights = np.vstack([weights, -np.eye(shape.width)])
    mse = np.trace(residual_weights.T @ covariance @ residual_weights) / shape.width
    return LinearModel(weights, mean[y] - mean_features @ weights, max(float(mse), 0.0))
