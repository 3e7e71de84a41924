"""A small MLP softmax classifier with temperature scaling, trained on a bounded sample."""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

CALIBRATION_FRACTION = 0.2
TRAINING_STEPS = 500
BATCH_SIZE = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3

_TEMPERATURES = np.geomspace(0.01, 100, 201)
# Adam's decay rates for the first and second moments, beta1 and beta2 (Kingma and Ba, 2015).
_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class Classifier:
    """Multilayer perceptron with input standardization and ReLU hidden activations."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    temperature: float = 1.0

    def activations(self, features: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input to each layer, followed by the logits."""
        activations = [(features - self.centre) / self.scale]
        for layer, (weight, bias) in enumerate(zip(self.weights, self.biases), 1):
            output = activations[-1] @ weight + bias
            activations.append(
                np.maximum(output, 0) if layer < len(self.weights) else output
            )
        return activations

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated class probabilities for each row.

        Results are rounded because the low-order bits of a matrix product depend on the other
        rows in the batch.
        """
        return softmax(self.activations(features)[-1] / self.temperature).round(9)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss (Guo et al., 2017), or 1 for empty input.

    Targets are Laplace-smoothed so that a small sample with no misclassifications does not
    produce overconfident probabilities.
    """
    n_samples, n_classes = logits.shape
    if not n_samples:
        return 1.0
    targets = (n_samples * np.eye(n_classes)[labels] + 1) / (n_samples + n_classes)
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    n_classes: int,
    hidden_sizes: Sequence[int],
    seed: int,
) -> Classifier:
    """Fit an MLP with the given hidden layer sizes. With no examples, predictions are uniform.

    The temperature is calibrated on a 20% holdout, using a model trained on the rest. The final
    model is then trained on all examples.
    """
    shuffled_idx = np.random.default_rng(seed).permutation(len(labels))
    holdout_idx, train_idx = np.split(
        shuffled_idx, [int(CALIBRATION_FRACTION * len(shuffled_idx))]
    )
    layer_sizes = [features.shape[1], *hidden_sizes, n_classes]
    calibration_model = _train_with_adam(features, labels, train_idx, layer_sizes, seed)
    temperature = fit_temperature(
        calibration_model.activations(features[holdout_idx])[-1], labels[holdout_idx]
    )
    final_model = _train_with_adam(features, labels, shuffled_idx, layer_sizes, seed)
    return dataclasses.replace(final_model, temperature=temperature)


def _train_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    train_idx: np.ndarray,
    layer_sizes: list[int],
    seed: int,
) -> Classifier:
    """Minimize cross-entropy on `train_idx` with Adam and linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    weights = [
        rng.normal(0, (2 / n_in) ** 0.5, (n_in, n_out))
        for n_in, n_out in itertools.pairwise(layer_sizes)
    ]
    weights[-1][:] = 0
    biases = [np.zeros(size) for size in layer_sizes[1:]]
    if not len(train_idx):
        return Classifier(
            np.zeros(layer_sizes[0]), np.ones(layer_sizes[0]), weights, biases
        )

    feature_std = features.std(axis=0).astype(np.float64)
    feature_mean = features.mean(axis=0, dtype=np.float64)
    model = Classifier(
        feature_mean, feature_std + feature_std.mean() + 1e-6, weights, biases
    )
    params = weights + biases
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
    for step in range(1, TRAINING_STEPS + 1):
        batch_idx = rng.choice(train_idx, BATCH_SIZE)
        gradients = _compute_gradients(model, features[batch_idx], labels[batch_idx])
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _DECAY**step)
        step_size = LEARNING_RATE * bias_correction * (1 - step / TRAINING_STEPS)
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += (1 - _DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _compute_gradients(
    model: Classifier, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Backpropagate the mean loss and return the weight gradients followed by the bias gradients."""
    *inputs, logits = model.activations(features)
    delta = (softmax(logits) - np.eye(logits.shape[1])[labels]) / len(labels)
    weight_grads, bias_grads = [], []
    for weight, layer_input in zip(model.weights[::-1], inputs[::-1]):
        weight_grads.insert(0, layer_input.T @ delta + WEIGHT_DECAY * weight)
        bias_grads.insert(0, delta.sum(axis=0))
        if layer_input is not inputs[0]:
            delta = (delta @ weight.T) * (layer_input > 0)
    return weight_grads + bias_grads
