"""Two-layer MLP: a dense ReLU layer from the context to `d` units, then a dense `d` to `d` layer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions and the layout of the flat parameter vector."""

    window_size: int
    width: int

    @property
    def inputs(self) -> int:
        """The number of input features."""
        return self.window_size * self.width

    @property
    def params(self) -> dict[str, tuple[int, int]]:
        """The (rows, columns) shape of each parameter, in flat vector order."""
        width = self.width
        return {
            "W1": (self.inputs, width),
            "b1": (1, width),
            "W2": (width, width),
            "b2": (1, width),
        }

    @property
    def size(self) -> int:
        """The total number of weights and biases."""
        return (self.inputs + self.width + 2) * self.width

    def layers(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return views of W1, b1, W2 and b2 into a flat vector or a stack of flat vectors."""
        views, start = [], 0
        for num_rows, num_columns in self.params.values():
            end = start + num_rows * num_columns
            views.append(
                flat_params[..., start:end].reshape(
                    *flat_params.shape[:-1], num_rows, num_columns
                )
            )
            start = end
        return views

    def cells(self) -> dict[str, np.ndarray]:
        """Return the `param`, `row_no` and `col_no` of each element of the flat vector."""
        indices = [
            np.indices(param_shape, np.int32).reshape(2, -1)
            for param_shape in self.params.values()
        ]
        row_no, col_no = np.concatenate(indices, axis=1)
        names = np.repeat(list(self.params), [index.shape[1] for index in indices])
        return {"param": names, "row_no": row_no, "col_no": col_no}


@dataclass(frozen=True, eq=False)
class Network:
    """A flat weight vector and the optimizer's momentum for each weight."""

    shape: NetworkShape
    weights: np.ndarray
    velocity: np.ndarray

    @classmethod
    def at_rest(cls, shape: NetworkShape, weights: np.ndarray) -> Network:
        """Create a network with zero momentum."""
        return cls(shape, weights, np.zeros_like(weights))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted vector for each row of features."""
        return _forward(self.shape.layers(self.weights), features)[1]

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations for each row of features."""
        return _compute_hidden_activations(
            *self.shape.layers(self.weights)[:2], features
        )


def mean_squared_errors(errors: np.ndarray) -> np.ndarray:
    """Return the mean squared error loss of each example."""
    return np.einsum("...i,...i->...", errors, errors) / errors.shape[-1]


def backpropagate(
    layers: list[np.ndarray], features: np.ndarray, labels: np.ndarray, scale: float
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return the total loss and an (inputs, deltas) pair for each of W1, b1, W2 and b2.

    The outer product of an example's inputs and deltas is its loss gradient multiplied by `scale`.
    The ReLU derivative at 0 is taken to be 0. All arguments may be stacked, one entry per worker.
    """
    hidden, errors = _forward(layers, features)
    errors -= labels
    *stack_dims, batch_size, width = errors.shape
    loss = (
        errors.reshape(*stack_dims, 1, -1) @ errors.reshape(*stack_dims, -1, 1)
    ).reshape(stack_dims) / width
    errors *= 2 * scale / width
    hidden_errors = errors @ layers[2].swapaxes(-1, -2)
    hidden_errors *= hidden > 0
    ones = np.ones((batch_size, 1), errors.dtype)
    grad_factors = [
        (features, hidden_errors),
        (ones, hidden_errors),
        (hidden, errors),
        (ones, errors),
    ]
    return loss, grad_factors


def _compute_hidden_activations(
    w1: np.ndarray, b1: np.ndarray, features: np.ndarray
) -> np.ndarray:
    hidden = features @ w1
    hidden += b1
    return np.maximum(hidden, 0, out=hidden)


def _forward(
    layers: list[np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = _compute_hidden_activations(w1, b1, features)
    output = hidden @ w2
    output += b2
    return hidden, output
