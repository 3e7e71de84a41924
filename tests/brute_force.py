"""Serial NumPy reference implementation used to verify the distributed model and its examples."""

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

PARAMS = ("W1", "b1", "W2", "b2")


def positional_encoding(window_size, embedding_dim):
    return np.array(
        [
            (math.cos if i % 2 else math.sin)(
                position / 10000 ** (2 * i / embedding_dim)
            )
            for position in range(window_size)
            for i in range(embedding_dim)
        ]
    )


@dataclass
class Corpus:
    """All sliding windows built from a directory of tables, sorted by sequence and position."""

    windows: pd.DataFrame
    endings: dict
    vectors: dict
    cells: pd.DataFrame
    width: int
    window_size: int

    @classmethod
    def load(cls, tables_dir, window_size=4):
        def read_records(table_name):
            return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()

        raw_vectors = {
            row["token"]: row["embedding"] for row in read_records("token_vectors")
        }
        length_counts = Counter(
            len(vector) for vector in raw_vectors.values() if vector
        )
        embedding_dim = min(
            length_counts, key=lambda length: (-length_counts[length], length)
        )
        vectors = {
            token: np.array(vector)
            for token, vector in raw_vectors.items()
            if vector
            and len(vector) == embedding_dim
            and None not in vector
            and np.isfinite(vector).all()
        }
        sequences = {}
        for row in read_records("sequence_tokens"):
            if row["token"] is not None:
                sequences.setdefault(row["seq_id"], {})[row["pos"]] = row["token"]
        windows, final_contexts = [], {}
        for seq_id, tokens_by_position in sorted(sequences.items()):
            positions, tokens = zip(*sorted(tokens_by_position.items()))
            if len(tokens) >= window_size:
                final_contexts[seq_id] = list(tokens[-window_size:])
            for i in range(len(tokens) - window_size):
                context = tokens[i : i + window_size]
                windows.append((seq_id, positions[i], context, tokens[i + window_size]))
        windows_pdf = pd.DataFrame(
            windows, columns=["seq_id", "pos", "context", "target"]
        )
        weights_pdf = pd.DataFrame(read_records("model_weights"))
        return cls(
            windows_pdf,
            final_contexts,
            vectors,
            weights_pdf,
            embedding_dim,
            window_size,
        )

    def vector(self, token):
        return self.vectors.get(token, np.zeros(self.width))

    def encode(self, contexts):
        embeddings = [
            np.concatenate([self.vector(token) for token in context])
            for context in contexts
        ]
        return np.array(embeddings) + positional_encoding(self.window_size, self.width)

    @property
    def features(self):
        return self.encode(self.windows.context)

    @property
    def labels(self):
        return np.array([self.vector(token) for token in self.windows.target])

    @property
    def epochs(self):
        return sorted(set(self.cells.epoch))

    @property
    def baseline_mse(self):
        return self.labels.var(axis=0).mean()

    @property
    def candidates(self):
        return sorted(token for token, vector in self.vectors.items() if vector.any())

    def model(self, epoch=None, column="weight"):
        epoch = self.epochs[-1] if epoch is None else epoch
        return self.layers(self.cells[self.cells.epoch == epoch], column)

    def layers(self, weights_pdf, column="weight"):
        row_counts = {
            "W1": self.window_size * self.width,
            "b1": 1,
            "W2": self.width,
            "b2": 1,
        }
        layers = {name: np.zeros((row_counts[name], self.width)) for name in PARAMS}
        for param, row, col, value in weights_pdf[
            ["param", "row_no", "col_no", column]
        ].values:
            if (
                0 <= row < row_counts.get(param, 0)
                and 0 <= col < self.width
                and pd.notna(value)
            ):
                layers[param][row, col] = value
        return layers

    def similarities(self, predictions):
        candidate_vectors = np.array([self.vectors[token] for token in self.candidates])
        norm_products = np.outer(
            np.linalg.norm(predictions, axis=1),
            np.linalg.norm(candidate_vectors, axis=1),
        )
        return (
            predictions
            @ candidate_vectors.T
            / np.where(norm_products > 0, norm_products, 1)
        )


def predict(model, features):
    return (
        np.maximum(features @ model["W1"] + model["b1"], 0) @ model["W2"] + model["b2"]
    )


def compute_losses(model, features, labels):
    return ((predict(model, features) - labels) ** 2).mean(axis=1)


def compute_gradient(model, features, labels):
    """Return the gradient of the mean loss over the examples."""
    pre_activation = features @ model["W1"] + model["b1"]
    output_grad = 2 * (predict(model, features) - labels) / labels.size
    hidden_grad = output_grad @ model["W2"].T * (pre_activation > 0)
    return {
        "W1": features.T @ hidden_grad,
        "b1": hidden_grad.sum(axis=0, keepdims=True),
        "W2": np.maximum(pre_activation, 0).T @ output_grad,
        "b2": output_grad.sum(axis=0, keepdims=True),
    }


def train_shard(model, velocity, features, labels):
    """Train on one worker's minibatches and return the final model, velocity and mean loss."""
    total_loss = 0.0
    for start in range(0, len(labels), 32):
        batch = features[start : start + 32], labels[start : start + 32]
        total_loss += compute_losses(model, *batch).sum()
        gradient = compute_gradient(model, *batch)
        velocity = {
            name: 0.9 * velocity[name] - 0.01 * gradient[name] for name in PARAMS
        }
        model = {
            name: model[name] + 0.9 * velocity[name] - 0.01 * gradient[name]
            for name in PARAMS
        }
    return model, velocity, total_loss / len(labels)


def split_into_shards(corpus):
    """Return the row indices of each shard of up to 160 windows, keyed by sequence and shard."""
    windows = corpus.windows
    return windows.groupby(
        [windows.seq_id, windows.groupby("seq_id").cumcount() // 160]
    ).indices


def flatten_params(model):
    return np.concatenate([model[name].ravel() for name in PARAMS])
