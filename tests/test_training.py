"""Test exactly specified training steps against serial NumPy, and the rest by the resulting loss."""

import json
import logging
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from seqforge.model.network import (
    Network,
    NetworkShape,
    backpropagate,
    mean_squared_errors,
)
from seqforge.model.store import load_network
from seqforge.model.training_set import training_set
from seqforge.operators.windows import build_sliding_windows
from seqforge.plans import inputs
from tests.brute_force import Corpus, flatten_params


def build_training_set(spark, tables, options, windows=None, **layout_kwargs):
    windows = windows or build_sliding_windows(inputs.load_corpus_tokens(spark, tables))
    dictionary = inputs.load_stored_dictionary(spark, tables)
    return training_set(
        windows, dictionary, options, count=windows.count(), **layout_kwargs
    )


def read_saved_manifest(base_dir):
    (path,) = Path(base_dir).rglob("_model.json")
    return path.parent, json.loads(path.read_text())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shape = NetworkShape(2, 3)
    weights = rng.normal(size=shape.size)
    x = rng.normal(size=(5, 6))
    y = rng.normal(size=(5, 3))

    def compute_loss(params):
        return mean_squared_errors(Network.at_rest(shape, params).predict(x) - y).mean()

    numerical_gradient = [
        (compute_loss(weights + h) - compute_loss(weights - h)) / 2e-6
        for h in np.eye(shape.size) * 1e-6
    ]
    _, factors = backpropagate(shape.layers(weights), x, y, 1 / 5)
    assert_allclose(
        np.concatenate([(a.T @ b).ravel() for a, b in factors]),
        numerical_gradient,
        atol=1e-7,
    )
