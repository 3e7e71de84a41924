"""Expressions over `array<double>` vectors, and sinusoidal positional encoding."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Base for the positional encoding wavelengths.
POSITION_BASE = 10000.0


def vector_literal(values: Iterable[float]) -> Column:
    """Build a constant vector in a single JVM call, regardless of its length."""
    return F.expr(
        "array({})".format(", ".join(f"{float(value)!r}D" for value in values))
    )


def zero_vector(dim: int) -> Column:
    """Return the zero vector used as the fallback for tokens without an embedding."""
    return F.array_repeat(F.lit(0.0), dim)


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite values. Never null."""
    # NaN sorts above infinity, and array_contains returns null if an array with nulls has no match.
    # Unlike a higher-order function, this expression supports whole-stage codegen.
    is_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return F.coalesce(is_finite, F.lit(False))


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Check that a vector has exactly `dim` values, all finite. Never null."""
    return (F.size(vector) == dim) & all_finite(vector)


def add(left: Column, right: Column) -> Column:
    """Return the element-wise sum of two equal-length vectors."""
    return F.zip_with(left, right, lambda a, b: a + b)


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm of a vector."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two equal-length vectors."""
    return F.sqrt(squared_norm(F.zip_with(left, right, lambda a, b: a - b)))


def positional_encoding(position: Column, dim: int) -> Column:
    """Encode a position with sines in the even dimensions and cosines in the odd dimensions."""
    return F.transform(
        vector_literal(_position_scales(dim)),
        lambda scale, i: F.when(i % 2 == 0, F.sin(position / scale)).otherwise(
            F.cos(position / scale)
        ),
    )


def positional_encoding_matrix(window_size: int, dim: int) -> np.ndarray:
    """Precompute `positional_encoding` as a matrix with one row per window position."""
    encoding = np.arange(window_size)[:, None] / _position_scales(dim)
    np.sin(encoding[:, 0::2], out=encoding[:, 0::2])
    np.cos(encoding[:, 1::2], out=encoding[:, 1::2])
    return encoding


def _position_scales(dim: int) -> np.ndarray:
    # Every dimension has its own wavelength. This differs from Vaswani et al. (2017), where each
    # sine/cosine pair shares one; saved models depend on this difference.
    return np.array([POSITION_BASE ** (2 * i / dim) for i in range(dim)])
