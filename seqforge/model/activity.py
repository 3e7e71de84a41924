"""Hidden-unit activation statistics over a corpus, used to find units that add no nonlinearity."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqforge.model.example_set import Batch, ExampleSet
from seqforge.model.network import Network
from seqforge.model.store import iter_snapshot_groups

# Smaller activations are treated as floating-point noise around the ReLU cutoff.
ACTIVATION_THRESHOLD = 1e-9

# `scatter` is the sum of squared deviations from `mean`.
_MOMENT_COLUMNS = ("examples", "active", "mean", "scatter", "peak")


def compute_activation_stats(examples: ExampleSet, weights_df: DataFrame) -> DataFrame:
    """Compute the activation count, mean, stddev and maximum per `epoch` and hidden `unit`.

    A unit is `dead` if no example activates it, `linear` if all do, and `switching` otherwise. Each
    task emits one partial aggregate per epoch and unit. Variances are pooled from centered sums of
    squares, since catastrophic cancellation in raw sums would make a constant unit appear to vary.
    Returns no rows if there are no examples.
    """
    snapshot_groups = iter_snapshot_groups(weights_df, examples.shape)
    partials_df = functools.reduce(
        DataFrame.union,
        (
            _compute_partial_moments(examples, networks)
            for networks, _ in snapshot_groups
        ),
    )
    partial_count = F.col("examples")
    mean = F.col("mean")
    unit_window = Window.partitionBy("epoch", "unit")
    total_count = F.sum(partial_count)
    active_count = F.sum("active")
    scatter = F.sum(F.col("scatter") + partial_count * (mean - F.col("overall")) ** 2)
    state = (
        F.when(active_count == 0, "dead")
        .when(active_count == total_count, "linear")
        .otherwise("switching")
    )
    return (
        partials_df.withColumn(
            "overall",
            F.sum(partial_count * mean).over(unit_window)
            / total_count.over(unit_window),
        )
        .groupBy("epoch", "unit")
        .agg(
            total_count.cast("long").alias("examples"),
            active_count.cast("long").alias("active_examples"),
            F.max("overall").alias("mean_activation"),
            F.sqrt(scatter / total_count).alias("stddev_activation"),
            F.max("peak").alias("max_activation"),
            state.alias("state"),
        )
    )


def _compute_partial_moments(
    examples: ExampleSet, networks: dict[int, Network]
) -> DataFrame:
    """Compute per-task partial aggregates of `_MOMENT_COLUMNS` for every `epoch` and `unit`."""

    def compute_batch_moments(batch: Batch) -> np.ndarray:
        return np.array(
            [
                _compute_moments(network.hidden(batch.features))
                for network in networks.values()
            ]
        )

    width = examples.shape.width
    epochs = F.lit(list(networks)).cast("array<int>")
    start = F.col("number") * len(_MOMENT_COLUMNS) * width + 1
    moment_cols = (
        F.slice("total", start + i * width, width).alias(name)
        for i, name in enumerate(_MOMENT_COLUMNS)
    )
    return (
        examples.partial_totals(
            compute_batch_moments, merge=_merge_moments if networks else np.add
        )
        .select("total", F.posexplode(epochs).alias("number", "epoch"))
        .select(
            "epoch", F.posexplode(F.arrays_zip(*moment_cols)).alias("unit", "moments")
        )
        .select("epoch", "unit", "moments.*")
    )


def _compute_moments(activations: np.ndarray) -> list[np.ndarray]:
    mean = activations.mean(axis=0)
    active_count = (activations > ACTIVATION_THRESHOLD).sum(axis=0)
    deviations = activations - mean
    scatter = np.einsum("ij,ij->j", deviations, deviations)
    return [
        np.full_like(mean, len(activations)),
        active_count,
        mean,
        scatter,
        activations.max(axis=0),
    ]


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two partial aggregates using the parallel variance algorithm (Chan et al., 1979)."""
    counts, active_counts, means, scatters, maxima = np.stack(
        [first, second]
    ).transpose(2, 0, 1, 3)
    weight = counts[1] / counts.sum(0)
    delta = means[1] - means[0]
    between_scatter = delta * delta * counts[0] * weight
    pooled = (
        counts.sum(0),
        active_counts.sum(0),
        means[0] + weight * delta,
        scatters.sum(0) + between_scatter,
    )
    return np.stack([*pooled, maxima.max(0)], axis=1)
