"""Single-pass scoring of examples with one network or a series of snapshots."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.errors import ModelError
from seqforge.model.example_set import BatchTransform, Batch, ExampleSet, sum_by_index
from seqforge.model.network import Network, backpropagate, mean_squared_errors
from seqforge.model.store import iter_snapshot_groups
from seqforge.operators.ordering import with_global_aggregates
from seqforge.sources.tables import create_local_dataframe

# A prediction matches its label if every element's absolute error is within this tolerance.
MATCH_MARGIN = 1e-5
# Changes in an example's loss below this threshold are treated as rounding noise.
LOSS_RESOLUTION = 1e-9

# Columns that `score` can add, as name -> (SQL type, function of a batch and its predictions).
MEASURES: dict[str, tuple[str, Callable[[Batch, np.ndarray], np.ndarray]]] = {
    "prediction": ("array<double>", lambda batch, predictions: predictions),
    "loss": (
        "double",
        lambda batch, predictions: mean_squared_errors(predictions - batch.labels),
    ),
    "max_error": (
        "double",
        lambda batch, predictions: np.abs(predictions - batch.labels).max(axis=1),
    ),
    "target_known": ("boolean", lambda batch, predictions: batch.known[:, -1]),
    "unknown_context": (
        "int",
        lambda batch, predictions: (~batch.known[:, :-1]).sum(axis=1),
    ),
}

_SNAPSHOT_SUM_COLUMNS = (
    "examples",
    "loss",
    "squared_loss",
    "matches",
    "improved",
    "worsened",
)


def score(
    examples: ExampleSet,
    network: Network,
    keep_columns: Sequence[str] = (),
    measures: Sequence[str] = ("loss",),
    arrange: BatchTransform | None = None,
) -> DataFrame:
    """Score each example, returning `keep_columns` followed by the selected `MEASURES`."""
    if network.shape != examples.shape:
        raise ModelError(
            f"The model has {network.shape}, but the examples have {examples.shape}."
        )
    measure_fns = [MEASURES[name][1] for name in measures]

    def score_batch(batch: Batch) -> list[np.ndarray]:
        predictions = network.predict(batch.features)
        return [measure_fn(batch, predictions) for measure_fn in measure_fns]

    schema = ", ".join(f"{name} {MEASURES[name][0]}" for name in measures)
    return examples.derive(score_batch, schema, keep_columns, arrange=arrange)


def repeats_last(scored: pa.RecordBatch) -> pa.RecordBatch:
    """Stable-sort rows by ascending frequency of their `prediction` to improve compression.

    Compressors skip ahead when they find no match, so they miss duplicates among unique values.
    """
    first_values = pc.list_element(scored["prediction"], 0).to_numpy()
    _, group_ids, counts = np.unique(
        first_values, return_inverse=True, return_counts=True
    )
    return scored.take(counts[group_ids].argsort(kind="stable"))


def matches(errors: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the examples whose errors are all within `MATCH_MARGIN`."""
    # A match implies a tiny loss, so prefilter on loss and check only those rows element-wise.
    is_match = losses <= 2 * MATCH_MARGIN**2
    is_match[is_match] = (np.abs(errors[is_match]) <= MATCH_MARGIN).all(axis=1)
    return is_match


def evaluate_snapshots(examples: ExampleSet, weights: DataFrame) -> DataFrame:
    """Compute each snapshot's MSE and accuracy, overall and per `held_out` split."""

    def mean_where(name: str, condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col(name))),
            F.sum(F.when(condition, F.col("examples"))),
        )

    all_rows = F.lit(True)
    is_validation = F.col("held_out")
    return (
        _compute_snapshot_sums(examples, weights)
        .groupBy("epoch")
        .agg(
            _sum_as_long("examples"),
            mean_where("loss", all_rows).alias("mse"),
            mean_where("matches", all_rows).alias("accuracy"),
            F.sum(F.when(is_validation, F.col("examples")).otherwise(0))
            .cast("long")
            .alias("validation_examples"),
            mean_where("loss", ~is_validation).alias("training_mse"),
            mean_where("loss", is_validation).alias("validation_mse"),
            mean_where("matches", ~is_validation).alias("training_accuracy"),
            mean_where("matches", is_validation).alias("validation_accuracy"),
        )
    )


def compare_snapshots(examples: ExampleSet, weights: DataFrame) -> DataFrame:
    """Compute each snapshot's MSE and count examples improved or worsened since the prior one."""
    count = F.sum("examples")
    label_sums = [f"sum(label_sum[{index}])" for index in range(examples.shape.width)]
    mean_squared_norm = F.aggregate(
        F.expr(f"array({', '.join(label_sums)})"),
        F.lit(0.0),
        lambda acc, x: acc + (x / count) ** 2,
    )
    per_epoch = (
        _compute_snapshot_sums(examples, weights)
        .filter(F.col("examples") > 0)
        .groupBy("epoch")
        .agg(
            (F.sum("loss") / count).alias("mse"),
            (F.sum("label_square") / count - mean_squared_norm / len(label_sums)).alias(
                "baseline_mse"
            ),
            _sum_as_long("improved"),
            _sum_as_long("worsened"),
        )
    )
    best_epoch = F.min_by("epoch", F.struct("mse", "epoch"))
    metrics_df = with_global_aggregates(
        per_epoch, best=best_epoch, first=F.min("epoch"), shared=F.max("baseline_mse")
    )
    has_previous = F.col("epoch") > F.col("first")
    return metrics_df.select(
        "epoch",
        "mse",
        F.col("shared").alias("baseline_mse"),
        F.when(has_previous, F.col("improved")).alias("improved"),
        F.when(has_previous, F.col("worsened")).alias("worsened"),
        (F.col("epoch") == F.col("best")).alias("is_best"),
    )


def estimate_snapshot_losses(sample: ExampleSet, weights: DataFrame) -> DataFrame:
    """Estimate each snapshot's mean loss and standard error; both are null below two examples."""
    count = F.when(F.sum("examples") >= 2, F.sum("examples"))
    mean = F.sum("loss") / count
    variance = F.greatest(F.sum("squared_loss") - count * mean * mean, F.lit(0.0)) / (
        count - 1
    )
    return (
        _compute_snapshot_sums(sample, weights)
        .groupBy("epoch")
        .agg(
            F.sum("examples").cast("long").alias("sampled"),
            mean.alias("mse_estimate"),
            F.sqrt(variance / count).alias("standard_error"),
        )
    )


def ablate_context(examples: ExampleSet, network: Network) -> DataFrame:
    """Compute the MSE with each context slot masked in turn, and without positional encoding."""
    width = examples.shape.width
    slots = range(examples.shape.window_size)
    variants = np.array(["full", "no_positions", *(f"slot_{slot}" for slot in slots)])

    def compute_variant_losses(batch: Batch) -> list[np.ndarray]:
        def total_loss(features: np.ndarray) -> float:
            return mean_squared_errors(network.predict(features) - batch.labels).sum()

        loss_sums = [total_loss(batch.features), total_loss(batch.contexts())]
        for slot in slots:
            masked = batch.features.copy()
            slot_slice = slice(slot * width, (slot + 1) * width)
            masked[:, slot_slice] = batch.positions[slot_slice]
            loss_sums.append(total_loss(masked))
        return [variants, np.array(loss_sums), np.full(len(variants), len(batch))]

    mse_by_variant = (
        examples.derive(
            compute_variant_losses, "variant string, loss double, examples bigint"
        )
        .groupBy("variant")
        .agg((F.sum("loss") / F.sum("examples")).alias("mse"))
    )
    full_mse = F.max(F.when(F.col("variant") == "full", F.col("mse")))
    return with_global_aggregates(mse_by_variant, full=full_mse).select(
        "variant", "mse", F.try_divide("mse", "full").alias("mse_ratio")
    )


def compute_gradient_moments(examples: ExampleSet, network: Network) -> DataFrame:
    """Compute the mean and root mean square (RMS) of the per-example gradients for each cell.

    An example's gradient is an outer product, so its square is the outer product of the squares.
    Both sums are therefore matrix products, and per-example gradients are never materialized.
    """
    shape = network.shape

    def compute_gradient_sums(batch: Batch) -> np.ndarray:
        _, factors = backpropagate(
            shape.layers(network.weights), batch.features, batch.labels, 1
        )
        sums = [(inputs.T @ deltas).ravel() for inputs, deltas in factors]
        squared_sums = [
            (np.square(inputs).T @ np.square(deltas)).ravel()
            for inputs, deltas in factors
        ]
        return np.concatenate([*sums, *squared_sums, np.full(shape.size, len(batch))])

    def sum_segment(segment: int) -> Column:
        return F.sum(
            F.when(F.floor(F.col("index") / shape.size) == segment, F.col("total"))
        )

    cells = create_local_dataframe(
        examples.rows.sparkSession,
        {"cell": np.arange(shape.size)} | shape.cells(),
        "cell int, param string, row_no int, col_no int",
    )
    moments = (
        sum_by_index(examples.partial_totals(compute_gradient_sums))
        .groupBy((F.col("index") % shape.size).alias("cell"))
        .agg(
            (sum_segment(0) / sum_segment(2)).alias("mean_gradient"),
            F.sqrt(sum_segment(1) / sum_segment(2)).alias("rms_gradient"),
        )
    )
    # Clamp the RMS so that rounding cannot push it below the absolute value of the mean.
    clamped_rms = F.greatest("rms_gradient", F.abs("mean_gradient"))
    return (
        cells.join(moments, "cell").drop("cell").withColumn("rms_gradient", clamped_rms)
    )


def _compute_snapshot_sums(examples: ExampleSet, weights: DataFrame) -> DataFrame:
    """Compute partial sums per `epoch` and `held_out`. Epochs without examples still get a row."""
    if "held_out" not in examples.rows.columns:
        examples = examples.over(examples.rows.withColumn("held_out", F.lit(False)))
    sum_fields = ", ".join(f"{name} double" for name in _SNAPSHOT_SUM_COLUMNS)
    schema = f"epoch int, held_out boolean, {sum_fields}, label_square double, label_sum array<double>"
    partial_dfs = []
    for networks, previous in iter_snapshot_groups(weights, examples.shape):
        placeholder_rows = [
            {"epoch": epoch, "held_out": False, "examples": 0.0} for epoch in networks
        ]
        partial_dfs.append(
            create_local_dataframe(weights.sparkSession, placeholder_rows, schema)
        )
        if networks:
            compute_sums = functools.partial(_compute_batch_sums, networks, previous)
            partial_dfs.append(examples.derive(compute_sums, schema, uses=["held_out"]))
    return functools.reduce(DataFrame.union, partial_dfs)


def _compute_batch_sums(
    networks: dict[int, Network], previous: Network | None, batch: Batch
) -> list[np.ndarray]:
    held_out = batch.columns["held_out"]
    split_masks = np.stack([~held_out, held_out]).astype(float)
    previous_losses = (
        mean_squared_errors(previous.predict(batch.features) - batch.labels)
        if previous
        else np.nan
    )
    sums = []
    for network in networks.values():
        errors = network.predict(batch.features) - batch.labels
        losses = mean_squared_errors(errors)
        improvement = previous_losses - losses
        previous_losses = losses
        change_masks = [improvement > LOSS_RESOLUTION, improvement < -LOSS_RESOLUTION]
        terms = [
            np.ones(len(batch)),
            losses,
            losses**2,
            matches(errors, losses),
            *change_masks,
        ]
        sums.append(split_masks @ np.stack(terms, axis=1))
    num_networks = len(networks)
    return [
        np.repeat(list(networks), 2),
        np.tile([False, True], num_networks),
        *np.concatenate(sums).T,
        np.tile(split_masks @ mean_squared_errors(batch.labels), num_networks),
        np.tile(split_masks @ batch.labels, (num_networks, 1)),
    ]


def _sum_as_long(name: str) -> Column:
    return F.sum(name).cast("long").alias(name)
