"""Model persistence with one row per cell: `param`, `row_no`, `col_no`, `weight` and `velocity`.

A saved model is a directory of Parquet files plus a small manifest. The manifest is written last
and records the cell count, so missing, partially written or corrupt models are rejected on load.
"""

from __future__ import annotations

import functools
import json
import operator
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.errors import ModelError
from seqforge.model.network import Network, NetworkShape
from seqforge.session import get_broadcast_limit, get_shuffle_partitions
from seqforge.sources import files
from seqforge.sources.tables import create_local_dataframe, write_table

CELL_SCHEMA = "param string, row_no int, col_no int, weight double, velocity double"
MANIFEST_FILE = "_model.json"

# Data-parallel training copies the model to every task, so model size has a hard limit.
MAX_MODEL_BYTES = 1 << 30
_BYTES_PER_CELL = 16
_EPOCH_PATH_PATTERN = re.compile(r".*/epoch=(-?\d+)(?:/[^/]*)?")


def network_to_dataframe(spark: SparkSession, network: Network) -> DataFrame:
    """Convert a network to a DataFrame with one row per cell."""
    values = {"weight": network.weights, "velocity": network.velocity}
    return create_local_dataframe(spark, network.shape.cells() | values, CELL_SCHEMA)


def save_network(
    spark: SparkSession,
    network: Network,
    path: str,
    metadata: Mapping[str, Any] | None = None,
    with_velocity: bool = True,
) -> None:
    """Save a network, overwriting any model at `path`. `metadata` is stored in the manifest."""
    cells = network_to_dataframe(spark, network)
    if not with_velocity:
        cells = cells.withColumn("velocity", F.lit(None).cast("double"))
    write_table(cells.coalesce(1), path, "overwrite")
    shape = network.shape
    dimensions = {
        "cells": shape.size,
        "window_size": shape.window_size,
        "width": shape.width,
    }
    files.publish_text(
        spark, f"{path}/{MANIFEST_FILE}", json.dumps({**(metadata or {}), **dimensions})
    )


def load_network(spark: SparkSession, path: str) -> Network:
    """Load the network at `path`. Velocity defaults to 0 if it was not saved."""
    manifest = read_manifest(spark, path)
    cells = spark.read.schema(CELL_SCHEMA).parquet(path)
    _check_cell_count(path, cells.count(), manifest)
    shape = build_validated_shape(manifest["window_size"], manifest["width"])
    return _cells_to_network(cells.filter(_is_within_shape(shape)).toArrow(), shape)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a fully written model exists at `path`."""
    return files.exists(spark, f"{path}/{MANIFEST_FILE}")


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a saved model's dimensions and metadata from its manifest."""
    if not is_saved(spark, path):
        raise ModelError(
            f"There is no complete model at {path}: it is missing or half-written."
        )
    return json.loads(files.read_text(spark, f"{path}/{MANIFEST_FILE}"))


def epoch_path(path: str, epoch: int) -> str:
    """Return the partition directory for one epoch's model under `path`."""
    return f"{path}/epoch={epoch}"


def list_saved_epochs(spark: SparkSession, path: str) -> list[int]:
    """List the epochs under `path` that have a fully written model, in ascending order."""
    return _parse_epochs(files.glob(spark, f"{path}/epoch=*/{MANIFEST_FILE}"))


def save_snapshots(weights: DataFrame, path: str) -> None:
    """Save each `epoch` in `weights` as a separate model, overwriting that epoch's partition.

    The highest epoch is the final model and retains its velocity. Earlier epochs are only used for
    scoring, so their velocity is not saved.
    """
    spark = weights.sparkSession
    first_layer = F.when(F.col("param") == "W1", F.struct("row_no", "col_no"))
    model_sizes = (
        weights.groupBy("epoch")
        .agg(
            F.count("*").alias("cells"),
            F.greatest(F.max(first_layer.row_no) + 1, F.lit(1)).alias("inputs"),
            F.greatest(F.max(first_layer.col_no) + 1, F.lit(1)).alias("width"),
        )
        .collect()
    )
    is_final = F.col("epoch") == max((row.epoch for row in model_sizes), default=None)
    (
        weights.withColumn("velocity", F.when(is_final, F.col("velocity")))
        .repartition(get_shuffle_partitions(spark), "epoch")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )
    for epoch, num_cells, num_inputs, width in model_sizes:
        manifest = {
            "cells": num_cells,
            "window_size": -(-num_inputs // width),
            "width": width,
        }
        files.publish_text(
            spark, f"{epoch_path(path, epoch)}/{MANIFEST_FILE}", json.dumps(manifest)
        )


def load_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Load the cells and `epoch` of every model under `path`, validating that each is complete."""
    epochs = _parse_epochs(files.glob(spark, f"{path}/epoch=*"))
    if not epochs:
        raise ModelError(f"There is no model under {path}.")
    manifests = {
        epoch: read_manifest(spark, epoch_path(path, epoch)) for epoch in epochs
    }
    cells = spark.read.schema(f"{CELL_SCHEMA}, epoch int").parquet(path)
    cell_counts = dict(cells.groupBy("epoch").count().collect())
    for epoch, manifest in manifests.items():
        _check_cell_count(epoch_path(path, epoch), cell_counts.get(epoch, 0), manifest)
    return cells.select("epoch", "param", "row_no", "col_no", "weight", "velocity")


def get_latest_snapshot(weights: DataFrame, shape: NetworkShape) -> tuple[int, Network]:
    """Return the highest epoch in `weights` and its network."""
    epoch = _select_epoch(weights, F.max("epoch"))
    return epoch, _restore_networks(weights, shape, [epoch])[epoch]


def get_earliest_snapshot(weights: DataFrame, shape: NetworkShape) -> Network:
    """Return the network for the lowest epoch in `weights`, with its velocity reset to 0."""
    epoch = _select_epoch(weights, F.min("epoch"))
    return Network.at_rest(
        shape, _restore_networks(weights, shape, [epoch])[epoch].weights
    )


def iter_snapshot_groups(
    weights: DataFrame, shape: NetworkShape
) -> Iterator[tuple[dict[int, Network], Network | None]]:
    """Yield the networks in `weights`, keyed by epoch, in groups sized to the broadcast limit.

    Each group is paired with the last network of the previous group. At least one group is always
    yielded, even if it is empty.
    """
    epochs = sorted(row.epoch for row in weights.select("epoch").distinct().collect())
    zero_velocity_df = weights.withColumn("velocity", F.lit(0.0))
    group_size = max(
        1, get_broadcast_limit(weights.sparkSession) // (shape.size * _BYTES_PER_CELL)
    )
    previous = None
    for start in range(0, max(len(epochs), 1), group_size):
        networks = _restore_networks(
            zero_velocity_df, shape, epochs[start : start + group_size]
        )
        yield networks, previous
        previous = next(reversed(networks.values()), None)


def build_validated_shape(window_size: int, width: int) -> NetworkShape:
    """Build a network shape, raising `ModelError` if it is too large to copy to every task."""
    shape = NetworkShape(window_size, width)
    if shape.size * _BYTES_PER_CELL > MAX_MODEL_BYTES:
        raise ModelError(
            f"A network with {shape.size} cells is too large to copy to each task."
        )
    return shape


def _select_epoch(weights: DataFrame, agg_expr: Column) -> int:
    epoch = weights.select(agg_expr).first()[0]
    if epoch is None:
        raise ModelError("The table of weights holds no model.")
    return epoch


def _restore_networks(
    weights: DataFrame, shape: NetworkShape, epochs: Sequence[int]
) -> dict[int, Network]:
    """Collect the networks for `epochs`, filling missing cells with 0.

    Cells outside `shape` are filtered out first, which bounds the data collected to the driver.
    """
    shape = build_validated_shape(shape.window_size, shape.width)
    cells = weights.filter(
        F.col("epoch").isin(list(epochs)) & _is_within_shape(shape)
    ).toArrow()
    return {
        epoch: _cells_to_network(cells.filter(pc.field("epoch") == epoch), shape)
        for epoch in epochs
    }


def _is_within_shape(shape: NetworkShape) -> Column:
    conditions = (
        (F.col("param") == name)
        & F.col("row_no").between(0, num_rows - 1)
        & F.col("col_no").between(0, num_cols - 1)
        for name, (num_rows, num_cols) in shape.params.items()
    )
    return functools.reduce(operator.or_, conditions)


def _cells_to_network(cells: pa.Table, shape: NetworkShape) -> Network:
    state = np.zeros((2, shape.size))
    for name, layer in zip(shape.params, shape.layers(state)):
        layer_cells = cells.filter(pc.field("param") == name)
        values = [
            layer_cells[column].fill_null(0).to_numpy()
            for column in ("weight", "velocity")
        ]
        layer[:, layer_cells["row_no"].to_numpy(), layer_cells["col_no"].to_numpy()] = (
            values
        )
    return Network(shape, *state)


def _check_cell_count(
    path: str, actual_count: int, manifest: Mapping[str, Any]
) -> None:
    if actual_count != manifest["cells"]:
        raise ModelError(
            f"The model at {path} has {actual_count} of its {manifest['cells']} cells."
        )


def _parse_epochs(paths: Sequence[str]) -> list[int]:
    return sorted(int(_EPOCH_PATH_PATTERN.fullmatch(path)[1]) for path in paths)
