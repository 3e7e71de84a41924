"""Partition training examples once so that each averaging round reads only its own data.

A seeded hash assigns windows to packs of a few thousand and orders them within each pack. Packs are
stored in the shared checkpoint directory as token ids plus any vectors that are not broadcast.
The layout is independent of the input partitioning and spreads hot sequences across packs.
Recovering from a lost executor only requires rereading its files.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.errors import NoExamplesError
from seqforge.functions.sampling import random_key
from seqforge.model.example_set import Batch, ExampleSet, with_window
from seqforge.model.network import Network, mean_squared_errors
from seqforge.model.pack_vectors import with_rare_vectors
from seqforge.model.scoring import matches
from seqforge.model.settings import TrainingSettings
from seqforge.model.store import build_validated_shape
from seqforge.operators.dictionary import Dictionary
from seqforge.session import should_cache_examples, get_core_count, default_settings
from seqforge.sources.tables import SMALL_ROW_GROUP_OPTIONS
from seqforge.sources.workspace import shuffle_cleanup, temporary_folder

SHARES_PER_PACK = 16
MAX_PACKS_PER_FILE = 8192
# Small averaging rounds get one file per core, up to this limit. Large rounds get their read
# parallelism from small row groups, which keeps the file count proportional to the data size.
_MAX_SMALL_FILES = 32
_PACK_WRITE_OPTIONS = SMALL_ROW_GROUP_OPTIONS | {"parquet.enable.dictionary": "false"}
# Pack rows are large; without this limit a worker would receive and retain hundreds at a time.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 1024 * 1024)
}
# Sentinel `round_no` for examples that are scored but never trained on.
_NO_ROUND = -1


@dataclass(frozen=True)
class EpochLayout:
    """The number of averaging rounds per epoch, and of packs and files per round.

    Only `files` depends on the cluster, and it does not affect the trained model.
    """

    rounds: int
    packs: int
    files: int

    @classmethod
    def plan(
        cls, num_examples: int, settings: TrainingSettings, num_cores: int
    ) -> EpochLayout:
        """Compute the layout for `num_examples` examples."""
        rounds = settings.rounds_per_epoch
        num_packs = max(
            1,
            math.ceil(num_examples / (rounds * SHARES_PER_PACK * settings.share_size)),
        )
        num_files = max(
            min(num_packs, num_cores, _MAX_SMALL_FILES),
            math.ceil(num_packs / MAX_PACKS_PER_FILE),
        )
        return cls(rounds, num_packs, num_files)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for the means and variances of a set of examples."""

    examples: int
    feature_square: float
    label_square: float
    feature_sum: np.ndarray
    label_sum: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(
            *(a + b for a, b in zip(vars(self).values(), vars(other).values()))
        )

    @property
    def mean_label(self) -> np.ndarray:
        """The mean label, which is the constant prediction that minimizes MSE."""
        return self.label_sum / self.examples

    def constant_mse(self, prediction: np.ndarray) -> float | None:
        """Return the MSE of a constant prediction, or None if there are no examples."""
        if not self.examples:
            return None
        offset = prediction @ (prediction - 2 * self.mean_label)
        return float(self.label_square / self.examples + offset) / len(prediction)


@dataclass(frozen=True)
class EvaluationMetrics:
    """A network's metrics on a set of examples. Means are None if the set is empty."""

    examples: float
    loss: float
    matches: float

    def __add__(self, other: EvaluationMetrics) -> EvaluationMetrics:
        return EvaluationMetrics(
            *(a + b for a, b in zip(vars(self).values(), vars(other).values()))
        )

    @property
    def mse(self) -> float | None:
        """The mean loss."""
        return self.loss / self.examples if self.examples else None

    @property
    def accuracy(self) -> float | None:
        """The fraction of examples whose prediction matches the label in every element."""
        return self.matches / self.examples if self.examples else None


@dataclass(frozen=True)
class TrainingSet:
    """Packed examples, available as a full set and per averaging round of an epoch."""

    everything: ExampleSet
    rounds: Sequence[ExampleSet]
    train: Moments
    validation: Moments
    fit_on_all: bool

    @property
    def examples(self) -> int:
        """The total number of examples across both splits."""
        return self.train.examples + self.validation.examples

    @property
    def fitted(self) -> Moments:
        """The moments of the examples used for training."""
        return self.train + self.validation if self.fit_on_all else self.train

    def evaluate(self, network: Network) -> tuple[EvaluationMetrics, EvaluationMetrics]:
        """Score the training and validation splits in one pass."""
        return self._score(self.everything, network)

    def validate(self, network: Network) -> EvaluationMetrics:
        """Score the validation split, reading only its partition if it is stored separately."""
        rows = self.everything.rows
        pruned_rows = (
            rows if self.fit_on_all else rows.filter(F.col("round_no") == _NO_ROUND)
        )
        return self._score(self.everything.over(pruned_rows), network)[1]

    def _score(
        self, examples: ExampleSet, network: Network
    ) -> tuple[EvaluationMetrics, EvaluationMetrics]:
        def compute_metric_sums(batch: Batch) -> np.ndarray:
            errors = network.predict(batch.features) - batch.labels
            losses = mean_squared_errors(errors)
            return _sum_by_split(
                batch, np.stack([losses, matches(errors, losses)], axis=1)
            )

        totals = examples.total(compute_metric_sums, ["held_out"], length=6)
        train, validation = (
            (np.zeros(6) if totals is None else totals).reshape(2, -1).tolist()
        )
        return EvaluationMetrics(*train), EvaluationMetrics(*validation)


@contextmanager
def training_set(
    windows: DataFrame,
    dictionary: Dictionary,
    settings: TrainingSettings,
    *,
    count: int,
    keys: Sequence[str] = ("seq_id", "pos"),
    held_out: Column | None = None,
    fit_on_all: bool = False,
) -> Iterator[TrainingSet]:
    """Pack `windows` into a `TrainingSet` and release its storage when the context exits.

    `keys` identify a window, and `count` is the exact number of windows. Rows flagged by `held_out`
    form the validation split, which is also used for training if `fit_on_all` is set.
    """
    spark = windows.sparkSession
    build_validated_shape(settings.window_size, dictionary.width)
    layout = EpochLayout.plan(count, settings, get_core_count(spark))
    flagged_windows = with_window(windows).select(
        *keys,
        "window",
        (F.lit(False) if held_out is None else held_out).alias("held_out"),
    )
    hashed_windows = flagged_windows.withColumn(
        "draw", random_key("order", settings.seed, *keys)
    )
    packs = _pack_windows(
        hashed_windows, layout, fit_on_all, list_tokens=not dictionary.fits_broadcast
    )

    with (
        temporary_folder(spark, "training-set") as output_dir,
        default_settings(spark, _SMALL_ARROW_BATCH_CONF),
    ):
        path = f"{output_dir}/packs"
        # Training reads only the packs, so clean up intermediate and shuffle files after the write.
        with temporary_folder(spark, "packing") as scratch_dir, shuffle_cleanup(spark):
            if dictionary.fits_broadcast:
                examples = ExampleSet.of_packed(packs, dictionary, settings.window_size)
            else:
                examples = with_rare_vectors(
                    packs, dictionary, settings.window_size, scratch_dir
                )
            examples.rows.write.options(**_PACK_WRITE_OPTIONS).partitionBy(
                "round_no"
            ).parquet(path)
        stored = spark.read.schema(examples.rows.schema).parquet(path)
        all_examples = examples.over(stored)
        train, validation = _compute_moments(all_examples)
        if not fit_on_all and not train.examples:
            raise NoExamplesError("The training split is empty.")
        # Gradient descent uses float32, which is twice as fast; sums and scores use float64.
        float32_examples = all_examples.read_as(dtype=np.float32)
        with _cache_rounds(
            stored, layout.rounds, should_cache_examples(spark)
        ) as round_dfs:
            examples_by_round = [
                float32_examples.over(round_df) for round_df in round_dfs
            ]
            yield TrainingSet(
                all_examples, examples_by_round, train, validation, fit_on_all
            )


@contextmanager
def _cache_rounds(
    stored: DataFrame, rounds: int, cache: bool
) -> Iterator[list[DataFrame]]:
    """Yield one DataFrame per averaging round, lazily cached if `cache` is set.

    Named temp views make the cached data identifiable in storage reports.
    """
    spark = stored.sparkSession
    suffix = uuid.uuid4().hex[:8]
    view_names = [
        f"training_examples_{round_no}_{suffix}" for round_no in range(rounds)
    ]
    try:
        for round_no, view_name in enumerate(view_names):
            stored.filter(f"round_no = {round_no}").select("window").createTempView(
                view_name
            )
            if cache:
                spark.catalog.cacheTable(view_name)
        yield [spark.table(view_name) for view_name in view_names]
    finally:
        for view_name in view_names:
            spark.catalog.dropTempView(view_name)


def _pack_windows(
    hashed_windows: DataFrame, layout: EpochLayout, fit_on_all: bool, list_tokens: bool
) -> DataFrame:
    """Bucket windows into packs by their `draw` hash. Each partition holds one file's packs."""
    rounds = layout.rounds
    num_packs = layout.packs
    num_files = layout.files

    def build_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in _iter_groups(batches, "key"):
            pack_no, is_training = divmod(key, 2)
            sorted_group = group.sort_by("draw")
            token_ids = sorted_group["window"].combine_chunks().flatten().to_numpy()
            columns = {
                "held_out": [sorted_group["held_out"].to_numpy()],
                "window": [token_ids.tobytes()],
                "round_no": pa.array(
                    [pack_no % rounds if is_training else _NO_ROUND], pa.int32()
                ),
            }
            if list_tokens:
                columns |= {"pack_no": [pack_no], "tokens": [np.unique(token_ids)]}
            yield pa.record_batch(columns)

    is_training_col = F.lit(fit_on_all) | ~F.col("held_out")
    pack_no_col = F.pmod("draw", F.lit(rounds * num_packs))
    token_fields = ", pack_no bigint, tokens array<bigint>" if list_tokens else ""
    return (
        hashed_windows.select("draw", "held_out", "window")
        .repartitionById(
            rounds * num_files, (pack_no_col % (rounds * num_files)).cast("int")
        )
        # A single integer sort key lets Spark sort without comparing rows.
        .withColumn("key", 2 * pack_no_col + F.when(is_training_col, 1).otherwise(0))
        .sortWithinPartitions("key")
        .mapInArrow(
            build_packs,
            f"held_out array<boolean>, window binary, round_no int{token_fields}",
        )
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.Table]]:
    """Yield `(value, rows)` for each value of a sorted column. A group may span several batches."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in itertools.pairwise([0, *run_ends])
            )

    for value, runs in itertools.groupby(
        iter_runs(), lambda run: run[column][0].as_py()
    ):
        yield value, pa.Table.from_batches(runs)


def _compute_moments(examples: ExampleSet) -> list[Moments]:
    def compute_moment_sums(batch: Batch) -> np.ndarray:
        squared_norms = [
            np.einsum("ij,ij->i", matrix, matrix)
            for matrix in (batch.features, batch.labels)
        ]
        return _sum_by_split(
            batch, np.stack(squared_norms, axis=1), batch.features, batch.labels
        )

    shape = examples.shape
    totals = examples.total(
        compute_moment_sums, ["held_out"], length=2 * (3 + shape.inputs + shape.width)
    )
    if totals is None:
        raise NoExamplesError("No sequence has enough tokens to fill a window.")
    return [
        Moments(
            round(split_sums[0]),
            split_sums[1],
            split_sums[2],
            *np.split(split_sums[3:], [shape.inputs]),
        )
        for split_sums in totals.reshape(2, -1)
    ]


def _sum_by_split(batch: Batch, *terms: np.ndarray) -> np.ndarray:
    """Return the row count and column sums of `terms` for the training, then validation split."""
    held_out = batch.columns["held_out"]
    split_masks = np.stack([~held_out, held_out]).astype(float)
    return np.hstack(
        [
            split_masks.sum(axis=1, keepdims=True),
            *(split_masks @ term for term in terms),
        ]
    ).ravel()
