"""Run NumPy computations on examples inside Spark tasks.

Spark expressions are inefficient for matrix multiplication, so it runs on Arrow batches instead.
If the dictionary fits in a broadcast, only token ids are sent to Python and the vectors are looked
up there. A larger dictionary is first joined block by block. Computations receive the same `Batch`
in both cases.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from seqforge.functions.vectors import positional_encoding_matrix
from seqforge.model.network import NetworkShape
from seqforge.operators.block_lookup import replace_ids_by_vectors
from seqforge.operators.dictionary import Dictionary

# Windows per NumPy call: enough to amortize call overhead, few enough to fit in the CPU cache.
WINDOWS_PER_SLICE = 1024
# Bytes of the `window` column to unpack at a time. A single row may hold thousands of windows.
UNPACKED_BYTES = 1024 * 1024
# Partial sums larger than this across all tasks are aggregated with a shuffle, not on the driver.
MAX_FETCHED_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Batch:
    """Examples stored as `indexes` into a `vectors` matrix: one per context token, then the target.

    Unknown tokens have index -1, which points to a row of zeros. Dense arrays are built lazily.
    `columns` holds additional per-example values. `row_ends` holds the end offset of each Spark
    row's examples and is only set on an unsliced batch.
    """

    vectors: np.ndarray
    positions: np.ndarray
    indexes: np.ndarray
    columns: Mapping[str, np.ndarray]
    row_ends: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.indexes)

    def __getitem__(self, key: slice | np.ndarray) -> Batch:
        columns = {name: values[key] for name, values in self.columns.items()}
        return Batch(self.vectors, self.positions, self.indexes[key], columns)

    @property
    def known(self) -> np.ndarray:
        """Boolean mask of the tokens that are in the dictionary."""
        return self.indexes >= 0

    def contexts(self) -> np.ndarray:
        """Return a new array of concatenated context vectors, without positional encoding."""
        return self.vectors.take(self.indexes[:, :-1], axis=0).reshape(len(self), -1)

    @cached_property
    def features(self) -> np.ndarray:
        """The context vectors with positional encoding added."""
        features = self.contexts()
        features += self.positions
        return features

    @cached_property
    def labels(self) -> np.ndarray:
        """The vectors of the target tokens."""
        return self.vectors.take(self.indexes[:, -1], axis=0)


BatchFunction = Callable[[Batch], Sequence[np.ndarray]]
BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class BatchReader:
    """The part of an `ExampleSet` that is serialized to executors to read Arrow batches."""

    shape: NetworkShape
    vectors: Broadcast | None
    slice_size: int | None = WINDOWS_PER_SLICE
    dtype: type = np.float64

    def batches(
        self, record_batch: pa.RecordBatch, uses: Sequence[str] = ()
    ) -> Iterator[Batch]:
        """Yield the examples in the `window` column, in slices or in batches of whole rows."""
        num_chunks = min(
            len(record_batch),
            1 + record_batch.column("window").nbytes // UNPACKED_BYTES,
        )
        for start, end in itertools.pairwise(
            np.linspace(0, len(record_batch), num_chunks + 1, dtype=int)
        ):
            yield from self._unpack(record_batch.slice(start, end - start), uses)

    def _unpack(
        self, record_batch: pa.RecordBatch, uses: Sequence[str]
    ) -> Iterator[Batch]:
        window_size = self.shape.window_size
        width = self.shape.width
        windows = record_batch.column("window")
        rare_entries = (
            windows.field("rare").flatten()
            if pa.types.is_struct(windows.type)
            else None
        )
        if pa.types.is_list(windows.type):
            values = windows.flatten().to_numpy()
            lengths = windows.value_lengths().to_numpy()
        else:
            storage_dtype = np.float64 if self.vectors is None else np.int64
            packed = windows if rare_entries is None else windows.field("ids")
            arrays = [np.frombuffer(item.as_buffer(), storage_dtype) for item in packed]
            values = np.concatenate(arrays)
            lengths = np.array([len(item) for item in arrays])
        vectors, indices = (
            self._look_up_with(rare_entries, values)
            if rare_entries
            else self._look_up(values)
        )
        indices = indices.reshape(-1, window_size + 1)
        full_batch = Batch(
            vectors,
            positional_encoding_matrix(window_size, width).ravel().astype(self.dtype),
            indices,
            {name: _arrow_to_numpy(record_batch.column(name)) for name in uses},
            lengths.cumsum() // (len(values) // len(indices)),
        )
        if self.slice_size is None:
            yield full_batch
        else:
            for start in range(0, len(full_batch), self.slice_size):
                yield full_batch[start : start + self.slice_size]

    def apply(
        self,
        batch_fn: BatchFunction,
        record_batch: pa.RecordBatch,
        schema: pa.Schema,
        passthrough_cols: Sequence[str],
        uses: Sequence[str] = (),
    ) -> pa.RecordBatch:
        """Return the `passthrough_cols` followed by the columns computed by `batch_fn`."""
        with np.errstate(over="ignore", invalid="ignore"):
            results = [batch_fn(batch) for batch in self.batches(record_batch, uses)]
        computed_cols = [
            _numpy_to_arrow(np.concatenate(column)) for column in zip(*results)
        ]
        return pa.record_batch(
            [*map(record_batch.column, passthrough_cols), *computed_cols], schema.names
        ).cast(schema)

    def _look_up_with(
        self, rare_entries: pa.StructArray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ids in both the broadcast dictionary and the rows' inline `rare_entries`."""
        codes, unique_ids = pd.factorize(ids)
        matrix, broadcast_indices = self._look_up(unique_ids)
        vectors = matrix.take(np.r_[broadcast_indices, -1], axis=0)
        is_known = broadcast_indices >= 0
        rare_indices = pd.Index(unique_ids).get_indexer(
            rare_entries.field("token").to_numpy()
        )
        rare_values = rare_entries.field("embedding").flatten().to_numpy()
        vectors[rare_indices], is_known[rare_indices] = (
            rare_values.reshape(len(rare_entries), -1),
            True,
        )
        return vectors, np.where(is_known[codes], codes, -1)

    def _look_up(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.vectors is None:
            joined_vectors = values.reshape(-1, self.shape.width)
            indices = np.where(
                np.isnan(joined_vectors[:, 0]), -1, np.arange(len(joined_vectors))
            )
            return (
                _append_zero_row(joined_vectors).astype(self.dtype, copy=False),
                indices,
            )
        # Python workers reuse the broadcast value across tasks, so cache the lookup table in it.
        broadcast_value = self.vectors.value
        if self.dtype not in broadcast_value:
            matrix = _append_zero_row(broadcast_value["vectors"]).astype(
                self.dtype, copy=False
            )
            broadcast_value[self.dtype] = pd.Index(broadcast_value["tokens"]), matrix
        token_index, matrix = broadcast_value[self.dtype]
        return matrix, token_index.get_indexer(values)


@dataclass(frozen=True)
class ExampleSet:
    """A DataFrame whose `window` column holds one or more concatenated windows, and its reader.

    The column is either an array or its raw bytes, which Spark stores and transfers much faster.
    It may also be a struct of such `ids` and the `rare` entries missing from the reader's broadcast.
    """

    rows: DataFrame
    reader: BatchReader
    dictionary: Dictionary

    @classmethod
    def of(
        cls, windows: DataFrame, dictionary: Dictionary, window_size: int
    ) -> ExampleSet:
        """Build an example set from the `context` and `target` columns."""
        return cls.of_packed(with_window(windows), dictionary, window_size)

    @classmethod
    def of_packed(
        cls, df: DataFrame, dictionary: Dictionary, window_size: int
    ) -> ExampleSet:
        """Build an example set from a `window` column of `window_size + 1` token ids per example."""
        shape = NetworkShape(window_size, dictionary.width)
        if not dictionary.fits_broadcast:
            joined_df = replace_ids_by_vectors(df, "window", dictionary)
            return cls(joined_df, BatchReader(shape, None), dictionary)
        return cls(df, BatchReader(shape, dictionary.shared_matrix), dictionary)

    @property
    def shape(self) -> NetworkShape:
        """The network shape that matches these examples."""
        return self.reader.shape

    def over(self, df: DataFrame) -> ExampleSet:
        """Return a copy backed by `df`, a filtered, extended, cached or stored version of `rows`."""
        return replace(self, rows=df)

    def read_as(self, **options: int | type | None) -> ExampleSet:
        """Return a copy whose reader uses a different `slice_size` or `dtype`."""
        return replace(self, reader=replace(self.reader, **options))

    def derive(
        self,
        batch_fn: BatchFunction,
        schema: str,
        passthrough_cols: Sequence[str] = (),
        uses: Sequence[str] = (),
        arrange: BatchTransform | None = None,
    ) -> DataFrame:
        """Apply `batch_fn`, which returns one array per column of `schema`, to every batch.

        If `passthrough_cols` are given, they come first in the output and `batch_fn` must return
        one value per input row. Otherwise it may return a few rows of partial sums. `uses` lists
        the additional columns it reads. `arrange` optionally reorders each batch's output rows.
        """
        reader = self.reader
        output_schema = self.output_schema(schema, passthrough_cols)
        arrow_schema = to_arrow_schema(output_schema)

        def map_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                result = reader.apply(
                    batch_fn, record_batch, arrow_schema, passthrough_cols, uses
                )
                yield arrange(result) if arrange else result

        return self.rows.select(*passthrough_cols, *uses, "window").mapInArrow(
            map_partition, output_schema
        )

    def total(
        self,
        batch_fn: Callable[[Batch], np.ndarray],
        uses: Sequence[str] = (),
        length: int | None = None,
    ) -> np.ndarray | None:
        """Sum a fixed-size vector over all batches, or return None if there are no examples.

        Each task sums its own batches, and a shuffle combines the partial sums. For materialized
        rows, whose partition count is known up front, pass the vector's `length`: partial sums
        totalling only a few megabytes are then collected directly to the driver, which saves a
        stage in every averaging round.
        """
        partials_df = self.partial_totals(batch_fn, uses)
        if (
            length
            and 8 * length * self.rows.rdd.getNumPartitions() <= MAX_FETCHED_BYTES
        ):
            sums = partials_df.toArrow().column("total").combine_chunks()
            return (
                sums.flatten().to_numpy().reshape(len(sums), -1).sum(0)
                if len(sums)
                else None
            )
        totals = sum_by_index(partials_df).toArrow().sort_by("index")
        return totals.column("total").to_numpy() if totals.num_rows else None

    def partial_totals(
        self,
        batch_fn: Callable[[Batch], np.ndarray],
        uses: Sequence[str] = (),
        merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    ) -> DataFrame:
        """Merge and flatten the batch results into one `total` row per non-empty partition."""
        reader = self.reader

        def reduce_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = (
                batch
                for record_batch in record_batches
                for batch in reader.batches(record_batch, uses)
            )
            with np.errstate(over="ignore", invalid="ignore"):
                results = map(batch_fn, batches)
                total = reduce(merge, results, next(results, None))
            if total is not None:
                yield pa.record_batch({"total": _numpy_to_arrow(total.reshape(1, -1))})

        required_cols = [*uses, "window"]
        input_df = (
            self.rows
            if self.rows.columns == required_cols
            else self.rows.select(*required_cols)
        )
        return input_df.mapInArrow(
            reduce_partition, StructType().add("total", ArrayType(DoubleType()))
        )

    def output_schema(self, schema: str, passthrough_cols: Sequence[str]) -> StructType:
        """Return a schema with the `passthrough_cols` followed by the fields of `schema`."""
        return StructType(
            [
                *(self.rows.schema[name] for name in passthrough_cols),
                *StructType.fromDDL(schema),
            ]
        )


def with_window(windows: DataFrame) -> DataFrame:
    """Add a `window` column containing the `context` ids followed by `target`."""
    return windows.withColumn(
        "window", F.concat("context", F.array("target")).cast("array<long>")
    )


def sum_by_index(partials_df: DataFrame) -> DataFrame:
    """Sum the output of `partial_totals` element-wise into one `total` per `index`."""
    exploded_df = partials_df.select(F.posexplode("total").alias("index", "total"))
    return exploded_df.groupBy("index").agg(F.sum("total").alias("total"))


def _append_zero_row(vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors, np.zeros(vectors.shape[1])])


def _arrow_to_numpy(values: pa.Array) -> np.ndarray:
    flat = values.flatten() if pa.types.is_list(values.type) else values
    return flat.to_numpy(zero_copy_only=False)


def _numpy_to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
