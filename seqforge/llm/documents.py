"""Helpers to load documents, apply Arrow kernels to their text, and sample training data."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqforge.errors import ModelError
from seqforge.functions.sampling import uniform
from seqforge.llm.arrays import matrix_to_list_array, iter_text_slices
from seqforge.operators.partitioning import repartition_small_input
from seqforge.sources.tables import table_path

SLICE_BYTES = 2 << 20
MAX_BROADCAST_BYTES = 256 << 20
MAX_CLASSES = 1_000


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all columns of the `documents` table from `tables_dir`."""
    return repartition_small_input(
        spark.read.parquet(table_path(tables_dir, "documents")), "doc_id"
    )


def load_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load `doc_id` and `quality` (0 or 1) from the `labels` table in `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, "labels")).select(
        "doc_id", "quality"
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_text_columns(
    docs: DataFrame,
    schema: str,
    kernel: Callable[[pa.Array], Mapping[str, Any]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `kernel` to batches of whole texts.

    Only the text column is sent to the Python workers, as valid UTF-8 without nulls.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield pa.record_batch(
                    kernel(texts[row_slice]), arrow_schema
                ).to_struct_array()

    other_cols = [
        "`{}`".format(name.replace("`", "``"))
        for name in docs.drop(*spark_schema.names).columns
    ]
    return docs.select(
        *other_cols, F.inline(F.array(run_kernel(F.make_valid_utf8(text_or_empty()))))
    )


class _PickledByValue:
    """Wrapper that unpickles to the wrapped object, even where its class cannot be imported."""

    def __init__(self, value: object) -> None:
        self.content = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)


Model = TypeVar("Model")


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model after checking its size. Python workers cache it across tasks."""
    wrapped = _PickledByValue(model)
    if len(wrapped.content) > MAX_BROADCAST_BYTES:
        raise ModelError(
            f"A model of {len(wrapped.content):,} bytes is too large to broadcast."
        )
    return spark.sparkContext.broadcast(wrapped)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int, balanced: bool = False
) -> DataFrame:
    """Sample up to `limit` rows of `doc_id`, `label` and `text` by hashing the id.

    `labels` has `doc_id` and `label`; rows with a null or no matching document are ignored. An id
    with multiple labels can be sampled once per label, and an id with multiple texts uses the
    lexicographically smallest. With `balanced`, each label gets roughly the same number of rows,
    and rare labels keep all of theirs.
    """
    texts = select_id_and_text(docs)
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(texts, "doc_id", "left_semi")
    )
    priority = uniform("labelled sample", seed, "doc_id")
    if balanced:
        label_counts = (
            valid_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
        )
        if len(label_counts) > MAX_CLASSES:
            raise ModelError(f"A classifier can learn at most {MAX_CLASSES} labels.")
        if label_counts:
            priority *= F.create_map(*(F.lit(x) for row in label_counts for x in row))[
                F.col("label")
            ]
    sampled = F.broadcast(
        valid_labels.orderBy(priority, "doc_id", "label").limit(limit)
    )
    return (
        texts.join(sampled, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


@dataclass(frozen=True)
class TrainingSample:
    """Training data with one `features` row and one `classes` index into `labels` per example."""

    features: np.ndarray
    classes: np.ndarray
    labels: list


def collect_examples(
    sample: DataFrame, featurize: Callable[[pa.Array], np.ndarray], num_features: int
) -> TrainingSample:
    """Featurize `sample_labelled_documents` output on executors and collect it to the driver."""
    featurized = with_text_columns(
        sample,
        "features array<float>",
        lambda texts: {
            "features": matrix_to_list_array(featurize(texts).astype(np.float32))
        },
    )
    table = featurized.drop("text").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    labels, classes = np.unique(table["label"].to_numpy(), return_inverse=True)
    features = table["features"].combine_chunks().flatten().to_numpy()
    return TrainingSample(
        features.reshape(len(table), num_features), classes, labels.tolist()
    )
