"""Document quality classifier based on random-indexing word vectors (Kanerva et al., 2000).

Every word has a sparse random index vector derived from its hash. Its word vector is the sum of its
neighbours' index vectors across the corpus. Each document is represented by the mean and standard
deviation of its word vectors, which a temperature-calibrated two-layer network maps to a
probability. Words are hashed into a fixed number of buckets, so the model does not grow with the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.functions.sampling import DEFAULT_SEED
from seqforge.llm.arrays import (
    RaggedArray,
    matrix_to_list_array,
    iter_text_slices,
    hash_words,
)
from seqforge.llm.classifier import Classifier, fit_classifier
from seqforge.llm.documents import (
    SLICE_BYTES,
    collect_examples,
    sample_labelled_documents,
    broadcast_model,
    text_or_empty,
    with_text_columns,
)

WORD_HASH_BUCKETS = 1 << 15
EMBEDDING_DIM = 48
HIDDEN_UNITS = 64
NUM_FEATURES = 2 * EMBEDDING_DIM + 2

# Non-zero entries of an index vector. One byte of the word's hash sets the position of each.
_INDEX_SIGNS = (1, -1, 1, -1)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that classifies their pooled features."""

    word_vectors: np.ndarray
    network: Classifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability of label 1 based on the text alone.

        No rows are dropped. A null or blank text is scored as an empty document.
        """
        model_bc = broadcast_model(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> dict:
            features = pool_word_vectors(texts, model_bc.value.word_vectors)
            return {"score": model_bc.value.network.probabilities(features)[:, 1]}

        return with_text_columns(docs, "score double", score_batch)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit word vectors on all `docs` and train the network on at most `max_examples` of them.

    `labels` has `doc_id` and `quality`. Values other than 0 and 1 are ignored, duplicate labels
    count once, and a document with both labels counts for both classes. If there are no labels,
    every score is 0.5.
    """
    word_vectors = fit_word_vectors(docs)
    vectors_bc = broadcast_model(docs.sparkSession, word_vectors)
    quality_labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sample_df = sample_labelled_documents(
        docs, quality_labels.filter(F.col("label").isin(0, 1)), max_examples, seed
    )
    examples = collect_examples(
        sample_df,
        lambda texts: pool_word_vectors(texts, vectors_bc.value),
        NUM_FEATURES,
    )
    vectors_bc.destroy()
    targets = np.array(examples.labels, int)[examples.classes]
    network = fit_classifier(examples.features, targets, 2, [HIDDEN_UNITS], seed)
    return QualityModel(word_vectors, network)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return an L2-normalized vector for each word hash bucket, or zeros for unused buckets.

    Each task pre-aggregates locally, so even a frequent word shuffles only one row per task. The
    sums are integers, so the result does not depend on partitioning.
    """

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((WORD_HASH_BUCKETS, EMBEDDING_DIM), np.int64)
        for texts in (batch["text"] for batch in batches):
            for row_slice in iter_text_slices(texts, SLICE_BYTES):
                _accumulate_context_vectors(sums.ravel(), hash_words(texts[row_slice]))
        used_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"word_row": used_buckets, "sums": matrix_to_list_array(sums[used_buckets])}
        )

    texts_df = docs.select(text_or_empty().alias("text"))
    partial_sums_df = texts_df.mapInArrow(
        sum_context_vectors, "word_row bigint, sums array<bigint>"
    )
    vector_sum = F.array(
        *(F.sum(F.col("sums")[i]).cast("float") for i in range(EMBEDDING_DIM))
    )
    table = partial_sums_df.groupBy("word_row").agg(vector_sum.alias("sums")).toArrow()

    vectors = np.zeros((WORD_HASH_BUCKETS, EMBEDDING_DIM), np.float32)
    sums = (
        table["sums"].combine_chunks().flatten().to_numpy().reshape(-1, EMBEDDING_DIM)
    )
    vectors[table["word_row"].to_numpy()] = sums
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, word_vectors: np.ndarray) -> np.ndarray:
    """Return the mean and standard deviation of each text's word vectors, plus two count features.

    The count features are the log word count and the log ratio of words to distinct hash buckets.
    """
    words = hash_words(texts)
    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for pooled, buckets in zip(
        features, RaggedArray(_word_bucket_indices(words), words.offsets).rows()
    ):
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        vectors = word_vectors[unique_buckets].astype(np.float64)
        weights = counts / max(len(buckets), 1)
        mean = weights @ vectors
        pooled[:EMBEDDING_DIM] = mean
        pooled[EMBEDDING_DIM:-2] = np.sqrt(
            np.maximum(weights @ vectors**2 - mean**2, 0)
        )
        pooled[-2:] = np.log1p(len(buckets)), np.log1p(len(buckets)) - np.log1p(
            len(unique_buckets)
        )
    return features


def _word_bucket_indices(words: RaggedArray) -> np.ndarray:
    return ((words.values >> 32) % WORD_HASH_BUCKETS).astype(np.int32)


def _accumulate_context_vectors(flat_sums: np.ndarray, words: RaggedArray) -> None:
    """Add the index vectors of adjacent words in the same text to each word's bucket, in place."""
    text_indices = words.owners()
    left = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    row_starts = _word_bucket_indices(words).astype(np.int64) * EMBEDDING_DIM
    for word_indices, neighbour_indices in ((left, left + 1), (left + 1, left)):
        starts = row_starts[word_indices]
        hashes = words.values[neighbour_indices]
        for byte_index, sign in enumerate(_INDEX_SIGNS):
            np.add.at(
                flat_sums,
                starts + (hashes >> 8 * byte_index).astype(np.uint8) % EMBEDDING_DIM,
                sign,
            )
