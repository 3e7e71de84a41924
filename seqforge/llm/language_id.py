"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams of length up to four that two texts share, and is
normalized so that self-similarity is 1 (Ionescu et al., 2014). The model uses a Nystroem
approximation over a small set of landmark texts (Williams and Seeger, 2001), with a one-vs-rest
regression per language. N-grams are hashed so that kernel values reduce to matrix products.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqforge.functions.sampling import DEFAULT_SEED, random_key
from seqforge.llm.arrays import RaggedArray, arrow_to_ragged_bytes
from seqforge.llm.classifier import fit_temperature, softmax
from seqforge.llm.documents import (
    collect_examples,
    sample_labelled_documents,
    broadcast_model,
    with_text_columns,
)
from seqforge.sources.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 15

_TEXTS_PER_MATMUL = 32
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the landmark n-gram matrix times the coefficients, with one column per language.
    Precomputing this product gives the same kernel sums with one narrow matrix product per batch.
    """

    languages: list[str]
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and its calibrated probability `score`, using only the text.

        All rows are preserved. Texts that are null or contain no letters get `und` and 0, as do
        all texts if the model has no languages. Ties go to the first language in sorted order.
        """
        model = broadcast_model(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        return with_text_columns(
            docs, schema, lambda texts: model.value._classify(texts)
        )

    def _classify(self, texts: pa.Array) -> dict:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            letters, has_letter = _extract_letters(texts)
            probabilities = softmax(
                _project_ngrams(letters, self.weights) / self.temperature
            )[has_letter]
            predictions[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1).round(9)
        return {"lang_pred": predictions, "score": scores}


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8_000,
    landmarks: int = 256,
    ridge: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on a balanced sample of up to `max_examples`.

    Rows with a null `doc_id` or `lang`, or with no letters, are ignored, and duplicate rows count
    once. Landmarks are allocated round-robin across languages; allow a few dozen per language.
    """
    labels = labelled_docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    raw_sample = sample_labelled_documents(
        labelled_docs, labels, max_examples, seed, balanced=True
    )
    sample = materialize(
        raw_sample.filter(F.col("text").rlike(r"\p{L}")), "language-sample"
    )
    landmark_bitmaps = _sample_landmark_bitmaps(sample, landmarks, seed)
    if not len(landmark_bitmaps):
        return LanguageModel([], np.zeros((1 << NGRAM_HASH_BITS, 0)), 1.0)

    broadcast_landmarks = broadcast_model(labelled_docs.sparkSession, landmark_bitmaps)
    examples = collect_examples(
        sample,
        lambda texts: compute_landmark_kernel(texts, broadcast_landmarks.value),
        len(landmark_bitmaps),
    )
    broadcast_landmarks.destroy()

    basis = _normalize_rows(np.unpackbits(landmark_bitmaps, axis=1), np.float32)
    kernel = examples.features.astype(np.float64)
    targets = 2 * np.eye(len(examples.labels))[examples.classes] - 1
    normal_matrix = kernel.T @ kernel + ridge * (basis @ basis.T)
    coefficients = np.linalg.lstsq(normal_matrix, kernel.T @ targets, rcond=1e-10)[0]
    temperature = fit_temperature(kernel @ coefficients, examples.classes)
    weights = (basis.T @ coefficients.astype(np.float32)).astype(np.float64)
    return LanguageModel(examples.labels, weights, temperature)


def compute_ngram_bitmaps(texts: pa.Array) -> np.ndarray:
    """Return a packed bitmap per text, with one presence bit for each hashed n-gram."""
    letters, _ = _extract_letters(texts)
    return np.packbits(_build_ngram_presence(letters, 0, len(texts)), axis=1)


def compute_landmark_kernel(texts: pa.Array, landmarks: np.ndarray) -> np.ndarray:
    """Compute the kernel matrix between `texts` and `landmarks` from `compute_ngram_bitmaps`."""
    letters, _ = _extract_letters(texts)
    return _project_ngrams(
        letters, _normalize_rows(np.unpackbits(landmarks, axis=1), np.float32).T
    )


def _sample_landmark_bitmaps(
    sample: DataFrame, num_landmarks: int, seed: int
) -> np.ndarray:
    window = Window.partitionBy("label").orderBy(
        random_key("landmark", seed, "doc_id"), "doc_id"
    )
    ranked = sample.select("doc_id", "label", F.row_number().over(window).alias("turn"))
    landmark_keys = F.broadcast(ranked.orderBy("turn", "label").limit(num_landmarks))
    featurized = with_text_columns(
        sample.join(landmark_keys, ["doc_id", "label"]),
        "grams binary",
        lambda texts: {
            "grams": [row.tobytes() for row in compute_ngram_bitmaps(texts)]
        },
    )
    distinct_bitmaps = sorted(
        {bytes(row.grams) for row in featurized.select("grams").collect()}
    )
    return np.frombuffer(b"".join(distinct_bitmaps), np.uint8).reshape(
        -1, (1 << NGRAM_HASH_BITS) // 8
    )


def _extract_letters(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's lowercased, space-padded code points and whether it contains a letter.

    Characters other than letters and combining marks are replaced with spaces.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padding = [space] * (MAX_NGRAM_LENGTH - 1)
    padded = pc.binary_join_element_wise(
        *padding, pc.utf8_lower(texts), space, separator
    )
    joined = arrow_to_ragged_bytes(padded).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")

    alphabet = np.flatnonzero(np.bincount(code_points))
    categories = np.array(
        [unicodedata.category(chr(code_point))[0] for code_point in alphabet]
    )
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    is_letter[alphabet] = categories == "L"
    char_map = np.zeros(alphabet[-1] + 1, np.uint32)
    char_map[alphabet] = np.where(np.isin(categories, ["L", "M"]), alphabet, ord(" "))

    letters = RaggedArray.from_sizes(
        char_map.take(code_points), pc.utf8_length(padded).to_numpy()
    )
    return letters, np.logical_or.reduceat(
        is_letter.take(code_points), letters.offsets[:-1]
    )


def _build_ngram_presence(letters: RaggedArray, start: int, count: int) -> np.ndarray:
    """Build the hashed n-gram presence matrix for `count` texts beginning at index `start`."""
    offsets = letters.offsets[start : start + count + 1]
    code_points = letters.values[offsets[0] : offsets[-1]]
    row_starts = np.repeat(
        np.arange(len(offsets) - 1) << NGRAM_HASH_BITS, np.diff(offsets)
    )
    # N-grams ending in a text's leading padding can span two texts; send them to a scratch row.
    padding_indices = (
        offsets[:-1, None] - offsets[0] + np.arange(MAX_NGRAM_LENGTH - 1)
    ).ravel()
    row_starts[padding_indices] = (len(offsets) - 1) << NGRAM_HASH_BITS

    presence = np.zeros((len(offsets), 1 << NGRAM_HASH_BITS), bool)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for prefix_length in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[prefix_length:]) * _HASH_MULTIPLIER
        presence.ravel()[
            row_starts[prefix_length:] + (hashes >> 32 - NGRAM_HASH_BITS)
        ] = True
    return presence[:-1]


def _normalize_rows(presence: np.ndarray, dtype: type) -> np.ndarray:
    norms = np.sqrt(np.count_nonzero(presence, axis=1)).astype(dtype)
    return presence / np.maximum(norms, 1)[:, None]


def _project_ngrams(letters: RaggedArray, matrix: np.ndarray) -> np.ndarray:
    """Multiply each text's L2-normalized n-gram presence vector by `matrix`, in small batches."""
    products = []
    for start in range(0, len(letters.sizes), _TEXTS_PER_MATMUL):
        presence = _build_ngram_presence(letters, start, _TEXTS_PER_MATMUL)
        active_cols = np.flatnonzero(presence.any(axis=0))
        products.append(
            _normalize_rows(presence.take(active_cols, axis=1), matrix.dtype)
            @ matrix[active_cols]
        )
    return np.concatenate(products)
