"""Text metrics used by the quality rules. Word-level metrics are computed once per unique word."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqforge.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    concat_ranges,
    arrow_to_ragged_bytes,
    find_runs,
)
from seqforge.llm.vocabularies import PIECE_CACHE_BYTES, PieceCache, Vocabulary

FERTILITY_MEASURES = ["chars_per_token", "byte_fallback_share", "token_entropy"]
MEASURE_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, script string, "
    "chars_per_token double, byte_fallback_share double, token_entropy double"
)

SYMBOLS = b"#*$%&|<>"
SCRIPTS = "Latin Cyrillic Han Hiragana Katakana Hangul Arabic Hebrew Greek Devanagari Thai".split()
REPEAT_WINDOW = 3
ENTROPY_WINDOW = 128
# Tokenization can be quadratic in word length, so longer words are encoded in chunks of this size.
WORD_PART_CHARS = 512


class TextProfiler:
    """Computes text quality metrics. Words are delimited by ASCII whitespace.

    - `word_chars`: number of code points in words. `n_symbols`: how many of them are in `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a word trigram that occurs more than once.
    - `script`: the dominant Unicode script, or `Other`.
    - `chars_per_token`, and `byte_fallback_share`, the fraction of tokens that are raw bytes.
    - `token_entropy`: token entropy over 128-token windows, normalized by the maximum possible
      entropy so that short and long texts are comparable.

    The last three metrics are averaged across the vocabularies.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        cache_bytes = PIECE_CACHE_BYTES // len(vocabularies)
        self._gauges = [
            _FertilityProfiler(vocabulary, cache_bytes) for vocabulary in vocabularies
        ]

    def measure(self, texts: pa.Array) -> dict:
        """Compute the `MEASURE_SCHEMA` columns for a batch of texts."""
        unique_words, word_ids = _words(texts)
        word_bytes = arrow_to_ragged_bytes(unique_words)
        symbol_counts = word_bytes.sums(np.isin(word_bytes.values, list(SYMBOLS)))
        word_lengths = pc.utf8_length(unique_words).to_numpy()[word_ids.values]
        char_counts = word_ids.sums(word_lengths)
        fertility = np.mean(
            [
                profiler.read(unique_words, word_ids, char_counts)
                for profiler in self._gauges
            ],
            axis=0,
        )
        return {
            "n_words": word_ids.sizes,
            "word_chars": char_counts,
            "n_symbols": word_ids.sums(symbol_counts[word_ids.values]),
            "n_dup_lines": [
                _count_duplicate_lines(text.tobytes())
                for text in arrow_to_ragged_bytes(texts).rows()
            ],
            "n_repeat_words": word_ids.sums(_flag_repeated_windows(word_ids)),
            "script": _detect_dominant_scripts(unique_words, word_ids, word_lengths),
            **dict(zip(FERTILITY_MEASURES, fertility.round(9))),
        }


class _FertilityProfiler:
    """Computes the three fertility metrics for a single vocabulary."""

    def __init__(self, vocabulary: Vocabulary, cache_bytes: int) -> None:
        self._vocabulary = vocabulary
        self._memory = PieceCache(self._encode_words, cache_bytes)
        self._is_byte: np.ndarray | None = None

    def read(
        self, unique_words: pa.Array, word_ids: RaggedArray, char_counts: np.ndarray
    ) -> list[np.ndarray]:
        if self._is_byte is None:
            self._is_byte = self._vocabulary.byte_tokens()
        word_tokens = self._memory.look_up(unique_words)
        byte_token_counts = word_ids.sums(
            word_tokens.sums(self._is_byte[word_tokens.values])[word_ids.values]
        )
        tokens = word_tokens.take(word_ids.values).regroup(word_ids.offsets)
        token_counts = np.maximum(tokens.sizes, 1)
        return [
            char_counts / token_counts,
            byte_token_counts / token_counts,
            _compute_relative_entropy(tokens),
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        encode = self._vocabulary.encode_strings
        chunk_size = WORD_PART_CHARS
        encoded = encode(
            [self._vocabulary.word_prefix + word[:chunk_size] for word in words]
        )
        for word, token_ids in zip(words, encoded):
            if len(word) > chunk_size:
                tail_chunks = [
                    word[start : start + chunk_size]
                    for start in range(chunk_size, len(word), chunk_size)
                ]
                token_ids += itertools.chain.from_iterable(encode(tail_chunks))
        return encoded


def _words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Dictionary-encode the words, returning the unique words and each text's indices into them."""
    split_texts = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    encoded = split_texts.flatten().dictionary_encode()
    fields = RaggedArray.from_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(split_texts).to_numpy()
    )
    is_word = (arrow_to_ragged_bytes(encoded.dictionary).sizes > 0)[fields.values]
    return encoded.dictionary, RaggedArray.from_sizes(
        fields.values[is_word], fields.sums(is_word)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _flag_repeated_windows(word_ids: RaggedArray) -> np.ndarray:
    text_indices = word_ids.owners()
    values = word_ids.values.astype(np.uint64)
    window_starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    hashes = text_indices[window_starts].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes = mix64(hashes + GOLDEN_RATIO_64) + values[window_starts + offset]
    sort_order = np.argsort(hashes)
    _, run_lengths = find_runs(hashes[sort_order])
    repeated_starts = window_starts[sort_order[np.repeat(run_lengths > 1, run_lengths)]]
    is_repeated = np.zeros(len(values), bool)
    is_repeated[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _detect_dominant_scripts(
    unique_words: pa.Array, word_ids: RaggedArray, word_lengths: np.ndarray
) -> np.ndarray:
    """Return the dominant script of each text, weighting words by length.

    Each word is assigned to the first script in `SCRIPTS` that matches any of its characters.
    """
    script_names = np.array(["Other", *SCRIPTS], object)
    script_ids = np.zeros(len(unique_words), np.int64)
    unassigned = np.arange(len(unique_words))
    for script_id, script in enumerate(SCRIPTS, 1):
        is_match = np.asarray(
            pc.match_substring_regex(unique_words.take(unassigned), rf"\p{{{script}}}")
        )
        script_ids[unassigned[is_match]], unassigned = script_id, unassigned[~is_match]
    bin_indices = word_ids.owners() * len(script_names) + script_ids[word_ids.values]
    char_counts = np.bincount(
        bin_indices, word_lengths, len(word_ids.sizes) * len(script_names)
    )
    return script_names[char_counts.reshape(-1, len(script_names)).argmax(axis=1)]


def _compute_relative_entropy(tokens: RaggedArray) -> np.ndarray:
    """Return the normalized windowed token entropy of each text.

    A window of n tokens with per-token counts c has a total entropy of n log n - sum(c log c) nats.
    """
    n_windows = -(-tokens.sizes // ENTROPY_WINDOW)
    text_offsets = (np.cumsum(n_windows) - n_windows) * ENTROPY_WINDOW
    # Pad each text's last window with unique sentinel values so padding never counts as a repeat.
    windows = np.tile(
        -1 - np.arange(ENTROPY_WINDOW, dtype=np.int32), (n_windows.sum(), 1)
    )
    windows.ravel()[concat_ranges(text_offsets, tokens.sizes)] = tokens.values
    windows.sort(axis=1)
    is_run_start = np.ones(windows.shape, bool)
    is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
    run_starts = np.flatnonzero(is_run_start)

    n_log_n = np.arange(ENTROPY_WINDOW + 1) * np.log(
        np.arange(ENTROPY_WINDOW + 1).clip(1)
    )
    text_indices = np.repeat(np.arange(len(n_windows)), n_windows)[
        run_starts // ENTROPY_WINDOW
    ]
    redundancy = np.bincount(
        text_indices, n_log_n[np.diff(run_starts, append=windows.size)], len(n_windows)
    )
    n_full_windows, remainder = np.divmod(tokens.sizes, ENTROPY_WINDOW)
    max_entropy = n_full_windows * n_log_n[-1] + n_log_n[remainder]
    return np.maximum(max_entropy - redundancy, 0) / np.maximum(max_entropy, 1)
