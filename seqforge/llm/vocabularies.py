"""Wrappers that load public tokenizer files with their native libraries and cache encoded pieces.

Most words in a text have been seen before. Texts are therefore split into pieces at boundaries that
no token can span, and only pieces missing from the worker's cache are passed to the tokenizer.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from importlib import metadata
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from seqforge.errors import ModelError
from seqforge.llm.arrays import (
    RaggedArray,
    ragged_bytes_to_arrow,
    is_ascii_whitespace,
    arrow_to_ragged_bytes,
)

# Each cache lookup has a fixed overhead, so tokenization kernels use larger batches of text.
TOKENIZER_SLICE_BYTES = 8 << 20
PIECE_CACHE_BYTES = 48 << 20
PIECES_PER_CALL = 256

# Pre-tokenization regexes of common byte-level tokenizers: one keeps whitespace, one drops it.
SPACE_PREFIXED_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BARE_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# In both patterns, these characters start a new word when they follow a letter.
_PUNCTUATION = ".,!?;:#$%&*"
_SEPARATOR = "0"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at positions that are word boundaries in both patterns, regardless of context.

    Returns the flattened pieces of all texts and each text's offset into them.
    """
    text_bytes = arrow_to_ragged_bytes(texts)
    data = text_bytes.values
    is_space = is_ascii_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False

    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    after_letter = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    is_boundary[
        after_letter[np.isin(data[after_letter], list(_PUNCTUATION.encode()))]
    ] = True

    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = ragged_bytes_to_arrow(RaggedArray(data, boundaries), pa.large_string())
    return pieces, np.searchsorted(boundaries, text_bytes.offsets)


class PieceCache:
    """Caches the token ids of encoded pieces, using at most `capacity` bytes between calls."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        capacity: int = PIECE_CACHE_BYTES,
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._pieces = pa.array([], pa.large_string())
        self._ids = RaggedArray.from_ids([])

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        """Encode each text by concatenating the token ids of its pieces."""
        pieces, text_offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        return (
            self.look_up(dict_encoded.dictionary)
            .take(dict_encoded.indices.to_numpy())
            .regroup(text_offsets)
        )

    def look_up(self, unique_pieces: pa.Array) -> RaggedArray:
        """Return the token ids of each unique piece, encoding and caching any misses."""
        matches = pc.index_in(self._pieces, value_set=unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(unique_pieces.take(misses))
        token_ids = self._ids.take(cache_indices)
        self._forget()
        return token_ids

    def _learn(self, pieces: pa.Array) -> None:
        # Unlike `to_pylist`, this avoids creating an Arrow scalar per piece.
        strings = pieces.to_numpy(zero_copy_only=False)
        chunks = [self._ids] + [
            RaggedArray.from_ids(
                self._encode(strings[start : start + PIECES_PER_CALL].tolist())
            )
            for start in range(0, len(pieces), PIECES_PER_CALL)
        ]
        values, sizes = zip(*((chunk.values, chunk.sizes) for chunk in chunks))
        self._ids = RaggedArray.from_sizes(
            np.concatenate(values), np.concatenate(sizes)
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])

    def _forget(self) -> None:
        """Evict the newest entries until the cache fits, since frequent pieces appear early."""
        while self._pieces.nbytes + self._ids.values.nbytes > self._capacity:
            self._pieces = self._pieces[: len(self._pieces) * 3 // 4]
            offsets = self._ids.offsets[: len(self._pieces) + 1]
            self._ids = RaggedArray(self._ids.values[: offsets[-1]], offsets)


class Vocabulary(ABC):
    """A tokenizer file that is shipped to executors as bytes and loaded lazily on first use."""

    library: str
    word_prefix = " "
    collapses_space = False

    def __init__(self, content: bytes) -> None:
        self.content = content
        self._model = None

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a `.json`, `.model` or `.tiktoken` file. Executors do not need access to it."""
        classes_by_suffix = {
            ".json": _HuggingFaceVocabulary,
            ".model": _SentencePieceVocabulary,
            ".tiktoken": _TiktokenVocabulary,
        }
        file_path = Path(path)
        if file_path.suffix not in classes_by_suffix:
            raise ModelError(f"{path} is not a {', '.join(classes_by_suffix)} file.")
        return classes_by_suffix[file_path.suffix](file_path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 digest of the library name, library version and file content."""
        version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(version.encode() + self.content).hexdigest()

    @property
    def model(self) -> Any:
        if self._model is None:
            self._model = self._load()
        return self._model

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the library's token ids for each full text, without added special tokens."""
        return RaggedArray.from_ids(self.encode_strings(texts.to_pylist()))

    @abstractmethod
    def encode_strings(self, texts: list[str]) -> list[list[int]]:
        """Encode a batch of strings directly with the underlying library."""

    @abstractmethod
    def byte_tokens(self) -> np.ndarray:
        """Return a mask of the token ids that represent raw bytes rather than whole characters."""

    @abstractmethod
    def _load(self) -> Any:
        """Load the library's native tokenizer object."""


class _HuggingFaceVocabulary(Vocabulary):
    library = "tokenizers"

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        config = json.loads(content)
        is_piecewise = supports_piecewise_encoding(config)
        self.collapses_space = (
            is_piecewise
            and _WHITESPACE_NORMALIZER in _get_stage_steps(config["normalizer"])
        )
        self._memory = PieceCache(self._encode_pieces) if is_piecewise else None

    def encode(self, texts: pa.Array) -> RaggedArray:
        return (
            self._memory.encode_texts(texts) if self._memory else super().encode(texts)
        )

    def encode_strings(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def byte_tokens(self) -> np.ndarray:
        decode = tokenizers.decoders.ByteLevel().decode
        vocab_size = self.model.get_vocab_size()
        tokens = [
            self.model.id_to_token(token_id) or "" for token_id in range(vocab_size)
        ]
        return np.array(
            [token.startswith("<0x") or "\ufffd" in decode([token]) for token in tokens]
        )

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces, joining alphabetic words into a single string to halve their cost.

        The separator is a digit, which both word patterns split into its own token, so its token id
        marks the end of each word.
        """
        is_alpha = [piece.removeprefix(" ").isalpha() for piece in pieces]
        other_pieces = [piece for piece, alpha in zip(pieces, is_alpha) if not alpha]
        joined_words = _SEPARATOR.join([*itertools.compress(pieces, is_alpha), ""])
        (separator_id,), joined_ids, *other_ids = self.encode_strings(
            [_SEPARATOR, joined_words, *other_pieces]
        )
        next_id = iter(joined_ids).__next__
        next_other = iter(other_ids).__next__
        return [
            list(iter(next_id, separator_id)) if alpha else next_other()
            for alpha in is_alpha
        ]

    def _load(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _SentencePieceVocabulary(Vocabulary):
    library = "sentencepiece"
    word_prefix = ""

    def encode_strings(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)

    def byte_tokens(self) -> np.ndarray:
        return np.array(
            [self.model.is_byte(token_id) for token_id in range(len(self.model))]
        )

    def _load(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


class _TiktokenVocabulary(Vocabulary):
    library = "tiktoken"

    def encode_strings(self, texts: list[str]) -> list[list[int]]:
        return list(map(self.model.encode_ordinary, texts))

    def byte_tokens(self) -> np.ndarray:
        decode = self.model.decode
        return np.array(
            ["\ufffd" in decode([token_id]) for token_id in range(self.model.n_vocab)]
        )

    def _load(self) -> tiktoken.Encoding:
        entries = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "",
            pat_str=SPACE_PREFIXED_WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def supports_piecewise_encoding(config: dict) -> bool:
    """Check whether a `.json` tokenizer is known to give the same ids after `split_into_pieces`."""
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, _WHITESPACE_NORMALIZER]
    byte_level_step = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
    }
    split_step = {
        "type": "Split",
        "pattern": {"Regex": BARE_WORD_PATTERN},
        "behavior": "Removed",
    }
    safe_pre_tokenizers = (
        [byte_level_step | {"use_regex": True}],
        [split_step | {"invert": True}, byte_level_step | {"use_regex": False}],
    )
    return (
        _get_stage_steps(config["pre_tokenizer"]) in safe_pre_tokenizers
        and all(
            step in safe_normalizers for step in _get_stage_steps(config["normalizer"])
        )
        and not config["model"].get("dropout")
        and all(map(_is_split_safe, config["added_tokens"]))
    )


def _is_split_safe(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[option] for option in ("lstrip", "rstrip", "single_word")
    )
    contains_delimiter = any(
        c.isspace() or c in _PUNCTUATION + _SEPARATOR for c in added_token["content"]
    )
    return not (is_context_sensitive or contains_delimiter)


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]
