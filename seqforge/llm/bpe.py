"""Byte-level BPE encoding and decoding, using a contiguous rank array per word.

A word is represented by its token boundaries and the merge ranks of adjacent pairs. Each step finds
the minimum rank, deletes that boundary and updates the two neighbouring ranks. No shuffle is
needed: documents are encoded map-side, and each worker merges each distinct word only once.
"""

from __future__ import annotations

import heapq
import itertools
import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from seqforge.errors import ModelError
from seqforge.llm.arrays import (
    RaggedArray,
    ragged_bytes_to_arrow,
    arrow_to_ragged_bytes,
    find_runs,
)
from seqforge.llm.documents import broadcast_model, with_text_columns
from seqforge.llm.vocabularies import (
    TOKENIZER_SLICE_BYTES,
    PieceCache,
    supports_piecewise_encoding,
)

# Scanning is quadratic in a word's byte length, so longer words use an equivalent heap-based merge.
SHORT_WORD_BYTES = 256
_IDS_PER_DECODE = 1 << 19
_NO_MERGE = 1 << 30
# The character that represents a space in byte-level token strings.
_SPACE = "\u0120"

MergeRanks = dict[tuple[str, str], int]


def merge_short_word(word: str, rank_of: MergeRanks) -> list[str]:
    """Tokenize a word by merging the lowest-ranked pair first, with ties going to the leftmost."""
    get_rank = rank_of.get
    bounds = list(range(len(word) + 1))
    ranks = [get_rank(pair, _NO_MERGE) for pair in zip(word, word[1:])]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        idx = ranks.index(min_rank)
        del bounds[idx + 1], ranks[idx]
        start, end = bounds[idx], bounds[idx + 1]
        merged = word[start:end]
        if idx > 0:
            ranks[idx - 1] = get_rank(
                (word[bounds[idx - 1] : start], merged), _NO_MERGE
            )
        if idx < len(ranks):
            ranks[idx] = get_rank((merged, word[end : bounds[idx + 2]]), _NO_MERGE)
    return [word[start:end] for start, end in itertools.pairwise(bounds)]


def merge_long_word(word: str, rank_of: MergeRanks) -> list[str]:
    """Return the same tokens as `merge_short_word` in O(n log n) time, using a heap."""
    length = len(word)
    prev_bound = list(range(-1, length))
    next_bound = list(range(1, length + 2))
    deleted = bytearray(length + 1)

    def get_rank(bound: int) -> int:
        if not 0 < bound < length or deleted[bound]:
            return _NO_MERGE
        return rank_of.get(
            (word[prev_bound[bound] : bound], word[bound : next_bound[bound]]),
            _NO_MERGE,
        )

    heap = sorted((get_rank(bound), bound) for bound in range(1, length))
    while heap and heap[0][0] != _NO_MERGE:
        rank, bound = heapq.heappop(heap)
        if rank == get_rank(bound):
            left, right = prev_bound[bound], next_bound[bound]
            next_bound[left], prev_bound[right], deleted[bound] = right, left, True
            heapq.heappush(heap, (get_rank(left), left))
            heapq.heappush(heap, (get_rank(right), right))
    return [
        word[start : next_bound[start]] for start in range(length) if not deleted[start]
    ]


def _build_byte_decoder() -> dict[int, int]:
    """Map each code point of the byte-level alphabet to the byte it represents.

    Printable Latin-1 characters map to themselves; other bytes use code points from U+0100 upward.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 0x100))


class BytePairCodec:
    """Byte-level BPE encoder and decoder, with vocabulary and merges loaded from a `.json` file."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        unsupported_options = (
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if not (
            model["type"] == "BPE"
            and supports_piecewise_encoding(config)
            and config["normalizer"] is None
            and config["pre_tokenizer"]["type"] == "ByteLevel"
            and not any(map(model.get, unsupported_options))
        ):
            raise ModelError(f"{path} is not a plain byte-level BPE tokenizer.")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ranks: MergeRanks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._ids: dict[str, int] = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(
            "({})".format("|".join(longest_first) or "(?!)")
        )
        # What counts as a letter depends on the Unicode version, so use the `tokenizers`
        # pre-tokenizer to split words. It is not used for merging or decoding.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._memory = PieceCache(self._encode_pieces)

        byte_decoder = _build_byte_decoder()
        id_to_bytes = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in self._ids.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self._special.items()}
        # Append an empty sentinel entry that all unknown ids map to.
        self._bytes = arrow_to_ragged_bytes(
            pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)])
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to token ids. Special token strings map to their special token ids."""
        return self._memory.encode_texts(texts)

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._bytes.sizes) - 1
        texts = []
        for start_row, n_rows in zip(*find_runs(ids.offsets[:-1] // _IDS_PER_DECODE)):
            offsets = ids.offsets[start_row : start_row + n_rows + 1]
            token_ids = ids.values[offsets[0] : offsets[-1]]
            is_known = (0 <= token_ids) & (token_ids < unknown_id)
            token_bytes = self._bytes.take(np.where(is_known, token_ids, unknown_id))
            rows = ragged_bytes_to_arrow(
                token_bytes.regroup(offsets - offsets[0]), pa.large_binary()
            )
            texts += [row.decode(errors="replace") for row in rows.to_pylist()]
        return texts

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [self._encode_piece(piece) for piece in pieces]

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for segment in self._special_pattern.split(piece):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            for word in self._words(segment):
                merge_fn = (
                    merge_short_word
                    if len(word) <= SHORT_WORD_BYTES
                    else merge_long_word
                )
                ids += map(self._ids.__getitem__, merge_fn(word, self.ranks))
        return ids

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize `text` into words in the byte-level alphabet.

        Fast path: ASCII letters with at most one leading space form a single word.
        """
        if text.isascii() and text.removeprefix(" ").isalpha():
            return [text.replace(" ", _SPACE)]
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode: bool = False
) -> DataFrame:
    """Add `ids` and `n_tokens` to each row. Null or empty text produces no ids.

    If `decode` is set, the same pass also adds `decoded`, the text decoded from the ids. All rows
    and columns are preserved, including duplicates and nulls; existing columns that share a name
    with an output column are overwritten.
    """
    codec = broadcast_model(docs.sparkSession, BytePairCodec(tokenizer_file))

    def encode_batch(texts: pa.Array) -> dict:
        ids = codec.value.encode(texts)
        columns = {"ids": ids.to_arrow(), "n_tokens": ids.sizes}
        return columns | {"decoded": codec.value.decode(ids)} if decode else columns

    schema = "ids array<int>, n_tokens bigint" + (", decoded string" if decode else "")
    return with_text_columns(docs, schema, encode_batch, TOKENIZER_SLICE_BYTES)


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `decoded`, the text decoded from the `ids` array column.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    codec = broadcast_model(encoded_df.sparkSession, BytePairCodec(tokenizer_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().fill_null(-1).to_numpy()
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            yield pa.array(
                codec.value.decode(RaggedArray.from_sizes(values, sizes)), pa.string()
            )

    return encoded_df.withColumn("decoded", decode("ids"))
