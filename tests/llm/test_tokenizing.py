"""Test BPE, token counts and token shards against the reference tokenizer libraries."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seqforge.errors import ModelError, StorageError
from seqforge.llm import bpe, frame_blocks, queries
from seqforge.llm.arrays import RaggedArray
from seqforge.llm.token_counts import count_tokens
from seqforge.llm.token_shards import read_token_shards, write_token_shards
from seqforge.llm.vocabularies import PieceCache, Vocabulary, tokenizer_path
from tests.llm.corpora import (
    SALTED_JOIN_CONF,
    make_documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    normalize_row_order,
    with_conflicting_columns,
)
from tests.support import fail_first_attempt, settings

BYTE_BPE = tokenizer_path(queries.BYTE_BPE)
WORD_BPE = tokenizer_path(queries.WORD_BPE)
PIECE_BPE = tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (BYTE_BPE, WORD_BPE)
}
VOCABULARIES = {path: Vocabulary.read(path) for path in REFERENCE_TOKENIZERS}
CODEC = bpe.BytePairCodec(BYTE_BPE)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　́.,!'#1aAsé日À",
    "'ll",
    "<|endoftext|>",
    "  ",
]
TEXTS_STRATEGY = st.lists(
    st.one_of(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), st.text()),
    max_size=5,
)


def encode_with_reference(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def as_lists(ragged):
    return [row.tolist() for row in ragged.rows()]


@given(TEXTS_STRATEGY)
@examples(max_examples=400, deadline=None)
def test_piecewise_encoding_matches_reference_on_full_texts(texts):
    column = pa.array(texts, pa.string())
    for path, vocabulary in VOCABULARIES.items():
        assert as_lists(vocabulary.encode(column)) == [
            encode_with_reference(path, text) for text in texts
        ]
    ids = CODEC.encode(column)
    assert as_lists(ids) == [encode_with_reference(BYTE_BPE, text) for text in texts]
    assert CODEC.decode(ids) == texts


@given(st.lists(st.lists(st.integers(0, 50_300), max_size=12), max_size=4))
@examples(deadline=None)
def test_decoding_arbitrary_ids_matches_reference(rows):
    expected = [
        REFERENCE_TOKENIZERS[BYTE_BPE].decode(ids, skip_special_tokens=False)
        for ids in rows
    ]
    assert CODEC.decode(RaggedArray.from_ids(rows)) == expected


@given(st.text("aeinrst-=", min_size=1, max_size=300))
def test_long_word_merge_matches_short_word_merge(word):
    assert bpe.merge_long_word(word, CODEC.ranks) == bpe.merge_short_word(
        word, CODEC.ranks
    )


def test_equal_ranks_merge_leftmost_first():
    assert bpe.merge_short_word("aaab", {("a", "a"): 0, ("a", "b"): 1}) == ["aa", "ab"]


def test_piece_cache_eviction_preserves_results():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces) or [[len(p)] for p in pieces], 200
    )
    text = pa.array([generate_text(100, 1)])
    first_result = cache.encode_texts(text)
    initial_miss_count = len(cache_misses)
    assert as_lists(cache.encode_texts(text)) == as_lists(first_result)
    assert (
        initial_miss_count
        == len(set(cache_misses))
        < len(cache_misses)
        < 2 * initial_miss_count
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ModelError):
        bpe.BytePairCodec(WORD_BPE)
    with pytest.raises(ModelError):
        Vocabulary.read("vocabulary.txt")


def test_bpe_round_trips_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows()), "ids", "n_tokens", "decoded"
    )
    result = bpe.decode_documents(
        bpe.encode_documents(docs, BYTE_BPE), BYTE_BPE
    ).collect()
    assert normalize_row_order(row[:3] for row in result) == normalize_row_order(
        make_edge_case_rows()
    )
    for row in result:
        assert row.ids == encode_with_reference(
            BYTE_BPE, row.text
        ) and row.n_tokens == len(row.ids)
        assert (row.decoded, row["odd.name"]) == (row.text or "", "extra")


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded = spark.createDataFrame(
        [(None,), ([],), ([64, None, -5, 99_999],)], "ids array<int>"
    )
    decoded = bpe.decode_documents(encoded, BYTE_BPE).collect()
    assert [row.decoded for row in decoded] == ["", "", "a"]


def test_bpe_query(spark, small_tables):
    def compute_count_and_digests(text):
        ids = encode_with_reference(BYTE_BPE, text)
        parts = (",".join(map(str, ids)), text)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        (doc["doc_id"], *compute_count_and_digests(doc["text"]))
        for doc in read_table_rows(small_tables)
    ]
    assert normalize_row_order(
        queries.bpe_round_trip(spark, small_tables).collect()
    ) == normalize_row_order(expected)


def test_token_counts_on_edge_case_rows_with_cache_shared_across_tokenizers(
    spark, tmp_path
):
    docs = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows()),
        "content_digest",
        "n_tokens",
        "count",
    )
    sp_processor = SentencePieceProcessor(model_file=PIECE_BPE)
    for path in (BYTE_BPE, WORD_BPE, PIECE_BPE):
        encode = (
            sp_processor.encode
            if path == PIECE_BPE
            else lambda text: encode_with_reference(path, text)
        )
        texts = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
        expected = [
            (i, len(text.encode()), len(encode(text)), False) for i, text in texts
        ]
        assert normalize_row_order(
            count_tokens(docs, path, str(tmp_path)).collect()
        ) == normalize_row_order(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    duplicate_rows = [(doc_id, "the same text") for doc_id in range(40)]
    with settings(spark, SALTED_JOIN_CONF):
        count_tokens(make_documents(spark, duplicate_rows), BYTE_BPE, str(tmp_path))
        extended_docs = make_documents(
            spark, [*duplicate_rows, (40, "new"), (41, "new")]
        )
        result = count_tokens(extended_docs, BYTE_BPE, str(tmp_path)).collect()
    cache_hits = [(doc_id, 13, 3, True) for doc_id in range(40)]
    assert normalize_row_order(result) == normalize_row_order(
        [*cache_hits, (40, 3, 1, False), (41, 3, 1, False)]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_token_count_query(spark, small_tables):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(small_tables)}
    sizes = [
        (i, len(text.encode()), len(encode_with_reference(BYTE_BPE, text)))
        for i, text in texts.items()
    ]
    expected = [(*row, row[2] > 512) for row in sizes]
    assert normalize_row_order(
        queries.token_counts(spark, small_tables).collect()
    ) == normalize_row_order(expected)


@given(
    st.integers(0, 900),
    st.sampled_from([0, 3, 16, 32]),
    st.sampled_from([0, 50, 90, 100]),
    st.tuples(st.integers(0, 950), st.integers(0, 950)),
)
def test_packed_blocks_round_trip_any_range(count, bits, percentile, span):
    rng = random.Random(count)
    values = np.array(
        [rng.getrandbits(rng.choice([bits, bits, 32, 9])) for _ in range(count)]
    )
    packed = frame_blocks.pack(values, percentile)
    assert frame_blocks.unpack(packed).tolist() == values.tolist()
    assert frame_blocks.unpack(packed, *span).tolist() == values[slice(*span)].tolist()


def test_outlier_does_not_increase_block_bit_width():
    values = 40_000 + np.arange(256) % 8
    values[100] = 49_000
    header_bytes = 9
    index_bytes = 2 * 12
    bit_plane_bytes = 3 * 32
    exception_bytes = 1 + 2
    assert (
        len(frame_blocks.pack(values))
        == header_bytes + index_bytes + bit_plane_bytes + exception_bytes
    )


def test_shards_store_edge_case_rows_in_id_order_despite_task_retries(spark, tmp_path):
    path = str(tmp_path / "token shards")
    docs = with_conflicting_columns(
        fail_first_attempt(make_documents(spark, make_edge_case_rows())),
        "shard",
        "start",
        "ids",
    )
    write_token_shards(docs, path, WORD_BPE, end_id=1)
    stored = sorted(read_token_shards(spark, path).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*encode_with_reference(WORD_BPE, text), 1])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert normalize_row_order(
        (row.doc_id, row.ids) for row in stored
    ) == normalize_row_order(expected)
    assert [row.start for row in stored[1:]] == list(
        np.cumsum([len(r.ids) for r in stored[:-1]])
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]

    with pytest.raises(StorageError):
        write_token_shards(docs, path, WORD_BPE, end_id=1)
    next(Path(path).glob("*.pfor")).write_bytes(b"damage made up for the test")
    with pytest.raises(Exception, match="is damaged"):
        read_token_shards(spark, path).collect()


def test_token_shard_query(spark, small_tables):
    expected, start = [], 0
    for doc in sorted(read_table_rows(small_tables), key=lambda doc: doc["doc_id"]):
        ids = np.array([*encode_with_reference(WORD_BPE, doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result = queries.token_shard_checksums(spark, small_tables).collect()
    assert normalize_row_order(result) == normalize_row_order(expected)


def test_empty_tables(spark, tmp_path):
    empty_df = make_documents(spark, [])
    assert bpe.encode_documents(empty_df, BYTE_BPE, decode=True).collect() == []
    assert count_tokens(empty_df, BYTE_BPE, str(tmp_path / "cache")).collect() == []
    assert (
        write_token_shards(empty_df, str(tmp_path / "shards"), WORD_BPE, 1).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path / "shards")).collect() == []


def test_plain_words_bypass_pre_tokenizer_regex(monkeypatch):
    codec = bpe.BytePairCodec(BYTE_BPE)
    text = "Plain words and a zqxjWord"
    monkeypatch.setattr(codec, "_splitter", None)
    assert as_lists(codec.encode(pa.array([text]))) == [
        encode_with_reference(BYTE_BPE, text)
    ]
