"""Read and write a tokenized corpus as binary shard files, sorted by ascending `doc_id`.

Each task streams one range partition to one file, `shard-NNNNNN.pfor`, as a sequence of segments.
A segment contains a header (magic bytes and document count), one record per document (id, non-null
flag, token count) and the token ids packed by `frame_blocks`. The `manifest` Parquet table is
written last and lists every segment with its byte offset in the file and its token offset in the
corpus.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.errors import StorageError
from seqforge.llm.arrays import RaggedArray, iter_text_slices
from seqforge.llm.documents import select_id_and_text, broadcast_model
from seqforge.llm.frame_blocks import DEFAULT_PERCENTILE, pack, unpack
from seqforge.llm.vocabularies import TOKENIZER_SLICE_BYTES, Vocabulary
from seqforge.operators.ordering import with_global_prefix_sum
from seqforge.session import get_shuffle_partitions
from seqforge.sources import files
from seqforge.sources.tables import write_table
from seqforge.sources.workspace import materialize

_MAGIC_BYTES = b"PFR1"
_HEADER_FORMAT = "<4sI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_SEGMENT_SCHEMA = (
    "shard bigint, offset bigint, length bigint, n_docs bigint, n_tokens bigint"
)


def write_token_shards(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = DEFAULT_PERCENTILE,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the shards under `path` and return the manifest.

    A null or empty text is stored as just `end_id`. Null ids sort first, ties on id are broken by a
    hash of the text, and duplicate rows are preserved. Other columns are ignored, and empty input
    produces an empty manifest. `path` must be on a file system accessible to both Spark and
    PyArrow, and must not already contain a completed corpus. Each shard is written to a temporary
    file and renamed on completion, and a retried task writes identical bytes.
    """
    spark = docs_df.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise StorageError(f"{path} already holds token shards.")
    base_uri = files.make_folder(spark, path)
    broadcast_vocabulary = broadcast_model(spark, Vocabulary.read(tokenizer_file))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], TOKENIZER_SLICE_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        task_context, segments = TaskContext.get(), []
        fs, shard_path = _resolve_shard_file(base_uri, task_context.partitionId())
        temp_path = f"{shard_path}.attempt-{task_context.taskAttemptId()}"
        with fs.open_output_stream(temp_path) as file:
            for chunk in itertools.chain([first_chunk], chunks):
                token_ids = broadcast_vocabulary.value.encode(chunk["text"])
                terminated_ids = np.insert(
                    token_ids.values, token_ids.offsets[1:], end_id
                )
                token_ids = RaggedArray.from_sizes(terminated_ids, token_ids.sizes + 1)
                location = {"shard": task_context.partitionId(), "offset": file.tell()}
                location["length"] = file.write(
                    _pack_segment(chunk["doc_id"], token_ids, percentile)
                )
                segments.append(
                    location | {"n_docs": len(chunk), "n_tokens": len(token_ids.values)}
                )
        fs.move(temp_path, shard_path)
        yield pa.RecordBatch.from_pylist(segments)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sanitized_df = sorted_df.withColumn("text", F.make_valid_utf8("text"))
    segments_df = materialize(
        sanitized_df.mapInArrow(write_shard, _SEGMENT_SCHEMA), "segments"
    )
    segment_order = ["shard", "offset"]
    manifest_df = with_global_prefix_sum(
        segments_df, "start", F.col("n_tokens"), order=segment_order
    )
    return write_table(manifest_df, f"{path}/manifest")


def read_token_shards(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for each document.

    `ids` is an array or, with `as_bytes`, a binary value of little-endian unsigned 32-bit integers.
    """
    if not files.exists(spark, f"{path}/manifest"):
        raise StorageError(f"{path} holds no finished token shards.")
    base_uri = files.make_folder(spark, path)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_pylist()):
            fs, shard_path = _resolve_shard_file(base_uri, segment["shard"])
            with fs.open_input_file(shard_path) as file:
                segment_bytes = file.read_at(segment["length"], segment["offset"])
            if len(segment_bytes) != segment["length"] or not segment_bytes.startswith(
                _MAGIC_BYTES
            ):
                raise StorageError(
                    f"{shard_path} is damaged at byte {segment['offset']}."
                )
            doc_ids, token_ids = _unpack_segment(segment_bytes)
            columns = {
                "doc_id": doc_ids,
                "start": segment["start"] + token_ids.offsets[:-1],
            }
            ids_column = (
                _to_little_endian_bytes(token_ids) if as_bytes else token_ids.to_arrow()
            )
            yield pa.record_batch(
                columns | {"n_tokens": token_ids.sizes, "ids": ids_column}
            )

    manifest_df = spark.read.schema(f"{_SEGMENT_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return manifest_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_segments, schema
    )


def _resolve_shard_file(base_uri: str, shard_id: int) -> tuple[FileSystem, str]:
    fs, base_path = FileSystem.from_uri(base_uri.replace("s3a://", "s3://", 1))
    return fs, f"{base_path}/shard-{shard_id:06d}.pfor"


def _to_little_endian_bytes(token_ids: RaggedArray) -> list[bytes]:
    return [row.astype("<u4").tobytes() for row in token_ids.rows()]


def _pack_segment(
    doc_ids: pa.Array, token_ids: RaggedArray, percentile: float
) -> bytes:
    doc_records = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    doc_records["doc_id"] = doc_ids.fill_null(0)
    doc_records["has_id"] = doc_ids.is_valid()
    doc_records["n_tokens"] = token_ids.sizes
    header = struct.pack(_HEADER_FORMAT, _MAGIC_BYTES, len(doc_records))
    return header + doc_records.tobytes() + pack(token_ids.values, percentile)


def _unpack_segment(segment_bytes: bytes) -> tuple[pa.Array, RaggedArray]:
    _, n_docs = struct.unpack_from(_HEADER_FORMAT, segment_bytes)
    doc_records = np.frombuffer(segment_bytes, _DOCUMENT_DTYPE, n_docs, _HEADER_BYTES)
    token_ids = unpack(
        memoryview(segment_bytes)[_HEADER_BYTES + doc_records.nbytes :]
    ).view(np.int32)
    doc_ids = pa.array(doc_records["doc_id"].copy(), mask=~doc_records["has_id"])
    return doc_ids, RaggedArray.from_sizes(token_ids, doc_records["n_tokens"])
