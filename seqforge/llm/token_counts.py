"""Token counting backed by a cache keyed on content and tokenizer digests.

The cache is a Parquet table of `content_digest` and `n_tokens`, partitioned by `tokenizer_digest`.
Each distinct text is tokenized once across documents, tables and runs. Changing the tokenizer file
or library version changes the digest, so stale counts are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.documents import (
    select_id_and_text,
    broadcast_model,
    with_text_columns,
)
from seqforge.llm.vocabularies import TOKENIZER_SLICE_BYTES, Vocabulary
from seqforge.operators.skew import skew_join, find_hot_keys
from seqforge.sources import files
from seqforge.sources.workspace import materialize

_CACHE_KEY_COLUMNS = ["content_digest"]


def count_tokens(docs_df: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `cached` (true on a cache hit) for each row.

    Counts match the tokenizer library's, without added special tokens. Counts for cache misses are
    appended to the cache; repeated or partial appends are safe. A null text has 0 bytes and 0
    tokens, duplicate rows and null ids are counted like any other row, and other columns are
    ignored. Empty input leaves the cache unchanged.
    """
    spark = docs_df.sparkSession
    vocabulary = Vocabulary.read(tokenizer_file)
    partition_path = f"{cache_path}/tokenizer_digest={vocabulary.digest}"
    files.make_folder(spark, partition_path)

    texts_df = (
        select_id_and_text(docs_df)
        .withColumn("n_bytes", F.octet_length("text").cast("long"))
        .withColumn("text", _normalize_whitespace(F.col("text"), vocabulary))
        .withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    )
    doc_digests_df = materialize(texts_df.drop("text"), "content-digests")
    lookup_df = (
        doc_digests_df.groupBy(*_CACHE_KEY_COLUMNS)
        .count()
        .join(_load_cached_counts(spark, partition_path), _CACHE_KEY_COLUMNS, "left")
    )
    lookup_df = materialize(lookup_df, "contents")
    misses_df = materialize(
        lookup_df.filter(F.col("n_tokens").isNull()).select(*_CACHE_KEY_COLUMNS),
        "misses",
    )
    if not misses_df.isEmpty():
        _count_uncached_tokens(texts_df, misses_df, vocabulary).write.mode(
            "append"
        ).parquet(partition_path)

    cache_status_df = lookup_df.select(
        *_CACHE_KEY_COLUMNS, F.col("n_tokens").isNotNull().alias("cached")
    )
    counts_df = cache_status_df.join(
        _load_cached_counts(spark, partition_path), _CACHE_KEY_COLUMNS
    )
    doc_counts_df = skew_join(
        doc_digests_df,
        counts_df,
        _CACHE_KEY_COLUMNS,
        ["doc_id"],
        hot=find_hot_keys(lookup_df, _CACHE_KEY_COLUMNS),
    )
    return doc_counts_df.select("doc_id", "n_bytes", "n_tokens", "cached")


def _normalize_whitespace(text: Column, vocabulary: Vocabulary) -> Column:
    """Collapse and trim whitespace if doing so does not affect the tokenizer's output."""
    return (
        F.trim(F.regexp_replace(text, r"\s+", " "))
        if vocabulary.collapses_space
        else text
    )


def _load_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    cache_df = spark.read.schema("content_digest binary, n_tokens bigint").parquet(
        partition_path
    )
    return cache_df.groupBy(*_CACHE_KEY_COLUMNS).agg(
        F.max("n_tokens").alias("n_tokens")
    )


def _count_uncached_tokens(
    texts_df: DataFrame, misses_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count the tokens of one text per digest that is missing from the cache.

    Texts are deduplicated map-side. If the materialized `misses_df` is small enough to broadcast,
    Catalyst also pushes the semi join below the shuffle, so cache hits are never shuffled.
    """
    broadcast_vocabulary = broadcast_model(texts_df.sparkSession, vocabulary)
    deduplicated_df = texts_df.groupBy(*_CACHE_KEY_COLUMNS).agg(
        F.first("text").alias("text")
    )
    return with_text_columns(
        deduplicated_df.join(misses_df, _CACHE_KEY_COLUMNS, "left_semi"),
        "n_tokens bigint",
        lambda batch: {"n_tokens": broadcast_vocabulary.value.encode(batch).sizes},
        TOKENIZER_SLICE_BYTES,
    ).drop("text")
