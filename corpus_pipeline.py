"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Every stage
except the last preserves its input columns, regardless of their names. Empty input produces empty
output at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.bpe import encode_documents
from seqforge.llm.documents import load_documents, load_labels
from seqforge.llm.jaccard_join import drop_near_duplicates
from seqforge.llm.line_dedup import dedup_lines
from seqforge.llm.mixing import mix_domains, materialize_mixture
from seqforge.llm.quality_rules import apply_quality_rules
from seqforge.llm.queries import (
    BYTE_BPE,
    FERTILITY_VOCABULARIES,
    MIXTURE,
    fit_language_domains,
)
from seqforge.llm.vocabularies import tokenizer_path
from seqforge.sources.workspace import materialize

_READ_COLUMNS = ["doc_id", "text", "lang"]


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, short, repetitive or outside the tokenizer fertility bounds."""
    tokenizer_paths = [tokenizer_path(name) for name in FERTILITY_VOCABULARIES]
    return _unpack_passthrough_columns(
        apply_quality_rules(_pack_passthrough_columns(docs), tokenizer_paths).filter(
            "kept"
        ),
        docs,
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keeping the first), update `n_chars` and drop wordless documents."""
    deduped_df = _unpack_passthrough_columns(
        dedup_lines(_pack_passthrough_columns(docs)).filter("n_kept > 0"), docs
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents so that each domain reaches its target share of tokens."""
    model = fit_language_domains(docs, load_labels(spark, sf_dir))
    return _unpack_passthrough_columns(
        materialize_mixture(
            mix_domains(_pack_passthrough_columns(docs), model, MIXTURE)
        ),
        docs,
    )


def encode_with_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and round-trip check (null text is empty)."""
    encoded_df = encode_documents(
        docs.select("doc_id", "text"), tokenizer_path(BYTE_BPE), decode=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select("doc_id", "n_tokens", "ids", is_lossless.alias("lossless"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_with_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack the passthrough columns into a struct so that operator outputs cannot overwrite them."""
    passthrough_columns = map(_quote_identifier, docs.drop(*_READ_COLUMNS).columns)
    return docs.select(*_READ_COLUMNS, F.struct(*passthrough_columns).alias("others"))


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Unpack the passthrough struct and restore the columns of `docs` in their original order."""
    return packed_df.select(*_READ_COLUMNS, "others.*").select(
        *map(_quote_identifier, docs.columns)
    )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
