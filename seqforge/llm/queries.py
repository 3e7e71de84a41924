"""Predefined queries over a directory containing the `documents` and `labels` tables.

Each query applies one operator to every document, using the settings below. Tokenizer files are
loaded from the directory set by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.bpe import encode_documents
from seqforge.llm.documents import load_documents, load_labels
from seqforge.llm.jaccard_join import JaccardJoin
from seqforge.llm.language_id import fit_language_model
from seqforge.llm.line_dedup import dedup_lines
from seqforge.llm.mixing import (
    DomainModel,
    MixtureConfig,
    fit_domain_model,
    mix_domains,
)
from seqforge.llm.quality_classifier import fit_quality_model
from seqforge.llm.quality_rules import apply_quality_rules
from seqforge.llm.token_counts import count_tokens
from seqforge.llm.token_shards import read_token_shards, write_token_shards
from seqforge.llm.vocabularies import tokenizer_path
from seqforge.sources.workspace import new_scratch_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FERTILITY_VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 512
QUALITY_THRESHOLD = 0.7

# Sample half of the corpus, upweighting smaller languages and giving low quality zero weight.
LOW_QUALITY = "low quality"
MIXTURE = MixtureConfig(
    {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15, LOW_QUALITY: 0.0}, token_share=0.5
)

# DuckDB SQL equivalent of the base counts in `quality_rules`.
BASE_QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# DuckDB SQL equivalent of `jaccard_components`.
JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS (
    SELECT doc_a, doc_b FROM shared
    JOIN sizes a ON a.doc_id = doc_a JOIN sizes b ON b.doc_id = doc_b
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, doc_b FROM reach JOIN links ON doc_a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def domain_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, domain, rate, copies and posterior under `MIXTURE`.

    `domain` is the most likely domain, and `posterior` is an array in sorted domain order.
    """
    docs = load_documents(spark, sf_dir)
    model = fit_language_domains(docs, load_labels(spark, sf_dir))
    mixture_df = mix_domains(
        docs.select("doc_id", "text"), model, MIXTURE, keep_text=False
    )
    posterior = F.map_values("posterior").alias("posterior")
    return mixture_df.select(
        "doc_id", "n_tokens", "domain", "rate", "copies", posterior
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens with a fresh cache, flagging context overflows."""
    docs = load_documents(spark, sf_dir)
    cache_path = new_scratch_path(spark, "token-count-cache")
    counts_df = count_tokens(docs, tokenizer_path(BYTE_BPE), cache_path).drop("cached")
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct 5-gram count and connected component at Jaccard >= 0.8."""
    return JaccardJoin(load_documents(spark, sf_dir)).components()


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out a quarter of the labels."""
    docs = load_documents(spark, sf_dir).select("doc_id", "text")
    is_held_out = _is_in_fold(2, of=4)
    model = fit_quality_model(docs, load_labels(spark, sf_dir).filter(~is_held_out))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out a third of the documents."""
    docs = load_documents(spark, sf_dir).select("doc_id", "text", "lang")
    is_held_out = _is_in_fold(1, of=3)
    predictions_df = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base counts, quality rule results and fertility metrics."""
    docs = load_documents(spark, sf_dir).select("doc_id", "text", "lang")
    tokenizer_files = [tokenizer_path(name) for name in FERTILITY_VOCABULARIES]
    return apply_quality_rules(docs, tokenizer_files, keep_text=False).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by", "band"),
        *("chars_per_token", "byte_fallback_share", "token_entropy"),
    )


def token_shard_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's location, length and CRC-32."""
    docs = load_documents(spark, sf_dir)
    path = new_scratch_path(spark, "token-shards")
    write_token_shards(docs, path, tokenizer_path(WORD_BPE), END_OF_DOCUMENT)
    shards_df = read_token_shards(spark, path, as_bytes=True)
    return shards_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 of its token ids and decoded text."""
    docs = load_documents(spark, sf_dir).select("doc_id", "text")
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_documents(docs, tokenizer_path(BYTE_BPE), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which were removed."""
    return dedup_lines(load_documents(spark, sf_dir).select("doc_id", "text"))


def fit_language_domains(docs: DataFrame, labels: DataFrame) -> DomainModel:
    """Fit the domain model for `MIXTURE`, labelling documents by language or as `LOW_QUALITY`."""
    languages_df = docs.select("doc_id", "lang").distinct()
    quality = F.col("quality")
    domain = (
        F.when(quality == 1, F.col("lang"))
        .when(quality == 0, LOW_QUALITY)
        .alias("domain")
    )
    return fit_domain_model(
        docs, labels.distinct().join(languages_df, "doc_id").select("*", domain)
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `of` equals `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
