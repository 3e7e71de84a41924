"""Quality rules based on tokenizer fertility: how efficiently public vocabularies encode a text.

Prose tokenizes into few, varied tokens. Markup, tables, all-caps text and mojibake produce many
short tokens, byte-fallback tokens or highly repetitive tokens. Typical values depend on language
and script, so each metric must fall within a range around the median of the document's band: the
group of documents with the same language and script.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.documents import broadcast_model, with_text_columns
from seqforge.llm.text_measures import FERTILITY_MEASURES, MEASURE_SCHEMA, TextProfiler
from seqforge.llm.vocabularies import TOKENIZER_SLICE_BYTES, Vocabulary
from seqforge.operators.skew import skew_join, find_hot_keys
from seqforge.sources.workspace import materialize

_RULE_RESULT_COLUMNS = ["band", "usual", "base_failed", "rejected_by", "kept"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated trigrams. Relative to the band's medians, characters per token must be within the
    multipliers in `chars_per_token_range`, the byte-fallback share at most `byte_fallback_margin`
    higher, and entropy at most `entropy_margin` lower. `min_entropy` is an absolute floor that
    applies even when most documents in a language are low quality.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chars_per_token_range: tuple[float, float] = (0.75, 1.5)
    byte_fallback_margin: float = 0.15
    entropy_margin: float = 0.06
    min_entropy: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a profiled document fails a base rule."""
        n_words = F.col("n_words")
        n_repeat_words = F.col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )

    def broken_band(self, medians: Column) -> Column:
        """Return the name of the first metric outside its range around `medians`, or null."""
        low, high = (
            factor * medians["chars_per_token"] for factor in self.chars_per_token_range
        )
        max_byte_fallback = medians["byte_fallback_share"] + self.byte_fallback_margin
        entropy_floor = F.greatest(
            medians["token_entropy"] - self.entropy_margin, F.lit(self.min_entropy)
        )
        return (
            F.when(~F.col("chars_per_token").between(low, high), "chars_per_token")
            .when(
                F.col("byte_fallback_share") > max_byte_fallback, "byte_fallback_share"
            )
            .when(F.col("token_entropy") < entropy_floor, "token_entropy")
        )


def apply_quality_rules(
    docs: DataFrame,
    tokenizer_files: Sequence[str],
    rules: QualityRules = QualityRules(),
    keep_text: bool = True,
) -> DataFrame:
    """Add or replace the `TextProfiler` metrics, `band`, `base_failed`, `rejected_by` and `kept`.

    `band` is the document's language and script, or only its script if `lang` is null or missing.
    A band's medians are computed over its documents that pass the base rules, including duplicate
    rows. Thresholds are inclusive, and no rows are dropped. A null or blank text has zeros for all
    metrics and fails the base rules. If `keep_text` is false, the text column is dropped before
    materialization.
    """
    profiler_bc = broadcast_model(
        docs.sparkSession, TextProfiler([Vocabulary.read(p) for p in tokenizer_files])
    )
    metrics_df = with_text_columns(
        docs.drop(*_RULE_RESULT_COLUMNS),
        MEASURE_SCHEMA,
        lambda texts: profiler_bc.value.measure(texts),
        TOKENIZER_SLICE_BYTES // 2,
    )
    lang_cols = [F.col("lang").cast("string")] if "lang" in docs.columns else []
    metrics_df = metrics_df.withColumns(
        {
            "band": F.concat_ws("/", *lang_cols, "script"),
            "base_failed": rules.base_failed(),
        }
    )
    metrics_df = materialize(
        metrics_df if keep_text else metrics_df.drop("text"), "measures"
    )

    medians_df = materialize(_compute_band_medians(metrics_df), "bands")
    hot_keys = find_hot_keys(medians_df, ["band"])
    joined_df = skew_join(
        metrics_df, medians_df.drop("count"), ["band"], ["doc_id"], "left", hot_keys
    )
    rejection_reason = F.when(F.col("base_failed"), "base").otherwise(
        rules.broken_band(F.col("usual"))
    )
    result_df = joined_df.withColumn("rejected_by", rejection_reason).drop("usual")
    return result_df.withColumn("kept", F.col("rejected_by").isNull())


def _compute_band_medians(metrics_df: DataFrame) -> DataFrame:
    """Return each band's row `count` and its fertility metric medians in the `usual` struct.

    Values are rounded to two decimals so that each task shuffles only a small histogram per band.
    """
    medians = (
        F.median(F.when(~F.col("base_failed"), F.round(name, 2))).alias(name)
        for name in FERTILITY_MEASURES
    )
    medians_struct = F.struct(*medians).alias("usual")
    return metrics_df.groupBy("band").agg(F.count("*").alias("count"), medians_struct)
