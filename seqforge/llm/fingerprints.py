"""FracMinHash (scaled MinHash) sketches (Irber et al., 2022), using only DataFrame functions.

A sketch contains every shingle hash of a text that falls below a fixed fraction of the hash range.
Sketch size therefore scales with text length, and all sketches sample the same shingles. Unlike
fixed-size signatures, they can be merged by union and can estimate the containment of a short text
in a much longer one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.llm.documents import bind_once
from seqforge.operators.skew import skew_join
from seqforge.sources.workspace import materialize


@dataclass(frozen=True)
class Fingerprinter:
    """Samples about `fraction` of the distinct shingles of `shingle_words` lowercased words.

    Sketches are only comparable if they were built with the same settings.
    """

    shingle_words: int = 5
    fraction: float = 1 / 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "Shingles need a word, and the fraction must lie in (0, 1]."
            )

    def sketch(self, text: Column) -> Column:
        """Return the sampled 63-bit shingle hashes of `text` in ascending order.

        A text with fewer than `shingle_words` words is a single shingle, and a null or blank text
        has none. If a text is so short that no hash falls below the threshold, its minimum hash is
        kept instead, so it can still be distinguished from other texts.
        """

        def hash_shingles(words: Column) -> Column:
            def hash_at(start: Column) -> Column:
                shingle = [
                    F.get(words, start + offset) for offset in range(self.shingle_words)
                ]
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            )
            return F.when(F.size(words) > 0, F.transform(starts, hash_at))

        def sample_hashes(hashes: Column) -> Column:
            def filter_by_cutoff(cutoff: Column) -> Column:
                return F.filter(hashes, lambda value: value <= cutoff)

            return bind_once(
                F.greatest(F.array_min(hashes), self._threshold), filter_by_cutoff
            )

        words = F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)
        sketch = F.sort_array(
            F.array_distinct(bind_once(bind_once(words, hash_shingles), sample_hashes))
        )
        return F.coalesce(sketch, F.array().cast("array<bigint>"))

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", name: str = "sketch"
    ) -> DataFrame:
        """Add or replace the column `name` with the sketch of `text_col`, without a shuffle.

        All rows are preserved, including duplicates and nulls. Equal texts get equal sketches.
        """
        return docs.withColumn(name, self.sketch(F.col(text_col)))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of the shingles in `query` that also occur in `reference`.

        The result is null if `query` is too short to have a hash below the threshold.
        """
        sampled = self._sampled(query)
        return F.try_divide(
            F.size(F.array_intersect(sampled, reference)), F.size(sampled)
        )

    def merge(self, sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Return the union of the `sketch` column per group, as rows of `keys` and `hash`.

        A merged sketch grows with its source, so it is never collected into a single array.
        """
        hashes = F.explode(self._sampled(F.col("sketch"))).alias("hash")
        return sketches.select(*keys, hashes).distinct()

    def containment_in(self, sketches: DataFrame, merged: DataFrame) -> DataFrame:
        """Estimate the `containment` of each `doc_id` in a collection returned by `merge`.

        Rows with the same id count as one document. Documents with no hash below the threshold
        are omitted.
        """
        hashes = materialize(self.merge(sketches, ["doc_id"]), "sampled-hashes")
        reference_hashes = (
            merged.select("hash").distinct().withColumn("found", F.lit(True))
        )
        joined = skew_join(hashes, reference_hashes, ["hash"], ["doc_id"], "left")
        return joined.groupBy("doc_id").agg(
            (F.count("found") / F.count("*")).alias("containment")
        )

    @property
    def _threshold(self) -> Column:
        return F.lit(int(self.fraction * (1 << 63)) - 1).cast("long")

    def _sampled(self, sketch: Column) -> Column:
        return F.filter(sketch, lambda value: value <= self._threshold)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity from two sketches, returning 1 if both texts are blank."""
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )
