"""The id-to-vector dictionary: building it from exports, upserting exports, and joining to it."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.errors import NoVectorsError
from seqforge.functions.vectors import all_finite, is_valid_vector, zero_vector
from seqforge.operators.partitioning import lookup_join
from seqforge.session import get_broadcast_limit
from seqforge.sources.embedding_files import parse_embedding_entries
from seqforge.sources.lines import line_sort_key
from seqforge.sources.workspace import materialize

_ENTRY_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class Dictionary:
    """Lookup table of known tokens: those whose vector has `width` values, all finite.

    `entries` has `token`, `word` and `embedding`. `size` is a measured upper bound on the entry
    count; it determines whether lookups use a broadcast join or a shuffle join.
    """

    entries: DataFrame
    width: int
    size: int

    @classmethod
    def from_table(cls, table: DataFrame, allow_empty: bool = False) -> Dictionary:
        """Build a dictionary from a table with one row per `token`, using its most common width.

        Raises `NoVectorsError` if the table has no known token, unless `allow_empty` is set and a
        width can be inferred.
        """
        width, size = get_most_common_width(get_vector_shapes(table))
        _check_vectors(width, None if allow_empty else size)
        return cls.of_width(table, width, size)

    @classmethod
    def of_width(
        cls, table: DataFrame, width: int, size: int | None = None
    ) -> Dictionary:
        """Build a dictionary from the valid vectors of `width` in a table with one row per `token`."""
        valid_df = table.filter(is_valid_vector(F.col("embedding"), width))
        word = F.col("word") if "word" in table.columns else F.lit(None).cast("string")
        entries = valid_df.select(
            F.col("token").cast("long"),
            word.alias("word"),
            F.col("embedding").cast("array<double>"),
        )
        return cls(entries, width, table.count() if size is None else size)

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Dictionary:
        """Build a dictionary from the lines of embedding exports."""
        vectors, width, size = extract_exported_vectors(lines)
        _check_vectors(width, size)
        return cls.of_width(vectors, width, size)

    @property
    def size_in_bytes(self) -> int:
        """An upper bound on the size of the tokens and their vectors."""
        return self.size * (8 * self.width + _ENTRY_OVERHEAD_BYTES)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the dictionary is small enough to broadcast."""
        return self.size_in_bytes <= get_broadcast_limit(self.entries.sparkSession)

    @cached_property
    def shared_matrix(self) -> Broadcast | None:
        """The broadcast result of `build_vector_matrix`, or None if too large to broadcast."""
        if not self.fits_broadcast:
            return None
        arrow_table = self.entries.select("token", "embedding").toArrow()
        return self.entries.sparkSession.sparkContext.broadcast(
            build_vector_matrix(arrow_table, self.width)
        )

    def only(self, tokens: DataFrame) -> Dictionary:
        """Filter the dictionary to the `token` values in `tokens`, then materialize and recount it."""
        entries = self.entries.join(tokens.select("token"), "token", "left_semi")
        return Dictionary.of_width(materialize(entries, "used-vectors"), self.width)

    def attach(
        self, df: DataFrame, token: Column, name: str, value: Column | None = None
    ) -> DataFrame:
        """Add the column `name` containing `token`'s vector, or null for an unknown token.

        `value` optionally replaces the vector with an expression over `embedding`. It is computed
        once per dictionary entry rather than once per row.
        """
        lookup = self.entries.select(
            F.col("token").alias("_token"),
            (F.col("embedding") if value is None else value).alias(name),
        )
        keyed = df.withColumn("_token", token.cast("long"))
        salt_by = [column for column, dtype in df.dtypes if dtype != "array<double>"]
        return lookup_join(keyed, lookup, ["_token"], self.size_in_bytes, salt_by).drop(
            "_token"
        )


def build_vector_matrix(entries: pa.Table, width: int) -> dict[str, np.ndarray]:
    """Convert entries to an ascending `tokens` array and a `vectors` matrix with one row per token."""
    sorted_entries = entries.sort_by("token")
    values = sorted_entries["embedding"].combine_chunks().flatten().to_numpy()
    return {
        "tokens": sorted_entries["token"].to_numpy(),
        "vectors": values.reshape(-1, width),
    }


def get_vector_shapes(table: DataFrame) -> DataFrame:
    """Return `width`, `vectors` and `versions` per vector, as in `aggregate_vector_versions`."""
    return table.filter(F.size("embedding") > 0).select(
        F.size("embedding").alias("width"),
        F.lit(1).alias("vectors"),
        all_finite(F.col("embedding")).cast("int").alias("versions"),
    )


def aggregate_vector_versions(entries: DataFrame) -> DataFrame:
    """Aggregate the output of `parse_embedding_entries` to one row per `token` and vector `width`.

    `vectors` counts all lines in the group and `versions` the finite ones. `word` and `embedding`
    come from the last finite line in file order.
    """
    is_finite = all_finite(F.col("embedding"))
    latest = F.max_by(
        F.struct("word", "embedding"), F.when(is_finite, line_sort_key("file_id"))
    )
    return entries.groupBy("token", F.size("embedding").alias("width")).agg(
        F.count("*").alias("vectors"),
        F.count_if(is_finite).alias("versions"),
        latest["word"].alias("word"),
        latest["embedding"].alias("embedding"),
    )


def get_most_common_width(shapes: DataFrame) -> tuple[int, int]:
    """Return the most common width and the number of tokens with a finite vector of that width.

    Ties go to the smaller width. Returns (0, 0) if there are no vectors.
    """
    most_common = _widths_by_frequency(shapes).first()
    return (most_common.width, most_common.known) if most_common else (0, 0)


def extract_exported_vectors(lines: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the latest valid vector per token in embedding exports, with their width and count."""
    versions = materialize(
        aggregate_vector_versions(parse_embedding_entries(lines)), "vector-versions"
    )
    width, size = get_most_common_width(versions)
    return get_latest_vectors(versions, width), width, size


def profile_vector_widths(entries: DataFrame) -> DataFrame:
    """Count vectors, tokens and non-finite vectors per width. `is_dim` flags the most common width."""
    shapes = _materialize_shapes(entries)
    width, _ = get_most_common_width(shapes)
    _check_vectors(width)
    return shapes.groupBy("width").agg(
        F.sum("vectors").alias("vectors"),
        F.count("*").alias("tokens"),
        F.sum(shapes["vectors"] - shapes["versions"]).alias("nonfinite_vectors"),
        (F.col("width") == width).alias("is_dim"),
    )


def get_latest_vectors(versions: DataFrame, width: int) -> DataFrame:
    """Select each token's latest valid vector and version count from `aggregate_vector_versions`."""
    valid_df = versions.filter((F.col("width") == width) & (F.col("versions") > 0))
    return valid_df.select("token", "word", "embedding", "versions")


def find_invalid_vectors(entries: DataFrame, width: int) -> DataFrame:
    """Return the entries with an invalid vector, with a `reason` of `ragged` or `nonfinite`."""
    reason = F.when(F.size("embedding") != width, "ragged").otherwise("nonfinite")
    return entries.filter(~is_valid_vector(F.col("embedding"), width)).select(
        "file_id", "line_no", "token", "word", "embedding", reason.alias("reason")
    )


def get_token_status(entries: DataFrame) -> DataFrame:
    """Return one row per exported token; `known` is true if any of its vectors is valid."""
    shapes = _materialize_shapes(entries)
    width = _widths_by_frequency(shapes).limit(1).select("width").scalar()
    flagged = shapes.withColumn(
        "usable", (F.col("width") == width) & (F.col("versions") > 0)
    )
    return flagged.groupBy("token").agg(F.bool_or("usable").alias("known"))


def upsert_vectors(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert `exported` into `stored` by token, recording the `action` taken for each token."""

    def pack_entry(table: DataFrame, name: str) -> DataFrame:
        return table.select(
            F.col("token").cast("long"), F.struct("word", "embedding").alias(name)
        )

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when((old.word == new.word) & (old.embedding == new.embedding), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_entry(stored, "old")
        .join(pack_entry(exported, "new"), "token", "full")
        .select("token", F.coalesce(new, old).alias("entry"), action.alias("action"))
        .select("token", "entry.*", "action")
    )


def find_changed_tokens(old: Dictionary, new: Dictionary) -> DataFrame:
    """Return tokens whose vector differs between two dictionaries, treating missing ones as zeros."""
    before = old.entries.select("token", F.col("embedding").alias("before"))
    after = new.entries.select("token", F.col("embedding").alias("after"))
    return (
        before.join(after, "token", "full")
        .filter(
            F.coalesce("before", zero_vector(old.width))
            != F.coalesce("after", zero_vector(new.width))
        )
        .select("token")
    )


def _check_vectors(width: int, known_count: int | None = None) -> None:
    if width == 0:
        raise NoVectorsError("The embedding input holds no vector.")
    if known_count == 0:
        raise NoVectorsError(
            f"The embedding input holds no finite vector of {width} values."
        )


def _materialize_shapes(entries: DataFrame) -> DataFrame:
    return materialize(
        aggregate_vector_versions(entries).drop("word", "embedding"), "vector-shapes"
    )


def _widths_by_frequency(shapes: DataFrame) -> DataFrame:
    counts = [
        F.expr("sum(vectors) AS vectors"),
        F.expr("count_if(versions > 0) AS known"),
    ]
    return shapes.groupBy("width").agg(*counts).orderBy(F.desc("vectors"), "width")
