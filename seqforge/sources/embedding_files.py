"""Parsers for embedding exports: headerless `id,word,v1,...,vd` lines of any dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.functions.numbers import to_integer, to_vector_value
from seqforge.functions.text import split_fields
from seqforge.operators.partitioning import with_pushdown_barrier
from seqforge.sources.lines import with_line_prefix_sum

# Fast path: casting is already strict for these characters, so one regex check covers the line.
_PLAIN_CELLS_PATTERN = r"\A[^,]*+,[^,]*+,[-+.,0-9eE]*+\z"


def parse_embedding_lines(lines: DataFrame) -> DataFrame:
    """Parse every line of a batch or streaming DataFrame, retaining invalid lines.

    Adds `token`, `word`, the raw vector strings (`cells`), the parsed vector (`values`, null for
    non-numeric cells), and the rejection `reason`, which is null for valid lines.
    """
    fields = F.col("fields")
    split_lines = lines.withColumn("fields", split_fields(F.col("line"), ",")).select(
        *lines.columns,
        to_integer(F.get(fields, 0)).alias("token"),
        F.get(fields, 1).alias("word"),
        F.slice(fields, 3, F.size(fields)).alias("cells"),
    )
    reason = (
        F.when(F.size("cells") == 0, "field_count")
        .when(F.col("token").isNull(), "bad_id")
        .when(F.array_max("values").isNull(), "no_numbers")
    )
    values = F.when(
        F.col("line").rlike(_PLAIN_CELLS_PATTERN),
        F.col("cells").try_cast("array<double>"),
    )
    parsed = with_pushdown_barrier(
        split_lines, values=values.otherwise(F.transform("cells", to_vector_value))
    )
    return parsed.withColumn("reason", reason)


def parse_embedding_entries(lines: DataFrame) -> DataFrame:
    """Return the line key columns, `token`, `word` and `embedding` for each valid line.

    Non-numeric cells are dropped, so later values shift left. The resulting vector is too
    short and is quarantined when the dictionary is built.
    """
    key_cols = [name for name in lines.columns if name != "line"]
    valid_lines = parse_embedding_lines(lines).filter(F.col("reason").isNull())
    return with_pushdown_barrier(
        valid_lines, embedding=F.array_compact("values")
    ).select(*key_cols, "token", "word", "embedding")


def parse_numbered_entries(lines: DataFrame) -> DataFrame:
    """Like `parse_embedding_entries`, but with a zero-based `entry_no` within each file."""
    numbered = with_line_prefix_sum(
        parse_embedding_entries(lines), "entry_no", F.lit(1)
    )
    return numbered.select("file_id", "entry_no", "token", "word", "embedding")
