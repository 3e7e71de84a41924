"""Parse and write tokenizer output: headerless lines of the form `word,[id id ...],frequency`.

Fields are neither quoted nor trimmed. Trailing empty fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqforge.functions.numbers import to_integer
from seqforge.functions.text import split_fields
from seqforge.operators.partitioning import with_pushdown_barrier
from seqforge.sources.lines import with_line_prefix_sum

# Matches three fields, the last of which is an integer literal.
LINE_PATTERN = r"\A[^,]*+,[^,]*+,[+-]?[0-9]++,*+\z"


def parse_token_lines(lines: DataFrame) -> DataFrame:
    """Parse all lines for validation, including invalid ones.

    Adds the id list as strings (`cells`) and as integers (`values`, null for non-integer cells),
    plus the rejection `reason`, which is null for valid lines.
    """
    fields = split_fields(F.col("line"), ",")
    reason = (
        F.when(F.size(fields) != 3, "field_count")
        .when(_parse_frequency().isNull(), "bad_frequency")
        .when(F.array_max("values").isNull(), "no_ids")
    )
    cells_df = lines.withColumn("cells", _split_id_cells(F.get(fields, 1)))
    return with_pushdown_barrier(
        cells_df, values=_parse_integers(F.col("cells"))
    ).withColumn("reason", reason)


def explode_line_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per token id, identified within its file by `line_no` and `id_no`.

    Requires no shuffle and supports streaming DataFrames.
    """
    exploded_df = _parse_valid_lines(lines).select(
        "*", F.posexplode("ids").alias("id_no", "token")
    )
    return exploded_df.select(
        "file_id", "line_no", "id_no", "word", "token", "frequency"
    )


def file_tokens(lines: DataFrame, across_files: bool = False) -> DataFrame:
    """Return one row per token id with a 0-based `pos`, per file or across files by `file_id`."""
    return (
        with_line_prefix_sum(
            _parse_valid_lines(lines), "first_pos", F.size("ids"), across_files
        )
        .select("*", F.posexplode("ids").alias("id_no", "token"))
        .selectExpr("file_id", "first_pos + id_no AS pos", "word", "token", "frequency")
    )


def parse_line_ids(lines: DataFrame) -> DataFrame:
    """Return the valid lines with only their position columns and `ids` array."""
    return _parse_valid_lines(lines).drop("word", "frequency")


def write_token_files(vocabulary: DataFrame, path: str) -> None:
    """Write one line per word, globally sorted by word across the part files in name order."""
    line = F.concat("word", F.lit(",["), "token", F.lit("],"), "frequency")
    vocabulary.orderBy("word").select(line).write.text(path)


def _parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into `word`, `frequency` and integer `ids`, dropping invalid lines."""
    ids = F.array_compact(_parse_integers(_split_id_cells(_extract_field(2))))
    fields_df = lines.withColumns(
        {"word": _extract_field(1), "frequency": _parse_frequency()}
    )
    parsed_df = with_pushdown_barrier(
        fields_df, ids=F.when(F.col("frequency").isNotNull(), ids)
    )
    return parsed_df.filter("size(ids) > 0").drop("line")


def _extract_field(field_no: int) -> Column:
    # Cheaper than splitting, and correct for any line with at least `field_no` fields.
    return F.substring_index(F.substring_index("line", ",", field_no), ",", -1)


def _parse_frequency() -> Column:
    return F.when(F.col("line").rlike(LINE_PATTERN), _extract_field(3).try_cast("int"))


def _split_id_cells(field: Column) -> Column:
    return split_fields(F.replace(F.replace(field, F.lit("[")), F.lit("]")), " ")


def _parse_integers(cells: Column) -> Column:
    return F.transform(cells, lambda cell: to_integer(cell))
