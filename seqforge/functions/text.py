"""Column expressions for splitting text into fields and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}]+"


def split_fields(text: Column, separator: str) -> Column:
    """Split on `separator` (a comma or space), ignoring quotes, and drop trailing empty fields."""
    return F.split(F.rtrim(text, F.lit(separator)), separator)


def words(text: Column) -> Column:
    """Extract the lowercased runs of Unicode letters and numbers from `text`, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
