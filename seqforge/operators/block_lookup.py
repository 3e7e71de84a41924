"""Embedding lookup for a dictionary that is too large to broadcast.

Rows of token ids are materialized and split into blocks of adjacent rows. Tokens are deduplicated
per block before the join, and output vectors are assembled only after the last shuffle. Each vector
is therefore shuffled once per block regardless of token frequency, and fully expanded examples are
never shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from seqforge.operators.dictionary import Dictionary, build_vector_matrix
from seqforge.operators.skew import skew_join
from seqforge.sources.workspace import materialize

# Memory budget for one block's vectors. A task holds one block at a time.
BLOCK_BYTES = 64 * 1024 * 1024


def replace_ids_by_vectors(
    df: DataFrame, column: str, dictionary: Dictionary
) -> DataFrame:
    """Replace the id array in `column` with its concatenated vectors, using NaN for unknown ids."""
    stored = materialize(df, "token-ids")
    width = dictionary.width
    max_length = stored.select(F.max(F.size(column))).first()[0] or 1
    rows_per_block = max(1, BLOCK_BYTES // (8 * width * max_length))
    block_id = F.expr(
        f"xxhash64(_metadata.file_name, _metadata.row_index DIV {rows_per_block})"
    )

    def with_block_id() -> DataFrame:
        return stored.withColumn("_block", block_id)

    block_tokens = (
        with_block_id().select("_block", F.explode(column).alias("token")).distinct()
    )
    entries = dictionary.entries.select("token", "embedding").hint("merge")
    block_embeddings = skew_join(
        materialize(block_tokens, "wanted-tokens"), entries, ["token"], ["_block"]
    )

    output_schema = stored.withColumn(
        column, F.col(column).cast("array<double>")
    ).schema
    arrow_schema = to_arrow_schema(output_schema)

    def assemble_vectors(block: pa.Table, embeddings: pa.Table) -> pa.Table:
        token_ids = block[column].combine_chunks()
        matrix = build_vector_matrix(embeddings, width)
        row_indices = pd.Index(matrix["tokens"]).get_indexer(
            token_ids.flatten().to_numpy()
        )
        vectors = np.vstack([matrix["vectors"], np.full(width, np.nan)])[row_indices]
        offsets = np.r_[
            0, token_ids.value_lengths().to_numpy().cumsum() * width
        ].astype(np.int32)
        columns = dict(zip(block.column_names, block.columns))
        columns[column] = pa.ListArray.from_arrays(offsets, vectors.ravel())
        return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

    cogrouped_blocks = (
        with_block_id().groupBy("_block").cogroup(block_embeddings.groupBy("_block"))
    )
    return cogrouped_blocks.applyInArrow(assemble_vectors, output_schema)
