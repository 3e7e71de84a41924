"""Prefix sums, ranks and medians that avoid processing a whole group in one task.

A window function sorts each group in a single task. Here each group is first split into ordered
blocks. Rows are summed within their block, and the window over the whole group processes only one
total per block.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seqforge.session import get_shuffle_partitions
from seqforge.sources.workspace import materialize

# Each `magnitude_bucket` bucket has a relative width of 0.5%.
_BUCKETS_PER_LOG_UNIT = 200
_SMALLEST_RESOLVED_VALUE = 1e-12


def cumulative_window(order: WindowSpec) -> WindowSpec:
    """Return the window with a frame from the first row of the partition to the current row."""
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_prefix_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    *,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    group_total: str | None = None,
) -> DataFrame:
    """Add the column `name`: the sum of `weight` over the preceding rows with the same `keys`.

    Rows are ordered by `blocks` and then by `order`; keys and blocks must not be null. Without
    keys, the sum runs over the whole table. With keys, `group_total` optionally names an extra
    column for the sum over the whole group.
    """
    weighted = df.withColumn("_weight", weight.cast("long"))
    block_totals = weighted.groupBy(*keys, *blocks).agg(
        F.sum("_weight").alias("_total")
    )
    if keys:
        group_window = Window.partitionBy(*keys)
        running_total = F.sum("_total").over(
            cumulative_window(group_window.orderBy(*blocks))
        )
        offsets = block_totals.withColumn("_offset", running_total - F.col("_total"))
        if group_total:
            offsets = offsets.withColumn(
                group_total, F.sum("_total").over(group_window)
            )
    else:
        offsets = with_global_prefix_sum(
            block_totals, "_offset", F.col("_total"), order=blocks
        )

    block_window = cumulative_window(Window.partitionBy(*keys, *blocks).orderBy(*order))
    return (
        weighted.withColumn(
            name, F.sum("_weight").over(block_window) - F.col("_weight")
        )
        .join(offsets.hint("merge"), [*keys, *blocks])
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_weight", "_total", "_offset")
    )


def with_global_prefix_sum(
    df: DataFrame, name: str, weight: Column, *, order: Sequence[str | Column]
) -> DataFrame:
    """Add the column `name`: the sum of `weight` over all preceding rows of the table.

    The blocks are range partitions, so they are balanced for any distribution. Range boundaries
    are sampled, so the partitions are materialized before they are summed.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *order).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight.cast("long")}
        ),
        "ranges",
    )
    totals = dict(partitioned.groupBy("_range").sum("_weight").collect())
    starts = itertools.accumulate(
        (totals.get(index, 0) for index in range(num_partitions)), initial=0
    )
    offsets = F.expr("array({})".format(", ".join(f"{start}L" for start in starts)))
    running_total = F.sum("_weight").over(
        cumulative_window(Window.partitionBy("_range").orderBy(*order))
    )
    return partitioned.withColumn(
        name, offsets[F.col("_range")] + running_total - F.col("_weight")
    ).drop("_range", "_weight")


def magnitude_bucket(value: Column) -> Column:
    """Map `value` to a monotonically non-decreasing bucket number on a roughly logarithmic scale."""
    return F.rint(F.asinh(value / _SMALLEST_RESOLVED_VALUE) * _BUCKETS_PER_LOG_UNIT)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return rank counts for each group and distinct non-null value of `value_col`.

    `ties` counts the rows with that value, `lower` the rows with a lower value, and `group_size`
    all non-null rows in the group.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("ties"))
        .withColumn("_bucket", magnitude_bucket(F.col(value_col)))
    )
    return with_prefix_sum(
        histogram,
        "lower",
        F.col("ties"),
        keys=keys,
        blocks=["_bucket"],
        order=[value_col],
        group_total="group_size",
    ).drop("_bucket")


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median of `value_col` per group, averaging the middle two for even counts."""
    lower, size = F.col("lower"), F.col("group_size")

    def value_at(rank: Column) -> Column:
        contains_rank = (lower <= rank) & (rank < lower + F.col("ties"))
        return F.max(F.when(contains_rank, F.col(value_col).cast("double")))

    median = (value_at(F.shiftright(size - 1, 1)) + value_at(F.shiftright(size, 1))) / 2
    return (
        compute_value_ranks(df, keys, value_col).groupBy(*keys).agg(median.alias(name))
    )


def with_global_aggregates(summary: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over all rows to each row of `summary`, which must have a small, fixed size."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    packed = summary.agg(
        F.collect_list(F.struct(*summary.columns)).alias("_rows"), *agg_exprs
    )
    return packed.select(F.inline("_rows"), *aggregates)
