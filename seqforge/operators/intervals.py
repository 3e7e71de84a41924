"""Aggregation of timestamped points over intervals that may overlap or be open-ended.

Joining on the key and filtering by time would compare every point of a key with every one of its
intervals. Instead, points are pre-aggregated into a hierarchy of time buckets (cells), the finest
about a minute wide. Each interval is covered by a bounded number of cells, and is joined to
individual points only in the two cells where it starts and ends.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The finest cells are 2^26 microseconds wide; each level merges 2^5 cells of the level below.
_CELL_BITS = 26
_LEVEL_BITS = 5
_LEVELS = 8
_POINT_LEVEL = -1
_CELL_INDEX_BOUND = 1 << (63 - _CELL_BITS)


def aggregate_in_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each interval, aggregate the points with matching `keys` from `start` to `end` inclusive.

    `points` has `keys`, the timestamp `at` and the columns named in `agg_funcs`, whose functions
    must be safe to reapply to partial aggregates, like sum and max. A null `end` is unbounded. The
    other columns of `intervals` identify an interval and are returned; intervals without points
    get null aggregates.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    cell_keys = [*keys, "level", "cell"]
    point_rows = points.select(
        *keys,
        F.lit(_POINT_LEVEL).alias("level"),
        _finest_cell("at").alias("cell"),
        "at",
        *agg_funcs,
    )
    cell_aggregates = (
        point_rows.groupBy(*keys, "cell")
        .agg(*agg_exprs)
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))))
        .withColumn("cell", _cell_at_level(F.col("cell")))
        .groupBy(*cell_keys)
        .agg(*agg_exprs)
    )
    id_columns = [name for name in intervals.columns if name not in ("start", "end")]
    timestamp = F.col("at")
    in_interval = timestamp.isNull() | (
        (timestamp >= F.col("start")) & (timestamp <= F.coalesce("end", timestamp))
    )
    interval_aggregates = (
        point_rows.unionByName(cell_aggregates, allowMissingColumns=True)
        .join(_get_covering_cells(intervals), cell_keys)
        .filter(in_interval)
        .groupBy(*id_columns)
        .agg(*agg_exprs)
    )
    return intervals.select(*id_columns).join(interval_aggregates, id_columns, "left")


def _get_covering_cells(intervals: DataFrame) -> DataFrame:
    """Return, per level, the cells between an interval's endpoints that no coarser cell covers."""
    first_cell = _finest_cell("start")
    last_cell = F.coalesce(_finest_cell("end"), F.lit(_CELL_INDEX_BOUND))
    low = _cell_at_level(first_cell)
    high = _cell_at_level(last_cell)
    sibling_mask = (1 << _LEVEL_BITS) - 1
    next_parent_start = low.bitwiseOR(sibling_mask) + 1
    cells = F.when(
        F.col("level") == _POINT_LEVEL, F.array_distinct(F.array(first_cell, last_cell))
    ).otherwise(
        F.concat(
            _range(low + 1, F.least(high, next_parent_start)),
            _range(F.greatest(next_parent_start, high.bitwiseAND(~sibling_mask)), high),
        )
    )
    levels = F.explode(F.sequence(F.lit(_POINT_LEVEL), F.lit(_LEVELS - 1)))
    return intervals.withColumn("level", levels).withColumn("cell", F.explode(cells))


def _finest_cell(timestamp_col: str) -> Column:
    return F.shiftright(F.unix_micros(timestamp_col), _CELL_BITS)


def _cell_at_level(finest_cell: Column) -> Column:
    return F.call_function("shiftright", finest_cell, F.col("level") * _LEVEL_BITS)


def _range(start: Column, stop: Column) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())
