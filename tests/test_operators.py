"""Test the operators that replace per-group windows and range joins against brute-force results."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seqforge.operators.intervals import aggregate_in_intervals
from seqforge.operators.ordering import compute_group_medians, with_prefix_sum
from seqforge.operators.partitioning import salted_join
from seqforge.telemetry.tasks import estimate_duration_quantiles
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows, settings


@pytest.mark.parametrize("per_key", [True, False])
def test_prefix_sum_carries_across_blocks(spark, per_key):
    rng = random.Random(0)
    rows = sorted(
        (n % 3, rng.randrange(-9, 9), n, rng.randint(-2, 5)) for n in range(400)
    )
    expected, totals = [], Counter()
    for row in rows:
        group = row[0] if per_key else None
        expected.append((*row, totals[group]))
        totals[group] += row[3]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key int, block int, n int, size int")
    keys, blocks = (["key"], ["block"]) if per_key else ([], ["key", "block"])
    result = with_prefix_sum(
        df, "total", F.col("size"), keys=keys, blocks=blocks, order=["n"]
    )
    assert collect_sorted_rows(result, *df.columns, "total") == expected


def test_medians_are_exact_at_any_magnitude(spark):
    rng = random.Random(0)
    scales = [0.0, -0.0, 1e-300, 1e-13, 1.0, -1.0, 1e150]
    groups = {
        key: [
            rng.choice(scales) * rng.choice([1, rng.random()])
            for _ in range(1 + key % 23)
        ]
        for key in range(100)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key int, value double")
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert (
        collect_sorted_rows(compute_group_medians(df, ["key"], "value", "median"))
        == expected
    )


def test_intervals_of_any_length_aggregate_each_point_once(spark):
    rng = random.Random(0)

    def random_micros():
        cell_boundary = rng.randint(-40, 40) << rng.choice([20, 26, 31, 36, 41, 46])
        return cell_boundary + rng.choice([-1, 0, 1, rng.randrange(1 << 26)])

    points = [
        (rng.randrange(2), random_micros(), rng.randrange(10**9)) for _ in range(600)
    ]
    intervals = [
        (rng.randrange(3), n, random_micros(), rng.choice([random_micros(), None]))
        for n in range(300)
    ]
    intervals += [(key, 1000 + n, ts, ts) for n, (key, ts, _) in enumerate(points[:20])]
    expected = []
    for key, interval_id, start, end in intervals:
        upper_bound = math.inf if end is None else end
        matched = [
            value
            for point_key, ts, value in points
            if point_key == key and start <= ts <= upper_bound
        ]
        expected.append((key, interval_id, sum(matched) if matched else None))

    def make_timestamped_df(rows, schema, *column_names):
        timestamp_cols = {name: F.timestamp_micros(name) for name in column_names}
        return spark.createDataFrame(rows, schema).withColumns(timestamp_cols)

    result = aggregate_in_intervals(
        make_timestamped_df(points, "key int, at bigint, value bigint", "at"),
        make_timestamped_df(
            intervals, "key int, number int, start bigint, end bigint", "start", "end"
        ),
        ["key"],
        {"value": F.sum},
    )
    assert collect_sorted_rows(result) == sorted(expected)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    facts_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 8000, 0).otherwise(1)
    )
    lookup_df = spark.createDataFrame([(0, "hot")], "key int, name string")
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(facts_df, lookup_df, ["key"], ["id"], "left")
        rows = joined_df.select("name", F.spark_partition_id()).collect()
    assert Counter(name for name, _ in rows) == {"hot": 8000, None: 1000}
    assert len({partition for name, partition in rows if name}) > 3


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(0)
    groups = {
        epoch: [int(rng.lognormvariate(5, 2)) for _ in range(count)]
        for epoch, count in enumerate([1, 2, 10, 101, 30_000])
    }
    attempts = [
        (epoch, duration) for epoch, group in groups.items() for duration in group
    ]
    rows = [
        (1, task_id, *attempt) for task_id, attempt in enumerate([*attempts, (None, 5)])
    ]
    schema = "run_id bigint, task_id bigint, epoch int, duration_ms bigint"
    result = estimate_duration_quantiles(
        spark.createDataFrame(rows + rows[::7], schema)
    ).collect()
    assert {row.epoch: row.tasks for row in result} == {
        key: len(groups[key]) for key in groups
    }
    for row in result:
        durations = groups[row.epoch]
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            assert estimate in durations
            assert (
                sum(value < estimate for value in durations)
                <= (quantile + 0.005) * row.tasks
            )
            assert (
                sum(value <= estimate for value in durations)
                >= (quantile - 0.005) * row.tasks
            )
