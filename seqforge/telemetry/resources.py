"""Heap and CPU usage metrics for training runs, computed from periodic samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.functions.numbers import integer_divide
from seqforge.operators.intervals import aggregate_in_intervals

BYTES_PER_MB = 1024 * 1024

_MICROS_PER_MINUTE = 60_000_000


def heap_used() -> Column:
    """Return a sample's heap usage in bytes."""
    return F.col("heap_total") - F.col("heap_free")


def compute_epoch_resources(epochs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each epoch's latest heap and CPU sample and peak heap, in whole MB and percent."""
    used_mb = integer_divide(heap_used(), BYTES_PER_MB)
    sample_struct = F.struct(
        "sampled_at",
        "sample_id",
        used_mb.alias("used_mb"),
        integer_divide(F.col("heap_total"), BYTES_PER_MB).alias("total_mb"),
        integer_divide(F.col("heap_max"), BYTES_PER_MB).alias("max_mb"),
        (F.col("process_cpu") * 100).alias("process_cpu_pct"),
        (F.col("system_cpu") * 100).alias("system_cpu_pct"),
    )
    points = samples.select(
        "run_id",
        F.col("sampled_at").alias("at"),
        F.lit(1).cast("long").alias("samples"),
        sample_struct.alias("latest"),
        used_mb.alias("peak_used_mb"),
    )
    intervals = epochs.select(
        "run_id",
        "epoch",
        F.col("started_at").alias("start"),
        F.col("ended_at").alias("end"),
    )
    aggregations = {"samples": F.sum, "latest": F.max, "peak_used_mb": F.max}
    return (
        aggregate_in_intervals(points, intervals, ["run_id"], aggregations)
        .fillna(0, ["samples"])
        .select("run_id", "epoch", "samples", "latest.*", "peak_used_mb")
        .drop("sampled_at", "sample_id")
    )


def compute_heap_trend(samples: DataFrame) -> DataFrame:
    """Return each run's peak heap usage and least-squares growth rate in MB per minute.

    Means, variances and covariances are computed per one-minute bucket, using offsets from the
    bucket start, and then pooled. Raw Unix timestamps would lose the floating-point precision
    needed to distinguish closely spaced samples.
    """
    micros = F.unix_micros("sampled_at")
    offset_micros = micros % _MICROS_PER_MINUTE
    used_mb = heap_used() / BYTES_PER_MB
    minute_stats = (
        samples.filter(used_mb.isNotNull())
        .groupBy("run_id", (micros - offset_micros).alias("start"))
        .agg(
            F.count("*").alias("samples"),
            F.max(used_mb).alias("peak"),
            F.avg(offset_micros).alias("mean_time"),
            F.avg(used_mb).alias("mean_use"),
            F.var_pop(offset_micros).alias("variance"),
            F.covar_pop(offset_micros, used_mb).alias("covariance"),
        )
    )
    origin = F.min(F.struct("start", "mean_time")).over(Window.partitionBy("run_id"))
    since_origin = (F.col("start") - origin["start"]) + (
        F.col("mean_time") - origin["mean_time"]
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("samples") * value) / F.sum("samples")

    x, y = F.col("since_origin"), F.col("mean_use")
    variance = weighted_mean(F.col("variance") + x * x) - weighted_mean(
        x
    ) * weighted_mean(x)
    covariance = weighted_mean(F.col("covariance") + x * y) - weighted_mean(
        x
    ) * weighted_mean(y)
    return (
        minute_stats.withColumn("since_origin", since_origin)
        .groupBy("run_id")
        .agg(
            F.sum("samples").alias("samples"),
            F.max("peak").alias("peak_used_mb"),
            (F.try_divide(covariance, variance) * _MICROS_PER_MINUTE).alias(
                "mb_per_minute"
            ),
        )
    )
