"""Spark session creation and the session configuration used by the operators."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT_KEY = "spark.seqforge.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
CACHE_EXAMPLES_KEY = "spark.seqforge.cacheTrainingExamples"
ROWS_PER_SALT_KEY = "spark.seqforge.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 5_000

# Number of active `default_settings` contexts using each (session, config key) pair.
_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_REF_COUNTS_LOCK = threading.Lock()


def build_session(master: str | None = None) -> SparkSession:
    """Get or create a session for the CLI. If `master` is omitted, defer to `spark-submit`."""
    builder = SparkSession.builder.appName("seqforge").config(
        "spark.ui.enabled", "false"
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def should_cache_examples(spark: SparkSession) -> bool:
    """Return whether to cache training examples on executors instead of rereading their files."""
    return spark.conf.get(CACHE_EXAMPLES_KEY, "true").lower() == "true"


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the row count above which a join key is salted across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_SALT_KEY, str(DEFAULT_ROWS_PER_SALT)))


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle followed by expensive per-row processing."""
    cores = get_core_count(spark)
    configured = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    return max(cores, int(configured)) if configured else 2 * cores


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables in threads so their Spark jobs overlap; return results in order."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


@contextmanager
def visible_log(name: str) -> Iterator[None]:
    """Temporarily enable INFO output for a logger, writing to stderr if it has no handlers."""
    logger = logging.getLogger(name)
    original_level = logger.level
    handler = logging.NullHandler() if logger.hasHandlers() else logging.StreamHandler()
    logger.setLevel(min(logger.getEffectiveLevel(), logging.INFO))
    logger.addHandler(handler)
    try:
        yield
    finally:
        logger.removeHandler(handler)
        logger.setLevel(original_level)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL config defaults for keys the user has not set.

    When contexts overlap, the first value stays in effect until the last context exits.
    """
    with _REF_COUNTS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        acquired_keys = [
            key for key in settings if key in unset_keys or _REF_COUNTS[spark, key]
        ]
        _REF_COUNTS.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in acquired_keys:
                _REF_COUNTS[spark, key] -= 1
                if not _REF_COUNTS[spark, key]:
                    del _REF_COUNTS[spark, key]
                    spark.conf.unset(key)
