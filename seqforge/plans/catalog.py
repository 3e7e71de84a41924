"""Registry of all predefined queries by name, for the command line and notebooks."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seqforge.plans import (
    corpus,
    features,
    ingest,
    scoring,
    streams,
    telemetry,
    training,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, features, corpus, training, scoring, telemetry, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
