"""Collect telemetry from a live training run and feed it to the standard reports."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta, timezone
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.model.settings import TrainingSettings
from seqforge.sources import files
from seqforge.sources.event_logs import read_event_logs
from seqforge.sources.tables import SCHEMAS, create_local_dataframe
from seqforge.sources.workspace import new_scratch_path
from seqforge.telemetry import probes
from seqforge.telemetry.resources import BYTES_PER_MB
from seqforge.telemetry.runs import compute_run_summaries, compute_epoch_metrics
from seqforge.telemetry.storage import find_cached_datasets
from seqforge.telemetry.tasks import attribute_tasks_to_epochs

logger = logging.getLogger(__name__)

# Tag jobs with a dedicated local property to avoid overwriting the caller's job group.
PHASE_PROPERTY = "seqforge.phase"
_PHASE_END_FIELDS = {"fit": "fit_ended_at", "evaluate": "ended_at"}

EPOCH_LOG_SCHEMA = (
    "epoch int, examples bigint, training_loss double, started_ms bigint, duration_ms bigint, "
    "logged_ms bigint, cpu_pct double, used_mb bigint, max_mb bigint, line string"
)
# Format strings for the two parts of the end-of-epoch log line.
_DURATION_LOG_FORMAT = "Epoch {epoch} - Duration: {duration_ms} ms"
_RESOURCE_LOG_FORMAT = (
    ", CPU Load: {cpu_pct}%, Memory Usage: Used {used_mb} MB, Max: {max_mb} MB"
)


class RunMonitor:
    """Record per-epoch timings, results and resource usage. The run starts on construction.

    Task events are written to an event log in the shared directory rather than kept in memory.
    Spark reads the log to build the reports after `recording` exits. A failed probe logs a warning
    and leaves missing values in the reports, but never interrupts training.
    """

    def __init__(self, spark: SparkSession, settings: TrainingSettings) -> None:
        self._spark = spark
        self._settings = settings
        self._started_at = _now()
        self._log_folder = new_scratch_path(spark, "event-log")
        self._epochs: dict[int, dict[str, Any]] = {}
        self._samples: list[dict[str, Any]] = []
        self.run_id = round(self._started_at.timestamp() * 1000)
        # CPU load is measured since the previous sample, so the first one only sets the baseline.
        self._sample()

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Write Spark events to the event log while the context is active."""
        exit_stack = ExitStack()
        with _log_and_suppress_errors("start the event log"):
            exit_stack.enter_context(probes.event_log(self._spark, self._log_folder))
        try:
            yield
        finally:
            with _log_and_suppress_errors("finish the event log"):
                exit_stack.close()

    @contextmanager
    def attributed(self, epoch: int, phase_name: str) -> Iterator[None]:
        """Tag jobs submitted in this context with an epoch and phase (`fit` or `evaluate`)."""
        sc = self._spark.sparkContext
        sc.setLocalProperty(PHASE_PROPERTY, f"epoch-{epoch}:{phase_name}")
        try:
            yield
        finally:
            sc.setLocalProperty(PHASE_PROPERTY, None)

    @contextmanager
    def phase(self, epoch: int, phase_name: str) -> Iterator[None]:
        """Time a phase and tag its jobs via `attributed`. An epoch starts with its first phase."""
        if epoch not in self._epochs:
            logger.info("Starting epoch %d", epoch)
            self._epochs[epoch] = {
                "run_id": self.run_id,
                "epoch": epoch,
                "started_at": _now(),
            }
        with self.attributed(epoch, phase_name):
            yield
        self._sample()
        self._epochs[epoch][_PHASE_END_FIELDS[phase_name]] = _now()

    def note(self, epoch: int, **results: float | None) -> None:
        """Record an epoch's `examples`, `training_loss`, and training and validation accuracy.

        Also logs the fit duration and the driver JVM's CPU load and heap usage.
        """
        record = self._epochs[epoch]
        sample = self._samples[-1]
        record.update(results)
        record["started_ms"] = _unix_millis(record["started_at"])
        record["duration_ms"] = (
            _unix_millis(record["fit_ended_at"]) - record["started_ms"]
        )
        line = _DURATION_LOG_FORMAT.format_map(record)
        if "heap_total" in sample:
            record["cpu_pct"] = round(100 * sample["process_cpu"], 2)
            record["used_mb"] = (
                sample["heap_total"] - sample["heap_free"]
            ) // BYTES_PER_MB
            record["max_mb"] = sample["heap_max"] // BYTES_PER_MB
            cpu_load = "NaN" if math.isnan(record["cpu_pct"]) else record["cpu_pct"]
            line += _RESOURCE_LOG_FORMAT.format_map(record | {"cpu_pct": cpu_load})
        record.update(line=line, logged_ms=_unix_millis(_now()))
        logger.info("%s", line)

    def log_total(self) -> None:
        """Log the elapsed time since the run started."""
        elapsed_ms = _unix_millis(_now()) - _unix_millis(self._started_at)
        logger.info("Total duration, loading included: %d ms", elapsed_ms)

    def epoch_log(self) -> DataFrame:
        """Return each epoch's log `line` and metrics. Metrics from a failed probe are null."""
        return create_local_dataframe(
            self._spark, list(self._epochs.values()), EPOCH_LOG_SCHEMA
        )

    def epoch_report(self) -> DataFrame:
        """Return `run_id` and the 17 metric columns for each epoch."""
        return compute_epoch_metrics(
            create_local_dataframe(
                self._spark, list(self._epochs.values()), SCHEMAS["run_epochs"]
            ),
            self._run(),
            attribute_tasks_to_epochs(self._log_lines, PHASE_PROPERTY),
            create_local_dataframe(
                self._spark, self._samples, SCHEMAS["resource_samples"]
            ),
        )

    def summary(self) -> DataFrame:
        """Return the run's summary statistics, using the current time as its end time."""
        executor_rows = [
            {"run_id": self.run_id, "executors": probes.get_executor_count(self._spark)}
        ]
        return compute_run_summaries(
            self._run(),
            create_local_dataframe(
                self._spark, executor_rows, "run_id bigint, executors bigint"
            ),
            find_cached_datasets(self._log_lines),
        )

    @cached_property
    def _log_lines(self) -> DataFrame:
        files.make_folder(self._spark, self._log_folder)
        log_lines = read_event_logs(self._spark, self._log_folder)
        return log_lines.withColumn("run_id", F.lit(self.run_id))

    def _run(self) -> DataFrame:
        run_fields = {
            "run_id": self.run_id,
            "started_at": self._started_at,
            "ended_at": _now(),
        }
        return create_local_dataframe(
            self._spark, [vars(self._settings) | run_fields], SCHEMAS["training_runs"]
        )

    def _sample(self) -> None:
        sample = {
            "sample_id": len(self._samples),
            "run_id": self.run_id,
            "sampled_at": _now(),
        }
        with _log_and_suppress_errors("read the heap and the CPU load"):
            sample |= probes.read_resources(self._spark)
        self._samples.append(sample)


@contextmanager
def _log_and_suppress_errors(action: str) -> Iterator[None]:
    try:
        yield
    except (Py4JError, PySparkException) as error:
        logger.warning("Could not %s: %s", action, error)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _unix_millis(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        milliseconds=1
    )
