"""Streaming sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seqforge.errors import StorageError
from seqforge.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from seqforge.sources import files

# State is unbounded without a watermark, so keep it on disk rather than on the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A stateful Python operator buffers this many input and output rows, regardless of row size.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2048"}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    all available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark))}
        with default_settings(
            spark, _ROCKSDB_STATE_STORE_CONF | _SMALL_ARROW_BATCH_CONF | shuffle_conf
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def append_to_table(df: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides uncommitted files."""
    return run.start(
        df.sparkSession, df.writeStream.format("parquet").option("path", path)
    )


def commit_each_batch(
    df: DataFrame,
    commit_batch: Callable[[DataFrame, int], object],
    is_committed: Callable[[int], bool],
    run: StreamRun,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `commit_batch(batch_df, version)` once per micro-batch.

    Versions start at 1; version 0 is the initial state.

    On restart, Spark replays the in-flight batch. If its version is already committed, the batch
    is written to the noop sink so that upstream stateful operators still update their state.
    """
    if is_committed(1) and not files.exists(
        df.sparkSession, f"{run.checkpoint}/offsets"
    ):
        raise StorageError(
            f"The output holds batches of another stream than {run.checkpoint}, "
            "whose own first batches would be taken for replays."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id + 1):
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(batch_df, batch_id + 1)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return run.start(df.sparkSession, writer)
