"""Walk-forward validation of daily retraining: evaluate on each day's data before training on it.

Examples are sharded once and partitioned by day, so each day's jobs read only that day's files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqforge.functions.numbers import integer_divide
from seqforge.model.example_set import Batch, ExampleSet
from seqforge.model.local_sgd import averaging_round
from seqforge.model.network import Network, mean_squared_errors
from seqforge.model.settings import TrainingSettings
from seqforge.operators.dictionary import Dictionary
from seqforge.operators.ordering import with_prefix_sum
from seqforge.operators.windows import rechunk_runs, chunk_tokens, window_count
from seqforge.sources.tables import SMALL_ROW_GROUP_OPTIONS, create_local_dataframe
from seqforge.sources.workspace import job_workspace, materialize, new_scratch_path

_MICROS_PER_DAY = 86_400_000_000
_CHUNKS_PER_BLOCK = 16
_RESULT_SCHEMA = (
    "day int, examples bigint, mse double, frozen_mse double, fitted_mse double"
)


def walk_forward(
    feed: DataFrame,
    dictionary: Dictionary,
    initial_network: Network,
    settings: TrainingSettings,
) -> DataFrame:
    """Run one averaging round per UTC day of a token feed, in date order, from `initial_network`.

    An example is assigned to the day of its latest `emitted_at`. Returns one row per day with
    examples, giving their MSE before that day's round (`mse`), after it (`fitted_mse`), and under
    `initial_network` (`frozen_mse`). Weights and velocity carry over from day to day.
    """
    spark = feed.sparkSession
    network = initial_network
    daily_futures = []
    with job_workspace(spark), ThreadPoolExecutor(1) as scoring_pool:
        shards_df = _build_daily_shards(feed, settings)
        path = new_scratch_path(spark, "daily-shares")
        shards = ExampleSet.of_packed(shards_df, dictionary, settings.window_size)
        shards.rows.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy("day").parquet(
            path
        )
        stored = spark.read.schema(shards.rows.schema).parquet(path)
        score_day = inheritable_thread_target(spark)(_compute_mean_losses)
        for (day,) in sorted(stored.select("day").distinct().collect()):
            day_examples = shards.over(
                stored.filter(F.col("day") == day).select("window")
            )
            previous_network, network = (
                network,
                averaging_round(day_examples, network, settings).network,
            )
            models = {
                "mse": previous_network,
                "frozen_mse": initial_network,
                "fitted_mse": network,
            }
            # Scoring overlaps the next day's training. Block here to limit the models in memory.
            if daily_futures:
                daily_futures[-1][1].result()
            daily_futures.append(
                (day, scoring_pool.submit(score_day, day_examples, models))
            )
        results = [{"day": day} | future.result() for day, future in daily_futures]
    report = create_local_dataframe(spark, results, _RESULT_SCHEMA)
    return report.withColumn("day", F.date_from_unix_date("day"))


def _build_daily_shards(feed: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Shard examples by sequence and day, returning `window` and `day` (days since 1970-01-01)."""
    window_size = settings.window_size
    micros = F.unix_micros("emitted_at")
    day = integer_divide(
        micros - F.pmod(micros, F.lit(_MICROS_PER_DAY)), _MICROS_PER_DAY
    )
    dated_token = F.struct(
        F.col("token").cast("long").alias("id"), day.cast("int").alias("day")
    )
    tokens = feed.filter("token IS NOT NULL").select(
        "seq_id", "pos", dated_token.alias("token")
    )

    # Keep all windows for a chunk and day in one row to avoid shuffling them individually.
    window_starts = F.sequence(F.lit(1), window_count(window_size))
    window_days = F.transform(
        window_starts,
        lambda start: F.array_max(F.slice("sent", start, window_size + 1)),
    )
    starts_for_day = F.filter(
        window_starts, lambda start: F.element_at("days", start) == F.col("day")
    )
    token_ids = F.flatten(
        F.transform(
            starts_for_day, lambda start: F.slice("tokens", start, window_size + 1)
        )
    )
    chunks = chunk_tokens(tokens, window_size).selectExpr(
        "seq_id", "chunk", "own", "tokens.id AS tokens", "tokens.day AS sent"
    )
    runs = (
        materialize(chunks.filter(window_count(window_size) > 0), "dated-chunks")
        .withColumn("days", window_days)
        .withColumn("day", F.explode(F.array_distinct("days")))
        .withColumn("block", integer_divide(F.col("chunk"), _CHUNKS_PER_BLOCK))
        .select("seq_id", "day", "block", "chunk", token_ids.alias("ids"))
    )
    keys = ["seq_id", "day"]
    runs_with_offsets = with_prefix_sum(
        runs, "first_pos", F.size("ids"), keys=keys, blocks=["block"], order=["chunk"]
    )
    shards = rechunk_runs(
        runs_with_offsets, settings.share_size * (window_size + 1), keys=keys
    )
    return shards.select(F.col("tokens").alias("window"), "day")


def _compute_mean_losses(
    examples: ExampleSet, models: dict[str, Network]
) -> dict[str, float]:
    """Return the `examples` count and each model's mean loss, keyed by model name."""

    def compute_loss_sums(batch: Batch) -> np.ndarray:
        errors = (
            model.predict(batch.features) - batch.labels for model in models.values()
        )
        return np.array(
            [len(batch), *(mean_squared_errors(error).sum() for error in errors)]
        )

    count, *loss_sums = examples.total(
        compute_loss_sums, length=1 + len(models)
    ).tolist()
    return {"examples": round(count)} | {
        name: loss_sum / count for name, loss_sum in zip(models, loss_sums)
    }
