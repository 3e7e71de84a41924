"""Queries that score the token feed with the stored model snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.functions.sampling import DEFAULT_SEED, uniform
from seqforge.model import decoding, scoring
from seqforge.model.activity import compute_activation_stats
from seqforge.model.example_set import ExampleSet
from seqforge.operators.ordering import with_global_aggregates
from seqforge.operators.skew import skew_join
from seqforge.operators.windows import (
    DEFAULT_WINDOW_SIZE,
    explode_windows,
    get_final_contexts,
    count_windows,
)
from seqforge.plans import inputs
from seqforge.sources.tables import load_table
from seqforge.sources.workspace import materialize

MARGINS = {"strict": scoring.MATCH_MARGIN, "near": 0.5, "loose": 1.0}


def mlp_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest model's predicted next-token vector and loss for every example.

    Identical contexts yield identical predictions, so they are clustered to compress well on disk.
    """
    examples, network = inputs.load_examples_and_model(
        spark, tables_dir, by_context=True
    )
    keys = ["seq_id", "pos"]
    measures = ["prediction", "loss"]
    return scoring.score(
        examples, network, keys, measures, arrange=scoring.repeats_last
    )


def mse_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean and maximum loss per sequence, along with the mean over all examples."""
    sequence_losses = materialize(
        _score_corpus(spark, tables_dir, ["seq_id"], ["loss"])
        .groupBy("seq_id")
        .agg(*_count_and_mse_columns(), F.max("loss").alias("max_loss")),
        "sequence-losses",
    )
    overall_mse = sequence_losses.select(
        F.sum(F.col("mse") * F.col("examples")) / F.sum("examples")
    )
    return sequence_losses.withColumn("overall_mse", overall_mse.scalar())


def exact_match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraction of examples whose maximum error is within each of `MARGINS`."""
    margin_aggs = [
        F.struct(
            F.lit(name).alias("margin"),
            F.count("*").alias("examples"),
            F.count_if(F.col("max_error") <= margin).alias("correct"),
        )
        for name, margin in MARGINS.items()
    ]
    return (
        _score_corpus(spark, tables_dir, [], ["max_error"])
        .agg(F.array(*margin_aggs).alias("margins"))
        .select(F.inline("margins"))
        .withColumn("accuracy", F.try_divide("correct", "examples"))
    )


def loss_by_target_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each target token's MSE and its share of the total loss."""
    target_losses = materialize(
        _score_corpus(spark, tables_dir, ["target"], ["target_known", "loss"])
        .groupBy("target", "target_known")
        .agg(*_count_and_mse_columns(), F.sum("loss").alias("loss")),
        "target-losses",
    )
    words = load_table(spark, tables_dir, "token_vectors").withColumnRenamed(
        "token", "target"
    )
    loss_share = F.try_divide("loss", target_losses.select(F.sum("loss")).scalar())
    return target_losses.join(words, "target", "left").select(
        "target",
        "word",
        "target_known",
        "examples",
        "mse",
        loss_share.alias("loss_share"),
    )


def loss_by_unknown_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the zero-vector fallback's impact on MSE, by `unknown_context` and `target_known`."""
    group_losses = (
        _score_corpus(
            spark, tables_dir, [], ["unknown_context", "target_known", "loss"]
        )
        .groupBy("unknown_context", "target_known")
        .agg(*_count_and_mse_columns())
    )
    share = F.col("examples") / F.col("total")
    return with_global_aggregates(group_losses, total=F.sum("examples")).select(
        "unknown_context", "target_known", "examples", share.alias("share"), "mse"
    )


def worst_predictions(
    spark: SparkSession, tables_dir: str, count: int = 100
) -> DataFrame:
    """Return the top `count` examples by loss. Losses equal to nine decimal places are tied."""
    output_cols = ["seq_id", "pos", "context", "target"]
    top_losses = (
        _score_corpus(spark, tables_dir, output_cols, ["loss"])
        .withColumn("order", -F.rint(F.col("loss") / scoring.LOSS_RESOLUTION))
        .orderBy("order", "seq_id", "pos")
        .limit(count)
    )
    return (
        top_losses.agg(
            F.sort_array(F.collect_list(F.struct("order", *output_cols, "loss"))).alias(
                "rows"
            )
        )
        .select(F.posexplode("rows").alias("index", "row"))
        .select((F.col("index") + 1).alias("rank"), "row.*")
        .drop("order")
    )


def approx_loss_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 loss, separately for known and unknown targets."""
    quantiles = F.percentile_approx("loss", [0.5, 0.9, 0.99], accuracy=1000)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(["p50", "p90", "p99"])
    ]
    return (
        _score_corpus(spark, tables_dir, [], ["target_known", "loss"])
        .groupBy("target_known")
        .agg(F.count("*").alias("examples"), *quantile_cols)
    )


def context_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the loss increase from ablating each context slot and the positional encoding."""
    return scoring.ablate_context(*inputs.load_examples_and_model(spark, tables_dir))


def gradient_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each weight's gradient mean and spread over the corpus to find dead or noisy ones."""
    return scoring.compute_gradient_moments(
        *inputs.load_examples_and_model(spark, tables_dir)
    )


def hidden_unit_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize activations per snapshot and hidden unit, flagging dead and always-active units."""
    examples = inputs.load_corpus_examples(spark, tables_dir)
    return compute_activation_stats(
        examples, inputs.load_stored_weights(spark, tables_dir)
    )


def snapshot_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare all snapshots example by example and flag the best one."""
    examples = inputs.load_corpus_examples(spark, tables_dir)
    return scoring.compare_snapshots(
        examples, inputs.load_stored_weights(spark, tables_dir)
    )


def sampled_snapshot_loss(
    spark: SparkSession, tables_dir: str, share: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each snapshot's loss and its standard error from one deterministic sample."""
    window_size = DEFAULT_WINDOW_SIZE
    chunks = inputs.materialize_corpus_chunks(spark, tables_dir, window_size)
    sampled_windows = explode_windows(chunks, window_size).filter(
        uniform("sample", seed, "seq_id", "pos") < share
    )
    sample = ExampleSet.of(
        sampled_windows, inputs.load_stored_dictionary(spark, tables_dir), window_size
    )
    total_examples = F.lit(count_windows(chunks, window_size)).cast("long")
    estimates = scoring.estimate_snapshot_losses(
        sample, inputs.load_stored_weights(spark, tables_dir)
    )
    return estimates.select(
        "epoch",
        total_examples.alias("examples"),
        "sampled",
        "mse_estimate",
        "standard_error",
    )


def next_token_decode(
    spark: SparkSession, tables_dir: str, count: int = 5
) -> DataFrame:
    """Return the top `count` next-token candidates for the end of each sequence."""
    dictionary, network = inputs.load_latest_model(spark, tables_dir)
    final_contexts = get_final_contexts(inputs.load_corpus_tokens(spark, tables_dir))
    candidates = materialize(
        decoding.suggest_tokens(final_contexts, dictionary, network, count), "tokens"
    )
    with_words = skew_join(
        candidates, dictionary.entries, ["token"], ["seq_id"], "left"
    )
    return with_words.select("seq_id", "rank", "token", "word", "similarity")


def greedy_generation(
    spark: SparkSession, tables_dir: str, steps: int = 8
) -> DataFrame:
    """Extend each sequence by `steps` tokens using greedy autoregressive decoding."""
    dictionary, network = inputs.load_latest_model(spark, tables_dir)
    final_contexts = get_final_contexts(inputs.load_corpus_tokens(spark, tables_dir))
    return decoding.generate_tokens(final_contexts, dictionary, network, steps)


def next_token_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute top-1 hits, top-10 hits and the true token's mean reciprocal rank per sequence."""
    examples, network = inputs.load_examples_and_model(spark, tables_dir)
    rank = F.col("rank")
    return (
        decoding.rank_targets(examples, network, ["seq_id", "pos"])
        .groupBy("seq_id")
        .agg(
            F.count("*").alias("examples"),
            F.count_if(rank == 1).alias("top1"),
            F.count_if(rank <= 10).alias("top10"),
            F.avg(1 / rank).alias("mean_reciprocal_rank"),
        )
    )


def approx_next_token_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each example's prediction to a token using approximate nearest-neighbour search."""
    examples, network = inputs.load_examples_and_model(spark, tables_dir)
    return decoding.decode_approximately(examples, network, ["seq_id", "pos", "target"])


def _score_corpus(
    spark: SparkSession, tables_dir: str, keep: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return scoring.score(
        *inputs.load_examples_and_model(spark, tables_dir), keep, measures
    )


def _count_and_mse_columns() -> list[Column]:
    return [F.count("*").alias("examples"), F.avg("loss").alias("mse")]
