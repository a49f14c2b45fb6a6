"""Analyze the raw outputs logged by evaluation runs: ``score_id``, ``run_id``, ``label`` and ``logits``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from inkstream.functions import settings
from inkstream.functions.logits import are_valid_logits, is_valid_label
from inkstream.glyphs import NUM_CLASSES
from inkstream.operators.groups import top_k_per_key
from inkstream.operators.metrics import METRICS, TEST_SCORES, compute_summary_metrics
from inkstream.operators.ordering import Ordering
from inkstream.operators.scoring import with_predictions
from inkstream.storage.folders import materialize


def decode_outputs(
    outputs: DataFrame, num_classes: int = NUM_CLASSES, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter to valid ``logits``, replace them with ``prediction`` and ``loss``, and deduplicate by ``score_id``.

    Deduplication runs after decoding, so the logits are never shuffled. In a streaming query, Spark keeps every
    ``score_id`` in state because a duplicate can arrive at any time. It also computes unused columns unless
    ``keep`` lists the required ones.
    """
    return _deduplicate_predictions(
        outputs.filter(are_valid_logits(col("logits"), num_classes)), keep
    )


def decode_valid_outputs(
    outputs: DataFrame, num_classes: int = NUM_CLASSES, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``decode_outputs`` to the rows that have a valid label."""
    return decode_outputs(
        outputs.filter(is_valid_label(col("label"), num_classes)), num_classes, keep
    )


def compute_pooled_metrics(
    outputs: DataFrame, group_cols: Sequence[str], num_classes: int = NUM_CLASSES
) -> DataFrame:
    """Compute the five metrics over each group's valid rows, and count its invalid rows as ``n_invalid``."""
    is_valid = is_valid_label(col("label"), num_classes) & are_valid_logits(
        col("logits"), num_classes
    )
    masked_df = outputs.withColumn("label", when(is_valid, col("label")))
    masked_df = masked_df.withColumn(
        "logits", when(col("label").isNotNull(), col("logits"))
    )
    n_invalid = F.sum(when(col("label").isNull(), col("n_actual")).otherwise(0))
    return compute_summary_metrics(
        _deduplicate_predictions(masked_df), group_cols, [n_invalid.alias("n_invalid")]
    )


def get_top_confusions(
    counts: DataFrame, group_cols: Sequence[str], k: int = 10
) -> DataFrame:
    """Return each group's ``k`` most frequent (label, wrong prediction) pairs, with their ``share`` of the label."""
    confusion_df = counts.groupBy(*group_cols, "label", "prediction").agg(
        F.sum("n").alias("n")
    )
    shares_df = confusion_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*group_cols, "label"))
    )
    errors_df = shares_df.filter(col("label") != col("prediction"))
    return top_k_per_key(errors_df, group_cols, [desc("n"), "label", "prediction"], k)


def get_highest_loss_errors(
    predictions: DataFrame, group_cols: Sequence[str], k: int = 10
) -> DataFrame:
    """Return each group's ``k`` highest-loss misclassifications. Ties at 9 decimals are broken by ``score_id``."""
    errors_df = predictions.filter(col("label") != col("prediction"))
    return top_k_per_key(
        errors_df, group_cols, [F.round("loss", 9).desc(), "score_id"], k
    )


def estimate_loss_quantiles(
    predictions: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's row count ``n`` and named loss quantiles, using mergeable sketches (rank error <= 0.0001)."""
    approx_quantiles = percentile_approx("loss", list(quantiles.values()), 10_000)
    stats_df = predictions.groupBy(*group_cols).agg(
        count("*").alias("n"), approx_quantiles.alias("losses")
    )
    return stats_df.select(
        *group_cols,
        "n",
        *(col("losses")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def add_cumulative_scores(
    batch_metrics: DataFrame,
    group_col: str | None,
    order_col: str,
    total_batches: Column | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Add ``step`` and the ``TEST_SCORES``: each per-batch metric's running sum divided by ``total_batches``.

    ``total_batches`` is the assumed number of batches in the test set and may reference columns of the per-group
    ``attributes``. If it is omitted, the scores are running means. ``mean_accuracy`` is always a running mean.
    """
    batch_metrics = materialize(batch_metrics)
    sum_exprs = {"step": lit(1)} | {
        score: col(metric) for score, metric in zip(TEST_SCORES, METRICS)
    }
    running_sums_df = Ordering(batch_metrics, group_col, [order_col]).running_sums(
        batch_metrics, sum_exprs, attributes
    )
    divisor = col("step") if total_batches is None else total_batches
    score_cols = {score: try_divide(score, divisor) for score in TEST_SCORES}
    return running_sums_df.withColumns(
        {**score_cols, "mean_accuracy": col("test_accuracy") / col("step")}
    )


def compute_cumulative_run_scores(outputs: DataFrame, configs: DataFrame) -> DataFrame:
    """Apply ``add_cumulative_scores`` to each run, deriving ``total_batches`` from its configured batch size."""
    batch_metrics_df = compute_summary_metrics(
        decode_valid_outputs(outputs), ["run_id", "batch_id"]
    )
    total_batches = settings.assumed_test_batches()
    scores_df = add_cumulative_scores(
        batch_metrics_df,
        "run_id",
        "batch_id",
        total_batches,
        configs.select("run_id", "batch_size"),
    )
    return scores_df.withColumn("total_batches", total_batches)


def _deduplicate_predictions(outputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    decoded_df = with_predictions(outputs).drop("logits")
    return (
        decoded_df.select("score_id", *keep) if keep else decoded_df
    ).dropDuplicates(["score_id"])
