"""Analyse the batch logs of training runs: ``run_id``, ``batch_id``, ``logged_at``, ``n`` and five metrics.

If a batch is logged more than once, its latest entry is used. A run's steps are its non-empty batches,
numbered from 1. A run does not need to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, lit, struct, try_divide, when

from inkstream.functions import settings
from inkstream.functions.settings import quotient
from inkstream.operators.groups import latest_per_key
from inkstream.operators.metrics import METRICS, METRICS_SCHEMA, SMOOTH_METRICS
from inkstream.operators.ordering import Ordering

ENTRY_KEY = ("run_id", "batch_id")
ENTRY_SCHEMA = (
    f"run_id bigint, batch_id bigint, logged_at timestamp, n bigint, {METRICS_SCHEMA}"
)


def number_steps(
    log: DataFrame,
    configs: DataFrame | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate the log, drop empty batches and add ``step``, plus optional running ``sums`` and run settings."""
    steps = latest_per_key(log, ENTRY_KEY, ["logged_at"]).filter(col("n") > 0)
    if configs is not None:
        configs = configs.select(
            "run_id", "num_samples", "batch_size", "ckpt_interval_batch"
        )
    return Ordering(log, "run_id", ["batch_id"]).running_sums(
        steps, {"step": lit(1), **(sums or {})}, configs
    )


def smooth_metrics(log: DataFrame, configs: DataFrame | None = None) -> DataFrame:
    """Add the run's cumulative mean of each metric to every step. Nulls are ignored and NaNs propagate."""
    sums = {name: col(metric) for name, metric in zip(SMOOTH_METRICS, METRICS)}
    counts = {
        f"_n_{name}": value.isNotNull().cast("int") for name, value in sums.items()
    }
    means = {name: try_divide(name, f"_n_{name}") for name in sums}
    return number_steps(log, configs, sums | counts).withColumns(means).drop(*counts)


def with_progress(steps: DataFrame) -> DataFrame:
    """Add ``epoch`` (completed epochs), ``batch_count`` (batches since) and a checkpoint ``tag`` if one is due."""
    step = col("step")
    epoch = col("epoch")
    count = col("batch_count")
    epoch_len = settings.steps_per_epoch()
    tag = when(count == 0, concat_ws("-", lit("epoch"), epoch)).when(
        count % settings.checkpoint_steps() == 0,
        concat_ws("-", lit("epoch"), epoch, lit("batch"), count),
    )
    return steps.withColumns(
        {"epoch": quotient(step, epoch_len), "batch_count": step % epoch_len}
    ).withColumn("tag", tag)


def format_progress_lines(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each step with its progress columns, cumulative ``samples_seen`` and formatted ``log_line``."""
    steps = with_progress(number_steps(log, configs, {"samples_seen": col("n")}))
    return steps.withColumn(
        "log_line",
        concat_ws(" ", lit("epoch:"), "epoch", lit("| batch:"), "batch_count"),
    )


def summarize_epochs(log: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each run's learning curve. Epochs are numbered from 1, and means are weighted by sample count."""

    def weighted_mean(metric: str) -> Column:
        weight = when(col(metric).isNotNull(), col("n"))
        return (F.sum(weight * col(metric)) / F.sum(weight)).alias(metric)

    epoch_len = settings.steps_per_epoch()
    return (
        number_steps(log, configs)
        .groupBy("run_id", (quotient(col("step") - 1, epoch_len) + 1).alias("epoch"))
        .agg(
            F.count("*").alias("n_steps"),
            F.sum("n").alias("n"),
            (F.count("*") == F.max(epoch_len)).alias("complete"),
            weighted_mean("accuracy"),
            weighted_mean("loss"),
        )
    )


def get_best_epochs(epochs: DataFrame) -> DataFrame:
    """Return each run's complete epoch with the lowest finite loss. Ties at 9 decimals go to the earliest epoch."""
    candidates = epochs.filter(col("complete") & (F.abs("loss") < float("inf")))
    best_epoch = F.min(struct(F.round("loss", 9).alias("rounded"), "epoch", "loss"))
    runs = candidates.groupBy("run_id").agg(
        best_epoch.alias("best"), F.count("*").alias("n_candidates")
    )
    tag = concat_ws("-", lit("epoch"), "best.epoch")
    return runs.select(
        "run_id", "best.epoch", tag.alias("tag"), "best.loss", "n_candidates"
    )


def get_run_status(entries: DataFrame) -> DataFrame:
    """Return each run's status from deduplicated batch entries. A run with only empty batches has ``n_steps`` 0."""

    def mask_empty_batches(name: str) -> Column:
        return when(col("n") > 0, col(name))

    return entries.groupBy("run_id").agg(
        F.count(mask_empty_batches("n")).alias("n_steps"),
        F.sum(mask_empty_batches("n")).alias("samples_seen"),
        F.max(mask_empty_batches("batch_id")).alias("last_batch_id"),
        *(
            avg(mask_empty_batches(metric)).alias(alias)
            for alias, metric in zip(SMOOTH_METRICS, METRICS)
        ),
    )
