"""Queries on the batch logs of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from inkstream.jobs.history import HistoryTable, SeriesStore
from inkstream.operators import history
from inkstream.operators.metrics import SMOOTH_METRICS
from inkstream.sources.tables import Tables
from inkstream.storage.folders import create_scratch_folder


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a history table in two loads, either of which may contain a batch's latest record."""
    metric_log = Tables(spark, data_dir).read("metric_history")
    table = HistoryTable(spark, create_scratch_folder(spark, "history"))
    in_first_load = xxhash64("run_id", "batch_id", "logged_at") < 0
    table.merge(metric_log.filter(in_first_load))
    table.merge(metric_log.filter(~in_first_load))
    return table.read()


def compute_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running means of each run's five metrics."""
    smoothed = history.smooth_metrics(Tables(spark, data_dir).read("metric_history"))
    return smoothed.select("run_id", "step", "batch_id", *SMOOTH_METRICS)


def build_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch, batch counter and progress log line for each training step."""
    steps = history.format_progress_lines(*_read_history_and_configs(spark, data_dir))
    return steps.select(
        "run_id",
        "step",
        "batch_id",
        "n",
        "epoch",
        "batch_count",
        "samples_seen",
        "log_line",
    )


def compute_checkpoint_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps at which each run saves a checkpoint, with their tags."""
    steps = history.with_progress(
        history.number_steps(*_read_history_and_configs(spark, data_dir))
    )
    return steps.filter(col("tag").isNotNull()).select(
        "run_id", "step", "batch_id", "tag"
    )


def summarize_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's history by epoch to produce a learning curve."""
    return history.summarize_epochs(*_read_history_and_configs(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epoch checkpoint with the lowest training loss for each run."""
    return history.get_best_epochs(summarize_epochs(spark, data_dir))


def restore_checkpoint_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all runs' metric series, then load them as of ``epoch-5`` for each run that reached that checkpoint."""
    store = SeriesStore(spark, create_scratch_folder(spark, "series"))
    store.save(*_read_history_and_configs(spark, data_dir))
    return store.load("epoch-5")


def _read_history_and_configs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read("metric_history"), tables.read("run_configs")
