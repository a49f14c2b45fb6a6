"""Live counts and metrics over streams of messages, model outputs and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, size

from inkstream.functions.arrays import array_sum
from inkstream.functions.time import window_start
from inkstream.glyphs import WINDOW_SECONDS
from inkstream.jobs.history import HistoryTable
from inkstream.operators.evaluation import decode_valid_outputs
from inkstream.operators.history import get_run_status
from inkstream.operators.messages import filter_accepted_samples
from inkstream.operators.metrics import (
    SMOOTH_METRICS,
    CONFUSION_COUNTS_SCHEMA,
    compute_summary_metrics,
    compute_confusion_counts,
)
from inkstream.operators.ordering import Ordering
from inkstream.storage.tables import KeyedTable
from inkstream.streaming.base import Intake, RunningAggregate, StreamJob


class ClassMonitor(RunningAggregate):
    """Tracks the valid sample count and mean feature value per split and label."""

    def __init__(
        self, spark: SparkSession, output: str, ingest_config: Intake = Intake()
    ) -> None:
        super().__init__(
            spark,
            output,
            "split string, label int, n bigint, mean_feature double",
            ["split", "label"],
        )
        self._intake = _validate_monitor_config(ingest_config)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        mean_feature = avg(array_sum(col("features")) / size("features"))
        samples = filter_accepted_samples(self._intake.screen(stream_df))
        return samples.groupBy("split", "label").agg(
            count("*").alias("n"), mean_feature.alias("mean_feature")
        )

    def counts(self) -> DataFrame:
        """Return the current counts and means."""
        return self.table.read()


class ArrivalMonitor(RunningAggregate):
    """Counts the lines and valid samples received per split and window."""

    def __init__(
        self, spark: SparkSession, output: str, ingest_config: Intake = Intake()
    ) -> None:
        schema = (
            "split string, window_start timestamp, n_lines bigint, n_samples bigint"
        )
        super().__init__(spark, output, schema, ["split", "window_start"])
        self._intake = _validate_monitor_config(ingest_config)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_first_in_line = col("pos") <= 0
        windows = self._intake.screen(stream_df).groupBy("split", "window_start")
        return windows.agg(
            count_if(is_first_in_line).alias("n_lines"),
            count("label").alias("n_samples"),
        )

    def counts(self) -> DataFrame:
        """Return the counts with each window's training ``step``. Windows without samples do not advance it."""
        windows = self.table.read()
        step_increment = (col("n_samples") > 0).cast("int")
        return Ordering(windows, "split", ["window_start"]).running_sums(
            windows, {"step": step_increment}
        )


class ConfusionMonitor(RunningAggregate):
    """Maintains confusion counts per evaluation run from a stream of raw model outputs."""

    _KEYS = ("run_id", "label", "prediction")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            spark,
            output,
            "run_id bigint, label int, prediction int, n bigint",
            self._KEYS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            decode_valid_outputs(stream_df, keep=self._KEYS)
            .groupBy(*self._KEYS)
            .agg(count("*").alias("n"))
        )

    def counts(self) -> DataFrame:
        """Return the count for each observed combination of run, label and prediction."""
        return self.table.read()


class WindowMonitor(RunningAggregate):
    """Maintains confusion counts per evaluation run and ``scored_at`` window from a stream of raw model outputs."""

    _WINDOW = ("run_id", "window_start")

    def __init__(
        self, spark: SparkSession, output: str, window_seconds: int = WINDOW_SECONDS
    ) -> None:
        schema = f"run_id bigint, window_start timestamp, {CONFUSION_COUNTS_SCHEMA}"
        super().__init__(spark, output, schema, [*self._WINDOW, "label", "prediction"])
        self._window_seconds = window_seconds

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        start = window_start(col("scored_at"), self._window_seconds)
        return compute_confusion_counts(
            decode_valid_outputs(stream_df).withColumn("window_start", start),
            self._WINDOW,
        )

    def metrics(self) -> DataFrame:
        """Return the five summary metrics for each run and window."""
        return compute_summary_metrics(self.table.read(), self._WINDOW)


class RunMonitor(StreamJob):
    """Maintains one status row per training run from a stream of log entries.

    Each run in a micro-batch is recomputed from its current entries. Updating the sums incrementally
    would retain the effects of replaced entries: rounding errors, or a NaN that cannot be subtracted out.
    """

    _STATUS = (
        "run_id bigint, n_steps bigint, samples_seen bigint, last_batch_id bigint, "
        + ", ".join(f"{name} double" for name in SMOOTH_METRICS)
    )

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.history = HistoryTable(spark, f"{output}/history")
        self._status = KeyedTable(spark, f"{output}/status", self._STATUS, ["run_id"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.merge(batch_df)
        run_ids = batch_df.select("run_id").distinct()
        self._status.upsert(
            get_run_status(self.history.read(near=run_ids)).join(
                run_ids, "run_id", "left_semi"
            )
        )

    def status(self) -> DataFrame:
        """Return the status of each run with at least one training step."""
        return self._status.read().filter(col("n_steps") > 0)


def _validate_monitor_config(ingest_config: Intake) -> Intake:
    if ingest_config.deduplicate:
        raise ValueError("monitors count lines as they arrive, repeats included")
    return ingest_config
