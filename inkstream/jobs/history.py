"""Storage for metric histories across training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, stack, xxhash64

from inkstream.operators.groups import latest_per_key
from inkstream.operators.history import (
    ENTRY_KEY,
    ENTRY_SCHEMA,
    smooth_metrics,
    with_progress,
)
from inkstream.operators.metrics import METRICS, SMOOTH_METRICS
from inkstream.operators.ordering import Ordering
from inkstream.storage.tables import KeyedTable, VersionedTable


class HistoryTable:
    """Stores the latest log entry for each run and batch, hash-partitioned by run id into ``num_partitions``."""

    def __init__(
        self, spark: SparkSession, path: str, num_partitions: int = 16
    ) -> None:
        schema = f"{ENTRY_SCHEMA}, part int"
        keys = ["part", *ENTRY_KEY]
        self._table = KeyedTable(
            spark, path, schema, keys, latest_by="logged_at", partition_by=["part"]
        )
        self._part = pmod(xxhash64("run_id"), lit(num_partitions)).cast("int")

    def merge(self, entries: DataFrame) -> None:
        """Upsert log entries without reading existing rows. Entries no newer than the stored version have no effect."""
        self._table.upsert(
            latest_per_key(entries, ENTRY_KEY, ["logged_at"]).withColumn(
                "part", self._part
            )
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current entries, optionally pruned to the partitions containing the runs in ``near``."""
        entries = self._table.read()
        if near is not None:
            partitions = [
                partition
                for (partition,) in near.select(self._part).distinct().collect()
            ]
            entries = entries.filter(col("part").isin(partitions))
        return entries.drop("part")


class SeriesStore:
    """Stores each run's raw and smoothed metrics once, so they can be queried up to any checkpoint tag."""

    _SCHEMA = "run_id bigint, step bigint, tag string, " + ", ".join(
        f"{n} double" for n in METRICS + SMOOTH_METRICS
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, self._SCHEMA)

    def save(self, batch_log: DataFrame, configs: DataFrame) -> None:
        """Overwrite the store with the metric series computed from a batch log."""
        self._table.replace(with_progress(smooth_metrics(batch_log, configs)))

    def load(self, tag: str, run_id: int | None = None) -> DataFrame:
        """Return ``raw`` and ``smooth`` values per ``metric`` up to a tag, for one run or all runs that reached it."""
        steps = self._table.read()
        if run_id is not None:
            steps = steps.filter(col("run_id") == run_id)
        last_steps = steps.filter(col("tag") == tag).select(
            "run_id", col("step").alias("last_step")
        )
        filtered_steps = (
            Ordering(steps, "run_id", ["step"])
            .attach(steps, last_steps)
            .filter(col("step") <= col("last_step"))
        )
        stack_args = (
            arg
            for raw, smooth in zip(METRICS, SMOOTH_METRICS)
            for arg in (lit(raw), raw, smooth)
        )
        return filtered_steps.select(
            "run_id",
            "step",
            stack(lit(len(METRICS)), *stack_args).alias("metric", "raw", "smooth"),
        )
