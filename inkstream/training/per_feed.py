"""Train a separate model for each feed and store the models in a table.

Steps are sequential within a feed, but feeds are independent. A small feed is best trained in a single
task, while a high-volume feed's batches must be split across tasks. To handle both, each feed's batches
are grouped into waves of about ``wave_rows`` samples, and all feeds are trained one wave at a time.
A larger batch always starts its wave, so its gradient can be pre-aggregated in slices using the weights
at the start of that wave. No task holds more than about twice ``wave_rows`` samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from inkstream.functions.settings import quotient
from inkstream.models import Classifier, Model
from inkstream.operators.metrics import SMOOTH_METRICS
from inkstream.operators.ordering import Ordering
from inkstream.operators.scoring import broadcast_weights
from inkstream.operators.tasks import get_total_cores
from inkstream.storage.folders import temporary_table
from inkstream.storage.tables import KeyedTable
from inkstream.training.adam import Adam
from inkstream.training.checkpoints import CheckpointError
from inkstream.training.gradient import Totals
from inkstream.training.progress import PROGRESS_SCHEMA, SUMMARY_SCHEMA, Progress

WAVE_ROWS = 8192
FAN_IN = 64

_SCHEMA = f"feed_id bigint, {SUMMARY_SCHEMA}, {PROGRESS_SCHEMA}"
_SLICE_TOTALS_SCHEMA = "feed_id bigint, slice bigint, totals binary"


class FeedModelTable:
    """A persistent table of model weights, optimizer moments and training progress, keyed by ``feed_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: Classifier,
        optimizer: Adam = Adam(),
        wave_rows: int = WAVE_ROWS,
    ) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, ["feed_id"])
        self._wave_rows = wave_rows
        initial_weights = broadcast_weights(spark, [start.weights])
        self._tasks = _FeedTasks(
            start.model, optimizer, initial_weights, to_arrow_schema(self._table.schema)
        )

    def summary(self) -> DataFrame:
        """Return each feed's ``n_steps``, sample count ``n``, metrics averaged over steps, and weight norm."""
        counts = (col("step").alias("n_steps"), col("samples_seen").alias("n"))
        return self._table.read().select(
            "feed_id", *counts, *SMOOTH_METRICS, "weight_norm"
        )

    def classifier(self, feed_id: int) -> Classifier:
        """Load a feed's model for scoring."""
        row = (
            self._table.read()
            .where(col("feed_id") == feed_id)
            .select("weights")
            .first()
        )
        if row is None:
            raise CheckpointError(f"feed {feed_id} has no model")
        return Classifier(self._tasks.model, np.frombuffer(row.weights))

    def train(
        self, samples: DataFrame, until: float = math.inf, watermark: int | None = None
    ) -> int | None:
        """Update the models from all samples received so far (``feed_id``, ``position``, ``label``, ``image``).

        Each feed resumes from its stored model and takes one step per ``position``, in ascending order up to
        ``until``. If late samples arrive at a position the model has passed, the feed is retrained from scratch. If
        the models are known to have seen exactly the samples up to position ``watermark``, only later ones are needed.
        Returns the highest position reached by any model.
        """
        if watermark is not None:
            samples = samples.where(col("position") > watermark)
        sizes = samples.groupBy("feed_id", "position").agg(count("*").alias("rows"))
        with temporary_table(sizes) as batches, temporary_table(
            self._plan(batches, until, watermark)
        ) as plan:
            waves = (
                plan.groupBy("wave")
                .agg(F.max("slices"), F.sum("rows"), F.min("position").alias("start"))
                .collect()
            )
            if waves:
                recent = samples.where(
                    col("position") >= min(wave.start for wave in waves)
                )
                pending = recent.join(plan, ["feed_id", "position"])
                with (
                    temporary_table(pending, "wave")
                    if len(waves) > 1
                    else nullcontext(pending)
                ) as samples_by_wave:
                    self._take_waves(samples_by_wave, plan, sorted(waves))
        return (
            self._table.scan(self._table.versions()).agg(F.max("position")).first()[0]
        )

    def _take_waves(
        self, pending: DataFrame, plan: DataFrame, waves: Sequence[Row]
    ) -> None:
        """Train the feeds one wave at a time, upserting their models after each wave."""
        models = self._table.read()
        for wave, num_slices, num_rows, _ in waves:
            in_wave = col("wave") == wave
            models = models.join(
                plan.where(in_wave if wave else col("continues")),
                "feed_id",
                "left_semi",
            )
            if num_slices > 1:
                is_sliced = in_wave & (col("slices") > 1)
                totals = self._sum_slices(
                    pending.where(is_sliced),
                    plan.where(is_sliced),
                    models,
                    num_slices,
                    num_rows,
                )
                models = models.join(totals, "feed_id", "full")
            unsliced = pending.where(in_wave & (col("slices") == 1)).select(
                "feed_id", "position", "label", "image"
            )
            updated_models = self._cogroup(
                unsliced, models, ["feed_id"], num_rows, self._tasks.advance, _SCHEMA
            )
            models = self._table.scan([self._table.upsert(updated_models)]).drop(
                "version"
            )

    def _plan(
        self, batches: DataFrame, until: float, watermark: int | None
    ) -> DataFrame:
        """Return the pending batches, each with its ``wave`` and number of ``slices``."""
        position = col("position")
        rows = col("rows")
        arrived = col("arrived")
        limit = lit(self._wave_rows)
        ordering = Ordering(batches, "feed_id", ["position"])
        state, rows_seen = self._table.read(), lit(0)
        if watermark is None:
            # A stored model can only be resumed if its sample count matches the cumulative count at its position.
            state = state.join(
                ordering.running_sums(batches, {"arrived": rows}),
                ["feed_id", "position"],
            )
            rows_seen = when(col("samples_seen") == arrived, arrived)
        state = state.select(
            "feed_id", position.alias("reached"), rows_seen.alias("seen")
        )

        in_range = position <= greatest("reached", lit(until))
        is_unprocessed = col("seen").isNull() | (position > col("reached"))
        pending = ordering.running_sums(batches, {"arrived": rows}, state).where(
            in_range & is_unprocessed
        )
        end_offset = arrived - coalesce("seen", lit(0))
        starts_wave = (end_offset > rows) & (
            quotient(end_offset, limit) > quotient(end_offset - rows, limit)
        )
        return ordering.running_sums(pending, {"wave": starts_wave.cast("int")}).select(
            "feed_id",
            "position",
            "wave",
            rows,
            (quotient(rows - 1, limit) + 1).alias("slices"),
            col("seen").isNotNull().alias("continues"),
        )

    def _sum_slices(
        self,
        samples: DataFrame,
        plan: DataFrame,
        models: DataFrame,
        num_slices: int,
        num_rows: int,
    ) -> DataFrame:
        """Aggregate the ``totals`` of each feed's single large batch across its slices."""
        keys = ["feed_id", "slice"]
        row_hash = xxhash64(*samples.drop("image").columns)
        sliced = samples.select(
            "feed_id", pmod(row_hash, "slices").alias("slice"), "label", "image"
        )
        # Replicate the weights to the slices in two stages, so no single task writes all copies for a feed.
        first_slice = col("first")
        last_slice = col("slices") - 1
        slice_ids = sequence(first_slice, least(first_slice + FAN_IN - 1, last_slice))
        weights = (
            plan.join(models.select("feed_id", "weights"), "feed_id")
            .withColumn("first", explode(sequence(lit(0), last_slice, lit(FAN_IN))))
            .repartition(get_total_cores(plan.sparkSession), "feed_id", first_slice)
            .select("feed_id", explode(slice_ids).alias("slice"), "weights")
        )
        totals = self._cogroup(
            sliced, weights, keys, num_rows, self._tasks.sum_slice, _SLICE_TOTALS_SCHEMA
        )
        merge_totals = self._tasks.add_up
        while num_slices > 1:
            num_slices = -(-num_slices // FAN_IN)
            rekeyed = totals.withColumn("slice", col("slice") % num_slices)
            totals = rekeyed.groupBy(*keys).applyInArrow(
                lambda group: merge_totals(group), _SLICE_TOTALS_SCHEMA
            )
        return totals.drop("slice").join(
            plan.select("feed_id", col("position").alias("summed_position")), "feed_id"
        )

    def _cogroup(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: list[str],
        num_rows: int,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` per cogroup. Samples compress well, so partitions are sized by rows, not shuffle bytes."""
        num_partitions = max(
            get_total_cores(left.sparkSession), num_rows // (8 * self._wave_rows)
        )
        left_groups, right_groups = (
            df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
        )
        return left_groups.cogroup(right_groups).applyInArrow(
            lambda lhs, rhs: func(lhs, rhs), schema
        )


@dataclass(frozen=True)
class _FeedTasks:
    """Executor-side functions that process a single feed's rows."""

    model: Model
    optimizer: Adam
    initial: Broadcast
    schema: pa.Schema

    def advance(self, samples: pa.Table, state: pa.Table) -> pa.Table:
        """Apply an optimizer step for the pre-aggregated large batch, if any, then one per position in ``samples``."""
        (row,) = state.to_pylist() or [{"feed_id": samples["feed_id"][0].as_py()}]
        progress = (
            Progress.from_row(row)
            if row.get("step")
            else Progress.at_start(self.initial.value[0])
        )
        if row.get("totals"):
            totals = Totals(self.model)
            totals.add_packed(row["totals"])
            progress = progress.after(row["summed_position"], totals, self.optimizer)
        positions = samples["position"].to_numpy()
        for position in np.unique(positions).tolist():
            totals = self._sum(samples.filter(positions == position), progress.weights)
            progress = progress.after(position, totals, self.optimizer)
        return pa.Table.from_pylist(
            [row | progress.summary() | progress.to_row()], self.schema
        )

    def sum_slice(self, samples: pa.Table, state: pa.Table) -> pa.Table:
        """Compute one slice's totals using the feed's stored weights, falling back to the initial weights."""
        weights = (
            np.frombuffer(state["weights"][0].as_py())
            if state.num_rows
            else self.initial.value[0]
        )
        return _with_totals(
            samples if samples.num_rows else state, self._sum(samples, weights)
        )

    def add_up(self, slices: pa.Table) -> pa.Table:
        """Merge the totals of up to ``FAN_IN`` slices."""
        totals = Totals(self.model)
        for packed in slices["totals"]:
            totals.add_packed(packed.as_buffer())
        return _with_totals(slices, totals)

    def _sum(self, samples: pa.Table, weights: np.ndarray) -> Totals:
        totals = Totals(self.model)
        for batch in samples.to_batches():
            totals.add_samples(weights, batch["image"], batch["label"])
        return totals


def _with_totals(group: pa.Table, totals: Totals) -> pa.Table:
    return (
        group.select(["feed_id", "slice"])
        .slice(0, 1)
        .append_column("totals", [[totals.pack()]])
    )
