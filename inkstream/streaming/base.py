"""Base classes that handle starting, stopping and resuming streaming jobs."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from inkstream.functions.time import window_start
from inkstream.glyphs import NUM_CLASSES, SIDE, WINDOW_SECONDS
from inkstream.operators.messages import (
    filter_accepted_samples,
    preprocess,
    filter_rejected_messages,
    validate_messages,
)
from inkstream.operators.transforms import UNIT_RANGE_TO_MODEL_INPUT, Transform
from inkstream.session import prepare_session
from inkstream.storage.folders import temporary_table
from inkstream.storage.tables import KeyedTable, VersionedTable
from inkstream.streaming.receipts import Receipts


class StreamJob(ABC):
    """A streaming job that stores all state in ``output``, so a new instance can resume from the same folder.

    Spark replays the last micro-batch after a failure, so ``process`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        prepare_session(spark)
        self.spark = spark
        self.output = output

    def start(
        self, stream_df: DataFrame, interval_seconds: float = WINDOW_SECONDS
    ) -> StreamingQuery:
        """Start the streaming query in the background. Call ``finish`` after stopping it permanently."""
        return (
            self._writer(stream_df)
            .trigger(processingTime=f"{interval_seconds} seconds")
            .start()
        )

    def follow(
        self, stream_df: DataFrame, interval_seconds: float = WINDOW_SECONDS
    ) -> Self:
        """Run the streaming query, blocking until ``is_done`` is true or the query is stopped or interrupted."""
        query = self.start(stream_df, interval_seconds)
        with suppress(KeyboardInterrupt):
            while query.isActive and not self.is_done():
                time.sleep(1)
        if query.isActive:
            query.stop()
        query.awaitTermination()
        return self

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all currently available input and stop without finalizing the job."""
        self._writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self

    def drain(self, stream_df: DataFrame) -> Self:
        """Process the remaining input of a stream that has ended, then finalize the job."""
        self.catch_up(stream_df).finish()
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows."""

    def is_done(self) -> bool:
        """Return whether the job needs no further input."""
        return False

    def finish(self) -> None:
        """Finalize any pending work that was waiting for more input."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        return writer.option("checkpointLocation", f"{self.output}/stream")


class RunningAggregate(StreamJob):
    """A streaming aggregation whose updated rows are upserted into a table.

    No watermark is set, so late data is always aggregated into its group.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/counts", schema, keys)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


@dataclass(frozen=True)
class Intake:
    """Settings for parsing, validating and transforming message lines into samples.

    ``strict`` fails the job on an invalid line or sample. ``deduplicate`` is for at-least-once sources,
    and makes a ``MessageJob`` store every ``message_id`` it has seen.
    """

    transforms: Sequence[Transform] = UNIT_RANGE_TO_MODEL_INPUT
    side: int = SIDE
    num_classes: int = NUM_CLASSES
    window_seconds: int = WINDOW_SECONDS
    strict: bool = False
    deduplicate: bool = False

    def screen(self, lines: DataFrame) -> DataFrame:
        """Add a ``window_start`` to each line and return the result of ``validate_messages``."""
        windowed_lines = lines.withColumn(
            "window_start", window_start(col("received_at"), self.window_seconds)
        )
        return validate_messages(
            windowed_lines, self.side**2, self.num_classes, self.strict
        )


class MessageJob(StreamJob):
    """A job that ingests lines with ``message_id``, ``feed_id`` and ``received_at`` columns, parsing each once."""

    _REJECTS = "message_id bigint, pos int, feed_id bigint, received_at timestamp, reason string, raw string"

    def __init__(self, spark: SparkSession, output: str, ingest_config: Intake) -> None:
        super().__init__(spark, output)
        self.intake = ingest_config
        self._quarantine = VersionedTable(spark, f"{output}/quarantine", self._REJECTS)
        self._receipts = Receipts(spark, f"{output}/receipts")
        self._companions: list[MessageJob] = []

    def share_samples_with(self, downstream_job: MessageJob) -> Self:
        """Fan out this job's samples to another job, so they share one connection and parse the input once."""
        self._companions.append(downstream_job)
        return self

    def quarantined(self) -> DataFrame:
        """Return the lines and samples rejected so far, with their reason and raw text."""
        return self._quarantine.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            self._receipts.first_deliveries(batch_df, batch_id)
            if self.intake.deduplicate
            else batch_df
        )
        # Caching would take eight bytes per feature, in one block per source partition. A table is re-split on read.
        with temporary_table(self.intake.screen(lines)) as validated_df:
            self._quarantine.append(filter_rejected_messages(validated_df), batch_id)
            samples = preprocess(
                filter_accepted_samples(validated_df),
                self.intake.transforms,
                self.intake.side,
            )
            for job in (self, *self._companions):
                job.consume(samples, batch_id)

    def finish(self) -> None:
        for downstream_job in self._companions:
            downstream_job.finish()

    @abstractmethod
    def consume(self, samples: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of valid samples, which have raw ``features`` and a transformed ``image``."""
