"""Streaming classification of image files as they are added, replaced and deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from inkstream.functions.labels import GLYPHS, Vocabulary
from inkstream.jobs.predict import classify
from inkstream.models import Classifier
from inkstream.operators.tasks import get_total_cores
from inkstream.storage.tables import KeyedTable
from inkstream.streaming.base import StreamJob


class FileClassifier(StreamJob):
    """Maintains the current prediction for each file from a stream of change events.

    Only the latest change per path is scored, ordered by ``changed_at`` with ``change_id`` as the tiebreaker.
    Deleted and unreadable files keep a tombstone row, so an out-of-order put cannot restore a stale prediction.
    """

    _SCHEMA = "path string, changed_at timestamp, change_id bigint, predicted_class string, confidence double, reason string"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        vocabulary: Vocabulary = GLYPHS,
    ) -> None:
        super().__init__(spark, output)
        self._classifier = classifier
        self._vocabulary = vocabulary
        self._table = KeyedTable(spark, f"{output}/predictions", self._SCHEMA, ["path"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_delete = col("kind") == "delete"
        changes = batch_df.withColumn("content", when(~is_delete, col("content")))
        latest_df = self._table.newer(changes, ["changed_at", "change_id"]).repartition(
            get_total_cores(self.spark), "change_id"
        )
        predictions = classify(latest_df, self._classifier, self._vocabulary)
        self._table.upsert(
            predictions.withColumn(
                "reason", when(is_delete, "deleted").otherwise(col("reason"))
            )
        )

    def predictions(self) -> DataFrame:
        """Return the current prediction for each readable file, with the change that produced it."""
        return self._table.read().filter(col("reason").isNull()).drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the files whose current content cannot be decoded as a complete image."""
        return (
            self._table.read()
            .filter(col("reason") == "unreadable")
            .drop("predicted_class", "confidence")
        )
