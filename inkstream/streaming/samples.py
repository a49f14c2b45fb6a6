"""Jobs that write one table row per sample in a message stream, with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inkstream.functions.labels import GLYPHS, Vocabulary
from inkstream.models import Classifier
from inkstream.operators.scoring import score
from inkstream.storage.tables import VersionedTable
from inkstream.streaming.base import Intake, MessageJob


class Preprocessor(MessageJob):
    """Applies the transforms in ``ingest_config`` to each valid sample and appends it to a table."""

    def __init__(
        self, spark: SparkSession, output: str, ingest_config: Intake = Intake()
    ) -> None:
        super().__init__(spark, output, ingest_config)
        schema = "message_id bigint, pos int, label int, image array<double>"
        self._samples = VersionedTable(spark, f"{output}/samples", schema)

    def consume(self, samples: DataFrame, batch_id: int) -> None:
        self._samples.append(samples, batch_id)

    def samples(self) -> DataFrame:
        """Return the transformed samples written so far."""
        return self._samples.read()


class Scorer(MessageJob):
    """Appends each valid sample's prediction and loss to a table."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        classifier: Classifier,
        vocabulary: Vocabulary = GLYPHS,
        ingest_config: Intake = Intake(),
    ) -> None:
        super().__init__(spark, output, ingest_config)
        self._classifier = classifier
        self._vocabulary = vocabulary
        schema = "message_id bigint, pos int, label int, prediction int, predicted_class string, loss double"
        self._predictions = VersionedTable(spark, f"{output}/predictions", schema)

    def consume(self, samples: DataFrame, batch_id: int) -> None:
        scored_df = score(
            samples.select("message_id", "pos", "label", "image"),
            self._classifier,
            "image",
        )
        predictions = scored_df.withColumn(
            "predicted_class", self._vocabulary.name(col("prediction"))
        )
        self._predictions.append(predictions, batch_id)

    def predictions(self) -> DataFrame:
        """Return the predictions written so far."""
        return self._predictions.read()
