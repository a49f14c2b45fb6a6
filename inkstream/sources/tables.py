"""Readers for Parquet tables stored at ``<folder>/<name>.parquet``, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstream.functions.labels import Vocabulary
from inkstream.models import Classifier, Model
from inkstream.operators.tasks import get_total_cores, is_underpartitioned, spread
from inkstream.session import prepare_session
from inkstream.sources.lines import create_rate_limited_reader
from inkstream.sources.tree import read_tree
from inkstream.storage.folders import glob
from inkstream.training.checkpoints import load_checkpoint

_FILES = "path string, modified_at timestamp, content binary"

SCHEMAS = {
    "glyph_classes": "class_name string, label int, is_alias boolean",
    "model_weights": "model_name string, tag string, tensor string, shape array<int>, weights array<double>",
    "image_files": _FILES,
    "jpeg_files": _FILES,
    "file_changes": "change_id bigint, path string, changed_at timestamp, kind string, content binary",
    "message_lines": "message_id bigint, feed_id bigint, split string, received_at timestamp, line string",
    "image_tensors": "tensor_id bigint, image struct<height: int, width: int, channels: int, pixels: array<float>>",
    "glyph_samples": "sample_id bigint, split string, label int, pixels array<smallint>",
    "run_configs": (
        "run_id bigint, model_name string, split string, num_samples bigint, batch_size int, ckpt_interval_batch int"
    ),
    "metric_history": (
        "run_id bigint, batch_id bigint, logged_at timestamp, n bigint, "
        "accuracy double, loss double, macro_precision double, macro_recall double, f1 double"
    ),
    "scored_samples": (
        "score_id bigint, run_id bigint, batch_id bigint, scored_at timestamp, label int, logits array<float>"
    ),
}


class Tables:
    """Reader for the tables in a folder. See ``SCHEMAS`` for their names and columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        prepare_session(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str, split: str | None = None) -> DataFrame:
        """Read a table, optionally filtered to one split."""
        return _filter_by_split(
            self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            ),
            split,
        )

    def spread(self, name: str, split: str | None = None) -> DataFrame:
        """Read a table and repartition it if needed so that decoding, parsing or scoring uses all cores."""
        df = self.read(name, split)
        return spread(df, df.columns[0])

    def files(self, name: str, spread_out: bool = False) -> DataFrame:
        """Read a table of files, falling back to the directory tree at ``<folder>/<name>`` if it is missing."""
        if not glob(self.spark, f"{self.folder}/{name}.parquet"):
            return read_tree(self.spark, f"{self.folder}/{name}")
        return self.spread(name) if spread_out else self.read(name)

    def stream(
        self, name: str, split: str | None = None, spread_out: bool = False
    ) -> DataFrame:
        """Read a table as a rate-limited stream. With ``spread_out``, repartition it if needed to use all cores."""
        reader = create_rate_limited_reader(self.spark).schema(SCHEMAS[name])
        # The streaming file source only accepts a single file when it is given as a glob pattern.
        df = _filter_by_split(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}"), split
        )
        if spread_out and is_underpartitioned(self.read(name)):
            return df.repartition(get_total_cores(self.spark), df.columns[0])
        return df

    def vocabulary(self) -> Vocabulary:
        """Load the class vocabulary from ``glyph_classes``."""
        return Vocabulary.from_table(self.read("glyph_classes"))

    def classifier(self, model: Model, tag: str) -> Classifier:
        """Load a checkpoint from ``model_weights``. Raises ``CheckpointError`` if it is missing or cannot be loaded."""
        return load_checkpoint(self.read("model_weights"), model, tag)


def _filter_by_split(df: DataFrame, split: str | None) -> DataFrame:
    return df if split is None else df.filter(df["split"] == split)
