"""Queries that batch samples and serialise them to and from JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from inkstream.jobs.ingest import quarantine_messages
from inkstream.jobs.publish import publish_samples
from inkstream.operators.messages import decode_messages
from inkstream.operators.ordering import Ordering
from inkstream.operators.samples import (
    assign_batches,
    repeat_epochs,
    filter_valid_samples,
)
from inkstream.sources.tables import Tables
from inkstream.storage.folders import materialize, create_scratch_folder


def epoch_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the training set for ten epochs, with consecutive batch IDs across epochs."""
    samples = filter_valid_samples(
        Tables(spark, data_dir).read("glyph_samples", split="train")
    )
    sample_metadata = materialize(samples.drop("pixels"))
    single_epoch = assign_batches(
        sample_metadata, Ordering(sample_metadata, "split", ["sample_id"])
    )
    return repeat_epochs(single_epoch, 10, sample_metadata.count()).select(
        "epoch", "sample_id", "label", "batch_id", "pos"
    )


def encode_sample_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sample table as JSON messages of 64 samples and return a manifest read back from the output."""
    samples = Tables(spark, data_dir).read("glyph_samples")
    return publish_samples(
        samples, create_scratch_folder(spark, "publish"), compression="gzip"
    ).manifest()


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured messages positionally into one row per sample, without validating the values."""
    samples = decode_messages(Tables(spark, data_dir).spread("message_lines"))
    return samples.select(
        "message_id",
        "pos",
        size("features").alias("n_features"),
        "features",
        "last_value",
    )


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines and samples that are invalid for training, each with a rejection reason."""
    rejects = quarantine_messages(
        Tables(spark, data_dir).spread("message_lines"),
        create_scratch_folder(spark, "rejects"),
    )
    return rejects.select("message_id", "pos", "feed_id", "reason")
