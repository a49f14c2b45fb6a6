"""Batch inference queries that apply saved models to stored samples and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max

from inkstream.jobs import predict
from inkstream.models import ConvNet, LinearSoftmax
from inkstream.operators.files import decode_images
from inkstream.operators.samples import is_scorable, filter_valid_samples
from inkstream.operators.scoring import score
from inkstream.sources.tables import Tables
from inkstream.storage.folders import create_scratch_folder

TRAINED_TAG = "epoch-5"


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved ConvNet on all scorable samples, including unlabelled ones."""
    tables = Tables(spark, data_dir)
    samples = (
        tables.spread("glyph_samples")
        .filter(is_scorable())
        .select("sample_id", "pixels")
    )
    return score(samples, tables.classifier(ConvNet(), TRAINED_TAG))


def score_with_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sample table with a custom model, using ``LinearSoftmax`` as an example."""
    tables = Tables(spark, data_dir)
    samples = (
        tables.read("glyph_samples")
        .filter(is_scorable())
        .select("sample_id", "label", "pixels")
    )
    predictions = score(samples, tables.classifier(LinearSoftmax(), TRAINED_TAG))
    return predictions.select(
        "sample_id", "prediction", array_max("logits").alias("top_logit"), "loss"
    )


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every image file from its raw bytes, including files outside class folders."""
    tables = Tables(spark, data_dir)
    files = tables.files("image_files", spread_out=True)
    classifier = tables.classifier(ConvNet(), TRAINED_TAG)
    return predict.classify_directory(
        files, classifier, create_scratch_folder(spark, "classify"), tables.vocabulary()
    ).accepted


def evaluate_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved ConvNet on the test folder, overall and per batch, using the publish job's batching."""
    tables = Tables(spark, data_dir)
    files = tables.files("image_files", spread_out=True)
    classifier = tables.classifier(ConvNet(), TRAINED_TAG)
    return predict.evaluate_root(files, "test", classifier, tables.vocabulary())


def compare_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all loadable checkpoints on the same test samples and rank them."""
    tables = Tables(spark, data_dir)
    samples = filter_valid_samples(tables.spread("glyph_samples", split="test"))
    return predict.rank_checkpoints(samples, tables.read("model_weights"))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved ConvNet's accuracy from 2,000 random samples per split."""
    tables = Tables(spark, data_dir)
    samples = filter_valid_samples(tables.read("glyph_samples"))
    return predict.estimate_accuracy(samples, tables.classifier(ConvNet(), TRAINED_TAG))


def build_contact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a PNG contact sheet of the first test images per predicted class and return the decoded sheets."""
    tables = Tables(spark, data_dir)
    samples = filter_valid_samples(tables.spread("glyph_samples", split="test"))
    classifier = tables.classifier(ConvNet(), TRAINED_TAG)
    sheets = decode_images(
        predict.write_contact_sheets(
            samples, classifier, create_scratch_folder(spark, "sheets")
        )
    )
    return sheets.select(
        "prediction", "n", "sample_ids", "image.height", "image.width", "image.pixels"
    )
