"""Queries that validate, convert and reshape image tensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from inkstream.functions import tensors
from inkstream.glyphs import NUM_PIXELS, SIDE
from inkstream.jobs.ingest import store_vectors, validate_tensors
from inkstream.operators.samples import from_vectors
from inkstream.operators.transforms import (
    Normalize,
    PerImageTransform,
    Resize,
    transform_images,
    filter_valid_tensors,
)
from inkstream.sources.tables import Tables
from inkstream.storage.folders import create_scratch_folder

_SIZE_AND_PIXELS = ("tensor_id", "image.height", "image.width", "image.pixels")


def validate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate shapes and values, quarantine invalid tensors and flag valid ones matching the model input shape."""
    validation = validate_tensors(
        Tables(spark, data_dir).read("image_tensors"),
        create_scratch_folder(spark, "tensors"),
    )
    matches_input_shape = (
        (col("height") == SIDE) & (col("width") == SIDE) & (col("channels") == 1)
    )
    return validation.with_status.select(
        "tensor_id",
        "status",
        ((col("status") == "ok") & matches_input_shape).alias("model_ready"),
    )


def to_grayscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tensors to 8-bit grayscale."""
    return transform_images(
        _read_valid_tensors(spark, data_dir), [tensors.grayscale]
    ).select(*_SIZE_AND_PIXELS)


def resize_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize grayscale images to the 32x32 model input size."""
    size_columns = {
        "source_height": col("image.height"),
        "source_width": col("image.width"),
    }
    images = _read_valid_tensors(spark, data_dir, channels=1).withColumns(size_columns)
    return transform_images(images, [Resize(SIDE, SIDE)]).select(
        "tensor_id", *size_columns, "image.pixels"
    )


def resize_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize RGB images to a width of 24 and a height of 16, channel by channel."""
    images = _read_valid_tensors(spark, data_dir, channels=3)
    return transform_images(images, [Resize(width=24, height=16)]).select(
        *_SIZE_AND_PIXELS
    )


def scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale pixels from [0, 255] to the [0, 1] range used by message features."""
    return transform_images(
        _read_valid_tensors(spark, data_dir), [tensors.scale]
    ).select("tensor_id", "image.*")


def normalize_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise grayscale pixels from [0, 255] to [-1, 1]."""
    images = _read_valid_tensors(spark, data_dir, channels=1)
    return transform_images(images, [Normalize(mean=0.5, std=0.5)]).select(
        *_SIZE_AND_PIXELS
    )


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise with per-channel means, cycling through them when there are more channels than means."""
    normalize = Normalize(mean=(0.5, 0.25), std=0.5)
    return transform_images(_read_valid_tensors(spark, data_dir), [normalize]).select(
        "tensor_id", "image.*"
    )


def transpose_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose tensors from interleaved (HWC) to planar (CHW) layout."""
    planar_images = transform_images(
        _read_valid_tensors(spark, data_dir), [tensors.to_planes]
    )
    return planar_images.select("tensor_id", "image.*").withColumnRenamed(
        "pixels", "planes"
    )


def quantize_uint8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise tensors to uint8 and count the clamped values in each."""
    n_clamped = size(
        F.filter("image.pixels", lambda value: (value < 0) | (value > 255))
    )
    images = _read_valid_tensors(spark, data_dir).withColumn("n_clamped", n_clamped)
    return transform_images(images, [tensors.quantize]).select(
        "tensor_id", "image.pixels", "n_clamped"
    )


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain built-in and custom transforms: resize to 16x16, invert in NumPy, then normalise."""
    transforms = [
        Resize(16, 16),
        PerImageTransform(lambda image: 255 - image),
        Normalize(mean=0.5, std=0.5),
    ]
    return transform_images(_read_valid_tensors(spark, data_dir), transforms).select(
        "tensor_id", "image.channels", "image.pixels"
    )


def reshape_flat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape flat samples into 32x32 matrices, dropping those with the wrong pixel count."""
    samples = (
        Tables(spark, data_dir)
        .read("glyph_samples")
        .filter(size("pixels") == NUM_PIXELS)
    )
    return samples.select(
        "sample_id",
        "label",
        tensors.to_matrix(col("pixels"), SIDE, SIDE).alias("matrix"),
    )


def round_trip_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store samples as dense MLlib vectors with their labels, and read them back as arrays."""
    vectors = store_vectors(
        Tables(spark, data_dir).read("glyph_samples"),
        create_scratch_folder(spark, "vectors"),
    )
    return from_vectors(vectors)


def _read_valid_tensors(
    spark: SparkSession, data_dir: str, channels: int | None = None
) -> DataFrame:
    images = Tables(spark, data_dir).read("image_tensors")
    return filter_valid_tensors(
        images.filter(col("image.channels") == channels) if channels else images
    )
