"""Build listings, audits and labelled samples from a DataFrame of files (``path``, ``content``)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    octet_length,
    sequence,
    struct,
    try_element_at,
    when,
)

from inkstream.formats import ALL_FORMATS, ImageFormat, decode_all, pixels, png
from inkstream.functions import paths
from inkstream.functions.arrow import (
    arrays_to_lists,
    images_to_tensors,
    tensors_to_images,
)
from inkstream.functions.labels import GLYPHS, Vocabulary
from inkstream.functions.tensors import tensor_type
from inkstream.glyphs import SIDE
from inkstream.operators.tasks import map_column


def list_files(files: DataFrame) -> DataFrame:
    """Return each file's root, class folder, name and size without decoding its content."""
    path = col("path")
    size = (
        col("size_bytes") if "size_bytes" in files.columns else octet_length("content")
    )
    return files.select(
        path,
        paths.root(path).alias("root"),
        paths.folder(path).alias("folder"),
        paths.file_name(path).alias("file_name"),
        paths.is_placed(path).alias("placed"),
        size.cast("bigint").alias("size_bytes"),
    )


def label_files(files: DataFrame, vocabulary: Vocabulary = GLYPHS) -> DataFrame:
    """Add ``root``, ``folder``, ``file_name`` and the folder's ``label``, which is null outside class folders."""
    path = col("path")
    path_columns = {
        "root": paths.root(path),
        "folder": paths.folder(path),
        "file_name": paths.file_name(path),
    }
    return files.withColumns(path_columns).withColumn(
        "label", vocabulary.label(col("folder"))
    )


def find_unknown_entries(
    files: DataFrame, vocabulary: Vocabulary = GLYPHS
) -> DataFrame:
    """Return the top-level folders and files in each root that match no class, with their file counts."""
    path = col("path")
    entries = files.select(
        path, paths.root(path).alias("root"), paths.entry(path).alias("entry")
    )
    return (
        entries.filter(vocabulary.label(col("entry")).isNull())
        .groupBy("root", "entry")
        .agg(
            bool_or(paths.depth(path) > 2).alias("is_folder"),
            count("*").alias("n_files"),
        )
    )


def count_classes(files: DataFrame, vocabulary: Vocabulary = GLYPHS) -> DataFrame:
    """Count total files and files in alias folders per root and label, including labels with no files."""
    counts = (
        label_files(files, vocabulary)
        .filter(col("label").isNotNull())
        .groupBy("root", "label")
        .agg(
            count("*").alias("n_files"),
            count_if(vocabulary.is_alias(col("folder"))).alias("n_alias"),
        )
    )
    counts_by_label = map_from_entries(
        collect_list(struct("label", struct("n_files", "n_alias")))
    )
    root_counts = counts.groupBy("root").agg(
        counts_by_label.alias("by_label"), F.sum("n_files").alias("total")
    )
    label = col("label")
    n_files, n_alias = (
        coalesce(try_element_at("by_label", label)[c], lit(0))
        for c in ("n_files", "n_alias")
    )
    return root_counts.withColumn(
        "label", explode(sequence(lit(0), lit(len(vocabulary) - 1)))
    ).select(
        "root",
        label,
        vocabulary.name(label).alias("class_name"),
        n_files.alias("n_files"),
        n_alias.alias("n_alias"),
        (n_files / col("total")).alias("share"),
    )


def decode_images(
    files: DataFrame, formats: Sequence[ImageFormat] = ALL_FORMATS
) -> DataFrame:
    """Replace ``content`` with the decoded ``image`` tensor, or null if the bytes are not a complete image."""

    def decode_batch(contents: pa.Array) -> list[pa.Array]:
        return [
            images_to_tensors(list(decode_all(contents.to_pylist(), formats)), np.int32)
        ]

    return map_column(
        files, "content", decode_batch, f"image {tensor_type('int')}", chunk_rows=256
    )


def encode_images(images: DataFrame) -> DataFrame:
    """Replace each ``image``, a greyscale or RGB tensor of values 0-255, with PNG-encoded ``content``."""

    def encode_batch(tensors: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [png.encode(image) for image in tensors_to_images(tensors)], pa.binary()
            )
        ]

    return map_column(images, "image", encode_batch, "content binary", chunk_rows=1024)


def decode_samples(
    files: DataFrame, formats: Sequence[ImageFormat] = ALL_FORMATS, side: int = SIDE
) -> DataFrame:
    """Replace ``content`` with the source dimensions and greyscale ``pixels`` resized to ``side`` x ``side``.

    All three columns are null if the bytes are not a complete image. Decoding, greyscale conversion and
    resizing run in a single pass, so a full-size image never leaves the task that read it.
    """

    def decode_batch(contents: pa.Array) -> list[pa.Array]:
        heights, widths, samples = ([None] * len(contents) for _ in range(3))
        for i, image in enumerate(decode_all(contents.to_pylist(), formats)):
            if image is not None:
                heights[i], widths[i], _ = image.shape
                samples[i] = pixels.resize(pixels.to_greyscale(image), side, side)
        return [
            pa.array(heights, pa.int32()),
            pa.array(widths, pa.int32()),
            arrays_to_lists(samples, np.int16),
        ]

    schema = "source_height int, source_width int, pixels array<smallint>"
    return map_column(files, "content", decode_batch, schema, chunk_rows=4096)


def validate_files(
    files: DataFrame,
    vocabulary: Vocabulary = GLYPHS,
    formats: Sequence[ImageFormat] = ALL_FORMATS,
    side: int = SIDE,
) -> DataFrame:
    """Convert each file to a labelled sample, or set its rejection ``reason``.

    The reasons are ``misplaced``, ``unknown_class`` and ``unreadable``. Only files in class folders are decoded.
    """
    label = col("label")
    labelled = label_files(files, vocabulary).withColumn(
        "content", when(label.isNotNull(), col("content"))
    )
    reason = (
        when(col("folder").isNull(), "misplaced")
        .when(label.isNull(), "unknown_class")
        .when(col("pixels").isNull(), "unreadable")
    )
    return decode_samples(labelled, formats, side).withColumns(
        {"reason": reason, "label": when(reason.isNull(), label)}
    )
