"""Image transforms and transform pipelines.

A transform is either a function from a tensor column to a tensor column, like those in ``functions.tensors``,
or an object with a method ``transform(ndarray)``. The first kind runs in the JVM and the second in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from inkstream.formats import pixels
from inkstream.functions import tensors
from inkstream.functions.arrow import images_to_tensors, tensors_to_images
from inkstream.operators.tasks import map_column


@runtime_checkable
class ArrayTransform(Protocol):
    """A transform of one float64 image, shaped (height, width) if greyscale, otherwise (height, width, channels)."""

    def transform(self, image: np.ndarray) -> np.ndarray: ...


Transform = Callable[[Column], Column] | ArrayTransform


class Normalize:
    """Compute ``(x / divisor - mean) / std``. Lists of means or standard deviations are cycled across channels."""

    def __init__(
        self,
        mean: float | Sequence[float],
        std: float | Sequence[float],
        divisor: float = 255.0,
    ) -> None:
        self.means = np.atleast_1d(mean).tolist()
        self.deviations = np.atleast_1d(std).tolist()
        self.divisor = divisor
        tensors.validate_normalization(self.means, self.deviations, divisor)

    def __call__(self, image: Column) -> Column:
        return tensors.normalize(image, self.means, self.deviations, self.divisor)


@dataclass(frozen=True)
class Resize:
    """Quantise to 8 bits, then resize each channel with antialiased bicubic interpolation."""

    width: int
    height: int

    def __post_init__(self) -> None:
        pixels.validate_size(self.width, self.height)

    def transform(self, image: np.ndarray) -> np.ndarray:
        return pixels.resize(
            np.atleast_3d(image).clip(0, 255).astype(np.uint8), self.width, self.height
        )


@dataclass(frozen=True)
class PerImageTransform:
    """Wrap a plain NumPy function as an ``ArrayTransform``."""

    transform: Callable[[np.ndarray], np.ndarray]


UNIT_RANGE_TO_MODEL_INPUT = (Normalize(mean=0.5, std=0.5, divisor=1.0),)
"""Rescales message features from 0..1 to the -1..1 range that the models expect."""


def filter_valid_tensors(df: DataFrame) -> DataFrame:
    """Return the rows whose ``image`` is a valid input tensor for the transforms."""
    return df.filter(tensors.get_validation_error(col("image")).isNull())


def transform_images(df: DataFrame, transforms: Sequence[Transform]) -> DataFrame:
    """Apply transforms in order to each valid ``image``. Consecutive Python transforms run in a single pass."""
    result = df
    for runs_in_python, steps in groupby(
        transforms, lambda step: isinstance(step, ArrayTransform)
    ):
        if runs_in_python:
            result = _transform_in_python(result, list(steps))
        else:
            for step in steps:
                result = result.withColumn("image", step(col("image")))
    return result.select(*df.columns)


def _transform_in_python(df: DataFrame, steps: Sequence[ArrayTransform]) -> DataFrame:
    element_type, dtype = (
        ("int", np.int32) if isinstance(steps[-1], Resize) else ("double", np.float64)
    )

    def apply_transforms(image: np.ndarray) -> np.ndarray:
        for step in steps:
            squeezed = image[:, :, 0] if image.shape[2] == 1 else image
            image = np.atleast_3d(step.transform(squeezed.astype(np.float64)))
        return image

    def transform_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            images_to_tensors(
                [apply_transforms(image) for image in tensors_to_images(batch)], dtype
            )
        ]

    return map_column(
        df,
        "image",
        transform_batch,
        f"image {tensors.tensor_type(element_type)}",
        chunk_rows=256,
    )
