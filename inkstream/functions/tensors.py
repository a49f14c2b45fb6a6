"""Image tensor expressions that run in the JVM.

A tensor is ``struct<height, width, channels, pixels>``, with the value of row ``y``, column ``x`` and
channel ``c`` at index ``(y * width + x) * channels + c``. All functions except ``get_validation_error``
expect valid tensors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from inkstream.formats.pixels import LUMA_BITS, LUMA_WEIGHTS
from inkstream.functions.arrays import all_finite, bind


def tensor_type(element_type: str) -> str:
    """Return the SQL type of a tensor with the given element type."""
    return (
        f"struct<height: int, width: int, channels: int, pixels: array<{element_type}>>"
    )


def make_tensor(
    height: Column | int, width: Column | int, channels: Column | int, pixels: Column
) -> Column:
    """Build a tensor struct from its dimensions and a flat pixel array."""
    shape = {"height": height, "width": width, "channels": channels}
    return struct(
        *(lit(size).cast("int").alias(name) for name, size in shape.items()),
        pixels.alias("pixels"),
    )


def get_validation_error(image: Column) -> Column:
    """Return a tensor's first validation error, or null if it is valid input for the transforms."""
    height = image["height"]
    width = image["width"]
    channels = image["channels"]
    pixels = image["pixels"]
    return (
        when(
            height.isNull() | width.isNull() | channels.isNull() | pixels.isNull(),
            "missing",
        )
        .when((height < 1) | (width < 1), "bad_size")
        .when(~channels.isin(1, 3), "bad_channels")
        .when(F.size(pixels) != height.cast("double") * width * channels, "bad_count")
        .when(~all_finite(pixels), "bad_value")
    )


def quantize(image: Column) -> Column:
    """Clamp each value to 0-255 and truncate it to an integer."""
    return _with_pixels(image, lambda img: transform(img["pixels"], _clamp_to_byte))


def grayscale(image: Column) -> Column:
    """Quantise, then convert RGB to rounded luma. Greyscale images are only quantised."""

    def convert(img: Column) -> Column:
        def compute_luma(offset: Column) -> Column:
            terms = (
                weight * _clamp_to_byte(img["pixels"][offset + c])
                for c, weight in enumerate(LUMA_WEIGHTS)
            )
            return shiftright(sum(terms, lit(1 << (LUMA_BITS - 1))), LUMA_BITS)

        luma = transform(
            sequence(lit(0), F.size(img["pixels"]) - 1, lit(3)), compute_luma
        )
        grey_pixels = when(
            img["channels"] == 1, transform(img["pixels"], _clamp_to_byte)
        ).otherwise(luma)
        return make_tensor(img["height"], img["width"], 1, grey_pixels)

    return bind(image, convert)


def scale(image: Column) -> Column:
    """Rescale values from 0-255 to the 0-1 range used in messages."""
    return _with_pixels(
        image, lambda img: transform(img["pixels"], lambda x: x.cast("double") / 255)
    )


def to_single_precision(image: Column) -> Column:
    """Round every value to the nearest 32-bit float."""
    return _with_pixels(image, lambda img: img["pixels"].cast("array<float>"))


def normalize(
    image: Column, means: Sequence[float], stds: Sequence[float], divisor: float = 255.0
) -> Column:
    """Compute ``(x / divisor - mean) / std``, cycling ``means`` and ``stds`` independently across channels."""
    validate_normalization(means, stds, divisor)

    def standardise(img: Column) -> Column:
        def get_channel_stat(values: Sequence[float], index: Column) -> Column:
            if len(values) == 1:
                return lit(float(values[0]))
            return lit([float(value) for value in values])[
                index % img["channels"] % len(values)
            ]

        return transform(
            img["pixels"],
            lambda x, i: (x.cast("double") / divisor - get_channel_stat(means, i))
            / get_channel_stat(stds, i),
        )

    return _with_pixels(image, standardise)


def validate_normalization(
    means: Sequence[float], stds: Sequence[float], divisor: float
) -> None:
    """Raise ``ValueError`` for parameters that are empty or would produce NaN or infinite pixels."""
    if not means or not stds or not all(map(math.isfinite, [*means, *stds, divisor])):
        raise ValueError(
            "normalising needs at least one mean and one deviation, all finite"
        )
    if 0 in (*stds, divisor):
        raise ValueError("neither a deviation nor the divisor may be 0")


def to_planes(image: Column) -> Column:
    """Reorder pixels from interleaved (HWC) to planar (CHW) layout."""
    return _with_pixels(
        image,
        lambda img: _transpose(
            img["pixels"], img["height"] * img["width"], img["channels"]
        ),
    )


def from_planes(image: Column) -> Column:
    """Reorder pixels from planar (CHW) to interleaved (HWC) layout. Inverse of ``to_planes``."""
    return _with_pixels(
        image,
        lambda img: _transpose(
            img["pixels"], img["channels"], img["height"] * img["width"]
        ),
    )


def to_matrix(pixels: Column, height: int, width: int) -> Column:
    """Reshape a flat pixel array into an array of rows."""
    return array(*(F.slice(pixels, y * width + 1, width) for y in range(height)))


def from_matrix(matrix: Column) -> Column:
    """Flatten an array of rows. Inverse of ``to_matrix``."""
    return flatten(matrix)


def features_to_pixels(features: Column) -> Column:
    """Convert features in the 0-1 range back to 8-bit pixels, rounding half up and clamping."""
    return transform(features, lambda x: _clamp_to_byte(x * 255 + 0.5))


def _clamp_to_byte(value: Column) -> Column:
    return least(greatest(value, lit(0)), lit(255)).cast("int")


def _with_pixels(image: Column, compute_pixels: Callable[[Column], Column]) -> Column:
    return bind(
        image,
        lambda img: make_tensor(
            img["height"], img["width"], img["channels"], compute_pixels(img)
        ),
    )


def _transpose(values: Column, num_rows: Column, num_cols: Column) -> Column:
    def gather_column(col_index: Column) -> Column:
        return transform(
            sequence(col_index, num_rows * num_cols - 1, num_cols),
            lambda index: values[index],
        )

    transposed = flatten(transform(sequence(lit(0), num_cols - 1), gather_column))
    return when((num_rows == 1) | (num_cols == 1), values).otherwise(transposed)
