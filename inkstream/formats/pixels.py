"""Exact 8-bit arithmetic on a single image array of shape (height, width, channels)."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

# ITU-R BT.601 luma coefficients for red, green and blue, in units of 2^-16.
LUMA_WEIGHTS = (19595, 38470, 7471)
LUMA_BITS = 16

_WEIGHT_SCALE = 1 << 22
_MAX_CHUNK_VALUES = 1 << 22


def validate_size(width: int, height: int) -> None:
    """Raise ``ValueError`` unless both dimensions are positive."""
    if width < 1 or height < 1:
        raise ValueError(f"unsupported image size {width}x{height}")


def map_row_chunks(
    func: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Apply ``func`` to chunks of rows to avoid upcasting an entire large image in memory."""
    if rows.size <= _MAX_CHUNK_VALUES:
        return func(rows)
    chunks = np.array_split(rows, min(len(rows), rows.size // _MAX_CHUNK_VALUES + 1))
    return np.concatenate([func(chunk) for chunk in chunks])


def to_greyscale(image: np.ndarray) -> np.ndarray:
    """Convert RGB to greyscale using rounded luma."""

    def compute_luma(chunk: np.ndarray) -> np.ndarray:
        return (
            (chunk @ np.array(LUMA_WEIGHTS, np.int32) + (1 << (LUMA_BITS - 1)))
            >> LUMA_BITS
        ).astype(np.uint8)

    return (
        image
        if image.shape[2] == 1
        else map_row_chunks(compute_luma, image)[:, :, None]
    )


def resize(image: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resample along the width and then the height, rounding half up and clamping after each pass."""
    if image.shape[1] != width:
        x_weights = _cubic_weights(image.shape[1], width).T
        image = map_row_chunks(
            lambda chunk: to_uint8(chunk.transpose(2, 0, 1) @ x_weights).transpose(
                1, 2, 0
            ),
            image,
        )
    if image.shape[0] != height:
        image = to_uint8(
            _cubic_weights(image.shape[0], height) @ image.transpose(2, 0, 1)
        ).transpose(1, 2, 0)
    return image


def to_uint8(values: np.ndarray) -> np.ndarray:
    """Convert to uint8, rounding half up and clamping to 0-255."""
    return (values + 0.5).clip(0, 255).astype(np.uint8)


@lru_cache(maxsize=128)
def _cubic_weights(input_size: int, output_size: int) -> np.ndarray:
    """Return resampling weights for the Keys (1981) cubic kernel with a = -0.5, widened when downsampling.

    Weights are multiples of 2^-22, so weighted sums of bytes are exact regardless of summation order.
    """
    scale = input_size / output_size
    centres = (np.arange(output_size)[:, None] + 0.5) * scale
    x = np.abs(np.arange(input_size) + 0.5 - centres) / max(scale, 1)
    weights = np.select(
        [x < 1, x < 2], [(1.5 * x - 2.5) * x * x + 1, ((2.5 - 0.5 * x) * x - 4) * x + 2]
    )
    weights /= weights.sum(axis=1, keepdims=True)
    return np.trunc(weights * _WEIGHT_SCALE + np.copysign(0.5, weights)) / _WEIGHT_SCALE
