"""Convert list columns between Arrow and NumPy inside tasks, without creating a Python object per value."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(num_rows + 1) * num_cols, pa.int32()), matrix.ravel()
    )


def arrays_to_lists(
    arrays: Sequence[np.ndarray | None], dtype: DTypeLike
) -> pa.ListArray:
    """Flatten each array into an Arrow list, mapping ``None`` to null."""
    flattened = [
        np.empty(0, dtype) if array is None else array.ravel() for array in arrays
    ]
    offsets = pa.array(np.cumsum([0, *map(len, flattened)]), pa.int32())
    values = np.concatenate(
        [np.empty(0, dtype), *flattened], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(
        offsets, values, mask=pa.array([array is None for array in arrays], pa.bool_())
    )


def tensors_to_images(tensors: pa.StructArray) -> list[np.ndarray]:
    """Convert valid tensors to read-only arrays of shape (height, width, channels)."""
    *dims, pixels = tensors.flatten()
    flat_images = np.split(
        pixels.flatten().to_numpy(), np.cumsum(pixels.value_lengths().to_numpy())[:-1]
    )
    return [
        image.reshape(shape)
        for image, *shape in zip(flat_images, *(dim.to_pylist() for dim in dims))
    ]


def images_to_tensors(
    images: Sequence[np.ndarray | None], dtype: DTypeLike
) -> pa.StructArray:
    """Convert images to tensors with ``dtype`` pixels, mapping ``None`` to null. Inverse of ``tensors_to_images``."""
    pixels = arrays_to_lists(images, dtype)
    fields = [*(_get_axis_sizes(images, axis) for axis in range(3)), pixels]
    return pa.StructArray.from_arrays(
        fields, ["height", "width", "channels", "pixels"], mask=pixels.is_null()
    )


def _get_axis_sizes(images: Sequence[np.ndarray | None], axis: int) -> pa.Int32Array:
    """Return each image's size along the given axis."""
    return pa.array(
        [None if image is None else image.shape[axis] for image in images], pa.int32()
    )
