"""A convolutional classifier implemented as matrix multiplications over a task's chunk of images."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from inkstream.glyphs import NUM_CLASSES, SIDE
from inkstream.models.base import Backward, Model, Tensors

# Number of images convolved at a time, small enough for their arrays to stay in the CPU cache.
_IMAGES_PER_GROUP = 8

# Winograd F(4, 3), as in Lavin and Gray (2016). The kernel transform is scaled by 24 to keep integer values exact.
_WINOGRAD_INPUT_TRANSFORM = np.array(
    [
        [4, 0, -5, 0, 1, 0],
        [0, -4, -4, 1, 1, 0],
        [0, 4, -4, -1, 1, 0],
        [0, -2, -1, 2, 1, 0],
        [0, 2, -1, -2, 1, 0],
        [0, 4, 0, -5, 0, 1],
    ],
    float,
)
_WINOGRAD_KERNEL_TRANSFORM = np.array(
    [[6, 0, 0], [-4, -4, -4], [-4, 4, -4], [1, 2, 4], [1, -2, 4], [0, 0, 24]], float
)
_WINOGRAD_OUTPUT_TRANSFORM = np.array(
    [
        [1, 1, 1, 1, 1, 0],
        [0, 1, -1, 2, -2, 0],
        [0, 1, 1, 4, 4, 0],
        [0, 1, -1, 8, -8, 1],
    ],
    float,
)
_WINOGRAD_SCALE = 24**2
# Rounding can make equal sums at different tile positions differ by this much, relative to the largest possible sum.
_ROUNDING_TOLERANCE = 64 * np.finfo(float).eps


class _Pooling:
    """2x2 max pooling, bias and ReLU over ``windows / scale``, whose first two axes are a window's row and column.

    The gradient flows only to each window's first maximum in row-major order. Values within ``tolerance`` are ties.
    """

    def __init__(
        self,
        windows: np.ndarray,
        bias: np.ndarray,
        scale: int = 1,
        tolerance: np.ndarray | None = None,
    ) -> None:
        def is_greater(later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
            return later > (earlier if tolerance is None else earlier + tolerance)

        upper_max, lower_max = np.maximum(windows[:, 0], windows[:, 1])
        self._right_wins = is_greater(windows[:, 1], windows[:, 0])
        self._lower_wins = is_greater(lower_max, upper_max)
        self.output = output = np.maximum(upper_max, lower_max)
        if scale != 1:
            output /= scale
        output += np.tile(bias, (output.shape[-2], 1))
        self._is_active = output > (0 if tolerance is None else tolerance / scale)
        np.maximum(output, np.zeros(output.shape[-3:]), out=output)

    def backward(self, grad: np.ndarray) -> np.ndarray:
        """Return the gradient for each window element, without applying the scale factor."""
        argmax_mask = np.empty((2, 2, *grad.shape), bool)
        row_mask = np.stack(
            [self._is_active & ~self._lower_wins, self._is_active & self._lower_wins]
        )
        np.logical_and(row_mask, ~self._right_wins, out=argmax_mask[:, 0])
        np.logical_and(row_mask, self._right_wins, out=argmax_mask[:, 1])
        return argmax_mask.view(np.uint8) * np.ascontiguousarray(grad)

    def bias_slope(self, grad: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the bias."""
        return (
            (self._is_active.view(np.uint8) * grad)
            .sum(axis=tuple(range(grad.ndim - 2)))
            .sum(axis=0)
        )


class _ConvBlock(ABC):
    """A padded 3x3 convolution followed by pooling, for images in (row, column, image, channel) layout."""

    def __init__(self, kernel: np.ndarray, bias: np.ndarray) -> None:
        self._kernel, self._bias = kernel, bias
        self._kernel_slope = np.zeros(kernel.shape)
        self._bias_slope = np.zeros(bias.shape)

    def take_slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return and reset the weight and bias gradients accumulated since the last call."""
        grads = self._weight_slope(), self._bias_slope
        self._kernel_slope, self._bias_slope = np.zeros(self._kernel.shape), np.zeros(
            self._bias.shape
        )
        return grads

    @abstractmethod
    def _weight_slope(self) -> np.ndarray:
        """Return the kernel gradient in the layout of the weight tensor."""


class _Im2colConvBlock(_ConvBlock):
    """An im2col block for grayscale images (no channel axis) that multiplies all patches by the kernel at once."""

    def __init__(self, weight: np.ndarray, bias: np.ndarray) -> None:
        super().__init__(np.ascontiguousarray(weight.reshape(-1, 9).T), bias)

    def forward(
        self, images: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
        pooled_side, n = len(images) // 2, images.shape[2]
        windows = sliding_window_view(
            _pad(images, len(images) + 2), (3, 3), axis=(0, 1)
        )
        patches = (
            windows.reshape(pooled_side, 2, pooled_side, 2, n, 3, 3)
            .transpose(5, 6, 1, 3, 0, 2, 4)
            .reshape(9, -1)
        )
        pooling = _Pooling(
            (patches.T @ self._kernel).reshape(2, 2, pooled_side, pooled_side, n, -1),
            self._bias,
        )

        def backward(grad: np.ndarray) -> None:
            self._kernel_slope += patches @ pooling.backward(grad).reshape(
                -1, len(self._bias)
            )
            self._bias_slope += pooling.bias_slope(grad)

        return pooling.output, backward

    def _weight_slope(self) -> np.ndarray:
        return self._kernel_slope.T.reshape(-1, 1, 3, 3)


class _WinogradConvBlock(_ConvBlock):
    """A Winograd block for multi-channel images that needs a quarter of the multiplications of im2col.

    Each 6x6 input tile is transformed so that its 4x4 output takes 36 multiplications instead of 144.
    """

    def __init__(self, weight: np.ndarray, bias: np.ndarray) -> None:
        super().__init__(
            _transform(_WINOGRAD_KERNEL_TRANSFORM, weight.transpose(2, 3, 1, 0)), bias
        )
        self._slack = (
            _ROUNDING_TOLERANCE * _WINOGRAD_SCALE * np.abs(weight).sum(axis=(1, 2, 3))
        )

    def forward(
        self, images: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        """Run the forward pass. Inputs must be non-negative. The backward function returns the input gradient."""
        side, _, n, in_channels = images.shape
        pooled_side = side // 2
        grid_size = -(-side // 4)
        out_channels = len(self._bias)
        windows = sliding_window_view(
            _pad(images, 4 * grid_size + 2), (6, 6), axis=(0, 1)
        )[::4, ::4]
        tiles = _transform(
            _WINOGRAD_INPUT_TRANSFORM, windows.transpose(4, 5, 0, 1, 2, 3)
        ).reshape(6, 6, -1, in_channels)
        conv_output = _transform(
            _WINOGRAD_OUTPUT_TRANSFORM, tiles @ self._kernel
        ).reshape(2, 2, 2, 2, grid_size, grid_size, n, out_channels)
        tolerance = np.outer(images.max(axis=(0, 1)).max(axis=1), self._slack)
        pooling = _Pooling(
            np.moveaxis(conv_output, (1, 3), (0, 1)),
            self._bias,
            _WINOGRAD_SCALE,
            tolerance,
        )
        output = pooling.output.transpose(2, 0, 3, 1, 4, 5).reshape(
            2 * grid_size, 2 * grid_size, n, out_channels
        )

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = (
                _pad(grad, 2 * grid_size, 0)
                .reshape(grid_size, 2, grid_size, 2, n, out_channels)
                .transpose(1, 3, 0, 2, 4, 5)
            )
            conv_grad = np.moveaxis(pooling.backward(grad), (0, 1), (1, 3)).reshape(
                4, 4, -1, out_channels
            )
            product_grad = _transform(_WINOGRAD_OUTPUT_TRANSFORM.T, conv_grad)
            self._kernel_slope += tiles.swapaxes(2, 3) @ product_grad
            self._bias_slope += pooling.bias_slope(grad)
            tile_grad = _transform(
                _WINOGRAD_INPUT_TRANSFORM.T, product_grad @ self._kernel.swapaxes(2, 3)
            )
            return (
                _overlap_add(
                    tile_grad.reshape(6, 6, grid_size, grid_size, n, in_channels)
                )[1 : side + 1, 1 : side + 1]
                / _WINOGRAD_SCALE
            )

        return output[:pooled_side, :pooled_side], backward

    def _weight_slope(self) -> np.ndarray:
        return (
            _transform(_WINOGRAD_KERNEL_TRANSFORM.T, self._kernel_slope).transpose(
                3, 2, 0, 1
            )
            / _WINOGRAD_SCALE
        )


def _pad(images: np.ndarray, side: int, margin: int = 1) -> np.ndarray:
    """Zero-pad images to ``side`` x ``side``, with ``margin`` pixels of padding on the top and left."""
    padded = np.zeros((side, side, *images.shape[2:]))
    end = margin + len(images)
    padded[margin:end, margin:end] = images
    return padded


def _transform(matrix: np.ndarray, tiles: np.ndarray) -> np.ndarray:
    """Apply a matrix along each of the first two axes."""
    out_size, in_size = matrix.shape
    rows = matrix @ tiles.reshape(in_size, -1)
    return (matrix @ rows.reshape(out_size, in_size, -1)).reshape(
        out_size, out_size, *tiles.shape[2:]
    )


def _overlap_add(tiles: np.ndarray) -> np.ndarray:
    """Sum overlapping 6x6 tiles with stride 4, given in (row, column, tile row, tile column, ...) layout."""
    grid_size = tiles.shape[2] + 1
    trailing_shape = tiles.shape[4:]
    blocks = np.zeros((grid_size, 4, grid_size, 4, *trailing_shape))
    tile_grid = np.moveaxis(tiles, (0, 1), (1, 3))
    blocks[:-1, :, :-1] = tile_grid[:, :4, :, :4]
    blocks[:-1, :, 1:, :2] += tile_grid[:, :4, :, 4:]
    blocks[1:, :2, :-1] += tile_grid[:, 4:, :, :4]
    blocks[1:, :2, 1:, :2] += tile_grid[:, 4:, :, 4:]
    return blocks.reshape(4 * grid_size, 4 * grid_size, *trailing_shape)


@dataclass(frozen=True)
class ConvNet(Model):
    """A CNN with two convolution blocks (32 and 64 channels), a 128-unit hidden layer and an output layer."""

    num_classes: int = NUM_CLASSES
    side: int = SIDE
    name: str = "cnn"

    chunk_rows = 64
    task_rows = 32

    def __post_init__(self) -> None:
        if self.side < 4 or self.side % 4:
            raise ValueError(
                f"images are pooled twice, so their side must be a multiple of 4, not {self.side}"
            )

    @property
    def num_inputs(self) -> int:
        return self.side**2

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "conv1.weight": (32, 1, 3, 3),
            "conv1.bias": (32,),
            "conv2.weight": (64, 32, 3, 3),
            "conv2.bias": (64,),
            "fc1.weight": (128, 64 * (self.side // 4) ** 2),
            "fc1.bias": (128,),
            "fc2.weight": (self.num_classes, 128),
            "fc2.bias": (self.num_classes,),
        }

    def forward(
        self, tensors: Tensors, inputs: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        n, pooled_side = len(inputs), self.side // 4
        images = inputs.reshape(n, self.side, self.side)
        conv1 = _Im2colConvBlock(tensors["conv1.weight"], tensors["conv1.bias"])
        conv2 = _WinogradConvBlock(tensors["conv2.weight"], tensors["conv2.bias"])
        features = np.empty((n, len(tensors["conv2.bias"]), pooled_side, pooled_side))
        groups = []
        for start in range(0, n, _IMAGES_PER_GROUP):
            group = slice(start, start + _IMAGES_PER_GROUP)
            conv1_output, conv1_backward = conv1.forward(
                images[group].transpose(1, 2, 0)
            )
            conv2_output, conv2_backward = conv2.forward(conv1_output)
            features[group] = conv2_output.transpose(2, 3, 0, 1)
            groups.append((group, conv1_backward, conv2_backward))
        flat_features = features.reshape(n, -1)
        hidden = np.maximum(
            flat_features @ tensors["fc1.weight"].T + tensors["fc1.bias"], 0
        )

        def backward(grad: np.ndarray) -> Tensors:
            grads = {"fc2.weight": grad.T @ hidden, "fc2.bias": grad.sum(axis=0)}
            grad = (grad @ tensors["fc2.weight"]) * (hidden > 0)
            grads["fc1.weight"], grads["fc1.bias"] = grad.T @ flat_features, grad.sum(
                axis=0
            )
            grad = (grad @ tensors["fc1.weight"]).reshape(features.shape)
            for group, conv1_backward, conv2_backward in groups:
                conv1_backward(conv2_backward(grad[group].transpose(2, 3, 0, 1)))
            grads["conv2.weight"], grads["conv2.bias"] = conv2.take_slopes()
            grads["conv1.weight"], grads["conv1.bias"] = conv1.take_slopes()
            return grads

        return hidden @ tensors["fc2.weight"].T + tensors["fc2.bias"], backward
