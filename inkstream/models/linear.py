"""A linear softmax classifier that serves as a baseline and a minimal example of a custom model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from inkstream.glyphs import NUM_CLASSES, NUM_PIXELS
from inkstream.models.base import Backward, Model, Tensors


@dataclass(frozen=True)
class LinearSoftmax(Model):
    """One fully connected layer from pixels to logits."""

    num_classes: int = NUM_CLASSES
    num_inputs: int = NUM_PIXELS
    name: str = "linear"

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "fc.weight": (self.num_classes, self.num_inputs),
            "fc.bias": (self.num_classes,),
        }

    def forward(
        self, tensors: Tensors, inputs: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        def backward(grad: np.ndarray) -> Tensors:
            return {"fc.weight": grad.T @ inputs, "fc.bias": grad.sum(axis=0)}

        return inputs @ tensors["fc.weight"].T + tensors["fc.bias"], backward
