"""The interface a classifier must implement for scoring and training on Spark."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

Tensors = Mapping[str, np.ndarray]
Backward = Callable[[np.ndarray], Tensors]


class Model(ABC):
    """A stateless classifier architecture. Weights are stored separately.

    Subclasses set ``name``, ``num_inputs`` and ``num_classes``, and implement ``shapes`` and ``forward``.
    The loss, optimizer, metrics and partitioning are handled outside the model.
    ``forward`` may be called concurrently from multiple threads.
    """

    name: str
    num_inputs: int
    num_classes: int

    chunk_rows: int = 512
    """Number of samples per ``forward`` call, which bounds a task's working memory."""

    task_rows: int = 2048
    """Minimum number of samples that justifies the overhead of a separate task in a training step."""

    @property
    @abstractmethod
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The shape of each tensor, keyed by ``<layer>.weight`` or ``<layer>.bias``."""

    @abstractmethod
    def forward(
        self, tensors: Tensors, inputs: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """Compute logits for flattened images, one per row.

        Also return a backward function that maps the loss gradient with respect to the logits to the
        gradient with respect to each tensor, summed over the rows.
        """

    @property
    def size(self) -> int:
        """The total number of parameters (weights and biases)."""
        return sum(math.prod(shape) for shape in self.shapes.values())

    def unflatten(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """View a flat parameter vector as named tensors that share its memory."""
        end_offsets = np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        segments = np.split(vector, end_offsets[:-1])
        return {
            name: segment.reshape(shape)
            for (name, shape), segment in zip(self.shapes.items(), segments)
        }


@dataclass(frozen=True, eq=False)
class Classifier:
    """A model paired with its flat weight vector."""

    model: Model
    weights: np.ndarray

    def __post_init__(self) -> None:
        if self.weights.shape != (self.model.size,):
            raise ValueError(
                f"{self.model.name} takes {self.model.size} weights, not {self.weights.shape}"
            )


def cross_entropy(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row softmax cross-entropy loss and its gradient with respect to the logits."""
    row_indices = np.arange(len(labels))
    shifted = logits - logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(shifted)
    sum_exp = exp_logits.sum(axis=1)
    grad = exp_logits / sum_exp[:, None]
    grad[row_indices, labels] -= 1
    return np.log(sum_exp) - shifted[row_indices, labels], grad
