"""Built-in classifiers and the base class for custom models."""

from inkstream.models.base import Classifier, Model
from inkstream.models.convnet import ConvNet
from inkstream.models.linear import LinearSoftmax

BUILT_IN_MODELS: dict[str, Model] = {
    model.name: model for model in (ConvNet(), LinearSoftmax())
}

__all__ = ["BUILT_IN_MODELS", "Classifier", "ConvNet", "LinearSoftmax", "Model"]
