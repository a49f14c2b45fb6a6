"""Compare the tiled convolution's results and multiplication count with a naive reference on synthetic images."""

import numpy as np
import pytest

from inkstream.models import ConvNet
from tests.support import made_up, plain


def make_stroke_images(n, side):
    """Generate stroke images with a uniform background, which causes ties in many pooling windows."""
    rng = np.random.default_rng(0)
    images = np.full((n, side, side), -1.0)
    for image in images:
        image[rng.integers(side), : side // 2] = rng.uniform(-1, 1, side // 2)
    return images.reshape(n, -1)


@pytest.mark.parametrize(("side", "n"), [(4, 3), (12, 8), (28, 1), (32, 19)])
def test_logits_and_gradients_match_reference_convolution(side, n):
    model = ConvNet(5, side)
    inputs = make_stroke_images(n, side)
    tensors = made_up.get_tensors(made_up.classifier(model))
    grad_logits = np.random.default_rng(1).normal(size=(n, 5))
    (logits, backward), (ref_logits, ref_backward) = model.forward(
        tensors, inputs
    ), plain.forward(tensors, inputs)
    assert np.allclose(logits, ref_logits, rtol=0, atol=1e-14)
    for name, expected in ref_backward(grad_logits).items():
        assert np.allclose(
            backward(grad_logits)[name], expected, rtol=0, atol=1e-13
        ), name


def test_outlier_image_does_not_affect_gradients_of_other_images():
    model = ConvNet(5)
    inputs = make_stroke_images(3, 32)
    tensors = made_up.get_tensors(made_up.classifier(model))
    grad_logits = np.eye(3, 5) * [[1], [1], [0]]
    baseline_grads = model.forward(tensors, inputs[:2])[1](grad_logits[:2])
    grads_with_outlier = model.forward(tensors, inputs * [[1], [1], [1e30]])[1](
        grad_logits
    )
    assert all(
        np.allclose(grads_with_outlier[name], grad, rtol=0, atol=1e-14)
        for name, grad in baseline_grads.items()
    )


def test_conv2_uses_under_one_third_of_naive_multiplications():
    multiply_counts = []

    class CountingArray(np.ndarray):
        """Weight array that counts scalar multiplications with the inputs, including those of transformed weights."""

        def __rmatmul__(self, other):
            result = np.asarray(other) @ np.asarray(self)
            multiply_counts.append(result.size * other.shape[-1])
            return result.view(CountingArray) if other.size < 64 else result

    model, n = ConvNet(), 64
    tensors = made_up.get_tensors(made_up.classifier(model))
    model.forward(
        tensors | {"conv2.weight": tensors["conv2.weight"].view(CountingArray)},
        make_stroke_images(n, 32),
    )
    naive_multiply_count = n * 16 * 16 * tensors["conv2.weight"].size
    assert naive_multiply_count / 4 <= sum(multiply_counts) < naive_multiply_count / 3
