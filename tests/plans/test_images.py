"""Tests for image decoding and resizing queries against JVM decoders and reference implementations."""

from itertools import batched

import numpy as np
import pytest

from inkstream.plans import prediction, tensors
from tests.support import plain
from tests.support.compare import assert_rows_match
from tests.support.imageio import ImageIO


def reference_ingest(codecs, file):
    image = codecs.read(file["content"])
    segments = file["path"].split("/")
    rejection_checks = {
        "misplaced": len(segments) != 3,
        "unknown_class": segments[1] not in plain.LABELS,
        "unreadable": image is None,
    }
    status = next(
        (reason for reason, failed in rejection_checks.items() if failed), "ok"
    )
    row = file | {
        "root": segments[0],
        "segments": segments,
        "status": status,
        "image": image,
    }
    if status != "ok":
        return row | dict.fromkeys(["label", "pixels", "source_height", "source_width"])
    dimensions = {"source_height": image.shape[0], "source_width": image.shape[1]}
    return (
        row
        | dimensions
        | {"label": plain.LABELS[segments[1]], "pixels": plain.to_grey_sample(image)}
    )


def get_valid_files(files, root):
    valid_files = (
        file for file in files if file["status"] == "ok" and file["root"] == root
    )
    return sorted(valid_files, key=lambda file: file["segments"])


def reference_classify(data_dir, files):
    readable = [
        file | {"pixels": plain.to_grey_sample(file["image"])}
        for file in files
        if file["image"] is not None
    ]
    return plain.score(
        plain.read_checkpoint(data_dir, "cnn", "epoch-5"),
        [plain.with_input(file) for file in readable],
    )


@pytest.fixture(scope="module")
def codecs(spark):
    return ImageIO(spark)


@pytest.fixture(scope="module")
def tree(codecs, data_dir):
    return [
        reference_ingest(codecs, file) for file in plain.table(data_dir, "image_files")
    ]


@pytest.fixture(scope="module")
def winners(codecs, data_dir):
    latest_changes = plain.get_latest_changes(plain.table(data_dir, "file_changes"))
    return {
        path: reference_ingest(codecs, change)
        for path, change in latest_changes.items()
    }


@pytest.fixture(scope="module")
def images(data_dir):
    valid_images = {}
    for row in plain.table(data_dir, "image_tensors"):
        *shape, pixels = (row["image"] or {"pixels": None}).values()
        if (
            pixels
            and None not in [*shape, *pixels]
            and min(shape) > 0
            and shape[2] in (1, 3)
        ):
            if len(pixels) == np.prod(shape) and np.isfinite(pixels).all():
                valid_images[row["tensor_id"]] = np.reshape(pixels, shape)
    return valid_images


def test_classify_files(spark, data_dir, tree):
    class_names = dict(enumerate(plain.CLASS_NAMES))
    expected = [
        file | {"folder_class": class_names.get(file["label"])}
        for file in reference_classify(data_dir, tree)
    ]
    assert_rows_match(prediction.classify_files(spark, data_dir), expected, "path")


@pytest.mark.usefixtures("small_blocks")
def test_evaluate_folder(spark, data_dir, tree):
    scored = reference_classify(data_dir, get_valid_files(tree, "test"))
    expected = [
        {
            "batch_id": batch_id,
            "n_labels": len(plain.group_rows(batch, "label")),
            **plain.metrics(batch),
        }
        for batch_id, batch in enumerate([scored, *batched(scored, 64)], start=-1)
    ]
    assert_rows_match(prediction.evaluate_folder(spark, data_dir), expected, "batch_id")


def test_resize_gray(spark, data_dir, images):
    expected = [
        {
            "tensor_id": tensor_id,
            "source_height": image.shape[0],
            "source_width": image.shape[1],
        }
        | {"pixels": plain.resize(image, 32, 32).ravel().tolist()}
        for tensor_id, image in images.items()
        if image.shape[2] == 1
    ]
    assert_rows_match(tensors.resize_gray(spark, data_dir), expected, "tensor_id")


def test_resize_rgb(spark, data_dir, images):
    expected = [
        {
            "tensor_id": tensor_id,
            "height": 16,
            "width": 24,
            "pixels": plain.resize(image, 24, 16).ravel().tolist(),
        }
        for tensor_id, image in images.items()
        if image.shape[2] == 3
    ]
    assert_rows_match(tensors.resize_rgb(spark, data_dir), expected, "tensor_id")


def test_transform_chain(spark, data_dir, images):
    def apply_transforms(image):
        return (
            (((255 - plain.resize(image, 16, 16)) / 255 - 0.5) / 0.5).ravel().tolist()
        )

    expected = [
        {
            "tensor_id": tensor_id,
            "channels": image.shape[2],
            "pixels": apply_transforms(image),
        }
        for tensor_id, image in images.items()
    ]
    assert_rows_match(tensors.transform_chain(spark, data_dir), expected, "tensor_id")
