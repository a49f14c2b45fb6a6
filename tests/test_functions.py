"""Tests for column expressions and transform chains on small inputs and edge cases."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from inkstream.functions import logits, tensors, time
from inkstream.functions.labels import GLYPHS, Vocabulary, safe_class_name
from inkstream.operators.transforms import (
    Normalize,
    PerImageTransform,
    Resize,
    transform_images,
)
from inkstream.sources.tables import SCHEMAS, Tables
from tests.support.session import physical_plan, setting

NAN, INF = math.nan, math.inf


def evaluate_columns(spark, schema, rows, *columns):
    results = spark.createDataFrame(rows, schema).coalesce(1).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


def images(spark, *image_specs):
    rows = [
        (key, (*shape, [float(value) for value in values]))
        for key, (*shape, values) in enumerate(image_specs)
    ]
    return spark.createDataFrame(rows, SCHEMAS["image_tensors"]).coalesce(1)


def run_transforms(spark, image_spec, transforms):
    return transform_images(images(spark, image_spec), transforms).first().image


def test_tensor_validation_returns_first_matching_error(spark):
    cases = [
        (None, "missing"),
        ((1, None, 1, [1.0]), "missing"),
        ((0, 1, 2, None), "missing"),
        ((-1, -1, 2, [1.0]), "bad_size"),
        ((1, 1, 4, [1.0]), "bad_channels"),
        ((65536, 65536, 1, []), "bad_count"),
        ((2**31 - 1, 2**31 - 1, 3, [NAN]), "bad_count"),
        *(((1, 2, 1, [1.0, value]), "bad_value") for value in (None, NAN, INF, -INF)),
        ((1, 2, 1, [None, -INF]), "bad_value"),
        ((1, 1, 1, [None]), "bad_value"),
        ((1, 1, 3, [-3e38, 0.5, 3e38]), None),
    ]
    rows = [(0, image) for image, _ in cases]
    actual = evaluate_columns(
        spark,
        SCHEMAS["image_tensors"],
        rows,
        tensors.get_validation_error(col("image")),
    )
    assert actual == [error for _, error in cases]


@pytest.mark.parametrize(
    ("shaped", "transforms", "expected"),
    [
        (
            (2, 2, 1, [0, 64, 128, 255]),
            [Normalize(0.5, 0.5)],
            [-1, -0.498039, 0.003922, 1],
        ),
        (
            (2, 2, 1, [0, 64, 128, 255]),
            [tensors.scale, Normalize(0.5, 0.5)],
            [-1, -0.998032, -0.996063, -0.992157],
        ),
        (
            (1, 2, 3, [255, 0, 51, 0, 255, 102]),
            [Normalize((0.5, 0.25), 0.5)],
            [1, -0.5, -0.6, -1, 1.5, -0.2],
        ),
        ((1, 2, 1, [255, 255]), [Normalize((0.5, 0.25), (1, 2, 4))], [0.5, 0.5]),
        ((1, 2, 3, [1, 2, 3, 4, 5, 6]), [tensors.to_planes], [1, 4, 2, 5, 3, 6]),
        (
            (1, 4, 1, [-1, 0.9, 2.7, 300]),
            [tensors.quantize, tensors.quantize],
            [0, 0, 2, 255],
        ),
        (
            (1, 2, 3, [999, 0, -5, 10.9, 20, 30]),
            [tensors.grayscale, tensors.grayscale],
            [76, 18],
        ),
        (
            (1, 2, 3, [0, 0, 0, 255, 255, 255]),
            [tensors.grayscale, Resize(4, 1)],
            [0, 53, 202, 255],
        ),
        ((1, 2, 1, [-1.5, 300]), [], [-1.5, 300]),
    ],
)
def test_transforms_produce_expected_pixels(spark, shaped, transforms, expected):
    assert run_transforms(spark, shaped, transforms).pixels == pytest.approx(
        expected, abs=1e-6
    )


def test_plane_and_matrix_conversions_round_trip(spark):
    original_df = images(
        spark, (5, 7, 3, np.arange(105) / 7), (4, 2, 1, range(8)), (1, 1, 3, [1, 2, 3])
    )
    assert (
        transform_images(
            original_df, [tensors.to_planes, tensors.from_planes]
        ).collect()
        == original_df.collect()
    )
    matrix = tensors.to_matrix(col("pixels"), 2, 3)
    flat_pixels = [1, None, 3, 4, 5, 6]
    actual = evaluate_columns(
        spark,
        "pixels array<smallint>",
        [(flat_pixels,)],
        matrix,
        tensors.from_matrix(matrix),
    )
    assert actual == [([[1, None, 3], [4, 5, 6]], flat_pixels)]


def test_custom_transforms_can_change_shape_and_run_in_single_pass(spark):
    class Transpose:
        def transform(self, image):
            return image.T

    chain = [
        Transpose(),
        PerImageTransform(lambda image: np.dstack([image, -image, image / 2])),
        tensors.to_planes,
    ]
    result_df = transform_images(images(spark, (1, 2, 1, [2, 4])), chain)
    assert tuple(result_df.first().image) == (2, 1, 3, [2, 4, -2, -4, 1, 2])
    assert physical_plan(result_df).count("MapInArrow") == 1


@pytest.mark.parametrize(
    "arguments", [(0.5, 0), (0.5, (1, 0)), ((), 1), (NAN, 1), (0.5, 0.5, 0)]
)
def test_normalize_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        Normalize(*arguments)


def test_predictions_and_losses_handle_edge_case_logits(spark):
    rows = [
        ([1.0, 3.0, 3.0], 2),
        ([1000.0, 0.0, -1000.0], 1),
        ([0.0] * 39, 5),
        ([-0.0, 0.0], -1),
        ([1.0], None),
    ]
    z = col("z")
    columns = (
        logits.predict_label(z),
        logits.cross_entropy(z, col("label")),
        logits.confidence(z),
    )
    expected_rows = [
        (1, 0.758624, 0.468311),
        (0, 1000, 1),
        (0, math.log(39), 1 / 39),
        (0, None, 0.5),
        (0, None, 1),
    ]
    for actual, expected in zip(
        evaluate_columns(spark, "z array<float>, label int", rows, *columns),
        expected_rows,
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=1e-6)


def test_class_lookup_requires_exact_match_and_resolves_aliases(spark):
    label = GLYPHS.label(col("name"))
    names = [(name,) for name in ("A", "0", "9", "$", "#", "a", "A ", "%23", "", None)]
    actual = evaluate_columns(
        spark, "name string", names, label, safe_class_name(GLYPHS.name(label))
    )
    assert actual == [
        (0, "A"),
        (14, "O"),
        (34, "9"),
        (37, "dollar"),
        (36, "hash"),
        *[(None, None)] * 5,
    ]


def test_stored_vocabulary_matches_builtin_vocabulary(spark, data_dir):
    assert Tables(spark, data_dir).vocabulary() == GLYPHS


@pytest.mark.parametrize("second", [("B", 2, False), ("B", 0, False), ("b", 1, True)])
def test_vocabulary_rejects_label_gaps_and_conflicts(spark, second):
    with pytest.raises(ValueError, match="without gaps"):
        Vocabulary.from_table(
            spark.createDataFrame([("A", 0, False), second], SCHEMAS["glyph_classes"])
        )


def test_window_bounds_and_formatting_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 3, 999999, UTC),
        datetime(2025, 3, 9, 2, 30, 4, 0, UTC),
    ]
    rows = [
        (timestamp,)
        for timestamp in [*timestamps, datetime(1969, 12, 31, 23, 59, 59, 5, UTC)]
    ]
    bounds = [
        time.format_utc_timestamp(bound(col("at")))
        for bound in (time.window_start, time.window_end)
    ]
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert evaluate_columns(spark, "at timestamp", rows, *bounds) == [
            ("2025-03-09 02:30:00", "2025-03-09 02:30:04"),
            ("2025-03-09 02:30:04", "2025-03-09 02:30:08"),
            ("1969-12-31 23:59:56", "1970-01-01 00:00:00"),
        ]
