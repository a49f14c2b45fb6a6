"""Test the image helpers against JVM codecs and reference implementations."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from inkstream.formats import pixels, png
from tests.support import plain
from tests.support.imageio import ImageIO

COLOUR = np.random.default_rng(1).integers(0, 256, (21, 35, 3))
GREY = COLOUR[:, :, :1].repeat(3, axis=2)
SIZES = st.integers(1, 70)


@pytest.fixture(scope="module")
def codecs(spark):
    return ImageIO(spark)


@pytest.fixture(scope="module", params=["png", "bmp", "jpeg"])
def small_file(request, codecs):
    return codecs.convert(png.encode(COLOUR[:9, :11]), request.param, "TYPE_3BYTE_BGR")


@pytest.mark.parametrize("image", [COLOUR, COLOUR[:, :, :1], COLOUR[:1, :1]])
def test_encoded_png_round_trips_through_jvm_decoder(codecs, image):
    assert np.array_equal(codecs.read(png.encode(image)), image)


def make_png(width, height, bit_depth, colour_type, scanlines):
    header = b"IHDR" + struct.pack(
        ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, 0
    )
    chunks = (header, b"IDAT" + zlib.compress(scanlines, 1), b"IEND")
    return png.SIGNATURE + b"".join(
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    )


def test_luma_of_known_colours():
    assert pixels.to_greyscale(
        np.uint8([[[255, 0, 0], [10, 20, 30], [255, 255, 255]]])
    ).ravel().tolist() == [76, 18, 255]


@pytest.mark.parametrize(
    ("row", "expected"), [([0, 64, 128, 255], [35, 183]), ([0, 255], [0, 53, 202, 255])]
)
def test_resize_matches_known_values(row, expected):
    assert (
        pixels.resize(np.uint8(row).reshape(1, -1, 1), len(expected), 1)
        .ravel()
        .tolist()
        == expected
    )


@settings(deadline=None, database=None, derandomize=True)
@given(SIZES, SIZES, SIZES, SIZES, st.sampled_from([1, 3]))
def test_resize_matches_integer_arithmetic_reference(
    old_height, old_width, height, width, channels
):
    image = np.random.default_rng(old_width).integers(
        0, 256, (old_height, old_width, channels), np.uint8
    )
    assert np.array_equal(
        pixels.resize(image, width, height), plain.resize(image, width, height)
    )
    assert (pixels.resize(np.full_like(image, 201), width, height) == 201).all()
