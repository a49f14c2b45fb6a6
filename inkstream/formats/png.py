"""Encode and decode non-interlaced PNG files with bit depths up to 8 (ISO/IEC 15948)."""

from __future__ import annotations

import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from inkstream.formats.pixels import validate_size
from inkstream.formats.stages import Opened

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_HEADER = struct.Struct(">IIBBBBB")
_GREY = 0
_RGB = 2
_PALETTE = 3
_GREY_ALPHA = 4
_RGB_ALPHA = 6
_CHANNELS_BY_COLOUR_TYPE = {
    _GREY: 1,
    _RGB: 3,
    _PALETTE: 1,
    _GREY_ALPHA: 2,
    _RGB_ALPHA: 4,
}
_SUB, _PAETH = 1, 4
# Number of possible differences between two bytes (-255 to 255).
_NUM_BYTE_DELTAS = 511


def encode(image: np.ndarray) -> bytes:
    """Encode a greyscale or RGB image with values in 0-255 as PNG."""
    height, width, channels = image.shape
    scanlines = np.zeros((height, 1 + width * channels), np.uint8)
    scanlines[:, 1:] = image.reshape(height, -1)
    header = _HEADER.pack(width, height, 8, _GREY if channels == 1 else _RGB, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines), b"IEND")
    return SIGNATURE + b"".join(
        struct.pack(f">I{len(c)}sI", len(c) - 4, c, zlib.crc32(c)) for c in chunks
    )


def read(content: bytes) -> Opened:
    """Validate and decompress a PNG. The result decodes to raw pixels, with palettes expanded and alpha dropped."""
    chunks = _read_chunks(content)
    width, height, bit_depth, colour_type, _, _, interlaced = _HEADER.unpack(
        chunks[b"IHDR"]
    )
    validate_size(width, height)
    channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    if interlaced or bit_depth not in ((1, 2, 4, 8) if channels == 1 else (8,)):
        raise ValueError("unsupported kind of PNG")
    expected_size = height * (1 + (width * channels * bit_depth + 7) // 8)
    # The buffer grows with the actual data instead of being preallocated to the size declared in the header.
    decompressed = zlib.decompressobj().decompress(
        chunks[b"IDAT"], min(expected_size, sys.maxsize)
    )
    if len(decompressed) != expected_size or len(chunks[b"PLTE"]) % 3:
        raise ValueError("PNG data ends early")
    return Opened(
        _ImageLayout(width, height, bit_depth, colour_type),
        (decompressed, chunks[b"PLTE"]),
        width * height * channels,
    )


class _ImageLayout(NamedTuple):
    width: int
    height: int
    bits: int
    colour: int

    def decode(
        self, payloads: Sequence[tuple[bytes, bytes]]
    ) -> list[np.ndarray | None]:
        decompressed, palettes = zip(*payloads)
        channels = _CHANNELS_BY_COLOUR_TYPE[self.colour]
        scanlines = np.frombuffer(b"".join(decompressed), np.uint8).reshape(
            len(payloads), self.height, -1
        )
        filters = scanlines[:, :, 0]
        values = _unfilter(
            scanlines[:, :, 1:].reshape(*filters.shape, -1, channels),
            np.minimum(filters, _PAETH),
        )
        if self.bits < 8:
            max_value = (1 << self.bits) - 1
            values = (
                values >> np.arange(8 - self.bits, -1, -self.bits).astype(np.uint8)
            ) & max_value
            values = values.reshape(*filters.shape, -1, 1)[:, :, : self.width]
            values *= 255 // max_value if self.colour == _GREY else 1
        images = values[..., : 3 if channels > 2 else 1]
        if self.colour == _PALETTE:
            images = map(_apply_palette, images, palettes)
        return [
            image if is_valid else None
            for image, is_valid in zip(images, filters.max(axis=1) <= _PAETH)
        ]


def _apply_palette(indices: np.ndarray, palette: bytes) -> np.ndarray | None:
    colours = np.frombuffer(palette, np.uint8).reshape(-1, 3)
    return (
        colours.take(indices[:, :, 0], axis=0) if indices.max() < len(colours) else None
    )


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    chunks: dict[bytes, bytearray] = defaultdict(bytearray)
    start = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("damaged PNG chunk")
        chunks[chunk_type] += content[start + 8 : end]
        start = end + 4
    return chunks


def _unfilter(filtered: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters for a batch with axes (image, row, column, channel).

    Each pixel depends on its left, upper and upper-left neighbours, so decoding is vectorised over one
    anti-diagonal of all images at a time. Zero padding supplies the out-of-bounds neighbours.
    """
    if not filters.any():
        return filtered
    num_images, height, width, channels = filtered.shape
    padded = np.zeros((height + 1, width + 1, channels, num_images), np.uint8)
    padded[1:, 1:] = filtered.transpose(1, 2, 3, 0)
    # Re-encode unfiltered scanlines with the Sub filter so that all scanlines share one code path.
    padded[1:, 1:] -= padded[1:, :-1] * (filters.T == 0)[:, None, None]
    table_offsets = (
        np.maximum(filters.T, _SUB).astype(np.int32, order="C")[:, None] - _SUB
    ) * _NUM_BYTE_DELTAS**2 + 255 * (_NUM_BYTE_DELTAS + 1)

    pixels = padded.reshape(-1, channels, num_images)
    predictors = _build_predictor_table()
    for diagonal in range(2, height + width + 1):
        top = max(diagonal - width, 1)
        bottom = min(diagonal - 1, height)
        start, stop = top * width + diagonal, bottom * width + diagonal + 1
        left, up, up_left = (
            pixels[start - offset : stop - offset : width]
            for offset in (1, width + 1, width + 2)
        )
        index = (
            np.subtract(left, up_left, dtype=np.int32) * _NUM_BYTE_DELTAS
            + up
            - up_left
            + table_offsets[top - 1 : bottom]
        )
        pixels[start:stop:width] += predictors.take(index) + up_left
    return np.ascontiguousarray(padded[1:, 1:].transpose(3, 0, 1, 2))


@cache
def _build_predictor_table() -> np.ndarray:
    """Build the Sub, Up, Average and Paeth lookup table, with inputs and outputs relative to the upper-left pixel."""
    left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
    nearest = np.where(abs(up) <= abs(left), left, up)
    paeth = np.where(np.minimum(abs(up), abs(left)) <= abs(left + up), nearest, 0)
    return np.stack([left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()
