"""Reference SQL for the tensor queries."""

_TENSORS_WITH_STATUS = """
SELECT *, CASE
    WHEN height IS NULL OR width IS NULL OR channels IS NULL OR pixels IS NULL THEN 'missing'
    WHEN height < 1 OR width < 1 THEN 'bad_size'
    WHEN channels NOT IN (1, 3) THEN 'bad_channels'
    WHEN len(pixels) <> height::HUGEINT * width * channels THEN 'bad_count'
    WHEN len(list_filter(pixels, lambda x: isfinite(x))) < len(pixels) THEN 'bad_value'
    ELSE 'ok'
END AS status
FROM (SELECT tensor_id, image.* FROM image_tensors)
"""

_VALID_TENSORS = f"""(
SELECT *, list_transform(pixels, lambda x: floor(least(greatest(x, 0), 255))::INT) AS bytes
FROM ({_TENSORS_WITH_STATUS}) WHERE status = 'ok'
)"""

SCORABLE_SAMPLES = """(
SELECT * FROM glyph_samples
WHERE len(pixels) = 1024 AND len(list_filter(pixels, lambda p: p BETWEEN 0 AND 255)) = 1024
)"""

SHAPE_VALIDATE = f"""
SELECT tensor_id, status, status = 'ok' AND height = 32 AND width = 32 AND channels = 1 AS model_ready
FROM ({_TENSORS_WITH_STATUS})
"""

TO_GRAYSCALE = f"""
SELECT tensor_id, height, width, CASE WHEN channels = 1 THEN bytes ELSE list_transform(
    range(height * width),
    lambda i: (19595 * bytes[3 * i + 1] + 38470 * bytes[3 * i + 2] + 7471 * bytes[3 * i + 3] + 32768) // 65536
) END AS pixels
FROM {_VALID_TENSORS}
"""

SCALE_PIXELS = f"""
SELECT tensor_id, height, width, channels, list_transform(pixels, lambda x: x::DOUBLE / 255) AS pixels FROM {_VALID_TENSORS}
"""

NORMALIZE_GRAY = f"""
SELECT tensor_id, height, width, list_transform(pixels, lambda x: (x::DOUBLE / 255 - 0.5) / 0.5) AS pixels
FROM {_VALID_TENSORS} WHERE channels = 1
"""

NORMALIZE_CHANNELS = f"""
SELECT tensor_id, height, width, channels,
       list_transform(pixels, lambda x, i: (x::DOUBLE / 255 - if((i - 1) % channels = 1, 0.25, 0.5)) / 0.5) AS pixels
FROM {_VALID_TENSORS}
"""

CHANNEL_TRANSPOSE = f"""
SELECT tensor_id, height, width, channels, list_transform(
    range(len(pixels)), lambda i: pixels[i % (height * width) * channels + i // (height * width) + 1]
) AS planes
FROM {_VALID_TENSORS}
"""

QUANTIZE_UINT8 = f"""
SELECT tensor_id, bytes AS pixels, len(list_filter(pixels, lambda x: x < 0 OR x > 255))::INT AS n_clamped
FROM {_VALID_TENSORS}
"""

RESHAPE_FLATTEN = """
SELECT sample_id, label, list_transform(range(32), lambda y: pixels[32 * y + 1 : 32 * y + 32]) AS matrix
FROM glyph_samples WHERE len(pixels) = 1024
"""

VECTOR_CONVERT = (
    f"SELECT sample_id, label, pixels::DOUBLE[] AS pixels FROM {SCORABLE_SAMPLES}"
)
