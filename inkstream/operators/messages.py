"""Convert between JSON lines and one row per sample. Decoding supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    when,
)

from inkstream.functions import messages
from inkstream.functions.tensors import make_tensor
from inkstream.glyphs import NUM_CLASSES, NUM_PIXELS, SIDE
from inkstream.operators.transforms import Transform, transform_images
from inkstream.storage.quarantine import fail_on_reject

WHOLE_LINE_POS = -1


def decode_messages(lines: DataFrame) -> DataFrame:
    """Explode each well-formed ``line`` into unvalidated samples with ``pos``, ``features`` and ``last_value``."""
    sample = col("_sample")
    return (
        _explode_samples(lines)
        .filter(sample.isNotNull())
        .withColumns(
            {
                "features": messages.extract_features(sample),
                "last_value": messages.last_value(sample),
            }
        )
        .drop("_sample", "raw")
    )


def validate_messages(
    lines: DataFrame,
    num_features: int = NUM_PIXELS,
    num_classes: int = NUM_CLASSES,
    strict: bool = False,
) -> DataFrame:
    """Parse and validate each ``line``, replacing it with one or more of the following rows.

    - A valid sample has its ``pos`` in the line, its ``label`` and its ``features``.
    - An invalid sample has its ``pos``, a ``reason`` and its ``raw`` text.
    - A null or malformed line has ``pos`` -1, ``reason`` ``bad_line`` and its ``raw`` text.
    - An empty message has ``pos`` -1 and nulls in the other added columns.

    With ``strict``, an invalid line or sample fails the job with an error that includes its ``message_id``.
    """
    sample = col("_sample")
    pos = col("pos")
    reason = col("reason")
    sample_reason = messages.get_rejection_reason(sample, num_features, num_classes)
    rejection_reason = when(sample.isNotNull(), sample_reason).when(
        pos.isNotNull(), "bad_line"
    )
    # The explode stops predicate pushdown from inlining the expression into later filters, so it is evaluated once.
    validated = _explode_samples(lines).withColumn(
        "reason", explode(array(rejection_reason))
    )
    if strict:
        validated = fail_on_reject(validated, format_string("message %s", "message_id"))
    is_valid = sample.isNotNull() & reason.isNull()
    columns = {
        "pos": when(sample.isNotNull(), pos).otherwise(WHOLE_LINE_POS),
        "label": when(is_valid, messages.last_value(sample)).cast("int"),
        "features": when(is_valid, messages.extract_features(sample)),
        "raw": when(reason.isNotNull(), coalesce("raw", to_json(sample))),
    }
    return validated.withColumns(columns).drop("_sample")


def filter_accepted_samples(validated: DataFrame) -> DataFrame:
    """Return the valid samples from the output of ``validate_messages``."""
    return validated.filter(col("label").isNotNull()).drop("reason", "raw")


def filter_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected lines and samples from the output of ``validate_messages``."""
    return validated.filter(col("reason").isNotNull()).drop("label", "features")


def preprocess(
    samples: DataFrame, transforms: Sequence[Transform], side: int = SIDE
) -> DataFrame:
    """Reshape ``features`` to a square greyscale image, apply ``transforms`` and flatten the result into ``image``."""
    images = samples.withColumn("image", make_tensor(side, side, 1, col("features")))
    return transform_images(images, transforms).withColumn(
        "image", col("image.pixels").cast("array<double>")
    )


def encode_messages(
    batches: DataFrame, keys: Sequence[str], num_features: int = NUM_PIXELS
) -> DataFrame:
    """Encode each ``keys`` group as one ``line``, with samples ordered by ``pos``. Groups must be bounded batches."""
    sorted_samples = sort_array(collect_list(struct("pos", "label", "pixels")))
    grouped = batches.groupBy(*keys).agg(sorted_samples.alias("members"))
    return grouped.select(
        *keys, messages.format_line(col("members"), num_features).alias("line")
    )


def _explode_samples(lines: DataFrame) -> DataFrame:
    """Parse each line and explode it into one row per sample.

    A malformed line yields a null ``_sample`` at ``pos`` 0. For an empty message, both columns are null.
    Callers filter only on generator output, so predicate pushdown cannot duplicate the parsing.
    """
    parsed = col("_parsed")
    passthrough_cols = lines.drop("line").columns
    placeholder = array(lit(None).cast(messages.SAMPLE_TYPE))
    return (
        lines.withColumn("_parsed", messages.parse_line(col("line")))
        .withColumn("raw", when(parsed.isNull(), col("line")))
        .select(
            *passthrough_cols,
            "raw",
            posexplode_outer(coalesce(parsed, placeholder)).alias("pos", "_sample"),
        )
    )
