"""Validation, batching and stratified sampling of samples, which have a ``label`` and flat 8-bit ``pixels``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from inkstream.functions.arrays import all_within
from inkstream.functions.logits import is_valid_label
from inkstream.functions.settings import quotient
from inkstream.glyphs import BATCH_SIZE, NUM_CLASSES, NUM_PIXELS
from inkstream.operators.groups import top_k_per_key
from inkstream.operators.ordering import Ordering
from inkstream.storage.folders import materialize


def is_scorable(num_pixels: int = NUM_PIXELS) -> Column:
    """Check that ``pixels`` has exactly ``num_pixels`` values, all in 0-255. The result is never null."""
    return array_size("pixels").eqNullSafe(num_pixels) & all_within(
        col("pixels"), 0, 255
    )


def filter_valid_samples(
    samples: DataFrame, num_classes: int = NUM_CLASSES, num_pixels: int = NUM_PIXELS
) -> DataFrame:
    """Return the samples with a valid label and valid pixels."""
    return samples.filter(
        is_valid_label(col("label"), num_classes) & is_scorable(num_pixels)
    )


def validate_samples(
    samples: DataFrame, num_classes: int = NUM_CLASSES, num_pixels: int = NUM_PIXELS
) -> DataFrame:
    """Add a rejection ``reason``: ``bad_pixels``, ``bad_label``, or null for a valid sample."""
    reason = when(~is_scorable(num_pixels), "bad_pixels").when(
        ~is_valid_label(col("label"), num_classes), "bad_label"
    )
    return samples.withColumn("reason", reason)


def to_vectors(samples: DataFrame) -> DataFrame:
    """Replace ``pixels`` with ``image``, a dense MLlib vector."""
    return samples.withColumn(
        "image", array_to_vector(col("pixels").cast("array<double>"))
    ).drop("pixels")


def from_vectors(samples: DataFrame) -> DataFrame:
    """Replace the ``image`` vector with ``pixels`` as doubles. This is the inverse of ``to_vectors``."""
    return samples.withColumn("pixels", vector_to_array(col("image"))).drop("image")


def assign_batches(
    samples: DataFrame, ordering: Ordering, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each group into consecutive batches, adding ``seq``, ``batch_id`` and ``pos``. The last may be partial."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    return ordering.number(samples, "seq").withColumns(
        {
            "batch_id": expr(f"seq div {batch_size}"),
            "pos": (col("seq") % batch_size).cast("int"),
        }
    )


def repeat_epochs(
    batches: DataFrame,
    epochs: int,
    num_samples: Column | int,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Repeat one pass over ``num_samples`` samples per 0-based ``epoch``, continuing ``batch_id`` across epochs."""
    batches_per_epoch = quotient(
        lit(num_samples).cast("bigint") + (batch_size - 1), lit(batch_size)
    )
    repeated = batches.withColumn(
        "epoch", explode(lit(list(range(epochs))).cast("array<int>"))
    )
    return repeated.withColumn(
        "batch_id", col("epoch") * batches_per_epoch + col("batch_id")
    )


def sample_per_group(
    samples: DataFrame, keys: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement and add the group size ``n``. Smaller groups are kept whole.

    A seeded hash of the unique ``id_col`` maps each row to a value from 0 to 1, and the lowest values are selected.
    Only rows below a threshold are shuffled; the threshold is doubled if any group yields too few rows.
    Rows with a null in ``keys`` are excluded.
    """
    hashed = samples.withColumn("_ticket", xxhash64(lit(seed), id_col) / 2.0**64 + 0.5)
    group_sizes = materialize(
        samples.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("n"))
    )
    expected_count = group_sizes.agg(F.sum(least("n", lit(size)))).first()[0] or 0
    candidates_per_group = 1.5 * size
    while True:
        candidates = hashed.join(group_sizes, list(keys)).filter(
            col("_ticket") * col("n") <= candidates_per_group
        )
        sampled = materialize(
            top_k_per_key(candidates, keys, ["_ticket", id_col], size).drop(
                "_ticket", "place"
            )
        )
        if sampled.count() == expected_count:
            return sampled
        candidates_per_group *= 2
