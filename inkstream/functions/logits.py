"""Compute predictions, losses and confidence scores from model logits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_size,
    exp,
    get,
    lit,
    log,
)

from inkstream.functions.arrays import all_finite, bind
from inkstream.glyphs import NUM_CLASSES


def is_valid_label(label: Column, num_classes: int = NUM_CLASSES) -> Column:
    """Return whether a label is a valid class index. Never returns null."""
    return label.isNotNull() & label.between(0, num_classes - 1)


def are_valid_logits(logits: Column, num_classes: int = NUM_CLASSES) -> Column:
    """Return whether there is exactly one finite logit per class. Never returns null."""
    return array_size(logits).eqNullSafe(num_classes) & all_finite(logits)


def predict_label(logits: Column) -> Column:
    """Return the 0-based argmax of the logits, taking the first index on ties."""
    return (array_position(logits, array_max(logits)) - 1).cast("int")


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute a numerically stable ``ln(sum(exp(z))) - z[label]``. Return null if the label is out of range."""
    return (
        array_max(logits).cast("double")
        - get(logits, label)
        + log(_sum_shifted_exp(logits))
    )


def confidence(logits: Column) -> Column:
    """Return the softmax probability of the predicted class."""
    return 1 / _sum_shifted_exp(logits)


def _sum_shifted_exp(logits: Column) -> Column:
    return bind(
        array_max(logits).cast("double"),
        lambda max_logit: aggregate(
            logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        ),
    )
