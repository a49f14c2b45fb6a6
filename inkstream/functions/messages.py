"""The wire format: one JSON line per batch, ``{"0": {"feature0": 0.0, ..., "label": 14}, "1": ...}``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    greatest,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    rint,
    sha2,
    size,
    transform,
    try_element_at,
    when,
)

from inkstream.functions.arrays import all_finite, bind, typed_literal
from inkstream.glyphs import NUM_CLASSES, NUM_PIXELS

SAMPLE_TYPE = "map<string,double>"

# Matches if every quoted string is a key, and infinity appears only as Infinity or -Infinity.
_UNQUOTED_VALUES_PATTERN = (
    r'\A(?:[^"]*+"(?:[^"\\]|\\.)*+"\s*+:\s*+(?!\+|-?INF))*+[^"]*+\z'
)


def parse_line(line: Column) -> Column:
    """Parse a line into sample maps in document order. Return null unless it is one JSON object of numeric maps.

    ``from_json`` alone is too lenient in two ways. First, it ignores trailing text, so the line is wrapped
    in an array that must end with a sentinel. The sentinel is the line's own hash, which the line cannot
    contain. Second, allowing a bare NaN also allows the string "NaN", so the few lines that need this
    option are parsed a second time, provided they contain no string values.
    """
    # Only a line with a closing bracket can terminate the wrapper array early, so skip hashing for the rest.
    sentinel = when(line.contains("]"), sha2(line, 256)).otherwise("end")
    wrapped = concat(lit("["), line, lit(',{"'), sentinel, lit('":null}]'))

    def parse(allow_non_finite: str) -> Column:
        options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": allow_non_finite,
        }
        return from_json(wrapped, f"array<map<string,{SAMPLE_TYPE}>>", options)

    def extract_samples(parsed: Column) -> Column:
        samples = map_values(get(parsed, 0))
        is_complete = (size(parsed) == 2) & map_contains_key(get(parsed, 1), sentinel)
        return when(
            is_complete & forall(samples, lambda sample: sample.isNotNull()), samples
        )

    return bind(
        coalesce(
            parse("false"), when(line.rlike(_UNQUOTED_VALUES_PATTERN), parse("true"))
        ),
        extract_samples,
    )


def extract_features(sample: Column) -> Column:
    """Return all values of a sample except the last, regardless of their keys."""
    return F.slice(map_values(sample), 1, greatest(size(sample) - 1, lit(0)))


def last_value(sample: Column) -> Column:
    """Return the last value of a sample as its unvalidated label."""
    return try_element_at(map_values(sample), lit(-1))


def get_rejection_reason(
    sample: Column, num_features: int = NUM_PIXELS, num_classes: int = NUM_CLASSES
) -> Column:
    """Return a sample's first validation error, or null if it is valid for training."""
    label = last_value(sample)
    return (
        when(
            ~try_element_at(map_keys(sample), lit(-1)).eqNullSafe("label"),
            "label_not_last",
        )
        .when(size(sample) != num_features + 1, "bad_count")
        .when(~all_finite(extract_features(sample)), "bad_feature")
        .when(
            label.isNull()
            | ~label.between(0, num_classes - 1)
            | (label != rint(label)),
            "bad_label",
        )
    )


def format_line(samples: Column, num_features: int = NUM_PIXELS) -> Column:
    """Serialise an array of structs with 8-bit ``pixels`` and a ``label`` to a JSON line. Features are pixel / 255.

    The keys and the 256 possible values are preformatted, so building a line only requires concatenation.
    """
    keys = typed_literal(
        [f'"feature{j}":' for j in range(num_features)], "array<string>"
    )
    values = typed_literal(
        [repr(float(f"{pixel / 255:.9g}")) for pixel in range(256)], "array<string>"
    )

    def format_sample(sample: Column, index: Column) -> Column:
        fields = array_join(
            transform(
                sample["pixels"], lambda pixel, j: concat(keys[j], values[pixel])
            ),
            ",",
        )
        label = sample["label"].cast("string")
        return concat(
            lit('"'),
            index.cast("string"),
            lit('":{'),
            fields,
            lit(',"label":'),
            label,
            lit("}"),
        )

    return concat(
        lit("{"), array_join(transform(samples, format_sample), ","), lit("}")
    )
