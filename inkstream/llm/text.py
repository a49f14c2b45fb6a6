"""Column expressions for text and arrays derived from it."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
)

from inkstream.functions.arrays import bind

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_BLOCK_BITS = 12
_STRIDES = f"array({', '.join(str(1 << bit) for bit in range(31))})"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping regex matches from left to right, or an empty array for null text."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words, preserving order."""
    return find_all(text, WORD_PATTERN)


def count_words(text: Column | str) -> Column:
    """Count the words in a text."""
    return size(split_words(text)).cast("long")


def split_word_chunks(text: Column | str, chunk_size: int = 1) -> Column:
    """Split text into chunks of up to ``chunk_size`` words, keeping whitespace so they concatenate to the original."""
    return find_all(
        text,
        rf"\G{_WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}+{_WHITESPACE_PATTERN}*+){{1,{chunk_size}}}+",
    )


def with_substrings(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a ``substring(start, end)`` function that slices the text.

    Spark resolves an offset by counting code points from the start of the string. Splitting the text into blocks
    limits that scan to a single block.
    """

    def substring(blocks: Column, start: Column, end: Column) -> Column:
        first_block, last_block = (
            shiftright(position, _BLOCK_BITS) for position in (start, end)
        )
        block_text = concat_ws(
            "", transform(sequence(first_block, last_block), lambda i: get(blocks, i))
        )
        return substr(
            block_text, start - shiftleft(first_block, _BLOCK_BITS) + 1, end - start
        )

    return bind(
        find_all(text, f"(?s).{{1,{1 << _BLOCK_BITS}}}+"),
        lambda blocks: func(partial(substring, blocks)),
    )


def digest(text: Column | str) -> Column:
    """Return a 16-byte content hash (truncated SHA-256) for use as a key. Null and empty text have the same hash."""
    return unhex(F.substring(sha2(null_to_empty(text), 256), 1, 32))


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array with an associative operation (cumulative sum by default).

    Stride doubling takes O(n log n) steps, whereas appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind(
        values,
        lambda v: aggregate(
            F.filter(expr(_STRIDES), lambda s: s < size(v)), v, scan_step
        ),
    )


def locate_all(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, and the unmatched text ``before`` and ``after`` it.

    Offsets are zero-based code point positions, and ``end`` is exclusive. The pattern must not match the empty string.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                matches[i].alias("value"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        return transform(
            scan(transform(matches, lambda value, i: length(gaps[i]) + length(value))),
            build_match,
        )

    def with_gaps(matches: Column) -> Column:
        return bind(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: add_offsets(matches, gaps),
        )

    return bind(find_all(text, pattern), with_gaps)
