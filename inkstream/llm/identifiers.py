"""Patterns for detecting direct identifiers (PII) in text, such as email addresses and card numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    forall,
    isnotnull,
    length,
    lower,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from inkstream.functions.arrays import array_sum
from inkstream.llm.text import find_all, locate_all


@dataclass(frozen=True)
class Identifier:
    """An identifier type, detected as the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``.

    ``hint`` is a substring of every match, used as a prefilter to skip the regex on most texts. ``canonical``
    normalizes different formats of the same identifier to one value.
    """

    kind: str
    pattern: str
    hint: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower

    def mentions(self, text: Column) -> Column:
        """Return the valid matches in ``text`` in ``locate_all`` format. Invalid matches are not rescanned."""
        matches = locate_all(when(text.contains(self.hint), text), self.pattern)
        return F.filter(matches, lambda match: self.is_valid(match["value"]))


def make_entity_identifier(names: Sequence[str], kind: str = "name") -> Identifier:
    """Build a case-insensitive, whole-word identifier for sensitive names, such as people, places or conditions."""
    if not names or not all(names):
        raise ValueError("give at least one name, and no empty one")
    quoted = (
        r"\Q" + name.replace(r"\E", r"\E\\E\Q") + r"\E"
        for name in sorted(names, key=len, reverse=True)
    )
    return Identifier(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(quoted)})(?![\p{{L}}\p{{N}}])"
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        array_sum(transform(reverse(find_all(value, "[0-9]")), weight_digit), "int")
        % 10
        == 0
    )


def _is_valid_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs of letters or
# digits. A card number is a complete run of 13 to 19 digits, optionally separated by single spaces or hyphens.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Identifier(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_is_valid_ipv4
    ),
    Identifier(
        "card",
        r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
        is_valid=_passes_luhn,
        canonical=_extract_digits,
    ),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        _is_valid_phone_number,
        _extract_digits,
    ),
)
