"""Class vocabulary that maps folder names to labels, labels to names, and names to captions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, replace, try_element_at

from inkstream.functions.arrays import typed_literal
from inkstream.glyphs import CLASS_ALIASES, CLASS_NAMES

MAX_CLASS_NAMES = 10_000

# Filename-safe replacements for symbols in class names.
_SYMBOL_NAMES = {"@": "at", "#": "hash", "$": "dollar", "&": "and"}


@dataclass(frozen=True)
class Vocabulary:
    """Canonical class names in label order, with optional aliases.

    A vocabulary is only as large as a model's output layer, so lookups use literals instead of joins.
    """

    names: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(cls, classes: DataFrame) -> Vocabulary:
        """Build a vocabulary from the ``class_name``, ``label`` and ``is_alias`` columns.

        Labels must be contiguous from 0, each with exactly one canonical name.
        """
        rows = classes.select("label", "class_name", "is_alias").take(
            MAX_CLASS_NAMES + 1
        )
        if len(rows) > MAX_CLASS_NAMES:
            raise ValueError(f"a vocabulary holds at most {MAX_CLASS_NAMES} names")
        canonical_rows = sorted(row for row in rows if not row.is_alias)
        labels = range(len(canonical_rows))
        if [row.label for row in canonical_rows] != list(labels) or any(
            row.label not in labels for row in rows
        ):
            raise ValueError(
                "labels must run from 0 without gaps, each with exactly one name that is no alias"
            )
        names = tuple(row.class_name for row in canonical_rows)
        return cls(
            names, {row.class_name: names[row.label] for row in rows if row.is_alias}
        )

    def __len__(self) -> int:
        return len(self.names)

    def label(self, name: Column) -> Column:
        """Return the label for a class name or alias, or null if there is no exact match."""
        labels = {class_name: label for label, class_name in enumerate(self.names)}
        labels |= {
            alias: labels[class_name] for alias, class_name in self.aliases.items()
        }
        return try_element_at(typed_literal(labels, "map<string,int>"), name)

    def name(self, label: Column) -> Column:
        """Return the canonical class name for a label, or null if the label is out of range."""
        return get(typed_literal(list(self.names), "array<string>"), label)

    def is_alias(self, name: Column) -> Column:
        """Return whether a folder name is an alias for another class."""
        return name.isin(list(self.aliases))


GLYPHS = Vocabulary(tuple(CLASS_NAMES), CLASS_ALIASES)


def safe_class_name(name: Column) -> Column:
    """Replace symbols in a class name with words to make it filename-safe."""
    for symbol, replacement in _SYMBOL_NAMES.items():
        name = replace(name, lit(symbol), lit(replacement))
    return name
