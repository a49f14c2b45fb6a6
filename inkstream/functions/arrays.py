"""Array expressions that the other functions build on."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    from_json,
    lit,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark re-evaluates expressions referenced in a lambda for each array element. Binding keeps the cost
    of nested array functions linear, regardless of how the optimiser collapses their projections.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a list or dictionary to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def all_within(values: Column, low: float, high: float) -> Column:
    """Return whether an array is non-empty, has no nulls or NaNs, and has all elements in ``[low, high]``.

    ``array_contains`` returns null if there is no match and the array contains a null, and NaN sorts above
    every number, so the check needs no lambda and remains eligible for codegen.
    """
    has_no_null = array_contains(values, lit(-math.inf).cast("float")).isNotNull()
    return coalesce(
        (array_min(values) >= low) & (array_max(values) <= high) & has_no_null,
        lit(False),
    )


def all_finite(values: Column) -> Column:
    """Return whether an array is non-empty and has no null, NaN or infinite elements."""
    max_finite = math.nextafter(math.inf, 0)
    return all_within(values, -max_finite, max_finite)


def array_sum(values: Column, data_type: str = "double") -> Column:
    """Sum an array's elements using an accumulator of the given SQL type."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, value: acc + value)


def checksum(values: Column, data_type: str = "bigint") -> Column:
    """Compute an order-sensitive checksum: the sum of each element times its 1-based position."""
    return array_sum(
        transform(values, lambda value, j: value.cast(data_type) * (j + 1)), data_type
    )
