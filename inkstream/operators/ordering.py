"""Running sums, row numbers and lookups over groups that are too large for one task.

A plain window sends a whole split or training run to one task. This module range-partitions large groups
into ordered blocks. Each block gets its own window and is offset by the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from inkstream.operators.tasks import get_shuffle_partitions

MIN_BLOCK_ROWS_SETTING = "spark.inkstream.minBlockRows"

_MIN_BLOCK_ROWS = 25_000
_MAX_BLOCKS = 20_000
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 32


class Ordering:
    """A sort order, per ``key`` or over a whole table, and the boundaries that partition it into blocks.

    Boundaries come from a hash sample of ``reference_df``. They affect only load balancing, never results,
    so ``reference_df`` can be a cheap approximation of the rows to be ordered, such as those rows before
    validation. Boundaries are stored as a literal of at most ``_MAX_BLOCKS`` entries, so block assignment
    is deterministic across task retries. ``size`` is the row count of ``reference_df``.
    """

    def __init__(
        self, reference_df: DataFrame, key: str | None, order: Sequence[str]
    ) -> None:
        self._keys = [key] if key else []
        self._order = list(order)
        sort_keys_df = reference_df.select(*self._keys, *order)
        self.size = sort_keys_df.count()
        bounds = _choose_block_boundaries(sort_keys_df, self._keys, self.size)
        self._num_cuts = len(bounds)
        bounds_json = ",".join(bound.json for bound in bounds)
        self._cuts = sort_array(
            from_json(lit(f"[{bounds_json}]"), ArrayType(sort_keys_df.schema))
        )
        self._is_cut = (
            col(key).isin(list({bound[key] for bound in bounds}))
            if key and bounds
            else lit(not key)
        )

    def attach(self, df: DataFrame, attributes: DataFrame) -> DataFrame:
        """Left-join a table with at most one row per key, replicating its rows across blocks to avoid skew."""
        return self._joined(self._in_blocks(df), attributes).drop("_block")

    def running_sums(
        self,
        df: DataFrame,
        exprs: Mapping[str, Column],
        attributes: DataFrame | None = None,
    ) -> DataFrame:
        """Add each expression's running sum within the group, including the current row. Nulls count as 0.

        If given, ``attributes`` is left-joined using the same shuffle as the window.
        """
        exprs = {name: coalesce(expr, lit(0)) for name, expr in exprs.items()}
        blocks = self._in_blocks(df)
        block_key = [*self._keys, "_block"]
        joined = blocks if attributes is None else self._joined(blocks, attributes)
        window = (
            Window.partitionBy(*block_key)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        summed = joined.withColumns(
            {name: F.sum(expr).over(window) for name, expr in exprs.items()}
        )
        if self._num_cuts:
            summed = summed.join(
                broadcast(self._carries(blocks, exprs)), block_key, "left"
            ).withColumns(
                {
                    name: col(name) + coalesce(col("_carry")[name], lit(0))
                    for name in exprs
                }
            )
        return summed.drop("_block", "_carry")

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a consecutive, 0-based row number within each group."""
        return self.running_sums(df, {output_col: lit(1)}).withColumn(
            output_col, col(output_col) - 1
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        sort_key = struct(*self._keys, *self._order)
        return df.withColumn(
            "_block", self._count_cuts(lambda bound: bound <= sort_key)
        )

    def _joined(self, blocks: DataFrame, attributes: DataFrame) -> DataFrame:
        (key,) = self._keys
        first = self._count_cuts(lambda bound: bound[key] < col(key))
        last = self._count_cuts(lambda bound: bound[key] <= col(key))
        return blocks.join(
            attributes.withColumn("_block", explode(sequence(first, last))),
            [key, "_block"],
            "left",
        )

    def _count_cuts(self, is_before: Callable[[Column], Column]) -> Column:
        """Count the boundaries before a row by binary search. Unsplit groups skip the search and use block 0."""

        def advance(count: Column, stride: Column) -> Column:
            return when(
                is_before(try_element_at(self._cuts, count + stride)), count + stride
            ).otherwise(count)

        strides = [
            1 << bit for bit in reversed(range(max(self._num_cuts.bit_length(), 1)))
        ]
        return coalesce(
            when(self._is_cut, aggregate(lit(strides), lit(0), advance)), lit(0)
        )

    def _carries(self, blocks: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Compute per-block sum offsets for split groups. At most two rows per boundary, so safe to broadcast."""
        block_key = [*self._keys, "_block"]
        totals = (
            blocks.filter(self._is_cut)
            .groupBy(*block_key)
            .agg(*(F.sum(e).alias(n) for n, e in exprs.items()))
        )
        preceding_blocks = (
            Window.partitionBy(*self._keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = struct(
            *(F.sum(name).over(preceding_blocks).alias(name) for name in exprs)
        )
        return totals.select(*block_key, offsets.alias("_carry"))


def _choose_block_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str], num_rows: int
) -> list[Row]:
    """Hash-sample the sort keys and pick evenly spaced boundaries, about one block apart, within each group."""
    spark = sort_keys_df.sparkSession
    num_blocks = min(_BLOCKS_PER_TASK * get_shuffle_partitions(spark), _MAX_BLOCKS)
    block_rows = max(
        num_rows // num_blocks,
        int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_MIN_BLOCK_ROWS))),
    )
    if num_rows <= block_rows:
        return []
    sample_interval = max(block_rows // _SAMPLES_PER_BLOCK, 1)
    sampled = (
        sort_keys_df.dropna().filter(xxhash64("*") % sample_interval == 0).distinct()
    )
    ranked = sampled.select(
        *keys,
        to_json(struct("*")).alias("json"),
        row_number()
        .over(Window.partitionBy(*keys).orderBy(*sort_keys_df.columns))
        .alias("rank"),
    )
    return ranked.filter(col("rank") % (block_rows // sample_interval) == 0).take(
        _MAX_BLOCKS
    )
