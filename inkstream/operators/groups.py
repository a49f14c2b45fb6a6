"""Deduplication and top-k selection for groups of any size. Each task reduces its own rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order``. Tied rows are assumed to be duplicates."""
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    latest_values = (
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key by ``order``, with their 1-based rank in ``place``.

    Spark keeps only ``k`` rows per key in each task up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    which is 1,000 by default. For a larger ``k``, pre-filter the input.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)
