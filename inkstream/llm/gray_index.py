"""Exact Hamming-distance self-join over a hierarchical index in Gray code order, based on Tang et al. (2015).

Sorted by Gray rank, adjacent fingerprints share their leading bits and change one bit at a time. Each index node
covers a contiguous range and stores masks of the bits that are 1 (``ones``) or 0 (``zeros``) in all its members. A bit
in one node's ``ones`` and another's ``zeros`` differs for every pair of their members, which gives a lower bound on
the distance. The bound never decreases with depth, so a pair of subtrees is pruned once it exceeds the maximum distance.

By the pigeonhole principle, two fingerprints have at most half of their differing bits in one of their two halves.
The index is therefore built twice, with each half leading the sort order, and each tree also prunes on the distance in
its leading half. At a distance of 3, this leaves about log n candidates per node instead of log³ n.

Levels above the pages are DataFrames traversed with joins. Levels within a pair of pages are traversed in one task.
Pages are split by row count, so dense clusters of near-duplicates do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from inkstream.llm.components import merge_labels
from inkstream.llm.frames import store
from inkstream.operators.ordering import Ordering
from inkstream.operators.tasks import get_shuffle_partitions

_UPPER_HALF = -(1 << 32)
_LOWER_HALF = (1 << 32) - 1
_FAN_OUT_BITS = 4
_MAX_PAIRS_PER_BATCH = 1 << 15


def gray_rank(code: Column) -> Column:
    """Return the position of a 64-bit code in the reflected Gray sequence, offset to sort as a signed integer."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(1 << 63)))


class GrayIndex:
    """Index over a materialized table of distinct ``fingerprint`` values. ``half`` masks a tree's leading bits."""

    def __init__(self, fingerprints: DataFrame, page_size: int = 1 << 14) -> None:
        fingerprint = col("fingerprint")
        swapped = shiftleft(fingerprint, 32).bitwiseOR(
            shiftrightunsigned(fingerprint, 32)
        )
        ranked = fingerprints.select(
            fingerprint, explode(lit([_UPPER_HALF, _LOWER_HALF])).alias("half")
        )
        ranked = ranked.withColumn(
            "leading", when(col("half") == _UPPER_HALF, fingerprint).otherwise(swapped)
        )
        ranked = ranked.select(
            fingerprint, "half", gray_rank(col("leading")).alias("rank")
        )
        ordering = Ordering(ranked, "half", ["rank"])
        numbered = ordering.number(ranked, "place")
        self.pages = store(
            numbered.groupBy("half", expr(f"place div {page_size}").alias("node")).agg(
                bit_and("fingerprint").alias("ones"),
                bit_and(bitwise_not("fingerprint")).alias("zeros"),
                sort_array(collect_list(struct("rank", "fingerprint")))[
                    "fingerprint"
                ].alias("members"),
            )
        )
        last_page = max(ordering.size // 2 - 1, 0) // page_size
        self._height = math.ceil(last_page.bit_length() / _FAN_OUT_BITS)

    def links(self, max_distance: int) -> DataFrame:
        """Return edges with the same connected components as all fingerprint pairs within ``max_distance``.

        Matches are reduced to at most one edge per fingerprint in each page pair, so cliques are never materialized.
        """

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for half_mask, *pages in zip(
                    batch["half"].to_pylist(),
                    batch["left_members"],
                    batch["right_members"],
                ):
                    left, right = (page.values.to_numpy() for page in pages)
                    yield pa.record_batch(
                        _find_spanning_edges(left, right, max_distance, half_mask),
                        ["a", "b"],
                    )

        pairs = self.page_pairs(max_distance)
        for side in ("left", "right"):
            pages = self.pages.select("half", "node", "members").toDF(
                "half", side, f"{side}_members"
            )
            pairs = pairs.join(pages.hint("merge"), ["half", side])
        repartitioned = pairs.repartition(
            get_shuffle_partitions(pairs.sparkSession), "half", "left", "right"
        )
        return repartitioned.mapInArrow(find_edges, "a bigint, b bigint")

    def page_pairs(self, max_distance: int) -> DataFrame:
        """Return the candidate page pairs, with ``left <= right``, that remain after pruning at the upper levels."""
        pairs = (
            self.pages.filter(col("node") == 0)
            .select("half", "node", "node")
            .toDF("half", "left", "right")
        )
        ones_against_zeros = col("left_ones").bitwiseAND(col("right_zeros"))
        diff_bits = ones_against_zeros.bitwiseOR(
            col("left_zeros").bitwiseAND(col("right_ones"))
        )
        leading_distance = bit_count(diff_bits.bitwiseAND(col("half")))
        is_candidate = (bit_count(diff_bits) <= max_distance) & (
            leading_distance <= max_distance // 2
        )
        for level in reversed(range(self._height)):
            nodes = self.pages.groupBy(
                "half", shiftright("node", level * _FAN_OUT_BITS)
            )
            nodes = nodes.agg(bit_and("ones"), bit_and("zeros"))
            for side in ("left", "right"):
                first_child = shiftleft(side, _FAN_OUT_BITS)
                children = pairs.withColumn(
                    side,
                    explode(
                        sequence(first_child, first_child + (1 << _FAN_OUT_BITS) - 1)
                    ),
                )
                pairs = children.join(
                    nodes.toDF("half", side, f"{side}_ones", f"{side}_zeros"),
                    ["half", side],
                )
            pairs = pairs.filter((col("left") <= col("right")) & is_candidate).select(
                "half", "left", "right"
            )
        return pairs


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, half_mask: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices of fingerprint pairs from two pages that are within ``max_distance``, in bounded batches.

    Only pairs that differ in at most ``max_distance // 2`` of the bits in ``half_mask`` are included.
    """
    leading_mask = np.int64(half_mask).view(np.uint64)
    height = max(max(len(left), len(right)) - 1, 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, i, j = stack.pop()
        if level == 0:
            yield i, j
            continue
        left_children = left_levels[level - 1].take(i, axis=2)
        right_children = right_levels[level - 1].take(j, axis=2)
        next_i, next_j = [], []
        for a, (left_ones, left_zeros) in enumerate(left_children):
            for b, (right_ones, right_zeros) in enumerate(right_children):
                diff_bits = (left_ones & right_zeros) | (left_zeros & right_ones)
                within_half_distance = (
                    np.bitwise_count(diff_bits & leading_mask) <= max_distance // 2
                )
                candidates = np.flatnonzero(
                    within_half_distance & (np.bitwise_count(diff_bits) <= max_distance)
                )
                next_i.append(2 * i[candidates] + a)
                next_j.append(2 * j[candidates] + b)
        i = np.concatenate(next_i)
        j = np.concatenate(next_j)
        for start in range(0, len(i), _MAX_PAIRS_PER_BATCH):
            stack.append(
                (
                    level - 1,
                    i[start : start + _MAX_PAIRS_PER_BATCH],
                    j[start : start + _MAX_PAIRS_PER_BATCH],
                )
            )


def _build_tree_levels(page: np.ndarray, height: int) -> list[np.ndarray]:
    """Build a page's binary tree bottom-up. Each level is indexed by (child, ones or zeros, parent).

    Padding slots have every bit set in both masks, so they differ from all fingerprints and do not affect their parent.
    """
    bits = page.view(np.uint64)
    nodes = np.full((2, 1 << height), np.iinfo(np.uint64).max, np.uint64)
    nodes[:, : len(bits)] = bits, ~bits
    levels = []
    for _ in range(height):
        levels.append(np.stack([nodes[:, 0::2], nodes[:, 1::2]]))
        nodes = levels[-1][0] & levels[-1][1]
    return levels


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int, half_mask: int
) -> list[np.ndarray]:
    fingerprints = np.concatenate([left, right])
    labels = np.arange(len(fingerprints))
    for i, j in find_close_pairs(left, right, max_distance, half_mask):
        merge_labels(labels, i, j + len(left))
    is_leaf = fingerprints != fingerprints[labels]
    return [fingerprints[is_leaf], fingerprints[labels][is_leaf]]
