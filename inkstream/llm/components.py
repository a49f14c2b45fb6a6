"""Distributed connected components for graphs that may not fit in a single task."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from inkstream.llm.frames import lookup, store


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of 64-bit node ids. Each iteration hash-partitions the edges by their larger endpoint into
    groups of about ``edges_per_task``, which spreads a high-degree node's edges across groups. It contracts each group's
    components to stars, then applies pointer jumping to link each node to its grandparent. The edge count never grows,
    and path lengths halve until only stars remain.
    """
    a, b = col("a"), col("b")
    current_edges = (
        edges.toDF("a", "b")
        .filter(a != b)
        .select(greatest(a, b).alias("node"), least(a, b).alias("root"))
    )
    while True:
        current_edges = store(current_edges.distinct())
        num_groups = max(math.ceil(current_edges.count() / edges_per_task), 1)
        grouped_edges = current_edges.withColumn(
            "group", pmod(xxhash64("node"), lit(num_groups))
        )
        stars = store(
            grouped_edges.groupBy("group").applyInArrow(
                _contract_to_stars, "node bigint, root bigint"
            )
        )

        bounds = struct(F.min("root").alias("least"), F.max("root").alias("greatest"))
        parents = store(stars.groupBy("node").agg(bounds.alias("parent")))
        with_grandparents = lookup(stars, col("root"), parents, "parent", col("node"))
        multi_parent_nodes = parents.filter(
            col("parent.least") < col("parent.greatest")
        )
        if (
            multi_parent_nodes.isEmpty()
            and with_grandparents.filter(isnotnull("parent")).isEmpty()
        ):
            return parents.select("node", col("parent.least").alias("root"))
        current_edges = with_grandparents.select(
            "node", coalesce("parent.least", "root").alias("root")
        )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the given index pairs in place, keeping each label equal to the smallest index in its component."""
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    labels = np.arange(len(nodes))
    merge_labels(labels, *np.split(endpoints, 2))
    is_leaf = nodes != nodes[labels]
    return pa.table({"node": nodes[is_leaf], "root": nodes[labels][is_leaf]})
