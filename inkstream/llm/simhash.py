"""SimHash near-duplicate detection, using a Gray-order index to search fingerprints by Hamming distance."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    struct,
    to_json,
    when,
)
from xxhash import xxh64_intdigest

from inkstream.llm.components import connected_components
from inkstream.llm.frames import lookup, store, unique_column_name
from inkstream.llm.gray_index import GrayIndex
from inkstream.llm.text import null_to_empty
from inkstream.session import prepare_session

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, maximum Hamming distance for a match, and fingerprints per index page.

    Page size does not affect results. Larger pages mean longer tasks and less shuffling.
    """

    shingle_words: int = 3
    max_distance: int = 3
    page_size: int = 1 << 14

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.page_size < 1
            or not 0 <= self.max_distance < 64
        ):
            raise ValueError(
                "shingles and pages cannot be empty, and the distance lies from 0 to 63"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes. Tied bits are 0.

        ASCII letters are lowercased. Text shorter than a shingle is treated as one shingle, and text with no words
        has fingerprint 0.
        """

        def hash_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _compute_simhash(text, self.shingle_words)
                    for text in texts.to_pylist()
                ],
                pa.int64(),
            )

        return arrow_udf(hash_batch, "bigint")(null_to_empty(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's smallest ID).

    Fingerprints are deduplicated before the search, and no matches are lost. Null, empty and blank texts all have
    fingerprint 0. Duplicate rows are preserved. Rows with a null ID still connect other rows; ``component_id`` is null
    if every member's ID is null. Empty input returns an empty DataFrame.
    """
    return _assign_duplicate_groups(docs, config).drop("leads")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, preserving all columns.

    Rows that share an ID are each evaluated on their own text, so every group keeps exactly one. Ties are broken by
    smallest fingerprint and then by row values, regardless of partitioning. Rows with a null ID are always kept.
    """
    groups = _assign_duplicate_groups(docs, config).filter(isnotnull("doc_id"))
    status = when(~bool_or("leads"), "dropped").when(count("*") > 1, "repeated")
    statuses = store(
        groups.groupBy("doc_id").agg(status.alias("fate")).filter(isnotnull("fate"))
    )

    status_col = unique_column_name(docs, "_fate")
    with_status = lookup(docs, col("doc_id"), statuses, status_col, col("text"))
    retained_docs = with_status.filter(isnull(status_col)).drop(status_col)
    if statuses.filter(col("fate") == "repeated").isEmpty():
        return retained_docs

    join_keys = ["doc_id", "fingerprint"]
    duplicate_id_docs = with_status.filter(col(status_col) == "repeated").drop(
        status_col
    )
    candidates = duplicate_id_docs.select(
        "doc_id", config.fingerprint("text"), struct("*")
    ).toDF(*join_keys, "row")
    deduplicated = candidates.groupBy(*join_keys).agg(
        min_by("row", to_json("row")).alias("row")
    )
    canonical_keys = groups.filter("leads").select(*join_keys).distinct()
    return retained_docs.union(
        deduplicated.join(canonical_keys, join_keys, "left_semi").select("row.*")
    )


def _assign_duplicate_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Assign near-duplicate groups. ``leads`` flags canonical rows, which have the group's lowest (ID, fingerprint)."""
    prepare_session(docs.sparkSession)
    fingerprints = store(
        docs.select("doc_id", config.fingerprint("text").alias("fingerprint"))
    )
    nodes = store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        GrayIndex(nodes, config.page_size).links(config.max_distance)
    )

    member_key = when(isnotnull("doc_id"), struct("doc_id", "fingerprint"))
    with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = store(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    groups = with_roots.groupBy("root").agg(
        F.min(member_key).alias("leader"), F.sum("copies").alias("members")
    )
    canonical_by_root = store(groups.filter(col("members") > 1).drop("members"))
    matched = lookup(
        with_roots, col("root"), canonical_by_root, "leader", col("fingerprint")
    ).filter(isnotnull("leader"))
    canonical_by_fingerprint = store(matched.select("fingerprint", "leader"))
    grouped = lookup(
        fingerprints,
        col("fingerprint"),
        canonical_by_fingerprint,
        "leader",
        col("doc_id"),
    )
    canonical_key = coalesce("leader", member_key)
    return grouped.select(
        *fingerprints.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == member_key).alias("leads"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
