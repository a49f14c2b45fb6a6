"""Best-fit bin packing of documents into training sequences, with source and duplicate-cluster constraints."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from inkstream.llm.frames import salted_lookup, store
from inkstream.llm.text import count_words, digest, split_word_chunks
from inkstream.operators.tasks import get_shuffle_partitions
from inkstream.session import prepare_session

_BIN_BITS = 24
_COPIES_PER_ROW = 4096
_SMALL_COPY_THRESHOLD = 64


@dataclass(frozen=True)
class PackingConfig:
    """Bin ``capacity`` and per-source chunk limit. With ``max_per_source=1``, a source's chunks never share a bin.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` chunks, which are packed independently. Each
    shard is therefore representative of the corpus, however large a single source or cluster is.
    """

    capacity: int = 2048
    max_per_source: int = 4
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.max_per_source < 1
            or not 1 <= self.shard_pieces <= 1 << (_BIN_BITS - 2)
        ):
            raise ValueError(
                "capacity and max_per_source must be positive, and shards hold 1 to 4 million pieces"
            )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    size: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Assign documents to bins using constrained best-fit decreasing.

    A bin holds at most one chunk per duplicate ``cluster`` and ``max_per_source`` chunks per source. By default,
    ``size`` is the word count and clusters are exact duplicates; token counts and near-duplicate groups also work.
    Only documents that exceed the capacity are split, into full chunks and a remainder.

    Returns one row per chunk: ``doc_id``, ``source``, ``cluster``, the document's ``digest`` and ``size``, ``copy``,
    the chunk's ``start`` and ``length`` in the document, and its ``bin_id`` and ``offset`` in the bin. Bin IDs are
    not contiguous.

    Duplicate rows are all packed and are numbered in ``copy``. A document with null or zero size produces one chunk
    of length 0 with no bin. Null sources count as a single source, while null clusters never conflict. Ties are broken
    by ID, nulls last, regardless of partitioning. Empty input returns an empty DataFrame.
    """
    prepare_session(docs.sparkSession)
    size = count_words("text") if size is None else greatest(size.cast("long"), lit(0))
    metadata = docs.select(
        "doc_id",
        "source",
        _text_key() if cluster is None else cluster,
        _text_key(),
        size,
    )
    columns = ["doc_id", "source", "cluster", "digest", "size"]
    doc_counts = store(metadata.toDF(*columns).groupBy(*columns).count())

    n_chunks = doc_counts.agg(
        F.sum(col("count") * greatest(ceil(col("size") / config.capacity), lit(1)))
    )
    n_shards = math.ceil((n_chunks.first()[0] or 1) / config.shard_pieces)
    chunks = _pieces(doc_counts, config.capacity)
    sharded = chunks.withColumn("shard", pmod(xxhash64(*chunks.columns), lit(n_shards)))
    schema = chunks.withColumns(
        {"bin_id": lit(None).cast("long"), "offset": lit(None).cast("long")}
    ).schema

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, config)

    return (
        sharded.repartition(get_shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(pack, schema)
    )


def assemble_sequences(
    placements: DataFrame, docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Join placements to their text and build the sequence for each bin.

    The documents must have been packed by word count with the same ``config``.

    Returns one row per bin: ``bin_id``, ``n_words``, and the ``doc_ids``, ``sources``, ``starts``, ``lengths`` and
    ``texts`` of its chunks in offset order. Concatenating a document's chunks reproduces its text exactly. Documents
    with no words are omitted.
    """

    def chunk_key(text_key: Column, start: Column) -> Column:
        return concat_ws(
            ":", text_key, start.cast("string"), col("doc_id").cast("string")
        ).alias("key")

    exploded_chunks = posexplode(split_word_chunks("text", config.capacity))
    chunks = docs.select("doc_id", _text_key().alias("digest"), "text").select(
        "doc_id", "digest", exploded_chunks
    )
    start = col("pos").cast("long") * config.capacity
    texts = chunks.select(
        chunk_key(col("digest"), start), col("col").alias("text")
    ).dropDuplicates(["key"])
    assigned = store(
        placements.filter(isnotnull("bin_id")).select(
            "*", chunk_key(col("digest"), col("start"))
        )
    )
    is_hot = col("copy") >= _SMALL_COPY_THRESHOLD
    joined = assigned.filter(~is_hot).join(texts.hint("merge"), "key")
    if not assigned.filter(is_hot).isEmpty():
        joined = joined.unionByName(
            salted_lookup(
                assigned.filter(is_hot), col("key"), texts, "text", col("bin_id")
            )
        )

    chunk = struct("offset", "doc_id", "source", "start", "length", "text")
    grouped = (
        joined.select("bin_id", chunk.alias("piece"))
        .repartition("bin_id")
        .groupBy("bin_id")
    )
    bins = grouped.agg(
        F.sum("piece.length").alias("n_words"),
        sort_array(collect_list("piece")).alias("pieces"),
    )
    array_cols = (
        col("pieces")[name].alias(f"{name}s")
        for name in ("doc_id", "source", "start", "length", "text")
    )
    return bins.select("bin_id", "n_words", *array_cols)


@dataclass(slots=True)
class _Bin:
    number: int
    residual: int
    # Bit s of the k-th bitmap is set if the bin holds more than k chunks from source s.
    sources: list[int]
    clusters: int = 0


class BestFitPacker:
    """Best-fit packer that indexes bins by remaining capacity. Sources and clusters are passed as bitmasks."""

    def __init__(self, capacity: int, max_per_source: int) -> None:
        self._capacity = capacity
        self._max_per_source = max_per_source
        self._by_residual: defaultdict[int, list[_Bin]] = defaultdict(list)
        self._residuals = 0
        self._opened = 0

    def place(
        self, length: int, source_mask: int, cluster_mask: int
    ) -> tuple[int, int]:
        """Place a chunk in the best-fitting compatible bin, or a new one, and return the bin number and offset."""
        target_bin = (
            self._take_tightest(length, source_mask, cluster_mask) or self._open()
        )
        offset = self._capacity - target_bin.residual
        target_bin.residual -= length
        target_bin.clusters |= cluster_mask
        target_bin.sources[
            sum(bool(bitmap & source_mask) for bitmap in target_bin.sources)
        ] |= source_mask
        self._by_residual[target_bin.residual].append(target_bin)
        self._residuals |= 1 << target_bin.residual
        return target_bin.number, offset

    def _take_tightest(
        self, length: int, source_mask: int, cluster_mask: int
    ) -> _Bin | None:
        """Scan the residual capacity bitmap upward from ``length`` and pop the first bin with no conflict, if any."""
        eligible_residuals = self._residuals >> length << length
        while eligible_residuals:
            lowest_bit = eligible_residuals & -eligible_residuals
            bins = self._by_residual[lowest_bit.bit_length() - 1]
            for index, candidate in enumerate(bins):
                if not (
                    candidate.sources[-1] & source_mask
                    or candidate.clusters & cluster_mask
                ):
                    if len(bins) == 1:
                        self._residuals ^= lowest_bit
                    return bins.pop(index)
            eligible_residuals ^= lowest_bit
        return None

    def _open(self) -> _Bin:
        self._opened += 1
        return _Bin(self._opened - 1, self._capacity, [0] * self._max_per_source)


def _text_key() -> Column:
    return lower(F.hex(digest("text")))


def _pieces(doc_counts: DataFrame, capacity: int) -> DataFrame:
    """Return one row per copy and chunk. Copies are exploded in two steps to keep array sizes bounded."""
    zero = lit(0).cast("long")
    last = col("count") - 1
    first = col("first")
    batches = doc_counts.withColumn(
        "first", explode(sequence(zero, last, lit(_COPIES_PER_ROW)))
    )
    copies = batches.withColumn(
        "copy", explode(sequence(first, least(first + _COPIES_PER_ROW - 1, last)))
    )
    chunks = copies.withColumn(
        "start", explode(sequence(zero, greatest(col("size") - 1, zero), lit(capacity)))
    )
    length = least(col("size") - col("start"), lit(capacity))
    return chunks.select(
        "doc_id",
        "source",
        "cluster",
        "digest",
        "size",
        "copy",
        "start",
        length.alias("length"),
    )


def _pack_shard(shard: pa.Table, config: PackingConfig) -> pa.Table:
    tiebreakers = [
        (name, "ascending")
        for name in ("doc_id", "digest", "source", "cluster", "size", "copy", "start")
    ]
    shard = shard.sort_by([("length", "descending"), *tiebreakers])
    source_ids = (
        shard["source"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_pylist()
    )
    cluster_ids = (
        shard["cluster"].combine_chunks().dictionary_encode().indices.to_pylist()
    )
    lengths = shard["length"].to_numpy()

    packer = BestFitPacker(config.capacity, config.max_per_source)
    placements = np.zeros((2, len(shard)), np.int64)
    for row in np.flatnonzero(lengths).tolist():
        cluster_mask = 0 if cluster_ids[row] is None else 1 << cluster_ids[row]
        placements[:, row] = packer.place(
            int(lengths[row]), 1 << source_ids[row], cluster_mask
        )
    placements[0] += shard["shard"].to_numpy() << _BIN_BITS
    bin_ids, offsets = (pa.array(values, mask=lengths == 0) for values in placements)
    return (
        shard.drop_columns("shard")
        .append_column("bin_id", bin_ids)
        .append_column("offset", offsets)
    )
