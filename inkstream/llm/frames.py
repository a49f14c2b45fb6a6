"""DataFrame helpers for materializing intermediate results and joining on skewed keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from inkstream.functions.arrays import typed_literal
from inkstream.operators.tasks import get_shuffle_partitions
from inkstream.storage.folders import materialize

BROADCAST_BYTES_SETTING = "spark.inkstream.broadcastBytes"

_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64
_BLOOM_FILTER_WORDS = 1 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def unpack(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once."""
    name = unique_column_name(rows, "_fields")
    with_struct = rows.withColumn(name, struct_col)
    return with_struct.withColumns(
        {field: col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is below the broadcast threshold, by summing its estimated row sizes."""
    threshold = int(
        table.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )
    row_bytes = octet_length(to_json(struct("*"))).cast("long") + _ROW_OVERHEAD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) < threshold


def prefilter_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys``, a materialized single-column table, without shuffling ``rows``.

    If ``keys`` is too large to broadcast, a fixed-size Bloom filter is broadcast instead, so the result may contain
    false positives.
    """
    join_key = unique_column_name(rows, "_key")
    if fits_broadcast(keys):
        return rows.join(
            broadcast(keys.toDF(join_key)), key == col(join_key), "left_semi"
        )

    def word_index(key_col: Column) -> Column:
        return pmod(xxhash64(key_col), lit(_BLOOM_FILTER_WORDS))

    def bit_mask(key_col: Column) -> Column:
        first, second = (
            call_function("shiftleft", lit(1).cast("long"), F.hash(lit(i), key_col))
            for i in range(2)
        )
        return first.bitwiseOR(second)

    word = unique_column_name(rows, "_word")
    build_key = keys[0]
    bloom_filter = (
        keys.groupBy(word_index(build_key))
        .agg(bit_or(bit_mask(build_key)))
        .toDF(join_key, word)
    )
    might_contain = (word_index(key) == col(join_key)) & (
        col(word).bitwiseAND(bit_mask(key)) == bit_mask(key)
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def lookup(
    rows: DataFrame, key: Column, table: DataFrame, name: str, salt_by: Column
) -> DataFrame:
    """Add the value from ``table`` as column ``name`` with a null-safe left join on ``key``.

    ``table`` must be materialized and have two columns: unique keys and their values. It is broadcast if it is small
    enough; otherwise the join falls back to ``salted_lookup``.
    """
    if not fits_broadcast(table):
        return salted_lookup(rows, key, table, name, salt_by)
    join_key = unique_column_name(rows, "_key")
    return (
        rows.drop(name)
        .join(
            broadcast(table.toDF(join_key, name)), key.eqNullSafe(col(join_key)), "left"
        )
        .drop(join_key)
    )


def salted_lookup(
    rows: DataFrame, key: Column, table: DataFrame, name: str, salt_by: Column
) -> DataFrame:
    """Perform a ``lookup`` against a table of any size with a salted join, shuffling each side once.

    Rows with a skewed key are salted by the hash of ``salt_by``. Only those keys' values are replicated, once per salt.
    """
    skewed_keys = _find_skewed_keys(rows, key)

    def num_salts(key_col: Column) -> Column:
        key_hash = xxhash64(key_col)
        return when(
            key_hash.isin(list(skewed_keys)),
            typed_literal(skewed_keys, "map<string, int>")[key_hash.cast("string")],
        ).otherwise(1)

    join_key = unique_column_name(rows, "_key")
    salt = unique_column_name(rows, "_salt")
    lookup_table = table.toDF(join_key, name).withColumn(
        join_key, col(join_key).cast(rows.select(key).schema[0].dataType)
    )
    join_condition = key.eqNullSafe(col(join_key))
    if skewed_keys:
        lookup_table = lookup_table.withColumn(
            salt, explode(sequence(lit(0), num_salts(col(join_key)) - 1))
        )
        join_condition &= pmod(xxhash64(salt_by), num_salts(key)) == col(salt)
    return (
        rows.drop(name)
        .join(lookup_table.hint("merge"), join_condition, "left")
        .drop(join_key, salt)
    )


def _find_skewed_keys(rows: DataFrame, key: Column) -> dict[int, int]:
    """Map the hash of each skewed key to the number of salts it needs.

    A key is skewed if it has more than half the rows of an average shuffle partition, so the result has at most twice
    as many entries as there are partitions.
    """
    rows_per_salt = max(
        rows.count() / (2 * get_shuffle_partitions(rows.sparkSession)), 1
    )
    counts = rows.groupBy(xxhash64(key)).count().filter(col("count") > rows_per_salt)
    return {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in counts.collect()
    }
