"""Parallelism and partitioning helpers for image processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_executor_cores(spark: SparkSession) -> int:
    """Return the cores per executor. The default is all of a worker's cores in standalone mode, otherwise one."""
    sc = spark.sparkContext
    configured_cores = spark.conf.get("spark.executor.cores", None)
    if sc.master.split("[")[0] == "local":
        return get_total_cores(spark)
    if configured_cores or not sc.master.startswith(("spark://", "local-cluster")):
        return int(configured_cores or 1)
    # Spark lists the driver among the executors.
    num_executors = len(sc._jsc.sc().statusTracker().getExecutorInfos()) - 1
    return max(get_total_cores(spark) // num_executors, 1) if num_executors > 0 else 1


def map_slices[Result](
    func: Callable[[slice], Result], length: int, size: int, num_threads: int
) -> Iterator[Result]:
    """Apply a function to consecutive slices of ``size`` within a task, and yield the results in order."""
    slices = [slice(start, start + size) for start in range(0, length, size)]
    if min(num_threads, len(slices)) < 2:
        yield from map(func, slices)
    else:
        with ThreadPoolExecutor(num_threads) as pool:
            yield from pool.map(func, slices)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a file scan has at most half as many partitions as the cluster has cores."""
    return 2 * df.rdd.getNumPartitions() <= get_total_cores(df.sparkSession)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that is small in bytes but expensive per row so that it uses every core.

    A scan that already has enough partitions, as any large table does, is not shuffled.
    """
    return (
        df.repartition(get_total_cores(df.sparkSession), key)
        if is_underpartitioned(df)
        else df
    )


def generate_rows_on_executor(
    spark: SparkSession, func: Callable[[], pa.Table], schema: str | StructType
) -> DataFrame:
    """Run ``func`` on an executor to generate a few large rows without passing them through the driver."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield from func().to_batches()

    return spark.range(1, numPartitions=1).mapInArrow(generate_batches, schema)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Replace one column with those in ``schema``, which ``func`` computes from ``chunk_rows`` values at a time.

    Unlike a scalar UDF, this is evaluated once regardless of downstream filters, and its output batches stay small.
    """
    passthrough = df.drop(column).schema
    out_schema = StructType([*passthrough, *StructType.fromDDL(schema)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_rows):
                chunk = batch.slice(start, chunk_rows)
                yield pa.record_batch(
                    [*chunk.select(passthrough.names).columns, *func(chunk[column])],
                    out_schema.names,
                )

    return df.mapInArrow(map_batches, out_schema)
