"""Path and scratch folder utilities for the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. As in Spark, a path without a scheme uses the default file system."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, str(path))
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it. Executor-side equivalent of ``resolve_hadoop_path``."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    filesystem, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(path).getLength()


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, file_path)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="inkstream-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique, empty folder under the shared folder. It is deleted when the application exits."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/inkstream-{purpose}-{uuid.uuid4().hex}"
    )
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, avoiding recomputation on reuse or executor loss."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession, "table"))


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        filesystem, path = resolve_hadoop_path(spark, folder)
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


@contextmanager
def temporary_table(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete the table when the context exits. Intended for per-micro-batch work."""
    with temporary_folder(df.sparkSession, "table") as folder:
        yield _write_and_read(df, folder, *partition_by)


def _write_and_read(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(f"{folder}/rows")
        .select(*df.columns)
    )
