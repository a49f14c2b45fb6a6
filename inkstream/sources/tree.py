"""Read directory trees into DataFrames of files, and write such DataFrames back to directory trees.

Spark's ``binaryFile`` source holds the full listing on the driver, and skips empty files and names
that start with ``_`` or a dot. Audits need those files, so this module lists the tree on the executors.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, regexp_replace, substr

from inkstream.formats import png
from inkstream.functions.paths import unescape
from inkstream.operators.tasks import get_total_cores, map_column
from inkstream.session import prepare_session
from inkstream.storage.folders import (
    resolve_hadoop_path,
    materialize,
    resolve_arrow_path,
    qualify_path,
)

_LISTING_SCHEMA = (
    "path string, modified_at timestamp, size_bytes bigint, is_folder boolean"
)
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_FILES_PER_TASK = 20_000


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``: relative ``path``, ``modified_at``, ``size_bytes`` and ``content``.

    The tree is listed once, level by level, and the files are then repartitioned evenly regardless of folder.
    Files are opened only if ``content`` is used. It is null for files deleted since the listing.
    """
    prepare_session(spark)
    root = qualify_path(spark, root)
    listing = spark.range(0, 1, 1, 1).select(
        lit("").alias("path"), lit(True).alias("is_folder")
    )
    for recursive in (False, False, True):
        listing = _list_folders(
            listing.repartition(get_total_cores(spark), "path"), root, recursive
        )
    listing = materialize(listing.filter(~col("is_folder")).drop("is_folder"))
    num_partitions = max(get_total_cores(spark), listing.count() // _FILES_PER_TASK)
    return listing.repartition(num_partitions, "path").withColumn(
        "content", _read_content(root, col("path"))
    )


def read_tree_as_png(spark: SparkSession, root: str) -> DataFrame:
    """Decode files with Spark's ``image`` source and return their ``path`` and PNG-encoded ``content``.

    Supports every format the JVM can decode, such as GIF, TIFF and progressive JPEG, but has the same
    limitations as ``binaryFile`` and accepts truncated JPEGs. ``content`` is null if decoding fails.
    """

    def to_png(images: pa.Array) -> list[pa.Array]:
        def encode(image: dict) -> bytes:
            bgr = np.frombuffer(image["data"], np.uint8).reshape(
                image["height"], image["width"], -1
            )
            return png.encode(bgr[:, :, 2::-1])

        return [
            pa.array(
                [
                    encode(image) if image["data"] else None
                    for image in images.to_pylist()
                ],
                pa.binary(),
            )
        ]

    prepare_session(spark)
    filesystem, root_path = resolve_hadoop_path(spark, root)
    prefix = filesystem.makeQualified(root_path).toUri().getPath()
    absolute_path = unescape(regexp_replace("image.origin", "^[^/]*(//[^/]*)?", ""))
    images = spark.read.format("image").option("recursiveFileLookup", True).load(root)
    images_with_path = images.withColumn(
        "path", substr(absolute_path, lit(len(prefix) + 2))
    )
    return map_column(
        images_with_path, "image", to_png, "content binary", chunk_rows=64
    )


def write_tree(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its relative ``path`` under ``root``. Task retries are idempotent."""
    prepare_session(files.sparkSession)
    root = qualify_path(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(root)
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"not a plain relative path: {path!r}")
                filesystem.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                with filesystem.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    stream.write(content)
            yield batch.select(["path"])

    written_paths = files.select("path", col("content").cast("binary")).mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()


def _list_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Expand each folder row into rows for its contents."""

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, base_path = resolve_arrow_path(root)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            if not entry["is_folder"]:
                yield entry
                continue
            yield from _iter_entries(filesystem, base_path, entry["path"], recursive)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(expand_folders(batches), _FILES_PER_TASK):
            yield pa.RecordBatch.from_pylist(list(rows), _LISTING_ARROW_SCHEMA)

    return entries.mapInArrow(list_partition, _LISTING_SCHEMA)


def _iter_entries(
    filesystem: fs.FileSystem, base_path: str, folder: str, recursive: bool
) -> Iterator[dict]:
    for name, modified_at, size, is_folder in _scan_folder(
        filesystem, posixpath.join(base_path, folder).rstrip("/")
    ):
        path = posixpath.join(folder, name)
        if is_folder and recursive:
            yield from _iter_entries(filesystem, base_path, path, recursive)
        else:
            yield {
                "path": path,
                "modified_at": modified_at,
                "size_bytes": size,
                "is_folder": is_folder,
            }


def _scan_folder(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, datetime | None, int | None, bool]]:
    """Yield a folder's entries. Local folders are scanned lazily; Arrow lists remote folders all at once."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for file_info in filesystem.get_file_info(fs.FileSelector(folder)):
            yield file_info.base_name, file_info.mtime, file_info.size, file_info.type == fs.FileType.Directory
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                stat = entry.stat()
                yield entry.name, datetime.fromtimestamp(
                    stat.st_mtime, UTC
                ), stat.st_size, entry.is_dir()


def _read_content(root: str, path_col: Column) -> Column:
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_arrow_path(root)
        for paths in batches:
            yield pa.array(
                [
                    _read_file(filesystem, f"{base_path}/{path}")
                    for path in paths.to_pylist()
                ],
                pa.binary(),
            )

    return arrow_udf(read_files, "binary")(path_col)


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes | None:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None
