"""Versioned tables with atomic append, overwrite and upsert.

Each write is a regular Spark write to a new ``version=...`` folder, and is committed once Spark
creates its ``_SUCCESS`` marker. Failed or retried jobs therefore cannot corrupt what readers see.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from inkstream.operators.groups import latest_per_key
from inkstream.storage.folders import glob, resolve_hadoop_path, size_in_bytes

_SUCCESS_MARKER_PATTERN = re.compile(
    r".*/(?P<name>version=(?P<number>\d+)-since-(?P<since>\d+)-\w+)/_SUCCESS"
)


class Version(NamedTuple):
    """A committed write. It supersedes the earlier versions whose number is at least ``since``."""

    number: int
    since: int
    path: str

    @property
    def name(self) -> str:
        """This version's value in the ``version`` partition column of a scan."""
        return self.path.rpartition("=")[2]


class VersionedTable:
    """A table stored as a folder of committed versions and read as the union of the active ones.

    Superseded versions written by this instance are deleted one write later, giving in-flight readers
    time to finish. Versions from earlier runs are never deleted; ``superseded`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._file_format = file_format
        self._write_options = write_options or {}
        self._written: dict[int, str] = {}
        self._listing: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the active versions, oldest first."""
        return _get_active_versions(self._finished())

    def superseded(self) -> list[Version]:
        """Return the versions that are still on disk but no longer active."""
        committed = self._finished()
        return sorted(set(committed) - set(_get_active_versions(committed)))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not change the returned rows."""
        return self.scan(self.versions()).drop("version")

    def scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read the given versions, with a ``version`` column that sorts in write order."""
        schema = StructType(list(self.schema)).add("version", "string")
        reader = self.spark.read.format(self._file_format).schema(schema)
        if versions:
            reader = reader.option("basePath", self.path)
        return reader.load([version.path for version in versions]).select(*schema.names)

    def append(self, df: DataFrame, batch_id: int | None = None) -> Version:
        """Append rows. Streaming jobs pass ``batch_id`` to make micro-batch replays idempotent."""
        return self._write(df, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> Version:
        """Overwrite the table. The previous rows stay readable until the write commits."""
        return self._write(df, batch_id, since=0)

    def clear(self) -> None:
        """Truncate the table."""
        if self.versions():
            self.replace(self.scan([]))

    def discard(self, version: Version) -> None:
        """Delete a version if this instance wrote it."""
        if version.number in self._written:
            filesystem, path = resolve_hadoop_path(
                self.spark, self._written.pop(version.number)
            )
            filesystem.delete(path, True)
            self._listing = [
                other for other in self._finished() if other.number != version.number
            ]

    def _finished(self) -> list[Version]:
        """List committed versions. The writer caches the listing so triggers do not slow as versions accumulate."""
        if self._listing is not None:
            return self._listing
        matches = map(
            _SUCCESS_MARKER_PATTERN.fullmatch,
            glob(self.spark, f"{self.path}/version=*/_SUCCESS"),
        )
        return sorted(
            Version(int(m["number"]), int(m["since"]), f"{self.path}/{m['name']}")
            for m in matches
            if m
        )

    def _write(
        self, df: DataFrame, number: int | None = None, since: int | None = None
    ) -> Version:
        committed = self._finished()
        versions_by_number = {version.number: version for version in committed}
        if number in versions_by_number:
            return versions_by_number[number]
        number = max(versions_by_number, default=-1) + 1 if number is None else number
        since = number if since is None else since
        path = f"{self.path}/version={number:012d}-since-{since}-{uuid.uuid4().hex[:8]}"
        writer = (
            df.select(*self.schema.names)
            .write.format(self._file_format)
            .partitionBy(*self._partition_by)
        )
        # Invalidate the cached listing first, because a write that raises may still have committed.
        self._listing = None
        writer.options(**self._write_options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).save(path)
        new_version = Version(number, since, path)
        self._written[number], self._listing = path, sorted([*committed, new_version])
        for version in set(committed) - set(_get_active_versions(committed)):
            self.discard(version)
        return new_version


class KeyedTable(VersionedTable):
    """A merge-on-read table where writing a key replaces all earlier rows for that key. Keys must not be null.

    An upsert writes only the incoming rows. Once there are more than ``max_versions`` versions, they are
    compacted into one; the oldest is rewritten only when the others together are at least as large.

    With ``latest_by``, each write must have one row per key, and the row with the highest value in that column
    is kept regardless of write order. Reads then need no join, and key filters are pushed down to the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        max_versions: int = 32,
        latest_by: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(keys)
        self._max_versions = max(max_versions, 2)
        self._latest_by = latest_by

    def read(self) -> DataFrame:
        return self._resolve(self.versions())

    def upsert(self, df: DataFrame) -> Version:
        """Insert rows, replacing any existing rows with the same keys."""
        versions = self.versions()
        if len(versions) > self._max_versions:
            base_size, *delta_sizes = (
                size_in_bytes(self.spark, version.path) for version in versions
            )
            versions_to_compact = (
                versions if sum(delta_sizes) >= base_size else versions[1:]
            )
            self._write(
                self._resolve(versions_to_compact), since=versions_to_compact[0].since
            )
        return self.append(df)

    def newer(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the latest row per key by ``order_by``, skipping keys whose stored row is at least as recent.

        Upserting the result makes a merge idempotent and independent of input batching and order.
        """
        latest_df = latest_per_key(df, self.keys, order_by)
        if not self.versions():
            return latest_df
        stored_df = self.read().select(*self.keys, struct(*order_by).alias("stored"))
        is_newer = col("stored").isNull() | (struct(*order_by) > col("stored"))
        return (
            latest_df.join(stored_df, self.keys, "left").filter(is_newer).drop("stored")
        )

    def _resolve(self, versions: Sequence[Version]) -> DataFrame:
        df = self.scan(versions[:1])
        if len(versions) > 1 and self._latest_by:
            df = latest_per_key(
                self.scan(versions).drop("version"), self.keys, [self._latest_by]
            )
        elif len(versions) > 1:
            changes = self.scan(versions[1:])
            latest_versions = changes.groupBy(*self.keys).agg(
                F.max("version").alias("version")
            )
            latest_changes = changes.join(
                latest_versions, [*self.keys, "version"], "left_semi"
            )
            df = df.join(latest_versions, self.keys, "left_anti").unionByName(
                latest_changes
            )
        return df.select(*self.schema.names)


def _get_active_versions(committed: Sequence[Version]) -> list[Version]:
    active: list[Version] = []
    for version in reversed(committed):
        if not active or version.number < active[-1].since:
            active.append(version)
    return active[::-1]
