"""Spark session creation and configuration."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from inkstream.storage.folders import create_scratch_folder, write_bytes

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of every column expression often takes longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that keep job memory usage bounded. These can be set on a running session.
RUNTIME_SETTINGS = {
    # Rows hold whole images, documents or messages of over a megabyte, so the default batches are far too large.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Unlike the default INT96, this type has min/max statistics that let scans skip old row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams that accept arbitrarily late data keep one state key per row, so state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ARCHIVE = "inkstream-package.zip"
_ship_lock = threading.Lock()


def create_session(
    app_name: str = "inkstream", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended ``SETTINGS`` and any overrides, then prepare it."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply any ``RUNTIME_SETTINGS`` that are not already set and ship this package to the executors.

    Jobs call this automatically. It is idempotent.
    """
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            archive_path = f"{create_scratch_folder(spark, 'package')}/{_ARCHIVE}"
            write_bytes(spark, archive_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(archive_path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                zipfile.ZipInfo(module.relative_to(package_dir.parent).as_posix()),
                module.read_bytes(),
            )
    return buffer.getvalue()
