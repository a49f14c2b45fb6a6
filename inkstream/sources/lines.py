"""Streaming sources for newline-delimited messages, using the schema the streaming jobs expect.

Plain text has no IDs or timestamps, so ``received_at`` is the processing time and ``message_id`` is a
hash shared by identical lines in the same file. Both are preserved on replay.
Only published archives have batch IDs, from which ``read_archive_stream`` derives both columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    posexplode,
    regexp_extract,
    timestamp_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from inkstream.functions.paths import unescape
from inkstream.glyphs import SEND_INTERVAL_SECONDS
from inkstream.operators.tasks import get_total_cores

TRIGGER_BYTES_SETTING = "spark.inkstream.triggerBytes"

_TRIGGER_BYTES_PER_CORE = 256 << 20
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_rate_limited_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a reader that limits each trigger to ``max_files`` if set, else by bytes (default scales with cores)."""
    if max_files:
        return spark.readStream.option("maxFilesPerTrigger", max_files)
    default_max_bytes = str(_TRIGGER_BYTES_PER_CORE * get_total_cores(spark))
    return spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(TRIGGER_BYTES_SETTING, default_max_bytes)
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append each non-null ``line`` verbatim to new text files under ``<folder>/split=<split>``."""
    non_null_lines = lines.filter(col("line").isNotNull()).select("line", "split")
    non_null_lines.write.mode("append").partitionBy("split").text(folder)


def read_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream messages from the text files under ``<folder>/split=<split>``."""
    lines = create_rate_limited_reader(spark, max_files_per_trigger).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    file_path = col("_metadata.file_path")
    return _as_messages(
        lines,
        xxhash64(file_path, "value"),
        _extract_split(file_path),
        current_timestamp(),
    )


def read_archive_stream(
    spark: SparkSession,
    folder: str,
    interval_seconds: float = SEND_INTERVAL_SECONDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay published files under ``folder``, timestamped ``batch_id * interval_seconds`` after the Unix epoch.

    Each line's ``message_id`` is its batch ID, so window assignment is independent of processing time and file order.
    """
    files = create_rate_limited_reader(spark, max_files_per_trigger).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    indexed_lines = posexplode(F.split("value", "\n")).alias("place", "value")
    lines = files.select(
        col("_metadata.file_path").alias("file"), indexed_lines
    ).filter(col("value") != "")
    batch_id = regexp_extract("file", r".*/first_batch=(\d+)/", 1).cast("bigint") + col(
        "place"
    )
    sent_at = timestamp_micros(batch_id * round(interval_seconds * 1_000_000))
    return _as_messages(lines, batch_id, _extract_split(col("file")), sent_at)


def read_socket_stream(
    spark: SparkSession, host: str, port: int, split: str = "train"
) -> DataFrame:
    """Stream messages from a text socket. Sockets are not replayable, so in-flight lines are lost on failure."""
    lines = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return _as_messages(
        lines, xxhash64("timestamp", "value"), lit(split), col("timestamp")
    )


def _extract_split(file_path: Column) -> Column:
    # The split name is escaped twice: first as a partition value, then as part of a URI.
    split = unescape(unescape(regexp_extract(file_path, ".*/split=([^/]*)/", 1)))
    return when(split == _DEFAULT_PARTITION, "").otherwise(split)


def _as_messages(
    lines: DataFrame, message_id: Column, split: Column, received_at: Column
) -> DataFrame:
    return lines.select(
        message_id.alias("message_id"),
        lit(0).cast("bigint").alias("feed_id"),
        split.alias("split"),
        received_at.alias("received_at"),
        col("value").alias("line"),
    )
