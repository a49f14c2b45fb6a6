"""Tumbling window and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from inkstream.glyphs import WINDOW_SECONDS


def window_start(timestamp: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the inclusive start of the window containing ``timestamp``. Windows are aligned to the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * 1_000_000)))


def window_end(timestamp: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the exclusive end of the window containing ``timestamp``."""
    return timestamp_seconds(unix_seconds(window_start(timestamp, seconds)) + seconds)


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
