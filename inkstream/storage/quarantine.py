"""Quarantine handling for invalid rows. Operators flag them with a ``reason``, which is null for valid rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when

from inkstream.storage.tables import VersionedTable


@dataclass(frozen=True)
class QuarantineResult:
    """Rows written to the ``verdict=accepted`` and ``verdict=quarantined`` partitions under ``folder``."""

    folder: str
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The valid rows."""
        return self.rows.filter(col("verdict") == "accepted").drop("verdict", "reason")

    @property
    def quarantined(self) -> DataFrame:
        """The invalid rows, each with its rejection ``reason``."""
        return self.rows.filter(col("verdict") == "quarantined").drop("verdict")

    @property
    def with_status(self) -> DataFrame:
        """All rows, with a ``status`` column containing the rejection reason or ``ok``."""
        return self.rows.withColumn("status", coalesce("reason", lit("ok"))).drop(
            "verdict", "reason"
        )


def write_with_quarantine(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> QuarantineResult:
    """Atomically overwrite a table and its quarantine in a single pass, without caching the input."""
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    flagged_df = df.withColumn("verdict", verdict)
    table = VersionedTable(
        df.sparkSession, path, flagged_df.schema, ["verdict", *partition_by]
    )
    return QuarantineResult(table.replace(flagged_df).path, table.read())


def write_rejects(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a quarantine table with the invalid rows and read it back. Use when valid rows need no copy."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df.filter(col("reason").isNotNull()))
    return table.read()


def fail_on_reject(
    df: DataFrame, error_context: Column, reasons: Sequence[str] = ()
) -> DataFrame:
    """Enforce strict mode: fail the job on a row rejected for one of ``reasons``, or for any reason by default."""
    reason = col("reason")
    is_fatal = reason.isin(*reasons) if reasons else reason.isNotNull()
    error_expr = raise_error(concat_ws(": ", reason, error_context.cast("string")))
    return df.withColumn("reason", when(is_fatal, error_expr).otherwise(reason))
