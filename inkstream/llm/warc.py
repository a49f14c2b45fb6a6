"""Write web pages to WARC archives and read them back as DataFrames, recovering intact records from corrupt files."""

from __future__ import annotations

import io
import logging
import re
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from inkstream.llm.frames import lookup, salted_lookup, store, unique_column_name
from inkstream.llm.text import digest, null_to_empty
from inkstream.llm.warc_records import (
    Gap,
    Record,
    base32_sha1,
    encode_record,
    recover_records,
)
from inkstream.operators.tasks import get_shuffle_partitions
from inkstream.session import prepare_session
from inkstream.storage.folders import (
    glob,
    resolve_hadoop_path,
    resolve_arrow_path,
    qualify_path,
)

_log = logging.getLogger(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "low": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row to a folder with no existing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response, and the others as revisits that reference it. Each task writes one archive to a temporary file and
    renames it on completion, so task retries never publish partial or duplicate archives.

    Null html becomes an empty payload and a null URL becomes ``about:blank``. URL characters that are not allowed
    in a header are percent-encoded. Duplicate rows are preserved. A page with a null id is always a response.
    Empty input produces no archives.
    """
    spark = pages.sparkSession
    prepare_session(spark)
    folder = qualify_path(spark, folder)
    if glob(spark, f"{folder}/part-*"):
        raise FileExistsError(f"{folder} already holds archives")
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            encode_record(*_build_record_parts(page, warc_date), compress)
            for batch in batches
            for page in batch.to_pylist()
        )
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' * compress}"
        yield pa.record_batch(
            [pa.array([_write_file(records, folder, file_name)], pa.int64())],
            ["records"],
        )

    normalized_df = pages.select("page_id", "url", null_to_empty("html").alias("html"))
    payload_groups = normalized_df.where(
        octet_length("html") >= min_revisit_bytes
    ).groupBy(digest("html").alias("key"))
    originals_df = payload_groups.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    duplicate_payloads_df = store(
        originals_df.where(col("original") < col("last")).drop("last")
    )
    joined_df = lookup(
        normalized_df, digest("html"), duplicate_payloads_df, "original", col("page_id")
    )
    record_count = (
        joined_df.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
    )
    _log.info("wrote %d records to %s", record_count or 0, folder)


def read_warc(
    spark: SparkSession,
    folder: str,
    gap_log_path: str,
    derived_cols: Mapping[str, Column] | None = None,
    range_bytes: int = 128 << 20,
) -> DataFrame:
    """Read all intact records from plain or gzipped archives under a folder, and log gaps to a new Parquet table.

    Each record has its ``file``, its ``start`` and ``end`` byte offsets, its header fields and its ``payload``.
    If given, ``derived_cols`` are computed and replace the payload. Each gap written to ``gap_log_path`` has
    ``file``, ``start``, ``end`` and ``damage``, which names the failed check: ``bad_gzip``, ``bad_header``,
    ``bad_length``, ``bad_digest``, ``cut_off`` or ``no_record``. Entries in the same gzip member share its byte range.

    Archives are streamed once, in splits of ``range_bytes``. The split size does not affect the result.
    """
    prepare_session(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    range_starts = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(range_bytes)
    )
    ranges_df = files_df.select("path", explode(range_starts).alias("low")).withColumn(
        "high", col("low") + range_bytes
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        (files_df.agg(F.sum("length")).first()[0] or 0) // range_bytes,
    )
    entries_df = ranges_df.repartition(num_partitions, "path", "low").mapInArrow(
        _read_ranges, from_arrow_schema(_ENTRY_SCHEMA)
    )
    entries_df = _drop_embedded_records(
        store(
            entries_df.withColumns(dict(derived_cols)).drop("payload")
            if derived_cols
            else entries_df
        )
    )
    entries_df.where(isnotnull("damage")).select(
        "file", "start", "end", "damage"
    ).write.parquet(str(gap_log_path))
    return entries_df.where(isnull("damage")).drop("damage")


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` (default ``payload``) from its response, adding its page id as ``refers_to``.

    These values are null if the response is missing. Other records keep their values and get a null ``refers_to``.
    """
    columns = columns or ("payload",)
    is_revisit = col("record_type") == "revisit"
    non_revisits_df = records.where(~is_revisit)
    responses_df = (
        non_revisits_df.select("record_id", struct("page_id", *columns))
        .dropna()
        .dropDuplicates(["record_id"])
    )
    response_col = unique_column_name(records, "_response")
    revisits_df = salted_lookup(
        records.where(is_revisit),
        col("refers_to_record"),
        responses_df,
        response_col,
        col("record_id"),
    )
    resolved_cols = {column: col(response_col)[column] for column in columns} | {
        "refers_to": col(response_col)["page_id"]
    }
    resolved_df = revisits_df.withColumns(resolved_cols).drop(response_col)
    return non_revisits_df.withColumn("refers_to", lit(None).cast("long")).unionByName(
        resolved_df
    )


def payload_digest(payload: Column | str) -> Column:
    """Compute the payload's SHA-1 digest in uppercase Base32, the format used in WARC headers."""

    def compute_digests(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if content is None else base32_sha1(content)
                for content in payloads.to_pylist()
            ],
            pa.string(),
        )

    return arrow_udf(compute_digests, "string")(payload)


def _make_record_id(page_key: object, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key}:{sha1}').urn}>"


def _build_record_parts(page: dict, warc_date: str) -> tuple[dict[str, object], bytes]:
    """Build the WARC header fields and content block for a page."""
    payload = page["html"].encode()
    sha1 = base32_sha1(payload)
    page_id = page["page_id"]
    url = quote(page["url"] or "about:blank", safe=string.punctuation)
    is_revisit = None not in (page_id, page["original"]) and page_id != page["original"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(url if page_id is None else page_id, sha1),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original"], sha1),
        }
    return fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)


def _write_file(records: Iterator[bytes], folder: str, file_name: str) -> int:
    if (first_record := next(records, None)) is None:
        return 0
    fs, base_path = resolve_arrow_path(folder)
    temp_path = f"{base_path}/_{uuid.uuid4().hex}-{file_name}"
    record_count = 1
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        stream.write(first_record)
        for record_count, record in enumerate(records, 2):
            stream.write(record)
    fs.move(temp_path, f"{base_path}/{file_name}")
    return record_count


def _drop_embedded_records(entries: DataFrame) -> DataFrame:
    """Drop spurious records parsed when a byte range starts inside a record whose payload contains an archive."""
    max_record_end = F.max(when(isnull("damage"), col("end")))
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges_df = entries.groupBy("file", "low").agg(
        F.min("start").alias("first"),
        F.max(max_record_end).over(preceding_window).alias("taken"),
    )
    range_key = concat_ws(":", "low", "file")
    previous_end_col = unique_column_name(entries, "_taken")
    overlaps_df = store(
        ranges_df.where(col("first") < col("taken")).select(
            range_key.alias("range"), "taken"
        )
    )
    joined_df = lookup(entries, range_key, overlaps_df, previous_end_col, col("start"))
    return joined_df.where(col("start") >= coalesce(previous_end_col, lit(0))).drop(
        previous_end_col, "low"
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in (
        row
        for batch in batches
        for byte_range in batch.to_pylist()
        for row in _read_range(**byte_range)
    ):
        rows.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _read_range(path: str, low: int, high: int) -> Iterator[dict]:
    fs, file_path = resolve_arrow_path(path)
    with fs.open_input_file(file_path) as source:
        for entry in recover_records(
            io.BufferedReader(source, _BUFFER_BYTES), source.size(), low, high
        ):
            details = (
                {"damage": entry.reason}
                if isinstance(entry, Gap)
                else _extract_record_details(entry)
            )
            yield {
                "file": path,
                "low": low,
                "start": entry.start,
                "end": entry.end,
                **details,
            }


def _extract_record_details(record: Record) -> dict:
    page_id = record.fields.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
    )
    return {
        "record_type": record.fields["warc-type"],
        "record_id": record.fields.get("warc-record-id"),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "page_id": int(page_id) if is_int64 else None,
        "url": record.fields.get("warc-target-uri"),
        "date": record.fields.get("warc-date"),
        "payload": record.payload,
    }
