"""Round-trip and recovery tests for WARC archives. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from inkstream.llm import queries, warc_records
from inkstream.llm.warc import read_warc, resolve_revisits, write_warc
from inkstream.llm.warc_records import Gap, Record, encode_record, recover_records
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import plain
from tests.support.compare import assert_rows_match

PAGE_SCHEMA = "page_id long, url string, html string, original string"
# Two of the blocks look like the start of a record or of a gzip member.
BLOCKS = [
    b"first",
    b"WARC/1.1\r\nWARC-Type: x\r\nContent-Length: 3\r\n\r\n",
    b"",
    b"\x1f\x8b\x08\x00 not",
    b"last",
]


def make_records(compress):
    return [
        encode_record({"WARC-Type": "resource"}, block, compress) for block in BLOCKS
    ]


def salvage_bytes(content):
    return list(recover_records(io.BytesIO(content), len(content)))


def extract_blocks(entries):
    return [entry.block for entry in entries if isinstance(entry, Record)]


def test_warc_round_trip_preserves_all_pages(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        plain.table(data_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        row = {"payload_bytes": len(payload), "payload_digest": digest}
        row |= {
            "record_type": "revisit" if payload in first_id_by_payload else "response",
            "refers_to": first_id_by_payload.get(payload),
        }
        expected.append(page | row)
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_rows_match(queries.warc_round_trip(spark, data_dir), expected, "page_id")


@pytest.mark.parametrize("compress", [True, False])
def test_recovery_isolates_corrupt_record_and_covers_all_bytes(compress):
    records = make_records(compress)
    for corrupt_index, record in enumerate(records):
        intact_blocks = BLOCKS[:corrupt_index] + BLOCKS[corrupt_index + 1 :]
        for offset in range(len(record)):
            for corrupted in (
                record[:offset],
                record[offset + 1 :],
                record[:offset] + bytes([record[offset] ^ 0x55]) + record[offset + 1 :],
            ):
                content = b"".join(
                    [*records[:corrupt_index], corrupted, *records[corrupt_index + 1 :]]
                )
                entries = salvage_bytes(content)
                assert extract_blocks(entries) in (intact_blocks, BLOCKS), (
                    corrupt_index,
                    offset,
                )
                assert [0, *(entry.end for entry in entries)] == [
                    *(entry.start for entry in entries),
                    len(content),
                ]


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"Length: 5", b"Length: 90", "bad_length"),
        (b"Length: 5", b"Length: 99999999999", "cut_off"),
        (b"Length: 5", b"Length: -5", "bad_header"),
        (b"first", b"fyrst", "bad_digest"),
        (b"WARC/1.1", b"junk", "no_record"),
    ],
)
def test_gap_reports_failure_reason(old, new, reason):
    first, *rest = make_records(False)
    entries = salvage_bytes(b"".join([first.replace(old, new), *rest]))
    assert (
        entries[0] == Gap(0, len(first.replace(old, new)), reason)
        and extract_blocks(entries) == BLOCKS[1:]
    )


@pytest.mark.parametrize("compress", [True, False])
def test_byte_range_reads_match_full_read(compress):
    first, second, *rest = make_records(compress)
    content = b"".join([b"junk", first, second[:-9], bytes(500), *rest, first[:30]])
    for range_size in range(1, 400, 3):
        range_results = (
            recover_records(
                io.BytesIO(content), len(content), start, start + range_size
            )
            for start in range(0, len(content), range_size)
        )
        assert [
            entry for entries in range_results for entry in entries
        ] == salvage_bytes(content)


def test_finds_record_start_across_read_buffer_boundary():
    for padding_bytes in range(8180, 8200):
        content = (
            bytes(padding_bytes)
            + make_records(False)[0]
            + bytes(padding_bytes)
            + make_records(True)[4]
        )
        assert extract_blocks(salvage_bytes(content)) == [b"first", b"last"]


@pytest.mark.parametrize("in_memory", [1 << 20, 100])
def test_recovers_multiple_records_from_gzip_member_containing_corrupt_data(
    monkeypatch, in_memory
):
    monkeypatch.setattr(warc_records, "_IN_MEMORY_BYTES", in_memory)
    large_block = random.Random(0).randbytes(30_000)
    third_party_record = b"WARC/1.0\r\nwarc-type: metadata\r\nNote: folded\r\n  line\r\ncontent-length:30000\r\n\r\n"
    third_party_record += large_block + b"\r\n\r\n"
    entries = salvage_bytes(
        gzip.compress(b"".join([*make_records(False), b"junk", third_party_record]))
        + make_records(True)[0]
    )
    assert (
        extract_blocks(entries) == [*BLOCKS, large_block, b"first"]
        and len(entries) == 8
    )
    assert entries[6].fields["note"] == "folded line"


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("compress", "min_revisit_bytes"), [(True, 0), (False, 4)])
def test_edge_case_pages_round_trip(spark, tmp_path, compress, min_revisit_bytes):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_records(False)[0].decode(),
        *["<p>hot</p>"] * 40,
    ]
    urls = [None, "http://a.example/é \r\nWARC-Type: x"]
    pages = [(i - 3, urls[i % 2], html, "") for i, html in enumerate(html_bodies)]
    pages += [
        pages[4],
        pages[-1],
        (None, "", "<p>hot</p>", ""),
        (2**63 - 1, None, "only", ""),
    ]
    archive_dir = str(tmp_path / "a b%20é")
    write_warc(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        archive_dir,
        min_revisit_bytes,
        compress,
    )
    actual = resolve_revisits(
        read_warc(spark, archive_dir, tmp_path / "gaps", range_bytes=300)
    ).collect()

    def build_expected_record(page_id, html):
        first_page_id = min(
            page[0] for page in pages if (page[2] or "") == html and page[0] is not None
        )
        is_revisit = (
            page_id not in (None, first_page_id)
            and len(html.encode()) >= min_revisit_bytes
        )
        return (
            page_id,
            html.encode(),
            *(("revisit", first_page_id) if is_revisit else ("response", None)),
        )

    actual_counts = Counter(
        (row.page_id, row.payload, row.record_type, row.refers_to) for row in actual
    )
    assert actual_counts == Counter(
        build_expected_record(page[0], page[2] or "") for page in pages
    )
    assert {row.url for row in actual} == {
        "about:blank",
        "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20x",
    }
    assert spark.read.parquet(str(tmp_path / "gaps")).count() == 0
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(pages, PAGE_SCHEMA), archive_dir)


def test_corrupt_archive_recovers_remaining_records_and_logs_gaps(
    spark, tmp_path, output
):
    pages = [(i, None, generate_text(i % 5, 200), "") for i in range(7)]
    write_warc(spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1), output)
    (archive,) = Path(output).iterdir()
    content = bytearray(archive.read_bytes())
    start, end, *_ = salvage_bytes(content)[1]
    content[start + 40 : start + 60] = bytes(20)
    archive.write_bytes(content)

    recovered_df = resolve_revisits(
        read_warc(spark, output, tmp_path / "gaps", range_bytes=1000)
    )
    payloads = {
        row.page_id: row.payload and row.payload.decode()
        for row in recovered_df.collect()
    }
    assert payloads == {
        page_id: None if page_id == 6 else html
        for page_id, _, html, _ in pages
        if page_id != 1
    }
    assert spark.read.parquet(str(tmp_path / "gaps")).collect() == [
        (f"file:{archive}", start, end, "bad_gzip")
    ]


def test_empty_input(spark, tmp_path, output):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), output)
    assert resolve_revisits(read_warc(spark, output, tmp_path / "gaps")).collect() == []
