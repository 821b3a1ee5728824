"""Test WARC archives by round-tripping through the library and by decoding raw bytes with Zstandard alone."""

from __future__ import annotations

import base64
import hashlib
import struct
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import pytest
import zstandard
from pyspark.errors import PythonException

from caseflow.llm.warc import fetch_records, read_archives, write_archives
from caseflow.sources.folders import create_temp_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    with_extra_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def page(page_id: int) -> tuple:
    html = f"<html><body><nav>Home</nav><p>{prose(page_id, 30)}</p></body></html>"
    return page_id, f"https://example.org/{page_id}", html


def write_test_archive(spark, rows, **options):
    folder = create_temp_folder(spark).path
    index_df = write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1), folder, **options
    )
    return folder, index_df


def test_payloads_round_trip_exactly(as_if_huge):
    # The record-like payload and the URL containing CRLF are synthetic inputs that try to break record framing.
    bodies = [
        *EDGE_CASE_TEXTS[2:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        prose(1, 900_000),
    ]
    rows = [
        (page_id, f"https://example.org/ä {page_id}\r\nWARC-Type: x", body)
        for page_id, body in enumerate(bodies)
    ]
    folder = (create_temp_folder(as_if_huge) / "with space").path
    write_archives(
        with_extra_columns(
            as_if_huge.createDataFrame(rows, PAGES_SCHEMA),
            ["key", "payload", "original"],
        ),
        folder,
    )
    records = collect_sorted_by_id(read_archives(as_if_huge, folder), "page_id")
    assert [bytes(record.payload).decode() for record in records] == bodies
    assert records[0].url == "https://example.org/%C3%A4%200%0D%0AWARC-Type:%20x"
    for record, body in zip(records, bodies):
        assert record.payload_bytes == len(body.encode())
        assert (
            base64.b32decode(record.payload_digest)
            == hashlib.sha1(body.encode()).digest()
        )


@pytest.mark.parametrize("huge", [False, True])
def test_duplicate_payloads_become_revisit_records_referencing_max_id(
    spark, as_if_huge, huge
):
    session = as_if_huge if huge else spark
    rows = [
        (1, "a", "same"),
        (7, None, "same"),
        (7, None, "same"),
        (None, "n", "same"),
        (2, "b", None),
        (3, "c", ""),
    ]
    folder, index_df = write_test_archive(session, [*rows, (None, None, "alone")])
    records = (
        read_archives(session, folder)
        .select("page_id", "record_type", "refers_to", "payload_bytes")
        .collect()
    )
    assert index_df.count() == 7
    assert sorted(map(tuple, records), key=str) == [
        (1, "revisit", 7, 4),
        (2, "revisit", 3, 0),
        (3, "response", None, 0),
        (7, "response", None, 4),
        (7, "response", None, 4),
        (None, "response", None, 5),
        (None, "revisit", 7, 4),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    folder, _ = write_test_archive(
        spark,
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        min_revisit_bytes=4,
    )
    assert [
        record.refers_to
        for record in collect_sorted_by_id(read_archives(spark, folder), "page_id")
    ] == [None, None, 4, None]


def test_each_record_decompresses_independently_with_leading_dictionary(spark):
    folder, index_df = write_test_archive(
        spark, [page(page_id) for page_id in range(400)]
    )
    entries = collect_sorted_by_id(index_df, "page_id")
    archive = Path(urlparse(folder).path, entries[0].archive).read_bytes()
    magic, size = struct.unpack_from("<II", archive)
    assert (magic, entries[0].offset, entries[-1].offset + entries[-1].length) == (
        0x184D2A5D,
        8 + size,
        len(archive),
    )
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    size_without_dictionary = 0
    for entry in entries:
        frame = archive[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(page(entry.page_id)[2].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert len(archive) < 0.7 * size_without_dictionary


def test_fetches_individual_records_by_offset(spark):
    folder, index_df = write_test_archive(
        spark, [page(page_id) for page_id in range(100)]
    )
    fetched = collect_sorted_by_id(
        fetch_records(index_df.filter("page_id IN (0, 57, 99)"), folder), "page_id"
    )
    assert [(row.page_id, row.url, bytes(row.payload).decode()) for row in fetched] == [
        page(0),
        page(57),
        page(99),
    ]


def test_write_is_deterministic_regardless_of_row_order(spark):
    rows = [page(page_id) for page_id in range(50)]
    captured_at = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
    folders = [
        write_test_archive(spark, ordered_rows, captured_at=captured_at)[0]
        for ordered_rows in (rows, rows[::-1])
    ]
    first, second = (
        next(Path(urlparse(folder).path).glob("*.warc.zst")).read_bytes()
        for folder in folders
    )
    assert first == second


def test_truncated_archive_and_non_empty_output_folder_raise(spark):
    folder, _ = write_test_archive(spark, [page(1), page(2)])
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame([page(3)], PAGES_SCHEMA), folder)
    # Deliberately truncate the archive to simulate corruption.
    archive = next(Path(urlparse(folder).path).glob("*.warc.zst"))
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends within a record"):
        read_archives(spark, folder).collect()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_input_and_all_null_row(spark, rows):
    folder, index_df = write_test_archive(spark, rows)
    assert index_df.count() == read_archives(spark, folder).count() == len(rows)
