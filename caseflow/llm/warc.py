"""Read and write WARC 1.1 web archives with Zstandard dictionary compression.

Each archive starts with a skippable frame containing a dictionary trained on its own records. Each record is a separate
frame, which allows random access by offset while the dictionary still compresses the headers and markup that records
have in common. See the IIPC's "Zstandard Compression for WARC Files".
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from caseflow.llm.frames import materialize_lookup, sanitize_text, with_lookup
from caseflow.llm.shipping import ship_library
from caseflow.sources.folders import Folder

SUFFIX = ".warc.zst"
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"

_DICTIONARY_BYTES = 112_640
_MIN_DICTIONARY_BYTES = 1024
_TRAINING_BYTES = 4 * 2**20
_SAMPLE_BYTES = 16 * 2**10
_MIN_SAMPLES = 32
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4096

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows in a new ``folder`` and return ``(page_id, archive, offset, length)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response
    and the others as revisits of it. Rows tied for that id are all responses, and null ids sort first. Null html
    becomes an empty payload, and invalid URL characters are percent-encoded. Duplicate rows are each archived, other
    columns are ignored, and empty input produces no archive.

    Each partition is written to a temporary file that is renamed once the archive is complete. Task retries are
    idempotent, writing the same bytes to the same path. The returned index is stored in the ``index`` subfolder.
    """
    target = Folder(pages.sparkSession, folder)
    if any(target.children()):
        raise FileExistsError(f"{folder} is not empty")
    ship_library()
    captures = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("key", sha2("payload", 256))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("page"), count("*").alias("copies")
        )
        .where(col("copies") > 1)
    )
    records = with_lookup(
        captures,
        col("key"),
        materialize_lookup(originals),
        lambda match: {
            "original": when(
                ~match["page"]["page_id"].eqNullSafe(col("page_id")), match["page"]
            )
        },
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    write = partial(_write_partition, folder=target.uri(), date=date, level=level)
    index_path = (target / "index").path
    schema = from_arrow_schema(_INDEX_SCHEMA)
    records.sortWithinPartitions("page_id", "url", "key").mapInArrow(
        write, schema
    ).write.parquet(index_path)
    return pages.sparkSession.read.schema(schema).parquet(index_path)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the response and revisit records of every archive in ``folder``. A corrupt record fails the job.

    A revisit has a null ``payload`` but keeps the ``payload_bytes`` and ``payload_digest`` of its ``refers_to`` page.
    """
    ship_library()
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select("path").mapInArrow(
        _read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Like `read_archives`, but read only the records for the given index ``entries`` and their dictionaries."""
    ship_library()
    fetch = partial(_fetch_partition, folder=Folder(entries.sparkSession, folder).uri())
    locations = entries.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    return locations.mapInArrow(fetch, from_arrow_schema(_RECORDS_SCHEMA))


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (
        (page["page_id"], _serialize_record(page, date))
        for batch in batches
        for page in batch.to_pylist()
    )
    training_records, size = [], 0
    for page_id, record in records:
        training_records.append((page_id, record))
        if (size := size + len(record)) >= _TRAINING_BYTES:
            break
    if training_records:
        dictionary = _train_dictionary(
            [record for _, record in training_records], level
        )
        name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
        yield from _to_record_batches(
            _write_archive(
                folder, name, dictionary, level, chain(training_records, records)
            ),
            _INDEX_SCHEMA,
        )


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [
        record[offset : offset + _SAMPLE_BYTES]
        for record in records
        for offset in range(0, len(record), _SAMPLE_BYTES)
    ]
    size = min(
        _DICTIONARY_BYTES, max(_MIN_DICTIONARY_BYTES, sum(map(len, samples)) // 20)
    )
    # Dictionary training fails with too few samples, so repeat them for very small archives.
    repeats = -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(size, samples * repeats, k=256, d=8, level=level)


def _write_archive(
    folder: str,
    name: str,
    dictionary: zstandard.ZstdCompressionDict,
    level: int,
    records: Iterable[tuple[int, bytes]],
) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(
        level=level, write_checksum=True
    ).compress(dictionary.as_bytes())
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        offset = archive.write(
            _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
        for page_id, record in records:
            length = archive.write(compressor.compress(record))
            yield {
                "page_id": page_id,
                "archive": name,
                "offset": offset,
                "length": length,
            }
            offset += length
    fs.move(temp_path, f"{root}/{name}")


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _payload_digest(payload)
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "Refers-To-Page-ID": original["page_id"],
        }
    return (
        _serialize_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return (
        _PLACEHOLDER_URL
        if page["url"] is None
        else quote(page["url"], safe=punctuation)
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference a response written by another task."""
    capture_key = f"{page['page_id']} {_target_uri(page)} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return _to_record_batches(
        chain.from_iterable(map(_read_archive, paths)), _RECORDS_SCHEMA
    )


def _read_archive(path: str) -> Iterator[dict]:
    fs, file_path = FileSystem.from_uri(quote(path, safe="/:@"))
    with fs.open_input_stream(file_path, compression=None) as archive:
        yield from _iter_captures(_iter_frames(archive, _load_decompressor(archive)))


def _fetch_partition(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with fs.open_input_file(f"{root}/{name}") as archive:
            decompressor = _load_decompressor(archive)
            frames = (
                decompressor.decompress(
                    archive.read_at(entry["length"], entry["offset"])
                )
                for entry in archive_entries
            )
            yield from _to_record_batches(_iter_captures(frames), _RECORDS_SCHEMA)


def _load_decompressor(archive: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Consume the dictionary frame at the start of an archive and return a decompressor that uses it."""
    magic, size = _FRAME_HEADER.unpack(archive.read(_FRAME_HEADER.size))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("An archive does not open with a dictionary")
    dictionary = archive.read(size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _iter_frames(
    archive: pa.NativeFile, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield each decompressed frame. A stream reader would hide frame boundaries and accept a truncated file."""
    read_chunk = partial(archive.read, zstandard.DECOMPRESSION_RECOMMENDED_INPUT_SIZE)
    chunk = read_chunk()
    while chunk:
        frame = decompressor.decompressobj()
        parts = [frame.decompress(chunk)]
        while not frame.eof:
            if not (chunk := read_chunk()):
                raise EOFError("An archive ends within a record")
            parts.append(frame.decompress(chunk))
        yield b"".join(parts)
        chunk = frame.unused_data or read_chunk()


def _read_headers(stream: io.BytesIO) -> dict[str, str]:
    stream.readline()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _iter_captures(frames: Iterable[bytes]) -> Iterator[dict]:
    for record in map(io.BytesIO, frames):
        fields = _read_headers(record)
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_capture(
                fields, io.BytesIO(record.read(int(fields["content-length"])))
            )


def _parse_capture(fields: dict[str, str], block: io.BytesIO) -> dict:
    http_headers = _read_headers(block)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    payload = block.read() if fields["warc-type"] == "response" else None
    if payload is not None and _payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": (
            None
            if fields["warc-target-uri"] == _PLACEHOLDER_URL
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "refers_to": (
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None
        ),
        "payload_bytes": (
            int(http_headers["content-length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest,
        "payload": payload,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload") or b"")
        if size >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
