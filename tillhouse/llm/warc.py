"""Read and write web pages as WARC 1.1 archives.

Each record is a separate gzip member, so it can be fetched by offset. Tasks stream records to and from the shared
file system without loading an archive into memory. Each task attempt writes to unique file names, and only files
from attempts that Spark commits enter the manifest, so an executor failure never duplicates or drops a record.
"""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import SourceError
from tillhouse.llm.expressions import null_to_empty
from tillhouse.llm.workers import Batches, map_batches
from tillhouse.operators.joins import Lookup, join_null_safe, join_lookups
from tillhouse.settings import get_shuffle_partitions
from tillhouse.sources.storage import (
    list_committed_tables,
    qualify_path,
    materialise,
    read_table,
    generate_unique_name,
    write_table,
)

ARCHIVE_BYTES = 2**27
MANIFEST_DIR = "_manifests"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Columns that an index stores for each capture, in addition to its sort key.
CAPTURE_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "archive string, offset long, length long"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_RECORDS_PER_BATCH = 256


@dataclass(frozen=True)
class WarcRecord:
    """A response or revisit record and its location in an archive. A revisit has HTTP headers but no payload."""

    archive: str
    offset: int
    length: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes

    def capture(self) -> dict[str, object]:
        """Return the `CAPTURE_COLUMNS` values. Size and digest come from a response's payload or a revisit's headers."""
        record_type = self.headers["warc-type"]
        declared_size = _parse_int(self.http_headers.get("content-length"))
        declared_digest = (
            self.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        return {
            "page_id": _parse_int(self.headers.get("warc-page-id")),
            "url": self.headers.get("warc-target-uri"),
            "record_type": record_type,
            "refers_to": _parse_int(self.headers.get("warc-refers-to-page-id")),
            "payload_bytes": (
                len(self.payload) if record_type == "response" else declared_size
            ),
            "payload_digest": (
                _sha1_base32(self.payload)
                if record_type == "response"
                else declared_digest
            ),
            "archive": self.archive,
            "offset": self.offset,
            "length": self.length,
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`, and return the manifest: `archive`, `records`.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest id is written as
    a response and the others as revisits of it. Duplicate rows are each written, with the same record type. Null ids
    sort lowest, null `html` is treated as empty, and a null `url` becomes `about:blank`. Whitespace and non-ASCII
    characters in URLs are percent-encoded. Pages with no timestamp in `time_column` are dated 1970-01-01. Empty
    input produces no archives.
    """
    spark = pages.sparkSession
    epoch_seconds = (
        F.coalesce(F.unix_seconds(time_column), F.lit(0)) if time_column else F.lit(0)
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    revisits = _find_revisits(
        captures.filter(F.octet_length("payload") >= revisit_from_bytes)
    )
    records = join_null_safe(captures, revisits, ["page_id", "content"], "left")
    write_partition = partial(
        _write_task, folder=qualify_path(spark, folder), archive_bytes=archive_bytes
    )
    manifest = map_batches(records, write_partition, "archive string, records long")
    return write_table(manifest, f"{folder}/{MANIFEST_DIR}/{generate_unique_name()}")


def read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the latest completed `write_archives` run in `folder`."""
    if not (manifests := list_committed_tables(spark, f"{folder}/{MANIFEST_DIR}")):
        raise SourceError(f"{folder} holds no complete set of archives.")
    return read_table(spark, f"{folder}/{MANIFEST_DIR}/{manifests[-1]}")


def distribute_archives(archives: DataFrame) -> DataFrame:
    """Return the distinct `archive` URIs, repartitioned for parallel reads."""
    partition_count = get_shuffle_partitions(archives.sparkSession)
    return (
        archives.select("archive")
        .dropna()
        .repartition(partition_count, "archive")
        .distinct()
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the `CAPTURE_COLUMNS`, `date` and `payload` of every response and revisit in the listed archives."""
    return map_batches(
        distribute_archives(archives),
        _read_task,
        f"{CAPTURE_COLUMNS}, date string, payload binary",
    )


def read_records(archive: str) -> Iterator[WarcRecord]:
    """Yield the response and revisit records of an archive, skipping other record types."""
    for offset, length, content in _iter_gzip_members(archive):
        raw_headers, _, body = content.partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        if headers.get("warc-type") in ("response", "revisit"):
            raw_http_headers, _, payload = body[
                : int(headers["content-length"])
            ].partition(_BLANK_LINE)
            yield WarcRecord(
                archive,
                offset,
                length,
                headers,
                _parse_headers(raw_http_headers),
                payload,
            )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Find pages with duplicate payloads. Uses SHA-256, since web content can contain crafted SHA-1 collisions."""
    payload_hashes = materialise(
        captures.select("page_id", "content").distinct(), "payloads"
    )
    canonical_pages = payload_hashes.groupBy("content").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicate_lookup = Lookup(
        canonical_pages.filter("copies > 1").drop("copies"), "content"
    )
    references = join_lookups(payload_hashes, duplicate_lookup, spread_by="page_id")
    return materialise(
        references.filter("refers_to IS NOT NULL AND NOT page_id <=> refers_to"),
        "revisits",
    )


def _write_task(batches: Batches, folder: str, archive_bytes: int) -> Batches:
    filesystem, path = FileSystem.from_uri(folder)
    members = (
        zlib.compress(_format_record(**page), 1, _GZIP_WBITS)
        for batch in batches
        for start in range(0, len(batch), _RECORDS_PER_BATCH)
        for page in batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
    )
    for first_member in members:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=2**20
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                record_count += 1
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [f"{folder}/{filename}"], "records": [record_count]}
        )


def _format_record(
    page_id: int | None,
    url: str | None,
    date: str,
    payload: bytes,
    content: bytes,
    refers_to: int | None,
) -> bytes:
    def build_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}:{content.hex()}').urn}>"

    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_sha1_base32(payload)}",
        "WARC-Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = build_record_id(refers_to)
        headers["WARC-Refers-To-Page-ID"] = refers_to
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def _read_task(batches: Batches) -> Batches:
    records = (
        record
        for batch in batches
        for uri in batch["archive"].to_pylist()
        for record in read_records(uri)
    )
    for batch_records in batched(records, _RECORDS_PER_BATCH):
        rows = [
            record.capture()
            | {"date": record.headers.get("warc-date"), "payload": record.payload}
            for record in batch_records
        ]
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    filesystem, path = FileSystem.from_uri(archive)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=2**20
    ) as stream:
        start = end = 0
        pending = b""
        while pending := pending or stream.read(_READ_BYTES):
            decompressor, parts = zlib.decompressobj(_GZIP_WBITS), []
            while not decompressor.eof:
                if not (pending := pending or stream.read(_READ_BYTES)):
                    raise SourceError(
                        f"The archive {archive} ends inside the record at offset {start}."
                    )
                parts.append(decompressor.decompress(pending))
                end += len(pending) - len(decompressor.unused_data)
                pending = decompressor.unused_data
            yield start, end - start, b"".join(parts)
            start = end


def _sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
