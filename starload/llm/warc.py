"""Read and write web archives (WARC 1.1) in which each record is a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload import filesystem
from starload.errors import LoadError
from starload.llm.batches import encode_utf8
from starload.llm.files import create_file, list_files, open_file
from starload.operators.joins import lookup_join
from starload.scratch import written

RECORD_SCHEMA = (
    "path string, offset bigint, status string, record_type string, record_id string, target_uri string, "
    "date string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)
_PAGE_ID_PREFIX = "<urn:starload:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
_BATCH_BYTES = 1 << 23


def read_warc(
    spark: SparkSession,
    location: str,
    payloads: bool = True,
    pattern: str = "*.warc.gz",
) -> DataFrame:
    """Read the WARC files under a directory into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    Each file is streamed by a single task, one record at a time. ``offset`` is the byte offset of the record's gzip
    member. The payload is the undecoded content block without its HTTP headers, and ``payload_digest`` is its hex
    SHA-256; both are null for revisit records. If ``payloads`` is false, payloads are verified but not returned.

    ``status`` is ``ok`` or the first error found: ``bad_gzip`` (corrupt or truncated; reading resumes at the next
    member), ``bad_header``, ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``. Missing digests and
    unsupported digest algorithms are not errors. Empty files and directories produce no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_files(batches):
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as stream:
                for offset, member in iter_gzip_members(stream):
                    record = (
                        {"status": "bad_gzip"}
                        if member is None
                        else parse_record(member)
                    )
                    if not payloads:
                        record.pop("payload", None)
                    rows.append({"path": path, "offset": offset, **record})
                    buffered_bytes += 1000 + len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return list_files(spark, location, pattern).mapInArrow(read_files, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload size and digest from the record it refers to, and drop the ``payload`` column.

    Both values stay null if the referenced record is not in ``records``.
    """
    records = written(records.drop("payload"), "zstd")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to")
    )
    payloads = originals.agg(
        F.max(F.struct("payload_bytes", "payload_digest")).alias("original")
    )
    resolved = lookup_join(
        records.where(is_revisit), payloads, "refers_to", "left"
    ).withColumns(
        {
            name: F.col(f"original.{name}")
            for name in ("payload_bytes", "payload_digest")
        }
    )
    return records.where(~is_revisit).unionByName(resolved.drop("original"))


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``. Any other id yields null."""
    return F.regexp_extract(record_id, f"^{_PAGE_ID_PREFIX}(-?\\d+):", 1).try_cast(
        "bigint"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write pages as WARC files to a new or empty directory, and return each file's ``path`` and ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id is written as a response and
    the rest as revisits of it. Null HTML becomes an empty payload and a null or empty URL becomes ``about:blank``;
    whitespace and control characters in URLs are percent-encoded. Duplicate rows produce duplicate records, and a
    row with a null id is always written as a response.
    """
    spark = pages.sparkSession
    if filesystem.glob_names(spark, f"{folder}/*"):
        raise LoadError(f"{folder} is not empty")
    filesystem.make_directory(spark, folder)
    rows = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        encode_utf8(html_column).alias("payload"),
    )
    # Distinguish rows that share an id with a cheap hash, which avoids a second SHA-256 in the write pass.
    rows = rows.withColumn("variant", F.xxhash64("payload"))
    large_rows = rows.where(F.length("payload") >= min_revisit_bytes)
    digests = written(
        large_rows.select(
            "page_id", "variant", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    duplicates = written(id_ranges.where("original < last").drop("last"))
    revisits = written(
        lookup_join(digests, duplicates, "digest")
        .where("page_id > original")
        .drop("digest")
        .distinct()
    )
    records = rows.join(revisits, ["page_id", "variant"], "left").drop("variant")
    write_partition = partial(
        _write_files,
        folder=filesystem.qualify_path(spark, folder),
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    return written(records.mapInArrow(write_partition, "path string, records bigint"))


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and decompressed content. A corrupt region yields one ``(offset, None)``."""
    offset = 0
    buffer = memoryview(b"")
    in_corrupt_region = False
    while buffer := buffer or memoryview(stream.read(_READ_BYTES)):
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        chunks = []
        try:
            while not decompressor.eof:
                if not (buffer := buffer or memoryview(stream.read(_READ_BYTES))):
                    raise EOFError
                chunks.append(decompressor.decompress(buffer[:_FEED_BYTES]))
                consumed = min(len(buffer), _FEED_BYTES) - len(decompressor.unused_data)
                offset, buffer = offset + consumed, buffer[consumed:]
        except (zlib.error, EOFError):
            if not in_corrupt_region:
                yield start, None
            offset, buffer, in_corrupt_region = (
                _seek_next_member(stream, start + 1),
                memoryview(b""),
                True,
            )
        else:
            in_corrupt_region = False
            yield start, b"".join(chunks)


def parse_record(member: bytes) -> dict:
    """Parse one WARC record, delimiting its block by Content-Length, and verify its digests."""
    raw_header, blank_line, body = member.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", raw_header.decode(errors="replace"))
    fields = (line.partition(":") for line in lines)
    headers = {
        name.lower(): re.sub(r"\r\n[ \t]+", " ", value).strip()
        for name, _, value in fields
    }
    length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and blank_line
        and re.fullmatch(r"[0-9]{1,18}", length)
    ):
        return {"status": "bad_header"}
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
    }
    block = body[: int(length)]
    trailer = body[int(length) :]
    if trailer != _BLANK_LINE:
        return {**record, "status": "bad_length"}
    if not _digest_matches(headers.get("warc-block-digest"), block):
        return {**record, "status": "bad_block_digest"}
    if record["record_type"] == "revisit":
        return {**record, "status": "ok"}
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _digest_matches(headers.get("warc-payload-digest"), payload):
        return {**record, "status": "bad_payload_digest"}
    digest = hashlib.sha256(payload).hexdigest()
    return {
        **record,
        "status": "ok",
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check content against an ``algorithm:value`` digest in hex or Base32. Missing or unsupported digests pass."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _seek_next_member(stream: BinaryIO, offset: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the new offset."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_READ_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < _READ_BYTES:
            return stream.seek(
                offset + (magic_index if magic_index >= 0 else len(chunk))
            )
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    members = (
        zlib.compress(_format_record(date, **page), wbits=_GZIP_WINDOW)
        for page in pages
    )
    for index, first_member in enumerate(members):
        path = (
            f"{folder}/pages-{TaskContext.get().partitionId():06d}-{index:04d}.warc.gz"
        )
        num_records = 0
        size = 0
        with create_file(path) as stream:
            for member in chain([first_member], members):
                num_records, size = num_records + 1, size + stream.write(member)
                if size >= file_bytes:
                    break
        yield pa.record_batch([[path], [num_records]], names=["path", "records"])


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = hashlib.sha256(payload).digest()
    http = _header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http + payload if original is None else http
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {
            "WARC-Refers-To": _format_record_id(original, digest),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    return _header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_record_id(page_id: int | None, digest: bytes) -> str:
    return f"{_PAGE_ID_PREFIX}{page_id}:{digest[:8].hex()}>"


def _header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )
