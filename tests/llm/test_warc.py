"""Test WARC round trips, third-party archives and corrupt input. All archives are synthetic; corruption is deliberate."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from starload.errors import LoadError
from starload.llm.warc import (
    iter_gzip_members,
    parse_page_id,
    parse_record,
    read_warc,
    resolve_revisits,
    write_warc,
)

CAPTURED_AT = datetime(2020, 1, 2, tzinfo=UTC)


def make_warc_record(block: bytes, *fields: str, length: int | None = None) -> bytes:
    header = [
        "WARC/1.0",
        "warc-type: resource",
        *fields,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_write_read_round_trip_preserves_pages(spark, tmp_path):
    duplicate_html = "é" * 50
    large_html = random.Random(0).randbytes(2_000_000).hex()
    pages = {
        1: duplicate_html,
        2: None,
        3: "",
        4: large_html,
        5: "a\r\n\r\nWARC/1.1\r\n\r\n",
        6: "x" * 99,
        7: "x" * 99,
    }
    pages |= dict.fromkeys(range(10, 30), duplicate_html)
    rows = [
        (n, None if n == 2 else f"http://a.example/{n} \r\nX: y", html, "clash")
        for n, html in pages.items()
    ]
    rows += [(None, "u", duplicate_html, None), rows[0]]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string, digest string"
    ).coalesce(2)
    output_dir = tmp_path / "with space"
    files = write_warc(
        pages_df, str(output_dir), CAPTURED_AT, file_bytes=2000
    ).collect()
    assert len(files) > 2 and sum(file.records for file in files) == len(rows)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.iterdir()
    )

    records_df = read_warc(spark, str(output_dir)).withColumn(
        "page_id", parse_page_id("record_id")
    )
    payloads = {
        n: (html or "").encode() for n, html in [*pages.items(), (None, duplicate_html)]
    }
    responses = records_df.filter("record_type = 'response'").collect()
    assert {row.page_id: bytes(row.payload) for row in responses} == {
        n: payloads[n] for n in (None, *range(1, 8))
    }
    assert {row.target_uri for row in responses} >= {
        "about:blank",
        "http://a.example/1%20%0D%0AX:%20y",
    }
    for row in (
        resolve_revisits(records_df)
        .withColumn("original", parse_page_id("refers_to"))
        .collect()
    ):
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        assert (row.status, row.original) == (
            "ok",
            1 if (row.page_id or 0) >= 10 else None,
        )
    with pytest.raises(LoadError):
        write_warc(pages_df, str(output_dir), CAPTURED_AT)


@pytest.mark.parametrize(
    ("member", "status"),
    [
        (
            make_warc_record(
                b"abc",
                f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(b'abc').digest()).decode()}",
            ),
            "ok",
        ),
        (
            make_warc_record(b"abc", "WARC-Block-Digest: unknown:1", "Folded: a\r\n b"),
            "ok",
        ),
        (
            make_warc_record(
                b"abd",
                f"WARC-Block-Digest: sha256:{hashlib.sha256(b'abc').hexdigest()}",
            ),
            "bad_block_digest",
        ),
        (
            make_warc_record(
                b"abd", f"WARC-Payload-Digest: md5:{hashlib.md5(b'abc').hexdigest()}"
            ),
            "bad_payload_digest",
        ),
        (make_warc_record(b"abc", length=2), "bad_length"),
        (make_warc_record(b"abc", length=99), "bad_length"),
        (make_warc_record(b"abc", length=-1), "bad_header"),
        (b"", "bad_header"),
    ],
)
def test_parse_record_validates_header_length_and_digests(member, status):
    assert parse_record(member)["status"] == status


def test_reader_recovers_after_corrupt_gzip_member():
    valid = gzip.compress(b"good")
    corrupt = valid[:-6] + b"\0\0" + valid[-4:]
    members = list(
        iter_gzip_members(io.BytesIO(valid + corrupt + b"noise" + valid + valid[:-3]))
    )
    size = len(valid)
    assert members == [
        (0, b"good"),
        (size, None),
        (2 * size + 5, b"good"),
        (3 * size + 5, None),
    ]
