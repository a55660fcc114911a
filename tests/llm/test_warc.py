"""All archives in this module, including the corrupt ones, are synthetic test data."""

import gzip
import hashlib
import json

import pytest
import zstandard

from hirefunnel.llm.http_payloads import read_response
from hirefunnel.llm.warc import read_warc, write_warc
from hirefunnel.llm.warc_derivatives import derive_records

PAGE_HTML = '<title>A &amp; B</title><script>x()</script><h1>Café</h1><p>One\n <a href="/a?b=1&amp;c">two</a></p>'
PLAIN_TEXT_HEADER = "Content-Type: text/plain"
RECORDS = (
    "headers array<struct<name: string, value: string>>, block binary, text string"
)


def response(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(warc_type: str, name: str, block: bytes, *headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <urn:test:{name}>",
        "WARC-Date: 2026-01-02T03:04:05Z",
    ]
    header_lines += [
        f"WARC-Target-URI: http://example.com/{name}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


HTML_RESPONSE = response(
    PAGE_HTML.encode(), "Content-Type: text/html", "Set-Cookie: a=1", "Set-Cookie: b=2"
)
WARC_RECORDS = [
    record("request", "request", b"GET / HTTP/1.1\r\n\r\n"),
    record(
        "response",
        "page",
        HTML_RESPONSE,
        "WARC-Payload-Digest: sha1:AS2DECLARED",
        "X-Note: folded\r\n\tover",
    ),
    record(
        "response",
        "image",
        response(b"\x89PNG\r\n\r\nWARC/1.0\r\n\xff", "Content-Type: image/png"),
    ),
    record(
        "response", "long", response(b"word " * 900_000, "Content-Type: text/plain")
    ),
]


def test_derived_records_reference_their_source_and_round_trip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl 1%.warc.gz").write_bytes(
        b"".join(map(gzip.compress, WARC_RECORDS))
    )
    files = write_warc(
        derive_records(read_warc(spark, str(tmp_path / "in"))), str(tmp_path / "out")
    ).collect()
    rows = read_warc(spark, str(tmp_path / "out")).orderBy("position").collect()
    headers = [dict(row.headers) for row in rows]
    blocks = [row.block for row in rows]

    assert [(header["WARC-Type"], header["WARC-Refers-To"]) for header in headers] == [
        ("metadata", "<urn:test:page>"),
        ("conversion", "<urn:test:page>"),
        ("metadata", "<urn:test:image>"),
        ("metadata", "<urn:test:long>"),
        ("conversion", "<urn:test:long>"),
    ]
    assert [header["WARC-Concurrent-To"] for header in headers[:2]] == [
        header["WARC-Record-ID"] for header in headers[1::-1]
    ]
    assert (
        len({header["WARC-Record-ID"] for header in headers}) == 5
        and "WARC-Concurrent-To" not in headers[2]
    )
    assert [header["WARC-Block-Digest"] for header in headers] == [
        f"sha256:{hashlib.sha256(b).hexdigest()}" for b in blocks
    ]
    assert headers[1]["WARC-Source-Payload-Digest"] == "sha1:AS2DECLARED"
    assert (
        headers[1]["WARC-Source-Block-Digest"]
        == f"sha256:{hashlib.sha256(HTML_RESPONSE).hexdigest()}"
    )
    assert (blocks[1].decode(), blocks[4]) == ("Café\nOne two", b"word " * 900_000)

    metadata = json.loads(blocks[0])
    assert {"name": "X-Note", "value": "folded over"} in metadata["source"]["headers"]
    assert [item["value"] for item in metadata["http"]["headers"]] == [
        "text/html",
        "a=1",
        "b=2",
    ]
    assert (metadata["http"]["status"], metadata["title"], metadata["links"]) == (
        200,
        "A & B",
        ["/a?b=1&c"],
    )
    assert json.loads(blocks[2])["problem"] == "not a text"

    (archive,) = (tmp_path / "out").glob("*.warc.gz")
    assert [file[1:] for file in files] == [(5, archive.stat().st_size)]
    assert gzip.decompress(archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: metadata\r\n"
    )


def test_corrupt_archive_yields_valid_records_then_error_row(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(WARC_RECORDS[0] + WARC_RECORDS[1][:-30])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(WARC_RECORDS[0]) + gzip.compress(WARC_RECORDS[1])[:40]
    )
    (tmp_path / "c.warc").write_bytes(b"not an archive")
    rows = read_warc(spark, str(tmp_path)).orderBy("archive", "position").collect()
    assert [row.error is None for row in rows] == [True, False, True, False, False]


def test_handles_null_duplicate_and_empty_records(spark, tmp_path):
    minimal_headers = [("WARC-Type", "response"), ("X-Empty", None)]
    rows = [
        (None, None, "x"),
        (minimal_headers, None, "x"),
        *[(minimal_headers, response(b"", "Content-Type: text/html"), "x")] * 2,
    ]
    records_df = spark.createDataFrame(rows, RECORDS)
    derived = derive_records(records_df).collect()
    assert [dict(row.headers)["WARC-Type"] for row in derived] == [
        "metadata",
        *["metadata", "conversion"] * 2,
    ]
    assert json.loads(derived[0].block)["problem"] == "not an HTTP response"
    assert derived[1:3] == derived[3:5] and derived[2].block == b""

    assert (
        write_warc(derive_records(records_df.limit(0)), str(tmp_path)).collect() == []
    )
    assert read_warc(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "block",
    [
        response(
            "café".encode("latin-1"), "Content-Type: text/plain; charset=ISO-8859-1"
        ),
        response(
            "<meta charset=windows-1252>café".encode("cp1252"),
            "content-type: text/html; charset=nonsense",
        ),
        response(
            b"3\r\ncaf\r\n2;x\r\n\xc3\xa9\r\n0\r\n\r\n",
            "Content-Type: text/html",
            "Transfer-Encoding: chunked",
        ),
        response(
            gzip.compress("café".encode(), mtime=0),
            "Content-Type: text/html",
            "Content-Encoding: gzip",
        ),
        response(
            b"".join(map(gzip.compress, [b"ca", "fé".encode()])),
            PLAIN_TEXT_HEADER,
            "Content-Encoding: gzip",
        ),
        response(
            b"".join(map(zstandard.compress, [b"ca", "fé".encode()])),
            PLAIN_TEXT_HEADER,
            "Content-Encoding: zstd",
        ),
        response("café".encode(), PLAIN_TEXT_HEADER, "Content-Encoding: zstd"),
        response(
            "café".encode(),
            PLAIN_TEXT_HEADER,
            "Content-Encoding: gzip",
            "Transfer-Encoding: chunked",
        ),
        response(
            b"3\r\ncaf\r\n2\r\n\xc3\xa9\r\n1f",
            PLAIN_TEXT_HEADER,
            "Transfer-Encoding: chunked",
        ),
        response("café".encode("utf-16"), "Content-Type: text/plain; charset=utf-8"),
        "HTTP/1.0 200 OK\n\n<p>café".encode(),
    ],
    ids=lambda block: f"{len(block)} bytes",
)
def test_decodes_response_body(block):
    assert read_response(block)["text"] == "café"


@pytest.mark.parametrize("text", ["Dear reader,\nhello", "1\r\nThe first chapter"])
def test_body_mislabelled_as_chunked_is_unchanged(text):
    assert (
        read_response(
            response(text.encode(), PLAIN_TEXT_HEADER, "Transfer-Encoding: chunked")
        )["text"]
        == text
    )


def test_latin_1_is_decoded_as_windows_1252_like_browsers():
    assert (
        read_response(
            response(
                "“5 €”".encode("cp1252"), f"{PLAIN_TEXT_HEADER}; charset=ISO-8859-1"
            )
        )["text"]
        == "“5 €”"
    )


@pytest.mark.parametrize(
    ("coding", "compress"), [("gzip", gzip.compress), ("zstd", zstandard.compress)]
)
def test_decompressed_size_limit_applies_across_concatenated_members(
    monkeypatch, coding, compress
):
    monkeypatch.setattr("hirefunnel.llm.http_payloads._INFLATED_LIMIT", 100)
    content = read_response(
        response(
            compress(b"x" * 100) * 2, PLAIN_TEXT_HEADER, f"Content-Encoding: {coding}"
        )
    )
    assert content["problem"] == "inflates beyond the limit"


@pytest.mark.parametrize(
    ("coding", "start"),
    [("gzip", b"\x1f\x8b"), ("zstd", zstandard.FRAME_HEADER), ("br", b"")],
)
def test_decompression_failure_keeps_digest_and_reports_error(coding, start):
    content = read_response(
        response(start + b"\xff" * 20, PLAIN_TEXT_HEADER, f"Content-Encoding: {coding}")
    )
    assert "text" not in content and content["problem"] and content["payload_digest"]
