"""Extract text and metadata from an archived HTTP response."""

import codecs
import hashlib
import re
import zlib
from contextlib import suppress
from html import unescape

import zstandard

from hirefunnel.llm.markup import (
    BLOCK_TAGS,
    parse_attributes,
    collapse_space,
    iter_tags,
)

CONTENT_SCHEMA = (
    "block_digest: string, payload_digest: string, payload_bytes: long, http_head: string, "
    "title: string, links: array<string>, text: string, problem: string"
)

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[ \t]*+(?:;[^\n]*+|\r)?\n")
_TRUNCATED_CHUNK_SIZE = re.compile(rb"\s*+[0-9a-fA-F]*+\s*+")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CONTENT_HEADERS = re.compile(
    r"^(content-type|content-encoding|transfer-encoding):(.*)",
    re.IGNORECASE | re.MULTILINE,
)

# Browsers sniff this many bytes for a charset. The decompressed size limit guards against decompression bombs.
_SNIFFED_BYTES, _INFLATED_LIMIT = 1024, 2**27

# Byte order marks, which override any declared charset, and charsets that browsers decode using a superset.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_GZIP_MAGIC, _READ_BYTES = b"\x1f\x8b", 2**16


def read_response(block: bytes) -> dict:
    """Parse a response into the fields of ``CONTENT_SCHEMA``. If ``text`` is missing, ``problem`` gives the reason."""
    if not block.startswith(b"HTTP/"):
        return {"block_digest": _digest(block), "problem": "not an HTTP response"}
    terminator = _HEADER_TERMINATOR.search(block)
    head = block[: terminator.start()].decode("latin-1")
    payload = block[terminator.end() :]
    headers = {
        name.lower(): value.strip().lower()
        for name, value in _CONTENT_HEADERS.findall(head)
    }
    try:
        content = _parse_body(payload, headers)
    except (ValueError, zlib.error, zstandard.ZstdError) as error:
        content = {"problem": str(error)}
    digests = {"block_digest": _digest(block), "payload_digest": _digest(payload)}
    return {**digests, "payload_bytes": len(payload), "http_head": head, **content}


def _digest(content: bytes) -> str:
    return "sha256:" + hashlib.sha256(content).hexdigest()


def _parse_body(body: bytes, headers: dict[str, str]) -> dict:
    content_type = headers.get("content-type", "")
    content_encoding = headers.get("content-encoding") or "identity"
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _dechunk_body(body)
    if content_encoding != "identity":
        body = _decompress_body(body, content_encoding)
    if "html" in content_type or (not content_type and body.lstrip().startswith(b"<")):
        return _parse_html(
            _decode_body(
                body, content_type + " " + body[:_SNIFFED_BYTES].decode("latin-1")
            )
        )
    if content_type.startswith("text/"):
        return {"text": _decode_body(body, content_type)}
    raise ValueError("not a text")


def _dechunk_body(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers dechunk it but keep the header, so unchunked input is returned as is."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            return b"".join(chunks)
    return (
        b"".join(chunks)
        if chunks and _TRUNCATED_CHUNK_SIZE.fullmatch(body, offset)
        else body
    )


def _decompress_body(body: bytes, content_encoding: str) -> bytes:
    """Decompress all members of a body, tolerating truncation. An already decompressed body is returned as is."""
    if content_encoding == "zstd":
        return (
            _decompress_zstd_frames(body)
            if body.startswith(zstandard.FRAME_HEADER)
            else body
        )
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {content_encoding}")
    if content_encoding != "deflate" and not body.startswith(_GZIP_MAGIC):
        return body
    has_header = body.startswith((_GZIP_MAGIC, b"\x78"))
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(
            32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
        )
        decompressed += decompressor.decompress(
            body, _INFLATED_LIMIT + 1 - len(decompressed)
        )
        if len(decompressed) > _INFLATED_LIMIT:
            raise ValueError("inflates beyond the limit")
        if not (body := decompressor.unused_data).startswith(_GZIP_MAGIC):
            return bytes(decompressed)


def _decompress_zstd_frames(body: bytes) -> bytes:
    decompressed = bytearray()
    with zstandard.ZstdDecompressor().stream_reader(
        body, read_across_frames=True
    ) as reader:
        while chunk := reader.read(_READ_BYTES):
            decompressed += chunk
            if len(decompressed) > _INFLATED_LIMIT:
                raise ValueError("inflates beyond the limit")
    return bytes(decompressed)


def _decode_body(body: bytes, charset_hints: str) -> str:
    for bom, charset in _BOM_ENCODINGS.items():
        if body.startswith(bom):
            return body.decode(charset, "replace")
    for label in _CHARSET.findall(charset_hints):
        # The UTF-8 round trip rejects codecs that produce lone surrogates.
        with suppress(LookupError, UnicodeError):
            charset = codecs.lookup(label).name
            return (
                body.decode(_ENCODING_SUPERSETS.get(charset, charset), "replace")
                .encode()
                .decode()
            )
    return body.decode(errors="replace")


def _parse_html(html: str) -> dict:
    """Extract the title, the unresolved link targets and all visible text, with one line per block element."""
    lines, fragments, links, title = [], [], [], None
    for text, tag, raw in iter_tags(html):
        if text:
            fragments.append(text)
        if fragments and tag.lstrip("/") in BLOCK_TAGS:
            lines.append("".join(fragments))
            fragments = []
        elif tag == "a" and (href := parse_attributes(raw).get("href")):
            links.append(href)
        elif tag == "#title" and title is None:
            title = collapse_space(unescape(raw))
    text = "\n".join(filter(None, map(collapse_space, [*lines, "".join(fragments)])))
    return {"title": title, "links": links, "text": text}
