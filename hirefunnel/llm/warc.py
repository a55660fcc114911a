"""Read and write web archives (WARC, ISO 28500) as DataFrames of records.

Each record is a row with ``headers``, an ordered array of name-value pairs, and ``block``, the record's content.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirefunnel.llm.batches import SLICE_BYTES, as_list, iter_batch_slices
from hirefunnel.llm.task_files import create_file, open_file, require_empty_folder
from hirefunnel.storage.scratch import materialize

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
_MAX_LINE_BYTES = 2**20


def header_field(name: str, value: Column | str) -> Column:
    return struct(lit(name).alias("name"), lit(value).alias("value"))


def fields(*headers: Column) -> Column:
    """Build an array of headers, dropping those with a null value."""
    return F.filter(array(*headers), lambda field: isnotnull(field["value"]))


def header(name: str, headers: Column | str = "headers") -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is absent."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def parse_headers(head: Column) -> Column:
    """Parse the headers after the first line of a WARC or HTTP header section, unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        return struct(
            name.alias("name"),
            btrim(substr(line, length(name) + 2), lit(" \t")).alias("value"),
        )

    unfolded = regexp_replace(head, r"\r?\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1), parse_line
    )


def digest(content: Column) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    hashed = sha2(concat_ws("\n", *parts), 256)
    return regexp_replace(
        hashed, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC files under a path as rows of ``archive``, ``position``, ``headers``, ``block`` and ``error``.

    Files may be uncompressed or gzipped and of any size; each is streamed by a single task. A corrupt file yields
    the records before the corruption, followed by one row with ``error`` set and no headers or block.
    """
    schema = StructType.fromDDL(
        "archive string, position long, head string, block binary, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (
            unquote(uri) for batch in batches for uri in as_list(batch["file_path"])
        ):
            for position, record in enumerate(_read_file_records(uri)):
                rows.append({"archive": uri, "position": position, **record})
                buffered_bytes += sum(map(len, record.values()))
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("_metadata.file_path")
    )
    records = files.mapInArrow(read_files, schema)
    return records.select(
        "archive",
        "position",
        parse_headers(col("head")).alias("headers"),
        "block",
        "error",
    )


def write_warc(records: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write each partition as one archive in a new folder; return ``archive``, ``records`` and ``bytes`` for each.

    Each record is a separate gzip member, which allows random access. ``Content-Length`` is computed from the block.
    A ``_SUCCESS`` file marks the output as complete.
    """
    target = require_empty_folder(records.sparkSession, folder)
    folder_uri = str(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized = (
            record
            for batch in iter_batch_slices(batches, "record")
            for record in as_list(batch["record"])
        )
        if (first := next(serialized, None)) is not None:
            uri = f"{folder_uri}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            count = 0
            size = 0
            with create_file(uri) as file:
                for record in chain([first], serialized):
                    count, size = count + 1, size + file.write(
                        zlib.compress(record, level, wbits=31)
                    )
            yield pa.record_batch(
                {"archive": [uri], "records": [count], "bytes": [size]}
            )

    files = records.select(_serialize_record().alias("record")).mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    manifest = materialize(files, "archives")
    (target / "_SUCCESS").create_text("")
    return manifest


def _serialize_record() -> Column:
    def format_header(field: Column) -> Column:
        is_content_length = lower(field["name"]) == "content-length"
        value = regexp_replace(field["value"], r"[\r\n]+", " ")
        return when(
            ~is_content_length, concat(field["name"], lit(": "), value, lit("\r\n"))
        )

    block = coalesce("block", lit(b""))
    lines = concat_ws("", transform("headers", format_header))
    head = concat(
        lit("WARC/1.1\r\n"),
        lines,
        lit("Content-Length: "),
        length(block),
        lit("\r\n\r\n"),
    )
    return concat(head.cast("binary"), block, lit(b"\r\n\r\n"))


def _read_file_records(uri: str) -> Iterator[dict]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, 2**20)
        try:
            yield from _parse_records(
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == b"\x1f\x8b"
                else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"error": str(error)}


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with a WARC version")
        head = bytearray(line)
        while (line := stream.readline(_MAX_LINE_BYTES)).rstrip(b"\r\n"):
            head += line
        if not (length_match := _CONTENT_LENGTH.search(head)):
            raise ValueError("A record has no Content-Length")
        chunks, remaining_bytes = [], int(length_match[1])
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, SLICE_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes:
            raise ValueError("A record is cut off")
        yield {"head": head.decode(errors="replace"), "block": b"".join(chunks)}
