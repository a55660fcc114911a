"""Derive metadata records and plain-text conversion records from WARC response records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    struct,
    to_json,
    when,
)

from hirefunnel.llm.batches import as_list, replace_column
from hirefunnel.llm.http_payloads import CONTENT_SCHEMA, read_response
from hirefunnel.llm.warc import (
    digest,
    header_field,
    fields,
    header,
    parse_headers,
    record_id,
)

# Fallback date for derived records whose source lacks the mandatory WARC-Date header.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(records: DataFrame) -> DataFrame:
    """Return a ``metadata`` record for every response, followed by a ``conversion`` record for HTML or text payloads.

    Both reference the response by record ID, URI and date, link to each other via ``WARC-Concurrent-To``, and carry
    its declared digests, or computed ones if it has none. The metadata is JSON with all WARC and HTTP headers in
    order, the status, title and links, and the reason if no text was extracted. The conversion is the visible text.

    Other record types are skipped. A null or malformed block still produces a metadata record, and an empty page
    produces an empty conversion. A missing record ID is derived from the content, and duplicate responses produce
    duplicate records. Payloads are read in full, other columns are ignored, and there is no shuffle.
    """
    responses = records.where(lower(header("WARC-Type")) == "response")
    blocks = responses.select("headers", coalesce("block", lit(b"")).alias("block"))

    def parse_responses(blocks: pa.Array) -> dict[str, list[dict]]:
        return {"content": list(map(read_response, as_list(blocks)))}

    parsed = replace_column(
        blocks, "block", parse_responses, f"content struct<{CONTENT_SCHEMA}>"
    ).select("headers", "content.*")
    fallback_id = record_id(col("uri"), col("date"), col("block_digest"))
    sources = parsed.withColumns(
        {
            "uri": header("WARC-Target-URI"),
            "date": header("WARC-Date"),
            "block_digest": coalesce(header("WARC-Block-Digest"), "block_digest"),
            "payload_digest": coalesce(header("WARC-Payload-Digest"), "payload_digest"),
        }
    ).withColumn("id", coalesce(header("WARC-Record-ID"), fallback_id))
    prepared = sources.withColumns(
        {
            "metadata_id": record_id(lit("metadata"), col("id")),
            "conversion_id": when(
                isnotnull("text"), record_id(lit("conversion"), col("id"))
            ),
            "metadata": _metadata().cast("binary"),
            "conversion": col("text").cast("binary"),
        }
    )
    metadata = _build_record("metadata", "application/json", sibling="conversion")
    conversion = when(
        isnotnull("text"),
        _build_record("conversion", "text/plain; charset=utf-8", sibling="metadata"),
    )
    return prepared.select(inline(array_compact(array(metadata, conversion))))


def _metadata() -> Column:
    status = regexp_extract("http_head", r"\A\S+ +(\d{3})", 1).try_cast("int")
    source = struct("id", "uri", "date", "block_digest", "payload_digest", "headers")
    http = struct(
        status.alias("status"),
        parse_headers(col("http_head")).alias("headers"),
        "payload_bytes",
    )
    return to_json(
        struct(source.alias("source"), http.alias("http"), "title", "links", "problem")
    )


def _build_record(record_type: str, content_type: str, sibling: str) -> Column:
    headers = fields(
        header_field("WARC-Type", record_type),
        header_field("WARC-Record-ID", col(f"{record_type}_id")),
        header_field("WARC-Date", coalesce("date", lit(_UNKNOWN_DATE))),
        header_field("WARC-Target-URI", col("uri")),
        header_field("WARC-Refers-To", col("id")),
        header_field("WARC-Refers-To-Target-URI", col("uri")),
        header_field("WARC-Refers-To-Date", col("date")),
        header_field("WARC-Concurrent-To", col(f"{sibling}_id")),
        header_field("WARC-Source-Block-Digest", col("block_digest")),
        header_field("WARC-Source-Payload-Digest", col("payload_digest")),
        header_field("WARC-Block-Digest", digest(col(record_type))),
        header_field("Content-Type", content_type),
    )
    return struct(headers.alias("headers"), col(record_type).alias("block"))
