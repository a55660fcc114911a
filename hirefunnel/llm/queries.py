"""Reports that apply the corpus operators to the ``documents`` and ``pages`` tables in a data directory.

Large results are summarized as counts and digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from hirefunnel.llm.byte_bpe import ByteBpe, encode_documents
from hirefunnel.llm.documents import text_or_empty
from hirefunnel.llm.exact_duplicates import exact_duplicates
from hirefunnel.llm.main_text import extract_main_text
from hirefunnel.llm.minhash import MinHash
from hirefunnel.llm.mixing import plan_mix, repeating_weights
from hirefunnel.llm.near_duplicates import near_duplicates
from hirefunnel.llm.personal_data import find_personal_data
from hirefunnel.llm.personal_data_rules import PII_TYPES
from hirefunnel.llm.quality import evaluate_quality
from hirefunnel.llm.secret_scan import RULES, find_secrets, train_secret_model
from hirefunnel.llm.training_order import (
    file_order,
    read_training_order,
    write_training_order,
)
from hirefunnel.llm.warc import digest, header, read_warc, write_warc
from hirefunnel.llm.warc_derivatives import derive_records
from hirefunnel.storage.scratch import new_scratch_path

# Default mixing weights, assigned round-robin to sources in alphabetical order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    return evaluate_quality(read_table(spark, data_dir)).drop("text_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans detected in each document."""
    return _build_span_report(
        find_personal_data(read_table(spark, data_dir)),
        [pii_type.name for pii_type in PII_TYPES if pii_type.base],
    )


def secret_spans(docs: DataFrame, labeled_findings: DataFrame) -> DataFrame:
    """Return the credential spans in each document, detected by a model trained on the labeled findings."""
    return _build_span_report(
        find_secrets(docs, train_secret_model(labeled_findings)),
        [rule.kind for rule in RULES if rule.base],
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir), ByteBpe.from_file(vocab_path), round_trip=True
    )
    return with_token_digests(encoded).drop("token_ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shuffle_key: str = "epoch-0",
    vocab_path: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards in training order, then read them back and return one row per sequence."""
    shard_dir = output_dir or new_scratch_path(spark, "shards")
    docs = read_table(spark, data_dir)
    tokenizer = ByteBpe.from_file(vocab_path)
    layout = write_training_order(
        docs, tokenizer, shard_dir, shuffle_key, split_order=file_order(docs)
    )
    return read_training_order(spark, shard_dir).select(
        *("slot", "shard"),
        (col("slot") % layout.shard_sequences * layout.stride).alias("byte_offset"),
        *("sequence_id", "n_tokens"),
        sha2("tokens", 256).alias("tokens_sha256"),
    )


def derived_archive(records: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the WARC records derived from response records, then read them back and return one row per record."""
    spark = records.sparkSession
    archive_dir = output_dir or new_scratch_path(spark, "derivatives")
    write_warc(derive_records(records), archive_dir)
    return read_warc(spark, archive_dir).select(
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Type").alias("warc_type"),
        header("WARC-Target-URI").alias("target_uri"),
        header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Concurrent-To").alias("concurrent_to"),
        header("WARC-Source-Payload-Digest").alias("source_payload_digest"),
        header("WARC-Block-Digest").alias("block_digest"),
        (header("WARC-Block-Digest") == digest(col("block"))).alias("digest_matches"),
        length("block").cast("long").alias("content_length"),
        col("block").cast("string").alias("content"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using a word-bigram similarity threshold of 0.8."""
    return near_duplicates(read_table(spark, data_dir), MinHash(shingle_words=2)).drop(
        "text_hash"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among all documents with identical text."""
    text_digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return exact_duplicates(read_table(spark, data_dir), carry=[text_digest]).drop(
        "text_hash", "n_chunks"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default source mix takes from each document."""
    return plan_mix(
        read_table(spark, data_dir), repeating_weights(*SOURCE_WEIGHTS)
    ).drop("text_hash")


def _build_span_report(detections: DataFrame, base_kinds: list[str]) -> DataFrame:
    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(
            F.filter("spans", lambda span: span["base"] & (span["kind"] == kind))
        ).cast("long")

    return detections.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )
