"""Exact deduplication using content-defined chunking, implemented with native Spark expressions.

Each text is split into chunks, and each distinct chunk gets an id that is checked for hash collisions. A text is
then represented by its chunk manifest (the ``recipe`` column), the ordered list of those ids. Equal manifests imply
equal texts regardless of the hash function. Chunks are shuffled once, after map-side deduplication; all later
aggregations and joins shuffle only eight bytes per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from hirefunnel.llm.documents import (
    apply_copy_counts,
    identity,
    text_hash,
    text_or_empty,
)
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize

# Matches up to and including the next sentence or line terminator, capped at 256 characters.
_PHRASE_PATTERN = r"(?s)[^.\n。]{1,255}+.?|."


def exact_duplicates(
    docs_df: DataFrame,
    carry: Sequence[Column] = (),
    chunk_bytes: int = 1024,
    fingerprint_bits: int = 63,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every row, followed by the ``carry`` expressions.

    Texts are compared in full without normalization, and null equals empty. The largest id in each group is kept,
    with null ids ranked lowest. Duplicate rows each count towards ``group_size`` and get the same result. Other
    columns are ignored, and empty input returns empty output. ``chunk_bytes`` and ``fingerprint_bits`` affect
    performance but never which rows are duplicates.
    """
    manifests_df = build_chunk_manifests(docs_df, carry, chunk_bytes, fingerprint_bits)
    groups_df = manifests_df.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return skew_safe_join(manifests_df, groups_df, "recipe", how="inner").select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "carried.*",
        size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row per distinct text, preserving all columns. Identical rows are also deduplicated."""
    return apply_copy_counts(docs_df, exact_duplicates(docs_df), bool_or("kept"))


def build_chunk_manifests(
    docs_df: DataFrame,
    carry: Sequence[Column] = (),
    chunk_bytes: int = 1024,
    fingerprint_bits: int = 63,
) -> DataFrame:
    """Return ``doc_id``, ``carried`` and the ``recipe`` manifest per row. Chunks share an id only if they are equal.

    A chunk's id is its fingerprint, provided that no other chunk in the corpus has the same one.
    Chunks with colliding fingerprints get negative surrogate ids instead.
    """

    def fingerprint(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - fingerprint_bits)

    texts_df = docs_df.select(
        "doc_id", struct(*carry, text_hash()).alias("carried"), text_or_empty()
    )
    chunked_df = with_chunks(texts_df, chunk_bytes).withColumn(
        "identity", identity("carried.text_hash")
    )
    exploded_df = chunked_df.select(
        "identity", posexplode_outer("chunks").alias("place", "chunk")
    )
    fingerprints_df = (
        exploded_df.select("chunk")
        .distinct()
        .select(fingerprint(col("chunk")).alias("fingerprint"))
    )
    collisions_df = materialize(
        fingerprints_df.groupBy("fingerprint").count().where("count > 1"),
        "shared-fingerprints",
    )

    manifests_df = chunked_df.select(
        "doc_id",
        "carried",
        "identity",
        transform("chunks", fingerprint).alias("recipe"),
    )
    if not collisions_df.isEmpty():
        hashed_df = exploded_df.withColumn("fingerprint", fingerprint(col("chunk")))
        manifests_df = _resolve_fingerprint_collisions(
            manifests_df,
            skew_safe_join(hashed_df, collisions_df, "fingerprint", how="left_semi"),
        )
    return materialize(manifests_df.drop("identity"), "recipes")


def with_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Replace ``text`` with ``chunks`` that concatenate back to it. An empty text produces one empty chunk.

    Each phrase's hash determines whether it ends a chunk, with probability proportional to its length. Chunks
    therefore average ``chunk_bytes``, and an edit changes only the chunks that it touches.
    """
    phrases = col("phrases")
    boundaries = col("cuts")

    def find_boundary(phrase: Column, index: Column) -> Column:
        ends_chunk = pmod(xxhash64(phrase), lit(chunk_bytes)) < octet_length(phrase)
        return when(ends_chunk & (index + 1 < size(phrases)), index + 1)

    def build_chunk(start: Column, index: Column) -> Column:
        end = coalesce(get(boundaries, index + 1), size(phrases))
        return array_join(F.slice(phrases, start + 1, end - start), "")

    return (
        texts_df.withColumn(
            "phrases", regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)
        )
        .withColumn(
            "cuts",
            concat(array(lit(0)), array_compact(transform(phrases, find_boundary))),
        )
        .withColumn("chunks", transform(boundaries, build_chunk))
        .drop("text", "phrases", "cuts")
    )


def _resolve_fingerprint_collisions(
    manifests_df: DataFrame, colliding_df: DataFrame
) -> DataFrame:
    """Replace each colliding fingerprint in the manifests with a surrogate id unique to its chunk."""
    colliding_df = materialize(colliding_df.distinct(), "ambiguous-chunks")
    surrogate_ids_df = (
        colliding_df.select("chunk")
        .distinct()
        .withColumn("serial", -1 - monotonically_increasing_id())
    )
    patches_df = (
        skew_safe_join(
            colliding_df, materialize(surrogate_ids_df, "chunk-serials"), "chunk"
        )
        .groupBy("identity")
        .agg(map_from_entries(collect_list(struct("place", "serial"))).alias("patch"))
    )
    patched_manifest = transform(
        "recipe",
        lambda chunk_id, index: coalesce(try_element_at("patch", index), chunk_id),
    )
    return (
        skew_safe_join(manifests_df, patches_df, "identity")
        .withColumn("recipe", patched_manifest)
        .drop("patch")
    )
