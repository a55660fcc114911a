"""Near-duplicate detection using b-bit MinHash, with every match verified against the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that match in an LSH band share a bucket.
3. Within each bucket, packed signatures filter out clearly dissimilar pairs. The remaining pairs connect their
   documents into candidate components. No text has been shuffled up to this point.
4. Texts are joined to the members of candidate components, which are then linked by exact Jaccard similarity.

Steps 3 and 4 work in bounded tiles and emit at most one edge per member and tile; see :mod:`hirefunnel.llm.tiles`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    count,
    explode,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from hirefunnel.llm.batches import replace_column
from hirefunnel.llm.documents import (
    apply_copy_counts,
    shuffle_hash_join,
    identity,
    text_hash,
    text_or_empty,
)
from hirefunnel.llm.minhash import SKETCH_SCHEMA, MinHash
from hirefunnel.llm.tiles import EdgePredicate, find_components_within_groups
from hirefunnel.operators.components import relabel
from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    signature_block_bytes: int = 2**16,
    text_block_bytes: int = 2**20,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are compared in full, with ASCII letters lowercased. Each component is identified by its smallest document
    id (nulls last), and that document is kept. Null, empty and blank texts never match. Duplicate rows get the same
    result, other columns are ignored, and empty input gives empty output. The block sizes limit per-task memory and
    do not affect the result.
    """
    texts = docs.select(identity(text_hash()), text_or_empty())
    raw_sketches = replace_column(texts, "text", minhash.sketch, SKETCH_SCHEMA)
    sketches = materialize(
        raw_sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    non_empty_sketches = sketches.where("n_shingles > 0")
    first = min_by(struct("node", "identity", "signature", "buckets"), "node").alias(
        "first"
    )
    representatives = materialize(
        non_empty_sketches.groupBy("digest").agg(first).select("digest", "first.*"),
        "distinct-sets",
    )

    candidates = find_components_within_groups(
        _bucket_members(representatives),
        partial(_build_estimated_similarity_test, minhash),
        signature_block_bytes,
    )
    verified = find_components_within_groups(
        _with_texts(candidates, representatives, texts),
        partial(_build_exact_similarity_test, minhash),
        text_block_bytes,
    )

    documents = sketches.select("identity.*", "n_shingles", "digest")
    components = relabel(
        representatives.select("digest", col("node").alias("component")),
        "component",
        verified,
    )
    clustered_docs = materialize(
        skew_safe_join(documents.where("n_shingles > 0"), components, "digest").drop(
            "digest"
        ),
        "placed",
    )
    component_ids = clustered_docs.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    empty_docs = documents.where("n_shingles = 0").withColumn(
        "component_id", col("doc_id")
    )
    labeled_docs = skew_safe_join(
        clustered_docs, component_ids, "component"
    ).unionByName(empty_docs, allowMissingColumns=True)
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return labeled_docs.select(
        "doc_id", "n_shingles", "component_id", is_kept, "text_hash"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per component, with all its columns. Exact duplicate rows are also deduplicated."""
    return apply_copy_counts(docs, near_duplicates(docs, minhash), bool_or("kept"))


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the signatures in each bucket with two or more members, deduplicating buckets with identical members."""
    entries = representatives.select(explode("buckets").alias("group"), "node")
    buckets = entries.groupBy("group").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("members")
    )
    shared_buckets = (
        buckets.where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = shuffle_hash_join(
        entries, materialize(shared_buckets, "shared-buckets"), "group", how="left_semi"
    )
    signatures = representatives.select("node", col("signature").alias("payload"))
    return materialize(shuffle_hash_join(members, signatures, "node"), "buckets")


def _with_texts(
    candidates: DataFrame, representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    candidate_keys = candidates.join(representatives, "node").select(
        col("component").alias("group"), "node", "identity"
    )
    candidate_texts = shuffle_hash_join(
        texts, materialize(candidate_keys, "neighbours"), "identity", how="inner"
    )
    distinct_texts = candidate_texts.select(
        "group", "node", col("text").cast("binary").alias("payload")
    ).distinct()
    return materialize(distinct_texts, "neighbour-texts")


def _build_estimated_similarity_test(
    minhash: MinHash, signatures: list[bytes]
) -> EdgePredicate:
    packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1)
    return (
        lambda member, others: minhash.estimate(packed[member], packed[others])
        >= minhash.lowest_estimate
    )


def _build_exact_similarity_test(minhash: MinHash, texts: list[bytes]) -> EdgePredicate:
    """Build the exact Jaccard predicate. Overlap counting only looks up shingles shared by two or more tile texts."""
    shingle_sets = pa.array(
        (list(minhash.shingles(text)) for text in texts),
        pa.list_(pa.large_binary()),
        size=len(texts),
    )
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    codes = shingle_sets.values.dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_codes = [
        doc_codes[is_shared[doc_codes]]
        for doc_codes in np.split(codes, sizes.cumsum()[:-1])
    ]
    shared_counts = np.array([len(doc_codes) for doc_codes in shared_codes])
    member_mask = np.zeros(len(is_shared), bool)

    def meets_threshold(
        overlaps: np.ndarray, member: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= minhash.percent * (
            sizes[member] + sizes[others] - overlaps
        )

    def is_similar(member: int, others: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(shared_counts[member], shared_counts[others]), member, others
        )
        if len(candidates := others[is_match]):
            member_mask[shared_codes[member]] = True
            hits = member_mask[
                np.concatenate([shared_codes[candidate] for candidate in candidates])
            ]
            member_mask[shared_codes[member]] = False
            overlaps = np.add.reduceat(
                hits,
                shared_counts[candidates].cumsum() - shared_counts[candidates],
                dtype=np.int64,
            )
            is_match[is_match] = meets_threshold(overlaps, member, candidates)
        return is_match

    return is_similar
