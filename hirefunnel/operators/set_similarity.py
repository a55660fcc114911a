"""An exact Jaccard similarity self-join on word sets that avoids all-pairs comparison within a group.

Given two set sizes, the threshold bounds the number of words in which the sets may differ. Each set emits
*signatures* such that any two similar sets share at least one. The signature join carries only ids; the words are
joined back to verify the candidates.

* Subset signatures apply when neither set may have more than two unshared words. A signature hashes both sizes and
  a subset of the required overlap size, and every such subset is enumerated. Every candidate is then a match, so the
  work is proportional to the output. At a threshold of 0.8 this covers all pairs of sets of up to fourteen words.
* Partition signatures apply to all other pairs. Words are hash-partitioned into sections of six parts. In at least
  one section, similar sets differ in at most four words, so at least two parts are identical (Arasu, Ganti and
  Kaushik, 2006). They also share one of their rarest words (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
  A signature requires both, so that neither a small vocabulary nor a long common phrase inflates the candidate count.
"""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.operators.pairs import meeting_pairs
from hirefunnel.storage.scratch import materialize

_PARTS, _MOST_DIFFERING_PARTS = range(6), 4

# Sets that need more sections (about 180 words or more) fall back to prefix filtering alone. This is still exact,
# and keeps the number of signatures linear in the set size.
_MAX_SECTIONS = 8


def similar_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs within a group whose Jaccard similarity is at least the threshold.

    ``sets_df`` has one row per ``group`` and ``item``, with distinct, sorted ``words``. Sets with a null group or no
    words never match. The result has ``group``, ``item_a``, ``item_b`` and ``similarity``, with ``item_a < item_b``.
    """
    intersection_size = F.size(array_intersect("smaller.words", "larger.words"))
    union_size = col("smaller.size") + col("larger.size") - intersection_size
    is_similar = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return (
        candidate_pairs(sets_df, threshold)
        .where((col("smaller.group") == col("larger.group")) & is_similar)
        .select(
            "smaller.group",
            least("smaller.item", "larger.item").alias("item_a"),
            greatest("smaller.item", "larger.item").alias("item_b"),
            (intersection_size / union_size).alias("similarity"),
        )
    )


def candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs of sets that share a signature, as ``smaller`` and ``larger`` structs.

    Signatures are hashes. A collision only adds a false positive, which verification removes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    sized_df = sets_df.select("group", "item", "words", F.size("words").alias("size"))
    indexed_df = materialize(
        sized_df.withColumn("id", monotonically_increasing_id()), "word-sets"
    )
    valid_df = indexed_df.where(isnotnull("group") & (col("size") > 0))
    signatures_df = _build_subset_signatures(valid_df, threshold).union(
        _build_partition_signatures(valid_df, threshold)
    )
    pairs_df = meeting_pairs(signatures_df).distinct()
    for side, name in {"left": "smaller", "right": "larger"}.items():
        pairs_df = skew_safe_join(
            pairs_df,
            valid_df.select(
                col("id").alias(side), struct(*sized_df.columns).alias(name)
            ),
            side,
        )
    return pairs_df.where(
        struct("smaller.size", "smaller.item") < struct("larger.size", "larger.item")
    )


def _size_overlap_requirements(threshold: Fraction, *, by_subset: bool) -> Column:
    """Build an array with both set sizes and the minimum ``overlap`` for each size that a similar set can have.

    ``by_subset`` selects the size pairs covered by subset signatures rather than by partition signatures.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("size")

    def build_requirement(other_size: Column) -> Column:
        return struct(
            least(size, other_size).alias("smaller"),
            greatest(size, other_size).alias("larger"),
            ceil((size + other_size) * numerator / (numerator + denominator)).alias(
                "overlap"
            ),
        )

    requirements = transform(
        sequence(
            ceil(size * numerator / denominator), floor(size * denominator / numerator)
        ),
        build_requirement,
    )
    return F.filter(
        requirements,
        lambda requirement: (requirement["larger"] - requirement["overlap"] <= 2)
        == by_subset,
    )


def _build_subset_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    unshared_count = col("size") - col("overlap")
    null_array = array(lit(None))
    subsequent_words = F.filter("words", lambda word: word > col("first_out"))
    subsets_df = (
        sets_df.select(
            "*", inline(_size_overlap_requirements(threshold, by_subset=True))
        )
        .withColumn(
            "first_out",
            explode(when(unshared_count >= 1, col("words")).otherwise(null_array)),
        )
        .withColumn(
            "second_out",
            explode(when(unshared_count == 2, subsequent_words).otherwise(null_array)),
        )
    )
    signature = xxhash64(
        "group",
        "smaller",
        "larger",
        array_except("words", array("first_out", "second_out")),
    )
    side_flags = [col(side) == col("size") for side in ("smaller", "larger")]
    return subsets_df.select("id", signature, *side_flags).toDF(
        "id", "signature", "as_left", "as_right"
    )


def _build_partition_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    requirements = _size_overlap_requirements(threshold, by_subset=False)
    words_df = sets_df.where(F.size(requirements) > 0).select(
        "id", "group", explode("words").alias("word")
    )
    words_by_frequency_df = (
        skew_safe_join(
            words_df, words_df.groupBy("group", "word").count(), "group", "word"
        )
        .groupBy("id", "group")
        .agg(
            sort_array(collect_list(struct("count", xxhash64("word").alias("word"))))[
                "word"
            ].alias("words")
        )
    )

    def hash_part(part: Column) -> Column:
        bucket = col("section") * len(_PARTS) + part
        num_buckets = col("sections") * len(_PARTS)
        return xxhash64(
            F.filter("words", lambda word: pmod(word, num_buckets) == bucket)
        )

    part_combinations = [
        list(map(list, combinations(_PARTS, count))) for count in range(len(_PARTS) + 1)
    ]
    selected_hashes = transform("choice", lambda part: col("parts")[part])
    signature = xxhash64("group", "sections", "section", "choice", "agreeing", "word")
    return (
        _get_partition_schemes(sets_df, requirements)
        .join(words_by_frequency_df, "id")
        .withColumn("section", explode(sequence(lit(0), col("sections") - 1)))
        .withColumn("parts", transform(lit(list(_PARTS)), hash_part))
        .withColumn("choice", explode(get(lit(part_combinations), "agreeing_parts")))
        .withColumn("agreeing", xxhash64(selected_hashes))
        .select(
            "*",
            posexplode(
                F.slice("words", 1, greatest("own_left", "own_right") + 1)
            ).alias("rarer", "word"),
        )
        .select(
            "id",
            signature,
            *[col("rarer") <= col(limit_col) for limit_col in ("own_left", "own_right")]
        )
    )


def _get_partition_schemes(sets_df: DataFrame, requirements: Column) -> DataFrame:
    """Return each set's partitioning schemes, with its maximum number of unshared words on each side of the join."""
    max_distance = col("smaller") + col("larger") - 2 * col("overlap")
    num_sections = floor(max_distance / (_MOST_DIFFERING_PARTS + 1)) + 1
    is_partitioned = num_sections <= _MAX_SECTIONS
    unshared_count = (col("size") - col("overlap")).cast("int")
    min_matching_parts = (
        when(is_partitioned, len(_PARTS) - floor(max_distance / num_sections))
        .otherwise(0)
        .cast("int")
    )
    return (
        sets_df.select("id", "size", inline(requirements))
        .groupBy(
            "id", when(is_partitioned, num_sections).otherwise(1), min_matching_parts
        )
        .agg(
            *[
                F.max(when(col(side) == col("size"), unshared_count))
                for side in ("smaller", "larger")
            ]
        )
        .toDF("id", "sections", "agreeing_parts", "own_left", "own_right")
    )
