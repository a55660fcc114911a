"""Shared helpers for corpus operators: reading text, building document keys and applying operator decisions.

A document is a row with ``doc_id`` and ``text``. Operators select only the columns they need, so extra input
columns never cause name collisions. Ids may be null or duplicated, so decisions are keyed on the id and a hash
of the text; rows that match on both are treated as duplicate deliveries of the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from hirefunnel.operators.joins import skew_safe_join
from hirefunnel.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def identity(hash_col: Column | str = "text_hash") -> Column:
    """Build a document's join key. Using a struct keeps the join null-safe when ``doc_id`` is null."""
    return struct("doc_id", hash_col).alias("identity")


def shuffle_hash_join(
    wide_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a wide DataFrame to a narrow lookup table that grows with the corpus.

    The hash table is built per partition, which avoids both broadcasting the lookup table and sorting the wide rows.
    """
    return skew_safe_join(wide_df, lookup_df.hint("shuffle_hash"), key, how=how)


def apply_copy_counts(
    docs_df: DataFrame, report_df: DataFrame, copies: Column
) -> DataFrame:
    """Drop, keep or replicate each document according to an operator's report, preserving all columns.

    ``copies`` is an aggregate over a document's report rows that gives its output row count. The join's lookup
    table omits unchanged documents, i.e. those with exactly one input row and one output row.
    """
    counts_df = report_df.groupBy(identity()).agg(
        count("*").alias("deliveries"), copies.cast("long").alias("copies")
    )
    changes_df = materialize(
        counts_df.where((col("deliveries") != 1) | (col("copies") != 1)), "decisions"
    )
    keyed_df = docs_df.select(identity(text_hash()), struct("*").alias("row"))

    joined_df = (
        shuffle_hash_join(keyed_df, changes_df, "identity")
        .fillna(1, ["deliveries", "copies"])
        .where("deliveries = 1")
    )
    duplicates_df = changes_df.where((col("deliveries") > 1) & (col("copies") > 0))
    if not duplicates_df.isEmpty():
        deduplicated_df = shuffle_hash_join(
            keyed_df, duplicates_df, "identity", how="inner"
        ).dropDuplicates(["identity"])
        joined_df = joined_df.unionByName(deduplicated_df)
    retained_df = joined_df.where(col("copies") > 0)
    return retained_df.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )
