"""Joins that let Spark split skewed partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. This breaks when the lookup table is aggregated
    by the join keys, or when the result is grouped by them again. Adding a hash of the keys as an extra join key
    gives the join its own partitioning, which restores both conditions and makes its sort cheaper.
    Spark still broadcasts the lookup table if runtime statistics show that it is small.
    """
    key_hash = xxhash64(*keys)
    df = df.withColumn("_key_hash", key_hash)
    lookup_df = lookup_df.withColumn("_key_hash", key_hash)
    return df.join(lookup_df, ["_key_hash", *keys], how).drop("_key_hash")
